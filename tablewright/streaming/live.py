"""Long-running streaming queries that run until the caller stops them, and their batch logs."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tablewright.sinks.tables import create_empty_df
from tablewright.streaming.feeds import create_batch_writer
from tablewright.task_files import TaskFileSystem
from tablewright.workspace import qualify_path, is_folder

_BATCH_LOG_SCHEMA = (
    "run_id STRING, batch_id BIGINT, started_ts TIMESTAMP_NTZ, duration_ms BIGINT, n_exported BIGINT,"
    " n_state_rows BIGINT, error STRING"
)
_LOG_WAIT_SECONDS = 30


class LiveStream:
    """Processes a stream's new files every ``interval`` seconds. ``query`` is the underlying ``StreamingQuery``.

    ``process_batch`` returns the number of rows it exported. The checkpoint is shared with ``feeds.consume``, so given
    the same ``out``, either can resume where the other stopped. Exiting a ``with`` block stops the stream.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        out: str,
        process_batch: Callable[[DataFrame, int], int],
        interval: float,
    ):
        self._streams = stream_df.sparkSession.streams
        out = qualify_path(stream_df.sparkSession, out)
        self._log = _BatchLogListener(out)

        def process_and_record_count(batch: DataFrame, batch_id: int) -> None:
            self._log.n_exported[batch_id] = process_batch(batch, batch_id)

        # Spark rejects a second active query with the same name, which prevents concurrent writers to this directory.
        writer = create_batch_writer(
            stream_df, out, process_and_record_count
        ).queryName(out)
        self._streams.addListener(self._log)
        try:
            self.query: StreamingQuery = writer.trigger(
                processingTime=f"{round(interval * 1000)} milliseconds"
            ).start()
        except Exception:
            self._streams.removeListener(self._log)
            raise
        self._log.run_id = self.query.runId

    def catch_up(self) -> None:
        """Block until all available files are exported. Raises the query's exception if it has failed."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop immediately and wait for the batch log to be written. An interrupted batch is replayed on restart."""
        self.query.stop()
        self._log.has_ended.wait(_LOG_WAIT_SECONDS)
        self._streams.removeListener(self._log)

    def __enter__(self) -> LiveStream:
        return self

    def __exit__(self, *error: object) -> None:
        self.stop()


def read_batch_log(spark: SparkSession, out: str) -> DataFrame:
    """Read the log of the live stream in ``out``: one row per committed batch and one ``error`` row per failed run."""
    log_dir = f"{out}/batch_log"
    return (
        spark.read.schema(_BATCH_LOG_SCHEMA).json(log_dir)
        if is_folder(spark, log_dir)
        else create_empty_df(spark, _BATCH_LOG_SCHEMA)
    )


class _BatchLogListener(StreamingQueryListener):
    """Receives events for every query in the session, but logs only the query named after its output directory."""

    def __init__(self, out: str):
        self._out, self._storage = out, TaskFileSystem()
        self.run_id: str | None = None
        self.n_exported: dict[int, int] = {}
        self.has_ended = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing; a run is recorded through its batches."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if (
            progress.name == self._out
            and "addBatch" in progress.durationMs
            and progress.batchId in self.n_exported
        ):
            self._write(
                f"batch-{progress.batchId}",
                run_id=str(progress.runId),
                batch_id=progress.batchId,
                started_ts=progress.timestamp.removesuffix("Z"),
                duration_ms=progress.batchDuration,
                n_exported=self.n_exported.pop(progress.batchId),
                n_state_rows=sum(
                    operator.numRowsTotal for operator in progress.stateOperators
                ),
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self.run_id:
            if event.exception:
                self._write(
                    f"failure-{self.run_id}", run_id=self.run_id, error=event.exception
                )
            self.has_ended.set()

    def _write(self, name: str, **entry: object) -> None:
        line = json.dumps(entry).encode() + b"\n"
        self._storage.write(
            f"{self._out}/batch_log",
            [f"{name}.json"],
            lambda stream: stream.write(line),
        )
