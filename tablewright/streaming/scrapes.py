"""Derive samples and current values from a stream of scraped metrics text. Targets are reloaded for each batch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from tablewright.functions.dates import hour_label
from tablewright.functions.metrics_text import format_sample_line
from tablewright.operators import samples
from tablewright.operators.joins import filter_by_ids
from tablewright.operators.ordering import newest
from tablewright.sinks.files import assemble_files
from tablewright.sinks.tables import StoredTable, create_empty_df, replace_snapshots
from tablewright.sources.tables import repartition_for_parsing, read_table
from tablewright.streaming.arrivals import get_dedup_log, deduplicate_batch
from tablewright.streaming.feeds import (
    BATCH_BYTES,
    consume,
    read_table_stream,
    state_partition_per_core,
)
from tablewright.streaming.layers import LayeredTable
from tablewright.streaming.live import LiveStream
from tablewright.workspace import is_folder, materialize, resolve_output_folder

_SAMPLE_SCHEMA = (
    "scrape_id BIGINT, job_name STRING, line_no INT, ts TIMESTAMP_NTZ, metric STRING, labels STRING,"
    " sample_value DOUBLE"
)
# Hash each series into one of four text files per instance, so a batch rewrites only the files of its own instances.
_FILE_NO_EXPR = "shiftleft(xxhash64(instance_addr), 2) + pmod(xxhash64(metric, labels), 4) AS file_no"


def scrape_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Parse incoming payloads into ``samples``, deduplicating by scrape id.

    Malformed lines and payloads from instances missing from the targets are written to ``quarantine``.
    """
    out = resolve_output_folder(spark, out)

    def process_batch(payloads: DataFrame, batch_id: int) -> None:
        dedup_log = get_dedup_log(
            payloads.sparkSession,
            out,
            "seen_scrapes",
            "scrape_id BIGINT, hour STRING",
            "hour",
        )
        scrapes = payloads.select("scrape_id", hour_label("ts").alias("hour"))
        new_scrapes = deduplicate_batch(dedup_log, scrapes, "scrape_id", batch_id).rows
        lines = materialize(
            samples.parse_and_validate_lines(
                _join_job_names(payloads, data_dir, only=new_scrapes)
            )
        )
        tables = {
            "samples": samples.accepted(lines),
            "quarantine": samples.rejected(lines),
        }
        replace_snapshots(
            {f"{name}/batch_id={batch_id}": df for name, df in tables.items()}, out
        )

    consume(
        read_table_stream(spark, data_dir, "scrape_payloads", batch_bytes),
        out,
        process_batch,
    )
    return (
        StoredTable(
            spark, out, "samples", f"{_SAMPLE_SCHEMA}, batch_id BIGINT", ["batch_id"]
        )
        .read()
        .drop("batch_id")
    )


def metrics_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the latest sample of each series in ``current_values``, and as text files in ``metrics_text``.

    Spark's state store tracks the latest sample per series, so late and duplicate samples have no effect. Each batch
    writes only the changed series and replaces the text files that contain them.
    """
    out = resolve_output_folder(spark, out)
    with state_partition_per_core(spark):
        consume(
            _read_changed_series(spark, data_dir, batch_bytes),
            out,
            partial(_export_changes, spark, data_dir, out),
        )
    line = format_sample_line("metric", "labels", "sample_value").alias("line")
    return (
        current_values(spark, out)
        .read()
        .select("metric", "labels", "ts", "sample_value", line)
    )


def start_metrics_export(
    spark: SparkSession,
    data_dir: str,
    out: str,
    *,
    interval: float = 5.0,
    batch_bytes: int = BATCH_BYTES,
) -> LiveStream:
    """Start ``metrics_snapshot`` as a long-running stream that processes new files every ``interval`` seconds."""
    out = resolve_output_folder(spark, out)
    export_batch = partial(_export_changes, spark, data_dir, out)
    with state_partition_per_core(spark):
        return LiveStream(
            _read_changed_series(spark, data_dir, batch_bytes),
            out,
            export_batch,
            interval,
        )


def current_values(spark: SparkSession, out: str) -> LayeredTable:
    """Return the table under ``out`` that holds the latest sample of each series."""
    combine = partial(
        newest, keys=["file_no", *samples.SERIES_KEY], order_by=samples.SAMPLE_ORDER
    )
    return LayeredTable(
        spark, out, "current_values", f"{_SAMPLE_SCHEMA}, file_no BIGINT", combine
    )


def read_metrics_text(spark: SparkSession, out: str) -> DataFrame:
    """Read each ``line`` of the text files under ``out``. A series appears exactly once, always in the same file."""
    if not is_folder(spark, f"{out}/metrics_text"):
        return create_empty_df(spark, "line STRING")
    return spark.read.text(f"{out}/metrics_text", lineSep="\n").toDF("line")


def _read_changed_series(
    spark: SparkSession, data_dir: str, batch_bytes: int
) -> DataFrame:
    stream_df = read_table_stream(spark, data_dir, "scrape_payloads", batch_bytes)
    return samples.stream_series_updates(
        repartition_for_parsing(stream_df, data_dir, "scrape_payloads")
    )


def _export_changes(
    spark: SparkSession, data_dir: str, out: str, changes: DataFrame, batch_id: int
) -> int:
    """Write the changes and rewrite the affected files. Return the number of changed series, counted once per job.

    Uses the caller's session because a stateful stream disables adaptive execution, which skewed instances need.
    """
    staging_path = f"{out}/staging/changes"
    # Evaluating the batch updates the state store, so evaluate it exactly once and across all partitions.
    changes.write.mode("overwrite").parquet(staging_path)
    table = current_values(spark, out)
    targets = read_table(spark, data_dir, "scrape_targets")
    labelled_samples = samples.add_target_labels(
        spark.read.schema(changes.schema).parquet(staging_path), targets
    )
    changed_series = labelled_samples.selectExpr(*samples.SAMPLE_COLUMNS, _FILE_NO_EXPR)
    table.add(changed_series, batch_id)
    lines = filter_by_ids(
        table.as_of(batch_id), changed_series.select("file_no").distinct(), "file_no"
    ).select(
        format_string("%016x.txt", "file_no").alias("file_name"),
        format_sample_line("metric", "labels", "sample_value").alias("line"),
    )
    files = assemble_files(
        lines, f"{out}/metrics_text", ["file_name"], ["line"], _write_lines
    )
    files.write.format("noop").mode("append").save()
    return changed_series.count()


def _write_lines(lines: Iterator[tuple[str]], out: pa.NativeFile) -> None:
    for (line,) in lines:
        out.write(line.encode() + b"\n")


def _join_job_names(payloads: DataFrame, data_dir: str, only: DataFrame) -> DataFrame:
    """Deduplicate the payloads, keep the scrape ids in ``only``, and return one row per payload and job."""
    deduplicated = repartition_for_parsing(
        payloads, data_dir, "scrape_payloads"
    ).dropDuplicates(["scrape_id"])
    matched_payloads = deduplicated.join(only.select("scrape_id"), "scrape_id")
    return samples.with_job_name(
        matched_payloads, read_table(payloads.sparkSession, data_dir, "scrape_targets")
    )
