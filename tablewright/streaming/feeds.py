"""Read input tables as file streams and process their micro-batches into output tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewright.sources.tables import SCHEMAS, read_table, table_path
from tablewright.workspace import exists, is_folder, measure

# Default maximum input size per batch. An interruption loses at most one batch of work.
BATCH_BYTES = 2**36

_ESTIMATED_BYTES_PER_FILE = 16 * 2**20
_MIN_STATE_PARTITIONS = 8
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream. A table stored as a directory may keep receiving new files."""
    path = table_path(data_dir, name)
    # The file stream source accepts a single file only as a glob pattern.
    source_path = (
        path if is_folder(spark, path) else table_path(data_dir, f"{{{name}}}")
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_path)
    )


def read_table_stream_in_batches(
    spark: SparkSession,
    data_dir: str,
    name: str,
    out: str,
    arrival_col: str,
    batches: int,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``read_table_stream``, but split the backlog into about ``batches`` batches so that results appear early.

    A file stream reads whole files, so a single-file table is range-partitioned once by ``arrival_col`` and
    written to the ``feed`` directory under ``out``.
    """
    n_bytes = measure(spark, table_path(data_dir, name)).n_bytes
    batch_bytes = min(n_bytes // batches + 1, batch_bytes)
    if is_folder(spark, table_path(data_dir, name)):
        return read_table_stream(spark, data_dir, name, batch_bytes)
    staging_dir = f"{out}/feed"
    files_per_batch = math.ceil(batch_bytes / _ESTIMATED_BYTES_PER_FILE)
    if not exists(spark, f"{staging_dir}/_SUCCESS"):
        repartitioned = read_table(spark, data_dir, name).repartitionByRange(
            batches * files_per_batch, arrival_col
        )
        repartitioned.write.mode("overwrite").parquet(staging_dir)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(staging_dir)
    )


def consume(
    stream_df: DataFrame, out: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all pending files, then return. Progress is tracked in ``checkpoint`` under ``out``.

    On restart, an unfinished batch is replayed with the same rows and id, so ``process_batch`` must be idempotent.
    """
    create_batch_writer(stream_df, out, process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


@contextmanager
def state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Size state partitions by core count for streams first started in this context, unless the session sets a number.

    Spark fixes the number of state partitions to the shuffle partition count on first start. Every batch commits each
    partition, even an empty one, so Spark's default slows down a small cluster and leaves most of a large one idle.
    """
    if is_unset := spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS),
        )
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


def create_batch_writer(
    stream_df: DataFrame, out: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` with each batch's new rows, or updated rows for an aggregation."""
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
    )
