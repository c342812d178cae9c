"""Distributed JSON Lines export for any number of tables of any size.

Each table is exported to a folder ``table=<name>-<digest>``, with one file per ``block=<number>`` subfolder.
Reading the files in path order yields the records in order.

Spark serializes and sorts the lines, and the tasks write and read the files directly. A partitioned write and read
would make the driver move and list each table's folder sequentially.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    left,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.sinks.swaps import resolve_committed_path, swapping_in
from tablewright.sources.files import read_part_lines
from tablewright.task_files import TaskFileSystem
from tablewright.workspace import qualify_path, write_text_file

RECORDS_PER_FILE = 200_000

_FILE_KEY = ("table", "block")
_MANIFEST_BATCH_ROWS = 1000


def export_json_lines(
    records: DataFrame,
    keys: Sequence[str],
    out: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Overwrite ``json_lines`` under ``out`` with one table per distinct value of ``keys``, and return the manifest.

    ``records`` must have ``record_no`` (consecutive from 1 in each table) and ``record`` (single-line JSON). The stored
    ``json_lines_manifest`` has one row per file: the keys, ``table``, ``block``, ``first_no`` and ``n_records``.
    """
    spark = records.sparkSession
    block = format_string("%010d", expr(f"(record_no - 1) div {records_per_file:d}"))
    keyed_records = records.withColumns(
        {"table": _build_folder_name(keys), "block": block}
    )
    # Set the partition count explicitly: Spark sizes partitions by bytes, underestimating the cost of many small files.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    sorted_records = keyed_records.repartition(
        n_partitions, *_FILE_KEY
    ).sortWithinPartitions(*_FILE_KEY, "record_no")
    with swapping_in(spark, out, ["json_lines", "json_lines_manifest"]) as paths:
        _write_blocks(sorted_records, keys, paths["json_lines"]).write.parquet(
            paths["json_lines_manifest"]
        )
        write_text_file(spark, f"{paths['json_lines']}/_SUCCESS", "")
    return spark.read.parquet(f"{out}/json_lines_manifest")


def read_json_lines(spark: SparkSession, out: str) -> DataFrame:
    """Read the keys, ``record_no`` and ``record`` of the export under ``out``, numbering records by line position."""
    manifest = spark.read.parquet(
        resolve_committed_path(spark, out, "json_lines_manifest")
    )
    keys = manifest.drop(*_FILE_KEY, "first_no", "n_records").columns
    folder = qualify_path(spark, resolve_committed_path(spark, out, "json_lines"))
    uri = format_string("%s/table=%s/block=%s", lit(folder), *_FILE_KEY)
    lines = read_part_lines(manifest.select(*keys, "first_no", uri.alias("uri")))
    return lines.selectExpr(
        *keys, "first_no + line_no - 1 AS record_no", "line AS record"
    )


def _write_blocks(
    sorted_records: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Stream sorted records to their files when the returned manifest is evaluated. Task retries are idempotent."""
    folder, fs = qualify_path(sorted_records.sparkSession, folder), TaskFileSystem()
    manifest_fields = struct(
        *keys, *_FILE_KEY, col("record_no").alias("first_no")
    ).alias("first")
    lines = sorted_records.select(
        *_FILE_KEY,
        manifest_fields,
        concat_ws("", "record", lit("\n")).cast("binary").alias("line"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(
                *(batch[name].to_pylist() for name in (*_FILE_KEY, "line")),
                batch["first"],
            )
            for batch in batches
        )
        manifest_entries = (
            _write_block(fs, folder, block_rows)
            for _, block_rows in groupby(rows, itemgetter(0, 1))
        )
        while entry_batch := list(islice(manifest_entries, _MANIFEST_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(entry_batch, arrow_schema)

    manifest_schema = lines.selectExpr("first.*", "0L AS n_records").schema
    arrow_schema = to_arrow_schema(manifest_schema)
    return lines.mapInArrow(write_partition, manifest_schema)


def _write_block(fs: TaskFileSystem, folder: str, rows: Iterator[tuple]) -> dict:
    """Write the rows of one file and return its manifest entry."""
    table, block, first_line, manifest_fields = next(rows)
    entry = {**manifest_fields.as_py(), "n_records": 1}

    def write_lines(stream: pa.NativeFile) -> None:
        stream.write(first_line)
        for _, _, line, _ in rows:
            stream.write(line)
            entry["n_records"] += 1

    fs.write(
        folder,
        [
            f"table={table}",
            f"block={block}",
            f"part-{TaskContext.get().partitionId():05d}.txt",
        ],
        write_lines,
    )
    return entry


def _build_folder_name(keys: Sequence[str]) -> Column:
    """Build a folder name from arbitrary key values: a sanitized, truncated slug plus a hash to avoid collisions."""
    slug = left(regexp_replace(concat_ws("-", *keys), "[^A-Za-z0-9]+", "-"), lit(80))
    return concat_ws("-", lower(slug), left(sha2(to_json(struct(*keys)), 256), lit(32)))
