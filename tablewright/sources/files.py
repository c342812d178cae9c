"""Read files into DataFrames. Executors open the files in a manifest, or list folders when there is no manifest."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tablewright.task_files import TaskFileSystem
from tablewright.workspace import qualify_path


def flat_map_column(
    df: DataFrame,
    column: str,
    fields: pa.StructType,
    func: Callable[[Any], Iterable[tuple]],
    batch_rows: int = 10_000,
    threads: int = 1,
) -> DataFrame:
    """Replace ``column`` with ``fields``, emitting one row per tuple that ``func`` yields for the column's value.

    Output is streamed in batches, so a large file never becomes a single large row. If ``func`` is I/O-bound and
    yields little data, set ``threads`` to process that many rows concurrently in each task.
    """
    passthrough_schema = df.drop(column).schema

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (value.as_py() for value in batch[column])
            results = (
                _map_in_threads(func, values, threads)
                if threads > 1
                else map(func, values)
            )
            indexed_items = (
                (row_idx, item)
                for row_idx, items in enumerate(results)
                for item in items
            )
            while chunk := list(islice(indexed_items, batch_rows)):
                row_indices, items = zip(*chunk)
                columns = (
                    batch.select(passthrough_schema.names)
                    .take(list(row_indices))
                    .columns
                    + pa.array(items, fields).flatten()
                )
                yield pa.record_batch(
                    columns, names=[*passthrough_schema.names, *fields.names]
                )

    return df.mapInArrow(
        flat_map_batches, StructType([*passthrough_schema, *from_arrow_type(fields)])
    )


def read_files(manifest: DataFrame) -> DataFrame:
    """Replace each row's ``uri`` with the file's contents in ``file_bytes``."""
    fs = TaskFileSystem()

    def read_bytes(uri: str) -> list[tuple[bytes]]:
        with fs.open(uri) as stream:
            return [(stream.read(),)]

    return flat_map_column(
        _repartition_manifest(manifest),
        "uri",
        pa.struct({"file_bytes": pa.binary()}),
        read_bytes,
        batch_rows=16,
    )


def read_part_lines(manifest: DataFrame) -> DataFrame:
    """Replace each folder ``uri`` with ``line_no, line`` rows from its ``part-`` files, read in file name order."""
    fs = TaskFileSystem()
    fields = pa.struct({"line_no": pa.int32(), "line": pa.binary()})

    def iter_lines(folder: str) -> Iterator[bytes]:
        for uri in sorted(
            entry for entry in fs.entries(folder) if entry.startswith(f"{folder}/part-")
        ):
            with fs.open(uri) as stream:
                yield from (line.removesuffix(b"\n") for line in stream)

    lines_df = flat_map_column(
        _repartition_manifest(manifest),
        "uri",
        fields,
        lambda folder: enumerate(iter_lines(folder), 1),
    )
    return lines_df.withColumn("line", col("line").cast("string"))


def read_json_records(manifest: DataFrame) -> DataFrame:
    """Replace the ``uri`` of each ``export_json_arrays`` file with ``record_no, record`` rows, read line by line."""
    fs = TaskFileSystem()
    fields = pa.struct({"record_no": pa.int32(), "record": pa.string()})
    records_df = flat_map_column(
        _repartition_manifest(manifest),
        "uri",
        fields,
        lambda uri: _iter_record_lines(fs, uri),
    )
    return records_df.withColumn("record", parse_json_record("record"))


def parse_json_record(column: str) -> Column:
    """Parse a JSON object into a map of field names to variants. Input that Spark cannot parse fails the job."""
    return from_json(column, "map<string, variant>", {"mode": "FAILFAST"})


def read_json_fields(manifest: DataFrame) -> DataFrame:
    """Like ``read_json_records``, but with one row per record and field, for files with a data-dependent schema.

    Each row has ``record_no, field_no, field`` and either ``text_value`` (strings and booleans) or ``number_value``.
    Field names and numeric literals may be any length. A malformed record fails the job with an error naming its file.
    """
    fs = TaskFileSystem()

    def iter_fields(uri: str) -> Iterator[tuple]:
        decode = json.JSONDecoder(object_pairs_hook=list, parse_int=float).decode
        for record_no, line in _iter_record_lines(fs, uri):
            try:
                record = decode(line.decode())
            except ValueError as exc:
                raise ValueError(f"record {record_no} of {uri} is not JSON") from exc
            for field_no, (field, value) in enumerate(record, 1):
                text = json.dumps(value) if isinstance(value, bool) else value
                yield record_no, field_no, field, *(
                    (None, value) if isinstance(value, float) else (text, None)
                )

    index_fields = dict.fromkeys(["record_no", "field_no"], pa.int32())
    fields = pa.struct(
        {
            **index_fields,
            "field": pa.string(),
            "text_value": pa.string(),
            "number_value": pa.float64(),
        }
    )
    return flat_map_column(_repartition_manifest(manifest), "uri", fields, iter_fields)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``uri`` of every file in a folder, including empty ones. Subfolders are walked in parallel."""
    folder, fs, fields = (
        qualify_path(spark, folder),
        TaskFileSystem(),
        pa.struct({"uri": pa.string()}),
    )
    seed_df = spark.range(1, numPartitions=1).selectExpr("id", "id AS top")
    entries_df = flat_map_column(
        seed_df, "top", fields, lambda _: zip(fs.entries(folder))
    )
    return flat_map_column(
        _repartition_manifest(entries_df),
        "uri",
        fields,
        lambda entry: zip(fs.walk(entry)),
    ).drop("id")


def _map_in_threads(
    func: Callable[[Any], Iterable[tuple]], values: Iterable, threads: int
) -> Iterator[list[tuple]]:
    """Apply ``func`` in a thread pool, preserving order. Prefetching is bounded because each value may be a whole file."""
    futures = deque()
    with ThreadPoolExecutor(threads) as pool:
        for value in values:
            futures.append(pool.submit(lambda arg: list(func(arg)), value))
            if len(futures) > 2 * threads:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)


def _iter_record_lines(fs: TaskFileSystem, uri: str) -> Iterator[tuple[int, bytes]]:
    with fs.open(uri) as lines:
        yield from enumerate(filter(None, (line.strip(b"[],\n") for line in lines)), 1)


def _repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition by ``uri``, since Spark would otherwise size tasks by the small manifest rather than by its files."""
    return manifest.repartition(
        manifest.sparkSession.sparkContext.defaultParallelism, "uri"
    )
