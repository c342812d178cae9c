"""Reads and writes Parquet datasets bucketed by id, so that a join on the id shuffles only the other side."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.text import sql_string_literal
from tablewright.workspace import qualify_path, glob_paths, write_text_file


def write_by_id(rows: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write rows to a new path, with one sorted file per bucket. Input already bucketed this way is not shuffled.

    The output is readable as plain Parquet. A marker file records the number of buckets for ``read_by_id``.
    """
    spark = rows.sparkSession
    with _temporary_table_name(spark) as table:
        writer = (
            rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        writer.saveAsTable(table, "parquet", path=qualify_path(spark, path))
    write_text_file(spark, f"{path}/_buckets_{n_buckets}", "")


def read_by_id(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a Parquet dataset, preserving its bucketing if it was written by ``write_by_id``."""
    df = spark.read.parquet(path)
    markers = glob_paths(spark, f"{path}/_buckets_*")
    if not markers:
        return df
    enable_sorted_bucket_scan(spark)
    with _temporary_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key})"
            f" INTO {int(markers[0].rpartition('_')[2])} BUCKETS LOCATION {sql_string_literal(qualify_path(spark, path))}"
        )
        return spark.table(table)


def enable_sorted_bucket_scan(spark: SparkSession) -> None:
    """Let sort-merge joins skip the sort when each bucket is a single sorted file."""
    spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. These tables are external, so dropping them keeps the files.
    """
    table = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
