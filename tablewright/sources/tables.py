"""Input tables and their declared schemas. Table ``name`` is stored as the file or directory ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.workspace import measure

SCHEMAS = {
    "registrations": "registration_id BIGINT, market STRING, model STRING, units INT,"
    " registered_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ",
    "page_fetches": "page_id BIGINT, site STRING, page_kind STRING, url STRING,"
    " snapshot_ts TIMESTAMP_NTZ, status INT, html STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "workbooks": "file_id BIGINT, site STRING, saved_ts TIMESTAMP_NTZ, status INT, file_bytes BINARY",
    "sheet_cells": "book STRING, sheet STRING, row_no INT, col_no INT, cell_value STRING, cell_kind STRING",
    "deliveries": "delivery_id BIGINT, site STRING, file_path STRING, queued_ts TIMESTAMP_NTZ,"
    " file_bytes BINARY, primary_replies ARRAY<INT>, mirror_replies ARRAY<BOOLEAN>",
    "students": "student_id BIGINT, school STRING, recorded_ts TIMESTAMP_NTZ,"
    " attendance INT, assignment_scores INT, midterm_scores INT",
    "houses": "house_id BIGINT, district STRING, size_sqft INT, bedrooms INT, age_years INT,"
    " sale_price DOUBLE",
    "ledger_entries": "entry_id BIGINT, company_id STRING, order_number STRING, invoice_number STRING,"
    " unmatched BOOLEAN, posted_ts TIMESTAMP_NTZ",
    "order_lookups": "lookup_id BIGINT, order_number STRING, requested_ts TIMESTAMP_NTZ,"
    " status INT, body STRING, error_text STRING",
    "http_requests": "request_id BIGINT, parent_request_id BIGINT, ts TIMESTAMP_NTZ, service_name STRING,"
    " instance_addr STRING, http_method STRING, url_path STRING, duration_ms DOUBLE",
    "scrape_targets": "instance_addr STRING, job_name STRING",
    "scrape_payloads": "scrape_id BIGINT, instance_addr STRING, ts TIMESTAMP_NTZ, body STRING",
    "site_list": "site STRING, ranking_url STRING, front_url STRING, workbook_url STRING",
    "web_replies": "reply_id BIGINT, url STRING, since_ts TIMESTAMP_NTZ, status INT, content_type STRING,"
    " body_bytes BINARY",
    "styled_workbooks": "file_id BIGINT, site STRING, saved_ts TIMESTAMP_NTZ, status INT, file_bytes BINARY",
}

_SMALL_TABLE_BYTES_PER_CORE = 32 * 2**20
_TABLES_PARSED_WITH_DUPLICATES = ("page_fetches",)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows cost far more to parse than to shuffle, repartitioning it if needed."""
    return repartition_for_parsing(read_table(spark, data_dir, name), data_dir, name)


def repartition_for_parsing(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a table across all cores if its files are too few and too small to give each core a task.

    A table that already has enough parallelism is not shuffled. Rows are hash-partitioned by id (the first column),
    so a later join can reuse the partitioning. Tables parsed with their duplicates use round-robin to avoid skew.
    """
    spark = df.sparkSession
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_files, n_bytes = measure(spark, table_path(data_dir, name))
    if n_files >= n_cores or n_bytes >= n_cores * _SMALL_TABLE_BYTES_PER_CORE:
        return df
    return (
        df.repartition(n_cores)
        if name in _TABLES_PARSED_WITH_DUPLICATES
        else df.repartition(n_cores, df.columns[0])
    )
