"""Helpers for building small test tables. All text in them is synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.workspace import materialize_as_table
from tests.support import ARROW_TYPES

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count row words at seed start ends shingles set position section block host score shard text_sha256"
    " signature pivot kept vector is_anchor pair"
).split()


def get_test_data_dir(scale="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_test_rows(name, scale="sf0.01"):
    return pq.read_table(f"{get_test_data_dir(scale)}/{name}.parquet").to_pylist()


def table(spark, rows, schema="doc_id BIGINT, text STRING"):
    """Build a DataFrame from ``rows``, with extra columns whose names collide with the operators' internal ones."""
    arrow_types = {**ARROW_TYPES, "ARRAY<DOUBLE>": pa.list_(pa.float64())}
    arrow_schema = pa.schema(
        (column, arrow_types[sql_type])
        for column, sql_type in map(str.split, schema.split(","))
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    df = materialize_as_table(spark.createDataFrame(arrow_table).coalesce(2))
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def random_words(seed, n, vocabulary_size=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary_size)}" for _ in range(n)]


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
