"""Helpers for reading, writing and comparing small tables without Spark."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<INT>": pa.list_(pa.int32()),
    "ARRAY<BOOLEAN>": pa.list_(pa.bool_()),
}


def write_table(data_dir, table_name, rows, part=None):
    """Write tuples as a Parquet input table. If ``part`` is given, add a part file to the table's directory instead."""
    schema = pa.schema(
        (column, ARROW_TYPES[data_type])
        for column, data_type in map(str.split, SCHEMAS[table_name].split(","))
    )
    path = Path(data_dir) / f"{table_name}.parquet"
    if part is not None:
        path.mkdir(parents=True, exist_ok=True)
        path /= f"{part}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        temp_path,
    )
    temp_path.replace(path)
    return str(data_dir)


def read_input_rows(data_dir, table_name):
    """Read an input table as dictionaries, deduplicated on its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list({row[table.column_names[0]]: row for row in table.to_pylist()}.values())


def read_stored_rows(output_dir, table_name, *columns):
    """Read the given columns of a job's output table as tuples."""
    return [
        tuple(row[column] for column in columns)
        for row in pq.read_table(f"{output_dir}/{table_name}").to_pylist()
    ]


def read_files_recursively(directory):
    """Return the contents of every file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            path_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(path_pattern)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, expected)


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or list matches a list of tuples, ignoring row order and with a tolerance for floats."""
    rows = actual if isinstance(actual, list) else actual.collect()
    actual, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def with_call_logging(log_path, func, format_call):
    """Wrap ``func`` so that each call, from any process, appends a line to a log file."""

    def wrapper(*args):
        with open(log_path, "a") as log_file:
            log_file.write(f"{format_call(*args)}\n")
        return func(*args)

    return wrapper


def get_final_plan(df):
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
