"""Column-level summary statistics for data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx

from tablewright.operators.ordering import with_row_number
from tablewright.operators.quantiles import summarize_counts

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each column's finite values.

    The table is scanned once, and only its distinct values are shuffled. With ``exact=False`` only partial
    aggregates are shuffled, and quartiles have a rank error of up to 0.1%.
    """
    finite_value_expr = (
        "IF(abs(double(value)) < double('inf'), double(value), NULL) AS value"
    )
    # An all-null row affects no statistic, but ensures every column appears in the result when the table is empty.
    padded = df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    values = _unpivot_columns(padded, columns).selectExpr(
        "column_name", finite_value_expr
    )
    if exact:
        summary = summarize_counts(
            values.groupBy("column_name", "value").count(), "column_name", QUARTILES
        )
    else:
        approx_quartiles = percentile_approx("value", list(QUARTILES.values()), 1000)
        summary = values.groupBy("column_name").agg(
            expr("count(value) AS n"),
            expr("avg(value) AS mean"),
            expr("stddev_samp(value) AS std"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            *(approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    return summary.select(
        "column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value in the given numeric columns, ranked in ``pos`` by descending frequency."""
    values = _unpivot_columns(df, columns).filter("value IS NOT NULL")
    counts = values.groupBy("column_name", "value").agg(expr("count(*) AS n"))
    return with_row_number(
        counts, ["column_name"], expr("struct(-n, floor(value / 65536))"), ["value"]
    )


def compute_table_shape(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of rows and non-key columns for each group."""
    return (
        df.groupBy(*keys)
        .agg(expr("count(*) AS n_rows"))
        .withColumn("n_cols", lit(len(df.columns) - len(keys)))
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", "value")
