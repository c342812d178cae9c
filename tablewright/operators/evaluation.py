"""Model evaluation metrics. All are based on sums, so they benefit from map-side partial aggregation.

For pre-aggregated input, ``weight`` names the column holding the number of original rows that each row represents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, try_divide

from tablewright.workspace import materialize

# Binary confusion matrix cells, as (label, prediction) pairs.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def accuracy_metrics(label: str, weight: str = "1") -> list[Column]:
    """Return the ``n``, ``n_correct`` and ``accuracy`` aggregates for the ``prediction`` column."""
    n = _weighted_count_sql("true", weight)
    n_correct = _weighted_count_sql(f"`{label}` = prediction", weight)
    return [
        expr(f"{n} AS n"),
        expr(f"{n_correct} AS n_correct"),
        expr(f"try_divide({n_correct}, {n}) AS accuracy"),
    ]


def confusion_metrics(label: str, weight: str = "1") -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates for the ``prediction`` column."""
    return [
        expr(
            _weighted_count_sql(
                f"`{label}` = {actual} AND prediction = {predicted}", weight
            )
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def regression_metrics(label: str) -> list[Column]:
    """Return the ``n``, ``bias``, ``mae``, ``rmse`` and ``mape`` aggregates for the ``prediction_label`` column."""
    error = f"(prediction_label - `{label}`)"
    return [
        expr("count(*) AS n"),
        expr(f"avg({error}) AS bias"),
        expr(f"avg(abs({error})) AS mae"),
        expr(f"sqrt(avg({error} * {error})) AS rmse"),
        expr(f"avg(try_divide(abs({error}), `{label}`)) AS mape"),
    ]


def confusion_counts(
    scored_df: DataFrame, label: str, weight: str = "1", prediction: str = "prediction"
) -> DataFrame:
    """Return ``actual, predicted, n`` for every pair of classes found in either column, including zero counts.

    Classes may be numeric or strings. Null is treated as its own class, so ``n`` sums to the row count. The input
    is aggregated once, and the confusion matrix is built from those counts.
    """
    pair = array(col(f"`{label}`"), col(f"`{prediction}`"))
    grouped = scored_df.groupBy(pair[0].alias("actual"), pair[1].alias("predicted"))
    counts = materialize(
        grouped.agg(expr(f"{_weighted_count_sql('true', weight)} AS n"))
    )
    classes = counts.selectExpr(
        "explode(array(actual, predicted)) AS actual"
    ).distinct()
    zero_cells = classes.selectExpr(
        "collect_list(struct(actual AS predicted, 0L AS n))"
    ).scalar()
    zero_counts = classes.withColumn("columns", zero_cells).selectExpr(
        "actual", "inline(columns)"
    )
    return (
        counts.union(zero_counts)
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def with_shares(matrix: DataFrame) -> DataFrame:
    """Add the row-normalized ``actual_share`` and column-normalized ``predicted_share``; null if the total is zero.

    On the diagonal, these are recall and precision respectively.
    """
    totals = {
        axis: F.sum("n").over(Window.partitionBy(axis))
        for axis in ("actual", "predicted")
    }
    return matrix.withColumns(
        {f"{axis}_share": try_divide("n", total) for axis, total in totals.items()}
    )


def threshold_curve(scored_df: DataFrame, label: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision and recall at each ``probability`` threshold from 1% to 99%.

    Rows are binned in a single pass by the highest threshold they exceed, and the curve is built from those 100 bins.
    """
    rounded_percent = "rint(probability * 100)"
    bins = scored_df.groupBy(
        expr(
            f"int({rounded_percent}) - IF(probability > {rounded_percent} / 100, 0, 1) AS exceeds"
        )
    ).agg(
        expr(f"count_if(`{label}` = 1) AS positives"),
        expr(f"count_if(`{label}` = 0) AS negatives"),
    )
    cells = {
        "tp": ("positives", ">="),
        "fp": ("negatives", ">="),
        "fn": ("positives", "<"),
        "tn": ("negatives", "<"),
    }
    count_exprs = [
        f"aggregate(bands, 0L, (n, band) -> n + IF(band.exceeds {op} cutoff_percent, band.{count_col}, 0)) AS {name}"
        for name, (count_col, op) in cells.items()
    ]
    return (
        bins.selectExpr("collect_list(struct(*)) AS bands")
        .selectExpr("bands", "explode(sequence(1, 99)) AS cutoff_percent")
        .selectExpr("cutoff_percent", *count_exprs)
        .selectExpr(
            "*",
            "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, tp + fn) AS recall",
        )
    )


def _weighted_count_sql(condition: str, weight: str) -> str:
    return f"coalesce(sum({weight}) FILTER (WHERE {condition}), 0)"
