"""Build feature tables and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

WEIGHT_COLUMN = "n_rows"


def meets_all_minimums(minimums: Mapping[str, float]) -> Column:
    """Return a label of 1 if every column meets its minimum, otherwise 0. Nulls never meet a minimum."""
    condition = " AND ".join(
        f"`{name}` >= {minimum!r}" for name, minimum in minimums.items()
    )
    return expr(f"IF({condition}, 1, 0)")


def select_features(
    df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keys``, the features in the order the model expects, and the label."""
    return df.select(*keys, *features, label)


def aggregate_weighted_rows(
    df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct combination of keys, features and label, weighted by its row count.

    A weighted fit on the result is equivalent to a fit on the original rows. Low-cardinality features bound the
    result's size, so the table is scanned once and the cost of a solver iteration is independent of the input size.
    """
    return df.groupBy(*keys, *features, label).agg(count("*").alias(WEIGHT_COLUMN))
