"""Join, filter and deduplicate by id, for tables whose rows are large and expensive to shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, max_by, struct, to_json

from tablewright.operators.joins import MOST_IDS_TO_BROADCAST, filter_by_ids
from tablewright.workspace import materialize_as_table


def join_narrow(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join a materialized table of a few numeric columns, by broadcast if its row count is small, else by shuffle."""
    can_broadcast = lookup.count() <= MOST_IDS_TO_BROADCAST
    return rows.join(broadcast(lookup) if can_broadcast else lookup, key, how)


def exclude_ids(rows: DataFrame, excluded_ids: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose numeric ``key`` is not in ``excluded_ids``, which is evaluated only once."""
    filtered = join_narrow(
        rows, materialize_as_table(excluded_ids.select(key)), key, "left_anti"
    )
    return filtered.select(rows["*"])


def deduplicate_by_id(rows: DataFrame, key: str, content: str) -> DataFrame:
    """Return one row per non-null ``key``, keeping the duplicate whose ``content`` sorts last.

    Ids are counted first so that only rows with duplicate keys are shuffled.
    """
    valid_rows = rows.filter(col(key).isNotNull())
    duplicate_ids = materialize_as_table(
        valid_rows.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_ids.isEmpty():
        return valid_rows
    duplicates = filter_by_ids(
        valid_rows.select(key, content, struct("*").alias("row")), duplicate_ids, key
    )
    deduplicated = duplicates.groupBy(key).agg(
        max_by("row", struct(content, to_json("row"))).alias("row")
    )
    return exclude_ids(valid_rows, duplicate_ids, key).union(
        deduplicated.select("row.*")
    )
