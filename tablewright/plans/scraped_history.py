"""Monthly leaderboard history built from each site's stored ranking pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import month_lists
from tablewright.operators.site_pages import FETCH_ORDER, get_rejected_pages
from tablewright.session import run_concurrently
from tablewright.sinks.tables import StoredTable, replace_groups, replace_snapshot
from tablewright.sources.page_batches import small_batches
from tablewright.sources.tables import read_for_parsing
from tablewright.workspace import materialize, resolve_output_folder


def site_history(spark: SparkSession, out: str) -> StoredTable:
    """Return the history table of monthly leaderboards per site, with the source page of each."""
    schema = (
        "site STRING, period DATE, pos INT, model STRING, sales_text STRING, sales BIGINT,"
        " page_id BIGINT, snapshot_ts TIMESTAMP_NTZ"
    )
    return StoredTable(spark, out, "site_history", schema, ["period"])


def upsert_month_lists(
    fetches: DataFrame, history: StoredTable, quarantine_table: str = "quarantine"
) -> None:
    """Upsert the latest leaderboard per site and month unless the stored one is newer, and log rejected pages."""
    with small_batches(fetches.sparkSession):
        parsed_lists = materialize(month_lists.read_lists(fetches))
    run_concurrently(
        history.spark,
        lambda: replace_groups(
            history,
            month_lists.build_history_rows(parsed_lists),
            ["site", "period"],
            FETCH_ORDER,
        ),
        lambda: replace_snapshot(
            get_rejected_pages(parsed_lists), history.root, quarantine_table
        ),
    )


def leaderboard_history_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load all ranking pages into ``site_history``, keeping the latest snapshot for each site and month.

    Unusable pages and empty leaderboards go to ``quarantine`` with a rejection reason. The load is idempotent.
    """
    history = site_history(spark, resolve_output_folder(spark, out))
    upsert_month_lists(_read_fetches(spark, data_dir), history)
    return history.read().select(
        "site",
        "period",
        "pos",
        "model",
        "sales_text",
        "sales",
        "page_id",
        "snapshot_ts",
    )


def month_list_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the fixed row range of each usable ranking page contains a complete, ordered top 20."""
    return month_lists.compute_list_quality_checks(
        month_lists.read_lists(_read_fetches(spark, data_dir))
    )


def month_slot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily runs to compute the final state of each site's Data sheet.

    A new year overwrites the same calendar month, even with blank values.
    """
    return month_lists.compute_final_month_slots(_read_fetches(spark, data_dir))


def combined_site_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a combined top 20 per month across all sites, with each model's share of that month's sales."""
    return month_lists.combine_site_lists(_read_fetches(spark, data_dir))


def snapshot_sales_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily registrations per model from the differences between consecutive month-to-date snapshots."""
    return month_lists.compute_daily_increments(
        month_lists.read_lists(_read_fetches(spark, data_dir))
    )


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "page_fetches")
