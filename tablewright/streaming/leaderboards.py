"""Leaderboards that are updated incrementally as source data arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.leaderboards import (
    LEADERBOARD_COLUMNS,
    LEADERBOARD_KEY,
    clean_registrations,
    rank_top_models,
)
from tablewright.plans.scraped_history import upsert_month_lists, site_history
from tablewright.sinks.tables import StoredTable
from tablewright.sources.tables import repartition_for_parsing
from tablewright.streaming.arrivals import (
    upsert_totals,
    get_dedup_log,
    deduplicate_batch,
)
from tablewright.streaming.feeds import (
    BATCH_BYTES,
    consume,
    read_table_stream_in_batches,
)
from tablewright.workspace import resolve_output_folder

_SALES_SCHEMA = "market STRING, period DATE, model STRING, sales BIGINT"


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert ranking pages into ``site_history``, keeping the latest page per month regardless of arrival order.

    Invalid pages and empty lists are written to ``quarantine``.
    """
    out = resolve_output_folder(spark, out)

    def process_batch(fetches: DataFrame, batch_id: int) -> None:
        upsert_month_lists(
            fetches,
            site_history(fetches.sparkSession, out),
            f"quarantine/batch_id={batch_id}",
        )

    stream_df = read_table_stream_in_batches(
        spark, data_dir, "page_fetches", out, "snapshot_ts", batches, batch_bytes
    )
    consume(
        repartition_for_parsing(stream_df, data_dir, "page_fetches").filter(
            "page_kind = 'ranking'"
        ),
        out,
        process_batch,
    )
    return (
        site_history(spark, out)
        .read()
        .select("site", "period", "pos", "model", "sales", "page_id", "snapshot_ts")
    )


def leaderboard_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain each market's monthly top 20 in ``board`` from the registration stream.

    ``model_totals`` stores the sales of all models, because a withdrawal can move an unranked model into the top 20.
    """
    out = resolve_output_folder(spark, out)
    stream_df = read_table_stream_in_batches(
        spark, data_dir, "registrations", out, "received_ts", batches, batch_bytes
    )
    consume(
        stream_df.drop("received_ts"), out, partial(_process_registration_batch, out)
    )
    return (
        _get_leaderboard_table(spark, out)
        .read()
        .filter("pos IS NOT NULL")
        .select(*LEADERBOARD_COLUMNS)
    )


def _process_registration_batch(out: str, batch: DataFrame, batch_id: int) -> None:
    """Add a batch's new registrations to the monthly totals and re-rank the affected months."""
    spark = batch.sparkSession
    dedup_log = get_dedup_log(
        spark,
        out,
        "seen_registrations",
        f"registration_id BIGINT, {_SALES_SCHEMA}",
        "period",
    )
    cleaned = clean_registrations(batch).selectExpr(
        "registration_id", *LEADERBOARD_KEY, "model", "bigint(units) AS sales"
    )
    new_registrations, periods = deduplicate_batch(
        dedup_log, cleaned, "registration_id", batch_id
    )
    if periods:
        totals = StoredTable(
            spark, out, "model_totals", f"{_SALES_SCHEMA}, batch_id BIGINT", ["period"]
        )
        upsert_totals(
            totals,
            new_registrations,
            batch_id,
            [*LEADERBOARD_KEY, "model"],
            ["sales"],
            partitions=periods,
        )
        _get_leaderboard_table(spark, out).overwrite(
            rank_top_models(totals.read(periods))
        )


def _get_leaderboard_table(spark: SparkSession, out: str) -> StoredTable:
    return StoredTable(spark, out, "board", f"{_SALES_SCHEMA}, pos INT", ["period"])
