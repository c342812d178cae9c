"""Leaderboards of car models, computed from the registration feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, to_json, year

from tablewright.functions.dates import month_name
from tablewright.functions.paths import json_file_name
from tablewright.operators import leaderboards
from tablewright.operators.leaderboards import (
    LEADERBOARD_COLUMNS,
    LEADERBOARD_KEY,
    LEADERBOARD_SIZE,
)
from tablewright.session import run_concurrently
from tablewright.sinks.json_files import export_json_arrays
from tablewright.sinks.json_lines import export_json_lines, read_json_lines
from tablewright.sinks.tables import StoredTable, replace_groups, replace_snapshot
from tablewright.sources.files import parse_json_record, read_json_records
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize, resolve_output_folder


def top_n_per_period(
    spark: SparkSession, data_dir: str, *, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` models by registrations for each market and month."""
    sales = leaderboards.aggregate_monthly_sales(_read_registrations(spark, data_dir))
    return leaderboards.rank_top_models(sales, n).filter("pos IS NOT NULL")


def month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot leaderboards to the published yearly layout: one row per rank, with model and sales columns per month."""
    return leaderboards.pivot_months(top_n_per_period(spark, data_dir))


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's month-over-month rank change per market, including leaderboard entries and exits."""
    return leaderboards.compute_rank_movements(top_n_per_period(spark, data_dir))


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's streaks of consecutive months on its market's leaderboard."""
    return leaderboards.compute_streaks(top_n_per_period(spark, data_dir))


def today_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's registration totals for today, this month, last month, this year and all time."""
    return leaderboards.compute_totals_to_date(_read_registrations(spark, data_dir))


def top_models_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which models account for more than 1% of a month's rows in the raw feed, across all markets."""
    return leaderboards.find_frequent_models(
        read_table(spark, data_dir, "registrations")
    )


def market_history(spark: SparkSession, out: str) -> StoredTable:
    """Return the history table of monthly leaderboards per market, with the number of the load that wrote each."""
    schema = (
        "market STRING, period DATE, pos INT, model STRING, sales BIGINT, load_no INT"
    )
    return StoredTable(spark, out, "market_history", schema, ["period"])


def upsert_leaderboards(
    registrations: DataFrame,
    history: StoredTable,
    load_no: int,
    since: date | None = None,
) -> None:
    """Recompute each leaderboard with a registration received on or after ``since``, leaving the others unchanged.

    Expects cleaned registrations. Rows before the earliest affected month are not reread. If a recomputed
    leaderboard is empty, the stored version is kept and its key is logged in ``empty_lists``.
    """
    if since is None:
        recomputed = leaderboards.rank_top_models(
            leaderboards.aggregate_monthly_sales(registrations)
        )
    else:
        affected_keys = (
            registrations.filter(col("received_ts") >= lit(since))
            .select(*LEADERBOARD_KEY)
            .distinct()
        )
        (earliest_period,) = affected_keys.agg(F.min("period")).first()
        recent_sales = leaderboards.aggregate_monthly_sales(
            registrations.filter(col("registered_ts") >= lit(earliest_period))
        )
        recomputed = leaderboards.rank_top_models(recent_sales).join(
            affected_keys, list(LEADERBOARD_KEY)
        )
    rankings = materialize(recomputed)
    empty_leaderboards = (
        rankings.groupBy(*LEADERBOARD_KEY)
        .agg(expr("max(sales) AS best_sales"))
        .filter("best_sales <= 0")
    )
    ranked_rows = rankings.filter("pos IS NOT NULL").withColumn("load_no", lit(load_no))
    run_concurrently(
        history.spark,
        lambda: replace_groups(
            history, ranked_rows, LEADERBOARD_KEY, newest_by=["load_no"]
        ),
        lambda: replace_snapshot(
            empty_leaderboards, history.root, f"empty_lists/load_no={load_no}"
        ),
    )


def upsert_period(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    since: date = date(2025, 1, 1),
) -> DataFrame:
    """Load leaderboards from registrations received before ``since``, then incrementally upsert the later ones."""
    history = market_history(spark, resolve_output_folder(spark, out))
    registrations = _read_registrations(spark, data_dir)
    upsert_leaderboards(
        registrations.filter(col("received_ts") < lit(since)), history, load_no=1
    )
    upsert_leaderboards(registrations, history, load_no=2, since=since)
    return history.read().select(*LEADERBOARD_COLUMNS, "load_no")


def export_json_records(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    as_lines: bool = False,
) -> DataFrame:
    """Export each leaderboard to ``json/<market>/<month>-<year>.json`` for a website, and read the files back.

    With ``as_lines``, write to ``json_lines`` instead, for use by other data tools. The returned rows are the same.
    """
    out = resolve_output_folder(spark, out)
    record = expr(
        "struct(pos AS Rank, model AS Model, sales AS Sales, previous_pos AS Previous)"
    )
    records = leaderboards.with_previous_pos(top_n_per_period(spark, data_dir)).select(
        expr("market AS site"),
        json_file_name(concat_ws("-", month_name("period"), year("period"))).alias(
            "file_name"
        ),
        expr("pos AS record_no"),
        to_json(record, {"ignoreNullFields": "false"}).alias("record"),
    )
    if as_lines:
        export_json_lines(records, ["site", "file_name"], out)
        exported = read_json_lines(spark, out).withColumn(
            "record", parse_json_record("record")
        )
    else:
        exported = read_json_records(export_json_arrays(records, out))
    return exported.selectExpr(
        "site AS market",
        "file_name",
        "record_no",
        "int(record['Rank']) AS pos",
        "string(record['Model']) AS model",
        "bigint(record['Sales']) AS sales",
        "int(record['Previous']) AS previous_pos",
        "size(record) AS n_fields",
    )


def _read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.clean_registrations(
        read_table(spark, data_dir, "registrations")
    )
