"""Build monthly sales leaderboards from registrations and track them over time.

A leaderboard is the set of ``market, period, pos, model, sales`` rows for one market and month. A market has at
most ``LEADERBOARD_SIZE`` rows per month regardless of registration volume, so windows can safely partition by market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr

from tablewright.functions.dates import MONTH_NAMES, month_start
from tablewright.functions.text import strip_text
from tablewright.operators.ordering import top_n

LEADERBOARD_SIZE = 20
LEADERBOARD_KEY = ("market", "period")
LEADERBOARD_COLUMNS = ("market", "period", "pos", "model", "sales")

_MODEL_HISTORY_WINDOW = "OVER (PARTITION BY market, model ORDER BY period)"


def leaderboard_sort_order() -> list[Column]:
    """Return the leaderboard sort order: sales descending, with ties broken by model name."""
    return [desc("sales"), asc("model")]


def clean_registrations(registrations: DataFrame) -> DataFrame:
    """Trim ``model``, add ``period``, and drop rows missing a model, units or timestamp. Duplicates are kept."""
    return (
        registrations.filter("units IS NOT NULL AND registered_ts IS NOT NULL")
        .withColumns(
            {"model": strip_text("model"), "period": month_start("registered_ts")}
        )
        .filter("model <> ''")
    )


def aggregate_monthly_sales(registrations: DataFrame) -> DataFrame:
    """Deduplicate cleaned registrations and sum units per market, month and model, net of withdrawals."""
    deduplicated = registrations.select(
        "registration_id", *LEADERBOARD_KEY, "model", "units"
    ).distinct()
    return deduplicated.groupBy(*LEADERBOARD_KEY, "model").agg(
        expr("sum(units) AS sales")
    )


def rank_top_models(sales: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the ``n`` best-selling models for each market and month.

    A model without positive sales is unranked and has a null ``pos``. Its row is kept so that tables updated in
    place can detect a short or empty leaderboard.
    """
    ranked = top_n(sales, LEADERBOARD_KEY, leaderboard_sort_order(), n)
    return ranked.withColumn("pos", expr("IF(sales > 0, pos, NULL)")).select(
        *LEADERBOARD_COLUMNS
    )


def pivot_months(leaderboards: DataFrame) -> DataFrame:
    """Pivot to one row per market, year and position, with a model and a sales column for each month."""
    month_columns = [
        expr(
            f"max({column}) FILTER (WHERE month(period) = {month_number}) AS {month_name.lower()}_{column}"
        )
        for month_number, month_name in enumerate(MONTH_NAMES, 1)
        for column in ("model", "sales")
    ]
    return leaderboards.groupBy("market", expr("year(period) AS year"), "pos").agg(
        *month_columns
    )


def with_previous_pos(leaderboards: DataFrame) -> DataFrame:
    """Add ``previous_pos``, the model's position in the previous calendar month, or null if it was unranked."""
    return leaderboards.selectExpr(
        "*",
        f"IF(lag(period) {_MODEL_HISTORY_WINDOW} = add_months(period, -1), lag(pos) {_MODEL_HISTORY_WINDOW}, NULL) AS previous_pos",
    )


def compute_rank_movements(leaderboards: DataFrame) -> DataFrame:
    """Compare each leaderboard with the previous calendar month's and classify each model's rank movement."""
    with_month_offsets = leaderboards.repartition("market").selectExpr(
        "*", "explode(array(0, 1)) AS months_later"
    )
    paired = with_month_offsets.groupBy(
        "market", expr("add_months(period, months_later) AS period"), "model"
    ).agg(
        expr("max(pos) FILTER (WHERE months_later = 0) AS pos"),
        expr("max(pos) FILTER (WHERE months_later = 1) AS previous_pos"),
        expr("max(sales) FILTER (WHERE months_later = 0) AS sales"),
        expr("max(sales) FILTER (WHERE months_later = 1) AS previous_sales"),
    )
    movements = paired.selectExpr(
        "*",
        f"""CASE WHEN pos IS NULL THEN 'dropped'
                 WHEN count(pos) {_MODEL_HISTORY_WINDOW} = 1 THEN 'new'
                 WHEN previous_pos IS NULL THEN 'returned'
                 WHEN pos < previous_pos THEN 'up'
                 WHEN pos > previous_pos THEN 'down'
                 ELSE 'same' END AS movement""",
        "count(pos) OVER (PARTITION BY market, period) > 0 AS has_list",
    )
    return movements.filter("has_list").drop("has_list")


def compute_streaks(leaderboards: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive months that a model spent on its market's leaderboard."""
    with_streak_key = leaderboards.selectExpr(
        "*", f"add_months(period, -row_number() {_MODEL_HISTORY_WINDOW}) AS streak"
    )
    streaks = with_streak_key.groupBy("market", "model", "streak").agg(
        expr("min(period) AS first_period"),
        expr("max(period) AS last_period"),
        expr("int(count(*)) AS n_months"),
        expr("min(pos) AS best_pos"),
        expr("int(count_if(pos = 1)) AS months_first"),
        expr("sum(sales) AS sales"),
    )
    return streaks.drop("streak")


def compute_totals_to_date(registrations: DataFrame) -> DataFrame:
    """Sum each model's cleaned registration units as of the latest date in the feed.

    Totals cover that day, month to date, the previous month, year to date and all time.
    """
    dated = registrations.selectExpr(
        "registration_id", "market", "model", "units", "date(registered_ts) AS day"
    )
    with_as_of = dated.distinct().withColumn("as_of", dated.agg(F.max("day")).scalar())
    period_filters = {
        "today": "day = as_of",
        "this_month": "day >= trunc(as_of, 'month')",
        "last_month": "trunc(day, 'month') = add_months(trunc(as_of, 'month'), -1)",
        "this_year": "year(day) = year(as_of)",
        "all_time": "true",
    }
    totals = [
        expr(f"sum(IF({condition}, units, 0)) AS {name}")
        for name, condition in period_filters.items()
    ]
    return with_as_of.groupBy("market", "model", "as_of").agg(*totals)


def find_frequent_models(
    registrations: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the models that appear in more than ``min_share`` of a month's rows, using a fixed-size sketch.

    The estimation error is below 10% of ``min_share``, so the threshold is lowered by 10% to avoid false negatives.
    """
    threshold = 0.9 * min_share
    models = registrations.select(
        month_start("registered_ts").alias("period"), strip_text("model").alias("model")
    )
    sketches = (
        models.filter("period IS NOT NULL AND model <> ''")
        .groupBy("period")
        .agg(
            expr(
                f"approx_top_k(model, {int(2 / min_share)}, {int(40 / min_share)}) AS frequent"
            ),
            expr("count(*) AS period_rows"),
        )
    )
    estimates = sketches.selectExpr(
        "period", "inline(frequent) AS (model, estimate)", "period_rows"
    )
    return estimates.filter(f"estimate > {threshold!r} * period_rows")
