"""Instance availability based on scrape results. A scrape is up if it returned a body, even an empty one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.functions.dates import floor_to_minutes


def get_scrape_results(payloads: DataFrame) -> DataFrame:
    """Return deduplicated scrapes, with the body replaced by an ``up`` flag."""
    return payloads.selectExpr(
        "instance_addr", "ts", "scrape_id", "body IS NOT NULL AS up"
    ).distinct()


def summarize_availability(scrapes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return scrape counts and current state for every target, including scraped instances not in ``targets``."""
    instance_stats = scrapes.groupBy("instance_addr").agg(
        expr("count(*) AS n_scrapes"),
        expr("count_if(up) AS n_up"),
        expr("max(ts) FILTER (WHERE up) AS last_up_ts"),
        expr("max(struct(ts, scrape_id, up)).up AS up_now"),
    )
    return (
        targets.distinct()
        .join(instance_stats, "instance_addr", "full")
        .selectExpr(
            "instance_addr",
            "job_name",
            "coalesce(n_scrapes, 0) AS n_scrapes",
            "coalesce(n_up, 0) AS n_up",
            "n_up / n_scrapes AS up_ratio",
            "last_up_ts",
            "CASE WHEN up_now THEN 'up' WHEN NOT up_now THEN 'down' ELSE 'never_scraped' END AS state",
        )
    )


def find_outages(scrapes: DataFrame) -> DataFrame:
    """Return each run of consecutive failed scrapes per instance, with its recovery time.

    Runs are first computed within each minute. Only those touching a minute boundary (at most two per minute) are
    then merged across minutes, so no single task has to sort all scrapes of a high-volume instance.
    """
    scrape_segments = scrapes.withColumn(
        "minute", floor_to_minutes("ts", 1)
    ).selectExpr(
        "instance_addr",
        "minute",
        "struct(ts, scrape_id) AS start",
        "IF(up, 0, 1) AS n_failed",
        "IF(up, ts, NULL) AS recovered_ts",
    )
    interior_minute = expr(
        "IF(n_ended_before > 0 AND recovered_ts IS NOT NULL, minute, NULL)"
    )
    segments = (
        _merge_failure_runs(scrape_segments)
        .withColumn("minute", interior_minute)
        .filter("minute IS NULL OR n_failed > 0")
    )
    return (
        _merge_failure_runs(segments)
        .filter("n_failed > 0")
        .selectExpr(
            "start.scrape_id AS first_scrape_id",
            "instance_addr",
            "start.ts AS start_ts",
            "recovered_ts",
            "n_failed",
            "(recovered_ts - start.ts) div INTERVAL 1 SECOND AS seconds_down",
        )
    )


def _merge_failure_runs(segments: DataFrame) -> DataFrame:
    """Merge consecutive segments up to and including the first one with a ``recovered_ts`` (gaps and islands)."""
    window_spec = "PARTITION BY instance_addr, minute ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        segments.withColumn(
            "n_ended_before", expr(f"count(recovered_ts) OVER ({window_spec})")
        )
        .groupBy("instance_addr", "minute", "n_ended_before")
        .agg(
            expr("min(start) AS start"),
            expr("sum(n_failed) AS n_failed"),
            expr("max(recovered_ts) AS recovered_ts"),
        )
    )
