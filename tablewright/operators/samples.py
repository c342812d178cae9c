"""Parse and aggregate samples from scraped metrics text. A series is identified by its metric name and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    explode,
    expr,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tablewright.functions import metrics_text
from tablewright.functions.dates import floor_to_minutes
from tablewright.functions.text import NUMBER_PATTERN, matches_fully
from tablewright.operators.joins import join_summary
from tablewright.operators.ordering import newest, with_previous_row

SERIES_KEY = ("metric", "labels")
SAMPLE_ORDER = ("ts", "scrape_id", "line_no")
SAMPLE_COLUMNS = (
    "scrape_id",
    "job_name",
    "line_no",
    "ts",
    "metric",
    "labels",
    "sample_value",
)


def with_job_name(payloads: DataFrame, targets: DataFrame) -> DataFrame:
    """Left-join payloads that have a body to their targets, giving one row per ``job_name`` (null if unmatched)."""
    return join_summary(
        payloads.filter("body IS NOT NULL"), targets.distinct(), ["instance_addr"]
    )


def parse_samples(job_payloads: DataFrame) -> DataFrame:
    """Return one sample per well-formed line and job, with ``job`` and ``instance`` labels added."""
    lines = _explode_payload_lines(job_payloads.filter("job_name IS NOT NULL"))
    return (
        lines.filter("is_sample")
        .withColumns(_sample_field_columns())
        .select(*SAMPLE_COLUMNS)
    )


def stream_series_updates(payloads: DataFrame) -> DataFrame:
    """Emit the latest sample of a series whenever a micro-batch contains a newer one. Use with update output mode.

    The state store holds one row per instance and ``series`` (the metric name plus its sorted scraped labels).
    ``add_target_labels`` joins the jobs downstream, so the targets can change while the stream is running.
    """
    # Lines are only parsed when job_name is non-null, so use a placeholder.
    lines = _explode_payload_lines(
        payloads.filter("body IS NOT NULL").withColumn("job_name", lit(""))
    ).filter("is_sample")
    series = concat(
        metrics_text.metric_name("line"),
        expr("'{' || array_join(sort_array(own.text), ',') || '}'"),
    )
    # In a stream this is the batch timestamp, which is stable on replay. Negating it breaks ties by earliest arrival.
    arrival_priority = -unix_micros(current_timestamp())
    sample = struct(
        *SAMPLE_ORDER,
        "earliness",
        metrics_text.sample_value("line").alias("sample_value"),
    )
    keyed_lines = lines.withColumns({"series": series, "earliness": arrival_priority})
    latest = keyed_lines.groupBy("instance_addr", "series").agg(
        F.max(sample).alias("newest")
    )
    updated = latest.filter(col("newest.earliness") == arrival_priority)
    return updated.select("instance_addr", "series", "newest.*").drop("earliness")


def add_target_labels(series: DataFrame, targets: DataFrame) -> DataFrame:
    """Convert ``stream_series_updates`` rows to samples with ``instance_addr``, one per job targeting the instance."""
    joined = join_summary(series, targets.distinct(), ["instance_addr"], "inner")
    parsed = joined.withColumns(
        {"own": metrics_text.parse_labels("series"), "added": _target_labels()}
    )
    key_columns = {
        "metric": metrics_text.metric_name("series"),
        "labels": metrics_text.format_series_labels("own", "added"),
    }
    return parsed.withColumns(key_columns).select(*SAMPLE_COLUMNS, "instance_addr")


def parse_and_validate_lines(job_payloads: DataFrame) -> DataFrame:
    """Parse payloads in a single pass into valid samples and rejected ``text`` with a ``reason``.

    Malformed lines are rejected individually. A payload whose instance belongs to no job is rejected as a whole.
    """
    lines = _explode_payload_lines(job_payloads).withColumn(
        "is_sample", explode(array("is_sample"))
    )
    reason_expr = "CASE WHEN job_name IS NULL THEN 'unlisted_instance' WHEN NOT is_sample THEN 'malformed_line' END"
    sample_fields = {
        name: when(isnull("reason"), column)
        for name, column in _sample_field_columns().items()
    }
    parsed = lines.withColumn("reason", expr(reason_expr)).withColumns(sample_fields)
    return parsed.selectExpr(
        *SAMPLE_COLUMNS,
        "instance_addr",
        "IF(reason IS NULL, NULL, line) AS text",
        "reason",
    )


def accepted(lines: DataFrame) -> DataFrame:
    """Return the samples that passed validation."""
    return lines.filter("reason IS NULL").select(*SAMPLE_COLUMNS)


def rejected(lines: DataFrame) -> DataFrame:
    """Return the lines and payloads that failed validation, deduplicated across jobs that share an instance."""
    invalid_lines = lines.filter("reason IS NOT NULL").dropDuplicates(
        ["scrape_id", "line_no"]
    )
    return invalid_lines.select(
        "scrape_id", "instance_addr", "ts", "line_no", "text", "reason"
    )


def current_values(samples: DataFrame) -> DataFrame:
    """Return the latest sample for each series."""
    return newest(samples, SERIES_KEY, SAMPLE_ORDER)


def compute_hourly_increases(samples: DataFrame) -> DataFrame:
    """Compute the hourly increase of each counter. A decrease is treated as a counter reset to 0."""
    counters = samples.filter(
        "endswith(metric, '_total') AND abs(sample_value) < double('inf')"
    ).drop("job_name")
    with_previous = with_previous_row(
        counters, SERIES_KEY, SAMPLE_ORDER, floor_to_minutes("ts", 1), ["sample_value"]
    )
    is_reset_expr = "sample_value < previous.sample_value"
    return with_previous.groupBy(
        *SERIES_KEY, floor_to_minutes("ts", 60).alias("hour_start")
    ).agg(
        expr("count(*) AS n_samples"),
        expr(f"count_if({is_reset_expr}) AS n_resets"),
        expr(
            f"coalesce(sum(sample_value - IF({is_reset_expr}, 0, previous.sample_value)), 0) AS increase"
        ),
    )


def compute_histogram_quantiles(
    buckets: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute percentiles per key by interpolating within cumulative histogram buckets summed across instances."""
    upper_bound = metrics_text.label_value("labels", "le")
    cumulative_counts = (
        buckets.filter(
            matches_fully(upper_bound, rf"\+Inf|{NUMBER_PATTERN}")
            & expr("abs(sample_value) < double('inf')")
        )
        .groupBy(*keys, upper_bound.cast("double").alias("le"))
        .agg(expr("sum(sample_value) AS upto"))
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    candidate_buckets = (
        cumulative_counts.selectExpr(
            "*",
            f"lag(le, 1, 0) OVER ({partition_clause} ORDER BY le) AS lo",
            f"lag(upto, 1, 0) OVER ({partition_clause} ORDER BY le) AS below",
            f"max(IF(le = double('inf'), upto, NULL)) OVER ({partition_clause}) AS total",
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .selectExpr("*", "percent * total / 100 AS rank")
        .filter("total > 0 AND upto >= rank")
    )
    seconds_expr = "IF(le = double('inf'), lo, lo + try_divide((le - lo) * (rank - below), upto - below))"
    return candidate_buckets.groupBy(*keys, "percent", "total").agg(
        expr(f"min_by({seconds_expr}, le) AS seconds")
    )


def _sample_field_columns() -> dict[str, Column]:
    return {
        "metric": metrics_text.metric_name("line"),
        "labels": metrics_text.format_series_labels("own", "added"),
        "sample_value": metrics_text.sample_value("line"),
    }


def _target_labels() -> Column:
    return array(
        metrics_text.label("job", "job_name"),
        metrics_text.label("instance", "instance_addr"),
    )


def _explode_payload_lines(job_payloads: DataFrame) -> DataFrame:
    """Explode payloads into non-empty, non-comment lines with their scraped labels (``own``) and an ``is_sample`` flag.

    A payload without a job is not split and yields a single row with a null ``line_no``.
    """
    explode_expr = r"posexplode(IF(job_name IS NULL, array(body), split(body, '\n'))) AS (at, line)"
    numbered = job_payloads.withColumn("added", _target_labels()).selectExpr(
        "*", explode_expr
    )
    lines = numbered.filter("job_name IS NULL OR left(line, 1) NOT IN ('', '#')")
    # Explode a single-element array so that predicate pushdown does not duplicate the label parsing.
    with_labels = lines.withColumn(
        "own", explode(array(metrics_text.parse_labels("line")))
    )
    is_sample = metrics_text.is_sample_line("line") & expr(
        "size(array_distinct(own.name)) = size(own)"
    )
    return with_labels.withColumns(
        {"line_no": expr("IF(job_name IS NULL, NULL, at + 1)"), "is_sample": is_sample}
    )
