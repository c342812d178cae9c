"""Reports on metrics scraped from a fleet of instances, and on scrape health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablewright.functions.metrics_text import label_value
from tablewright.operators import availability, samples
from tablewright.sources.tables import read_for_parsing, read_table

LATENCY_BUCKET_METRIC = "app_request_seconds_bucket"


def ingest_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored scrape payloads into samples labelled with job and instance."""
    payloads = read_for_parsing(spark, data_dir, "scrape_payloads").dropDuplicates(
        ["scrape_id"]
    )
    return samples.parse_samples(
        samples.with_job_name(payloads, read_table(spark, data_dir, "scrape_targets"))
    )


def counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly increase of each counter, accounting for counter resets caused by restarts."""
    return samples.compute_hourly_increases(ingest_scrapes(spark, data_dir))


def scraped_latency_quantiles(
    spark: SparkSession, data_dir: str, *, metric: str = LATENCY_BUCKET_METRIC
) -> DataFrame:
    """Compute latency percentiles per job and route from each instance's latest histogram buckets."""
    latest_samples = samples.current_values(
        ingest_scrapes(spark, data_dir).filter(col("metric") == metric)
    )
    buckets = latest_samples.withColumn("route", label_value("labels", "route"))
    return samples.compute_histogram_quantiles(
        buckets, ["job_name", "route"], (50, 90, 99)
    )


def series_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of series per job and metric, to help find high-cardinality labels."""
    return (
        ingest_scrapes(spark, data_dir)
        .groupBy("job_name", "metric")
        .agg(
            expr("count(*) AS n_samples"),
            expr("hll_sketch_estimate(hll_sketch_agg(labels, 14)) AS n_series"),
        )
    )


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's scrape success rate and current state, including never-scraped and unlisted instances."""
    return availability.summarize_availability(
        _read_scrape_results(spark, data_dir),
        read_table(spark, data_dir, "scrape_targets"),
    )


def scrape_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's outages (runs of consecutive failed scrapes) and their recovery times."""
    return availability.find_outages(_read_scrape_results(spark, data_dir))


def _read_scrape_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.get_scrape_results(
        read_table(spark, data_dir, "scrape_payloads")
    )
