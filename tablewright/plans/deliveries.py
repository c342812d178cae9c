"""Publish the files that are queued for upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2

from tablewright.functions.paths import MIRROR_FOLDER, artifact_paths, base_name
from tablewright.operators.joins import join_summary
from tablewright.sinks.publishing import (
    ACCEPTED,
    Store,
    deliver,
    folder_store,
    with_recorded_replies,
)
from tablewright.sinks.tables import replace_snapshot
from tablewright.sources.files import list_files, read_files
from tablewright.sources.tables import read_for_parsing, read_table
from tablewright.workspace import materialize, resolve_output_folder

_DESTINATION_KEY = ("site", "file_name", "target")


def queued_destinations(
    spark: SparkSession, data_dir: str, *, mirror_folder: str = MIRROR_FOLDER
) -> DataFrame:
    """Return the destination paths of each queued file without uploading it (a dry run)."""
    queue_df = read_table(spark, data_dir, "deliveries").withColumn(
        "file_name", base_name("file_path")
    )
    destination_cols = artifact_paths("site", "file_name", mirror_folder)
    return queue_df.select("delivery_id", "site", "file_name").withColumns(
        destination_cols
    )


def publish_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    primary: Store | None = None,
    mirror: Store | None = None,
    mirror_folder: str = MIRROR_FOLDER,
) -> DataFrame:
    """Deliver every queued file and return the ``delivery_log``.

    Each destination keeps the most recently queued version that was delivered. Even a short queue runs on all cores.
    The default stores are the ``primary`` and ``mirror`` directories, which replay the responses recorded in the queue.
    """
    log_df = _deliver_queue(
        spark,
        data_dir,
        resolve_output_folder(spark, out),
        primary,
        mirror,
        mirror_folder,
    )
    return log_df.select(
        "delivery_id", "target", "file_name", "destination", "attempts", "outcome"
    )


def verify_published_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    mirror_folder: str = MIRROR_FOLDER,
) -> DataFrame:
    """Publish the queue to the default stores, read the files back, and report the live version in each store.

    A file is ``current`` if the stored content matches its latest version, otherwise ``stale`` or ``missing``.
    Files that do not match the delivery log, including files absent from it, are written to ``disagreements``.
    """
    out = resolve_output_folder(spark, out)
    log_df = _deliver_queue(spark, data_dir, out, None, None, mirror_folder)
    versions_df = log_df.filter(
        "digest IS NOT NULL AND destination IS NOT NULL"
    ).selectExpr(
        *_DESTINATION_KEY,
        "uri",
        "outcome",
        "struct(queued_ts, delivery_id, digest) AS version",
    )
    live_versions_df = (
        versions_df.filter("outcome = 'delivered'")
        .groupBy("uri")
        .agg(F.max("version").alias("live"))
    )
    expected_df = (
        join_summary(versions_df, live_versions_df, ["uri"])
        .groupBy(*_DESTINATION_KEY)
        .agg(
            expr("first(uri) AS uri"),
            expr("first(live) AS live"),
            expr("max(version).digest AS newest_digest"),
            expr("count_if(live IS NULL OR version > live) AS n_behind"),
        )
    )
    listing_df = list_files(spark, f"{out}/primary").union(
        list_files(spark, f"{out}/mirror")
    )
    actual_df = read_files(listing_df.selectExpr("uri", "uri AS path")).selectExpr(
        "path AS uri",
        "bigint(length(file_bytes)) AS n_bytes",
        "sha2(file_bytes, 256) AS digest",
    )
    comparison_df = materialize(expected_df.join(actual_df, "uri", "full"))
    mismatches_df = comparison_df.filter("digest IS DISTINCT FROM live.digest")
    replace_snapshot(
        mismatches_df.selectExpr(
            *_DESTINATION_KEY, "uri", "live.digest AS logged", "digest"
        ),
        out,
        "disagreements",
    )
    return comparison_df.filter("target IS NOT NULL").selectExpr(
        *_DESTINATION_KEY,
        "live.delivery_id AS live_delivery_id",
        "n_bytes",
        "digest",
        "n_behind",
        "CASE WHEN digest IS NULL THEN 'missing' WHEN digest = newest_digest THEN 'current' ELSE 'stale' END AS state",
    )


def _deliver_queue(
    spark: SparkSession,
    data_dir: str,
    out: str,
    primary: Store | None,
    mirror: Store | None,
    mirror_folder: str,
) -> DataFrame:
    primary = primary or with_recorded_replies(
        folder_store(spark, f"{out}/primary"), "primary"
    )
    mirror = mirror or with_recorded_replies(
        folder_store(spark, f"{out}/mirror"), "mirror"
    )
    response_fields = f"primary_replies AS primary, transform(mirror_replies, taken -> IF(taken, {ACCEPTED}, NULL)) AS mirror"
    files_df = read_for_parsing(spark, data_dir, "deliveries").select(
        "delivery_id",
        "site",
        "queued_ts",
        base_name("file_path").alias("file_name"),
        sha2("file_bytes", 256).alias("digest"),
        "file_bytes",
        expr(f"struct({response_fields}) AS context"),
    )
    log_df = deliver(
        files_df, primary, mirror, mirror_folder, order_by=["queued_ts", "delivery_id"]
    )
    return replace_snapshot(log_df, out, "delivery_log")
