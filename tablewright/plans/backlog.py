"""Fetch all URLs of the listed sites, retrying across runs until each has a final response."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.live_run import RUN_TIMES, site_requests, with_reply_at
from tablewright.sinks.reply_store import REQUESTS_PER_BATCH, ReplyStore
from tablewright.sources import http
from tablewright.sources.tables import read_table
from tablewright.workspace import resolve_output_folder


def fetch_until_answered(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_ts: datetime | None = None,
    client: http.Client = http.RECORDED,
    requests_per_batch: int = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Fetch the URLs in ``site_list`` that have no final response under ``out`` yet, and return a report of all URLs.

    The report has ``url, n_runs`` and the latest response's ``run_ts, status, outcome, n_bytes, digest`` (see
    ``ReplyStore``). Resume an interrupted run with the same ``run_ts``, and use later timestamps to retry ``open`` URLs.
    The default client replays ``web_replies`` as of ``run_ts`` or, if omitted, as of each of ``RUN_TIMES`` in order.
    """
    if run_ts is None and not client.plays_back:
        raise ValueError("a live run needs run_ts")
    store = ReplyStore(spark, resolve_output_folder(spark, out))
    urls_df = (
        site_requests(read_table(spark, data_dir, "site_list")).select("url").distinct()
    )
    for as_of_ts in [run_ts] if run_ts else RUN_TIMES:
        requests_df = (
            _with_recorded_responses(urls_df, data_dir, as_of_ts)
            if client.plays_back
            else urls_df
        )
        store.gather(requests_df, client, as_of_ts, requests_per_batch)
    return store.report()


def _with_recorded_responses(
    urls_df: DataFrame, data_dir: str, as_of_ts: datetime
) -> DataFrame:
    responses_df = with_reply_at(
        urls_df, read_table(urls_df.sparkSession, data_dir, "web_replies"), as_of_ts
    )
    return responses_df.select(
        "url", http.recording("status", "body_bytes", content_type="content_type")
    )
