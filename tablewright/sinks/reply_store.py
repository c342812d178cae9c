"""Resumable storage of HTTP responses for a large list of URLs, fetched over multiple runs.

Fetching millions of URLs takes hours, so completed requests should not be repeated. Each run sends its requests in
batches and commits each batch's responses with a single rename. A lost executor or an interrupted run repeats at most
one batch, and later runs fetch only the URLs that have no final response yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tablewright.functions.dates import timestamp_ntz_literal
from tablewright.sinks.tables import StoredTable
from tablewright.sources import http
from tablewright.sources.pacing import PASSING_FAULTS
from tablewright.workspace import (
    glob_paths,
    materialize_as_table,
    new_folder,
    create_temp_folder,
)

REQUESTS_PER_BATCH = 1_000_000

_REPLY_SCHEMA = (
    "url STRING, run_ts TIMESTAMP_NTZ, status INT, outcome STRING, error STRING, content_type STRING, body BINARY,"
    " n_bytes BIGINT, digest STRING"
)
_OUTCOME_EXPR = f"""
    CASE WHEN status IS NULL OR status IN {tuple(filter(None, PASSING_FAULTS))} THEN 'open'
         WHEN status >= 400 THEN 'refused' ELSE 'ok' END"""


@dataclass(frozen=True)
class ReplyStore:
    """HTTP response store in the ``replies`` folder under ``root``. Supports only one writer at a time.

    A response's ``outcome`` is ``open`` after a transient error, ``refused`` for any other status of 400 or above, and
    ``ok`` otherwise. The last two are final, so each URL has at most one stored body.
    """

    spark: SparkSession
    root: str

    def gather(
        self,
        requests: DataFrame,
        client: http.Client,
        run_ts: datetime,
        batch_size: int = REQUESTS_PER_BATCH,
    ) -> None:
        """Fetch each ``url`` in ``requests`` that has no final response and no response from this run or a later one.

        Calling again with the same ``run_ts`` therefore only resumes that run. Null URLs are dropped and duplicates are
        fetched once. A host that stays down is skipped for the rest of the batch, and its URLs remain ``open``.
        """
        processed = self.replies().filter(
            (col("outcome") != "open")
            | (col("run_ts") >= timestamp_ntz_literal(run_ts))
        )
        unique_requests = requests.dropna(subset="url").dropDuplicates(["url"])
        retrying_client = replace(client, pace=client.pace.persistent())
        for batch in _split_into_batches(
            unique_requests.join(processed, "url", "left_anti"), batch_size
        ):
            with new_folder(self.spark, f"{self.root}/replies", "_draft") as staging:
                _classify_replies(
                    http.fetch(batch, retrying_client), run_ts
                ).write.mode("append").parquet(staging.path)
                staging.relabel("wave")

    def replies(self) -> DataFrame:
        """Read the stored responses of all runs. Only ``ok`` responses have a ``body``, size and SHA-256 digest."""
        return StoredTable(
            self.spark, self.root, "replies/wave-*", _REPLY_SCHEMA
        ).read()

    def report(self) -> DataFrame:
        """Return each URL with the number of runs that attempted it and its latest response, without reading bodies."""
        latest_response = expr(
            "max(struct(run_ts, status, outcome, n_bytes, digest)) AS last"
        )
        return (
            self.replies()
            .groupBy("url")
            .agg(expr("count(*) AS n_runs"), latest_response)
            .select("url", "n_runs", "last.*")
        )


def _split_into_batches(requests: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Hash-partition requests on disk into batches of about ``batch_size``, spreading slow and fast hosts evenly."""
    spark = requests.sparkSession
    materialized = materialize_as_table(requests)
    n_batches = max(math.ceil(materialized.count() / batch_size), 1)
    folder = f"{create_temp_folder(spark)}/requests"
    batched = materialized.withColumn("wave_no", pmod(xxhash64("url"), lit(n_batches)))
    batched.hint("rebalance", "wave_no").write.partitionBy("wave_no").parquet(folder)
    return (
        spark.read.schema(materialized.schema).parquet(path)
        for path in glob_paths(spark, f"{folder}/wave_no=*")
    )


def _classify_replies(responses: DataFrame, run_ts: datetime) -> DataFrame:
    classified = responses.withColumns(
        {"run_ts": timestamp_ntz_literal(run_ts), "outcome": expr(_OUTCOME_EXPR)}
    ).selectExpr(
        "url",
        "run_ts",
        "status",
        "outcome",
        "error",
        "content_type",
        "IF(outcome = 'ok', coalesce(content, X''), NULL) AS body",
    )
    return classified.selectExpr(
        "*", "bigint(length(body)) AS n_bytes", "sha2(body, 256) AS digest"
    )
