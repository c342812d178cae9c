"""Write pages to WARC archives and read them back, reassembling segmented records across files."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    expr,
    length,
    lpad,
    sha1,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import BinaryType

from tablewright.llm.ids import join_narrow, deduplicate_by_id
from tablewright.llm.warc_format import (
    frame_response,
    pack_record,
    parse_records,
    unframe_response,
)
from tablewright.operators.joins import join_summary
from tablewright.sources.files import flat_map_column
from tablewright.task_files import TaskFileSystem
from tablewright.workspace import qualify_path, materialize_as_table

# Standard WARC profile for a revisit record whose payload has already been stored.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps output columns to WARC header fields. Page-ID is a custom header specific to this library.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
    "segment_no": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_HEAD = ("uri", "record_type", "page_id", "url", "date", "refers_to", "stated_digest")
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_NOT_IN_A_HEADER = re.compile(r"[\x00-\x20\x7f]")


class ArchiveLayout(NamedTuple):
    """Writer settings: archive rollover size, maximum segment and HTTP chunk sizes, and gzip compression level."""

    archive_bytes: int = 2**27
    segment_bytes: int = 2**25
    chunk_bytes: int = 2**12
    compression: int = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
    least_revisit_bytes: int = 0,
) -> DataFrame:
    """Write a record per ``page_id, url, html`` row to ``folder`` and return a materialized ``uri, n_bytes`` manifest.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is
    written as a response and the others as revisit records. Responses use chunked transfer encoding. Data beyond the
    segment size goes into continuation records, which may be in the next file. ``captured_at`` must be in UTC.
    Retried tasks leave orphan files that are not listed in the manifest.

    Null HTML becomes an empty payload, and a missing URL becomes ``about:blank``. Spaces and control characters in
    URLs are percent-encoded. Pages are deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty
    input produces no files.
    """
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    digests = payloads.filter(length("payload") >= least_revisit_bytes)
    digests = materialize_as_table(
        digests.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    )
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original_id"))
    revisits = (
        join_summary(digests, originals, ["digest"])
        .filter("page_id != original_id")
        .drop("digest")
    )
    pages_to_write = join_narrow(
        payloads, materialize_as_table(revisits), "page_id", "left"
    )
    folder, fs = qualify_path(pages.sparkSession, folder), TaskFileSystem()

    def write_archive(
        first_record: bytes, remaining_records: Iterator[bytes], archive: pa.NativeFile
    ) -> None:
        archive.write(first_record)
        while archive.tell() < layout.archive_bytes and (
            record := next(remaining_records, None)
        ):
            archive.write(record)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
        records = (
            pack_record(*record, layout.compression)
            for row in rows
            for record in _records(*row, date, layout)
        )
        for first_record in records:
            uri, n_bytes = fs.write(
                folder,
                [f"{uuid.uuid4().hex}.warc.gz"],
                partial(write_archive, first_record, records),
            )
            yield pa.record_batch({"uri": [uri], "n_bytes": [n_bytes]})

    return materialize_as_table(
        pages_to_write.mapInArrow(write_partition, "uri STRING, n_bytes BIGINT")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return a manifest of the ``.warc`` and ``.warc.gz`` files under ``folder``, searched recursively."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    return files.selectExpr("path AS uri", "length AS n_bytes")


def scan_records(manifest: DataFrame) -> DataFrame:
    """Read raw records from the archives without reassembling segments. Each file is streamed by a single task.

    If a file is corrupt, its unreadable remainder is reported as one row with the error in ``fault``.
    """
    fs = TaskFileSystem()

    def scan_file(uri: str) -> Iterator[tuple]:
        with fs.open(uri) as file:
            try:
                for headers, block in parse_records(file):
                    yield *map(headers.get, _FIELDS.values()), block, None
            except ValueError as error:
                yield *[None] * len(_FIELDS), None, f"damaged_file: {error}"

    n_partitions = max(manifest.count(), 1)
    files = (
        manifest.selectExpr("uri", "uri AS file")
        .dropna()
        .distinct()
        .repartitionByRange(n_partitions, "uri")
    )
    schema = pa.struct(
        {
            **dict.fromkeys(_FIELDS, pa.string()),
            "block": pa.binary(),
            "fault": pa.string(),
        }
    )
    numeric_casts = {
        name: col(name).try_cast("long")
        for name in ("page_id", "segment_no", "total_length")
    }
    return flat_map_column(
        files, "file", schema, scan_file, batch_rows=256
    ).withColumns(numeric_casts)


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read the archives listed in a manifest into one row per logical record.

    Returns ``record_id, uri, record_type, page_id, url, date, refers_to, stated_digest, n_segments, payload, fault``.
    ``payload`` is the HTTP body with transfer encoding removed for responses, and the raw block for other records.
    It is null when ``fault`` is ``missing_segment``, ``wrong_length``, ``bad_framing`` or ``damaged_file``.

    Each archive is decompressed once and materialized to shared storage, and only segments are shuffled. Duplicate
    segments are dropped.
    """
    records = materialize_as_table(scan_records(manifest))
    is_segment = expr("segment_no IS NOT NULL OR record_type <=> 'continuation'")
    unsegmented = records.filter(~is_segment).selectExpr(
        "record_id", *_HEAD, "1 AS n_segments", "block", "fault"
    )
    logical_records = unsegmented.union(
        _reassemble_segments(records.filter(is_segment))
    )

    @arrow_udf(BinaryType())
    def extract_payload(record_types: pa.Array, blocks: pa.Array) -> pa.Array:
        pairs = zip(record_types.to_pylist(), blocks.to_pylist())
        return pa.array(
            [
                unframe_response(b or b"") if record_type == "response" else b
                for record_type, b in pairs
            ],
            pa.binary(),
        )

    return logical_records.withColumn(
        "payload", extract_payload.asNondeterministic()("record_type", "block")
    ).selectExpr(
        "* EXCEPT (block, fault)",
        "coalesce(fault, if(payload IS NULL, 'bad_framing', NULL)) AS fault",
    )


def audit_archives(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Validate the archived record for each distinct, non-null ``page_id`` in ``pages``.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, fault``. Revisit records report the
    payload and page ID of the original response. ``fault`` is null for valid pages; otherwise it is a fault from
    ``read_archives``, or ``absent``, ``lost_original`` or ``wrong_digest``. Other input columns are ignored.
    """
    records = materialize_as_table(
        read_archives(manifest).select(
            *("page_id", "record_type", "stated_digest", "fault"),
            coalesce("refers_to", "record_id").alias("holder"),
            length("payload").cast("long").alias("payload_bytes"),
            payload_digest(col("payload")).alias("payload_digest"),
        )
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = records.filter("record_type = 'response'").selectExpr(
        "holder", "page_id AS original_id", *payload_columns
    )
    resolved = join_summary(records.drop(*payload_columns), responses, ["holder"])
    return (
        pages.select("page_id")
        .dropna()
        .distinct()
        .join(resolved, "page_id", "left")
        .selectExpr(
            *("page_id", *payload_columns, "record_type"),
            "if(record_type = 'revisit', original_id, NULL) AS refers_to",
            """CASE WHEN record_type IS NULL THEN 'absent' WHEN fault IS NOT NULL THEN fault
                WHEN payload_digest IS NULL THEN 'lost_original'
                WHEN stated_digest IS DISTINCT FROM 'sha1:' || payload_digest THEN 'wrong_digest' END AS fault""",
        )
    )


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as it appears after ``sha1:`` in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        ]
        return translate(concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)

    return transform(array(sha1(payload)), hex_to_base32)[0]


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin record, validate their numbering and total length, and concatenate them in order."""
    grouped = segments.groupBy(
        coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        F.min(when(col("segment_no") == 1, struct(*_HEAD))).alias("head"),
        sort_array(collect_list(struct("segment_no", "total_length", "block"))).alias(
            "parts"
        ),
    )
    distinct_parts = expr(
        "filter(parts, (part, at) -> NOT part <=> get(parts, at - 1))"
    )
    fault_expr = """CASE
        WHEN NOT parts.segment_no <=> sequence(1L, size(parts)) OR element_at(parts, -1).total_length IS NULL
            THEN 'missing_segment'
        WHEN aggregate(parts, 0L, (total, part) -> total + length(part.block)) != element_at(parts, -1).total_length
            THEN 'wrong_length'
    END AS fault"""
    validated = grouped.withColumn("parts", distinct_parts).selectExpr("*", fault_expr)
    # Spark concatenates strings bytewise regardless of content, so the cast is safe for binary data.
    block_expr = "if(fault IS NULL, binary(array_join(CAST(parts.block AS ARRAY<STRING>), '')), NULL) AS block"
    return validated.selectExpr(
        "record_id", "head.*", "size(parts) AS n_segments", block_expr, "fault"
    )


def _record_id(page_id: int, digest: str, date: str, segment_no: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{date}/{segment_no}').urn}>"


def _records(
    page_id: int,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
    layout: ArchiveLayout,
) -> Iterator[tuple[dict, bytes]]:
    """Yield the headers and block of each WARC record for a page."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target_uri = _NOT_IN_A_HEADER.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )
    common_headers = {"WARC-Date": date, "WARC-Target-URI": target_uri}
    first_headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        **common_headers,
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if original_id is not None:
        yield {
            **first_headers,
            "WARC-Profile": SAME_PAYLOAD,
            "WARC-Refers-To": _record_id(original_id, digest, date),
        }, b""
        return
    message = frame_response(payload, layout.chunk_bytes)
    segment_size = layout.segment_bytes
    first_headers["Content-Type"] = "application/http; msgtype=response"
    yield {
        **first_headers,
        "WARC-Segment-Number": 1 if len(message) > segment_size else None,
    }, message[:segment_size]
    for segment_no, start in enumerate(
        range(segment_size, len(message), segment_size), 2
    ):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page_id, digest, date, segment_no),
            **common_headers,
            "WARC-Segment-Origin-ID": first_headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_no,
            "WARC-Segment-Total-Length": (
                len(message) if start + segment_size >= len(message) else None
            ),
        }
        yield headers, message[start : start + segment_size]
