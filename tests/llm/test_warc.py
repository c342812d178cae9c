"""Tests for reading and writing WARC archives. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import os
import random
from datetime import datetime
from pathlib import Path

import pytest

from tablewright.llm import jobs, warc
from tablewright.llm.warc import (
    ArchiveLayout,
    list_archives,
    read_archives,
    scan_records,
    write_archives,
)
from tablewright.llm.warc_format import pack_record, unframe_response
from tests.llm.support import collect_by_id, read_test_rows, table
from tests.support import write_table

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CAPTURE_TS = datetime(2025, 2, 1, 12)
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def record(record_type, record_id, block, **segment_fields):
    header = "".join(
        f"WARC-Segment-{field.replace('_', '-')}: {value}\r\n"
        for field, value in segment_fields.items()
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{header}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_reassembles_segments_across_files(spark, out):
    rng = random.Random(5)
    htmls = {
        page_id: "".join(rng.choices("aé😀\r\n0;", k=page_id * 97))
        for page_id in range(1, 12)
    }
    pages_df = table(
        spark,
        [
            (page_id, f"http://example.org/{page_id}", html)
            for page_id, html in htmls.items()
        ],
        PAGE_SCHEMA,
    )
    manifest = write_archives(
        pages_df,
        out,
        CAPTURE_TS,
        ArchiveLayout(archive_bytes=5000, segment_bytes=211, chunk_bytes=50),
    )
    segments = scan_records(manifest).filter("origin_id IS NOT NULL").collect()
    assert len({(row.origin_id, row.uri) for row in segments}) > len(
        {row.origin_id for row in segments}
    )
    records = read_archives(list_archives(spark, out)).collect()
    assert {row.page_id: row.payload.decode() for row in records} == htmls
    assert {(row.fault, row.date, row.n_segments > 1) for row in records} == {
        (None, "2025-02-01T12:00:00Z", True)
    }


def test_worker_crash_during_write_does_not_duplicate_records(
    spark, tmp_path, out, monkeypatch
):
    def pack_or_crash_once(fields, block, level):
        if fields.get("Page-ID") == 4 and not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            os._exit(1)
        return pack_record(fields, block, level)

    monkeypatch.setattr(warc, "pack_record", pack_or_crash_once)
    pages_df = table(
        spark,
        [(page_id, None, f"page {page_id}") for page_id in range(20)],
        PAGE_SCHEMA,
    )
    manifest = write_archives(pages_df, out, CAPTURE_TS, ArchiveLayout(archive_bytes=1))
    assert (tmp_path / "died").exists()
    assert sorted(row.page_id for row in read_archives(manifest).collect()) == list(
        range(20)
    )


def test_reports_corrupt_records_without_failing(spark, tmp_path):
    message = CHUNKED_RESPONSE_HEADER + b"3\r\n\xff\x00\xfe\r\n0\r\n\r\n"
    head = message[:20]
    middle = message[20:52]
    tail = message[52:]
    first_segments = [
        record("response", record_id, head, Number=1)
        for record_id in ("good", "gap", "long", "open")
    ]
    remaining_records = [
        record(
            "continuation",
            "c1",
            tail,
            Origin_ID="<good>",
            Number=3,
            Total_Length=len(message),
        ),
        record("continuation", "c2", middle, Origin_ID="<good>", Number=2),
        record("continuation", "c2", middle, Origin_ID="<good>", Number=2),
        record(
            "continuation",
            "c3",
            tail,
            Origin_ID="<gap>",
            Number=3,
            Total_Length=len(message),
        ),
        record(
            "continuation",
            "c4",
            middle + tail,
            Origin_ID="<long>",
            Number=2,
            Total_Length=9,
        ),
        record(
            "continuation",
            "c5",
            tail,
            Origin_ID="<headless>",
            Number=2,
            Total_Length=len(tail),
        ),
        record("response", "unframed", CHUNKED_RESPONSE_HEADER + b"9\r\nshort"),
        record("metadata", "note", b"a: b"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(remaining_records))
    truncated_member = gzip.compress(
        record("response", "cut", random.Random(6).randbytes(500))
    )[:-200]
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_segments)) + truncated_member
    )
    records = collect_by_id(read_archives(list_archives(spark, str(tmp_path))))
    assert {
        record_id: (row.payload, row.fault and row.fault.partition(":")[0])
        for record_id, row in records.items()
    } == {
        "<good>": (b"\xff\x00\xfe", None),
        "<gap>": (None, "missing_segment"),
        "<open>": (None, "missing_segment"),
        "<headless>": (None, "missing_segment"),
        "<long>": (None, "wrong_length"),
        "<unframed>": (None, "bad_framing"),
        "<note>": (b"a: b", None),
        None: (None, "damaged_file"),
    }


@pytest.mark.parametrize(
    "message, payload",
    [
        (
            CHUNKED_RESPONSE_HEADER
            + b"4;name=x\r\nWiki\r\nA\r\n\r\n0\r\n\r\nabc\r\n0\r\nNote: x\r\n\r\n",
            b"Wiki\r\n0\r\n\r\nabc",
        ),
        (
            b"HTTP/1.1 200 OK\r\n\r\nTransfer-Encoding: chunked\r\n",
            b"Transfer-Encoding: chunked\r\n",
        ),
        (CHUNKED_RESPONSE_HEADER + b"0\r\n\r\n", b""),
        (CHUNKED_RESPONSE_HEADER + b"4\r\nWiki\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"3\r\nWiki\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"f" * 40 + b"\r\n", None),
    ],
)
def test_decodes_transfer_encoding(message, payload):
    assert unframe_response(message) == payload


def test_small_payloads_skip_deduplication_and_urls_cannot_inject_headers(spark, out):
    rows = [
        (1, "http://a/\r\nWARC-Type: x", "tiny"),
        (2, None, "tiny"),
        (3, "", "larger"),
        (4, "http://é/", "larger"),
    ]
    manifest = write_archives(
        table(spark, rows, PAGE_SCHEMA), out, CAPTURE_TS, least_revisit_bytes=6
    )
    assert sorted(
        read_archives(manifest).select("page_id", "record_type", "url").collect()
    ) == [
        (1, "response", "http://a/%0D%0AWARC-Type:%20x"),
        (2, "response", "about:blank"),
        (3, "revisit", "about:blank"),
        (4, "response", "http://é/"),
    ]


def test_audit_reports_every_page_lost_to_truncation_or_corruption(spark, out):
    htmls = ["sound", "last", "altered", "altered", "last"]
    pages_df = table(
        spark,
        [(page_id, None, html) for page_id, html in enumerate(htmls)],
        PAGE_SCHEMA,
    ).coalesce(1)
    manifest = write_archives(pages_df, out, CAPTURE_TS)
    path = Path(manifest.first().uri.removeprefix("file:"))
    records = sorted(
        gzip.decompress(path.read_bytes()).split(b"WARC/1.1")[1:],
        key=lambda raw: b"last" in raw,
    )
    path.write_bytes(
        gzip.compress(
            b"WARC/1.1".join([b"", *records]).replace(b"altered", b"changed")[:-20]
        )
    )
    faults = [
        row.fault for row in sorted(warc.audit_archives(manifest, pages_df).collect())
    ]
    assert faults == [None, "lost_original", "wrong_digest", "wrong_digest", "absent"]


@pytest.mark.parametrize("n_given", [0, 50])
def test_job_reports_every_page(spark, tmp_path, n_given):
    htmls = [row["html"] for row in read_test_rows("pages")[:n_given]]
    htmls += [*htmls[:5], None, "", None, "é" * 900_000, "é" * 900_000] if htmls else []
    pages = [(page_id, None, html) for page_id, html in enumerate(htmls)]
    write_table(
        tmp_path,
        "pages",
        pages + pages[-1:] + [(None, None, html) for html in htmls[:1]],
    )
    canonical_ids = {html or "": page_id for page_id, _, html in pages}
    expected = []
    for page_id, _, html in pages:
        raw = (html or "").encode()
        canonical_id = canonical_ids[html or ""]
        dedup_fields = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(raw),
                base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                *dedup_fields,
                None,
            )
        )
    assert sorted(jobs.archive_round_trip(spark, str(tmp_path)).collect()) == expected
