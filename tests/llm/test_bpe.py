import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.bpe import ChunkingConfig, decode, encode
from tablewright.llm.vocabulary import merge_long, merge_short
from tests.llm.support import collect_by_id, read_test_rows, get_test_data_dir, table

VOCABULARY = jobs.load_default_vocabulary()
THREE_DIGIT_VOCABULARY = VOCABULARY._replace(
    pattern=r"\p{N}{1,3}|\p{L}+|\s+(?!\S)|\s+|[^\s\p{L}\p{N}]+"
)
EDGE_CASE_FRAGMENTS = ["'s", "'ll", "'", "l", " ", "  ", "\n", "\n\n ", "\x1c", "\xa0"]
EDGE_CASE_FRAGMENTS += ["word", "Ünï", "12", "1234567", "😀", "語", "!?"]


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize(
    "vocabulary, chunking",
    [
        (VOCABULARY, ChunkingConfig(24, 12)),
        (VOCABULARY, ChunkingConfig(5, 5)),
        (THREE_DIGIT_VOCABULARY, ChunkingConfig(16, 8)),
    ],
)
def test_chunked_encoding_matches_full_text_encoding(spark, vocabulary, chunking):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(70)))
        for _ in range(400)
    ]
    texts += [
        "a" * 100 + " b c",
        "a b c " * 9 + " " * 100 + "x",
        "7" * 100,
        "<|endoftext|>",
    ]
    encoded_df = encode(
        table(spark, list(enumerate(texts))), vocabulary, chunking, verify=True
    )
    rows = collect_by_id(encoded_df.withColumn("raw", decode("token_ids", vocabulary)))
    encoder = build_tiktoken_encoding(vocabulary)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].token_ids == encoder.encode_ordinary(text)
        assert rows[doc_id].raw == text.encode() and rows[doc_id].round_trip


@settings(deadline=None)
@given(st.text("aeht nrsé=", min_size=1, max_size=90))
def test_merge_long_matches_merge_short(piece):
    assert merge_long(piece.encode(), VOCABULARY.ranks) == merge_short(
        piece.encode(), VOCABULARY.ranks
    )


def test_encode_handles_edge_case_documents(spark):
    long_text = "Many words, don't stop. " * 20_000 + "z" * 70_000 + " end"
    docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, "a"),
        (4, "b"),
        (None, "nameless"),
    ]
    tokens = {
        doc_id: row.token_ids
        for doc_id, row in collect_by_id(encode(table(spark, docs), VOCABULARY)).items()
    }
    assert tokens == {
        1: [],
        2: [],
        3: build_tiktoken_encoding(VOCABULARY).encode_ordinary(long_text),
        4: [VOCABULARY.ranks[b"b"]],
    }
    assert (
        encode(table(spark, []), VOCABULARY)
        .select(decode("token_ids", VOCABULARY))
        .collect()
        == []
    )


def test_encode_replaces_invalid_utf8_bytes(spark):
    # Synthetic text containing invalid UTF-8.
    docs_df = spark.sql(
        "SELECT id AS doc_id, string(unhex(repeat('61FF20', int(id)))) AS text FROM range(1, 20, 18)"
    )
    encoded_df = encode(docs_df, VOCABULARY, ChunkingConfig(16, 8), verify=True)
    rows = encoded_df.select(
        "doc_id", decode("token_ids", VOCABULARY), "round_trip"
    ).collect()
    assert sorted(rows) == [(n, "a\ufffd ".encode() * n, False) for n in (1, 19)]


def test_decode_returns_raw_bytes_or_null(spark):
    token_id_lists = [
        [VOCABULARY.ranks[b"\xf0"]],
        None,
        [],
        [1, None],
        [-1],
        [10**9],
        [VOCABULARY.ranks[b"a"]] * 2,
    ]
    decoded_df = (
        spark.createDataFrame(zip(token_id_lists), "ids ARRAY<INT>")
        .coalesce(1)
        .select(decode("ids", VOCABULARY))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"\xf0",
        None,
        b"",
        None,
        None,
        None,
        b"aa",
    ]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_job_handles_null_text_and_empty_tables(spark, tmp_path, docs):
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    empty_digest = hashlib.sha256().hexdigest()
    expected = [(doc_id, 0, empty_digest, empty_digest) for doc_id, _ in docs]
    assert sorted(jobs.token_round_trip(spark, str(tmp_path)).collect()) == expected


def test_job_matches_tiktoken(spark):
    rows = collect_by_id(jobs.token_round_trip(spark, get_test_data_dir()))
    encoder = build_tiktoken_encoding(VOCABULARY)
    for doc in read_test_rows("documents"):
        token_ids = encoder.encode_ordinary(doc["text"])
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        digests = (
            hashlib.sha256(raw).hexdigest()
            for raw in (packed_ids, doc["text"].encode())
        )
        assert rows[doc["doc_id"]][1:] == (len(token_ids), *digests)
