"""Jobs that run the operators on a directory of tables. Each job reports on every row of its input table."""

from __future__ import annotations

import hashlib
import os
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, sha2, size
from pyspark.sql.types import StringType

from tablewright.llm import bpe, sharding, warc
from tablewright.llm.batches import use_small_batches
from tablewright.llm.chat import digest_conversations, format_windows
from tablewright.llm.decontamination import flag_contaminated
from tablewright.llm.exact_dedup import DigestIndex, deduplicate
from tablewright.llm.examples import SampleLimit
from tablewright.llm.extraction import extract_main_text
from tablewright.llm.ids import deduplicate_by_id
from tablewright.llm.jaccard import SimilarityRule, group_similar
from tablewright.llm.language import fit_language_model, identify_languages
from tablewright.llm.minhash import group_near_duplicates
from tablewright.llm.negatives import mine_hard_negatives
from tablewright.llm.quality import fit_quality_model, score_quality
from tablewright.llm.vocabulary import Vocabulary, read_vocabulary
from tablewright.llm.whitening import whitening_report
from tablewright.sources.tables import repartition_for_parsing, table_path
from tablewright.workspace import resolve_output_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table in small batches, repartitioning it if it is too small to give every core a task."""
    use_small_batches(spark)
    return repartition_for_parsing(
        spark.read.parquet(table_path(data_dir, name)), data_dir, name
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_vocabulary(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations into windows, parse them back, and hash each conversation's turns and targets."""
    return digest_conversations(
        format_windows(spark.read.parquet(table_path(data_dir, "conversations")))
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a 13-gram from a benchmark item, allowing up to two word substitutions."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return flag_contaminated(read_corpus_table(spark, data_dir, "documents"), benchmark)


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and the decoded bytes.

    The ids are hashed as little-endian unsigned 32-bit integers.
    """
    vocabulary = load_default_vocabulary(tokenizer_dir)

    @arrow_udf(StringType())
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        digests = (
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in id_lists
        )
        return pa.array(digests, pa.string())

    return bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def archive_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    captured: datetime | None = None,
    segment_bytes: int = 2**14,
) -> DataFrame:
    """Write all pages to WARC archives under ``out/archives``, then read them back and report on each page.

    A page that fails the round trip has a ``fault``. Records are timestamped with ``captured``, which defaults to now.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = f"{resolve_output_folder(spark, out)}/archives"
    layout = warc.ArchiveLayout(segment_bytes=segment_bytes)
    return warc.audit_archives(
        warc.write_archives(pages, archive_dir, captured or datetime.now(UTC), layout),
        pages,
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def document_languages(
    spark: SparkSession, data_dir: str, *, bound: SampleLimit = SampleLimit()
) -> DataFrame:
    """Predict the language of every document. The 25% marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    docs = docs.withColumn("held_out", _fold_index(4) == 2)
    model = fit_language_model(docs.filter("NOT held_out"), bound)
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.3,
    bound: SampleLimit = SampleLimit(),
) -> DataFrame:
    """Score the quality of every document. The labels of the 20% marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = spark.read.parquet(table_path(data_dir, "labels")).filter(
        _fold_index(5) != 0
    )
    scored = score_quality(docs, fit_quality_model(docs, train_labels, bound))
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        (_fold_index(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_copy_groups(
    spark: SparkSession, data_dir: str, *, n_words: int = 4, percent: int = 85
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingles have at least ``percent`` Jaccard similarity."""
    return group_similar(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityRule(n_words, percent),
    )


def exact_copies(
    spark: SparkSession, data_dir: str, *, out: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Load all documents into the digest index in ``out``, and map each to the canonical document for its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return deduplicate(
        docs,
        DigestIndex(spark, resolve_output_folder(spark, out), docs.count()),
        n_loads,
    )


def shard_placement(
    spark: SparkSession, data_dir: str, *, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard.

    ``size`` is the text's UTF-8 length plus 16 bytes of framing. ``law`` is ``key``: the shard depends only on the id.
    """
    docs = deduplicate_by_id(
        spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"),
        "doc_id",
        "text",
    )
    doc_stats = docs.fillna("", ["text"]).selectExpr(
        "doc_id",
        "octet_length(text) + 16L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    assignments = doc_stats.join(
        sharding.assign_slots(docs, sharding.even_tree(n_shards)), "doc_id"
    )
    return assignments.withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", sharding.even_tree(n_shards + 1)),
    )


def minhash_groups(
    spark: SparkSession, data_dir: str, *, n_words: int = 2, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents with MinHash, and flag the one to keep in each group."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityRule(n_words, percent),
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    scale: int = 64,
    zero_point: int = 1_000_000,
    n_components: int = 16,
) -> DataFrame:
    """Whiten every embedding with PCA fitted on the distinct quantized embeddings, returning one row per coordinate."""
    use_small_batches(spark)
    return whitening_report(
        spark.read.parquet(table_path(data_dir, "embeddings")),
        scale,
        zero_point,
        n_components,
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, *, anchor_every: int = 50
) -> DataFrame:
    """Mine three hard negatives for each of five positives, for anchors whose id is divisible by ``anchor_every``."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0)


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
