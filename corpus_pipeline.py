"""Five-stage pipeline from raw documents to token ids. Each stage's output is written to Parquet and read by the next.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. The first four stages
filter rows and pass all columns through unchanged, regardless of their names. Every stage processes untruncated
texts, drops rows with a null ``doc_id``, deduplicates by ``doc_id``, and returns an empty result for empty input.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from tablewright.llm import bpe
from tablewright.llm.batches import use_small_batches
from tablewright.llm.buckets import read_by_id, write_by_id
from tablewright.llm.decontamination import find_contaminated_ids
from tablewright.llm.exact_dedup import DigestIndex, deduplicate
from tablewright.llm.ids import deduplicate_by_id, exclude_ids
from tablewright.llm.jaccard import SimilarityRule, group_similar
from tablewright.llm.jobs import load_default_vocabulary, read_corpus_table
from tablewright.llm.language import fit_language_model, identify_languages
from tablewright.operators.joins import MOST_IDS_TO_BROADCAST
from tablewright.sources.tables import table_path
from tablewright.workspace import (
    exists,
    glob_paths,
    measure,
    resolve_output_folder,
    create_temp_folder,
)

LEAST_LANGUAGE_SHARE = 0.5
NEAR_COPIES = SimilarityRule(n_words=5, percent=80)

_BYTES_PER_BUCKET = 2**27


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language covering at least half of their words.

    The model is trained on the non-null ``lang`` values. If there are none, every text containing a letter is kept.
    """
    use_small_batches(spark)
    docs = deduplicate_by_id(docs, "doc_id", "text")
    model = fit_language_model(docs)
    scored_df = identify_languages(docs.select(struct("*").alias("doc"), "text"), model)
    is_accepted = (
        col("score") >= LEAST_LANGUAGE_SHARE if model.languages else col("n_words") > 0
    )
    return scored_df.filter(is_accepted).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    with closing(DigestIndex(spark, create_temp_folder(spark), docs.count())) as index:
        return _exclude_docs(docs, deduplicate(docs, index).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates. Null and blank texts are never clustered."""
    use_small_batches(spark)
    return _exclude_docs(
        docs, group_similar(docs, NEAR_COPIES).filter("doc_id != component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts never match."""
    return _exclude_docs(
        docs,
        find_contaminated_ids(
            docs, spark.read.parquet(table_path(sf_dir, "benchmark"))
        ),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return ``doc_id, n_tokens, token_ids, round_trip``.

    ``round_trip`` is true if the ids decode back to the original text. Null text is treated as empty.
    """
    use_small_batches(spark)
    encoded_df = bpe.encode(docs, load_default_vocabulary(), verify=True)
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, *, out: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the final stage.

    Each stage writes to ``out/<stage>.parquet``. ``out`` defaults to a new directory in shared storage.

    With ``resume``, an interrupted run over the same input continues after its last completed stage. Partial output
    is neither read nor deleted: the stage is rerun and written to ``out/<stage>-2.parquet``, and so on.

    If a stage could drop more ids than can be broadcast, the documents are bucketed by id. The texts are then
    shuffled only once, after the first stage, and later stages shuffle only ids. This does not affect the result.
    """
    output_dir = resolve_output_folder(spark, out)
    docs = read_corpus_table(spark, sf_dir, "documents")
    n_buckets = _n_buckets(spark, sf_dir) if docs.count() > MOST_IDS_TO_BROADCAST else 0
    for name, stage in STAGES:
        attempts = (
            glob_paths(spark, table_path(output_dir, f"{name}*")) if resume else []
        )
        path = next(
            (attempt for attempt in attempts if exists(spark, f"{attempt}/_SUCCESS")),
            None,
        )
        if path is None:
            path = table_path(
                output_dir, f"{name}-{len(attempts) + 1}" if attempts else name
            )
            result_df = stage(spark, docs, sf_dir)
            if n_buckets and name != STAGES[-1][0]:
                write_by_id(result_df, path, "doc_id", n_buckets)
            else:
                result_df.write.parquet(path)
        docs = read_by_id(spark, path, "doc_id")
    return docs


def _n_buckets(spark: SparkSession, sf_dir: str) -> int:
    buckets_by_size = (
        measure(spark, table_path(sf_dir, "documents")).n_bytes // _BYTES_PER_BUCKET
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(buckets_by_size, spark.sparkContext.defaultParallelism), max_buckets)


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return exclude_ids(deduplicate_by_id(docs, "doc_id", "text"), excluded_df, "doc_id")
