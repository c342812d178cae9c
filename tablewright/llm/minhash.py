"""Near-duplicate detection with MinHash LSH: banding finds candidate pairs, and exact Jaccard similarity verifies them.

1. Signatures are computed map-side, and documents with identical shingle sets are reduced to one representative.
2. Signatures that match in a band share a bucket. Buckets with the same smallest document id, their *pivot*, are merged
   into one *candidate group*, so near-duplicates are compared a few times rather than once per band.
3. Each group is partitioned into blocks of bounded size, all containing the pivot. Within a block, pairs are filtered
   by signature and verified on their shingle sets: all pairs in a small group, and only pairs involving a few sampled
   *leaders* in a large one. This resolves small groups, and large groups of true near-duplicates.
4. In groups that are still not connected, blocks are compared pairwise, skipping pairs that cannot add a link. A *dense
   group*, such as texts that share only a long passage, is first split into groups that also share a rare shingle.
5. The large-star/small-star algorithm computes connected components from the links.

Bucket sizes are not capped, and no task materializes all pairs of a group: it emits fewer links than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    when,
)

from tablewright.llm.batches import map_texts
from tablewright.llm.components import connected_components
from tablewright.llm.ids import deduplicate_by_id, exclude_ids
from tablewright.llm.jaccard import SimilarityRule, group_by_rare_shingles
from tablewright.llm.shingles import build_shingle_sets, sorted_shingle_sets
from tablewright.llm.signatures import MINHASH_DTYPE, MinHash
from tablewright.llm.tiles import count_common
from tablewright.operators.joins import join_summary, filter_by_ids
from tablewright.workspace import materialize_as_table

_SKETCH = {
    "n_shingles": pa.int64(),
    "set_id": pa.binary(),
    "signature": pa.binary(),
    "shingles": pa.binary(),
}
_MEETING = ("pivot", "low_block", "high_block")
_LINK = pa.struct({"doc_id": pa.int64(), "other_id": pa.int64()})

# On average, one in this many members of a large candidate group is sampled as a leader.
_MEMBERS_PER_LEADER = 32


class BlockSize(NamedTuple):
    """Target maximum number of documents and shingles per block. Affects performance only.

    A candidate group is dense if more than ``n_rivals`` of its blocks would have to be compared with all the others.
    """

    n_docs: int = 256
    n_shingles: int = 2**20
    n_rivals: int = 4


class _Candidate(NamedTuple):
    """A document in a comparison of one or two blocks. Documents with the same ``label`` are already connected."""

    doc_id: int
    label: int
    block: int
    leads: bool
    signature: bytes
    shingles: bytes


def group_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    hashes: MinHash = MinHash(),
    blocks: BlockSize = BlockSize(),
) -> DataFrame:
    """Cluster ``doc_id, text`` rows into near-duplicates and return ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``. Links are verified on
    the full shingle sets, so there are no false positives. The false negative rate is determined by ``hashes``.

    Texts are shingled without truncation, as described in ``build_shingle_sets``. Null and blank texts have no
    shingles, match nothing and are kept. The similarity threshold is inclusive. Rows with a null id are dropped,
    duplicate ids are resolved by ``deduplicate_by_id``, other columns are ignored, and empty input gives empty output.
    """
    width = hashes.band_width(rule.percent)
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    signed = materialize_as_table(
        _compute_sketches(docs, rule, hashes, "n_shingles", "set_id", "signature")
    )
    duplicates = materialize_as_table(_link_identical_sets(signed))
    groups = materialize_as_table(
        _build_candidate_groups(
            exclude_ids(signed, duplicates, "doc_id"), width, hashes.n_hashes // width
        )
    )
    sets = materialize_as_table(
        _compute_sketches(
            filter_by_ids(docs, groups, "doc_id"), rule, hashes, "signature", "shingles"
        )
    )

    block_counts = groups.groupBy("pivot").agg(
        _required_block_count(lit(True), blocks).alias("n_blocks")
    )
    large_groups = materialize_as_table(block_counts.filter("n_blocks > 1"))
    components = connected_components(
        duplicates.union(
            _links(_assign_within_block_pairs(groups, large_groups), sets, rule, hashes)
        )
    )
    unresolved = _find_unresolved_members(
        filter_by_ids(groups, large_groups, "pivot").withColumn("is_anchor", lit(True)),
        components,
    )
    if not unresolved.isEmpty():
        assignments = materialize_as_table(
            _assign_cross_block_pairs(
                _split_dense_groups(unresolved, docs, components, rule, blocks), blocks
            )
        )
        components = connected_components(
            components.union(_links(assignments, sets, rule, hashes))
        )
    return signed.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "component_id IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    hashes: MinHash = MinHash(),
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` keeps, with all columns. The same edge cases apply."""
    deduplicated = deduplicate_by_id(docs, "doc_id", "text")
    return exclude_ids(
        deduplicated,
        group_near_duplicates(deduplicated, rule, hashes).filter("NOT kept"),
        "doc_id",
    )


def _compute_sketches(
    docs: DataFrame, rule: SimilarityRule, hashes: MinHash, *field_names: str
) -> DataFrame:
    """Return ``doc_id`` and the requested ``_SKETCH`` fields, computed in a single pass over the texts."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = sorted_shingle_sets(texts, rule.n_words)
        fields = {
            "n_shingles": map(len, sets),
            "set_id": (xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets),
            "signature": map(np.ndarray.tobytes, hashes.sign(sets)),
            "shingles": map(np.ndarray.tobytes, sets),
        }
        return pa.StructArray.from_arrays(
            [pa.array(fields[name], _SKETCH[name]) for name in field_names], field_names
        )

    sketch_col = map_texts(
        "text", sketch_batch, pa.struct({name: _SKETCH[name] for name in field_names})
    )
    return docs.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _link_identical_sets(signed: DataFrame) -> DataFrame:
    """Return ``doc_id, first_id`` for each document with the same shingle set as a document with a smaller id."""
    sets = signed.filter("n_shingles > 0").select("doc_id", "set_id")
    first_ids = (
        sets.groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        join_summary(sets, first_ids, ["set_id"], "inner")
        .filter("doc_id > first_id")
        .select("doc_id", "first_id")
    )


def _build_candidate_groups(signed: DataFrame, width: int, n_bands: int) -> DataFrame:
    """Return ``pivot, doc_id, n_shingles`` for the members of every LSH bucket with more than one document."""
    band_bytes = width * MINHASH_DTYPE.itemsize
    banded = signed.filter("n_shingles > 0").selectExpr(
        "*", f"explode(sequence(0, {n_bands - 1})) AS band"
    )
    bucket_expr = f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    entries = banded.selectExpr(bucket_expr, "doc_id", "n_shingles")
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    members = join_summary(
        entries.hint("merge"),
        id_ranges.filter("pivot < last").drop("last"),
        ["bucket"],
        "inner",
    )
    return members.select("pivot", "doc_id", "n_shingles").distinct()


def _required_block_count(condition: Column, size: BlockSize) -> Column:
    """Return an aggregate expression for the number of blocks needed by the group members matching ``condition``."""
    blocks_by_shingles = F.sum(when(condition, col("n_shingles"))) / size.n_shingles
    return ceil(greatest(count_if(condition) / size.n_docs, blocks_by_shingles))


def _assign_within_block_pairs(groups: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign members to blocks, each paired only with itself. The pivot is replicated to all blocks to connect them."""
    with_counts = join_summary(groups, large_groups, ["pivot"]).fillna(1, ["n_blocks"])
    blocks_expr = "if(doc_id = pivot, sequence(0L, n_blocks - 1), array(pmod(xxhash64(doc_id), n_blocks)))"
    leads_expr = f"n_blocks = 1 OR doc_id = pivot OR xxhash64(pivot, doc_id) % {_MEMBERS_PER_LEADER} = 0 AS leads"
    assigned = with_counts.selectExpr(
        "pivot",
        "doc_id",
        "doc_id AS label",
        leads_expr,
        f"explode({blocks_expr}) AS block",
    )
    return assigned.selectExpr("*", "block AS low_block", "block AS high_block")


def _find_unresolved_members(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of groups that still span several components, each with its component ``label``.

    No new link can join two members of a group's largest component, or two members without ``is_anchor``. The larger
    of these two subsets is flagged ``is_passive``.
    """
    labelled = groups.join(components, "doc_id", "left").withColumn(
        "label", coalesce("component_id", "doc_id")
    )
    label_counts = labelled.groupBy("pivot", "label").agg(
        expr("count(*) AS n"), expr("count_if(is_anchor) AS n_anchors")
    )
    group_stats = label_counts.groupBy("pivot").agg(
        expr("max(struct(n, label)).label AS core"),
        expr("max(n) >= sum(n - n_anchors) AS core_is_larger"),
        expr("count(*) AS n_parts"),
    )
    unresolved = join_summary(
        labelled, group_stats.filter("n_parts > 1"), ["pivot"], "inner"
    )
    is_passive_expr = "if(core_is_larger, label = core, NOT is_anchor) AS is_passive"
    return materialize_as_table(
        unresolved.selectExpr("pivot", "doc_id", "n_shingles", "label", is_passive_expr)
    )


def _split_dense_groups(
    members: DataFrame,
    docs: DataFrame,
    components: DataFrame,
    rule: SimilarityRule,
    size: BlockSize,
) -> DataFrame:
    """Replace dense unresolved groups with smaller groups that still cover every similar pair of their members."""
    block_counts = members.groupBy("pivot").agg(
        _required_block_count(~col("is_passive"), size).alias("n_active")
    )
    dense_groups = materialize_as_table(
        block_counts.filter(col("n_active") > size.n_rivals)
    )
    if dense_groups.isEmpty():
        return members
    dense_members = materialize_as_table(
        filter_by_ids(members, dense_groups, "pivot")
        .select("doc_id", "n_shingles")
        .distinct()
    )
    sets = materialize_as_table(
        build_shingle_sets(
            filter_by_ids(docs, dense_members, "doc_id"), rule.n_words
        ).drop("set_id")
    )
    subgroups = group_by_rare_shingles(sets, rule).selectExpr(
        "xxhash64(band, pivot) AS pivot", "doc_id", "is_anchor"
    )
    return exclude_ids(members, dense_groups, "pivot").unionByName(
        _find_unresolved_members(subgroups.join(dense_members, "doc_id"), components)
    )


def _assign_cross_block_pairs(members: DataFrame, size: BlockSize) -> DataFrame:
    """Split each group into separate active and passive blocks, and pair each active block with every block."""
    is_passive = col("is_passive")
    hash_expr = "xxhash64(doc_id)"
    block_counts = members.groupBy("pivot").agg(
        _required_block_count(~is_passive, size).alias("n_active"),
        _required_block_count(is_passive, size).alias("n_passive"),
    )
    assigned = join_summary(members, block_counts, ["pivot"], "inner").selectExpr(
        "pivot",
        "doc_id",
        "label",
        "NOT is_passive AS leads",
        f"if(is_passive, n_active + pmod({hash_expr}, n_passive), pmod({hash_expr}, n_active)) AS block",
        "explode(sequence(0L, n_active + if(is_passive, 0, n_passive) - 1)) AS facing",
    )
    pair_key_exprs = [
        "least(block, facing) AS low_block",
        "greatest(block, facing) AS high_block",
    ]
    return assigned.selectExpr("* EXCEPT (facing)", *pair_key_exprs)


def _links(
    seats: DataFrame, sets: DataFrame, rule: SimilarityRule, hashes: MinHash
) -> DataFrame:
    """Compare each block pair and return enough verified ``doc_id, other_id`` links to connect similar documents."""
    min_agreement = hashes.least_agreement(rule.percent)

    def compare_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        block_pairs = groupby(rows, itemgetter(slice(len(_MEETING))))
        candidate_lists = (
            [_Candidate(*row[len(_MEETING) :]) for row in pair_rows]
            for _, pair_rows in block_pairs
        )
        links = (
            link
            for candidates in candidate_lists
            for link in _link_candidates(candidates, rule.percent, min_agreement)
        )
        while chunk := list(islice(links, 10_000)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _LINK))

    with_sketches = seats.join(sets.hint("merge"), "doc_id").select(
        *_MEETING, *_Candidate._fields
    )
    ordered = with_sketches.repartition(*_MEETING).sortWithinPartitions(
        *_MEETING, desc("leads"), "doc_id"
    )
    return ordered.mapInArrow(compare_block_pairs, "doc_id BIGINT, other_id BIGINT")


def _link_candidates(
    candidates: list[_Candidate], percent: int, min_agreement: int
) -> Iterator[tuple[int, int]]:
    """Link unconnected pairs involving a leader, checking signatures and then shingle sets. Leaders must come first."""
    sets = [np.frombuffer(candidate.shingles, np.int64) for candidate in candidates]
    signatures = np.frombuffer(
        b"".join(candidate.signature for candidate in candidates), MINHASH_DTYPE
    ).reshape(len(candidates), -1)
    labels, blocks = np.array(
        [(candidate.label, candidate.block) for candidate in candidates]
    ).T
    is_single_block = blocks.min() == blocks.max()
    for leader in range(sum(candidate.leads for candidate in candidates[:-1])):
        is_eligible = (labels != labels[leader]) & (
            is_single_block | (blocks != blocks[leader])
        )
        others = leader + np.flatnonzero(is_eligible[leader:])
        agreement = (signatures[others] == signatures[leader]).sum(axis=1)
        for other in others[agreement >= min_agreement].tolist():
            if labels[other] != labels[leader] and _are_similar(
                sets[leader], sets[other], percent
            ):
                labels[labels == labels[other]] = labels[leader]
                yield candidates[leader].doc_id, candidates[other].doc_id


def _are_similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    n_common = count_common(left, right)
    return 100 * n_common >= percent * (len(left) + len(right) - n_common)
