"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Pairs are compared in size-banded tiles (see ``tiles``). To avoid a quadratic number of comparisons, tiles are built
only from candidate groups, which are selected by three filters with no false negatives:

1. Deduplication: identical shingle sets are represented by one document.
2. Unique shingles: a set with too many of them cannot match any other. Sampling the hash range usually proves this.
3. Prefix and size filtering: similar sets share one of their rarest shingles and lie in the same or adjacent bands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tablewright.llm.components import connected_components
from tablewright.llm.ids import deduplicate_by_id
from tablewright.llm.shingles import build_shingle_sets
from tablewright.llm.tiles import GROUP, find_links, size_band
from tablewright.operators.joins import join_summary, filter_by_ids
from tablewright.workspace import materialize_as_table

# The second filter samples this multiple of the number of unique shingles a set may have. It affects only performance.
_SCREENING_MARGIN = 1.4


@dataclass(frozen=True)
class SimilarityRule:
    """Two documents are linked if the Jaccard similarity of their ``n_words``-word shingles is at least ``percent``."""

    n_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"shingles have a word or more, and the percentage is 1 to 100, unlike in {self}"
            )


def group_similar(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster documents given as ``doc_id, text``, returning ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id in the connected component. Each candidate group is first compared with its
    pivot (its most typical member). After that only pairs that are not yet connected are checked, so the cost of a
    large group of near-duplicates is linear in its size.

    Texts are shingled in full by ``build_shingle_sets``; null and blank texts match nothing, not even each other.
    The threshold is inclusive. Documents are deduplicated with ``deduplicate_by_id``, other columns are ignored,
    and empty input returns no rows.
    """
    membership, sets, members = _prepare_candidates(docs, rule)
    pivots = members.filter("doc_id = pivot").withColumn("is_left", lit(True))
    non_pivots = members.filter("doc_id != pivot").withColumn("is_left", lit(False))
    star_members = pivots.union(non_pivots).withColumn("is_core", lit(False))
    star_components = connected_components(
        find_links(star_members, sets, rule.percent, every_link=False)
    )

    remaining_links = find_links(
        _assign_join_sides(_mark_core_members(members, star_components)),
        sets,
        rule.percent,
        every_link=False,
    )
    components = connected_components(
        star_components.union(remaining_links)
    ).withColumnRenamed("doc_id", "first_id")
    grouped = membership.join(components, "first_id", "left")
    return grouped.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, first_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the mapping of documents to their set's representative.

    Links have ``doc_id < other_id``, each the smallest id with its set. The mapping is ``doc_id,
    n_shingles, first_id`` for all documents. Edge cases are handled as in ``group_similar``.
    """
    membership, sets, members = _prepare_candidates(docs, rule)
    links = find_links(
        _assign_join_sides(members.withColumn("is_core", lit(False))),
        sets,
        rule.percent,
        every_link=True,
    )
    ordered_links = links.selectExpr(
        "least(doc_id, other_id) AS doc_id", "greatest(doc_id, other_id) AS other_id"
    )
    return ordered_links.distinct(), membership


def group_by_rare_shingles(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Group materialized ``build_shingle_sets`` output into candidates, as ``band, pivot, doc_id, is_anchor``.

    Any two similar sets share a group in which one of them is an anchor.
    """
    return materialize_as_table(
        _build_candidate_groups(
            materialize_as_table(_select_prefix_shingles(sets, rule))
        )
    )


def _prepare_candidates(
    docs: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-representative mapping, the candidate shingle sets, and their candidate groups."""
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    summaries = materialize_as_table(
        build_shingle_sets(docs, rule.n_words, share=0).drop("shingles")
    )
    representatives = (
        summaries.filter("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"))
    )
    membership = join_summary(
        summaries, representatives.drop("n_shingles"), ["set_id"]
    ).selectExpr("doc_id", "n_shingles", "coalesce(first_id, doc_id) AS first_id")
    with_counts = representatives.withColumn("owner", xxhash64("set_id")).join(
        _count_exclusive_shingles(docs, rule), "owner", "left"
    )
    is_candidate = zeroifnull("n_private") <= col("n_shingles") - _min_overlap(rule)
    candidate_ids = materialize_as_table(
        with_counts.filter(is_candidate).select(col("first_id").alias("doc_id"))
    )
    sets = materialize_as_table(
        build_shingle_sets(
            filter_by_ids(docs, candidate_ids, "doc_id"), rule.n_words
        ).drop("set_id")
    )
    return membership, sets, group_by_rare_shingles(sets, rule)


def _min_overlap(rule: SimilarityRule) -> Column:
    """Return the minimum number of shingles shared with a similar set, which is also that set's minimum size."""
    return expr(f"(n_shingles * {rule.percent} + 99) div 100")


def _count_exclusive_shingles(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compute a lower bound on the number of shingles unique to each set."""
    sampled = build_shingle_sets(
        docs, rule.n_words, share=_SCREENING_MARGIN * (100 - rule.percent) / 100
    )
    exploded = sampled.select(
        xxhash64("set_id").alias("owner"), explode("shingles").alias("shingle")
    )
    owners = exploded.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    )
    return (
        owners.filter("owner = last")
        .groupBy("owner")
        .agg(count("*").alias("n_private"))
    )


def _select_prefix_shingles(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Select the shared shingles in each set's rarest-first prefix, per size band that may hold a match no larger.

    The rarest shingle that two similar sets share is in both prefixes. For the smaller set it also falls within a
    shorter prefix, flagged ``is_anchor``. ``rarity`` is low for a set made up of frequent shingles.
    """
    exploded = sets.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    counts = exploded.groupBy("shingle").count().filter("count > 1")
    shared_by_doc = (
        join_summary(exploded, counts, ["shingle"], "inner")
        .repartition("doc_id")
        .groupBy("doc_id", "n_shingles")
    )
    ranked = shared_by_doc.agg(
        sort_array(collect_list(struct("count", "shingle"))).alias("ranked"),
        expr("(n_shingles - count(*)) * 1000000 + sum(1000000 div `count`)").alias(
            "rarity"
        ),
    )
    overlap_with_larger = expr(
        f"(n_shingles * {2 * rule.percent} + {99 + rule.percent}) div {100 + rule.percent}"
    )
    n_probes, n_anchors = (
        size("ranked") - overlap + 1
        for overlap in (_min_overlap(rule), overlap_with_larger)
    )
    probes = ranked.filter(n_probes > 0).select(
        "doc_id",
        "rarity",
        sequence(size_band(_min_overlap(rule)), size_band(col("n_shingles"))).alias(
            "bands"
        ),
        n_anchors.alias("n_anchors"),
        posexplode(F.slice("ranked.shingle", 1, n_probes.cast("int"))).alias(
            "place", "shingle"
        ),
    )
    banded = probes.withColumn("band", explode("bands"))
    is_anchor = expr("place < n_anchors AND band = array_max(bands)")
    return banded.select(
        "band", "shingle", "doc_id", "rarity", is_anchor.alias("is_anchor")
    )


def _build_candidate_groups(probes: DataFrame) -> DataFrame:
    """Group sets that share a prefix shingle under the one with the lowest rarity: ``band, pivot, doc_id, is_anchor``.

    Keying on this pivot gives two long near-duplicates one group, rather than one for each of thousands of shingles.
    """
    pivots = probes.groupBy("band", "shingle").agg(
        F.min(struct("rarity", "doc_id"))["doc_id"].alias("pivot"),
        expr("count(*) > 1 AND bool_or(is_anchor)").alias("may_link"),
    )
    with_pivot = join_summary(
        probes, pivots.filter("may_link"), ["band", "shingle"], "inner"
    )
    return with_pivot.groupBy(*GROUP, "doc_id").agg(
        bool_or("is_anchor").alias("is_anchor")
    )


def _mark_core_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of groups that span several components, flagging each group's largest as ``is_core``."""
    labelled = members.join(components, "doc_id", "left").withColumn(
        "label", coalesce("component_id", "doc_id")
    )
    component_sizes = labelled.groupBy(*GROUP, "label").count().groupBy(*GROUP)
    cores = component_sizes.agg(
        F.max(struct("count", "label"))["label"].alias("core"),
        count("*").alias("n_parts"),
    )
    with_core = join_summary(labelled, cores.filter("n_parts > 1"), GROUP, "inner")
    return materialize_as_table(
        with_core.select(*members.columns, expr("label = core").alias("is_core"))
    )


def _assign_join_sides(members: DataFrame) -> DataFrame:
    """Assign anchors to the left side of the join and all members to the right side."""
    return members.withColumn(
        "is_left", explode(expr("if(is_anchor, array(true, false), array(false))"))
    )
