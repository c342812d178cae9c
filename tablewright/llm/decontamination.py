"""Find benchmark passages in training documents, allowing for word substitutions. Uses only built-in functions.

A spaced seed is the hash of the words that a fixed mask selects from a run of words. Matching seeds give the
candidate positions at which a document and a benchmark item are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    stack,
    transform,
    when,
    xxhash64,
)

from tablewright.llm.ids import deduplicate_by_id
from tablewright.operators.joins import join_summary, filter_by_ids
from tablewright.workspace import materialize_as_table

# Kana and Chinese characters are written without spaces, so each is a word. Other words are runs of letters and digits.
_UNSPACED = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+|[{_UNSPACED}]"

# Caps the broadcast Bloom filter at this many rows of two longs, regardless of the benchmark's size.
_FILTER_BLOCKS = 2**21


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words of which at most ``substitutions`` differ.

    A ``1`` in a mask selects a word and a ``0`` ignores it. The masks must be lossless: for any placement of the
    substitutions, at least one mask must fit in the window without selecting a substituted word.

    An item shorter than a window must match in full, with at most ``short_substitutions`` words replaced and more
    than half of them unchanged. Items of any length are searched and reported, but an item with fewer than
    ``least_item_words`` words may be a common phrase, so it does not mark a document as contaminated.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    short_substitutions: int = 0
    least_item_words: int = 7

    def __post_init__(self) -> None:
        if self.short_substitutions < 0 or self.least_item_words > self.window:
            raise ValueError(
                f"substitutions are not negative, and a whole window always counts, unlike in {self}"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {replaced} are replaced"
                )

    @property
    def shortest_mask(self) -> int:
        """Length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it, in words."""
        return self.window - (1 if self.short_substitutions else self.shortest_mask)

    def tolerance(self, item_words: Column) -> Column:
        """Return the number of substitutions allowed per window for an item of ``item_words`` words."""
        short_item_tolerance = least(
            floor((item_words - 1) / 2), lit(self.short_substitutions)
        )
        return when(item_words >= self.window, self.substitutions).otherwise(
            greatest(short_item_tolerance, lit(0))
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the passages of ``docs`` (``doc_id, text``) that match the ``benchmark`` (``item_id, text``).

    Returns ``doc_id, item_id, doc_start, item_start, n_words``, with zero-based word offsets. Overlapping or adjacent
    matching windows with the same alignment are merged into one passage. Case, punctuation and whitespace are ignored.
    Short items are included, even single-word ones.

    Null and empty texts match nothing, and long texts are searched in full. Documents are deduplicated with
    ``deduplicate_by_id``. Duplicate items count once, and an item without an id is reported with a null ``item_id``.
    Other columns are ignored.
    """
    return _find_matching_passages(
        *_find_candidate_seeds(
            deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"),
            benchmark,
            rule,
        ),
        rule,
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, longest_overlap, n_short_items`` for each document ``find_overlaps`` searches.

    Overlap is measured in words. Items shorter than the rule's ``least_item_words`` count only towards
    ``n_short_items``. Documents with identical seed hits are verified through one representative, so an instruction
    shared by thousands of documents and thousands of items does not produce millions of pairs. If the benchmark is
    empty, no document is contaminated.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    doc_seeds, item_seeds = _find_candidate_seeds(docs, benchmark, rule)
    representatives, representative_seeds = _select_representatives(
        doc_seeds, item_seeds, rule
    )
    passages_by_item = _find_matching_passages(
        representative_seeds, item_seeds, rule
    ).groupBy(col("doc_id").alias("deputy"), "item_id")
    meets_min_length = col("n_words") >= rule.least_item_words
    totals = (
        passages_by_item.agg(F.max("n_words").alias("n_words"))
        .groupBy("deputy")
        .agg(
            count_if(meets_min_length).alias("n_items"),
            F.max(when(meets_min_length, col("n_words"))).alias("longest_overlap"),
            count_if(~meets_min_length).alias("n_short_items"),
        )
    )
    doc_totals = (
        docs.select("doc_id")
        .join(
            join_summary(representatives, totals, ["deputy"], "inner"), "doc_id", "left"
        )
        .fillna(0)
    )
    return doc_totals.selectExpr(
        "doc_id",
        "n_items > 0 AS contaminated",
        "n_items",
        "longest_overlap",
        "n_short_items",
    )


def find_contaminated_ids(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the ``doc_id`` of each document ``flag_contaminated`` would flag, handling nulls and duplicates the same way.

    A seed's windows depend only on its context words, so item seeds are also deduplicated by context here.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    doc_seeds, item_seeds = _find_candidate_seeds(
        docs, benchmark, rule, rule.least_item_words
    )
    representatives, representative_seeds = _select_representatives(
        doc_seeds, item_seeds, rule
    )
    distinct_item_seeds = item_seeds.dropDuplicates(["seed", "item_context"])
    contaminated = (
        _verified_windows(representative_seeds.join(distinct_item_seeds, "seed"), rule)
        .selectExpr("doc_id AS deputy")
        .distinct()
    )
    return join_summary(representatives, contaminated, ["deputy"], "inner").select(
        "doc_id"
    )


def _find_candidate_seeds(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, min_item_words: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the document seeds that may match an item of at least ``min_item_words`` words, and those items' seeds."""
    items = benchmark.select("item_id", "text").distinct()
    all_ngram_lengths = range(1, rule.shortest_mask)
    all_item_seeds = _with_context(
        _generate_seeds(items, "item_id", rule, all_ngram_lengths, only_pieces=True),
        "item",
        rule,
    )
    item_seeds = materialize_as_table(
        all_item_seeds.filter(col("item_words") >= min_item_words)
    )
    piece_lengths = (
        item_seeds.select(_short_item_piece_length(col("item_words"), rule))
        .distinct()
        .collect()
    )
    ngram_lengths = sorted(
        length for (length,) in piece_lengths if length in all_ngram_lengths
    )
    return (
        _with_context(
            _bloom_filter_seeds(
                _generate_seeds(docs, "doc_id", rule, ngram_lengths), item_seeds
            ),
            "doc",
            rule,
        ),
        item_seeds,
    )


def _short_item_piece_length(item_words: Column, rule: OverlapRule) -> Column:
    """Return the length that splits a short item into ``tolerance + 1`` pieces, so one matches exactly. Null otherwise."""
    return when(
        item_words < rule.window, floor(item_words / (rule.tolerance(item_words) + 1))
    )


def _select_representatives(
    doc_seeds: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Map each document with a hit to its representative (``doc_id, deputy``), and return the representatives' seeds too.

    A context word can only match if some item has the same word at the same offset from the same seed. Documents whose
    seeds have the same spacing and agree on all such words therefore have the same overlaps, so the one with the
    smallest ``doc_id`` represents the group.
    """
    doc_seeds = materialize_as_table(doc_seeds)
    explode_template = "posexplode({}_context) AS (place, word)"
    item_context_hashes = item_seeds.selectExpr(
        "seed", explode_template.format("item")
    ).selectExpr("xxhash64(seed, place, word) AS neighbour")
    bounds_hash_expr = f"xxhash64(least(doc_at, {rule.reach}), least(doc_words - doc_at, {rule.window})) AS room"
    context_words = doc_seeds.selectExpr(
        "doc_id", "doc_at", "seed", bounds_hash_expr, explode_template.format("doc")
    )
    doc_context_hashes = context_words.selectExpr(
        "doc_id", "doc_at", "room", "xxhash64(seed, place, word) AS neighbour"
    )
    matched_context = doc_context_hashes.join(
        materialize_as_table(item_context_hashes.distinct()), "neighbour", "left_semi"
    )
    hits = matched_context.groupBy("doc_id", "doc_at").agg(
        expr("bit_xor(xxhash64(neighbour, room)) AS look")
    )
    sorted_hits = hits.groupBy("doc_id").agg(
        expr("sort_array(collect_list(struct(doc_at, look))) AS hits")
    )
    fingerprint_expr = "xxhash64(transform(hits, hit -> struct(hit.doc_at - hits[0].doc_at, hit.look))) AS look"
    fingerprints = materialize_as_table(
        sorted_hits.selectExpr("doc_id", fingerprint_expr)
    )
    representative_ids = materialize_as_table(
        fingerprints.groupBy("look").agg(F.min("doc_id").alias("doc_id"))
    )
    representatives = fingerprints.join(
        representative_ids.withColumnRenamed("doc_id", "deputy"), "look"
    ).drop("look")
    return representatives, filter_by_ids(doc_seeds, representative_ids, "doc_id")


def _find_matching_passages(
    doc_seeds: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    windows = _verified_windows(doc_seeds.join(item_seeds, "seed"), rule).distinct()
    alignment_window_spec = Window.partitionBy("doc_id", "item_id", "shift").orderBy(
        "start", "stop"
    )
    max_previous_stop = F.max("stop").over(
        alignment_window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_passage_ids = windows.withColumn(
        "passage",
        count_if(col("start") > max_previous_stop).over(alignment_window_spec),
    )
    passages = with_passage_ids.groupBy("doc_id", "item_id", "shift", "passage").agg(
        F.min("start").alias("doc_start"),
        (F.max("stop") - F.min("start")).alias("n_words"),
    )
    return passages.selectExpr(
        "doc_id", "item_id", "doc_start", "doc_start + shift AS item_start", "n_words"
    )


def _generate_seeds(
    texts: DataFrame,
    key: str,
    rule: OverlapRule,
    ngram_lengths: Sequence[int],
    only_pieces: bool = False,
) -> DataFrame:
    """Return one row per mask and position ``at`` where it fits. Codegen shares ``words`` across the rows of a text.

    ``ngram_lengths`` adds contiguous masks of those lengths. With ``only_pieces``, these masks apply only to the
    pieces of short texts.
    """
    masks = [
        *enumerate(rule.masks),
        *((-length, "1" * length) for length in ngram_lengths),
    ]
    word_hashes = transform(
        regexp_extract_all(lower("text"), lit(WORD), 0), lambda word: xxhash64(word)
    )
    tokenized = texts.select(key, word_hashes.alias("words"))
    positions = tokenized.select(
        key, "words", explode(sequence(lit(0), size("words"))).alias("at")
    )

    def compute_seed(mask_id: int, mask: str) -> Column:
        selected_words = [
            col("words")[col("at") + offset] for offset in _mask_offsets(mask)
        ]
        is_valid_position = col("at").between(0, size("words") - len(mask))
        if only_pieces and mask not in rule.masks:
            is_valid_position &= (
                _short_item_piece_length(size("words"), rule) == len(mask)
            ) & (col("at") % len(mask) == 0)
        return when(is_valid_position, xxhash64(lit(mask_id), *selected_words))

    seeds = stack(
        lit(len(masks)), *(compute_seed(mask_id, mask) for mask_id, mask in masks)
    )
    return positions.select("*", seeds.alias("seed")).filter("seed IS NOT NULL")


def _bloom_filter_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Drop nearly all unmatched document seeds before the shuffle, using a blocked Bloom filter (no false negatives)."""
    block = col("seed").bitwiseAND(_FILTER_BLOCKS - 1).alias("block")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (32, 38, 44, 50)
        )
    )
    bloom_filter = item_seeds.groupBy(block).agg(bit_or(bits).alias("known"))
    probed = doc_seeds.select("*", block).join(broadcast(bloom_filter), "block")
    return probed.filter(col("known").bitwiseAND(bits) == bits)


def _with_context(seeds: DataFrame, prefix: str, rule: OverlapRule) -> DataFrame:
    """Keep only the words that a window containing the seed can cover, padded with nulls past the ends of the text."""
    context_words = [
        get("words", col("at") + offset) for offset in range(-rule.reach, rule.window)
    ]
    return seeds.select(
        "seed",
        f"{prefix}_id",
        col("at").alias(f"{prefix}_at"),
        size("words").alias(f"{prefix}_words"),
        array(*context_words).alias(f"{prefix}_context"),
    )


def _verified_windows(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the windows around each hit that lie inside both texts and stay within the substitution tolerance."""
    window_length = least("item_words", lit(rule.window))
    max_mismatches = rule.tolerance(col("item_words"))
    candidates = hits.withColumn("offset", explode(sequence(lit(0), lit(rule.reach))))
    doc_start, item_start = (
        col(position_col) + col("offset") - rule.reach
        for position_col in ("doc_at", "item_at")
    )

    def mismatch_at(word_index: int) -> Column:
        context_index = col("offset") + word_index
        return (
            (window_length > word_index)
            & ~col("doc_context")[context_index].eqNullSafe(
                col("item_context")[context_index]
            )
        ).cast("int")

    in_bounds = doc_start.between(
        0, col("doc_words") - window_length
    ) & item_start.between(0, col("item_words") - window_length)
    return candidates.filter(
        in_bounds
        & (reduce(add, map(mismatch_at, range(rule.window))) <= max_mismatches)
    ).select(
        "doc_id",
        "item_id",
        (col("item_at") - col("doc_at")).alias("shift"),
        doc_start.alias("start"),
        (doc_start + window_length).alias("stop"),
    )
