"""Exact hard negative mining: find rows of other labels that score nearly as high with an anchor as its positives.

Anchors and candidates are partitioned into blocks of bounded size, and each task takes one block of each. It multiplies
them tile by tile with ``strassen`` and merges each tile's ``TopKHeaps`` into its own. Spark then merges across tasks.
The first pass finds each anchor's positives, pairing only blocks in the same label group. Their scores define the score
windows in which a second pass, over all rows, searches for negatives. Tasks emit only their top-k scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, desc, expr, lit, struct

from tablewright.llm import strassen
from tablewright.llm.heaps import EMPTY_SCORE, TopKHeaps
from tablewright.llm.ids import deduplicate_by_id
from tablewright.llm.vectors import is_finite, quantize, stack_vectors
from tablewright.operators.ordering import top_n
from tablewright.workspace import materialize_as_table

_POSITIVE = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE = (*_POSITIVE, "negative_id", "negative_score")
_LARGEST_SCORE = 2**62
_MOST_TASKS = 2**16
_MOST_LABEL_GROUPS = 2**12


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining. Vector entries are quantized to ``floor(scale * entry)``.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score.
    """

    scale: int = 256
    n_positives: int = 5
    n_negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.least_percent <= self.most_percent <= 100
        ):
            raise ValueError(
                f"counts are 1 or more, and the percentages rise within 0 to 100, unlike in {self}"
            )

    def window(self, positive_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive integer bounds on a negative's score, avoiding overflow in intermediate products."""
        quotient, remainder = np.divmod(positive_scores, 100)
        min_pct = self.least_percent
        max_pct = self.most_percent
        return (
            quotient * min_pct + (remainder * min_pct + 99) // 100,
            quotient * max_pct + remainder * max_pct // 100,
        )


class TilingConfig(NamedTuple):
    """Block sizes in vector entries, and tile dimensions in rows. Affects performance only."""

    anchor_entries: int = 2**19
    candidate_entries: int = 2**21
    tile_anchors: int = 128
    tile_candidates: int = 2048


class _Block(NamedTuple):
    """Rows sorted by ascending id. Labels are dictionary-encoded consistently across a task's two blocks."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, rows: np.ndarray | slice) -> _Block:
        return _Block(*(column[rows] for column in self))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningConfig = MiningConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Mine training triplets from ``vec_id, label, embedding``, scoring rows matching ``is_anchor`` against all rows.

    A score is the integer inner product of two quantized vectors. Rows rank by descending score, then ascending id.
    An anchor's positives are the top-ranked other rows with its label. For each positive, the top-ranked rows of other
    labels in its score window yield ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Fewer rows, or none, are returned if too few qualify, for example when the positive's score is below zero.

    Rows with a null id, label or vector, or a null or non-finite entry, are dropped. Duplicate ids are resolved by
    ``deduplicate_by_id``. Duplicate vectors are retained, and short vectors are zero-padded. Other columns are ignored,
    and empty input gives empty output. The job fails if vectors are so large that a score could exceed 62 bits.
    """
    valid = embeddings.filter(col("label").isNotNull() & is_finite("embedding"))
    quantized = valid.select(
        "vec_id", "label", is_anchor, quantize("embedding", rule.scale)
    )
    rows = deduplicate_by_id(
        materialize_as_table(quantized.toDF("vec_id", "label", "is_anchor", "vector")),
        "vec_id",
        "vector",
    )
    anchors = rows.filter("is_anchor")
    entries = _count_entries(rows)
    n_anchor_blocks = max(math.ceil(entries[:, 0].sum() / tiling.anchor_entries), 1)
    n_groups = min(2 ** (n_anchor_blocks - 1).bit_length(), _MOST_LABEL_GROUPS)

    assignments = _deal(
        anchors, rows, entries.reshape(-1, n_groups, 2).sum(axis=0), tiling
    )
    local_top_k = _search_block_pairs(
        assignments, partial(_find_positives, rule, tiling), _POSITIVE
    )
    positives = top_n(
        local_top_k,
        ["anchor_id"],
        [desc("positive_score"), "positive_id"],
        rule.n_positives,
    )
    positives_by_anchor = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        collect_list(struct("positive_id", "positive_score")).alias("positives")
    )
    anchors_with_positives = materialize_as_table(
        anchors.join(positives_by_anchor, "vec_id")
    )
    assignments = _deal(
        anchors_with_positives, rows, entries.sum(axis=0, keepdims=True), tiling
    )
    local_top_k = _search_block_pairs(
        assignments, partial(_find_negatives, rule, tiling), _NEGATIVE
    )
    negatives = top_n(
        local_top_k,
        _POSITIVE[:2],
        [desc("negative_score"), "negative_id"],
        rule.n_negatives,
    )
    return negatives.selectExpr(
        *_POSITIVE[:2], "pos AS rank", "negative_id", "positive_score", "negative_score"
    )


def _label_group(n_groups: int) -> Column:
    return expr(f"pmod(xxhash64(label), {n_groups}) AS label_group")


def _count_entries(rows: DataFrame) -> np.ndarray:
    """Count vector entries per label group, for anchors and for all rows, as if padded to the longest vector."""
    counts = np.zeros((_MOST_LABEL_GROUPS, 2))
    max_dim = 1
    aggregates = map(expr, ("count_if(is_anchor)", "count(*)", "max(size(vector))"))
    for group, n_anchors, n_rows, dim in (
        rows.groupBy(_label_group(_MOST_LABEL_GROUPS)).agg(*aggregates).collect()
    ):
        counts[group], max_dim = (n_anchors, n_rows), max(max_dim, dim)
    return counts * max_dim


def _plan_block_grids(
    entries: np.ndarray, n_cores: int, tiling: TilingConfig
) -> dict[str, np.ndarray]:
    """Plan an ``n_down`` by ``n_across`` grid of block pairs, numbered from ``start``, for each group with anchors."""
    groups = np.flatnonzero(entries[:, 0])
    anchor_entries, total_entries = entries[groups].T
    group_cores = n_cores * (
        anchor_entries * total_entries / (anchor_entries @ total_entries)
    )
    n_down = np.ceil(anchor_entries / tiling.anchor_entries).astype(np.int64)
    n_across = np.ceil(
        np.maximum(total_entries / tiling.candidate_entries, group_cores / n_down)
    ).astype(np.int64)
    start = np.cumsum(n_down * n_across) - n_down * n_across
    return {
        "label_group": groups,
        "n_down": n_down,
        "n_across": n_across,
        "start": start,
    }


def _deal(
    anchors: DataFrame, rows: DataFrame, entries: np.ndarray, tiling: TilingConfig
) -> DataFrame:
    """Replicate each anchor across a row of its group's grid, and each candidate in ``rows`` down a column.

    Each anchor-candidate pair in a group then shares exactly one cell. Both sides are hashed by id, so frequent labels
    or vectors cause no skew. ``entries`` has one row per label group.
    """
    spark = rows.sparkSession
    grids = _plan_block_grids(entries, spark.sparkContext.defaultParallelism, tiling)
    n_tasks = int(np.clip(grids["n_down"] @ grids["n_across"], 1, _MOST_TASKS))
    grids_df = broadcast(spark.createDataFrame(pa.table(grids)))

    def replicate(df: DataFrame, offset: str, n: str, step: str) -> DataFrame:
        pair_expr = f"explode(sequence(start + {offset}, start + {offset} + ({n} - 1) * {step}, {step})) AS pair"
        return (
            df.select("*", _label_group(len(entries)))
            .join(grids_df, "label_group")
            .selectExpr(*df.columns, pair_expr)
        )

    anchor_side = replicate(
        anchors, "pmod(xxhash64(vec_id), n_down) * n_across", "n_across", "1L"
    )
    candidate_side = replicate(
        rows.withColumn("is_anchor", lit(False)),
        "pmod(xxhash64(vec_id), n_across)",
        "n_down",
        "n_across",
    )
    assignments = anchor_side.unionByName(
        candidate_side, allowMissingColumns=True
    ).selectExpr("*", f"int(pair % {n_tasks}) AS task")
    return assignments.repartitionById(n_tasks, "task")


def _search_block_pairs(
    assignments: DataFrame,
    search_fn: Callable[[pa.Table], list[np.ndarray]],
    names: tuple[str, ...],
) -> DataFrame:
    """Apply ``search_fn`` to each block pair."""

    def search_blocks(both: pa.Table) -> pa.Table:
        return pa.table(
            search_fn(
                both.sort_by([("is_anchor", "descending"), ("vec_id", "ascending")])
            ),
            names,
        )

    return assignments.groupBy("task", "pair").applyInArrow(
        search_blocks, ", ".join(f"{name} BIGINT" for name in names)
    )


def _find_positives(
    rule: MiningConfig, tiling: TilingConfig, both: pa.Table
) -> list[np.ndarray]:
    """Find each anchor's top-k positives in a block pair, scoring only rows with the same label."""
    anchors, candidates = _split_anchors_and_candidates(both)
    top_k = TopKHeaps(len(anchors.ids), rule.n_positives)
    for label in np.intersect1d(anchors.labels, candidates.labels):
        anchor_indices = np.flatnonzero(anchors.labels == label)
        label_candidates = candidates.take(candidates.labels == label)
        for rows, tile_candidates, scores in _iter_score_tiles(
            anchors, anchor_indices, label_candidates, tiling
        ):
            scores[anchors.ids[rows, None] == tile_candidates.ids] = EMPTY_SCORE
            top_k.merge(
                TopKHeaps.of_rows(scores, tile_candidates.ids, rule.n_positives), rows
            )
    heap_indices, ids, scores = top_k.entries()
    return [anchors.ids[heap_indices], ids, scores]


def _find_negatives(
    rule: MiningConfig, tiling: TilingConfig, both: pa.Table
) -> list[np.ndarray]:
    """Find the top-k negatives per score window. An anchor's scores are computed once and reused by all its windows."""
    anchors, candidates = _split_anchors_and_candidates(both)
    positives = both["positives"].combine_chunks()[: len(anchors.ids)]
    counts = positives.value_lengths().to_numpy()
    offsets = np.cumsum(counts) - counts
    positive_ids, positive_scores = (
        field.to_numpy() for field in positives.flatten().flatten()
    )
    min_scores, max_scores = rule.window(positive_scores)
    top_k = TopKHeaps(len(positive_ids), rule.n_negatives)
    for rows, tile_candidates, scores in _iter_score_tiles(
        anchors, np.arange(len(counts)), candidates, tiling
    ):
        scores[anchors.labels[rows, None] == tile_candidates.labels] = EMPTY_SCORE
        for window_index in range(counts[rows].max()):
            has_window = counts[rows] > window_index
            windows, window_scores = (
                offsets[rows][has_window] + window_index,
                scores[has_window],
            )
            np.putmask(
                window_scores, window_scores > max_scores[windows, None], EMPTY_SCORE
            )
            top_k.merge(
                TopKHeaps.of_rows(window_scores, tile_candidates.ids, rule.n_negatives),
                windows,
            )
    # A score below a window cannot evict one inside it, so the lower bound only needs applying to the final top-k.
    windows, ids, scores = top_k.entries()
    columns = [
        np.repeat(anchors.ids, counts)[windows],
        positive_ids[windows],
        positive_scores[windows],
        ids,
        scores,
    ]
    return [column[scores >= min_scores[windows]] for column in columns]


def _split_anchors_and_candidates(both: pa.Table) -> tuple[_Block, _Block]:
    """Split a block pair into anchors, which must come first, and candidates.

    By the Cauchy-Schwarz inequality, the vector norms bound every score, so they are used to check for overflow.
    """
    ids = both["vec_id"].to_numpy().astype(np.int64)
    vectors = both["vector"].combine_chunks()
    labels = both["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    rows = _Block(
        ids, labels, stack_vectors(vectors, vectors.value_lengths().to_numpy().max())
    )
    n_anchors = np.count_nonzero(both["is_anchor"].to_numpy())
    norms = np.sqrt(np.einsum("ij,ij->i", rows.vectors, rows.vectors, dtype=np.float64))
    if (
        norms[:n_anchors].max(initial=0) * norms[n_anchors:].max(initial=0)
        >= _LARGEST_SCORE
    ):
        raise OverflowError(
            "the scores of these vectors may not fit into 64 bits; choose a smaller scale"
        )
    return rows.take(slice(n_anchors)), rows.take(slice(n_anchors, None))


def _iter_score_tiles(
    anchors: _Block,
    anchor_indices: np.ndarray,
    candidates: _Block,
    tiling: TilingConfig,
) -> Iterator[tuple[np.ndarray, _Block, np.ndarray]]:
    """Yield each tile's slice of ``anchor_indices``, its candidates and their score matrix."""
    for col_start in range(0, len(candidates.ids), tiling.tile_candidates):
        tile_candidates = candidates.take(
            slice(col_start, col_start + tiling.tile_candidates)
        )
        columns = np.ascontiguousarray(tile_candidates.vectors.T)
        for row_start in range(0, len(anchor_indices), tiling.tile_anchors):
            rows = anchor_indices[row_start : row_start + tiling.tile_anchors]
            yield rows, tile_candidates, strassen.multiply(
                anchors.vectors[rows], columns
            )
