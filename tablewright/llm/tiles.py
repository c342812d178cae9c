"""Compare shingle sets within a size band in bounded-size tiles, using a bitmap filter and then exact verification.

Each shingle toggles one hashed bit in its set's bitmap. Shared shingles cancel out, so the Hamming distance between
two bitmaps is at most the size of the sets' symmetric difference. This gives an upper bound on their overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablewright.operators.joins import join_summary, filter_by_ids
from tablewright.workspace import materialize_as_table

GROUP = ["band", "pivot"]

# Expected maximum number of sets and shingles on one side of a tile. A single large set may exceed the shingle limit.
SETS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 2**21

_TILE = [*GROUP, "left_block", "right_block"]
_LINK = pa.struct({"doc_id": pa.int64(), "other_id": pa.int64()})


def size_band(n_shingles: Column) -> Column:
    """Bucket a set size by powers of two. Band ``b`` covers sizes in ``[2 ** (b - 1), 2 ** b)``."""
    return length(F.bin(n_shingles))


def find_links(
    members: DataFrame, shingle_sets: DataFrame, percent: int, *, every_link: bool
) -> DataFrame:
    """Return ``doc_id, other_id`` links between similar left and right members of each group.

    ``members`` has ``band, pivot, doc_id, is_left, is_core``, and ``shingle_sets`` provides their ``shingles``. Core
    members are already known to be connected and are not compared with each other. If ``every_link`` is false, each
    tile also skips pairs that it has already connected, so it returns fewer links than it has members.
    """
    assignments = materialize_as_table(_assign_tiles(members))
    with_shingles = assignments.join(
        filter_by_ids(shingle_sets, assignments, "doc_id").select("doc_id", "shingles"),
        "doc_id",
    )

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = (
            link
            for _, tile_rows in groupby(_rows(batches), itemgetter(0))
            for link in _link_tile(
                [member for _, member in tile_rows], percent, every_link
            )
        )
        while link_batch := list(islice(links, 10_000)):
            yield pa.RecordBatch.from_struct_array(pa.array(link_batch, _LINK))

    tiles = with_shingles.repartition(*_TILE).sortWithinPartitions(*_TILE)
    return tiles.mapInArrow(link_tiles, "doc_id BIGINT, other_id BIGINT")


def build_bitmaps(shingle_sets: list[np.ndarray], n_bits: int) -> np.ndarray:
    """Return one bitmap per set as a row of 64-bit words. ``n_bits`` must be a power of two and at least 64."""
    parities = (
        np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
        for shingles in shingle_sets
    )
    return np.array([np.packbits(bits.astype(bool)) for bits in parities]).view(
        np.uint64
    )


def count_common(first: np.ndarray, second: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return int(
        np.count_nonzero(second.take(second.searchsorted(first), mode="clip") == first)
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each side of a group into blocks, and replicate each member to every tile of its block.

    Core blocks are numbered down from -1 and non-core blocks up from 0.
    """
    capacity = greatest(
        lit(1), least(lit(SETS_PER_BLOCK), SHINGLES_PER_BLOCK / F.pow(2, "band"))
    )
    is_left = col("is_left")
    is_core = col("is_core")

    def count_blocks(side_filter: Column) -> Column:
        n_core, n_non_core = (
            ceil(count_if(side_filter & condition) / capacity)
            for condition in (is_core, ~is_core)
        )
        return struct(n_core.alias("core"), n_non_core.alias("rest"))

    block_counts = members.groupBy(*GROUP).agg(
        count_blocks(is_left).alias("left"), count_blocks(~is_left).alias("right")
    )
    own_counts = when(is_left, col("left")).otherwise(col("right"))
    other_counts = when(is_left, col("right")).otherwise(col("left"))
    doc_hash = xxhash64("doc_id")
    block = when(is_core, -1 - pmod(doc_hash, own_counts["core"])).otherwise(
        pmod(doc_hash, own_counts["rest"])
    )
    first_block = when(is_core, 0).otherwise(-other_counts["core"])
    last_block = other_counts["rest"] - 1
    candidates = join_summary(members, block_counts, GROUP, "inner").filter(
        first_block <= last_block
    )
    return candidates.withColumn(
        "facing", explode(sequence(first_block, last_block))
    ).select(
        *GROUP,
        when(is_left, block).otherwise(col("facing")).alias("left_block"),
        when(is_left, col("facing")).otherwise(block).alias("right_block"),
        "doc_id",
        "is_left",
    )


def _rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, tuple[int, bool, np.ndarray]]]:
    for batch in batches:
        tile_keys = zip(*(batch[name].to_pylist() for name in _TILE))
        shingle_sets = batch["shingles"].to_numpy(zero_copy_only=False)
        yield from zip(
            tile_keys,
            zip(
                batch["doc_id"].to_pylist(), batch["is_left"].to_pylist(), shingle_sets
            ),
        )


def _link_tile(
    members: list[tuple[int, bool, np.ndarray]], percent: int, every_link: bool
) -> Iterator[tuple[int, int]]:
    members.sort(key=lambda member: (not member[1], member[0]))
    doc_ids, left_flags, shingle_sets = zip(*members)
    n_left = sum(left_flags)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitmaps = build_bitmaps(shingle_sets, max(64, 4 << int(sizes.max()).bit_length()))
    components = np.array(doc_ids)
    for left in range(n_left):
        totals = sizes[left] + sizes[n_left:]
        distances = np.bitwise_count(bitmaps[left] ^ bitmaps[n_left:]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = _is_similar((totals - distances) // 2, totals, percent) & (
            components[n_left:] != components[left]
        )
        for right in (n_left + np.flatnonzero(is_candidate)).tolist():
            if components[right] == components[left]:
                continue
            if _is_similar(
                count_common(shingle_sets[left], shingle_sets[right]),
                sizes[left] + sizes[right],
                percent,
            ):
                yield doc_ids[left], doc_ids[right]
                if not every_link:
                    components[components == components[right]] = components[left]


def _is_similar(overlap, total_size, percent: int):
    return 100 * overlap >= percent * (total_size - overlap)
