"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the document id and the child's name,
divided by its weight, and the lowest score wins. Each child therefore receives documents in proportion to its weight,
and changing weights only moves documents into or out of the subtrees whose weights changed.

The tree may contain out-of-service shards. A document routed to one is rehashed for that region, adds a new draw to the
region's score and is routed again. Enabling or disabling a shard, or adding a region, therefore moves no documents
between the other shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, shiftright, xxhash64
from pyspark.sql.types import IntegerType

from tablewright.llm.ids import deduplicate_by_id
from tablewright.llm.numbering import number_rows
from tablewright.llm.words import combine_hashes

# Each shard's documents are split into 2 ** _SECTION_BITS hash ranges, and each range is numbered by a single task.
_SECTION_BITS = 10


class Shard(NamedTuple):
    """A leaf of the shard tree. Rack names are scoped to their region."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


class _Node(NamedTuple):
    salt: np.uint64
    weight: float
    children: list[_Node]
    shard: Shard


def even_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 4
) -> list[Shard]:
    """Build equally weighted shards ``0`` to ``n_shards - 1``, filling racks and regions in order.

    The last region is padded with out-of-service shards.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            shard_id,
            f"region-{shard_id // shards_per_region}",
            f"rack-{shard_id // shards_per_rack}",
            1.0,
            shard_id < n_shards,
        )
        for shard_id in range(n_shards + -n_shards % shards_per_region)
    ]


def shard_for_key(key: Column | str, tree: Sequence[Shard]) -> Column:
    """Return the shard number for each key. The result depends only on the key, which may be null, and the tree."""
    if not any(shard.in_service for shard in tree) or not all(
        shard.weight > 0 for shard in tree
    ):
        raise ValueError(
            "a tree has positive weights and at least one shard in service"
        )
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("two shards have the same number")
    regions = _build_subtrees(tree, ("region", "rack", "number"), "")

    @arrow_udf(IntegerType())
    def assign_shard_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(
            _assign_shards(hashes.to_numpy().view(np.uint64), regions), pa.int32()
        )

    return assign_shard_udf(xxhash64(key))


def assign_slots(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Return ``doc_id, shard, slot`` for each document. Slots are consecutive from 0 within a shard, in hash order.

    Only ``doc_id`` is read, so other columns do not affect the result. Null ids are dropped, duplicate ids count once,
    and empty input gives empty output.
    """
    ids = docs.select("doc_id").dropna().distinct()
    slot_hash = xxhash64("doc_id", lit("slot"))
    sharded = ids.withColumn("shard", shard_for_key("doc_id", tree))
    numbered = number_rows(
        sharded,
        "shard",
        shiftright(slot_hash, 64 - _SECTION_BITS),
        [slot_hash, "doc_id"],
    )
    return numbered.selectExpr("doc_id", "shard", "position AS slot")


def write_shards(docs: DataFrame, tree: Sequence[Shard], output_dir: str) -> None:
    """Deduplicate documents by id and write them to a new ``output_dir`` as Parquet partitioned by ``shard``.

    Existing ``shard`` and ``slot`` columns are replaced. A large shard is split across several files.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text").drop("shard", "slot")
    sharded = docs.join(assign_slots(docs, tree), "doc_id").hint("rebalance", "shard")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], path: str
) -> list[_Node]:
    shards_by_path = defaultdict(list)
    for shard in shards if levels else ():
        shards_by_path[f"{path}/{getattr(shard, levels[0])}"].append(shard)
    return [
        _Node(
            np.uint64(xxhash.xxh3_64_intdigest(child_path.encode())),
            sum(shard.weight for shard in child_shards),
            _build_subtrees(child_shards, levels[1:], child_path),
            child_shards[0],
        )
        for child_path, child_shards in sorted(shards_by_path.items())
    ]


def _rendezvous_score(keys: np.ndarray, node: _Node) -> np.ndarray:
    uniform = ((combine_hashes(keys, node.salt) >> np.uint64(11)) + 0.5) / 2**53
    return -np.log(uniform) / node.weight


def _route_to_leaf(keys: np.ndarray, node: _Node) -> np.ndarray:
    """Return the shard number each key is routed to from ``node``, or -1 if that shard is out of service."""
    shard_ids = np.full(len(keys), node.shard.number if node.shard.in_service else -1)
    if node.children:
        winners = np.argmin(
            [_rendezvous_score(keys, child) for child in node.children], axis=0
        )
        for child_index in np.unique(winners):
            shard_ids[winners == child_index] = _route_to_leaf(
                keys[winners == child_index], node.children[child_index]
            )
    return shard_ids


def _assign_shards(keys: np.ndarray, regions: list[_Node]) -> np.ndarray:
    shard_ids = np.full(len(keys), -1)
    region_keys = np.tile(keys, (len(regions), 1))
    scores = np.array([_rendezvous_score(keys, region) for region in regions])
    while (unassigned_rows := np.flatnonzero(shard_ids < 0)).size:
        winners = scores[:, unassigned_rows].argmin(axis=0)
        for region_index in np.unique(winners):
            rows = unassigned_rows[winners == region_index]
            shard_ids[rows] = _route_to_leaf(
                region_keys[region_index, rows], regions[region_index]
            )
            region_keys[region_index, rows] = combine_hashes(
                region_keys[region_index, rows], np.uint64(1)
            )
            scores[region_index, rows] += _rendezvous_score(
                region_keys[region_index, rows], regions[region_index]
            )
    return shard_ids
