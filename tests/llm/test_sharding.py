import math
import zlib
from collections import Counter

import pytest
import xxhash

from tablewright.llm import jobs
from tablewright.llm.sharding import (
    Shard,
    assign_slots,
    even_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.support import collect_by_id, read_test_rows, get_test_data_dir, table


def collect_shard_assignments(spark, *trees, n=60_000):
    return (
        spark.range(n).select(*(shard_for_key("id", tree) for tree in trees)).collect()
    )


def compute_expected_shard(doc_id, tree):
    """Compute a document's shard by hierarchical rendezvous hashing in pure Python, using the SplitMix64 constants."""

    def mix(state, value):
        mixed = (state * 0x9E3779B97F4A7C15 + value) % 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            mixed = (mixed ^ mixed >> shift) * factor % 2**64
        return mixed

    def draw_exponential(key, node):
        node_path = "".join(f"/{segment}" for segment in node).encode()
        return (
            -math.log(
                ((mix(key, xxhash.xxh3_64_intdigest(node_path)) >> 11) + 0.5) / 2**53
            )
            / weights[node]
        )

    leaves = {(shard.region, shard.rack, shard.number): shard for shard in tree}
    weights = Counter()
    for path, shard in leaves.items():
        weights.update({path[:depth]: shard.weight for depth in (1, 2, 3)})
    initial_key = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    queue = [
        (draw_exponential(initial_key, node), initial_key, node)
        for node in weights
        if len(node) == 1
    ]
    while True:
        queue.sort()
        arrival_time, key, node = queue.pop(0)
        queue.append(
            (arrival_time + draw_exponential(mix(key, 1), node), mix(key, 1), node)
        )
        while node not in leaves:
            node = min(
                (draw_exponential(key, child), child)
                for child in weights
                if child[:-1] == node
            )[1]
        if leaves[node].in_service:
            return leaves[node].number


@pytest.mark.parametrize("n_docs", [0, 300])
def test_job_matches_reference_implementation_including_null_texts(
    spark, tmp_path, n_docs
):
    docs = [(doc_id - 100, (None, "", "é")[doc_id % 3]) for doc_id in range(n_docs)]
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            doc_id,
            len(raw) + 16,
            zlib.crc32(raw),
            "key",
            *(compute_expected_shard(doc_id, even_tree(n)) for n in (40, 41)),
        )
        for doc_id, raw in ((doc_id, (text or "").encode()) for doc_id, text in docs)
    ]
    assert (
        sorted(jobs.shard_placement(spark, str(tmp_path)).drop("slot").collect())
        == expected
    )


def test_adding_shard_stays_balanced_and_only_moves_keys_to_new_shard(spark):
    shard_counts = [1, 2, 4, 5, 15, 16, 17, 18, 40, 41, 48, 49]
    assignments_by_count = dict(
        zip(
            shard_counts,
            zip(*collect_shard_assignments(spark, *map(even_tree, shard_counts))),
        )
    )
    for n, assignments in assignments_by_count.items():
        assert Counter(assignments) == pytest.approx(
            dict.fromkeys(range(n), len(assignments) / n), rel=0.12
        )
        assert all(
            new in (old, n)
            for old, new in zip(
                assignments, assignments_by_count.get(n + 1, assignments)
            )
        )


def test_distribution_follows_weights_and_reweighting_only_moves_keys_to_affected_subtrees(
    spark,
):
    tree = [
        shard._replace(weight=1 + shard.number % 3) for shard in even_tree(12, 2, 2)
    ]
    reweighted_tree = [tree[0]._replace(weight=5), *tree[1:]]
    rows = collect_shard_assignments(spark, tree, reweighted_tree[::-1])
    for shards, assignments in zip((tree, reweighted_tree), zip(*rows)):
        rows_per_weight = len(rows) / sum(shard.weight for shard in shards)
        assert Counter(assignments) == pytest.approx(
            {shard.number: shard.weight * rows_per_weight for shard in shards}, rel=0.08
        )
    for old, new in ((tree[old], tree[new]) for old, new in set(rows) if old != new):
        level = next(
            level
            for level in ("region", "rack", "number")
            if getattr(old, level) != getattr(new, level)
        )
        assert getattr(new, level) == getattr(tree[0], level)


@pytest.mark.parametrize(
    "tree",
    [[], [Shard(0, "a", "a", 0)], [Shard(0, "a", "a", 1, False)], even_tree(16) * 2],
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key("id", tree)


def test_edge_case_documents_are_written_once(spark, out):
    docs = [
        (1, None),
        (2, ""),
        (3, "x" * 2_000_000),
        (4, "same"),
        (5, "same"),
        (5, "same"),
        (None, "nameless"),
    ]
    write_shards(table(spark, docs), even_tree(2), out)
    rows = collect_by_id(spark.read.parquet(out))
    assert {doc_id: row.text for doc_id, row in rows.items()} == dict(docs[:5])
    shard_sizes = Counter(row.shard for row in rows.values())
    expected_slots = {
        (shard, slot) for shard, n in shard_sizes.items() for slot in range(n)
    }
    assert {(row.shard, row.slot) for row in rows.values()} == expected_slots
    assert assign_slots(table(spark, []), even_tree(2)).collect() == []


def test_job_assigns_contiguous_slots(spark):
    rows = collect_by_id(jobs.shard_placement(spark, get_test_data_dir()))
    for doc in read_test_rows("documents"):
        row, raw = rows[doc["doc_id"]], doc["text"].encode()
        assert row[1:4] == (
            len(raw) + 16,
            zlib.crc32(raw),
            "key",
        ) and row.grown_shard in (row.shard, 40)
    shard_sizes = Counter(row.shard for row in rows.values())
    assert sorted(row[4:6] for row in rows.values()) == [
        (n, slot) for n in range(40) for slot in range(shard_sizes[n])
    ]
