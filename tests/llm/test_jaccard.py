import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm import jaccard, jobs, tiles
from tablewright.llm.components import connected_components
from tablewright.llm.jaccard import SimilarityRule, group_similar, find_similar_pairs
from tablewright.llm.jobs_sql import NEAR_COPY_GROUPS
from tests.llm.support import collect_by_id, get_test_data_dir, random_words, table
from tests.support import assert_matches_sql


def generate_near_duplicates(seed):
    """Generate clusters of texts of varying length by editing earlier cluster members. Some clusters share a passage."""
    rng, texts = random.Random(seed), []
    for size in (1, 3, 6, 16, 31, 34, 64, 70, 130, 260):
        cluster = [random_words(size, size, 300) + random_words(0, 20) * (size % 2)]
        for _ in range(24):
            words = list(rng.choice(cluster))
            start = rng.randrange(size + 1)
            words[start : start + rng.randrange(2 + size // 8)] = random_words(
                rng.random(), rng.randrange(3), 300
            )
            cluster.append(words)
        texts += cluster
    rng.shuffle(texts)
    return texts


def find_similar_pairs_brute_force(texts, rule):
    starts = [range(max(len(words) - rule.n_words + 1, bool(words))) for words in texts]
    shingle_sets = [
        {tuple(words[i : i + rule.n_words]) for i in offsets}
        for words, offsets in zip(texts, starts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    return shingle_sets, {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= rule.percent * len(a | b)
    }


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "rule, sets_per_block",
    [
        (SimilarityRule(4, 85), 1024),
        (SimilarityRule(5, 80), 3),
        (SimilarityRule(1, 40), 16),
    ],
)
def test_groups_match_brute_force(spark, monkeypatch, rule, sets_per_block):
    monkeypatch.setattr(tiles, "SETS_PER_BLOCK", sets_per_block)
    texts = generate_near_duplicates(rule.percent)
    shingle_sets, edges = find_similar_pairs_brute_force(texts, rule)
    groups_df = group_similar(table(spark, list(enumerate(map(" ".join, texts)))), rule)
    expected = zip(
        range(len(texts)),
        map(len, shingle_sets),
        label_connected_components(len(texts), edges),
    )
    assert sorted(groups_df.collect()) == list(expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SETS_PER_BLOCK", 5)
    texts = generate_near_duplicates(1)
    shingle_sets, edges = find_similar_pairs_brute_force(texts, SimilarityRule())
    first_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        table(spark, list(enumerate(map(" ".join, texts))))
    )
    assert sorted(pairs_df.collect()) == sorted(
        (i, j) for i, j in edges if first_ids[i] == i and first_ids[j] == j
    )
    assert [row.first_id for row in sorted(members_df.collect())] == first_ids


def test_edge_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    edge_counts = []

    def find_links_spy(*args, **kwargs):
        edges_df = tiles.find_links(*args, **kwargs)
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(jaccard, "find_links", find_links_spy)
    base_text = " ".join(random_words(1, 60))
    groups_df = group_similar(
        table(spark, [(n, f"{base_text} own{n}") for n in range(3000)])
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert edge_counts == [2999, 0]


def test_edge_case_documents(spark):
    long_words = random_words(1, 150_000)
    boundary_words = random_words(2, 23)
    docs = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n"), (None, "a b")],
        *[(5, "A  b"), (6, "a\x0bB"), (6, "a\x0bB"), (7, "a\xa0b"), (8, "É"), (9, "é")],
        *[
            (10, " ".join(long_words)),
            (11, " ".join(long_words[9000:])),
            (12, " ".join(long_words[:100_000])),
        ],
        *[
            (13, " ".join(boundary_words)),
            (14, " ".join(boundary_words[:20])),
            (15, " ".join(boundary_words[4:])),
        ],
    ]
    groups = collect_by_id(group_similar(table(spark, docs), SimilarityRule(4, 85)))
    duplicates = {
        doc_id: row.component_id
        for doc_id, row in groups.items()
        if row.component_id != doc_id
    }
    assert duplicates == {6: 5, 11: 10, 14: 13}
    assert [groups[doc_id].n_shingles for doc_id in range(1, 11)] == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        149_997,
    ]
    assert len(groups) == 15 and group_similar(table(spark, [])).collect() == []


@given(*[st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1)] * 3)
def test_bitmaps_give_upper_bound_on_intersection_size(common, left_extra, right_extra):
    left, right = (
        np.array(sorted(common | extra)) for extra in (left_extra, right_extra)
    )
    signatures = tiles.build_bitmaps([left, right], 64)
    upper_bound = (
        len(left) + len(right) - np.bitwise_count(signatures[0] ^ signatures[1]).sum()
    ) / 2
    assert (
        upper_bound
        >= tiles.count_common(left, right)
        == len((common | left_extra) & (common | right_extra))
    )


def test_connected_components_of_long_chain_and_star(spark):
    nodes = random.Random(7).sample(range(300), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:290]),
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "a BIGINT, b BIGINT")
        ).collect()
    )
    assert [
        labels.get(node, node) for node in range(300)
    ] == label_connected_components(300, edges)


def test_job_matches_reference_sql(spark):
    assert_matches_sql(
        jobs.near_copy_groups(spark, get_test_data_dir()),
        get_test_data_dir(),
        NEAR_COPY_GROUPS,
    )
