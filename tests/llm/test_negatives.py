import math
import random
from itertools import zip_longest

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablewright.llm import jobs, negatives, strassen
from tablewright.llm.heaps import EMPTY_SCORE, TopKHeaps
from tablewright.llm.jobs_sql import HARD_NEGATIVES
from tablewright.llm.negatives import MiningConfig, TilingConfig, mine_hard_negatives
from tests.llm.support import get_test_data_dir, table
from tests.support import assert_matches_sql, assert_same_rows, get_final_plan

EMBEDDING_SCHEMA = "vec_id BIGINT, label STRING, embedding ARRAY<DOUBLE>"


def mine_negatives_brute_force(rows, anchor_stride, config):
    valid_rows = {
        key: (label, [math.floor(config.scale * value) for value in vector])
        for key, label, vector in rows
        if None not in (key, label, vector)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    for anchor in (key for key in valid_rows if key % anchor_stride == 0):
        label, vector = valid_rows[anchor]
        scores = {
            key: sum(
                a * b for a, b in zip_longest(vector, valid_rows[key][1], fillvalue=0)
            )
            for key in valid_rows
        }
        ranked = sorted(
            valid_rows.keys() - {anchor}, key=lambda key: (-scores[key], key)
        )
        for positive in [key for key in ranked if valid_rows[key][0] == label][
            : config.n_positives
        ]:
            low, high = (
                config.least_percent * scores[positive],
                config.most_percent * scores[positive],
            )
            hard_negatives = [
                key
                for key in ranked
                if valid_rows[key][0] != label and low <= 100 * scores[key] <= high
            ]
            for rank, negative in enumerate(hard_negatives[: config.n_negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def assert_matches_brute_force(
    spark, rows, anchor_stride, config=MiningConfig(), tiling=TilingConfig()
):
    triplets_df = mine_hard_negatives(
        table(spark, rows, EMBEDDING_SCHEMA),
        col("vec_id") % anchor_stride == 0,
        config,
        tiling,
    )
    assert_same_rows(
        triplets_df,
        expected := list(mine_negatives_brute_force(rows, anchor_stride, config)),
    )
    return expected


@pytest.mark.parametrize(
    "width, rule, tiling",
    [
        (67, MiningConfig(), TilingConfig()),
        (3, MiningConfig(scale=2), TilingConfig(60, 100, 4, 7)),
        (5, MiningConfig(3, 2, 6, 0, 100), TilingConfig(200, 10**6, 64, 16)),
    ],
)
def test_triplets_match_brute_force(spark, width, rule, tiling):
    rng = random.Random(width)
    rows = [
        (key, rng.choice("aaabc"), [rng.uniform(-1, 1) for _ in range(width)])
        for key in range(-150, 250)
    ]
    assert len(assert_matches_brute_force(spark, rows, 5, rule, tiling)) > 500


def test_positive_search_is_restricted_to_same_label_group(spark, monkeypatch):
    assignments = []
    original_deal = negatives._deal
    rng = random.Random(1)
    monkeypatch.setattr(
        negatives,
        "_deal",
        lambda *args: assignments.append(original_deal(*args)) or assignments[-1],
    )
    labels = [f"class {key % 101}" if key % 3 else "hot" for key in range(1200)]
    rows = [
        (key, label, [rng.random(), rng.random()]) for key, label in enumerate(labels)
    ]
    assert_matches_brute_force(spark, rows, 5, tiling=TilingConfig(anchor_entries=32))
    n_positive_search_rows, n_negative_search_rows = (df.count() for df in assignments)
    assert n_positive_search_rows < n_negative_search_rows / 3


def test_ignores_invalid_rows_and_breaks_ties_by_id(spark):
    rows = [
        (key, "ab"[key % 3 == 1], [0.5, 0.5] if key % 3 != 1 else [0.5, 0.25])
        for key in range(60)
    ]
    rows += [
        rows[0],
        rows[1],
        (None, "b", [0.5, 0.4]),
        (100, None, [0.5, 0.4]),
        (110, "b", None),
    ]
    rows += [
        (120 + i, "b", [0.9, invalid_value])
        for i, invalid_value in enumerate((None, math.nan, math.inf, -math.inf))
    ]
    rows += [
        (130, "b", [0.9]),
        (140, "a", []),
        (150, "alone", [0.1, 0.1]),
        (160, "c", [1.0]),
        (161, "c", [-1.0]),
    ]
    triplets = assert_matches_brute_force(spark, rows, 10)
    assert [triplet[3] for triplet in triplets[:3]] == [130, 1, 4]
    assert {triplet[0] for triplet in triplets}.isdisjoint({100, 110, 120, 150, 160})


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "a", [1.0]), (3, "b", [0.7])],
        [(0, "a", []), (1, "a", []), (3, "b", [])],
    ],
)
def test_tables_without_rows_anchors_or_dimensions(spark, rows):
    assert_matches_brute_force(spark, rows, 2)


def test_scores_are_exact_beyond_double_precision_and_raise_on_int64_overflow(spark):
    large_value = 2.0**30
    rows = [
        (0, "a", [large_value, 1]),
        (1, "a", [large_value, 1]),
        *((n, "b", [large_value / 2, n - 3]) for n in range(2, 6)),
    ]
    assert [
        triplet[3]
        for triplet in assert_matches_brute_force(spark, rows, 9, MiningConfig(scale=1))
    ] == [5, 4]
    with pytest.raises(Exception, match="may not fit into 64 bits"):
        assert_matches_brute_force(spark, rows, 9)


@settings(deadline=None)
@given(
    st.tuples(*[st.integers(0, 19)] * 3), st.integers(2, 6), st.sampled_from([3, 2**63])
)
def test_strassen_matches_matmul_even_on_overflow(dims, leaf_size, bound):
    left, right = (
        np.random.default_rng(dims).integers(-bound, bound, shape)
        for shape in (dims[:2], dims[1:])
    )
    assert np.array_equal(strassen.multiply(left, right, leaf_size), left @ right)


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    leaf_shapes = []
    monkeypatch.setattr(
        np,
        "einsum",
        lambda _, left, right: leaf_shapes.append(left.shape) or left @ right,
    )
    strassen.multiply(np.ones((127, 64), np.int64), np.ones((64, 2048), np.int64))
    assert leaf_shapes == [(32, 16)] * 49


@given(
    st.lists(st.sampled_from([EMPTY_SCORE, -2, 0, 1, 5]), min_size=1, max_size=40),
    st.integers(1, 8),
    st.randoms(),
)
def test_heap_merge_keeps_top_k_regardless_of_merge_order(scores, k, rng):
    partitions = [rng.randrange(5) for _ in scores]
    merged = TopKHeaps(2, k)
    for partition in rng.sample(sorted(set(partitions)), len(set(partitions))):
        ids = np.flatnonzero(np.array(partitions) == partition)
        merged.merge(
            TopKHeaps.of_rows(np.array([scores])[:, ids], ids - 20, k), np.array([1])
        )
    ranked = sorted(
        (-score, i - 20) for i, score in enumerate(scores) if score != EMPTY_SCORE
    )
    assert sorted(zip(*merged.entries())) == sorted(
        (1, key, -score) for score, key in ranked[:k]
    )


def test_job_matches_reference_sql_without_cross_join(spark):
    triplets_df = jobs.hard_negatives(spark, get_test_data_dir("sf0.1"))
    assert_matches_sql(triplets_df, get_test_data_dir("sf0.1"), HARD_NEGATIVES)
    assert not any(
        join in get_final_plan(triplets_df) for join in ("Cartesian", "NestedLoop")
    )
