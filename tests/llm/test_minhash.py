import random

import numpy as np
import pytest

from tablewright.llm import jobs, minhash
from tablewright.llm.jaccard import SimilarityRule
from tablewright.llm.jobs_sql import NEAR_DUPLICATES_TO_KEEP
from tablewright.llm.minhash import (
    BlockSize,
    drop_near_duplicates,
    group_near_duplicates,
)
from tablewright.llm.signatures import MinHash
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    get_test_data_dir,
    random_words,
    table,
)
from tests.llm.test_jaccard import (
    generate_near_duplicates,
    find_similar_pairs_brute_force,
    label_connected_components,
)
from tests.support import assert_matches_sql


def assert_matches_brute_force(spark, texts, rule, blocks):
    shingle_sets, edges = find_similar_pairs_brute_force(texts, rule)
    labels = label_connected_components(len(texts), edges)
    groups_df = group_near_duplicates(
        table(spark, list(enumerate(map(" ".join, texts)))), rule, blocks=blocks
    )
    assert sorted(groups_df.collect()) == [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    "rule, blocks",
    [
        (SimilarityRule(2, 80), BlockSize()),
        (SimilarityRule(5, 80), BlockSize(3)),
        (SimilarityRule(1, 40), BlockSize(9, 300)),
    ],
)
def test_groups_match_brute_force(spark, rule, blocks):
    assert_matches_brute_force(
        spark, generate_near_duplicates(rule.percent), rule, blocks
    )


@pytest.mark.parametrize("blocks", [BlockSize(8), BlockSize(8, n_rivals=99)])
def test_finds_similar_pairs_when_all_documents_collide_in_every_bucket(spark, blocks):
    """All texts share a passage and the first is the pivot of every bucket, but each is similar to only one other."""

    class ConstantMinHash(MinHash):
        def sign(self, shingle_sets):
            return np.zeros_like(super().sign(shingle_sets))

    texts = [
        " ".join(random_words(0, 30) + random_words(n // 2 + 1, 10) + [f"own{n}"])
        for n in range(120)
    ]
    groups_df = group_near_duplicates(
        table(spark, list(enumerate(texts))),
        SimilarityRule(2, 80),
        ConstantMinHash(),
        blocks,
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        n - n % 2 for n in range(120)
    ]


def test_large_near_duplicate_group_is_split_with_bounded_replication(
    spark, monkeypatch
):
    block_pair_sizes = []
    original_links = minhash._links

    def links_spy(assignments_df, *args):
        block_pair_sizes.extend(
            row["count"]
            for row in assignments_df.groupBy("pivot", "low_block", "high_block")
            .count()
            .collect()
        )
        return original_links(assignments_df, *args)

    monkeypatch.setattr(minhash, "_links", links_spy)
    base_text = " ".join(random_words(1, 60))
    docs_df = table(spark, [(n, f"{base_text} own{min(n, 3000)}") for n in range(5000)])
    assert {
        row.component_id
        for row in group_near_duplicates(docs_df, blocks=BlockSize(100)).collect()
    } == {0}
    assert max(block_pair_sizes) < 150 and sum(block_pair_sizes) < 4 * 3000


def test_shared_long_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    """Most pairs fall below the threshold by varying margins. A few reach it, and one text is close to the shortest."""
    assignment_counts = []
    original_links = minhash._links
    passage = random_words(0, 81)
    monkeypatch.setattr(
        minhash,
        "_links",
        lambda df, *args: assignment_counts.append(df.count())
        or original_links(df, *args),
    )
    texts = [passage + random_words(n, 11 + n % 20) for n in range(1, 700)]
    texts += [*(text[:-1] for text in texts[::50]), passage + random_words(-1000, 9)]
    assert_matches_brute_force(spark, texts, SimilarityRule(2, 80), BlockSize(8))
    assert assignment_counts[1] < 5 * len(texts)


def test_edge_case_documents(spark):
    long_words = random_words(1, 150_000)
    boundary_words = random_words(2, 21)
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
            (14, " ".join(boundary_words[:17])),
            (15, " ".join(boundary_words[5:])),
        ],
    ]
    groups = collect_by_id(
        group_near_duplicates(table(spark, docs), SimilarityRule(2, 80))
    )
    assert {
        doc_id: row.component_id for doc_id, row in groups.items() if not row.kept
    } == {6: 5, 11: 10, 14: 13}
    n_long_shingles = len(set(zip(long_words, long_words[1:])))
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
        n_long_shingles,
    ]
    assert len(groups) == 15 and group_near_duplicates(table(spark, [])).collect() == []


def test_drop_near_duplicates_keeps_lowest_id_and_preserves_columns(spark):
    text = " ".join(random_words(1, 60))
    deduplicated_df = drop_near_duplicates(
        table(spark, [(3, text), (2, f"{text} more"), (5, None), (5, None)])
    )
    assert sorted(deduplicated_df.collect()) == [
        (*doc, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for doc in [(2, f"{text} more"), (5, None)]
    ]


@pytest.mark.parametrize("n_common, n_own", [(8, 1), (400, 50), (100, 100)])
def test_minhash_collisions_are_independent_and_estimate_jaccard_similarity(
    n_common, n_own
):
    rng = random.Random(n_common)
    similarity = n_common / (n_common + 2 * n_own)
    pools = [
        np.array([rng.getrandbits(63) for _ in range(n_common + 2 * n_own)])
        for _ in range(500)
    ]
    collisions = MinHash().sign([pool[n_own:] for pool in pools]) == MinHash().sign(
        [pool[:-n_own] for pool in pools]
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.005)
    assert collisions.sum(axis=1).var() == pytest.approx(
        384 * similarity * (1 - similarity), rel=0.2
    )
    assert collisions.reshape(-1, 6).all(axis=1).mean() == pytest.approx(
        similarity**6, abs=0.01
    )


def test_band_width_and_min_agreement_depend_on_threshold():
    assert [MinHash().band_width(percent) for percent in (40, 80, 100)] == [2, 6, 384]
    assert (
        250 < MinHash().least_agreement(80) < 270
        and MinHash().least_agreement(100) == 384
    )
    with pytest.raises(ValueError, match="too few hashes"):
        MinHash(n_hashes=8).band_width(50)


def test_job_matches_reference_sql(spark):
    assert_matches_sql(
        jobs.minhash_groups(spark, get_test_data_dir()),
        get_test_data_dir(),
        NEAR_DUPLICATES_TO_KEEP,
    )
