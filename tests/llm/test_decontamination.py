import random
import re
from dataclasses import replace

import pytest

from tablewright.llm import decontamination, jobs
from tablewright.llm.decontamination import (
    OverlapRule,
    find_contaminated_ids,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import (
    collect_by_id,
    read_test_rows,
    get_test_data_dir,
    random_words,
    uses_python_udf,
    table,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def find_passages_brute_force(docs, items, rule):
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            for shift in range(-len(doc), len(item)):
                covered = [" "] * len(doc)
                for start in range(
                    max(0, -shift), min(len(doc), len(item) - shift) - rule.window + 1
                ):
                    window = range(start, start + rule.window)
                    if (
                        sum(doc[i] != item[i + shift] for i in window)
                        <= rule.substitutions
                    ):
                        covered[start : start + rule.window] = "x" * rule.window
                for run in re.finditer("x+", "".join(covered)):
                    yield doc_id, item_id, run.start(), run.start() + shift, len(run[0])


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(8, 1, ("1111", "110011"))])
def test_seeded_search_matches_brute_force(spark, rule):
    rng = random.Random(3)
    items = [random_words(seed, 13 + 6 * seed, 12) for seed in range(5)]
    docs = []
    for seed in range(60):
        quoted = [
            word if rng.random() > 0.15 else "other"
            for word in rng.choice(items)[rng.randrange(4) :]
        ]
        docs.append(
            random_words(100 + seed, seed % 5, 12)
            + quoted
            + random_words(200 + seed, seed % 3, 12)
        )
    input_rows = [list(enumerate(map(" ".join, texts))) for texts in (docs, items)]
    overlaps_df = find_overlaps(
        table(spark, input_rows[0]), table(spark, input_rows[1], ITEM_SCHEMA), rule
    )
    expected = sorted(find_passages_brute_force(docs, items, rule))
    assert not uses_python_udf(overlaps_df)
    assert sorted(map(tuple, overlaps_df.collect())) == expected and len(expected) > 25


def test_finds_all_contaminated_documents_when_items_share_an_instruction(spark):
    rng = random.Random(5)
    instruction = random_words(0, 24)
    items = [
        instruction[seed % 7 :] + random_words(seed, seed % 11) for seed in range(1, 30)
    ]
    docs = [
        [
            word if rng.random() > 0.15 else "other"
            for word in rng.choice(items)[rng.randrange(15) :][:16]
        ]
        for _ in range(80)
    ]
    input_rows = [list(enumerate(map(" ".join, texts))) for texts in (docs, items)]
    contaminated_df = find_contaminated_ids(
        table(spark, input_rows[0]), table(spark, input_rows[1], ITEM_SCHEMA)
    )
    expected = sorted(
        {
            passage[0]
            for passage in find_passages_brute_force(docs, items, OverlapRule())
        }
    )
    assert not uses_python_udf(contaminated_df)
    assert (
        sorted(collect_by_id(contaminated_df)) == expected and 20 < len(expected) < 70
    )
    passages = list(find_passages_brute_force(docs, items, OverlapRule()))
    for row in flag_contaminated(
        table(spark, input_rows[0]), table(spark, input_rows[1], ITEM_SCHEMA)
    ).collect():
        matches = [passage for passage in passages if passage[0] == row.doc_id]
        assert row[2:4] == (
            len({passage[1] for passage in matches}),
            max((passage[4] for passage in matches), default=0),
        )


def test_candidate_pairs_grow_linearly_with_a_shared_instruction(spark, monkeypatch):
    pair_counts = []
    original_verify = decontamination._verified_windows

    def verify_spy(hits_df, rule):
        pair_counts.append(hits_df.count())
        return original_verify(hits_df, rule)

    monkeypatch.setattr(decontamination, "_verified_windows", verify_spy)
    instruction = " ".join(random_words(0, 20))
    for n in (100, 200):
        items_df = table(
            spark, [(i, instruction + f" item{i}" * 9) for i in range(n)], ITEM_SCHEMA
        )
        docs_df = table(
            spark,
            [
                (i, f"own{i} " * (9 + i % 5) + instruction + f" own{i}" * 13)
                for i in range(n)
            ],
        )
        assert {row[1:] for row in flag_contaminated(docs_df, items_df).collect()} == {
            (True, n, 22, 0)
        }
    assert pair_counts[1] == 2 * pair_counts[0]


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(8, 1, ("1111", "110011"))])
def test_items_shorter_than_window_require_a_full_match(spark, rule):
    items = {n: random_words(n, n) for n in range(1, rule.window)}
    docs, expected = [], []
    for n, words in items.items():
        texts = [
            words,
            ["before", *words, "between", *words],
            [*words[:-1], "changed"],
            words[:-1],
        ]
        docs += [(10 * n + i, " ".join(text)) for i, text in enumerate(texts)]
        expected += [
            (10 * n, n, 0, 0, n),
            (10 * n + 1, n, 1, 0, n),
            (10 * n + 1, n, n + 2, 0, n),
        ]
    docs = table(spark, docs)
    benchmark_df = table(
        spark, [(n, " ".join(words)) for n, words in items.items()], ITEM_SCHEMA
    )
    overlaps_df = find_overlaps(docs, benchmark_df, rule)
    assert not uses_python_udf(overlaps_df)
    assert sorted(map(tuple, overlaps_df.collect())) == expected
    for min_words in (1, 7):
        contaminated_df = find_contaminated_ids(
            docs, benchmark_df, replace(rule, least_item_words=min_words)
        )
        assert set(collect_by_id(contaminated_df)) == {
            passage[0] for passage in expected if passage[1] >= min_words
        }


def test_short_items_allow_configured_substitutions(spark):
    rng, docs, expected = random.Random(1), [], []
    items = {n: random_words(n, n) for n in range(1, 13)}
    for n, words in [*items.items()] * 20:
        replaced = rng.sample(range(n), min(rng.randrange(4), n))
        if len(replaced) <= 2 and 2 * len(replaced) < n:
            expected.append((len(docs), n, 1, 0, n))
        docs.append(
            " ".join(
                [
                    "before",
                    *(
                        "other" if i in replaced else word
                        for i, word in enumerate(words)
                    ),
                ]
            )
        )
    benchmark_df = table(
        spark, [(n, " ".join(words)) for n, words in items.items()], ITEM_SCHEMA
    )
    overlaps_df = find_overlaps(
        table(spark, list(enumerate(docs))),
        benchmark_df,
        OverlapRule(short_substitutions=2),
    )
    assert sorted(overlaps_df.collect()) == expected


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(13, 2, ("111111",))


def test_edge_case_documents_and_items(spark):
    item, short_item, tiny_item = (
        " ".join(random_words(seed, n)) for seed, n in ((1, 20), (2, 9), (3, 4))
    )
    cjk_item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    items = [
        (1, item),
        (1, item),
        (None, short_item),
        (3, tiny_item),
        (4, None),
        (5, ""),
        (6, cjk_item),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, item.upper().replace(" ", ",\n")),
        (3, item.upper().replace(" ", ",\n")),
        (4, " ".join(random_words(4, 200_000)) + " " + item),
        (5, f"before {short_item} after"),
        (6, short_item.rpartition(" ")[0] + " changed"),
        (7, tiny_item),
        (8, f"文{cjk_item}。"),
        (None, item),
    ]
    flags = collect_by_id(
        flag_contaminated(table(spark, docs), table(spark, items, ITEM_SCHEMA))
    )
    overlaps = {
        doc_id: row.longest_overlap for doc_id, row in flags.items() if row.contaminated
    }
    assert overlaps == {3: 20, 4: 20, 5: 9, 8: 16}
    assert [row.n_items for _, row in sorted(flags.items())] == [0, 0, 1, 1, 1, 0, 0, 1]
    assert [row.n_short_items for _, row in sorted(flags.items())] == [
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        0,
    ]
    assert set(
        collect_by_id(
            find_contaminated_ids(table(spark, docs), table(spark, items, ITEM_SCHEMA))
        )
    ) == set(overlaps)


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            table(spark, []), table(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert flag_contaminated(
        table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    ).collect() == [(1, False, 0, 0, 0)]


def test_job_flags_documents_containing_a_benchmark_item(spark):
    items = [row["text"] for row in read_test_rows("benchmark")]
    expected_ids = {
        row["doc_id"]
        for row in read_test_rows("documents")
        if any(item in row["text"] for item in items)
    }
    contaminated_df = jobs.benchmark_overlaps(spark, get_test_data_dir()).filter(
        "contaminated"
    )
    assert set(collect_by_id(contaminated_df)) == expected_ids != set()
