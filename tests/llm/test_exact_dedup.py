import hashlib

import pytest
from pyspark.sql.functions import col

from tablewright.llm import jobs
from tablewright.llm.exact_dedup import DigestIndex, deduplicate, text_digest
from tablewright.llm.jobs_sql import EXACT_COPIES
from tests.llm.support import collect_by_id, get_test_data_dir, uses_python_udf, table
from tests.support import assert_matches_sql, get_final_plan


def test_index_persists_after_close_and_joins_without_being_shuffled(spark, out):
    n_tables = len(spark.catalog.listTables())
    initial_index = DigestIndex(spark, out, expected_texts=130_000_000)
    deduplicate(table(spark, [(1, "old"), (2, "OLD")]), initial_index)
    initial_index.close()
    assert len(spark.catalog.listTables()) == n_tables
    index = DigestIndex(spark, out)
    batch_df = table(spark, [(8, "new"), (9, "Old")])

    plan = get_final_plan(
        index.unseen(
            batch_df.select("doc_id", text_digest(col("text")).alias("text_sha256"))
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange ") == plan.count("Sort ") == 1

    for _ in range(2):
        assert sorted(row[:4] for row in deduplicate(batch_df, index).collect()) == [
            (8, 8, 1, True),
            (9, 2, 1, False),
        ]
        assert sorted(row.keep_id for row in index.entries().collect()) == [2, 8]


def test_skewed_digest_is_deduplicated_before_index_join(spark, out):
    digests_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "unhex(sha2(string(id % 2 * id), 256)) AS text_sha256"
    )
    unseen_df = DigestIndex(spark, out).unseen(digests_df)
    assert "Range" not in get_final_plan(unseen_df)
    assert (
        spark.read.parquet(*unseen_df.inputFiles()).count()
        == unseen_df.count()
        == 20_001
    )


def test_compaction_preserves_entries_and_writes_one_file_per_bucket(spark, out):
    index = DigestIndex(spark, f"{out}/grown")
    deduplicate(
        table(spark, [(n, f"text {n % 150}") for n in range(200)]), index, n_loads=2
    )
    compacted = index.compact_into(f"{out}/compacted")
    assert sorted(compacted.entries().collect()) == sorted(index.entries().collect())
    buckets = [file.rpartition("_")[2] for file in compacted.entries().inputFiles()]
    assert len(set(buckets)) == len(buckets) < len(index.entries().inputFiles())


@pytest.mark.parametrize("n_loads", [1, 3])
def test_edge_case_documents(spark, out, n_loads):
    long_text = "long " * 400_000
    docs = [
        (-(2**63), None),
        (2**63 - 1, ""),
        (3, "É"),
        (4, "é"),
        (4, "é"),
        (5, "é "),
        (None, "é"),
    ]
    docs += [(6, long_text + "A"), (7, long_text + "a"), (8, long_text + "b")]
    result_df = deduplicate(table(spark, docs), DigestIndex(spark, out), n_loads)
    rows = collect_by_id(result_df)
    assert {doc_id: row.keep_id for doc_id, row in rows.items() if not row.kept} == {
        -(2**63): 2**63 - 1,
        6: 7,
    }
    assert [row.group_size for _, row in sorted(rows.items())] == [
        2,
        1,
        1,
        1,
        2,
        2,
        1,
        2,
    ]
    assert rows[3].text_sha256 == hashlib.sha256("É".encode()).hexdigest()
    assert not uses_python_udf(result_df)


def test_job_matches_brute_force(spark, tmp_path):
    docs = list(
        enumerate(
            [None, "", "Ab", "aB", "ab ", "É", "é", "É", "K", "k", "\N{KELVIN SIGN}"]
            * 2,
            -5,
        )
    )
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    normalized = {doc_id: (text or "").encode().lower() for doc_id, text in docs}
    expected = []
    for doc_id, text_bytes in normalized.items():
        group_ids = [
            other_id for other_id in normalized if normalized[other_id] == text_bytes
        ]
        expected.append(
            (
                doc_id,
                max(group_ids),
                len(group_ids),
                doc_id == max(group_ids),
                hashlib.sha256(text_bytes).hexdigest(),
            )
        )
    assert sorted(jobs.exact_copies(spark, str(tmp_path)).collect()) == expected


def test_empty_input(spark, out):
    assert deduplicate(table(spark, []), DigestIndex(spark, out)).collect() == []


def test_job_matches_reference_sql(spark):
    assert_matches_sql(
        jobs.exact_copies(spark, get_test_data_dir()), get_test_data_dir(), EXACT_COPIES
    )
