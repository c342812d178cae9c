import re
from pathlib import Path

import pytest

import corpus_pipeline
from tablewright.llm import ids
from tablewright.operators import joins
from tests.llm.support import collect_by_id, read_test_rows, get_test_data_dir, table
from tests.support import settings

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def generate_text(syllables, seed, n_words):
    """Generate ``n_words`` distinct words in a synthetic language of ten syllables."""
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(seed * 10**6 + i))
        for i in range(n_words)
    )


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    xa_syllables = "ka ti ko tu ki ta ke te ku to".split()
    xb_syllables = "ma li mo lu mi la me le mu lo".split()
    benchmark_text = read_test_rows("benchmark")[0]["text"]
    clean_rows = [
        (
            n,
            generate_text((xa_syllables, xb_syllables)[n % 2], n + 1, 90),
            ("xa", "xb")[n % 2],
            "web",
            0,
        )
        for n in range(10)
    ]
    clean_rows.append((10, generate_text(xb_syllables, 50, 30_000), None, None, None))
    bad_rows_by_stage = [
        [
            (20, None, "xa", None, None),
            (21, "", None, "web", 0),
            (22, "12 34", "xb", "web", 5),
        ],
        [(-1, clean_rows[1][1].upper(), "xb", "web", 0)],
        [(24, clean_rows[2][1] + " kaka", "xa", "web", 0)],
        [
            (
                25,
                f"{generate_text(xa_syllables, 60, 300)}\n{benchmark_text}",
                "xa",
                "web",
                0,
            )
        ],
    ]
    docs_df = table(
        spark,
        [
            *clean_rows,
            clean_rows[3],
            (None, *clean_rows[4][1:]),
            *sum(bad_rows_by_stage, []),
        ],
        DOCUMENT_SCHEMA,
    )
    for stage_idx, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs_df, get_test_data_dir()).write.parquet(str(tmp_path / name))
        input_columns, docs_df = docs_df.columns, spark.read.parquet(
            str(tmp_path / name)
        )
        assert docs_df.columns == input_columns
        assert sorted(row[:5] for row in docs_df.collect()) == sorted(
            sum(bad_rows_by_stage[stage_idx + 1 :], clean_rows)
        )
    tokens = collect_by_id(
        corpus_pipeline.encode_tokens(spark, docs_df, get_test_data_dir())
    )
    assert sorted(tokens) == list(range(11)) and all(
        row.round_trip and row.n_tokens for row in tokens.values()
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.keep_identified_languages, [3]),
        (corpus_pipeline.drop_exact_copies, [2, 3]),
        (corpus_pipeline.drop_near_copies, [1, 2, 3]),
        (corpus_pipeline.drop_benchmark_leaks, [1, 2, 3]),
        (corpus_pipeline.encode_tokens, [1, 2, 3]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, stage, kept):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "b")]
    ]
    assert (
        sorted(
            collect_by_id(
                stage(spark, table(spark, rows, DOCUMENT_SCHEMA), get_test_data_dir())
            )
        )
        == kept
    )
    assert (
        stage(spark, table(spark, [], DOCUMENT_SCHEMA), get_test_data_dir()).collect()
        == []
    )


def test_run_writes_every_stage_and_shuffles_text_once_without_broadcast(
    spark, out, monkeypatch
):
    tokens_df = corpus_pipeline.run(spark, get_test_data_dir(), out=out)
    counts = [
        spark.read.parquet(f"{out}/{name}.parquet").count()
        for name, _ in corpus_pipeline.STAGES
    ]
    n_input_docs = len(read_test_rows("documents"))
    assert (
        n_input_docs
        >= counts[0]
        > counts[1]
        > counts[2]
        > counts[3]
        == counts[4]
        > 0.8 * n_input_docs
    )
    assert tokens_df.filter("round_trip").count() == counts[4]

    shuffle_column_counts = []
    original_write = corpus_pipeline.write_by_id

    def record_shuffles_and_write(df, *args):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        shuffle_column_counts.append(
            re.findall(r"\) (?:Exchange|Sort)\nInput \[(\d+)\]", plan)
        )
        original_write(df, *args)

    monkeypatch.setattr(corpus_pipeline, "write_by_id", record_shuffles_and_write)
    for module in (corpus_pipeline, ids, joins):
        monkeypatch.setattr(module, "MOST_IDS_TO_BROADCAST", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_by_id(
            corpus_pipeline.run(spark, get_test_data_dir())
        ) == collect_by_id(tokens_df)
    assert shuffle_column_counts[1:] == [["1", "1"]] * 3


def test_resume_reruns_only_incomplete_stages(spark, out, monkeypatch):
    calls = []

    def first_stage(spark, docs_df, sf_dir):
        calls.append("first")
        return docs_df.select("doc_id")

    def second_stage(spark, docs_df, sf_dir):
        calls.append("second")
        return docs_df.groupBy().count()

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", first_stage)])
    corpus_pipeline.run(spark, get_test_data_dir(), out=out)
    # Simulate a partially written file left by an interrupted run.
    partial_file = Path(out, "second.parquet", "part-0.parquet")
    partial_file.parent.mkdir()
    partial_file.write_bytes(b"PAR1")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    for _ in range(2):
        count_df = corpus_pipeline.run(spark, get_test_data_dir(), out=out, resume=True)
        assert count_df.collect() == [(len(read_test_rows("documents")),)]
    assert calls == ["first", "second"] and partial_file.exists()
