"""Test streaming jobs across multiple runs, with duplicates across input files and worst-case injected failures."""

import math
import random
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablewright.plans.scrapes_sql import WITH_SAMPLES
from tablewright.sinks.tables import StoredTable
from tablewright.streaming import (
    feeds,
    final_tables_sql,
    invoices,
    layers,
    leaderboards,
    scrapes,
    students,
    web_requests,
)
from tests.brute_force import NUMBER_PATTERN
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_files_recursively,
    run_sql,
    read_stored_rows,
    write_table,
)

BASE_TS = datetime(2025, 1, 1)
SOURCE_TABLE_BY_JOB = {
    leaderboards.leaderboard_stream: "registrations",
    invoices.invoice_index_stream: "ledger_entries",
    students.student_scoring_stream: "students",
    web_requests.span_export_stream: "http_requests",
    web_requests.request_windows_stream: "http_requests",
    scrapes.scrape_ingest_stream: "scrape_payloads",
}


def read_all_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def stop_before_committing(feed, out, fold):
    def process_batch_then_fail(batch_df, batch_id):
        fold(batch_df, batch_id)
        raise OSError("made-up stop")

    feeds.consume(feed, out, process_batch_then_fail)


def run_with_batch_replay(
    spark, job, table_name, source_dir, input_dir, out, monkeypatch
):
    """Stream a table as three files. The second batch is fully processed but fails before commit, forcing a replay."""
    rows = read_all_rows(source_dir, table_name)
    write_table(
        input_dir, "scrape_targets", read_all_rows(source_dir, "scrape_targets")
    )
    job(spark, write_table(input_dir, table_name, rows[0::3], part=0), out=out)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(f"{job.__module__}.consume", stop_before_committing)
        job(spark, write_table(input_dir, table_name, rows[1::3], part=1), out=out)
    return job(spark, write_table(input_dir, table_name, rows[2::3], part=2), out=out)


def assert_current_values(snapshot_df, data_dir, out):
    rows = snapshot_df.collect()
    _, expected = run_sql(
        data_dir,
        f"{WITH_SAMPLES} SELECT metric, labels, ts, sample_value FROM current_values",
    )
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        series, _, value_text = row.line.rpartition(" ")
        assert series == f"{row.metric}{{{row.labels}}}" and re.fullmatch(
            rf"NaN|[+-]Inf|{NUMBER_PATTERN.pattern}", value_text
        )
        assert (
            float(value_text) == row.sample_value
            or value_text == "NaN"
            and math.isnan(row.sample_value)
        )
    metrics_text = "".join(
        path.read_text() for path in Path(out, "metrics_text").glob("*.txt")
    )
    assert sorted(metrics_text.splitlines()) == sorted(row.line for row in rows)


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_batch_replay_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, out, monkeypatch, job
):
    stored_df = run_with_batch_replay(
        spark, job, SOURCE_TABLE_BY_JOB[job], awkward_dir, tmp_path, out, monkeypatch
    )
    assert_matches_sql(
        stored_df, awkward_dir, getattr(final_tables_sql, job.__name__.upper())
    )


def test_current_values(spark, data_dir, out):
    assert_current_values(
        scrapes.metrics_snapshot(spark, data_dir, out=out), data_dir, out
    )


def test_current_values_with_late_samples_and_batch_replay(
    spark, awkward_dir, tmp_path, out, monkeypatch
):
    stored_df = run_with_batch_replay(
        spark,
        scrapes.metrics_snapshot,
        "scrape_payloads",
        awkward_dir,
        tmp_path,
        out,
        monkeypatch,
    )
    assert_current_values(stored_df, awkward_dir, out)


@pytest.mark.parametrize("table", ["seen_registrations", "model_totals", "board"])
def test_recovers_from_partial_table_write(
    spark, awkward_dir, tmp_path, out, monkeypatch, table
):
    original_overwrite = StoredTable.overwrite

    def fail_after_partial_write(self, rows):
        original_overwrite(
            self, rows.filter("hash(model) > 0") if self.name == table else rows
        )
        if self.name == table:
            raise OSError("made-up stop")

    rows = read_all_rows(awkward_dir, "registrations")
    leaderboards.leaderboard_stream(
        spark, write_table(tmp_path, "registrations", rows[0::2], part=0), out=out
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(StoredTable, "overwrite", fail_after_partial_write)
        leaderboards.leaderboard_stream(
            spark, write_table(tmp_path, "registrations", rows[1::2], part=1), out=out
        )
    leaderboard_df = leaderboards.leaderboard_stream(spark, str(tmp_path), out=out)
    assert_matches_sql(leaderboard_df, awkward_dir, final_tables_sql.LEADERBOARD_STREAM)


def test_small_batch_does_not_rewrite_existing_index_files(spark, tmp_path, out):
    def ingest_batch(part, entry_ids):
        rows = [
            (entry_id, "TF", str(entry_id % 1000), f"F{entry_id}", True, BASE_TS)
            for entry_id in entry_ids
        ]
        return invoices.invoice_index_stream(
            spark, write_table(tmp_path, "ledger_entries", rows, part), out=out
        )

    ingest_batch(0, range(1000, 3000))
    files_before = read_files_recursively(f"{out}/invoice_index")
    assert_same_rows(ingest_batch(1, [7]).filter("n_entries > 2"), [("7", 7, "F7", 3)])
    assert files_before.items() < read_files_recursively(f"{out}/invoice_index").items()
    assert read_stored_rows(out, "invoice_index/layer=1", "order_number") == [("7",)]


def test_compacted_layers_include_each_batch_exactly_once(spark, out, monkeypatch):
    monkeypatch.setattr(layers, "LAYERS_PER_MERGE", 2)
    table = layers.LayeredTable(
        spark, out, "sums", "n BIGINT", lambda df: df.selectExpr("sum(n) AS n")
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        table.add(spark.sql(f"SELECT {10**batch_id}L AS n"), batch_id)
    assert table.read().collect() == [(111_111,)]
    assert {Path(file_uri).parent.name for file_uri in table.read().inputFiles()} == {
        "layer=3",
        "layer=5",
    }


def test_retractions_promote_next_model_and_can_empty_leaderboard(spark, tmp_path, out):
    def ingest_batch(part, units_by_model):
        rows = [
            (100 * part + model, "north", f"M{model:02}", units, BASE_TS, BASE_TS)
            for model, units in units_by_model.items()
        ]
        leaderboard_df = leaderboards.leaderboard_stream(
            spark, write_table(tmp_path, "registrations", rows, part), out=out
        )
        return [int(row.model[1:]) for row in leaderboard_df.orderBy("pos").collect()]

    assert ingest_batch(0, dict.fromkeys(range(21), 1)) == list(range(20))
    assert ingest_batch(1, {0: -1}) == list(range(1, 21))
    assert ingest_batch(2, dict.fromkeys(range(21), -1)) == []


@pytest.mark.parametrize("n_files", [None, 6])
def test_backlog_is_consumed_exactly_once_in_multiple_batches(
    spark, tmp_path, out, n_files
):
    rows = [
        (
            entry_id,
            "TF",
            "42",
            f"F{entry_id}",
            True,
            datetime(2025, 1, 1 + entry_id % 28),
        )
        for entry_id in range(60)
    ]
    random.Random(1).shuffle(rows)
    for part in range(n_files) if n_files else [None]:
        write_table(tmp_path, "ledger_entries", rows[part::n_files], part)
    batches = []
    for _ in range(2):
        stream_df = feeds.read_table_stream_in_batches(
            spark, str(tmp_path), "ledger_entries", out, "posted_ts", 3
        )
        feeds.consume(
            stream_df, out, lambda batch_df, _: batches.append(batch_df.collect())
        )
    assert len(batches) >= 3
    assert_same_rows(sum(batches, []), rows)


def test_quarantines_malformed_lines_and_unlisted_instances(spark, tmp_path, out):
    write_table(tmp_path, "scrape_targets", [("a:1", "web"), ("a:1", "all")])
    payloads = [
        (1, "a:1", BASE_TS, '# note\nok 1\n\nbad{a="1",a="2"} 1\nworse\n'),
        (2, "b:1", BASE_TS, "ok 1\n"),
        (3, "a:1", BASE_TS, None),
    ]
    samples_df = scrapes.scrape_ingest_stream(
        spark, write_table(tmp_path, "scrape_payloads", payloads * 2), out=out
    )
    assert sorted(row.labels for row in samples_df.collect()) == [
        'instance="a:1",job="all"',
        'instance="a:1",job="web"',
    ]
    expected = [
        (1, 4, "malformed_line"),
        (1, 5, "malformed_line"),
        (2, None, "unlisted_instance"),
    ]
    assert_same_rows(
        read_stored_rows(out, "quarantine", "scrape_id", "line_no", "reason"), expected
    )
