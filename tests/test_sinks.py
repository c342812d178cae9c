"""Test table sinks, file exports and file deliveries."""

import json
import os
import time
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.plans import leaderboards, leaderboards_sql
from tablewright.plans.deliveries import (
    publish_files,
    queued_destinations,
    verify_published_files,
)
from tablewright.sinks.tables import StoredTable, replace_groups
from tablewright.task_files import TaskFileSystem, build_child_uri
from tablewright.workspace import resolve_output_folder, get_shared_folder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_files_recursively,
    read_input_rows,
    read_stored_rows,
    write_table,
)

LIST_SCHEMA = "site STRING, pos INT, version INT, month INT"


def test_replaces_entire_groups_without_rewriting_other_partitions(spark, out):
    table = StoredTable(spark, out, "lists", LIST_SCHEMA, ["month"])

    def load_rows(*rows):
        replace_groups(
            table,
            spark.createDataFrame(rows, LIST_SCHEMA),
            ["site", "month"],
            ["version"],
        )

    load_rows()
    load_rows(
        ("a", 1, 5, 1), ("a", 1, 5, 2), ("a", 2, 5, 2), ("b", 1, 5, 2), ("c", 1, 5, 2)
    )
    january_files = read_files_recursively(f"{out}/lists/month=1")
    load_rows(("a", 1, 6, 2), ("b", 2, 4, 2), ("a", 1, 6, 3))
    load_rows()
    assert_same_rows(
        table.read(),
        [
            ("a", 1, 5, 1),
            ("a", 1, 6, 2),
            ("b", 1, 5, 2),
            ("c", 1, 5, 2),
            ("a", 1, 6, 3),
        ],
    )
    assert read_files_recursively(f"{out}/lists/month=1") == january_files
    assert_same_rows(table.read([3, 4]), [("a", 1, 6, 3)])


def test_upsert_is_idempotent_and_reports_empty_lists(spark, awkward_dir, out):
    leaderboards.upsert_period(spark, awkward_dir, out=out)
    assert_matches_sql(
        leaderboards.upsert_period(spark, awkward_dir, out=out),
        awkward_dir,
        leaderboards_sql.UPSERT_PERIOD,
    )
    assert ("plain", date(2024, 6, 1), 2) in read_stored_rows(
        out, "empty_lists", "market", "period", "load_no"
    )
    assert ("Withdrawn", 1) in read_stored_rows(
        out, "market_history", "model", "load_no"
    )


def test_leaderboard_export_overwrites_file_with_single_json_array(
    spark, tmp_path, out
):
    ts = datetime(2025, 1, 9)
    for models in (["Old", "Older"], ['Blå "e"/2']):
        rows = [(idx, "north", model, 3, ts, ts) for idx, model in enumerate(models)]
        leaderboards.export_json_records(
            spark, write_table(tmp_path, "registrations", rows), out=out
        )
    files = {
        name: json.loads(content)
        for name, content in read_files_recursively(f"{out}/json").items()
    }
    assert files == {
        "north/january-2025.json": [
            {"Rank": 1, "Model": 'Blå "e"/2', "Sales": 3, "Previous": None}
        ]
    }
    assert read_stored_rows(out, "json_manifest", "destination") == [
        ("north/static/assets/json/january-2025.json",)
    ]


def test_leaderboards_round_trip_through_json_lines(spark, awkward_dir):
    records_df = leaderboards.export_json_records(spark, awkward_dir, as_lines=True)
    assert_matches_sql(records_df, awkward_dir, leaderboards_sql.EXPORT_JSON_RECORDS)


def test_each_destination_holds_latest_delivered_file(spark, data_dir, out):
    queue = sorted(
        read_input_rows(data_dir, "deliveries"),
        key=lambda row: (row["queued_ts"], row["delivery_id"]),
    )
    for _ in range(2):
        log_rows = (
            publish_files(spark, data_dir, out=out)
            .filter("outcome = 'delivered'")
            .collect()
        )
        for target in ("primary", "mirror"):
            path_by_id = {
                row.delivery_id: build_child_uri("", *row.destination.split("/"))[1:]
                for row in log_rows
                if row.target == target
            }
            latest_files = {
                path_by_id[row["delivery_id"]]: row["file_bytes"]
                for row in queue
                if row["delivery_id"] in path_by_id
            }
            assert read_files_recursively(f"{out}/{target}") == latest_files


def test_mirror_folder_is_configurable(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "deliveries",
        [(1, "site", "out/a.json", datetime(2025, 1, 1), b"", None, None)],
    )
    assert (
        queued_destinations(spark, data_dir).first().mirror_destination
        == "site/www/static/assets/json/a.json"
    )
    assert (
        queued_destinations(spark, data_dir, mirror_folder="/m/")
        .first()
        .mirror_destination
        == "site/m/a.json"
    )


def test_logs_actual_file_uri_and_reports_orphan_files(spark, tmp_path, out):
    TaskFileSystem().write(f"{out}/mirror", ["site", "stray.json"], lambda stream: None)
    write_table(
        tmp_path,
        "deliveries",
        [(1, "s" * 300, "a.xlsx", datetime(2025, 1, 1), b"book", [200], None)],
    )
    assert (
        verify_published_files(spark, str(tmp_path), out=out).first().state == "current"
    )
    uri = dict(read_stored_rows(out, "delivery_log", "target", "uri"))["primary"]
    assert Path(uri.removeprefix("file:")).read_bytes() == b"book"
    assert read_stored_rows(out, "disagreements", "uri", "logged") == [
        (f"file:{out}/mirror/site/stray.json", None)
    ]


@settings(database=None)
@given(
    st.sets(
        st.text("./\\%_:2EFå\0", max_size=4)
        | st.text("ab岚", min_size=90, max_size=300),
        max_size=20,
    )
)
def test_child_uris_prevent_path_traversal_and_collisions(names):
    children = {build_child_uri("root", name).removeprefix("root/") for name in names}
    assert len(children) == len(names)
    assert all(
        child[0] not in "._"
        and not set(child) & set("/\\\0")
        and len(child.encode()) < 255
        for child in children
    )


def test_failed_write_preserves_existing_file_and_cleans_up(tmp_path):
    def fail_mid_write(stream):
        stream.write(b"half")
        stream.flush()
        assert read_files_recursively(tmp_path / "store") == {"a.gz": b"old"}
        raise OSError("made-up failure")

    TaskFileSystem().write(
        f"file:{tmp_path}/store", ["a.gz"], lambda stream: stream.write(b"old")
    )
    with pytest.raises(OSError, match="made-up"):
        TaskFileSystem().write(f"{tmp_path}/store", ["a.gz"], fail_mid_write)
    assert read_files_recursively(tmp_path) == {"store/a.gz": b"old"}


def test_output_defaults_to_new_folder_in_shared_storage(spark):
    first, second = (
        Path(resolve_output_folder(spark, None).removeprefix("file:")) for _ in range(2)
    )
    assert first != second and str(first.parent) == get_shared_folder(
        spark
    ).removeprefix("file:")


def test_shared_folder_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    mock_sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    mock_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=mock_sc
    )
    assert [get_shared_folder(mock_spark)] == checkpoint_dirs == ["hdfs:///shared"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
