"""Test that table swaps are atomic under write failures and interruptions. Failures, sites and pages are simulated."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from tablewright import workspace
from tablewright.plans.site_tables import refresh_site_tables
from tablewright.sinks import swaps
from tablewright.sinks.tables import (
    StoredTable,
    min_row_ratio_audit,
    replace_snapshot,
    replace_snapshots,
)
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    with_call_logging,
    read_stored_rows,
    write_table,
)


def ids(spark, out, table_name):
    return sorted(
        row.id
        for row in StoredTable(spark, out, table_name, "id BIGINT").read().collect()
    )


def test_failed_write_leaves_tables_unchanged_and_cleans_up(spark, out):
    replace_snapshots(
        {"a": spark.range(1), "b": spark.range(2), "sibling": spark.range(3)}, out
    )
    files_before = read_files_recursively(out)
    failing_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "IF(id < 49999, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        replace_snapshots({"a": spark.range(7), "b": failing_df}, out)
    assert read_files_recursively(out) == files_before


def test_failed_audit_of_staged_rows_leaves_tables_unchanged(spark, out):
    audits = {"b": min_row_ratio_audit(0.5)}
    replace_snapshots({"a": spark.range(1), "b": spark.range(10)}, out, audits)
    files_before = read_files_recursively(out)
    with pytest.raises(
        ValueError, match="table b is not replaced: it would shrink from 10 to 4 rows"
    ):
        replace_snapshots({"a": spark.range(7), "b": spark.range(4)}, out, audits)
    assert read_files_recursively(out) == files_before
    replace_snapshots({"a": spark.range(0), "b": spark.range(5)}, out, audits)
    assert (ids(spark, out, "a"), ids(spark, out, "b")) == ([], [0, 1, 2, 3, 4])


@pytest.mark.parametrize("n_renames", range(5))
def test_multi_table_swap_is_atomic_when_interrupted_at_any_rename(
    spark, out, monkeypatch, n_renames
):
    replace_snapshots({"a": spark.range(1), "b/day=1": spark.range(1)}, out)
    call_counter = count()
    original_move = workspace.move

    def move_or_interrupt(*args):
        if next(call_counter) == n_renames:
            raise KeyboardInterrupt
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        for module in (workspace, swaps):
            patch.setattr(module, "move", move_or_interrupt)
        replace_snapshots({"a": spark.range(5, 6), "b/day=1": spark.range(5, 6)}, out)
    expected_ids = [5 if n_renames else 0]
    assert ids(spark, out, "a") == ids(spark, out, "b/day=1") == expected_ids

    for table_name in ("b/day=1", "a"):
        StoredTable(spark, out, table_name, "id BIGINT").merge(
            spark.range(9, 10), lambda old_df, new_df: old_df.union(new_df)
        )
        assert ids(spark, out, table_name) == [*expected_ids, 9]
    assert_same_rows(read_stored_rows(out, "a", "id"), zip([*expected_ids, 9]))


def test_self_overwrite_evaluates_rows_once_and_retains_previous_version(
    spark, tmp_path, out
):
    old_df = replace_snapshot(spark.range(3), out, "numbers")
    files_before = read_files_recursively(f"{out}/numbers")
    add_ten_udf = udf(
        with_call_logging(tmp_path / "notes", lambda x: x + 10, str), "long"
    )
    assert_same_rows(
        replace_snapshot(old_df.select(add_ten_udf("id").alias("id")), out, "numbers"),
        zip([10, 11, 12]),
    )
    assert sorted((tmp_path / "notes").read_text().split()) == ["0", "1", "2"]
    (backup_dir,) = Path(out, "_replaced/numbers").iterdir()
    assert read_files_recursively(backup_dir) == files_before and not any(
        Path(out, "_pending").iterdir()
    )
