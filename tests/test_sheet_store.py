"""Test typed sheet storage and JSON Lines export, using synthetic sheets."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tablewright.plans import archives, archives_sql
from tablewright.sinks.json_lines import export_json_lines, read_json_lines
from tablewright.sinks.sheet_store import SheetStore
from tablewright.sources.tables import read_table
from tests.brute_force import sheet_records
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    settings,
    read_stored_rows,
    write_table,
)


def cells(book, sheet, rows):
    return [
        (
            book,
            sheet,
            row_no,
            col_no,
            value.lstrip("?"),
            "boolean" if value.startswith("?") else "string",
        )
        for row_no, row in enumerate(rows, 1)
        for col_no, value in enumerate(row, 1)
    ]


def test_sheets_have_independent_schemas_and_reads_prune_files_and_columns(
    spark, tmp_path, out
):
    rows = [
        *cells(
            "a",
            "S",
            [
                ["Id", "id", "a.b `c`", "record_no"],
                ["007", "007", "?true", "1e999"],
                ["-1", "x", "?yes"],
            ],
        ),
        *cells("b", "S", [["Id"], ["007"], ["1 234"]]),
        *cells("", "Blå/../" * 50, [["only a header"]]),
        *cells("wide", "S", [[], [str(n) for n in range(70)]]),
        *(
            cell
            for n in range(40)
            for cell in cells(f"other {n}", "S", [[], ["1", "2", "3", "x", "y"]])
        ),
    ]
    data_dir = write_table(tmp_path, "sheet_cells", rows * 2)
    assert_matches_sql(
        archives.typed_sheet_store(spark, data_dir, out=out),
        data_dir,
        archives_sql.TYPED_SHEET_CELLS,
    )

    store = SheetStore(spark, out)
    sheet_df = store.open("a", "S")
    assert sheet_df.dtypes[1:] == [
        ("Id", "bigint"),
        ("id", "string"),
        ("a.b `c`", "boolean"),
        ("record_no", "double"),
    ]
    assert_same_rows(
        sheet_df, [(1, 7, "007", True, float("inf")), (2, -1, "x", None, None)]
    )
    assert store.open("", "Blå/../" * 50).collect() == [] and store.open(
        "wide", "S"
    ).first() == (1, *range(70))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "struct<book:string,sheet:string,record_no:int,string_1:string>"
            in get_final_plan(store.open("b", "S"))
        )
    (file_uri,) = sheet_df.inputFiles()
    file_schema = pq.read_schema(file_uri.removeprefix("file://"))
    assert (
        str(file_schema.field("bigint_3").type) == "int64"
        and "bigint_4" not in file_schema.names
    )
    with pytest.raises(KeyError):
        store.open("a", "s")


def test_rerun_overwrites_sheets_and_json_lines(spark, tmp_path, out):
    for rows in (
        cells("a", "S", [["n"], ["1"], ["2"]]) + cells("gone", "S", [["n"], ["1"]]),
        cells("a", "S", "nx"),
    ):
        stored_df = archives.typed_sheet_store(
            spark, write_table(tmp_path, "sheet_cells", rows), out=out
        )
    assert stored_df.collect() == [
        ("a", "S", 1, 1, "n", "string", None, None, None, "x")
    ]
    assert read_json_lines(spark, out).collect() == [("a", "S", 1, '{"n":"x"}')]
    assert (
        archives.typed_sheet_store(
            spark, write_table(tmp_path, "sheet_cells", []), out=out
        ).collect()
        == []
    )
    assert read_json_lines(spark, out).collect() == []


def test_preserves_records_with_duplicates_nulls_and_gaps_across_row_blocks(
    spark, tmp_path, out
):
    rows = [
        *cells("a", "S", [["n", "", "flag"], ["1", "", "?true"]]) * 2,
        ("a", "S", 257, 1, "+02", None),
        ("a", "S", 258, 1, None, "string"),
        ("a", "S", 258, 3, "yes", "boolean"),
        ("a", "S", 769, 3, "no", "boolean"),
        ("a", "S", None, 1, "no row", "string"),
        ("a", None, 2, 1, "no sheet", "string"),
    ]
    stored_df = archives.typed_sheet_store(
        spark, write_table(tmp_path, "sheet_cells", rows), out=out
    )
    assert stored_df.count() == 3 * 768
    values_df = stored_df.selectExpr(
        "record_no",
        "coalesce(string(bigint_value), string(boolean_value), string_value)",
    )
    assert_same_rows(values_df.dropna(), [(1, "1"), (1, "true"), (256, "2")])
    expected = dict.fromkeys(range(1, 769), ("null", "null")) | {
        1: ("1", "true"),
        256: ("2", "null"),
    }
    lines = [
        ("a", "S", record_no, f'{{"n":{n},"Unnamed: 1":null,"flag":{flag}}}')
        for record_no, (n, flag) in expected.items()
    ]
    assert_same_rows(read_json_lines(spark, out), lines)


def test_cell_with_null_column_adds_no_record(spark, tmp_path):
    rows = [
        *cells("a", "S", [["n", "m"], ["1", "2"], ["3"]]),
        ("a", "S", 5, None, "no column", "string"),
    ]
    stored_df = archives.typed_sheet_store(
        spark, write_table(tmp_path, "sheet_cells", rows)
    )
    assert_same_rows(
        stored_df.select("record_no", "field", "bigint_value"), [(1, "m", 2)]
    )


def test_json_lines_match_typed_records_of_input_sheets(spark, given_dir):
    grids = {}
    for cell in pq.read_table(f"{given_dir}/sheet_cells.parquet").to_pylist():
        book, sheet, row_no, col_no, *content = cell.values()
        if content[0]:
            grids.setdefault((book, sheet), {})[row_no, col_no] = content
    lines = archives.sheet_json_lines(spark, given_dir, records_per_file=50).collect()
    expected = [
        (*key, *numbered_record)
        for key, grid in grids.items()
        for numbered_record in enumerate(sheet_records(grid), 1)
    ]
    parsed = [
        (*line[:3], json.loads(line.record, object_pairs_hook=list, parse_int=float))
        for line in lines
    ]
    assert_same_rows(parsed, expected)


def test_export_writes_separate_files_per_table_with_fewer_tasks_than_tables(
    spark, out
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    n_tables = 100 + 2 * sc.defaultParallelism
    records_df = spark.range(3 * n_tables).selectExpr(
        "string(id div 3) AS name",
        "int(id % 3 + 1) AS record_no",
        "to_json(struct(id, 'Blå' AS note)) AS record",
    )
    sc.setLocalProperty("spark.jobGroup.id", out)
    try:
        export_json_lines(records_df, ["name"], out, records_per_file=2)
        assert_same_rows(read_json_lines(spark, out), records_df.collect())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(list(Path(out, "json_lines").glob("table=*/block=*/part-*")))
        == 2 * n_tables
    )
    assert_same_rows(
        read_stored_rows(out, "json_lines_manifest", "first_no", "n_records"),
        [(1, 2), (3, 1)] * n_tables,
    )
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(out)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < n_tables
    )
