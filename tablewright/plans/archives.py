"""Jobs for archived workbooks that were imported into a single table of cells."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tablewright.functions.dates import month_name, month_names
from tablewright.operators import grids, sheets
from tablewright.sinks.json_lines import (
    RECORDS_PER_FILE,
    export_json_lines,
    read_json_lines,
)
from tablewright.sinks.sheet_store import SheetStore
from tablewright.sinks.tables import replace_snapshot, replace_snapshots
from tablewright.sinks.workbooks import screen_cells, write_workbooks
from tablewright.sources.tables import read_table
from tablewright.sources.workbook_parts import read_contents_by_part
from tablewright.workspace import (
    materialize,
    materialize_as_table,
    resolve_output_folder,
)


def sheet_tables(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Convert every sheet to a typed table and return the inferred fields.

    Use ``SheetStore(spark, out).open(book, sheet)`` afterwards to read a sheet's records with the inferred schema.
    """
    store = SheetStore(spark, resolve_output_folder(spark, out))
    store.replace(_read_cells(spark, data_dir))
    return store.fields()


def typed_sheet_store(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Write every sheet as a typed table and as JSON Lines, overwriting any previous output.

    Returns the stored tables in long format: one row per record and field, including empty ones, with the value in the
    column for the field's type. ``SheetStore`` opens individual sheets, and ``json_lines_manifest`` locates their lines.
    """
    store = SheetStore(spark, resolve_output_folder(spark, out))
    cells_df = _read_cells(spark, data_dir)
    store.replace(cells_df)
    export_json_lines(
        sheets.json_records(cells_df, store.fields()),
        sheets.SHEET_KEY,
        store.root,
        records_per_file,
    )
    return store.cells()


def sheet_json_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Export every sheet as typed JSON Lines records, preserving order and null fields, and read them back."""
    out = resolve_output_folder(spark, out)
    cells_df = _read_cells(spark, data_dir)
    fields_df = materialize_as_table(sheets.infer_fields(sheets.filled_cells(cells_df)))
    export_json_lines(
        sheets.json_records(cells_df, fields_df),
        sheets.SHEET_KEY,
        out,
        records_per_file,
    )
    return read_json_lines(spark, out)


def slice_cell_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly list (B65:C84) from each workbook's Top20 sheet, including blank cells."""
    range_df = grids.slice_range(_read_cells(spark, data_dir), grids.MONTH_LIST)
    return range_df.selectExpr(
        "book", "pos", "cell_values[0] AS model", "cell_values[1] AS sales_text"
    )


def locate_period_column(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find each month's column in every workbook's Data sheet. A missing month is null, or an error if ``strict``."""
    workbooks_df = grids.gather(_read_cells(spark, data_dir), grids.IS_MONTH_HEADER)
    month_columns_df = grids.locate_month(workbooks_df, explode(month_names()), strict)
    return month_columns_df.selectExpr(
        "book", "month_name", "month_col AS col_no", "n_matches"
    )


def overlay_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_date: date = date(2025, 2, 28),
) -> DataFrame:
    """Copy each workbook's monthly list into the columns for the month of ``run_date``, and return the Data sheets.

    Writes ``data_cells``, the change log ``written_cells``, and ``skipped_books`` with the reason for each skip.
    """
    out = resolve_output_folder(spark, out)
    cells_df = _read_cells(spark, data_dir)
    workbooks_df = grids.gather(
        cells_df, f"{grids.IS_MONTH_HEADER} OR {grids.MONTH_LIST.condition()}"
    )
    write_plan_df = materialize(
        grids.with_month_writes(
            grids.locate_month(workbooks_df, month_name(lit(run_date)))
        ).selectExpr(
            "book",
            "month_name",
            "CASE WHEN NOT has_list THEN 'no_top20_sheet' WHEN month_col IS NULL THEN 'month_missing' END AS reason",
            "writes",
        )
    )
    writes_df = write_plan_df.filter("reason IS NULL").selectExpr(
        "book", "inline(writes)"
    )
    tables = {
        "data_cells": grids.overlay(
            cells_df.filter(f"sheet = '{grids.DATA}'"), writes_df
        ),
        "written_cells": writes_df,
        "skipped_books": write_plan_df.filter("reason IS NOT NULL").drop("writes"),
    }
    updated_df, *_ = replace_snapshots(tables, out)
    return updated_df.select("book", "row_no", "col_no", "cell_value", "written")


def export_workbooks(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write each workbook to ``workbooks/<book>.xlsx`` and return the cells read back from the files.

    Cells whose address or sheet name is invalid in XLSX are written to ``rejected_cells`` instead.
    """
    out = resolve_output_folder(spark, out)
    valid_df, rejected_df = screen_cells(_read_cells(spark, data_dir))
    tables = {
        "workbook_manifest": write_workbooks(valid_df, f"{out}/workbooks"),
        "rejected_cells": rejected_df.distinct(),
    }
    manifest_df, _ = replace_snapshots(tables, out)
    contents_df = read_contents_by_part(manifest_df.select("book", "uri"))
    if error_row := contents_df.filter("error IS NOT NULL").first():
        raise OSError(f"{error_row.uri} cannot be read back: {error_row.error}")
    return contents_df.filter("sheet IS NOT NULL").selectExpr(
        *("book", "sheet", "row_no", "col_no", "cell_kind"),
        "IF(cell_kind = 'number', NULL, cell_value) AS text_value",
        "IF(cell_kind = 'number', double(cell_value), NULL) AS number_value",
    )


def workbook_history_import(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Unpivot the month columns of all workbooks into the long-format table ``archive_history``."""
    return replace_snapshot(
        grids.unpivot_months(_read_cells(spark, data_dir)),
        resolve_output_folder(spark, out),
        "archive_history",
    )


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")
