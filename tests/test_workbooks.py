"""Test the workbook jobs against a reference XLSX reader and dict-based expected results."""

import json
import re
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom

import pytest
from pyspark.errors import SparkRuntimeException

from tablewright.plans import archives
from tablewright.sinks.sheet_store import SheetStore
from tablewright.task_files import build_child_uri
from tests.brute_force import (
    opened_downloads,
    parsed_fetches,
    read_workbook,
    sheet_records,
)
from tests.made_up_files import MONTH_NAMES, address, unzip_parts, workbook, zip_parts
from tests.support import assert_same_rows, run_sql, read_stored_rows, write_table


def get_readable_downloads(data_dir):
    return [file for file in opened_downloads(data_dir) if file["book"] is not None]


def current(data_dir):
    return {file["site"]: file for file in get_readable_downloads(data_dir)}


def copy_top20_to_month_columns(book, snapshot_ts):
    """Return the workbook with Top20!B65:C84 copied to the month's columns in Data, or None if the month is missing."""
    month_cols = [
        col
        for (row, col), (value, _) in book.get("Data", {}).items()
        if (row, value) == (1, f"{snapshot_ts:%B}")
    ]
    if not month_cols:
        return None
    copied_cells = {
        (3 + row_offset, min(month_cols) + col_offset): book["Top20"].get(
            (65 + row_offset, 2 + col_offset)
        )
        for row_offset in range(20)
        for col_offset in (0, 1)
    }
    return book | {
        "Data": {
            position: cell
            for position, cell in (book["Data"] | copied_cells).items()
            if cell
        }
    }


def build_refreshed_workbook(book, pages):
    """Return the workbook refreshed from its site's latest page of each kind.

    Return None if the latest ranking page is missing or unusable, or if Data has no column for its month.
    """

    def build_sheet(header, page):
        rows = enumerate([header, *page["rows"][1:]], 1)
        return {
            (row, col): (text, "string")
            for row, texts in rows
            for col, text in enumerate(texts, 1)
            if text
        }

    latest_pages = {page["page_kind"]: page for page in pages}
    usable_pages = {
        kind: page for kind, page in latest_pages.items() if page["outcome"] == "usable"
    }
    if not (ranking_page := usable_pages.get("ranking")):
        return None
    book = book | {"Top20": build_sheet(["Rank", "Model", "Sales"], ranking_page)}
    if front_page := usable_pages.get("front"):
        book["Today"] = build_sheet(
            front_page["headers"] or map(str, range(front_page["width"])), front_page
        )
    return copy_top20_to_month_columns(book, ranking_page["snapshot_ts"])


def build_refreshed_workbooks(data_dir):
    books = {
        site: build_refreshed_workbook(
            file["book"],
            [page for page in parsed_fetches(data_dir) if page["site"] == site],
        )
        for site, file in current(data_dir).items()
    }
    return {site: book for site, book in books.items() if book}


def assert_json_files(folder, books, *subfolders):
    def build_json_path(site, sheet):
        return build_child_uri(
            folder,
            *(site.split("/") if subfolders else [site]),
            *subfolders,
            f"{sheet.lower()}.json",
        )

    expected = {
        build_json_path(site, name): sheet_records(cells)
        for site, book in books.items()
        for name, cells in book.items()
    }
    actual = {
        str(path): json.loads(
            path.read_bytes(), object_pairs_hook=list, parse_int=float
        )
        for path in Path(folder).rglob("*.json")
    }
    assert actual == expected


def test_exported_workbooks_round_trip_through_reference_reader(spark, data_dir, out):
    archives.export_workbooks(spark, data_dir, out=out)
    actual = [
        (book, sheet, *position, value)
        for book, uri in read_stored_rows(out, "workbook_manifest", "book", "uri")
        for sheet, cells in read_workbook(
            Path(uri.removeprefix("file:")).read_bytes()
        ).items()
        for position, (value, _) in cells.items()
    ]
    _, expected = run_sql(
        data_dir,
        "SELECT DISTINCT * EXCLUDE (cell_kind) FROM sheet_cells WHERE cell_value <> ''",
    )
    assert_same_rows(actual, expected)


def test_export_rejects_cells_violating_xlsx_constraints(spark, tmp_path, out):
    valid_cells = [("log", 1_048_576, 16_384), ("it's " + "x" * 26, 1, 1)]
    expected_rejections = {
        ("log", 1_000_000_000, 1): "row_out_of_range",
        ("log", 0, 1): "row_out_of_range",
        ("log", 1, 400_000_000): "column_out_of_range",
        ("LOG", 1, 1): "sheet_name_taken",
        **{
            (name, 1, 1): "bad_sheet_name"
            for name in ("a/b", "a:b", "a\\b", "[a]", "'a", "", "x" * 32)
        },
    }
    write_table(
        tmp_path,
        "sheet_cells",
        [
            ("book", *position, "v", "string")
            for position in [*valid_cells, *expected_rejections]
        ],
    )
    cells_df = archives.export_workbooks(spark, str(tmp_path), out=out)
    assert_same_rows(cells_df.select("sheet", "row_no", "col_no"), valid_cells)
    rejected_rows = read_stored_rows(
        out, "rejected_cells", "sheet", "row_no", "col_no", "reason"
    )
    assert_same_rows(
        rejected_rows,
        [(*position, reason) for position, reason in expected_rejections.items()],
    )


def build_workbook_with_dates(cells, properties=""):
    """Build a workbook with a header and one column of ``(style, value)`` cells. Only styles 1-3 are date formats."""
    format_codes = ["[Red]YYYY", "0 &quot;days&quot;", "[Red]0\\d", "h:mm"]
    formats_xml = "".join(
        f'<numFmt numFmtId="{164 + index}" formatCode="{code}"/>'
        for index, code in enumerate(format_codes)
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>'
        for format_id in (0, 14, 22, 164, 165, 166, 167, 20)
    )
    type_overrides = {"45658": "str"}
    rows_xml = "".join(
        f'<row><c s="{style}" t="{type_overrides.get(value, "n")}"><v>{value}</v></c></row>'
        for style, value in cells
    )
    parts = unzip_parts(workbook({"S": {}}))
    parts["xl/workbook.xml"] = (
        parts["xl/workbook.xml"].decode().replace("<sheets>", f"{properties}<sheets>")
    )
    parts["xl/styles.xml"] = (
        f"<styleSheet><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>"
    )
    parts["xl/worksheets/sheet2.xml"] = (
        f'<worksheet><row><c t="str"><v>when</v></c></row>{rows_xml}</worksheet>'
    )
    return zip_parts(parts)


def find_date_cells_brute_force(content):
    def get_attributes(part, tag):
        return [
            dict(node.attributes.items())
            for node in part.getElementsByTagNameNS("*", tag)
        ]

    def is_date_format(format_code):
        chars = iter(format_code)
        for char in chars:
            if char in "dDyY":
                return True
            if terminators := {'"': '"', "[": "]", "\\": format_code}.get(char):
                next(
                    (next_char for next_char in chars if next_char in terminators), None
                )
        return False

    parts = {
        name: minidom.parseString(part) for name, part in unzip_parts(content).items()
    }
    styles_dom = parts["xl/styles.xml"]
    workbook_dom = parts["xl/workbook.xml"]
    format_codes = dict.fromkeys(["14", "15", "16", "17", "22"], "d")
    format_codes |= {
        entry["numFmtId"]: entry["formatCode"]
        for entry in get_attributes(styles_dom, "numFmt")
    }
    (cell_xfs,) = styles_dom.getElementsByTagNameNS("*", "cellXfs")
    is_date_style = [
        is_date_format(format_codes.get(style.get("numFmtId"), ""))
        for style in get_attributes(cell_xfs, "xf")
    ]
    is_1904 = any(
        entry.get("date1904") in ("1", "true")
        for entry in get_attributes(workbook_dom, "workbookPr")
    )
    epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)
    rel_targets = {
        rel["Id"]: rel["Target"]
        for rel in get_attributes(parts["xl/_rels/workbook.xml.rels"], "Relationship")
    }
    for sheet_attrs, cells in zip(
        get_attributes(workbook_dom, "sheet"), read_workbook(content).values()
    ):
        sheet_dom = parts["xl/" + rel_targets[sheet_attrs["r:id"]].removeprefix("/xl/")]
        date_cell_refs = {
            cell["r"]
            for cell in get_attributes(sheet_dom, "c")
            if is_date_style[int(cell.get("s", 0))]
        }
        for position, (value, kind) in cells.items():
            is_candidate = kind == "number" and address(*position) in date_cell_refs
            if is_candidate and 61 <= float(value) < (datetime.max - epoch).days + 1:
                yield sheet_attrs["name"], *position, epoch + timedelta(
                    milliseconds=round(Decimal(value) * 86_400_000)
                )


def test_export_streams_large_sheet(spark, tmp_path):
    rows = [
        ("long", "Log", row_no, 1, f"entry {row_no}", "string")
        for row_no in range(1, 60_001)
    ]
    cells_df = archives.export_workbooks(
        spark, write_table(tmp_path, "sheet_cells", rows)
    )
    assert_same_rows(
        cells_df.select("book", "sheet", "row_no", "col_no", "text_value", "cell_kind"),
        rows,
    )


def test_sheet_loads_with_inferred_schema(spark, tmp_path, out):
    cells = {
        (1, 1): "n",
        (1, 2): "n",
        (2, 1): "+007",
        (5000, 1): "9" * 18,
        (2, 2): "4.0",
        (2, 4): "true",
        (2, 5): "1 234",
    }
    rows = [
        ("b", "S", *position, value, "boolean" if value == "true" else "string")
        for position, value in cells.items()
    ]
    archives.sheet_tables(spark, write_table(tmp_path, "sheet_cells", rows), out=out)
    sheet_df = SheetStore(spark, out).open("b", "S")
    assert sheet_df.dtypes[1:] == [
        ("n", "bigint"),
        ("n.1", "double"),
        ("Unnamed: 2", "string"),
        ("Unnamed: 3", "boolean"),
        ("Unnamed: 4", "string"),
    ]
    null_rows = [(record_no, *[None] * 5) for record_no in range(2, 4999)]
    assert_same_rows(
        sheet_df,
        [(1, 7, 4.0, None, True, "1 234"), *null_rows, (4999, 10**18 - 1, *[None] * 4)],
    )


def test_strict_lookup_raises_with_missing_month_name(spark, tmp_path):
    rows = [
        ("ledger", "Data", 1, col_no, month, "string")
        for col_no, month in enumerate(MONTH_NAMES, 1)
    ]
    assert (
        len(
            archives.locate_period_column(
                spark, write_table(tmp_path, "sheet_cells", rows), strict=True
            ).collect()
        )
        == 12
    )
    with pytest.raises(
        SparkRuntimeException, match="no column for December in sheet Data of ledger"
    ):
        archives.locate_period_column(
            spark, write_table(tmp_path, "sheet_cells", rows[:-1]), strict=True
        ).count()


def test_overlay_cells_is_idempotent(spark, tmp_path, out):
    source_rows = [
        ("a", "Top20", 65, 2, "Gamma", "string"),
        ("no month", "Top20", 65, 2, "Gamma", "string"),
    ]
    existing_rows = [
        (book, "Data", row, 4, value, "string")
        for book in ("a", "no list")
        for row, value in [(1, "February"), (4, "Old")]
    ]
    first_result = archives.overlay_cells(
        spark,
        write_table(tmp_path, "sheet_cells", source_rows + existing_rows),
        out=out,
    ).collect()
    assert dict(read_stored_rows(out, "skipped_books", "book", "reason")) == {
        "no list": "no_top20_sheet",
        "no month": "month_missing",
    }
    assert len(read_stored_rows(out, "written_cells", "row_no")) == 40
    updated_rows = read_stored_rows(
        out,
        "data_cells",
        "book",
        "sheet",
        "row_no",
        "col_no",
        "cell_value",
        "cell_kind",
    )
    assert_same_rows(
        archives.overlay_cells(
            spark,
            write_table(tmp_path, "sheet_cells", source_rows + updated_rows),
            out=out,
        ),
        first_result,
    )
