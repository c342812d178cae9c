"""Read cells from xlsx files that are too large for one task. Each sheet is streamed as a separate unit of work.

A workbook stores most of its text in a shared strings table, which cells reference by index. That table is loaded as
a DataFrame and joined to the cells, so no task ever holds a whole file, sheet or string table in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from tablewright.operators.joins import join_summary
from tablewright.sources.files import flat_map_column
from tablewright.sources.xlsx import LOST_STRING, SHARED, Package
from tablewright.task_files import TaskFileSystem
from tablewright.workspace import materialize_as_table

_SHEET_TYPE = pa.struct({"sheet": pa.string(), "error": pa.string()})
_ITEM_TYPE = pa.struct(
    {
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "cell_value": pa.string(),
        "cell_kind": pa.string(),
        "string_no": pa.string(),
        "error": pa.string(),
    }
)
_TASKS_PER_CORE = 4


def read_contents_by_part(files: DataFrame) -> DataFrame:
    """Return the same output as ``workbooks.contents_of`` for the file at each row's ``uri``, plus all input columns.

    A file with any corrupt part yields no cells, only its file-level row with a null sheet and the ``error``. Cells with
    inline values carry their file's columns from the start, so only shared-string cells need to be shuffled.
    """
    files = materialize_as_table(
        files.withColumn("_file", monotonically_increasing_id())
    )
    items = materialize_as_table(_read_workbook_parts(files))
    errors = materialize_as_table(
        items.filter("error IS NOT NULL")
        .groupBy("_file")
        .agg(F.min("error").alias("error"))
    )
    file_statuses = files.join(errors, "_file", "left")

    cells = items.filter("row_no IS NOT NULL").drop("string_no", "error")
    shared_strings = items.filter("string_no IS NOT NULL").selectExpr(
        "_file", "string_no AS cell_value", "cell_value AS text"
    )
    joined_cells = join_summary(
        cells.filter(col("cell_kind") == SHARED).drop("_owner"),
        shared_strings,
        ["_file", "cell_value"],
    )
    resolved_cells = joined_cells.withColumns(
        {"cell_value": coalesce("text", lit(LOST_STRING)), "cell_kind": lit("string")}
    )
    non_empty_cells = resolved_cells.drop("text").filter("cell_value <> ''")
    shared_cells = join_summary(
        non_empty_cells, file_statuses.filter("error IS NULL"), ["_file"], "inner"
    )
    inline_cells = join_summary(
        cells.filter(col("cell_kind") != SHARED), errors, ["_file"], "left_anti"
    )
    valid_cells = shared_cells.unionByName(
        inline_cells.select("*", "_owner.*").drop("_owner"), allowMissingColumns=True
    )
    return valid_cells.unionByName(file_statuses, allowMissingColumns=True).drop(
        "_file"
    )


def _read_workbook_parts(files: DataFrame) -> DataFrame:
    """Read the cells of every sheet in every file, plus each file's shared strings as rows with a null ``sheet``.

    Each row carries its file's columns in the ``_owner`` struct.
    """
    file_system = TaskFileSystem()
    n_cores = files.sparkSession.sparkContext.defaultParallelism

    def list_sheets(uri: str) -> Iterator[tuple]:
        return _read_file_or_error(
            file_system,
            uri,
            _SHEET_TYPE,
            lambda package: ((sheet, None) for sheet in [None, *package.sheets]),
        )

    def read_part(part: dict) -> Iterator[tuple]:
        return _read_file_or_error(
            file_system,
            part["uri"],
            _ITEM_TYPE,
            partial(_read_sheet_cells, part["sheet"]),
        )

    file_metadata = files.selectExpr(
        "_file", "struct(* EXCEPT (_file)) AS _owner", "uri AS file"
    )
    sheets = flat_map_column(
        file_metadata.repartition(n_cores), "file", _SHEET_TYPE, list_sheets
    )
    numbered_sheets = materialize_as_table(
        sheets.selectExpr("*", "monotonically_increasing_id() AS number")
    )
    n_tasks = min(max(numbered_sheets.count(), 1), _TASKS_PER_CORE * n_cores)
    # The parts of a file are numbered consecutively, so they are spread across different partitions.
    repartitioned = numbered_sheets.repartitionById(
        n_tasks, expr(f"int(pmod(number + hash(_file), {n_tasks}))")
    )
    parts = repartitioned.selectExpr(
        "_file", "_owner", "sheet", "struct(_owner.uri, sheet) AS part"
    )
    return flat_map_column(parts, "part", _ITEM_TYPE, read_part)


def _read_sheet_cells(sheet: str | None, package: Package) -> Iterable[tuple]:
    package.check(sheet)
    if sheet is None:
        return (
            (None, None, text, None, string_no, None)
            for string_no, text in package.strings()
        )
    return ((*cell, None, None) for cell in package.stored_cells(sheet))


def _read_file_or_error(
    file_system: TaskFileSystem,
    uri: str,
    schema: pa.StructType,
    read_rows: Callable[[Package], Iterable[tuple]],
) -> Iterator[tuple]:
    """Yield the rows that ``read_rows`` returns for a file, or one error row. I/O and memory errors fail the task."""
    with file_system.open_seekable(uri) as stream:
        try:
            rows = read_rows(Package(stream))
        except (OSError, MemoryError):
            raise
        except Exception as error:
            rows = [(*[None] * (len(schema) - 1), f"{type(error).__name__}: {error}")]
        yield from rows
