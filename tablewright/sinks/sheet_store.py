"""Store any number of sheets as typed Parquet tables, each with its own fields and types.

A sheet's k-th field of a given type is stored in the column ``<type>_<k>``, its *slot*. This lets sheets with
different fields share files and be written by a single job. Sheets of similar width are grouped into a *layout* with
its own schema, so a very wide sheet does not widen the others. Within a layout, each sheet is hashed to one *bucket*.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    expr,
    greatest,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from tablewright.operators import sheets
from tablewright.operators.joins import join_by_shuffle
from tablewright.operators.sheets import SHEET_KEY
from tablewright.sinks.swaps import resolve_committed_path, replace_folders_atomically
from tablewright.sinks.tables import create_empty_df
from tablewright.workspace import materialize_as_table

# SQL templates that cast a cell's text to each supported field type.
CAST_TEMPLATES = {
    "bigint": "bigint({})",
    "double": "double({})",
    "boolean": "CASE {} WHEN 'true' THEN true WHEN 'false' THEN false END",
    "string": "{}",
}

MIN_LAYOUT_WIDTH = 64
CELLS_PER_FILE = 2**22

_PLACEMENT_COLUMNS = ("slot", "layout", "bucket")
_RECORD_KEY_SCHEMA = "book STRING, sheet STRING, record_no INT"


@dataclass(frozen=True)
class SheetStore:
    """Sheet storage backed by the ``sheet_fields`` and ``sheet_records`` tables under ``root``."""

    spark: SparkSession
    root: str

    def replace(self, cells: DataFrame) -> None:
        """Overwrite the store with the sheets in ``cells``, using the types inferred by ``sheets.infer_fields``."""
        fields = _assign_slots(
            materialize_as_table(sheets.infer_fields(sheets.filled_cells(cells)))
        )
        writers = {
            "sheet_fields": fields.write.parquet,
            "sheet_records": partial(_write_records, cells, fields),
        }
        replace_folders_atomically(self.spark, self.root, writers)

    def fields(self) -> DataFrame:
        """Return the field metadata of all stored sheets."""
        return self._catalog().drop(*_PLACEMENT_COLUMNS)

    def open(self, book: str, sheet: str) -> DataFrame:
        """Return one sheet as ``record_no`` plus a column per field, reading only its bucket and slots."""
        sheet_filter = (col("book") == book) & (col("sheet") == sheet)
        fields = sorted(
            self._catalog().filter(sheet_filter).collect(),
            key=lambda field: field.col_no,
        )
        if not fields:
            raise KeyError(f"no sheet {sheet!r} of book {book!r} is stored")
        slot_counts = {field.field_type: field.slot for field in fields if field.slot}
        records = self._records(
            f"layout={fields[0].layout}/bucket={fields[0].bucket}", slot_counts
        ).filter(sheet_filter)
        value_exprs = (
            f"{field.field_type}_{field.slot}" if field.slot else "string(NULL)"
            for field in fields
        )
        return records.selectExpr("record_no", *value_exprs).toDF(
            "record_no", *(field.field for field in fields)
        )

    def cells(self) -> DataFrame:
        """Return all sheets in long format: one row per record and field, with the value in ``<field_type>_value``."""
        catalog = self._catalog()

        def read_as_arrays(layout: int, slot_counts: Mapping[str, int]) -> DataFrame:
            columns = {
                dtype: ", ".join(
                    _get_slot_column_types({dtype: slot_counts.get(dtype, 0)})
                )
                for dtype in CAST_TEMPLATES
            }
            array_exprs = (
                f"CAST(array({columns[dtype]}) AS ARRAY<{dtype}>) AS {dtype}s"
                for dtype in CAST_TEMPLATES
            )
            return self._records(f"layout={layout}", slot_counts).selectExpr(
                *SHEET_KEY, "record_no", *array_exprs
            )

        records = reduce(
            DataFrame.union,
            (
                read_as_arrays(*layout)
                for layout in _count_slots_by_layout(catalog).items()
            ),
        )
        fields_by_sheet = catalog.groupBy(*SHEET_KEY).agg(
            expr("collect_list(struct(col_no, field, field_type, slot)) AS fields")
        )
        exploded_df = join_by_shuffle(
            records, fields_by_sheet, SHEET_KEY, "inner"
        ).selectExpr("*", "inline(fields)")
        value_exprs = (
            f"IF(field_type = '{dtype}', get({dtype}s, slot - 1), NULL) AS {dtype}_value"
            for dtype in CAST_TEMPLATES
        )
        return exploded_df.selectExpr(
            *SHEET_KEY, "record_no", "col_no", "field", "field_type", *value_exprs
        )

    def _catalog(self) -> DataFrame:
        return self.spark.read.parquet(
            resolve_committed_path(self.spark, self.root, "sheet_fields")
        )

    def _records(self, subfolder: str, slot_counts: Mapping[str, int]) -> DataFrame:
        schema = ", ".join(
            [
                _RECORD_KEY_SCHEMA,
                *map(" ".join, _get_slot_column_types(slot_counts).items()),
            ]
        )
        folder = f"{resolve_committed_path(self.spark, self.root, 'sheet_records')}/{subfolder}"
        return (
            self.spark.read.schema(schema).parquet(folder)
            if slot_counts
            else create_empty_df(self.spark, schema)
        )


def _assign_slots(fields: DataFrame) -> DataFrame:
    """Add the ``slot``, ``layout`` and ``bucket`` columns. All-null fields are not assigned a slot."""
    (n_cells,) = fields.agg(F.sum("n_records")).first()
    n_buckets = max(
        fields.sparkSession.sparkContext.defaultParallelism,
        math.ceil((n_cells or 0) / CELLS_PER_FILE),
    )
    has_values = col("n_nulls") < col("n_records")
    slot = count_if(has_values).over(
        Window.partitionBy(*SHEET_KEY, "field_type").orderBy("col_no")
    )
    width = greatest(
        count_if(has_values).over(Window.partitionBy(*SHEET_KEY)), lit(MIN_LAYOUT_WIDTH)
    )
    placement_exprs = (
        when(has_values, slot).cast("int"),
        F.pow(4, ceil(length(F.bin(width - 1)) / 2)).cast("int"),
        pmod(xxhash64(*SHEET_KEY), lit(n_buckets)),
    )
    return materialize_as_table(
        fields.repartition(*SHEET_KEY).withColumns(
            dict(zip(_PLACEMENT_COLUMNS, placement_exprs))
        )
    )


def _count_slots_by_layout(fields: DataFrame) -> dict[int, dict[str, int]]:
    """Count the slots of each type per layout. Widths are powers of four, so there are only a few layouts."""
    layouts: dict[int, dict[str, int]] = {MIN_LAYOUT_WIDTH: {}}
    for layout, dtype, n_slots in (
        fields.dropna(subset="slot")
        .groupBy("layout", "field_type")
        .max("slot")
        .collect()
    ):
        layouts.setdefault(layout, {})[dtype] = n_slots
    return layouts


def _get_slot_column_types(slot_counts: Mapping[str, int]) -> dict[str, str]:
    """Map each slot column name to its data type."""
    return {
        f"{dtype}_{slot}": dtype
        for dtype in CAST_TEMPLATES
        for slot in range(1, slot_counts.get(dtype, 0) + 1)
    }


def _write_records(cells: DataFrame, fields: DataFrame, folder: str) -> None:
    """Pivot cells into records, repartition them by output file and write them. Long sheets span multiple files.

    Until after the sort, each record holds one array per type, which omits the slots that only other sheets use.
    """
    keys = ["bucket", *SHEET_KEY, "record_no"]
    agg_exprs = [
        expr("max(bucket) AS bucket"),
        expr("collect_list(col_no) AS field_columns"),
    ] + [
        expr(
            f"sort_array(collect_list(col_no) FILTER (WHERE field_type = '{dtype}' AND slot > 0)) AS {dtype}_columns"
        )
        for dtype in CAST_TEMPLATES
    ]
    array_exprs = [
        f"transform({dtype}_columns, place -> {template.format(sheets.cell_text('place'))}) AS {dtype}s"
        for dtype, template in CAST_TEMPLATES.items()
    ]
    # A sheet loses its first field if it has cells with no column number. In that case, keep only rows with a field cell.
    row_filter = (
        "array_contains(field_columns, 1) OR arrays_overlap(col_no, field_columns)"
    )
    for layout, slot_counts in _count_slots_by_layout(fields).items():
        layout_fields = fields.filter(col("layout") == layout)
        records = (
            sheets.record_cells(cells, layout_fields, *agg_exprs)
            .filter(row_filter)
            .selectExpr(*keys, *array_exprs)
        )
        block_id = expr(f"record_no div {max(CELLS_PER_FILE // layout, 1)}")
        sorted_df = records.repartition("bucket", block_id).sortWithinPartitions(*keys)
        value_exprs = (
            f"get({dtype}s, {i}) AS {dtype}_{i + 1}"
            for dtype in CAST_TEMPLATES
            for i in range(slot_counts.get(dtype, 0))
        )
        sorted_df.selectExpr(*keys, *value_exprs).write.partitionBy("bucket").parquet(
            f"{folder}/layout={layout}"
        )
