"""Edge-case tests for column functions."""

import sys
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tablewright.functions import dates, text

DST_GAP_TS = datetime(2024, 3, 31, 2, 39, 59, 999_999)


def apply_column_function(spark, function, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (text.strip_text, "STRING", {"\t\xa0a b\r\n": "a b", " ": "", None: None}),
        (text.stripped_or_null, "STRING", {" 42 ": "42", "\xa0": None}),
        (
            text.whole_number,
            "STRING",
            {
                "007": 7,
                "9" * 18: 10**18 - 1,
                "9" * 19: None,
                "1 234": None,
                "-1": None,
                "1\n": None,
            },
        ),
        (
            text.format_currency,
            "DOUBLE",
            {
                2.675: "$2.67",
                0.125: "$0.12",
                1.005: "$1.00",
                -1234.5: "$-1,234.50",
                None: None,
            },
        ),
        (
            lambda value: text.decode_label(value, {1: "PASS"}, "FAIL"),
            "INT",
            {1: "PASS", 0: "FAIL", 2: "FAIL"},
        ),
        (
            dates.month_name,
            "TIMESTAMP_NTZ",
            {datetime(2024, 12, 31, 23, 59): "December", None: None},
        ),
        (dates.hour_label, "TIMESTAMP_NTZ", {DST_GAP_TS: "2024-03-31T02"}),
        (
            lambda value: dates.floor_to_minutes(value, 5),
            "TIMESTAMP_NTZ",
            {DST_GAP_TS: datetime(2024, 3, 31, 2, 35)},
        ),
    ],
)
def test_column_function_handles_edge_cases(spark, function, kind, cases):
    assert apply_column_function(spark, function, kind, cases) == list(cases.values())


def test_padding_never_truncates(spark):
    padded = apply_column_function(
        spark,
        lambda cells: text.pad_cells(cells, lit(2)),
        "ARRAY<STRING>",
        [[], ["a"], ["a", "b", "c"]],
    )
    assert padded == [["", ""], ["a", ""], ["a", "b", "c"]]


def test_whitespace_matches_python_except_separator_control_chars():
    python_whitespace = set(filter(str.isspace, map(chr, range(sys.maxunicode))))
    assert set(text.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_sql_string_literal_escapes_special_characters(spark):
    value = 'it\'s \\n "a"\nb\\'
    assert spark.range(1).selectExpr(text.sql_string_literal(value)).first()[0] == value
