"""Text cleaning and formatting helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    btrim,
    col,
    concat,
    equal_null,
    format_number,
    greatest,
    least,
    lit,
    nullif,
    regexp_like,
    size,
    substr,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Digits with optional sign, fraction and exponent.
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def sql_string_literal(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs, newlines and non-breaking spaces.

    Trimming by a character set is slow, so it is skipped for strings that start and end with visible ASCII.
    """
    raw_bytes = _to_column(text).cast("binary")
    one = lit(1)
    first_byte = substr(raw_bytes, one, one)
    last_byte = substr(raw_bytes, lit(-1))
    is_trimmed = (least(first_byte, last_byte) >= lit(b"!")) & (
        greatest(first_byte, last_byte) <= lit(b"~")
    )
    return when(is_trimmed, _to_column(text)).otherwise(btrim(text, lit(WHITE_SPACE)))


def stripped_or_null(text: Column | str) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return nullif(strip_text(text), lit(""))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``^...$``, this does not allow a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def whole_number(text: Column | str) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Return null for anything else, such as ``1 234`` or a dash."""
    return when(matches_fully(text, "[0-9]{1,18}"), _to_column(text)).cast("bigint")


def pad_cells(cells: Column | str, width: Column) -> Column:
    """Right-pad a string array to ``width`` with ``''``. Longer arrays are not truncated."""
    return concat(cells, array_repeat(lit(""), width - size(cells)))


def format_currency(amount: Column | str) -> Column:
    """Format an amount like ``$1,234.50``, regardless of locale. The exact binary value is rounded half to even."""
    return concat(lit("$"), format_number(amount, 2))


def decode_label(
    prediction: Column | str, class_names: Mapping[int, str], default: str
) -> Column:
    """Map a predicted class to its name, falling back to ``default`` for unmapped classes."""
    label = lit(default)
    for class_id, name in class_names.items():
        label = when(equal_null(prediction, lit(class_id)), name).otherwise(label)
    return label


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text
