"""Parsing and formatting of Prometheus-style metrics text: one ``name{label="value",...} number`` sample per line."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    transform,
)

from tablewright.functions.text import NUMBER_PATTERN, matches_fully

_NAME = "[a-zA-Z_][a-zA-Z0-9_]*+"
_QUOTED = r'"(?:[^"\\]++|\\[\\"n])*+"'
_LABEL = f"{_NAME}={_QUOTED}"
_SAMPLE = rf"[a-zA-Z_:][a-zA-Z0-9_:]*+(?:\{{(?:{_LABEL}(?:,{_LABEL})*+)?\}})? (?:NaN|[+-]Inf|{NUMBER_PATTERN})"


def is_sample_line(line: str) -> Column:
    """Check whether a line matches the sample syntax. Valid samples also need unique label names, not checked here."""
    return matches_fully(line, _SAMPLE)


def metric_name(line: str) -> Column:
    """Extract the metric name from a sample line."""
    return substring_index(substring_index(line, " ", 1), "{", 1)


def sample_value(line: str) -> Column:
    """Extract the value from a sample line. It may be NaN or infinite."""
    return substring_index(line, " ", -1).try_cast("double")


def parse_labels(line: str) -> Column:
    """Parse a sample line's labels into an array of structs with the label's ``name`` and full ``text``."""
    texts = regexp_extract_all(line, lit(f"[{{,]({_LABEL})"))
    return transform(
        texts,
        lambda text: struct(
            substring_index(text, "=", 1).alias("name"), text.alias("text")
        ),
    )


def escape_label_value(value: str) -> Column:
    """Escape backslashes, double quotes and newlines in a string column for use as a label value."""
    return expr(
        rf"""replace(replace(replace({value}, r'\', r'\\'), '"', r'\"'), '\n', r'\n')"""
    )


def label(name: str, value: str) -> Column:
    """Build a label struct from the column ``value``, with the same schema as those from ``parse_labels``."""
    text = concat(lit(f'{name}="'), escape_label_value(value), lit('"'))
    return struct(lit(name).alias("name"), text.alias("text"))


def format_series_labels(sample_labels: str, extra_labels: str) -> Column:
    """Merge two label arrays into the string that identifies a series: sorted by name and comma-separated.

    A sample label whose name conflicts with an extra label is prefixed with ``exported_`` until it is unique.
    """
    candidates = f"transform(sequence(1, size({sample_labels})), times -> concat(repeat('exported_', times), l.name))"
    new_name = f"array_except({candidates}, {sample_labels}.name)[0]"
    renamed = f"struct({new_name} AS name, concat({new_name}, substr(l.text, length(l.name) + 1)) AS text)"
    resolved = f"transform({sample_labels}, l -> IF(array_contains({extra_labels}.name, l.name), {renamed}, l))"
    return expr(f"array_join(sort_array(concat({resolved}, {extra_labels})).text, ',')")


def label_value(labels: str, name: str) -> Column:
    """Extract a label's value from a series' labels without unescaping it. Return null if the label is missing."""
    prefix = f"{re.escape(name)}="
    quoted = regexp_extract(
        labels, rf"\A(?:(?!{prefix}){_LABEL},)*+{prefix}({_QUOTED})", 1
    )
    return regexp_replace(nullif(quoted, lit("")), r'\A"|"\z', "")


def format_sample_line(metric: str, labels: str, value: str) -> Column:
    """Format a sample line whose value round-trips exactly when parsed."""
    number = f"CASE {value} WHEN double('inf') THEN '+Inf' WHEN double('-inf') THEN '-Inf' ELSE string({value}) END"
    return expr(f"concat({metric}, '{{', {labels}, '}} ', {number})")
