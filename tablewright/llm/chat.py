"""Format conversations as training sequences with a token budget and a loss mask, using only built-in functions.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Neither text nor role can inject a marker: ``<|`` is
always escaped, and roles are percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from tablewright.llm.chains import find_block_crossings
from tablewright.llm.digests import digest_pieces
from tablewright.llm.ids import join_narrow
from tablewright.llm.numbering import number_rows, number_small_groups
from tablewright.operators.joins import join_summary
from tablewright.workspace import materialize_as_table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Two markers, the role and two newlines.
_TURN_OVERHEAD_TOKENS = 5


class WindowBudget(NamedTuple):
    """Size limits for a window and for the history it repeats.

    Long conversations are processed in blocks of about ``block_turns`` turns. This does not affect the windows.
    """

    window_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 768
    block_turns: int = 512

    @property
    def most_turns(self) -> int:
        """Upper bound on the turns per window, given that even an empty turn costs tokens."""
        return self.window_tokens // _TURN_OVERHEAD_TOKENS + 1


def escape(text: Column) -> Column:
    """Insert one extra backslash into each ``<|``, ``<\\|``, ``<\\\\|`` and so on. All other text is unchanged."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def estimate_tokens(text: Column) -> Column:
    """Estimate tokens without a vocabulary: one per run of up to four letters or digits, one per other non-space."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|[^ ]"))


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Split conversations, given as ``conv_id, turn, role, text``, into windows of whole turns.

    A window contains the initial system turn, as many preceding turns as the history budget allows, and then new
    turns while the cumulative token count fits. Each turn is new in exactly one window, and assistant text is a loss
    target only in that window.

    Returns ``conv_id, first_turn`` (the position of the first new turn, which orders the windows),
    ``n_repeated, n_new, n_tokens, over_budget, text``, ``loss_spans`` (the zero-based ``start`` and the ``length`` of
    each target, in code points) and ``is_split`` (whether the conversation spans several blocks). Only split
    conversations have their text shuffled more than once. Filter on ``NOT is_split`` to group the remaining windows
    by ``conv_id`` without another shuffle.

    Every row counts as a turn, including duplicates. Rows with a null ``conv_id`` are dropped. A null role or text is
    treated as empty, null turn numbers sort last, and ties are broken by role and text. A turn that exceeds the budget
    is never truncated; it gets its own window, flagged ``over_budget``. Other columns are ignored, and empty input
    returns an empty result.
    """
    if budget.block_turns < 1 or min(budget) < 0:
        raise ValueError(
            f"a budget is not negative and has at least one turn in a block, unlike {budget}"
        )
    valid_turns = (
        turns.select("conv_id", "turn", "role", "text")
        .filter("conv_id IS NOT NULL")
        .fillna("", ["role", "text"])
    )
    long_conv_counts = materialize_as_table(
        valid_turns.groupBy("conv_id").count().filter(col("count") > budget.block_turns)
    )
    short_convs, long_convs = (
        join_narrow(valid_turns, long_conv_counts.drop("count"), "conv_id", how)
        for how in ("left_anti", "left_semi")
    )
    sort_cols = [asc_nulls_last("turn"), "role", "text"]
    rendered_short = _render_turns(
        number_small_groups(short_convs, "conv_id", sort_cols), count_tokens
    ).withColumn("first", lit(0))
    windows = _build_windows(_collect_turn_blocks(rendered_short), budget).withColumn(
        "is_split", lit(False)
    )
    if (max_turns := long_conv_counts.agg(F.max("count")).first()[0]) is None:
        return windows
    turn_bucket = coalesce(shiftright(col("turn").cast("long"), 10), lit(2**63 - 1))
    rendered_long = materialize_as_table(
        _render_turns(
            number_rows(long_convs, "conv_id", turn_bucket, sort_cols), count_tokens
        )
    )
    assigned_turns = _assign_turns_to_ranges(
        rendered_long,
        _find_window_aligned_ranges(rendered_long, budget, max_turns),
        budget,
    )
    return windows.union(
        _build_windows(_collect_turn_blocks(assigned_turns), budget).withColumn(
            "is_split", lit(True)
        )
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse windows, adding ``new_turns`` (an array of ``role, text``) and ``targets`` (the text of each loss span)."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substr(
            turn, length(role) + 2, length(turn) - length(role) - 1 - len(TURN_END)
        )
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    def extract_target(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["length"]))

    new_turns = F.slice(
        split("text", re.escape(TURN_START)), col("n_repeated") + 2, col("n_new")
    )
    return windows.withColumns(
        {
            "new_turns": transform(new_turns, parse_turn),
            "targets": transform("loss_spans", extract_target),
        }
    )


def digest_conversations(windows: DataFrame, max_row_chars: int = 2**24) -> DataFrame:
    """Compute checksums of the ``format_windows`` output, to verify that each turn and target appears exactly once.

    Returns ``conv_id, n_turns, turns_sha256`` (over role, newline, text and newline for each turn), ``loss_chars``
    and ``loss_sha256`` (over the concatenated unescaped targets, or the empty string if there are none),
    ``formatted_chars`` and ``n_windows``. Malformed turns are hashed as they were formatted, and empty input returns
    an empty result.

    Built-in functions can only hash data within a single row. A split conversation of more than ``max_row_chars``
    formatted code points is therefore hashed incrementally in Python, with the same result. No Python UDF runs
    unless such a conversation exists.
    """
    unsplit_digests = _digest_in_single_row(
        _parse_window_texts(windows.filter("NOT is_split"))
    )
    split_texts = materialize_as_table(_parse_window_texts(windows.filter("is_split")))
    oversized_totals = materialize_as_table(
        _aggregate_totals(split_texts).filter(col("formatted_chars") > max_row_chars)
    )
    if oversized_totals.isEmpty():
        return unsplit_digests.union(_digest_in_single_row(split_texts))
    regular_texts, oversized_texts = (
        join_narrow(split_texts, oversized_totals.select("conv_id"), "conv_id", how)
        for how in ("left_anti", "left_semi")
    )
    oversized_digests = oversized_totals.join(
        digest_pieces(oversized_texts, "conv_id", "first_turn", ["turns", "loss"]),
        "conv_id",
    )
    return unsplit_digests.union(_digest_in_single_row(regular_texts)).union(
        oversized_digests.select(unsplit_digests.columns)
    )


def _parse_window_texts(windows: DataFrame) -> DataFrame:
    return parse_windows(windows).selectExpr(
        "conv_id",
        "first_turn",
        "size(new_turns) AS n_turns",
        r"array_join(transform(new_turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS turns",
        "array_join(targets, '') AS loss",
        "length(text) AS formatted_chars",
    )


def _aggregate_totals(window_texts: DataFrame, *extra_aggs: Column) -> DataFrame:
    return window_texts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum(length("loss")).alias("loss_chars"),
        F.sum("formatted_chars").alias("formatted_chars"),
        count("*").cast("int").alias("n_windows"),
        *extra_aggs,
    )


def _digest_in_single_row(window_texts: DataFrame) -> DataFrame:
    sorted_windows = sort_array(collect_list(struct("first_turn", "turns", "loss")))
    return _aggregate_totals(window_texts, sorted_windows.alias("windows")).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(windows.turns, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(windows.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
        "n_windows",
    )


def _render_turns(
    numbered_turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    return numbered_turns.withColumn("text", escape(col("text"))).select(
        "conv_id",
        "position",
        expr("position = 0 AND role = 'system'").alias("is_system"),
        when(col("role") == "assistant", length("text"))
        .otherwise(0)
        .alias("target_chars"),
        (count_tokens(col("text")) + _TURN_OVERHEAD_TOKENS)
        .cast("long")
        .alias("n_tokens"),
        concat(
            lit(TURN_START), url_encode("role"), lit("\n"), "text", lit(TURN_END)
        ).alias("rendered"),
    )


def _find_window_aligned_ranges(
    rendered_turns: DataFrame, budget: WindowBudget, max_turns: int
) -> DataFrame:
    """Return turn ranges (``conv_id, first, stop``) that start on window boundaries, using only token counts.

    For each turn, compute where the next window would start if a window started at that turn. Following these links
    from the first turn gives the actual window boundaries.
    """
    block_size = budget.block_turns
    lookahead = budget.most_turns
    turns = col("turns")
    token_counts = rendered_turns.withColumn("rendered", lit(""))
    block_starts = token_counts.filter(f"position % {block_size} = 0").selectExpr(
        "conv_id", "position AS first"
    )
    blocks = _collect_turn_blocks(
        _assign_turns_to_ranges(
            token_counts,
            block_starts.selectExpr("*", f"first + {block_size + lookahead} AS stop"),
            budget,
        )
    )

    def link_to_next_window(span: Column) -> Column:
        candidate_indices = sequence(
            span["new"], least(span["new"] + lookahead, size(turns) - 1)
        )
        n_new = size(
            F.filter(
                candidate_indices,
                lambda turn_index: _fits_in_window(span, turn_index, budget),
            )
        )
        next_position = get(turns, span["new"] + n_new)["position"]
        return struct(
            turns[span["new"]]["position"].alias("position"),
            next_position.alias("next"),
        )

    block_indices = sequence(
        "n_borrowed", least(col("n_borrowed") + block_size, size(turns)) - 1
    )
    links = transform(
        transform(
            block_indices, lambda turn_index: _span_starting_at(turn_index, budget)
        ),
        link_to_next_window,
    )
    boundaries = find_block_crossings(
        materialize_as_table(blocks.select("conv_id", inline(links))),
        "conv_id",
        block_size,
        max_turns,
    )
    return boundaries.selectExpr(
        "conv_id",
        "position AS first",
        f"coalesce(next, position + {block_size + lookahead}) AS stop",
    )


def _assign_turns_to_ranges(
    rendered_turns: DataFrame, ranges: DataFrame, budget: WindowBudget
) -> DataFrame:
    """Join each range (``conv_id, first, stop``) to its turns, the system turn and the history it may repeat."""
    history_start_expr = f"greatest(first - {budget.history_turns}, 0)"
    block_size = budget.block_turns
    source_blocks_expr = f"explode(array_prepend(sequence({history_start_expr} div {block_size}, (stop - 1) div {block_size}), -1L)) AS source"
    keyed_turns = rendered_turns.selectExpr(
        "*", f"if(is_system, -1, position div {block_size}) AS source"
    )
    candidates = join_summary(
        keyed_turns,
        ranges.selectExpr("*", source_blocks_expr),
        ["conv_id", "source"],
        "inner",
    )
    return candidates.filter(
        f"is_system OR position BETWEEN {history_start_expr} AND stop - 1"
    )


def _collect_turn_blocks(assigned_turns: DataFrame) -> DataFrame:
    """Collect the turns of each ``conv_id, first`` with cumulative token counts. Turns before ``first`` are context only."""
    block_window_spec = Window.partitionBy("conv_id", "first").orderBy("position")
    with_running_total = assigned_turns.withColumn(
        "upto", F.sum("n_tokens").over(block_window_spec)
    )
    turn_struct = struct("position", "upto", "n_tokens", "target_chars", "rendered")
    return with_running_total.groupBy("conv_id", "first").agg(
        sort_array(collect_list(turn_struct)).alias("turns"),
        expr("int(count_if(position < first))").alias("n_borrowed"),
        count_if("is_system").cast("int").alias("n_system"),
        F.sum(when(col("is_system"), col("n_tokens")).otherwise(0)).alias(
            "system_tokens"
        ),
    )


def _build_windows(blocks: DataFrame, budget: WindowBudget) -> DataFrame:
    spans = blocks.withColumn("spans", _choose_spans(budget))
    # Spark can prune a branch that a filter has emptied through ``explode``, but not through ``inline``.
    windows = spans.select(
        "conv_id", explode(transform("spans", _build_window_struct)).alias("chosen")
    )
    turns = col("chosen.turns")
    n_repeated = col("chosen.n_repeated")
    n_tokens = _array_sum(turns["n_tokens"])
    return windows.select(
        "conv_id",
        turns[n_repeated]["position"].alias("first_turn"),
        n_repeated.alias("n_repeated"),
        (size(turns) - n_repeated).alias("n_new"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.window_tokens).alias("over_budget"),
        array_join(turns["rendered"], "").alias("text"),
        _loss_spans(turns, n_repeated).alias("loss_spans"),
    )


def _choose_spans(budget: WindowBudget) -> Column:
    """Return the indices of the first history turn (``old``) and first new turn (``new``) for each window in a block."""

    def add_turn(spans: Column, turn_index: Column) -> Column:
        fits_current_window = _fits_in_window(element_at(spans, -1), turn_index, budget)
        return when(fits_current_window, spans).otherwise(
            concat(spans, array(_span_starting_at(turn_index, budget)))
        )

    first_index = col("n_borrowed")
    return aggregate(
        sequence(first_index, size("turns") - 1),
        array(_span_starting_at(first_index, budget)),
        add_turn,
    )


def _span_starting_at(first_new: Column, budget: WindowBudget) -> Column:
    """Return the span of the window whose first new turn is at index ``first_new``, with as much history as fits."""

    def history_fits(history_start: Column) -> Column:
        within_history_budget = (
            _count_tokens_between(history_start, first_new)
            - col("turns")[first_new]["n_tokens"]
            <= budget.history_tokens
        )
        return (history_start == first_new) | (
            within_history_budget
            & (
                _count_tokens_between(history_start, first_new) + col("system_tokens")
                <= budget.window_tokens
            )
        )

    earliest_start = least(
        first_new, greatest("n_system", first_new - budget.history_turns)
    )
    return struct(
        array_min(F.filter(sequence(earliest_start, first_new), history_fits)).alias(
            "old"
        ),
        first_new.alias("new"),
    )


def _fits_in_window(span: Column, turn_index: Column, budget: WindowBudget) -> Column:
    return (turn_index == span["new"]) | (
        _count_tokens_between(span["old"], turn_index) + col("system_tokens")
        <= budget.window_tokens
    )


def _count_tokens_between(first_index: Column, last_index: Column) -> Column:
    """Count the tokens in an inclusive range of turn indices, excluding the system turn."""
    turns = col("turns")
    return turns[last_index]["upto"] - greatest(
        turns[first_index]["upto"] - turns[first_index]["n_tokens"], "system_tokens"
    )


def _build_window_struct(span: Column, number: Column) -> Column:
    stop = coalesce(get("spans", number + 1)["new"], size("turns"))
    n_system = least("n_system", span["old"])
    turns = concat(
        F.slice("turns", 1, n_system),
        F.slice("turns", span["old"] + 1, stop - span["old"]),
    )
    return struct(
        turns.alias("turns"), (n_system + span["new"] - span["old"]).alias("n_repeated")
    )


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    def append_span(spans: Column, turn: Column) -> Column:
        previous = try_element_at(spans, lit(-1))
        offset = coalesce(previous["start"] + previous["length"], lit(-len(TURN_END)))
        start = offset + length(turn["rendered"]) - turn["target_chars"]
        return concat(
            spans,
            array(struct(start.alias("start"), turn["target_chars"].alias("length"))),
        )

    turn_spans = aggregate(
        turns, array().cast("array<struct<start: int, length: int>>"), append_span
    )
    return F.filter(
        turn_spans, lambda span, number: (number >= n_repeated) & (span["length"] > 0)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, number: acc + number)
