"""Format conversations as training texts within a token budget, using only built-in Spark functions.

Cumulative token counts split each conversation into *windows* of complete turns. Each window starts
with the conversation's system turn and a limited amount of preceding history. These repeated turns
are context only: the loss mask covers each assistant text exactly once, in the window where it is new.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from topicloom.operators.joins import broadcast_if_small
from topicloom.operators.ordering import number_rows
from topicloom.runtime import checkpoint

# Conversations are processed in sections of this many turns. Each section starts a new window.
TURNS_PER_SECTION = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening + role + separator + text + closing``.

    Within a role or text, the three delimiters and the ``reserved`` strings are escaped by inserting
    a backslash after their first character, even if backslashes are already there. Nothing else
    changes, so removing one backslash reverses the escaping. A control string must not contain a
    backslash, or the first character of any control string except at its own start.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        forbidden_chars = {"\\", *(control[:1] for control in self._controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError("these control strings cannot be escaped reversibly")

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return regexp_replace(text, self._first_characters(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, rf"({self._first_characters()})\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted string into an array of ``role, text`` structs."""

        def parse_turn(parts: Column) -> Column:
            text = left(parts[1], F.length(parts[1]) - len(self.closing))
            return struct(
                self.unescape(parts[0]).alias("role"), self.unescape(text).alias("text")
            )

        turns = array_remove(split(formatted, re.escape(self.opening)), "")
        return transform(
            transform(turns, lambda turn: split(turn, re.escape(self.separator))),
            parse_turn,
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def _first_characters(self) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits on total ``tokens`` and on the turns and tokens repeated as history."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


def estimate_tokens(text: Column) -> Column:
    """Estimate tokens without a vocabulary: one per four letters and one per other non-whitespace character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\S"))


def format_conversations(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    section_turns: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as one row per window.

    Returns ``conv_id``, ``first_turn`` (zero-based index of the first new turn), ``n_turns`` (number
    of new turns), ``text``, ``context_chars`` (length of the repeated prefix), ``loss_spans``
    (zero-based ``start`` and ``length`` of each new assistant text, in code points), ``n_tokens``
    and ``over_budget``. Turns are never truncated: one that does not fit alongside the system turn
    gets an over-budget window. Each turn costs its text tokens plus four for the role and delimiters.

    A system turn is repeated in each window only if it is the first turn. Null texts and roles become
    empty strings, null turn numbers sort last, and ties are broken by role and text. Duplicate rows
    are separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if not 0 <= budget.history_turns < section_turns:
        raise ValueError("a section must be longer than the history")
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sort_keys = [col("turn").asc_nulls_last(), "role", "text"]
    running_frame = (
        Window.partitionBy("conv_id", "section")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_prefix = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    turn_struct = struct(
        (col("end") - col("tokens")).alias("start"),
        "end",
        "role",
        turn_prefix.alias("lead"),
        template.escape(col("text")).alias("body"),
    )
    sections_df = (
        _assign_sections(turns_df, sort_keys, budget.history_turns, section_turns)
        .withColumn("tokens", count_tokens(col("text")).cast("bigint") + 4)
        .withColumn("end", F.sum("tokens").over(running_frame))
        .groupBy("conv_id", "section")
        .agg(
            sort_array(collect_list(turn_struct)).alias("turns"),
            count_if("borrowed").cast("int").alias("n_borrowed"),
            bool_or("from_start").alias("from_start"),
        )
        .withColumn("n_system", expr("int(from_start AND turns[0].role = 'system')"))
    )
    windows_df = sections_df.select(
        "conv_id", "section", inline(_build_windows(budget))
    )
    return _render_windows(windows_df, template, section_turns).withColumn(
        "over_budget", col("n_tokens") > budget.tokens
    )


def parse_new_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse the ``role, text`` of a window's new turns from its ``text`` column."""
    return template.parse(substr("text", col("context_chars") + 1))


def extract_loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    return transform(
        "loss_spans",
        lambda span: template.unescape(substr("text", span.start + 1, span.length)),
    )


def _assign_sections(
    turns_df: DataFrame, sort_keys: list, history_turns: int, section_turns: int
) -> DataFrame:
    """Assign each turn a ``section`` and replicate context turns into later sections, flagged ``borrowed``.

    A section starts with the conversation's first turn if any of its rows has ``from_start`` set.
    """
    long_convs_df = (
        turns_df.groupBy(col("conv_id").alias("long_id"))
        .count()
        .filter(col("count") > section_turns)
    )
    unsplit_df = turns_df.selectExpr(
        "*", "bigint(0) AS section", "false AS borrowed", "true AS from_start"
    )
    if not long_convs_df.count():
        return unsplit_df
    long_convs_df = broadcast_if_small(checkpoint(long_convs_df))
    join_condition = expr("conv_id <=> long_id")
    context_end_sql = f"if(place = 0 AND role = 'system', total - 1, least(place + {history_turns}, total - 1))"
    sections_sql = f"explode(sequence(place div {section_turns}, {context_end_sql} div {section_turns})) AS section"
    split_df = (
        number_rows(
            turns_df.join(long_convs_df, join_condition, "left_semi"),
            sort_keys,
            "place",
            ["conv_id"],
            "total",
        )
        .selectExpr("*", sections_sql)
        .selectExpr(
            "*",
            f"section > place div {section_turns} AS borrowed",
            "place = 0 AS from_start",
        )
        .drop("place", "total")
    )
    return unsplit_df.join(long_convs_df, join_condition, "left_anti").unionByName(
        split_df
    )


def _build_windows(budget: WindowBudget) -> Column:
    """Split a section into windows of ``first`` (first new turn's index), ``context`` and ``fresh`` (new turns)."""
    turns = col("turns")
    n_system = col("n_system")
    # Turn end offsets include the system turn, so the limit of a window from the start is exactly the budget.
    available_tokens = budget.tokens - n_system * turns[0].end

    def update_boundaries(boundaries: Column, index: Column) -> Column:
        min_start = greatest(
            turns[index].start - budget.history_tokens,
            turns[index].end - available_tokens,
        )
        candidates = sequence(
            least(greatest(index - budget.history_turns, n_system), index), index
        )
        history_index = F.filter(
            candidates, lambda i: (i == index) | (turns[i].start >= min_start)
        )[0]
        limit = greatest(
            turns[history_index].start + available_tokens, lit(budget.tokens)
        )
        boundary = struct(
            index.alias("first"), history_index.alias("history"), limit.alias("limit")
        )
        fits_window = turns[index].end <= try_element_at(boundaries, lit(-1))["limit"]
        return when(fits_window, boundaries).otherwise(
            array_append(boundaries, boundary)
        )

    def build_window(boundary: Column, next_boundary: Column) -> Column:
        first = boundary["first"]
        history = boundary["history"]
        context = concat(
            F.slice(turns, 1, least(n_system, first)),
            F.slice(turns, history + 1, first - history),
        )
        new_turns = F.slice(
            turns, first + 1, coalesce(next_boundary["first"], size(turns)) - first
        )
        return struct(
            (first - col("n_borrowed")).alias("first"),
            context.alias("context"),
            new_turns.alias("fresh"),
        )

    return aggregate(
        sequence("n_borrowed", size(turns) - 1),
        array().cast("array<struct<first: int, history: int, limit: bigint>>"),
        update_boundaries,
        lambda boundaries: transform(
            boundaries,
            lambda boundary, i: build_window(boundary, get(boundaries, i + 1)),
        ),
    )


def _render_windows(
    windows_df: DataFrame, template: ChatTemplate, section_turns: int
) -> DataFrame:
    def render_turns(turns_col: str) -> Column:
        closing = lit(template.closing)
        return array_join(
            transform(turns_col, lambda turn: concat(turn.lead, turn.body, closing)), ""
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.position + F.length(turn.lead)
        length = F.length(turn.body)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn.role == "assistant", extended_spans).otherwise(acc.spans)
        return struct(
            (start + length + len(template.closing)).alias("position"),
            spans.alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial_state = struct(
        F.length("repeated").alias("position"), empty_spans.alias("spans")
    )
    n_tokens = expr(
        "aggregate(concat(context, fresh), 0L, (total, turn) -> total + turn.end - turn.start)"
    )
    return windows_df.withColumn("repeated", render_turns("context")).select(
        "conv_id",
        (col("section") * section_turns + col("first")).alias("first_turn"),
        size("fresh").alias("n_turns"),
        concat("repeated", render_turns("fresh")).alias("text"),
        F.length("repeated").alias("context_chars"),
        aggregate("fresh", initial_state, accumulate_spans).spans.alias("loss_spans"),
        n_tokens.alias("n_tokens"),
    )
