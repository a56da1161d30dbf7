"""Format preference pairs as a shared prompt and two completions with loss masks.

Implemented entirely in Spark SQL. Formatting is row-wise and requires no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from hourline.llm.arrays import let, make_span, exclusive_prefix_sums
from hourline.llm.rows import optimization_barrier

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, newline, text, `closing` and `separator`."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def header(self, role: Column) -> Column:
        """Render the turn header: the opening marker, the role and a newline."""
        single_line_role = translate(self._defused(role), "\r\n", "  ")
        return concat(lit(self.opening), single_line_role, lit("\n"))

    def body(self, text: Column) -> Column:
        """Render the trainable part of a turn: its text and the closing marker."""
        return concat(self._defused(text), lit(self.closing))

    def _defused(self, content: Column) -> Column:
        """Escape markers with a space after their first character to prevent turn injection."""
        markers = "|".join(
            re.escape(marker) for marker in (self.opening, self.closing) if marker
        )
        return (
            regexp_replace(content, f"(?s)(?={markers}).", "$0 ")
            if markers
            else content
        )


def collect_turns(turns_df: DataFrame, key: str = "conv_id") -> DataFrame:
    """Aggregate rows of `turn`, `role` and `text` into one ordered `turns` array per key.

    Duplicate rows are dropped. Ties on the turn number are broken by role and text, and null turn
    numbers sort last.
    """
    sorted_turns = sort_array(
        collect_set(struct(isnull("turn"), "turn", "role", "text"))
    )
    messages = transform(
        sorted_turns, lambda turn: _make_turn(turn["role"], turn["text"])
    )
    return turns_df.groupBy(key).agg(messages.alias("turns"))


def format_preferences(
    pairs_df: DataFrame, template: ChatTemplate = ChatTemplate(), key: str = "conv_id"
) -> DataFrame:
    """Format each row's `chosen` and `rejected` conversations (arrays of `role` and `text`).

    `prompt` is their rendered longest common prefix, `n_prompt_turns` turns long. If the next turn
    has the same role on both sides, the prompt also includes its header. `chosen` and `rejected`
    hold the rest, so prompt plus completion is the full conversation. `chosen_mask` and
    `rejected_mask` are the loss masks: the spans of each completion to train on, in code points.

    No rows are dropped. `status` is `identical`, `no_prompt`, `no_answer` (one side has an empty
    loss mask) or `ok`. Null conversations and texts are treated as empty, and null roles default to
    the template's unknown role. Duplicate rows are preserved, and empty input gives empty output.
    Nothing is truncated, and other columns are ignored.
    """

    def fill_nulls(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(template.unknown_role))
        return _make_turn(role, coalesce(turn["text"], lit("")))

    normalized_df = pairs_df.select(
        col(key).alias("key"),
        *(coalesce(transform(side, fill_nulls), array()).alias(side) for side in SIDES),
    )
    turns_equal = array_append(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    prefix_length = (array_position(turns_equal, False) - 1).cast("int")
    n_prompt_turns = col("n_prompt_turns")
    next_roles = [get(side, n_prompt_turns)["role"] for side in SIDES]
    same_next_role = coalesce(next_roles[0] == next_roles[1], lit(False))

    prompt = _render_turns(F.slice("chosen", 1, n_prompt_turns), template, lit(False))[
        "text"
    ]
    generation_prompt = when(same_next_role, template.header(next_roles[0]))
    completions = [
        _render_turns(
            F.slice(side, n_prompt_turns + 1, size(side)), template, same_next_role
        ).alias(side)
        for side in SIDES
    ]
    rendered_df = normalized_df.withColumn(
        "n_prompt_turns", optimization_barrier(prefix_length)
    ).select(
        "key",
        n_prompt_turns,
        concat_ws("", prompt, generation_prompt).alias("prompt"),
        (n_prompt_turns == greatest(*map(size, SIDES))).alias("identical"),
        inline(array(struct(*completions))),
    )
    status = (
        when(col("identical"), "identical")
        .when(n_prompt_turns == 0, "no_prompt")
        .when(least(*(size(f"{side}.mask") for side in SIDES)) == 0, "no_answer")
        .otherwise("ok")
    )
    return rendered_df.select(
        col("key").alias(key),
        status.alias("status"),
        n_prompt_turns,
        "prompt",
        *(col(f"{side}.text").alias(side) for side in SIDES),
        *(col(f"{side}.mask").alias(f"{side}_mask") for side in SIDES),
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _render_turns(
    turns: Column, template: ChatTemplate, skip_first_header: Column
) -> Column:
    """Render turns as a struct of `text` and a loss `mask` over the trained role's turn bodies."""

    def render_turn(turn: Column, index: Column) -> Column:
        header = when(skip_first_header & (index == 0), "").otherwise(
            template.header(turn["role"])
        )
        return struct(
            concat(header, template.body(turn["text"]), lit(template.separator)).alias(
                "text"
            ),
            length(header).alias("header_chars"),
            (turn["role"] == template.trained_role).alias("trained"),
        )

    def make_loss_span(part: Column, start: Column) -> Column:
        end = start + length(part["text"]) - len(template.separator)
        return when(part["trained"], make_span(start + part["header_chars"], end))

    def concat_turns(parts: Column) -> Column:
        offsets = exclusive_prefix_sums(
            transform(parts, lambda part: length(part["text"]))
        )
        mask = array_compact(zip_with(parts, offsets, make_loss_span))
        return struct(concat_ws("", parts["text"]).alias("text"), mask.alias("mask"))

    return let(transform(turns, render_turn), concat_turns)
