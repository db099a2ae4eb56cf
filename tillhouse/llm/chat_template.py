"""Render canonical turns as training text with a loss mask and parse it back, in pure Spark SQL."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split_part,
    struct,
    transform,
    when,
)

from tillhouse.operators.frames import checkpoint_with_size
from tillhouse.operators.sequences import with_running_totals
from tillhouse.session import materialize

TURNS_PER_PART = 256

# Special tokens used by common chat templates.
COMMON_CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a turn as ``begin`` + role + ``body`` + text + ``end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each control string. This prevents text from injecting turns, and ``unescape`` reverses it.
    """

    begin: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>"
    other_control_strings: tuple[str, ...] = COMMON_CONTROL_STRINGS

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.begin, self.body, self.end, *self.other_control_strings

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into the unescaped ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role, text = (split_part(turn, lit(self.body), lit(n)) for n in (1, 2))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turn_pattern = f"(?s){re.escape(self.begin)}(.*?){re.escape(self.end)}"
        return transform(regexp_extract_all(formatted, lit(turn_pattern)), parse_turn)

    def read_loss(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each loss mask span."""
        return transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["length"])
            ),
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render canonical turns as ``conv_id``, ``part``, ``n_parts``, ``formatted``, ``loss_spans``.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of a ``loss_role``
    text. Conversations longer than ``turns_per_part`` turns are split across rows and tasks, so no
    row or task has to hold an entire one. Concatenate the rows in ``part`` order for the full text.

    Turns are ordered by number (nulls last), then role and text. Duplicate turns are preserved,
    null text becomes empty, and null ids form a single conversation. Rows with a null role
    represent records that matched no layout and are filtered out. Other columns are dropped.
    """
    valid_turns = turns.filter(col("role").isNotNull()).select(
        "conv_id", "turn", "role", coalesce("text", lit("")).alias("text")
    )
    order_by = [col("turn").asc_nulls_last(), "role", "text"]
    keys = ["conv_id", "part", "n_parts"]
    header = concat(
        lit(template.begin), template.escape(col("role")), lit(template.body)
    )
    rendered = (
        _assign_parts(valid_turns, order_by, turns_per_part)
        .repartition(*keys)
        .withColumn("escaped", template.escape(col("text")))
        .withColumn("rendered", concat(header, "escaped", lit(template.end)))
        .withColumn("length", length("escaped"))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.sum(length("rendered")).over(window) - len(template.end) - col("length")
    span = when(col("role") == loss_role, struct("start", "length"))
    sorted_turns = sort_array(collect_list(struct("start", "rendered")))["rendered"]
    return (
        rendered.withColumn("start", start.cast("int"))
        .groupBy(*keys)
        .agg(
            concat_ws("", sorted_turns).alias("formatted"),
            sort_array(collect_list(span)).alias("loss_spans"),
        )
    )


def _assign_parts(
    turns: DataFrame, order_by: list[Column | str], turns_per_part: int
) -> DataFrame:
    """Add ``part`` and ``n_parts``, ranking turns only in conversations that need splitting."""
    single_part = {"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")}
    counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = checkpoint_with_size(
        counts.filter(col("count") > turns_per_part).drop("count")
    )
    if not long_ids.count:
        return turns.withColumns(single_part)
    join_cond = col("conv_id").eqNullSafe(col("long_id"))
    short_chats = turns.join(long_ids.for_join, join_cond, "left_anti").withColumns(
        single_part
    )
    long_chats = turns.join(long_ids.for_join, join_cond, "left_semi")
    long_chats = materialize(
        long_chats.withColumn("serial", monotonically_increasing_id())
    )
    ranked = with_running_totals(
        long_chats, ["conv_id"], [*order_by, "serial"], {"rank": lit(1)}
    )
    part_columns = {
        "part": expr(f"(rank - 1) div {turns_per_part:d}"),
        "n_parts": expr(f"(rank_overall - 1) div {turns_per_part:d} + 1"),
    }
    return short_chats.unionByName(
        ranked.withColumns(part_columns).select(*short_chats.columns)
    )
