"""Render conversations as training text with round-trip validation, using only Spark SQL.

The grammar, for a template's `start` and `end` markers:

    conversation = turn*
    turn         = start role "\\n" text end "\\n"

Neither role nor text may contain a marker, and the role may not contain a newline. The parser
decodes `escape` followed by a digit as the corresponding reserved string.

Each turn is first rendered unescaped, then parsed and compared with its source. If the round trip
fails, it is rendered with its markers escaped and, if necessary, with the escape character escaped
too. This leaves ordinary text unchanged and prevents turn injection. The joined conversation is
validated again, and the job fails if it does not match its source.

- A null role or text is treated as an empty string. Text is never truncated.
- Turns are ordered by `turn`, nulls last, then by role and text. Duplicate rows are preserved.
- Rows with a null `conv_id` form one conversation.
- Empty input returns an empty result. Other columns are ignored, regardless of name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    inline_outer,
    isnull,
    lit,
    raise_error,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from clickspark.functions.columns import sum_columns


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers (ChatML by default) and the roles whose text contributes to the loss."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if self.start in self.end or self.end in self.start:
            raise ValueError("Neither marker may be part of the other")
        if len(self.escape) != 1 or self.escape in f"{self.start}{self.end}\n0123":
            raise ValueError(
                "The escape must be one character with no other use in the template"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from an already escaped role and text."""
        return concat(lit(self.start), role, lit("\n"), text, lit(self.end + "\n"))

    def parse(self, formatted: Column) -> Column:
        """Parse a conversation into (`role`, `text`) structs, with null for malformed input."""
        segments = split(formatted, re.escape(self.start))
        turns = transform(
            F.filter(segments, lambda _, index: index > 0), self._parse_turn
        )
        return when((formatted == "") | formatted.startswith(self.start), turns)

    def escaped(self, column: Column, reserved: Sequence[str]) -> Column:
        """Replace each of the given reserved strings with its escape sequence."""
        for token, escape_sequence in self._codes().items():
            if token in reserved:
                column = replace(column, lit(token), lit(escape_sequence))
        return column

    def unescaped(self, column: Column) -> Column:
        """Decode the escape sequences in a rendered role or text."""
        decoded = column
        for token, escape_sequence in reversed(self._codes().items()):
            decoded = replace(decoded, lit(escape_sequence), lit(token))
        return decoded

    def _codes(self) -> dict[str, str]:
        reserved = self.escape, self.start, self.end, "\n"
        return {token: f"{self.escape}{digit}" for digit, token in enumerate(reserved)}

    def _parse_turn(self, segment: Column) -> Column:
        body = substring_index(segment, self.end, 1)
        role = substring_index(segment, "\n", 1)
        text = substr(body, F.length(role) + 2)
        is_valid = (segment == concat(body, lit(self.end + "\n"))) & ~role.contains(
            self.end
        )
        return when(is_valid, _turn_struct(self.unescaped(role), self.unescaped(text)))


def render_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return each turn with its `shown_role`, `shown_text` and minimum required `escape_level`."""
    role, text = col("role"), col("text")
    markers = [template.start, template.end]
    candidates = [(role, text)] + [
        (template.escaped(role, [*reserved, "\n"]), template.escaped(text, reserved))
        for reserved in (markers, [template.escape, *markers])
    ]
    validated = (
        when(
            template.parse(template.render(shown_role, shown_text))
            == array(_turn_struct(role, text)),
            struct(
                shown_role.alias("shown_role"),
                shown_text.alias("shown_text"),
                lit(level).alias("escape_level"),
            ),
        )
        for level, (shown_role, shown_text) in enumerate(candidates)
    )
    error = raise_error("The template cannot render a turn unambiguously")
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    source_df = turns_df.select("conv_id", "turn", *filled_cols)
    return source_df.select("*", inline_outer(array(coalesce(*validated, error))))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Return the `formatted` text, `loss_spans` and `n_escaped_turns` for each `conv_id`.

    A span holds the zero-based `start` and the `length`, in code points, of the rendered text of a
    turn in `loss_roles`. Set `part_turns` if a conversation may be too long for a single value.
    The result then has one row per `part`, each covering that many turn numbers, and concatenating
    the parts in order gives the full conversation.
    """
    part_cols = {"part": floor(col("turn") / part_turns)} if part_turns else {}
    keys = ["conv_id", *part_cols]
    turn_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rendered = template.render(col("shown_role"), col("shown_text"))
    length = F.length("shown_text").cast("long")
    start = (
        F.sum(F.length(rendered)).over(running_window) - len(template.end) - 1 - length
    )
    turn_entry = struct(
        struct("start", length.alias("length")).alias("span"),
        _turn_struct(col("role"), col("text")).alias("source"),
        rendered.alias("rendered"),
    )
    conversations_df = (
        render_turns(turns_df, template)
        .withColumns(part_cols)
        .withColumn("start", start)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(turn_entry)).alias("turns"),
            count_if(col("escape_level") > 0).alias("n_escaped_turns"),
        )
        .withColumn("joined", array_join("turns.rendered", ""))
    )
    round_trips = template.parse(col("joined")) == col("turns.source")
    error = raise_error("A rendered conversation does not parse back to its turns")
    loss_turns = F.filter(
        "turns", lambda turn: turn.source.role.isin(list(template.loss_roles))
    )
    return conversations_df.select(
        *keys,
        when(round_trips, col("joined")).otherwise(error).alias("formatted"),
        loss_turns["span"].alias("loss_spans"),
        "n_escaped_turns",
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss text for each formatted `conv_id`.

    Parts are parsed independently. Only the digests require combining a conversation's text.
    """
    text, newline = col("formatted"), lit("\n")
    loss_texts = transform(
        "loss_spans",
        lambda span: template.unescaped(substr(text, span.start + 1, span.length)),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    parsed_df = formatted_df.withColumn("turns", template.parse(text)).withColumns(
        {
            "n_turns": size("turns").cast("long"),
            "formatted_chars": F.length(text).cast("long"),
            "said": array_join(lines, ""),
            "loss": array_join(loss_texts, ""),
        }
    )
    if "part" in formatted_df.columns:
        parts = sort_array(collect_list(struct(isnull("part"), "part", "said", "loss")))
        parsed_df = (
            parsed_df.groupBy("conv_id")
            .agg(
                *sum_columns("n_turns", "formatted_chars", "n_escaped_turns"),
                parts.alias("parts"),
            )
            .withColumns(
                {name: array_join(f"parts.{name}", "") for name in ("said", "loss")}
            )
        )
    return parsed_df.select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped_turns",
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
