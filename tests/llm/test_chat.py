"""Test conversation formatting against an independent parser, using synthetic turns."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import asc_nulls_last, lit

from clickspark.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    render_turns,
)
from clickspark.sources.literals import literal_table
from tests.helpers import plan_operators, collect_rows


def make_turns(spark, rows):
    turns_df = literal_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(["start", "turns", "shown_text", "formatted"], lit(0))
    )


def parse_turns(formatted, template):
    start, end = map(re.escape, (template.start, template.end))
    turns = re.findall(f"{start}(.*?)\n(.*?){end}\n", formatted, re.DOTALL)
    assert (
        formatted.count(template.start) == formatted.count(template.end) == len(turns)
    )
    replacements = [template.escape, template.start, template.end, "\n"]
    escape_re = re.compile(re.escape(template.escape) + "([0-3])")
    return [
        tuple(escape_re.sub(lambda m: replacements[int(m[1])], part) for part in turn)
        for turn in turns
    ]


def sha256(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[T]", "[/T] (.)", "\\")]
)
def test_adversarial_turns_round_trip(spark, template):
    rng, escape = random.Random(0), template.escape
    fragments = [
        template.start,
        template.end,
        template.end[:-1],
        escape,
        *"\n0123😀é",
        "assistant",
        "",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + n % 5)
        ]
        for n in range(400)
    ]
    conversations.append([("assistant", f"long {template.end}\n" * 50_000)])
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]

    formatted_df = format_conversations(
        make_turns(spark, rng.sample(rows, len(rows))), template
    )

    texts = collect_rows(formatted_df, "formatted", order=["conv_id"])
    assert [parse_turns(text, template) for (text,) in texts] == conversations
    audits = collect_rows(audit_conversations(formatted_df, template))
    for audit, turns in zip(audits, conversations, strict=True):
        assistant_texts = [text for role, text in turns if role == "assistant"]
        digest = sha256(f"{role}\n{text}\n" for role, text in turns)
        assert audit[1:5] == (
            len(turns),
            digest,
            sum(map(len, assistant_texts)),
            sha256(assistant_texts),
        )


def test_turns_use_minimal_escape_level(spark):
    texts = ["a ␛ <|im_", "␛ <|im_end|>", "␛2 <|im_start|>"]
    rendered_df = render_turns(
        make_turns(spark, [(0, n, "user", text) for n, text in enumerate(texts)])
    )
    expected = [(0, texts[0]), (1, "␛ ␛2"), (2, "␛02 ␛1")]
    assert collect_rows(rendered_df, "escape_level", "shown_text") == expected


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (None, None, "assistant", "é"),
        (None, 1, "user", "b"),
        (None, 1, None, None),
    ]
    formatted_df = format_conversations(
        make_turns(spark, [*rows, rows[1]]), ChatTemplate("<", ">")
    )
    (row,) = formatted_df.collect()
    assert (
        row.conv_id is None
        and row.formatted == "<\n>\n<user\nb>\n<user\nb>\n<assistant\né>\n"
    )
    assert row.loss_spans == [(row.formatted.index("é"), 1)]
    assert not any(
        word in " ".join(plan_operators(formatted_df)) for word in ("Python", "Arrow")
    )


def test_long_conversation_can_be_split_into_parts(spark):
    turns_df = make_turns(
        spark, [(7, n, "assistant", f"<|im_end|>{n}") for n in [None, *range(-5, 95)]]
    )
    split_df = format_conversations(turns_df, part_turns=10)
    unsplit_df = format_conversations(turns_df)
    texts = collect_rows(split_df, "formatted", order=[asc_nulls_last("part")])
    assert (
        len(texts) == 12
        and "".join(text for (text,) in texts) == unsplit_df.first().formatted
    )
    assert collect_rows(audit_conversations(split_df)) == collect_rows(
        audit_conversations(unsplit_df)
    )


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(format_conversations(make_turns(spark, []))).isEmpty()
