"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, length

from tests.support import group_rows, collect_sorted_rows
from topicloom.llm.chat import (
    WindowBudget,
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_new_turns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "</s>",
    "<\\/s>",
    "<\\\\|turn|>",
    "<|text|>",
    "[INST]",
    "<",
    "/s>",
    "\\",
    "\n",
    "🧿",
    "$1",
    "plain ",
]


def test_windows_repeat_system_turn_and_history_with_loss_masked(spark):
    roles = ["system", *["user", "assistant"] * 3]
    turns_df = spark.createDataFrame(
        [(1, i, role, str(i) * 6) for i, role in enumerate(roles)], TURNS_SCHEMA
    )
    windows_df = format_conversations(
        turns_df, WindowBudget(50, 1, 10), count_tokens=length
    )
    rows = collect_sorted_rows(
        windows_df.withColumns(
            {"shown": ChatTemplate().parse(col("text")), "loss": extract_loss_texts()}
        ),
        "first_turn",
    )
    assert ["".join(turn["text"][0] for turn in row["shown"]) for row in rows] == [
        "01234",
        "0456",
    ]
    assert [row["loss"] for row in rows] == [["222222", "444444"], ["666666"]]
    assert [(row["first_turn"], row["n_turns"], row["n_tokens"]) for row in rows] == [
        (0, 5, 50),
        (5, 2, 40),
    ]
    assert rows[1]["text"].startswith(
        "<|turn|>system<|text|>000000</s><|turn|>assistant<|text|>444444</s>"
    )


@pytest.mark.parametrize("section_turns", [7, 1024])
def test_conversations_round_trip_and_respect_token_budget(spark, section_turns):
    rng = random.Random(0)

    def generate_turn(conv_id, turn_no):
        role = rng.choice(
            ["user", "assistant", "assistant", "system", None, "<|text|>"]
        )
        text = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 3, 9, 50])))
        return (
            conv_id,
            rng.choice([turn_no] * 8 + [1, None]),
            role,
            rng.choice([text] * 9 + [None]),
        )

    rows = [
        generate_turn(conv_id, i)
        for conv_id in (None, *range(30))
        for i in range(rng.choice([1, 2, 8, 60]))
    ]
    rows += [
        *rows[:9],
        (99, 0, "assistant", "long " * 100_000),
        *((i, -1, "system", "rules") for i in range(15)),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS section", "2 AS tokens"
    )
    windows_df = format_conversations(
        turns_df,
        WindowBudget(120, 2, 40),
        count_tokens=length,
        section_turns=section_turns,
    )
    parsed_cols = {
        "shown": ChatTemplate().parse(col("text")),
        "new": parse_new_turns(),
        "loss": extract_loss_texts(),
    }
    windows_by_conv = group_rows(
        collect_sorted_rows(windows_df.withColumns(parsed_cols), "first_turn"),
        "conv_id",
    )

    assert windows_by_conv.keys() == group_rows(rows, 0).keys()
    for conv_id, input_turns in group_rows(rows, 0).items():
        sorted_turns = sorted(
            (turn_no is None, turn_no or 0, role or "", text or "")
            for _, turn_no, role, text in input_turns
        )
        expected = [{"role": role, "text": text} for *_, role, text in sorted_turns]
        assert [
            turn for window in windows_by_conv[conv_id] for turn in window["new"]
        ] == expected
        targets = [turn["text"] for turn in expected if turn["role"] == "assistant"]
        assert [
            text for window in windows_by_conv[conv_id] for text in window["loss"]
        ] == targets
        for window in windows_by_conv[conv_id]:
            first_turn, window_turns = window["first_turn"], window["shown"]
            system_turns = (
                expected[:1] if expected[0]["role"] == "system" and first_turn else []
            )
            history = window_turns[len(system_turns) : -window["n_turns"]]
            assert (
                window_turns
                == system_turns
                + expected[first_turn - len(history) : first_turn + window["n_turns"]]
            )
            assert (
                len(history) <= 2
                and sum(len(turn["text"]) + 4 for turn in history) <= 40
            )
            assert window["n_tokens"] == sum(
                len(turn["text"]) + 4 for turn in window_turns
            )
            assert window["over_budget"] == (window["n_tokens"] > 120)
            assert (
                not window["over_budget"] or len(window_turns) == len(system_turns) + 1
            )


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(opening="<<SYS>>")
