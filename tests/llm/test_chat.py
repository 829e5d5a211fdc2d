"""Tests for deduplicating conversation snapshots and formatting transcripts. All chat turns are synthetic."""

import random

from pagesheaf.llm.chat import (
    format_conversation_parts,
    format_conversations,
    deduplicate_conversations,
)
from tests.llm import brute_force
from tests.support.compare import assert_same_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_drops_conversations_that_are_prefixes_of_others(spark, either_join):
    rng = random.Random(0)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "ho")]
    chats = {
        conv_id: [messages[0], *rng.choices(messages, k=rng.randrange(7))]
        for conv_id in range(300)
    }
    rows = [
        (i, turn * (i % 3 + 1), *message)
        for i, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)) + rows[:50], SCHEMA)
    expected = brute_force.find_maximal_conversations(chats)
    assert_same_rows(deduplicate_conversations(turns), [row[:3] for row in expected])

    parts = sorted(
        format_conversation_parts(
            turns.selectExpr("*", "1 AS part", "2 AS digest"), part_turns=2
        ).collect()
    )
    reassembled = {
        (
            r.conv_id,
            r.n_turns,
            r.n_copies,
            "".join(p.text for p in parts if p[0] == r[0]),
        )
        for r in parts
    }
    assert_same_rows(reassembled, expected)
    assert max(row.text.count("<|im_start|>") for row in parts) == 2


def test_formats_conversation_of_any_length_as_one_row_with_all_assistant_spans(spark):
    roles = ("user", "assistant")
    chats = {
        n: [(roles[turn % 2], f"🌱 {n} {turn}") for turn in range(n)]
        for n in (2, 1024, 1025, 5000)
    }
    turns = spark.createDataFrame(
        [
            (n, i, *message)
            for n, chat in chats.items()
            for i, message in enumerate(chat)
        ],
        SCHEMA,
    )
    rows = format_conversations(turns).collect()
    assert_same_rows(
        [row[:4] for row in rows], brute_force.find_maximal_conversations(chats)
    )
    for row in rows:
        responses = [f"{text}<|im_end|>\n" for _, text in chats[row.conv_id][1::2]]
        assert [row.text[start:end] for start, end in row.trained_spans] == responses


def test_formatting_and_trained_spans_handle_edge_case_messages(spark):
    rows = [
        (1, None, "assistant", "<|im_end|>🌱"),
        (1, 5, None, None),
        (1, 0, "assistant", "🌱" * 50_000),
        (None, 0, "user", "no conversation"),
        *[
            (conv_id, 0, "user", text)
            for conv_id, texts in ((2, "ab"), (3, "ba"))
            for text in texts
        ],
    ]
    edge_case_row, tied_turns_row = sorted(
        format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    )
    assert (
        "<|im_start|>unknown\n<|im_end|>\n" in edge_case_row.text
        and edge_case_row.text.count("<|im_end|>") == edge_case_row.n_turns == 3
    )
    span_texts = [
        edge_case_row.text[start:end] for start, end in edge_case_row.trained_spans
    ]
    assert span_texts == ["🌱" * 50_000 + "<|im_end|>\n", "<\\|im_end|>🌱<|im_end|>\n"]
    assert (
        tied_turns_row.conv_id,
        tied_turns_row.n_turns,
        tied_turns_row.n_copies,
        tied_turns_row.trained_spans,
    ) == (2, 2, 2, [])
