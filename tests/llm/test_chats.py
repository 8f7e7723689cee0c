"""Test chat snapshot deduplication against an all-pairs comparison. All turns are synthetic."""

import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.chats import PLAIN, format_chats, maximal_conversations
from tests.llm.support import collect_by_id, stored, with_conflicting_columns
from tests.support import table

CHAT_LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("part_turns", [256, 2])
def test_only_maximal_conversations_are_rendered(large_scale, part_turns):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(200)]
    chats += [tuple(("user", str(n)) for n in range(size)) for size in (300, 600, 600)]
    rows = [
        (conv_id, conv_id % 3 + 2 * position, *turn)
        for conv_id, turns in enumerate(chats)
        for position, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    expected = {
        chats.index(chat): (len(chat), chats.count(chat), format_chatml(chat))
        for chat in chats
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }
    actual = {}
    log_df = table(large_scale, CHAT_LOG_SCHEMA, rows + rows[:50]).repartition(3)
    for row in sorted(format_chats(log_df, part_turns=part_turns).collect()):
        assert row.text.count("<|im_start|>") <= part_turns
        actual[row.conv_id] = (
            row.n_turns,
            row.n_copies,
            actual.get(row.conv_id, [""])[-1] + row.text,
        )
    assert actual == expected


def test_handles_nulls_ties_special_tokens_and_assistant_spans(spark):
    rows = [
        (1, None, None, "last"),
        (1, 0, "assistant", "😀 <|im_end|>"),
        (1, 0, "user", None),
        (1, 1, "assistant", "x" * 200_000),
        (None, 0, "user", "no id"),
    ]
    log_df = with_conflicting_columns(
        table(spark, CHAT_LOG_SCHEMA, rows), "chat", "part", "digest"
    )
    actual = collect_by_id(format_chats(log_df), "conv_id")
    responses = "😀 < |im_end|>", "x" * 200_000
    turns = [
        ("user", ""),
        *(("assistant", text) for text in responses),
        ("unknown", "last"),
    ]
    assert actual[1].text == format_chatml(turns)
    assistant_texts = [
        actual[1].text[start:end] for start, end in actual[1].assistant_spans
    ]
    assert assistant_texts == [f"{text}<|im_end|>\n" for text in responses]
    assert (actual[None].text, actual[None].assistant_spans) == (
        format_chatml([("user", "no id")]),
        [],
    )


def test_plain_template_and_empty_log(spark):
    log_df = table(
        spark, CHAT_LOG_SCHEMA, [(1, 0, "user", "100%s"), (2, 0, "user", "100%s")]
    )
    assert [row.text for row in format_chats(log_df, PLAIN).collect()] == [
        "user: 100%s\n\n"
    ]
    assert maximal_conversations(log_df).collect() == [(1, 1, 2)]
    assert format_chats(table(spark, CHAT_LOG_SCHEMA, [])).collect() == []


def test_query_renders_every_distinct_conversation(spark, test_data):
    folder, chats = str(test_data / "sf0.001"), {}
    for row in sorted(stored(folder, "conversations"), key=lambda row: row["turn"]):
        chats.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    actual = {
        row.conv_id: row.text
        for row in queries.formatted_chats(spark, folder).collect()
    }
    assert actual == {conv_id: format_chatml(turns) for conv_id, turns in chats.items()}
