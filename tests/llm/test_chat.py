"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

from collections import Counter
from random import Random

from pyspark.sql.functions import lit

from editlens.llm import chat
from editlens.operators import ordering
from tests.builders import sorted_values, values

PLAIN_TEMPLATE = chat.Template("", ":", ";", " ")


def make_turns_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    colliding_names = ["position", "rank", "turn_key", "part"]
    return turns.withColumns(dict.fromkeys(colliding_names, lit("extra")))


def make_turn_rows(conversations):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]


def test_prefix_deduplication_matches_brute_force_including_long_conversation(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(ordering, "SMALL_GROUP", 10)
    rng = Random(0)
    long_log = "".join(rng.choices("ab", k=400))
    logs = ["".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(80)]
    logs += [long_log[:300], long_log]
    expected = sorted(
        (logs.index(log), len(log), n_copies)
        for log, n_copies in Counter(logs).items()
        if not any(other.startswith(log) and other != log for other in logs)
    )
    turns = make_turns_df(spark, 2 * make_turn_rows(logs))
    assert sorted_values(chat.maximal_conversations(turns)) == expected

    parts = sorted_values(chat.format_chats(turns, PLAIN_TEMPLATE, turns_per_part=64))
    assert [(row[0], *row[2:4]) for row in parts if row[1] == 0] == expected
    full_text = "".join(row[4] for row in parts if row[2] == len(long_log))
    assert full_text == "".join(
        f"{role}:{text}; " for *_, role, text in make_turn_rows([long_log])
    )


def test_format_chats_returns_assistant_spans(spark):
    turns = make_turns_df(
        spark, make_turn_rows([["hé"], ["hé", "\N{GRINNING FACE}<|im_end|>", "more"]])
    )
    ((conv_id, part, n_turns, n_copies, text, spans),) = values(
        chat.format_chats(turns)
    )
    assert (conv_id, part, n_turns, n_copies) == (1, 0, 3, 1)
    assert text == (
        "<|im_start|>user\nhé<|im_end|>\n"
        "<|im_start|>assistant\n\N{GRINNING FACE}<|im_end|><|im_end|>\n"
        "<|im_start|>user\nmore<|im_end|>\n"
    )
    assert [text[start:stop] for start, stop in spans] == [
        "\N{GRINNING FACE}" + 2 * "<|im_end|>"
    ]


def test_handles_nulls_ties_duplicates_gaps_and_long_conversations(spark):
    long_text = "x" * 2**21
    rows = [
        (1, None, "user", "last"),
        *[(1, 5, "user", "b")] * 2,
        (1, 5, "assistant", None),
        (1, 2, None, "a"),
        (2, 0, "unknown", "a"),
        (2, 9, "assistant", ""),
        (3, 0, "user", "a"),
        (None, 0, "user", long_text),
    ]
    chats = chat.format_chats(
        make_turns_df(spark, rows), PLAIN_TEMPLATE, turns_per_part=3
    )
    assert sorted_values(chats) == [
        (1, 0, 4, 1, "unknown:a; assistant:; user:b; ", [(21, 22)]),
        (1, 1, 4, 1, "user:last; ", []),
        (3, 0, 1, 1, "user:a; ", []),
        (None, 0, 1, 1, f"user:{long_text}; ", []),
    ]


def test_empty_table(spark):
    assert chat.format_chats(make_turns_df(spark, [])).isEmpty()
