"""Tests for reconstructing messages from event logs and round-trip chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from barsmith import distribution
from barsmith.llm.chat import (
    ChatTemplate,
    chat_digests,
    reconstruct_messages,
    format_chats,
    turns_to_events,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

EVENTS = "conv_id bigint, seq bigint, message_id string, kind string, role string, text string"
TURNS = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(rows):
    """Yield each conversation's ID, turn count, transcript digest, and assistant text length and digest."""
    conversations = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, assistant_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        yield conv_id, len(turns), transcript_digest, len(
            assistant_text
        ), assistant_digest


def test_applies_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 1, "q", "message", "user", "helo"),
        (1, 2, "a", "message", "assistant", "Wr"),
        (1, 3, "a", "delta", None, "ong"),
        (1, 4, "q", "edit", None, "hello"),
        (1, 5, "a", "regenerate", None, None),
        (1, 5, "a", "delta", None, "ha"),
        (1, 6, "a", "delta", None, "ha"),
        (1, 6, "a", "delta", None, "ha"),
        (1, None, "a", "delta", None, "!"),
        (1, 7, "gone", "message", "user", "oops"),
        (1, 8, "gone", "delete", None, None),
        (1, 9, "gone", "delta", None, "late"),
        (1, 9, "q", "typing", "other", "ignored"),
        (1, 9, "q", None, None, "ignored"),
        (None, 1, None, "delta", None, "lost "),
        (None, 2, None, "delta", None, "start"),
    ]
    random.Random(1).shuffle(events)
    events_df = with_conflicting_columns(table(spark, EVENTS, events))
    expected = [
        (1, "q", 1, "user", "hello"),
        (1, "a", 2, "assistant", "haha!"),
        (None, None, 1, "", "lost start"),
    ]
    assert_rows(reconstruct_messages(events_df), expected)
    rendered_df = format_chats(events_df).filter("conv_id = 1")
    assert_rows(
        rendered_df,
        [(1, 0, "<s>user[SEP]hello</s><s>assistant[SEP]haha!</s>", [(38, 5)])],
    )
    assert "Python" not in get_physical_plan(
        rendered_df
    ) and "Arrow" not in get_physical_plan(rendered_df)


def test_control_strings_are_escaped_and_text_round_trips(spark):
    rng, template = random.Random(2), ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "s>",
        "/s>",
        "SEP]",
        "INST]",
        "\n",
        "😀",
        "$1",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = ["user", "assistant", "assistant", None, "a[SEP]<"]
    rows = [
        (i % 7, rng.choice([*range(30), None]), rng.choice(roles), make_fuzz_text())
        for i in range(600)
    ]
    rows += [
        (None, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "long " * 50_000], -4)
    ] + rows[:9]
    rendered_df = format_chats(
        turns_to_events(with_conflicting_columns(table(spark, TURNS, rows))),
        seqs_per_part=8,
    )
    text = "".join(row.text for row in rendered_df.collect())
    assert [text.count(control) for control in template.controls] == [len(rows)] * 3 + [
        0,
        0,
    ]
    assert_rows(
        chat_digests(rendered_df).drop("formatted_chars"), expected_digests(rows)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_digests_match_reference_for_long_and_short_conversations(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", broadcast_rows)
    lengths = {None: 40, 1: 40, 2: 10, 3: 11, 4: 1}
    rows = [
        (conv, turn, "assistant", f"{conv} {turn}")
        for conv, length in lengths.items()
        for turn in range(length)
    ]
    rows += [rows[0], rows[-1], (1, None, None, None), (1, None, None, None)]
    events_df = turns_to_events(table(spark, TURNS, rows))
    digests_df = format_chats(
        events_df.union(events_df),
        seqs_per_part=8,
        events_per_task=20,
        then=chat_digests,
    )
    assert_rows(digests_df.drop("formatted_chars"), expected_digests(rows))


def test_reconstruction_formatting_and_digests_share_one_shuffle(spark, tmp_path):
    rows = [(conv, turn, "user", "hello") for conv in range(5) for turn in range(3)]
    table(spark, TURNS, rows).write.parquet(str(tmp_path / "turns"))
    digests_df = format_chats(
        turns_to_events(spark.read.parquet(str(tmp_path / "turns"))), then=chat_digests
    )
    assert len(digests_df.collect()) == 5
    final_plan = (
        digests_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_empty_event_log_returns_no_rows(spark):
    assert chat_digests(format_chats(table(spark, EVENTS, []))).collect() == []


@pytest.mark.parametrize("role_end", ["\n", "<<SEP>>", "<s>:", "[\\]"])
def test_rejects_ambiguous_control_strings(role_end):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(role_end=role_end)
