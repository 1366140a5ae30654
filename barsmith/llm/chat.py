"""Reconstruct conversations from event logs and render them for training. No Python runs on the executors.

An event has ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text``. Its kind is one of

- ``message``: starts a message with that role and text;
- ``delta``: appends streamed text;
- ``edit``: replaces the text;
- ``regenerate``: discards the response so far and restarts it with the event's text, often empty;
- ``delete``: removes the message, unless a later event other than a delta restores it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.distribution import broadcast_if_small
from barsmith.llm.tables import text_or_empty
from barsmith.sources.folders import materialize

# Events with the same seq are applied in this order.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
MAX_SEQ = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Within roles and texts, these control strings and the ``reserved`` ones are escaped by inserting a backslash
    after their first character, even if backslashes are already there. This prevents message content from
    injecting a turn. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "[SEP]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and first characters of their own"
            )
        if sum(
            control.startswith(prefix)
            for control in self.controls
            for prefix in self.controls
        ) > len(self.controls):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_of_control(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_of_control() + r"\\", "$1")

    def turns(self, rendered: Column) -> Column:
        """Parse rendered text into an array of ``(role, text)`` structs."""
        segments = F.split(rendered, _quote_regex(self.turn_start))

        def parse_turn(segment: Column) -> Column:
            content = F.substring_index(segment, self.turn_end, 1)
            role, text = (
                self.unescape(F.substring_index(content, self.role_end, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def trained_text(self, rendered: Column, loss_spans: Column) -> Column:
        """Extract and unescape the spans covered by the loss mask, and concatenate them without a separator."""
        spans = F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substring(rendered, span.start + 1, span.length)
            ),
        )
        return F.array_join(spans, "")

    def _first_of_control(self) -> str:
        return (
            "("
            + "|".join(
                rf"{_quote_regex(control[0])}(?=\\*{_quote_regex(control[1:])})"
                for control in self.controls
            )
            + ")"
        )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each ``(conv_id, turn, role, text)`` row to a ``message`` event.

    Duplicate rows remain separate messages. Rows with the same ``turn`` in a conversation are ordered by role
    and text, and only those rows are shuffled.
    """
    unique, tied = _split_by_key_count(
        turns.select("conv_id", "turn", "role", "text"), ["conv_id", "turn"], 1
    )
    tie_window = Window.partitionBy("conv_id", "turn").orderBy(
        F.coalesce("role", F.lit("")), text_or_empty()
    )
    numbered = unique.withColumn("tie", F.lit(1)).unionByName(
        tied.withColumn("tie", F.row_number().over(tie_window))
    )
    seq = F.col("turn").cast("bigint").alias("seq")
    message_id = F.struct("turn", "tie").alias("message_id")
    return numbered.select(
        "conv_id", seq, message_id, F.lit("message").alias("kind"), "role", "text"
    )


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Replay each message's events in order to get ``conv_id``, ``message_id``, first ``seq``, ``role`` and ``text``.

    A log already partitioned by conversation needs no shuffle; otherwise it is shuffled by conversation and message.
    Duplicate events are applied once, events with a null or unknown kind are ignored, and a null ``seq`` sorts
    last. The latest non-null role is used. A null role or text becomes empty, and null ids are grouped like any
    other id. Texts are never truncated. Other columns are ignored; an empty log returns an empty DataFrame.
    """
    valid_events = events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        "message_id",
        F.struct(
            F.coalesce(F.col("seq").cast("bigint"), F.lit(MAX_SEQ)).alias("seq"),
            F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")).alias(
                "precedence"
            ),
            *("kind", "role", "text"),
        ).alias("event"),
    )
    logs = valid_events.groupBy("conv_id", "message_id").agg(
        F.sort_array(F.collect_set("event")).alias("log")
    )
    last_reset = F.array_max(
        F.transform(
            "log",
            lambda event, index: F.when(event.kind != "delta", index).otherwise(0),
        )
    )
    compacted = logs.withColumn("live", F.slice("log", last_reset + 1, F.size("log")))
    return compacted.filter(F.col("live")[0].kind != "delete").select(
        "conv_id",
        "message_id",
        F.col("log")[0].seq.alias("seq"),
        F.coalesce(
            F.try_element_at(F.array_compact("log.role"), F.lit(-1)), F.lit("")
        ).alias("role"),
        F.array_join("live.text", "").alias("text"),
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    seqs_per_part: int = 1024,
) -> DataFrame:
    """Render messages into ``conv_id``, ``part``, ``text``, and the ``loss_spans`` ``(start, length)`` to train on.

    Each conversation is split into consecutive parts. A part holds the messages from ``reconstruct_messages`` that
    start within one range of ``seqs_per_part`` sequence numbers, which bounds row size regardless of conversation
    length. Spans use zero-based code point offsets within their part, and cover the trained role's escaped text,
    excluding the template's control strings.
    """
    turns = messages.select(
        "conv_id",
        F.expr(f"seq DIV {seqs_per_part}").alias("part"),
        F.struct("seq", "message_id").alias("order"),
        (F.col("role") == template.trained_role).alias("trained"),
        F.concat(
            F.lit(template.turn_start),
            template.escape(F.col("role")),
            F.lit(template.role_end),
        ).alias("head"),
        template.escape(F.col("text")).alias("body"),
    )
    turn_length = F.length("head") + F.length("body") + len(template.turn_end)
    end_offset = F.sum(turn_length).over(
        Window.partitionBy("conv_id", "part").orderBy("order")
    )
    turns = turns.withColumn(
        "start", (end_offset - turn_length + F.length("head")).cast("int")
    )
    rendered = F.struct(
        "start", F.concat("head", "body", F.lit(template.turn_end)).alias("text")
    )
    loss_span = F.when(
        F.col("trained"), F.struct("start", F.length("body").alias("length"))
    )
    return turns.groupBy("conv_id", "part").agg(
        F.array_join(F.sort_array(F.collect_list(rendered)).text, "").alias("text"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    seqs_per_part: int = 1024,
    events_per_task: int = 4096,
    then: Callable[[DataFrame], DataFrame] = lambda rendered: rendered,
) -> DataFrame:
    """Convert an event log to training text with ``reconstruct_messages`` followed by ``render_conversations``.

    A single shuffle by conversation is reused by both steps and by ``then``, which can post-process each rendered
    conversation, as ``chat_digests`` does. To limit skew, conversations with more than ``events_per_task`` events are
    partitioned by message and then by part, so no task processes one in full. The output rows are the same.
    """
    log = events.select("conv_id", "seq", "message_id", "kind", "role", "text")
    regular_events, skewed_events = _split_by_key_count(
        log, ["conv_id"], events_per_task
    )

    def format_events(df: DataFrame) -> DataFrame:
        return then(
            render_conversations(reconstruct_messages(df), template, seqs_per_part)
        )

    return format_events(regular_events.repartition("conv_id")).unionByName(
        format_events(skewed_events)
    )


def chat_digests(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash rendered conversations, to audit that formatting did not lose or leak content.

    ``turns_sha256`` hashes the role, newline, text and newline of every turn, and ``loss_sha256`` hashes the text
    covered by the loss mask. SHA-256 cannot be parallelized, so unlike formatting this collects each conversation
    into one row.
    """
    turns = rendered.withColumn("turns", template.turns(F.col("text")))
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    loss_text = template.trained_text(F.col("text"), F.col("loss_spans"))
    part = F.struct(
        "part",
        F.array_join(serialized_turns, "").alias("listed"),
        loss_text.alias("trained"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.listed", ""), 256).alias("turns_sha256"),
        F.length(F.array_join("parts.trained", "")).cast("bigint").alias("loss_chars"),
        F.sha2(F.array_join("parts.trained", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _split_by_key_count(
    df: DataFrame, keys: Sequence[str], max_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``keys`` occur at most ``max_count`` times and the rest.

    Key matching is null-safe, and only the key columns are aggregated.
    """
    key_counts = df.groupBy(*keys).count()
    frequent_keys = broadcast_if_small(
        materialize(
            key_counts.filter(F.col("count") > max_count).select(*keys), "frequent"
        )
    )
    join_condition = [df[key].eqNullSafe(frequent_keys[key]) for key in keys]
    return df.join(frequent_keys, join_condition, "left_anti"), df.join(
        frequent_keys, join_condition, "left_semi"
    )


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"
