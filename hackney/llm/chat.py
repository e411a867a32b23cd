r"""Chat transcripts for training, rebuilt from event logs.

A log holds events of four kinds, each for one turn of one conversation:
``message`` opens a message with a role and text, ``delta`` appends streamed
text to it, ``edit`` replaces its text, and ``regenerate`` discards the text so
that later deltas write it anew.  Logs are partitioned by conversation and
sorted by turn and sequence number.  Every message is then folded from
consecutive rows, so a task holds one message at a time however long a
conversation is.

The template is ``<turn:ROLE>TEXT</turn>`` and a line feed for each message.
Control strings inside a text get a backslash after their ``<``, one more than
they have, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_CONTROL = re.compile(r"<(\\*)(turn:|/turn>)")
_ESCAPED = re.compile(r"<\\(\\*)(turn:|/turn>)")
_TURN = re.compile(r"<turn:([^>]*)>(.*?)</turn>\n", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def message_events(conversations: DataFrame) -> DataFrame:
    """The event log of finished conversations: one ``message`` event for each row (conv_id, turn, role, text)."""
    return conversations.select("conv_id", "turn", F.lit(0).cast("long").alias("seq"), F.lit("message").alias("kind"), "role", "text")


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, turn, role, text) of each final message, from sorted events."""
    key, role, parts = None, None, None
    for batch in batches:
        for event in batch.to_pylist():
            turn = (event["conv_id"], event["turn"])
            if event["kind"] == "message" or turn != key or parts is None:
                if parts is not None:
                    yield *key, role, "".join(parts)
                key, role, parts = turn, event["role"] or "", []
            elif event["kind"] in ("edit", "regenerate"):
                parts = []
            if event["kind"] != "regenerate":
                parts.append(event["text"] or "")
            role = role or event["role"] or ""
    if parts is not None:
        yield *key, role, "".join(parts)


def format_conversations(events: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Final messages in template form, one row each.

    Returns conv_id, position (from 0), turn, formatted, and the message's part
    of the loss mask: loss_start and loss_length in code points of the
    conversation's whole formatted text; null where ``learn_role`` didn't write.
    Joined by position, ``formatted`` is the transcript.

    Null texts count as empty, as do null roles.  Events of a turn whose opening message is missing
    form a message of their own.  Repeated ``message`` events are repeated messages.
    Rows without conv_id form one conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()),
                        ("loss_start", pa.int64()), ("loss_length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, position, chars, rows, size = object(), 0, 0, [], 0
        for conv_id, turn, role, text in _folded(batches):
            if conv_id != conversation:
                conversation, position, chars = conv_id, 0, 0
            head, body = f"<turn:{quote(role, safe='')}>", escape(text)
            learn = role == learn_role
            formatted = f"{head}{body}</turn>\n"
            rows.append((conv_id, position, turn, formatted, chars + len(head) if learn else None, len(body) if learn else None))
            position, chars, size = position + 1, chars + len(formatted), size + len(formatted)
            if size > 1 << 20:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    ordered = (events.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("seq").cast("long"), "kind", "role", "text")
               .repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "seq", F.col("kind") != "message", "role", "text"))
    return ordered.mapInArrow(run, "conv_id long, position long, turn long, formatted string, loss_start long, loss_length long")


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Read transcripts back: per conversation its turns and the text under the loss mask, as counts and digests.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` covers all masked text, unescaped, with nothing between.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None

        def result(conv_id, state) -> pa.RecordBatch:
            turns, turn_hash, loss_chars, loss_hash, chars = state
            values = [conv_id, turns, turn_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conversation:
                    if state is not None:
                        done.append(result(conversation, state))
                    conversation, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                for role, body in _TURN.findall(text):
                    state[0] += 1
                    state[1].update(f"{unquote(role)}\n{unescape(body)}\n".encode())
                if row["loss_start"] is not None:
                    at = row["loss_start"] - state[4]
                    learnt = unescape(text[at:at + row["loss_length"]])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(text)
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if state is not None:
            yield result(conversation, state)

    ordered = (formatted.select("conv_id", "position", "formatted", "loss_start", "loss_length")
               .repartition("conv_id").sortWithinPartitions("conv_id", "position"))
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
