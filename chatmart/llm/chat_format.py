"""Conversations as training text, with a loss flag for each segment.

A declarative template names the control strings around a turn, the roles that are trained
on and the roles that may follow each other. A finite-state machine walks the turns of a
conversation, checks their order and emits segments. Both directions stream: a task holds
one turn at a time, however long a conversation is.

Defined results: a NULL role or text counts as an empty one; rows with the same turn number
follow each other by role and text; turns out of order are still formatted, but flagged;
rows with a NULL conv_id form one conversation; a table without rows gives none.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, trained roles and permitted order; control strings begin with `<|`."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    trained: frozenset[str] = frozenset({"assistant"})
    followers: Mapping[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })


def escape(text: str) -> str:
    """Keep control strings out of a text: each `<|`, `<\\|`, ... gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in range(0, len(batch), 1024):
            yield from batch.slice(part, 1024).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    ready = []
    for row in rows:
        ready.append(row)
        if len(ready) == size:
            yield pa.RecordBatch.from_pylist(ready, schema)
            ready = []
    if ready:
        yield pa.RecordBatch.from_pylist(ready, schema)


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Segments of formatted text, in order within each partition and conversation.

    Takes conv_id, turn, role and text. Returns conv_id, place (turns counted from 0),
    segment, loss (whether to train on the segment) and in_order (whether the turn's role
    may stand here). The segments of a conversation, put together, are its training text.
    """
    template = template or ChatTemplate()
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("segment", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit() -> Iterator[dict]:
            for conv_id, rows in groupby(_rows(batches), lambda row: row["conv_id"]):
                state = START
                for place, row in enumerate(rows):
                    role, text = row["role"] or "", row["text"] or ""
                    in_order = role in template.followers.get(state, ())
                    state = role
                    for segment, loss in (
                        (template.turn + escape(role) + template.text, False),
                        (escape(text), role in template.trained),
                        (template.end, False),
                    ):
                        yield {"conv_id": conv_id, "place": place, "segment": segment, "loss": loss, "in_order": in_order}

        return _batches(emit(), schema)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        segments, "conv_id long, place long, segment string, loss boolean, in_order boolean"
    )


def read_chats(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read conversations back from the segments that `format_chats` returned.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed of each
    turn), loss_chars and loss_sha256 (length and digest of all text to train on),
    formatted_chars and in_order.
    """
    template = template or ChatTemplate()
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_()),
    ])
    turn = re.compile(re.escape(template.turn) + "(.*?)" + re.escape(template.text) + "(.*?)" + re.escape(template.end), re.DOTALL)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit() -> Iterator[dict]:
            for conv_id, rows in groupby(_rows(batches), lambda row: row["conv_id"]):
                turns, loss, n_turns, loss_chars, chars, in_order, waiting = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, True, ""
                for row in rows:
                    chars += len(row["segment"])
                    in_order &= row["in_order"]
                    waiting += row["segment"]
                    if row["loss"]:
                        text = unescape(row["segment"])
                        loss_chars += len(text)
                        loss.update(text.encode())
                    if waiting.endswith(template.end):
                        role, text = map(unescape, turn.fullmatch(waiting).groups())
                        turns.update(f"{role}\n{text}\n".encode())
                        n_turns, waiting = n_turns + 1, ""
                yield {
                    "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": chars, "in_order": in_order,
                }

        return _batches(emit(), schema)

    return segments.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    )
