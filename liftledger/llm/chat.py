"""Rebuild conversations from their event log and render them for training.

The log is partitioned by conversation and sorted by sequence number. One pass
folds streamed text, edits and regenerations into final messages and renders
each conversation with its loss mask. Only one conversation is held at a time,
which is also one row of the result.

Log columns: conv_id, seq (long), message (any string naming the message),
kind, role, text. A message stands where its first event does. Events of one
sequence number are taken in the order of message, kind, role and text; an event
delivered twice counts once. A null text or role is empty, a null conv_id is one
conversation, an unknown kind fails the job. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

RENDERED = "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>"
READ_BACK = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

OPEN, CLOSE = "### ", "</turn>\n"
_HEAD = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.S)


def escape(text: str) -> str:
    """Break up control strings with a backslash, so that none is left in the text."""
    return text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>").replace("##", "#\\#")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S) if "\\" in text else text


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The conversation as one string, and where its assistant texts start and end in code points."""
    parts: list[str] = []
    starts, ends, at = [], [], 0
    for role, text in turns:
        head = f"{OPEN}{escape(role).replace(':', chr(92) + ':')}: "
        body = escape(text)
        if role == "assistant":
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += head, body, CLOSE
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), starts, ends


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from a rendered conversation."""
    turns = []
    for piece in formatted.split(CLOSE)[:-1]:
        head = _HEAD.match(piece)
        turns.append((unescape(head[1]), unescape(piece[head.end():])))
    return turns


class _Messages:
    """The messages of one conversation while its events are folded."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.found: dict[str | None, tuple[str, list[str]]] = {}

    def fold(self, message: str | None, kind: str, role: str, text: str) -> None:
        if kind not in ("delta", "edit", "regenerate"):
            raise ValueError(f"unknown kind of event: {kind!r}")
        parts = self.found.setdefault(message, (role, []))[1]
        if kind != "delta":  # an edit replaces the text, a regeneration starts it anew
            parts.clear()
        parts.append(text)

    def turns(self) -> list[tuple[str, str]]:
        return [(role, "".join(parts)) for role, parts in self.found.values()]


def _fold_and_render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                        ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64()))])

    def row(conversation: _Messages) -> pa.RecordBatch:
        formatted, starts, ends = render(conversation.turns())
        return pa.RecordBatch.from_pylist([{"conv_id": conversation.conv_id, "formatted": formatted,
                                            "loss_starts": starts, "loss_ends": ends}], schema)

    current, last = None, None
    for batch in batches:
        done = []
        for event in zip(*(column.to_pylist() for column in batch.columns)):
            if event == last:
                continue
            last = event
            conv_id, _, message, kind, role, text = event
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(row(current))
                current = _Messages(conv_id)
            current.fold(message, kind, role or "", text or "")
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
    if current is not None:
        yield row(current)


def render_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: its training text and where the loss applies (start, end in code points)."""
    order = ("conv_id", "seq", "message", "kind", "role", "text")
    return (events.select(*order).repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(_fold_and_render, RENDERED))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = parse(row["formatted"])
            learned = "".join(unescape(row["formatted"][a:b]) for a, b in zip(row["loss_starts"], row["loss_ends"]))
            rows.append({
                "conv_id": row["conv_id"], "n_turns": len(turns),
                "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                "formatted_chars": len(row["formatted"])})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def read_back(rendered: DataFrame) -> DataFrame:
    """Audit rendered conversations: turns and learned text as read from the output, as counts and digests."""
    return rendered.mapInArrow(_digest, READ_BACK)
