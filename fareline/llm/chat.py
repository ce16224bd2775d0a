"""Conversations rebuilt from their event log and rendered for training.

The log is partitioned by conversation and sorted by sequence number; a fold
over each conversation's events gives its final messages:

* ``message`` starts a message with the event's turn, role and text;
* ``delta`` appends streamed text to the latest message of its turn;
* ``edit`` replaces that message's text and drops the messages after it;
* ``regenerate`` empties that message, for new deltas, and drops those after it.

A delta, edit or regeneration of an unknown turn starts that message.

A message is rendered as ``<s>role``, a line break, its text and ``</s>``. Inside
roles and texts a backslash goes into every control string after its ``<``, and
one more where there are some already, so reading takes exactly one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
FORMATTED = "conv_id long, n_turns long, formatted string, loss array<struct<start: long, end: long>>"

_CONTROL = re.compile(r"<(\\*)(/?s>|n>)")
_ESCAPED = re.compile(r"<\\(\\*)(/?s>|n>)")
_MESSAGE = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The formatted conversation and the places of the texts that count for the loss."""
    parts, loss, size = [], [], 0
    for role, text in messages:
        head, body = f"<s>{escape(role).replace(chr(10), '<n>')}\n", escape(text)
        if role == TRAINED_ROLE:
            loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
        parts += [head, body, "</s>"]
        size += len(head) + len(body) + 4
    return "".join(parts), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages of a formatted conversation."""
    return [(unescape(role.replace("<n>", "\n")), unescape(text)) for role, text in _MESSAGE.findall(formatted)]


def fold(events: Iterator[tuple[str, int | None, str, str]]) -> list[tuple[str, str]]:
    """Final ``(role, text)`` messages from ``(kind, turn, role, text)`` events in order."""
    messages: list[list] = []
    latest: dict[int | None, int] = {}
    for kind, turn, role, text in events:
        at = latest.get(turn)
        if kind == "message" or at is None or at >= len(messages) or messages[at][0] != turn:
            latest[turn] = len(messages)
            messages.append([turn, role, [text]])
        elif kind == "delta":
            messages[at][2].append(text)
        elif kind in ("edit", "regenerate"):
            messages[at][2] = [text] if kind == "edit" else []
            del messages[at + 1 :]
        else:
            raise ValueError(f"unknown event kind {kind!r}")
    return [(role, "".join(parts)) for _, role, parts in messages]


def format_conversations(events: DataFrame) -> DataFrame:
    """Folds and renders every conversation of ``events``.

    ``events`` has ``conv_id, seq, kind, turn, role, text``; events with equal
    ``seq`` are taken users first, then by text. Null roles and texts are empty,
    and events without a ``conv_id`` form one conversation. Returns ``conv_id``,
    ``n_turns``, ``formatted`` and ``loss``, the character ranges of the
    assistant texts. Other columns are ignored.
    """
    columns = ["conv_id", "seq", "kind", "turn", "role", "text"]

    def run(batches):
        held, now = [], None
        for batch in batches:
            for conv, _, kind, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and conv != now:
                    yield _row(now, held)
                    held = []
                now = conv
                held.append((kind, turn, role or "", text or ""))
        if held:
            yield _row(now, held)

    ordered = events.select(columns).repartition("conv_id").sortWithinPartitions("conv_id", "seq", F.desc("role"), "text")
    return ordered.mapInArrow(run, FORMATTED)


def _row(conv: int | None, events: list[tuple]) -> pa.RecordBatch:
    messages = fold(iter(events))
    formatted, loss = render(messages)
    places = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    columns = [pa.array([conv], pa.int64()), pa.array([len(messages)], pa.int64()), pa.array([formatted]), pa.array([loss], places)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "n_turns", "formatted", "loss"])


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, read from the format itself."""
    kind = "n_turns long, turns string, loss string"

    @F.arrow_udf(kind)
    def read(texts: pa.Array, losses: pa.Array) -> pa.Array:
        rows = []
        for text, loss in zip(texts.to_pylist(), losses.to_pylist(), strict=True):
            messages = parse(text)
            trained = "".join(unescape(text[x["start"] : x["end"]]) for x in loss)
            rows.append({"n_turns": len(messages), "turns": "".join(f"{r}\n{t}\n" for r, t in messages), "loss": trained})
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns", pa.string()), ("loss", pa.string())]))

    return formatted.withColumn("read", read("formatted", "loss")).select(
        "conv_id", "read.n_turns", F.sha2("read.turns", 256).alias("turns_sha256"), F.length("read.loss").cast("long").alias("loss_chars"),
        F.sha2("read.loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversation_events(conversations: DataFrame) -> DataFrame:
    """A finished conversation table as an event log of whole messages."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text")
