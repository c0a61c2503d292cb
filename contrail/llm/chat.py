"""Chat logs to training text.

A log holds events: a message starts, grows by streamed pieces, is edited or
written anew.  Events are dealt out by conversation, sorted, and folded in one
pass that holds a single message at a time, so a very long conversation needs no
more memory than a short one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
#: Places where a text could be taken for a control string of this or another
#: common chat template; a backslash after the first character breaks it.
CONTROL = re.compile(r"([<\[|])(\\*)(?=\||>|/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[|])\\(\\*)(?=\||>|/?s>|/?INST\])")
TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>", re.DOTALL)
SCHEMA = "conv_id long, message long, role string, text string, rendered string, loss_start long, loss_end long"


def escaped(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template and the range of it that bears loss (an assistant's text)."""
    head, body = f"<|{escaped(role)}|>", escaped(text)
    loss = len(body) if role == "assistant" else 0
    return head + body + END, len(head), len(head) + loss


def turns(rendered: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(rendered)]


def formatted(events: DataFrame) -> DataFrame:
    """Every final message of a log, rendered, by conversation and in order.

    ``events`` has ``conv_id``, ``message`` (place in the conversation),
    ``sequence`` (order of events), ``kind``, ``role`` and ``text``.  Kinds:
    ``start`` opens a message with its first text, ``delta`` appends, ``edit``
    replaces the text so far and ``regenerate`` empties it.  An event other than
    ``start`` without an open message of its place opens one.  A null text adds
    nothing, a null role is the empty role, and events equal in order are sorted
    by role and text.  Repeated ``start`` events are messages of their own.

    Rows of a conversation are consecutive in their partition; its training text
    is their ``rendered`` strings joined, and ``loss_start`` to ``loss_end`` is the
    range within ``rendered`` that bears loss.
    """
    order = ["conv_id", "message", "sequence", "role", "text"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, role, parts = None, "", []
        done: list[tuple] = []

        def close() -> None:
            text = "".join(parts)
            done.append((*key, role, text, *render(role, text)))

        for batch in batches:
            for conv_id, message, kind, who, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == "start" or key != (conv_id, message):
                    if key is not None:
                        close()
                    key, role, parts = (conv_id, message), who, []
                elif kind in ("edit", "regenerate"):
                    parts = []
                parts.append(text)
            if done:
                yield _batch(done)
                done.clear()
        if key is not None:
            close()
            yield _batch(done)

    return (events.select(F.col("conv_id").cast("long"), F.col("message").cast("long"), "sequence", "kind",
                          F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "message", "kind", "role", "text").mapInArrow(fold, SCHEMA))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
