"""Packing tokenized texts into fixed-length training sequences."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: White space that is too long for the pattern, whose search would run out of stack.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}+")
#: The id that ends each document.
END = 1
#: Pieces that wait to be packed, more only while they don't fill a sequence; a task
#: holds no more of its texts than these.
WAITING = 512


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most.

    By default only ``tokens`` acts, as suits documents: every id bears loss, and
    closing a sequence after some number of short texts would leave it half empty.
    Instruction data with prompts needs lower ``segments`` and ``loss_tokens``.
    """

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


@dataclass
class Piece:
    """A run of one document's ids; ids from ``loss_from`` on bear loss."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    loss_from: int
    doc_tokens: int

    def loss(self) -> int:
        return max(0, self.start + len(self.ids) - max(self.start, self.loss_from))

    def cut(self, at: int) -> tuple[Piece, Piece]:
        rest = Piece(self.doc_id, self.start + at, self.ids[at:], self.loss_from, self.doc_tokens)
        return Piece(self.doc_id, self.start, self.ids[:at], self.loss_from, self.doc_tokens), rest


class Waiting:
    """Pieces that wait for a sequence, with their needs as rows of an array."""

    def __init__(self, limits: Limits) -> None:
        self.limit = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.pieces: list[Piece] = []
        self.needs = np.empty((max(WAITING, limits.tokens) + 1, 3))
        self.tokens = 0

    def put(self, piece: Piece) -> None:
        self.needs[len(self.pieces)] = len(piece.ids), 1, piece.loss()
        self.pieces.append(piece)
        self.tokens += len(piece.ids)

    def take(self, at: int) -> Piece:
        """Takes out a piece; the last one moves to its place."""
        piece, self.pieces[at] = self.pieces[at], self.pieces[-1]
        self.needs[at] = self.needs[len(self.pieces) - 1]
        self.pieces.pop()
        self.tokens -= len(piece.ids)
        return piece

    def ready(self) -> bool:
        return len(self.pieces) >= WAITING and self.tokens >= self.limit[0]

    def fill(self, size: int) -> list[Piece]:
        """Takes the pieces of one sequence of ``size`` tokens.

        Of the pieces that fit, the next is the one whose needs (tokens, segments,
        loss-bearing tokens, each as a share of its limit) have the largest dot
        product with what is left.  When none fits, the longest is cut.
        """
        left = np.array([size, *self.limit[1:]])
        taken: list[Piece] = []
        while left.min() >= 1 and self.pieces:
            needs = self.needs[:len(self.pieces)]
            fits = np.flatnonzero((needs <= left).all(axis=1))
            if len(fits):
                best = int(fits[np.argmax(needs[fits] @ (left / self.limit**2))])
                left = left - needs[best]
                taken.append(self.take(best))
                continue
            piece = self.take(int(np.argmax(needs[:, 0])))
            before_loss = max(0, piece.loss_from - piece.start)
            part, rest = piece.cut(int(min(left[0], before_loss + left[2])))
            taken.append(part)
            self.put(rest)
            break
        return taken


def sequences(pieces: Iterator[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """All pieces in sequences of ``limits.tokens`` tokens.

    What is left at the end goes into sequences whose lengths are powers of two,
    which need no padding.
    """
    waiting = Waiting(limits)
    for rest in pieces:
        while len(rest.ids):
            part, rest = rest.cut(limits.tokens)
            if len(part.ids) == limits.tokens and part.loss() <= limits.loss_tokens:
                yield [part]
                continue
            waiting.put(part)
            while waiting.ready():
                yield waiting.fill(limits.tokens)
    while waiting.tokens:
        yield waiting.fill(min(limits.tokens, 1 << waiting.tokens.bit_length() - 1))


def vocabulary(folder: str | None = None) -> bytes:
    """The byte-level vocabulary file, by default from ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


class Encoder:
    """Token ids of texts by the byte-level vocabulary."""

    def __init__(self, ranks: bytes) -> None:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        make = lambda pattern: tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=merges, special_tokens=SPECIAL)
        self.by_pattern, self.unsplit = make(PATTERN), make(r"[\s\S]+")

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text of any length.

        The pattern leaves the last of several white spaces to the word after them
        and takes the others as one, so long white space can be encoded by itself.
        """
        parts, done = [], 0
        for space in LONG_SPACE.finditer(text):
            ends = space.end() == len(text) or text.startswith(tuple(SPECIAL), space.end())
            end = space.end() if ends else space.end() - 1
            parts += [self._part(text[done:space.start()]), self.unsplit.encode_to_numpy(text[space.start():end])]
            done = end
        return np.concatenate([*parts, self._part(text[done:])])

    def _part(self, text: str) -> np.ndarray:
        return self.by_pattern.encode_to_numpy(text, allowed_special="all")


def packed(documents: DataFrame, tokenizer_dir: str | None = None, limits: Limits = Limits(),
           prompt: str | None = None, ids: bool = True) -> DataFrame:
    """One row per piece of a document: where its ids lie in which sequence.

    Columns: ``doc_id``, ``start`` and ``length`` (the piece in its document),
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``loss_tokens``, ``doc_tokens``, ``sequence_id``, ``offset`` and, unless turned
    off, ``ids``.  Every document ends with the id ``END``; a null text has only
    that.  The column named ``prompt``, if any, goes before the text and bears no
    loss.  Each task packs its own documents, so nothing is shuffled; sequence ids
    are unique over tasks but have gaps.  Repeated rows are packed as often as
    they occur.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_dir))
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    names = ["doc_id", "start", "length", "ids_crc32", "loss_tokens", "doc_tokens", "sequence_id", "offset"]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in list(zip(*rows, strict=True))[:len(names)]]
        if ids:
            runs = [r[-1] for r in rows]
            bounds = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            columns.append(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(runs).astype(np.int32))))
        return pa.RecordBatch.from_arrays(columns, [*names, *["ids"] * ids])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)

        def pieces() -> Iterator[Piece]:
            for rows in batches:
                for doc_id, body, before in zip(*rows.columns, strict=True):
                    head, rest = (encoder.ids(t.as_py()) for t in (before, body))
                    run = np.concatenate([head, rest, [END]]).astype("<u4")
                    yield Piece(doc_id.as_py(), 0, run, len(head), len(run))

        first = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        for number, sequence in enumerate(sequences(pieces(), limits)):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.loss(), p.doc_tokens,
                             first + number, offset, p.ids))
                offset += len(p.ids)
            if len(rows) > WAITING:
                yield batch(rows)
                rows = []
        if rows:
            yield batch(rows)

    rows = documents.select(F.col("doc_id").cast("long"), text("text").alias("text"),
                            (text(prompt) if prompt else F.lit("")).alias("before"))
    return rows.mapInArrow(pack, ", ".join(f"{n} long" for n in names) + ", ids array<int>" * ids)
