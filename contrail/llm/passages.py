"""Passages that repeat across documents.

Two kinds of text are compared.  Paragraphs are lines; they are the same when most
of their shingles are, wherever in a line the edits are.  Inside longer lines, exact
repeats are found by windows of ``SIZE`` words that start at words chosen by their
surroundings, so the same passage gives the same windows wherever it stands.  At
least one window starts in any ``SPACING`` words; a passage of ``SIZE + SPACING - 1``
words always has a whole one.  Windows that repeat and touch make runs.  Around the first
and the last window of a run, wherever they stand, all others are compared too, which
finds where the passage begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import settled, stored, stored_meanwhile
from contrail.llm.graph import components
from contrail.llm.nearby import bucket_links

SIZE, SPACING, SHINGLE = 24, 24, 5
SIMILARITY, RECALL = 0.8, 0.99
#: Smallest shingles that make one key of a paragraph.
MINIMA = 2
#: Shingles of paragraph pairs that are compared at once.
CHUNK = 1_000_000
#: Most documents whose numbers are sent to every task; more are joined by shuffling.
FEW = 200_000
#: Odd factors that mix neighbouring words' hashes.
FACTORS = np.cumprod(np.full(SIZE, 0x9E3779B97F4A7C15, dtype=np.uint64))


def bands(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """How many keys find similar paragraphs with at least ``recall``.

    Two paragraphs share the smallest shingle of one ordering with a chance equal
    to their similarity, and a key when they share it in ``MINIMA`` orderings.
    """
    return ceil(log(1 - recall) / log(1 - similarity ** MINIMA))


def _mixed(hashes: np.ndarray, count: int) -> np.ndarray:
    """One hash for every ``count`` neighbours."""
    n = len(hashes) - count + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(count):
        total += hashes[k:k + n] * FACTORS[k]
    return (total ^ (total >> np.uint64(29))) * FACTORS[1]


def _starts(words: np.ndarray) -> np.ndarray:
    """Where paragraphs start: the smallest of any ``SPACING`` neighbouring hashes."""
    order = _mixed(words, 3)[:len(words) - SIZE + 1]
    if len(order) <= SPACING:
        return np.array([np.argmin(order)])
    least = np.lib.stride_tricks.sliding_window_view(order, SPACING).argmin(axis=1)
    starts = np.unique(least + np.arange(len(least)))
    if (order[starts[1:]] == order[starts[:-1]]).any():  # a repeated phrase: no new start while the last one counts
        kept = [starts[0]]
        for s in starts[1:]:
            if order[s] != order[kept[-1]] or s - kept[-1] >= SPACING:
                kept.append(s)
        starts = np.array(kept)
    return starts


def _lines(text: str | None) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The hashes of a text's words, and ``(start, end, content)`` of its paragraphs."""
    found, lines, at = [], [], 0
    for line in (text or "").encode("utf-8").lower().split(b"\n"):
        own = line.split()
        if len(own) >= SHINGLE:
            lines.append((at, at + len(own), xxhash.xxh64_intdigest(b" ".join(own))))
        found += own
        at += len(own)
    return np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=np.uint64, count=at), lines


def _keys(words: np.ndarray, lines: list[tuple[int, int, int]], count: int) -> np.ndarray:
    """``count`` keys for each paragraph, from the smallest of its shingles."""
    # The last paragraph may end with the last shingle, where one more is needed.
    shingles = np.append(_mixed(words, SHINGLE), np.uint64(0))
    bounds = np.array([(a, b - SHINGLE + 1) for a, b, _ in lines]).ravel()
    keys = np.zeros((len(lines), count), dtype=np.uint64)
    for k in range(count * MINIMA):
        ranks = (shingles ^ (shingles >> np.uint64(31))) * FACTORS[k + 2]
        keys[:, k // MINIMA] += np.minimum.reduceat(ranks, bounds)[::2] * FACTORS[k % MINIMA]
    return keys


def similar(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether pairs of paragraphs have a Jaccard similarity of ``SIMILARITY`` or more.

    A paragraph is an array of its distinct shingles.
    """
    n, m = (np.fromiter(map(len, x), dtype=np.int64, count=len(x)) for x in (one, other))
    answers = np.zeros(len(one), dtype=bool)
    # Sets whose sizes differ more cannot be similar.
    close = np.flatnonzero(np.minimum(n, m) >= SIMILARITY * np.maximum(n, m))
    parts = np.flatnonzero(np.diff(np.cumsum((n + m)[close]) // CHUNK)) + 1
    for part in np.split(close, parts) if len(close) else []:
        pair = np.concatenate([np.repeat(np.arange(len(part)), n[part]), np.repeat(np.arange(len(part)), m[part])])
        mixed = np.concatenate([*one[part], *other[part]]).view(np.uint64) ^ (pair.astype(np.uint64) * FACTORS[0])
        order = np.argsort(mixed)
        twice = mixed[order[1:]] == mixed[order[:-1]]
        shared = np.bincount(pair[order[1:][twice]], minlength=len(part))
        answers[part] = shared >= SIMILARITY * (n[part] + m[part] - shared)
    return answers


def _keyed(documents: DataFrame) -> DataFrame:
    """``(doc_id, start, end, content, keys)`` for every paragraph and chosen window.

    Windows have no keys, as only equal ones are the same.
    """
    count = bands()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, contents, keys = [], [np.empty((0, 2), np.int32)], [np.empty(0, np.uint64)], []
            for i, text in enumerate(batch.column(1)):
                words, lines = _lines(text.as_py())
                if lines:
                    places.append(np.array([x[:2] for x in lines], dtype=np.int32))
                    contents.append(np.array([x[2] for x in lines], dtype=np.uint64))
                    keys += list(_keys(words, lines, count).view(np.int64))
                    rows += [i] * len(lines)
                if len(words) >= SIZE:
                    starts = _starts(words)
                    places.append(np.column_stack([starts, starts + SIZE]).astype(np.int32))
                    contents.append(_mixed(words, SIZE)[starts])
                    keys += [None] * len(starts)
                    rows += [i] * len(starts)
            at = np.concatenate(places)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(at[:, 0]), pa.array(at[:, 1]),
                 pa.array(np.concatenate(contents).view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "start", "end", "content", "keys"])

    return documents.mapInArrow(split, "doc_id long, start int, end int, content long, keys array<long>")


def _with_places(documents: DataFrame, places: DataFrame, value: str) -> DataFrame:
    """``(doc_id, text, at)``: the documents in ``places`` with their list of ``value``."""
    lists = settled(places.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set(value).alias("at")))
    return documents.join(F.broadcast(lists) if lists.count() <= FEW else lists, F.col("doc_id") == F.col("_doc")).select(
        "doc_id", "text", "at")


def _near_contents(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Links between different paragraphs that share a key and are similar."""
    several = members.where("several").select(F.col("key").alias("bucket"), F.col("content").alias("node")).distinct()
    samples = members.where("several").groupBy("content").agg(F.min("doc_id").alias("doc_id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(*batch.columns[1:], strict=True):
                words, lines = _lines(text.as_py())
                own = {int(np.uint64(c).view(np.int64)): (a, b) for a, b, c in lines}
                found = [c for c in wanted.as_py() if c in own]
                if found:
                    shingles = _mixed(words, SHINGLE).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found, pa.int64()),
                         pa.array([np.unique(shingles[own[c][0]:own[c][1] - SHINGLE + 1]) for c in found], pa.list_(pa.int64()))],
                        ["node", "payload"])

    with stored_meanwhile(_with_places(documents, samples, "content").mapInArrow(read, "node long, payload array<long>")) as shingles:
        return settled(bucket_links(several, shingles, similar))


def _removed(placed: DataFrame) -> DataFrame:
    """Places whose component stands in several documents, with the first of these and whether it is another one."""
    first = (placed.groupBy("component").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last"))
             .where("first_doc_id < _last").drop("_last"))
    return placed.join(first, "component").withColumn("removed", F.col("doc_id") > F.col("first_doc_id"))


def _at_ends(windows: DataFrame) -> DataFrame:
    """The windows whose content begins or ends a run of touching windows in any document."""
    in_order = Window.partitionBy("doc_id", "removed").orderBy("start")
    outer = (F.coalesce(F.lag("end").over(in_order) < F.col("start"), F.lit(True))
             | F.coalesce(F.lead("start").over(in_order) > F.col("end"), F.lit(True)))
    contents = _removed(windows).withColumn("_outer", outer).where("_outer").select("component").distinct()
    return windows.join(contents, "component", "left_semi")


def _windows_around(documents: DataFrame, members: DataFrame) -> DataFrame:
    """``(doc_id, start, end, content)`` of all windows that overlap those in ``members``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, wanted in zip(*batch.columns, strict=True):
                words, _ = _lines(text.as_py())
                if len(words) < SIZE:
                    continue
                contents = _mixed(words, SIZE).view(np.int64)
                near = np.add.outer(np.array(wanted.as_py()), np.arange(1 - SIZE, SIZE)).ravel()
                marked = np.zeros(len(contents), dtype=bool)
                marked[near[(near >= 0) & (near < len(contents))]] = True
                starts = np.flatnonzero(marked).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), doc_id.as_py())), pa.array(starts), pa.array(starts + np.int32(SIZE)),
                     pa.array(contents[starts])], ["doc_id", "start", "end", "content"])

    return _with_places(documents, members, "start").mapInArrow(read, "doc_id long, start int, end int, content long")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, first_word, end_word, first_doc_id, removed)``: the repeated passages.

    Paragraphs are lines of five words or more.  They are the same when they are
    equal or connected by paragraphs with a Jaccard similarity of 0.8 or more over
    five-word shingles (A-Z lower-cased).  Inside lines and across them, passages of
    47 words or more are found when they are equal, and shorter ones from 24 words
    on when a chosen window lies in them.  What is found in at least two documents
    is joined to passages where it touches.  ``removed`` is false where the passage
    stands first, in the document with the smallest id, and ``first_doc_id`` names
    that document; a passage that stands first may overlap one to remove.  Words are
    counted from 0, the end is exclusive.  A text without words has no passages;
    rows with the same ``doc_id`` are one document, and rows without one are left
    out, as they cannot be told apart.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    # Stored, so that texts are split once for counting and for picking.
    with stored_meanwhile(_keyed(texts)) as keyed:
        rows = keyed.select("doc_id", "start", "end", "content", F.col("keys").isNull().alias("exact"),
                            F.explode(F.coalesce("keys", F.array("content"))).alias("key"))
        shared = (rows.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                                          (F.min("content") < F.max("content")).alias("several"))
                  .where("a < b or several").select("key", "several"))
        members = stored(rows.join(shared, "key"))
    lines, place = members.where("not exact"), ["doc_id", "start", "end", "content"]

    same = components(_near_contents(texts, lines)).withColumnRenamed("node", "content")
    placed = (lines.select(*place).distinct().join(same, "content", "left")
              .select("doc_id", "start", "end", F.coalesce("component", "content").alias("component")))
    windows = members.where("exact").select("doc_id", "start", "end", F.col("content").alias("component"))
    around = stored(_windows_around(texts, _at_ends(windows))).withColumnRenamed("content", "component").select(*windows.columns)
    found = _removed(placed.union(windows).union(around))

    in_order = Window.partitionBy("doc_id", "removed").orderBy("start", "end")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))
    return (found.withColumn("_new", new.cast("int"))
            .withColumn("_passage", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "removed", "_passage")
            .agg(F.min("start").alias("first_word"), F.max("end").alias("end_word"), F.min("first_doc_id").alias("first_doc_id"))
            .select("doc_id", "first_word", "end_word", "first_doc_id", "removed"))
