"""A quality classifier that learns from good documents and unlabelled ones.

Nobody has to collect bad documents: the unlabelled ones are a mixture of good and bad,
and the share of good ones is estimated.  What the model gets wrong on bad documents is
then its error on the mixture less that on the good part of it.  That difference cannot
be negative, so a model that makes it so has learned the sample by heart and is taken
back a step (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.rolling import Words, kinds, mixed, split_words, stretch_hashes

TABLE = kinds(b" \t\n\v\f\r")
#: Most good and most unlabelled documents that are learned from, chosen by a hash of their id.
SAMPLE = 10_000
#: Buckets for the shapes of words.
BUCKETS = 1 << 12
#: Words of a window; windows found twice in a text count as repeated.
WINDOW = 8
#: Repeated windows, words like the one before, words (logarithm), characters a word, and whether there are
#: words at all.
MEASURES = 5
#: Least share of the good documents that an estimate of the mixture rests on.
LEAST_SHARE = 0.5


def _shapes() -> np.ndarray:
    """Letters as ``a`` or ``A``, digits as ``0``, other characters as themselves."""
    shape = np.arange(256, dtype=np.uint8)
    shape[ord("a"):ord("z") + 1] = shape[128:] = ord("a")
    shape[ord("A"):ord("Z") + 1], shape[ord("0"):ord("9") + 1] = ord("A"), ord("0")
    return shape


SHAPES = _shapes()


def _word_shapes(words: Words) -> np.ndarray:
    """A hash of each word's shape, in which runs of the same kind are one."""
    shape = SHAPES[words.data]
    kept = np.append(True, shape[1:] != shape[:-1])
    kept[words.start] = True
    place = np.append(0, np.cumsum(kept))
    return stretch_hashes(shape[kept].astype(np.uint64), place[words.start], place[words.end])


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and weight of each shape of its words, and the measures of each text.

    The weights of a text add up to one, so its length does not matter.
    """
    measures = np.zeros((len(column), MEASURES))
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for words in split_words(column, TABLE):
        if not len(words.start):
            continue
        n = np.bincount(words.text, minlength=len(column))
        # Each shape once per text, with its share of the words.
        both, often = np.unique(words.text * BUCKETS + (_word_shapes(words) % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
        parts.append((both // BUCKETS, both % BUCKETS, often / n[both // BUCKETS]))

        hashes = words.hashes()
        start = np.arange(max(len(hashes) - WINDOW + 1, 0))
        start = start[words.text[start] == words.text[start + WINDOW - 1]]
        window = stretch_hashes(hashes, start, start + WINDOW) ^ mixed(words.text[start].astype(np.uint64))
        _, group, often = np.unique(window, return_inverse=True, return_counts=True)
        repeated = np.bincount(words.text[start], often[group] > 1, minlength=len(column))
        again = words.text[1:][(hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])]
        again = np.bincount(again, minlength=len(column))
        here = n > 0
        length = np.bincount(words.text, words.end - words.start, minlength=len(column))
        measures[here] = np.column_stack([repeated / np.maximum(n, 1), again / np.maximum(n, 1), np.log1p(n) / 10,
                                          length / np.maximum(n, 1) / 10, here])[here]
    return *map(np.concatenate, zip(*parts, strict=True)), measures


@dataclass
class Examples:
    """Features of some documents and which of them are known to be good."""

    row: np.ndarray
    bucket: np.ndarray
    weight: np.ndarray
    measures: np.ndarray
    good: np.ndarray

    def some(self, rows: np.ndarray) -> Examples:
        """The rows where ``rows`` is true."""
        inside = rows[self.row]
        return Examples((np.cumsum(rows) - 1)[self.row[inside]], self.bucket[inside], self.weight[inside],
                        self.measures[rows], self.good[rows])


@dataclass
class Model:
    """A bias, weights of the measures, and weights of the buckets."""

    values: np.ndarray

    def margins(self, row: np.ndarray, bucket: np.ndarray, weight: np.ndarray, measures: np.ndarray) -> np.ndarray:
        buckets = self.values[1 + MEASURES:]
        return (self.values[0] + measures @ self.values[1:1 + MEASURES]
                + np.bincount(row, buckets[bucket] * weight, minlength=len(measures)))

    def scores(self, *parts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(*parts), -30, 30)))


def fitted(examples: Examples, prior: float, steps: int = 2000, rate: float = 1.0, shrink: float = 1e-5) -> Model:
    """The linear model with the least non-negative risk, when ``prior`` of the unlabelled documents are good."""
    x = (examples.row, examples.bucket, examples.weight, examples.measures)
    good, unlabelled = examples.good / examples.good.sum(), ~examples.good / (~examples.good).sum()
    model = Model(np.zeros(1 + MEASURES + BUCKETS))
    squares = np.full(len(model.values), 1e-8)
    for _ in range(steps):
        p = model.scores(*x)
        # Logistic loss of calling a document bad is -log(1 - p), with slope p; of calling it good, slope p - 1.
        bad_risk = -np.sum((unlabelled - prior * good) * np.log1p(-np.minimum(p, 1 - 1e-12)))
        slope = (unlabelled - prior * good) * p
        slope = prior * good * (p - 1) + slope if bad_risk >= 0 else -slope
        step = np.concatenate([[slope.sum()], examples.measures.T @ slope,
                               np.bincount(examples.bucket, examples.weight * slope[examples.row], minlength=BUCKETS)])
        step[1:] += shrink * model.values[1:]
        squares += step**2
        model.values -= rate * step / np.sqrt(squares)
    return model


def estimated_prior(examples: Examples) -> float:
    """The share of good documents among the unlabelled ones.

    Wherever documents score high, the unlabelled ones are at least as frequent as their good
    part alone, so the least ratio of the two bounds the share.  Each half of the documents is
    scored by a model fitted to the other half.
    """
    half = np.arange(len(examples.good)) % 2 == 0
    scores = np.zeros(len(half))
    for inside in (half, ~half):
        part = examples.some(inside)
        scores[inside] = fitted(examples.some(~inside), 0.5, steps=100).scores(part.row, part.bucket, part.weight, part.measures)
    good, unlabelled = np.sort(scores[examples.good]), np.sort(scores[~examples.good])
    cuts = good[:int(len(good) * (1 - LEAST_SHARE)) + 1]
    above = lambda found: 1 - np.searchsorted(found, cuts) / len(found)
    return float(np.clip(np.min(above(unlabelled) / above(good)), 0.01, 0.99))


def trained(documents: DataFrame, good: DataFrame, unlabelled: Column) -> Model | None:
    """A model of what tells the documents of ``good(doc_id)`` from others.

    Of these and of the documents for which ``unlabelled`` is true, at most ``SAMPLE`` each are
    used.  None when either is missing.
    """
    def sample(ids: DataFrame, known: bool) -> DataFrame:
        return ids.select(F.col("doc_id").cast("long").alias("_id")).dropna().orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE) \
            .select("_id", F.lit(known).alias("_good"))

    # Twice SAMPLE rows at most are broadcast.
    chosen = F.broadcast(sample(good, True).union(sample(documents.where(unlabelled), False)))
    texts = _texts(documents).join(chosen, F.col("doc_id") == F.col("_id")).select("_id", "text", "_good")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, bucket, weight, measures = features(batch.column(1))
            offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            listed = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (bucket.astype(np.int32), weight.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *listed, pa.array(list(measures), pa.list_(pa.float64())), batch.column(2)],
                                             ["id", "buckets", "weights", "measures", "good"])

    table = texts.mapInArrow(read, "id long, buckets array<int>, weights array<float>, measures array<double>, good boolean").toPandas()
    table = table.sort_values(["id", "good"])
    known = table["good"].to_numpy(bool)
    if known.all() or not known.any():
        return None
    row = np.repeat(np.arange(len(table)), table["buckets"].map(len))
    examples = Examples(row, np.concatenate(list(table["buckets"])).astype(int), np.concatenate(list(table["weights"])).astype(float),
                        np.stack(list(table["measures"])), known)
    return fitted(examples, estimated_prior(examples))


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))


def scored(documents: DataFrame, good: DataFrame, unlabelled: Column) -> DataFrame:
    """``(doc_id, score)`` of every document: the chance that it is good.

    Only texts are scored; a null text is empty.  ``good`` has the ids of documents known to be
    good, and ``unlabelled`` says which documents may stand for all others.  Without either the
    score is 0.5.
    """
    model = trained(documents, good, unlabelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.full(batch.num_rows, 0.5) if model is None else model.scores(*features(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return _texts(documents).mapInArrow(score, "doc_id long, score double")
