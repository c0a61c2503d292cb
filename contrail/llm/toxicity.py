"""Toxicity categories predicted one after the other by a chain of linear models."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import settled

#: Most labelled documents that are learned from, chosen by a hash of their id.
SAMPLE = 20_000
FOLDS = 5
#: Most terms that the models know, those that tell the labels apart best.
TERMS = 2_000
#: Words longer than this also give their beginning.
STEM = 4
TERM = re.compile(r"[^\W\d_]+|[^\w\s]{2,}")


def terms(text: str | None) -> set[str]:
    """The lower-case words of a text, their beginnings and its runs of symbols."""
    found = set(TERM.findall((text or "").lower()))
    return found | {f"{w[:STEM]}-" for w in found if len(w) > STEM}


@dataclass
class Chain:
    """One linear model per category: a bias, weights of the earlier categories'
    probabilities and weights of terms."""

    vocabulary: dict[str, int]
    models: list[np.ndarray]

    def chances(self, rows: Sequence[Sequence[int]]) -> np.ndarray:
        """Probabilities of the categories for rows of term numbers."""
        known = np.zeros((len(rows), 0))
        for weights in self.models:
            known = np.column_stack([known, _chance(weights, rows, known)])
        return known


def _chance(weights: np.ndarray, rows: Sequence[Sequence[int]], known: np.ndarray) -> np.ndarray:
    head = 1 + known.shape[1]
    sums = np.array([weights[head:][r].sum() if len(r) else 0.0 for r in rows])
    return 1 / (1 + np.exp(-(weights[0] + known @ weights[1:head] + sums)))


def _fit(rows: Sequence[Sequence[int]], known: np.ndarray, truth: np.ndarray, size: int,
         rounds: int = 300, rate: float = 0.3, shrink: float = 0.3) -> np.ndarray:
    """Logistic regression with an L2 penalty, by adaptive gradient steps."""
    head = 1 + known.shape[1]
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    term = np.concatenate([np.asarray(r, dtype=int) for r in rows]) if len(row) else row
    weights, squares = np.zeros(head + size), np.full(head + size, 1e-6)
    for _ in range(rounds):
        sums = np.bincount(row, weights[head:][term], minlength=len(rows))
        miss = truth - 1 / (1 + np.exp(-(weights[0] + known @ weights[1:head] + sums)))
        slope = np.concatenate([[miss.sum()], known.T @ miss, np.bincount(term, miss[row], minlength=size)])
        slope[1:] -= shrink * weights[1:]
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return weights


def _telling_terms(sample: DataFrame, categories: Sequence[str]) -> list[str]:
    """The terms whose share differs most, in standard errors, between the labels."""
    totals = sample.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    counts = (sample.select(F.explode("terms").alias("term"), *categories).groupBy("term")
              .agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where("n > 2"))
    scores = []
    for c in categories:
        yes, no = float(totals[c] or 0), float(totals["n"] - (totals[c] or 0))
        if yes and no:
            share = F.col("n") / totals["n"]
            error = F.sqrt(share * (1 - share) * (1 / yes + 1 / no) + 1e-9)
            scores.append(F.abs(F.col(c) / yes - (F.col("n") - F.col(c)) / no) / error)
    if not scores:
        return []
    best = counts.select("term", F.greatest(*scores, F.lit(0.0)).alias("score")).where("score > 4")
    return [r["term"] for r in best.orderBy(F.desc("score"), "term").limit(TERMS).collect()]


def trained(documents: DataFrame, labels: DataFrame, categories: Sequence[str]) -> Chain:
    """A chain fitted to at most ``SAMPLE`` labelled documents.

    A later model learns from the earlier categories' probabilities as models
    gave them that had not seen the document (``FOLDS`` parts), so they are as
    uncertain in training as in use.
    """
    known = labels.select(F.col("doc_id").alias("_doc"), *(F.col(c).cast("double").alias(c) for c in categories)).dropna()
    # The sample bounds what is broadcast, so texts are not moved to find labelled ones.
    sample = F.broadcast(known.orderBy(F.xxhash64("_doc"), "_doc").limit(SAMPLE))
    texts = documents.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("_doc")).select("_doc", "text", *categories)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(terms(t.as_py())) for t in batch.column(1)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found, *batch.columns[2:]], ["_doc", "terms", *categories])

    schema = ", ".join(["_doc long", "terms array<string>", *(f"{c} double" for c in categories)])
    rows = settled(texts.mapInArrow(split, schema))
    names = _telling_terms(rows, categories)
    vocabulary = {t: i for i, t in enumerate(names)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[vocabulary[t] for t in row.as_py() if t in vocabulary] for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32())), *batch.columns[2:]],
                                             ["_doc", "terms", *categories])

    # Numbers, not words, go to the driver.
    table = rows.mapInArrow(number, schema.replace("array<string>", "array<int>")).toPandas().sort_values("_doc")
    numbers = list(table["terms"])

    fold, models, earlier = np.arange(len(table)) % FOLDS, [], np.zeros((len(table), 0))
    for c in categories:
        truth = table[c].to_numpy(float)
        models.append(_fit(numbers, earlier, truth, len(names)))
        unseen = np.zeros(len(table))
        for k in range(FOLDS):
            inside, outside = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            weights = _fit([numbers[i] for i in outside], earlier[outside], truth[outside], len(names))
            unseen[inside] = _chance(weights, [numbers[i] for i in inside], earlier[inside])
        earlier = np.column_stack([earlier, unseen])
    return Chain(vocabulary, models)


def classified(documents: DataFrame, labels: DataFrame, categories: Sequence[str]) -> DataFrame:
    """``(doc_id, p_<category>..., <category>...)`` for every row of ``documents``.

    ``labels`` has ``doc_id`` and a 0/1 column for each of ``categories``, in the
    order in which they are predicted.  A category is true from probability 0.5
    on.  A null text counts as empty.  Labels that are null or of unknown documents
    are not used; without any usable label nothing is toxic.
    """
    chain = trained(documents, labels, categories)
    names = ["doc_id", *(f"p_{c}" for c in categories), *categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[n for t in terms(text.as_py()) if (n := chain.vocabulary.get(t)) is not None]
                    for text in batch.column(1)]
            chances = chain.chances(rows) if chain.vocabulary else np.zeros((len(rows), len(categories)))
            columns = [batch.column(0), *map(pa.array, chances.T.copy()), *map(pa.array, (chances >= 0.5).T.copy())]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(["doc_id long", *(f"p_{c} double" for c in categories), *(f"{c} boolean" for c in categories)])
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, schema)
