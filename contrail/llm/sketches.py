"""Document fingerprints that estimate how much of one text another contains.

A sketch keeps every shingle hash below a fixed share of the hash range, so its
size follows the text's and a short text can be looked up in a very long one.
Of texts with n shingles, one in 2**n has no hash below the threshold and is not
found in a longer text: 2 % of those with six shingles, half of those with one.
The sketch of two texts together is the union of their sketches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE = 5
#: The share of all shingle hashes that a sketch keeps.
SHARE = 1 / 2


def _hashes(words: list[bytes]) -> np.ndarray:
    """The 32-bit hashes of all five-word shingles, in order; fewer words are one shingle."""
    if not words:
        return np.empty(0, dtype="<u4")
    grams = zip(*(words[i:] for i in range(SHINGLE)), strict=False) if len(words) >= SHINGLE else [words]
    return np.fromiter(map(xxhash.xxh32_intdigest, map(b" ".join, grams), repeat(0)), dtype="<u4")


def _below(hashes: np.ndarray) -> np.ndarray:
    kept = np.unique(hashes[hashes < SHARE * 2**32])
    return kept if len(kept) or not len(hashes) else hashes.min(keepdims=True)


def sketch(text: str | None) -> np.ndarray:
    """The sorted 32-bit hashes of a text's five-word shingles below the threshold.

    The smallest hash is always kept, so only a text without words has an empty
    sketch.  A text of fewer than five words is one shingle.
    """
    return _below(_hashes((text or "").encode("utf-8").split()))


def _hashes_after(words: list[bytes], other: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """The hashes of ``words``, those of a beginning shared with ``other`` taken from its ``hashes``."""
    same = [*map(eq, words, other), False].index(False)
    if same < SHINGLE:
        return _hashes(words)
    known = hashes[:same - SHINGLE + 1]
    return known if same == len(words) else np.append(known, _hashes(words[len(known):]))


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of two texts together."""
    both = np.union1d(one, other)
    below = both[both < SHARE * 2**32]
    return below if len(below) else both[:1]


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """The estimated share of the smaller text's shingles that the larger has.

    Two texts without words contain each other; otherwise such a text has
    nothing in common with any.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    return len(np.intersect1d(one, other, assume_unique=True)) / min(len(one), len(other))


def to_text(hashes: np.ndarray) -> str:
    """A sketch as hexadecimal digits, eight per hash in ascending order."""
    return hashes.astype(">u4").tobytes().hex()


def from_text(digits: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(digits), dtype=">u4").astype("<u4")


def fingerprinted(documents: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([to_text(sketch(t.as_py())) for t in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(compute, "doc_id long, fingerprint string"))


def compared(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``rows`` with sketches of the column ``text`` and how near the ``others`` are to it.

    Adds ``fingerprint`` and, for each other column of texts, ``<name>_fingerprint``
    and ``near_<name>`` (0 to 1, see :func:`containment`), replacing columns with
    these names.  The compared texts themselves are left out.  A null text counts as
    empty.  A text that the next row has again is sketched once, and so is a beginning that
    a text shares with the one before.
    """
    added = ["fingerprint", *(f"{o}_fingerprint" for o in others), *(f"near_{o}" for o in others)]
    texts = [text, *others]
    kept = [c for c in rows.columns if c not in {*texts, *added}]
    schema = T.StructType([*(rows.schema[c] for c in kept), *(
        T.StructField(n, T.DoubleType() if n.startswith("near_") else T.StringType()) for n in added)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list = [[], _hashes([])]  # words and hashes of the text sketched before

        @lru_cache(maxsize=len(texts))
        def known(text: str | None) -> np.ndarray:
            words = (text or "").encode("utf-8").split()
            last[:] = words, _hashes_after(words, *last)
            return _below(last[1])

        for batch in batches:
            found = []
            for values in zip(*(batch.column(t) for t in texts), strict=True):
                own, *rest = [known(v.as_py()) for v in values]
                found.append((*map(to_text, (own, *rest)), *(containment(own, r) for r in rest)))
            columns = list(zip(*found, strict=True)) or [()] * len(added)
            arrays = [pa.array(c, pa.float64() if n.startswith("near_") else pa.string()) for n, c in zip(added, columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *arrays], [*kept, *added])

    return rows.select(*kept, *(F.col(t).cast("string") for t in texts)).mapInArrow(compute, schema)
