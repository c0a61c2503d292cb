"""Collocations: phrases whose words stand together more often than apart.

Texts are read three times.  First all words and pairs of words are hashed and counted, then
longer phrases, but only if all pairs in them are frequent, so that rare ones, which are nearly
all, do not travel.  The frequent hashes go to the tasks as a bitmap of fixed size: a full
one lets rare phrases through, which costs time and changes nothing.  Last, the
frequent phrases are written out from where they stand, compared with all their
occurrences and counted again by their text, so equal hashes do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import settled, stored
from contrail.llm.rolling import Words, kinds, mixed, split_words, stretch_hashes

#: Phrases are cut at these characters, and into words at blanks and tabs.
TABLE = kinds(b" \t", b".,;:!?\n\v\f\r")
#: Bytes with A-Z lower-cased.
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
LONGEST = 4
#: Least number of occurrences of a phrase.
LEAST = 30
#: A phrase is left out when a longer one has at least this share (in percent) of its occurrences.
WITHIN = 80
#: Phrases listed for each language.
BEST = 2_000
#: Bits of a hash that travel with its count.
HASH = (1 << 40) - 1
#: Bits of the bitmap of frequent hashes (16 MB).
BITS = 1 << 27
#: Bits of one row of it, as Spark's bitmap functions have it.
ROW = 1 << 15
#: Phrases that a task counts before it passes them on.
BLOCK = 1 << 21


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
                            F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))


def _phrases(words: Words, hashes: np.ndarray, langs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``length`` words start, and their hashes, which differ between languages."""
    start = np.arange(len(hashes) - length + 1)
    start = start[words.piece[start] == words.piece[start + length - 1]]
    return start, mixed(stretch_hashes(hashes, start, start + length) ^ langs[words.text[start]] + np.uint64(length))


def _among(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = (hashes % np.uint64(BITS)).astype(np.int64)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, np.ndarray, pa.Array]]:
    """Words, their hashes, a hash of each text's language, and the languages."""
    for batch in batches:
        langs = np.array([xxhash.xxh64_intdigest(x.as_py()) for x in batch.column(1)], dtype=np.uint64)
        for words in split_words(batch.column(0), TABLE):
            if len(words.start):
                words.data = LOWER[words.data]
                yield words, words.hashes(), langs, batch.column(1)


def _frequent(texts: DataFrame, lengths: Sequence[int], part: int = 0, bitmap: np.ndarray | None = None) -> DataFrame:
    """``(hash)`` of the phrases of these lengths that stand at least ``LEAST`` times.

    With a ``bitmap`` of frequent phrases of ``part`` words, others are not counted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            hashes, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

        for words, hashes, langs, _ in _read(batches):
            if bitmap is not None:
                start, parts = _phrases(words, hashes, langs, part)
                known = np.zeros(len(hashes) + 1, dtype=np.int64)
                known[start + 1] = _among(parts, bitmap)
                np.cumsum(known, out=known)
            for length in lengths:
                start, found = _phrases(words, hashes, langs, length)
                if bitmap is not None:
                    n = length - part + 1
                    found = found[known[start + n] - known[start] == n]
                waiting.append(found & np.uint64(HASH))
                size += len(found)
            if size > BLOCK:
                yield counted()
                waiting, size = [], 0
        if waiting:
            yield counted()

    return (texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST).select("hash"))


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bit for each of the hashes; its size does not depend on their number."""
    place = F.col("hash").bitwiseAND(BITS - 1)
    rows = (hashes.groupBy(F.floor(place / ROW).cast("int").alias("row"))
            .agg(F.bitmap_construct_agg(place % ROW).alias("bits")).collect())
    bitmap = np.zeros((BITS // ROW, ROW // 8), dtype=np.uint8)
    for r in rows:
        bitmap[r["row"]] = np.frombuffer(r["bits"], dtype=np.uint8)
    return bitmap.ravel()


def _exact_numbers(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A number for each word, equal for equal words only."""
    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    length, other = words.end - words.start, first[number]
    if np.array_equal(length, length[other]):
        shift = np.repeat(words.start[other] - words.start, length)
        own = np.repeat(words.start - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(len(shift))
        if np.array_equal(words.data[own], words.data[own + shift]):
            return number
    numbers: dict[bytes, int] = {}  # two words share a hash
    return np.array([numbers.setdefault(words.word(i), len(numbers)) for i in range(len(hashes))])


def _occurrences(start: np.ndarray, found: np.ndarray, numbers: np.ndarray, langs: np.ndarray,
                 length: int) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different phrase, and how often it occurs."""
    _, first, group, n = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
    phrases = np.column_stack([langs, *(numbers[start + k] for k in range(length))])
    if not np.array_equal(phrases, phrases[first[group]]):  # two phrases share a hash
        _, first, n = np.unique(phrases, axis=0, return_index=True, return_counts=True)
    return start[first], n


def frequent_phrases(documents: DataFrame) -> DataFrame:
    """``(lang, words, phrase, n)``: all phrases of up to four words that stand at least 30 times.

    The row with 0 words has the number of all words of a language.
    """
    texts = _texts(documents)
    short = settled(_frequent(texts, [1, 2]))
    longer = _frequent(texts, range(3, LONGEST + 1), 2, _bitmap(short))
    bitmap = _bitmap(short.union(longer))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, hashes, langs, names in _read(batches):
            numbers = _exact_numbers(words, hashes)
            lang_numbers = np.unique(langs, return_inverse=True)[1]
            totals = np.bincount(words.text, minlength=len(names))
            texts = np.flatnonzero(totals)
            rows = [(names.take(pa.array(texts)), np.zeros(len(texts), np.int32), [b""] * len(texts), totals[texts])]
            for length in range(1, LONGEST + 1):
                start, found = _phrases(words, hashes, langs, length)
                kept = _among(found, bitmap)
                if kept.any():
                    start = start[kept]
                    at, n = _occurrences(start, found[kept], numbers, lang_numbers[words.text[start]], length)
                    rows.append((names.take(pa.array(words.text[at])), np.full(len(at), length, np.int32),
                                 [b" ".join(map(words.word, range(i, i + length))) for i in at.tolist()], n))
            for lang, length, phrase, n in rows:
                yield pa.RecordBatch.from_arrays([lang, pa.array(length), pa.array(phrase, pa.binary()), pa.array(n, pa.int64())],
                                                 ["lang", "words", "phrase", "n"])

    return (texts.mapInArrow(write, "lang string, words int, phrase binary, n long")
            .groupBy("lang", "words", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
            .where((F.col("words") == 0) | (F.col("n") >= LEAST)))


def _part(first: int | str, length: int | str) -> Column:
    """Some of the words of ``phrase``."""
    return F.expr(f"array_join(slice(split(phrase, ' ', -1), {first}, {length}), ' ')")


def collocations(documents: DataFrame) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the best phrases of each language.

    Words are runs of characters between blanks and tabs, with A-Z lower-cased; phrases
    have two to four and never reach across ``.,;:!?`` or a line end.  ``a`` counts the
    phrase, ``l`` and ``r`` its two parts at the cut that fits it worst, and ``score``
    is 2,000,000 ``a / (l + r)``.  ``n`` counts all words of the language.  A phrase that
    mostly stands inside a longer one is left out.  Null texts are empty, a null language is
    ``und``; languages without a frequent phrase have no rows.
    """
    found = stored(frequent_phrases(documents))
    counted = found.where("words > 0").select("lang", "phrase", "n")
    longer = found.where("words > 1")
    cuts = longer.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": _part(1, "k"), "right": _part("k + 1", "words - k")})
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    scored = (cuts.withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inside = longer.where("words > 2").select("lang", "phrase", "words", "n", F.explode(F.expr("sequence(2, words - 1)")).alias("length"))
    inside = inside.select("lang", "phrase", "n", "length", F.explode(F.expr("sequence(1, words - length + 1)")).alias("first"))
    inside = inside.select("lang", _part("first", "length").alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < WITHIN * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = found.where("words = 0").select("lang", F.col("n"))
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= BEST).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
