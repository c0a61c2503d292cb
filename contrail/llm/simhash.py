"""Near-duplicate documents by the bits of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import settled
from contrail.llm.graph import components
from contrail.llm.nearby import bucket_links

SEED = 42
#: Shingles whose bits are counted at once.
CHUNK = 8_192


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text as a signed number.

    Words are lower-cased (A-Z) and joined by one space to shingles of
    ``shingle`` words; a shorter text is one shingle, and no words give zero.  A
    bit is set when it is set in more than half of the shingles' XXH64 hashes.
    """
    # bytes.split() and bytes.lower() treat ASCII only, as the words are defined.
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    if len(found) < shingle:
        found = [b" ".join(found)]
        shingle = 1
    total, votes = len(found) - shingle + 1, np.zeros(64, dtype=np.int64)
    grams = map(b" ".join, zip(*(found[i:] for i in range(shingle)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, grams, repeat(SEED))
    for start in range(0, total, CHUNK):
        part = np.fromiter(hashes, dtype="<u8", count=min(CHUNK, total - start))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, digest, fingerprint)`` of every row; a null text counts as empty.

    ``digest`` tells texts with the same or no ``doc_id`` apart.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints, pa.int64())], ["doc_id", "digest", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("long"), _digest(), F.col("text").cast("string"))
            .mapInArrow(compute, "doc_id long, digest string, fingerprint long"))


def _digest() -> Column:
    return F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("digest")


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all ``fingerprint`` values within ``distance`` bits.

    Each fingerprint is mapped to the bit counts of its 32 two-bit segments.  The
    Manhattan distance of two such vectors never exceeds the number of differing
    bits.  The segments form ``distance + 3`` axes, so vectors within that
    distance agree fully on at least three axes: they share a grid cell made of
    three axes' counts.  Only rows of a cell are compared, by their exact bits.
    """
    axes = distance + 3
    masks = []
    for chosen in combinations(range(axes), 3):
        mask = sum(3 << 2 * s for s in range(32) if s % axes in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    one = F.col("fingerprint")
    low = one.bitwiseAND(F.lit(0x5555555555555555))
    high = F.shiftrightunsigned(one, 1).bitwiseAND(F.lit(0x5555555555555555))
    # Each two-bit segment's bit count (0 to 2) in place of the segment.
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    cells = F.array(*(F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    rows = (prints.select("fingerprint").distinct().select(one.alias("node"), counts.alias("counts"))
            .select(F.explode(cells).alias("bucket"), "node"))
    # Unsigned, as the count of a negative number is that of its absolute value.
    return bucket_links(rows, None, lambda x, y: np.bitwise_count((x ^ y).view(np.uint64)) <= distance)


def _rooted(prints: DataFrame, distance: int, first: Column) -> DataFrame:
    """``(fingerprint, first, root)``: each fingerprint's least ``first`` and its group."""
    groups = components(near_links(prints, distance)).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    own = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    return own.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_groups(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable, the document's own
    included.  Repeated rows come back repeated, and documents without words
    share the zero fingerprint.  Rows without a ``doc_id`` keep a null id and
    never give their group its name.
    """
    prints = settled(fingerprints(documents, shingle).drop("digest"))
    rooted = _rooted(prints, distance, F.col("doc_id"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    names = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_groups(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: its smallest ``doc_id``.

    Rows without an id come after all others, and texts with the same or no id
    are ordered by their digests.  Different texts under one id are different
    documents; rows with the same id and text are copies and count once.
    """
    prints = settled(fingerprints(documents, shingle))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    firsts = _rooted(prints, distance, order).groupBy("root").agg(F.min("first").alias("first"))
    key = lambda doc_id, digest: F.concat_ws(" ", doc_id, digest).alias("_document")
    # Whole rows travel as one column, so none of theirs can clash with the key.
    return (documents.select(key(F.col("doc_id").cast("long"), _digest()), F.struct(*documents.columns).alias("_row"))
            .join(firsts.select(key(F.col("first.doc_id"), F.col("first.digest"))), "_document", "left_semi")
            .dropDuplicates(["_document"]).select("_row.*"))
