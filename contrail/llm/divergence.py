"""How the sources of a language differ in the words they use.

Texts are read once.  A task keeps postings, which say how often a term stands in a source and
in how many documents, until its memory is full, and then passes them on as a run in the order
of the terms.  Each shard of terms merges its runs and adds them up.  Distances between sources follow from
the terms that at least one of them has: all others add the same to a pair.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import settled, stored

#: Letters and all characters beyond ASCII make terms; only A-Z are lower-cased.
TERMS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
#: Documents of a language that a term must stand in.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
BEST = 10
#: Postings that a task keeps in memory.
BLOCK = 500_000
#: Documents between two looks at the number of postings.
STEP = 256
SCALE = 1_000_000_000
RUN = ["lang", "term", "source", "n", "documents"]


def _run(block: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """The postings of a block in the order of language, term and source."""
    rows = sorted((lang, term, source, n, documents[term]) for (lang, source), (counts, documents) in block.items()
                  for term, n in counts.items())
    if rows:
        kinds = (pa.string(), pa.binary(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], RUN)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = defaultdict(lambda: (Counter(), Counter()))
    for batch in batches:
        for i, (text, lang, source) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            terms = text.translate(TERMS).split()
            counts, documents = block[lang, source]
            counts.update(terms)
            documents.update(set(terms))
            if i % STEP == 0 and sum(len(c) for c, _ in block.values()) > BLOCK:
                yield from _run(block)
                block.clear()
    yield from _run(block)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per term from the merged runs of a shard, with what each source has of it."""
    rest: list[pa.RecordBatch] = []

    def changes(table: pa.Table, names: list[str]) -> np.ndarray:
        """Where rows start that differ from the one before."""
        new = np.zeros(len(table), dtype=bool)
        for name in names:
            column = table.column(name).combine_chunks()
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        new[:1] = True
        return np.flatnonzero(new)

    def added(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        first, terms = changes(table, ["lang", "term", "source"]), changes(table, ["lang", "term"])
        n, documents = table.column("n").to_numpy(), table.column("documents").to_numpy()
        offsets = pa.array(np.append(np.searchsorted(first, terms), len(first)), pa.int32())
        sources = table.column("source").combine_chunks().take(pa.array(first))
        return pa.RecordBatch.from_arrays(
            [table.column("lang").combine_chunks().take(pa.array(terms)), table.column("term").combine_chunks().take(pa.array(terms)),
             pa.ListArray.from_arrays(offsets, sources), pa.ListArray.from_arrays(offsets, pa.array(np.add.reduceat(n, first))),
             pa.array(np.add.reduceat(n, terms)), pa.array(np.add.reduceat(documents, terms))],
            ["lang", "term", "sources", "counts", "n", "documents"])

    for batch in batches:
        if not batch.num_rows:
            continue
        last = changes(pa.Table.from_batches([batch]), ["lang", "term"])[-1]
        if last:  # the last term may go on in the next batch
            yield added([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield added(rest)


def term_frequencies(documents: DataFrame) -> DataFrame:
    """``(lang, term, sources, counts, n, documents)``: where each term stands and how often.

    ``counts`` belong to ``sources``; ``n`` is their sum.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    runs = documents.select(text("text").cast("binary").alias("text"), text("lang").alias("lang"), text("source").alias("source")) \
        .mapInArrow(_index, "lang string, term binary, source string, n long, documents long")
    return (runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
            .mapInArrow(_merge, "lang string, term binary, sources array<string>, counts array<long>, n long, documents long")
            .withColumn("term", F.col("term").cast("string")))


def _share(count: Column | str, total: str) -> Column:
    """The smoothed share of a term, in billionths; exact, as the product may pass 64 bits."""
    count = F.col(count) if isinstance(count, str) else count
    product = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", product, F.col(total) + 2 * F.col("terms")) + 1


def _distance(p: Column | str, q: Column | str) -> Column:
    """``(p - q)**2 / (p + q)``, rounded down."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that both sources of a pair have add to their distance, beside what each alone does."""
    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for batch in batches:
        lists = batch.column(0)
        term = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        fields = lists.flatten()
        source, p, none = (fields.field(k).to_numpy() for k in range(3))
        known, number = np.unique(source, return_inverse=True)
        sums = np.zeros(len(known) ** 2, dtype=np.int64)
        left, step = np.arange(len(term)), 1
        while True:
            left = left[left + step < len(term)]
            left = left[term[left] == term[left + step]]
            if not len(left):
                break
            a, b = left, left + step
            np.add.at(sums, np.minimum(number[a], number[b]) * len(known) + np.maximum(number[a], number[b]),
                      distance(p[a], p[b]) - distance(p[a], none[b]) - distance(none[a], p[b]) + distance(none[a], none[b]))
            step += 1
        pairs = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(known[pairs // max(len(known), 1)]), pa.array(known[pairs % max(len(known), 1)]),
                                          pa.array(sums[pairs])], ["a", "b", "value"])


def source_divergence(documents: DataFrame) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how sources differ from each other and from their language.

    Part ``pair`` has the distance of each source to every other one of its language; part
    ``term`` has the ten terms that set it apart most from the language as a whole.  Terms count
    when they stand in at least ten documents of the language.  Null texts, languages and
    sources are empty; a source without terms still has its pairs.
    """
    group = ["lang", "source"]
    terms = stored(term_frequencies(documents).where(F.col("documents") >= LEAST_DOCUMENTS))
    postings = terms.select("lang", "term", "n", F.explode(F.arrays_zip("sources", "counts")).alias("x")).select(
        "lang", "term", "n", F.col("x.sources").alias("source"), F.col("x.counts").alias("count"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_words"))
    every = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in group)).distinct()
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    groups = settled(
        every.join(postings.groupBy(*group).agg(F.sum("count").alias("words")), group, "left").join(langs, "lang", "left")
        .select(*group, zero("words"), zero("terms"), zero("lang_words")).withColumn("number", F.monotonically_increasing_id())
        .withColumn("none", F.when(F.col("terms") > 0, _share(F.lit(0), "words"))))
    rated = stored(postings.join(groups, group).select(*group, "number", "term", _share("count", "words").alias("p"), "none",
                                                       _share("n", "lang_words").alias("q")))

    best = lambda item: Window.partitionBy(*group).orderBy(F.desc("value"), item)
    apart = (rated.where("p > q").select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))
             .withColumn("rank", F.row_number().over(best("item"))).where(F.col("rank") <= BEST))

    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("none").alias("other_none"))
    pairs = groups.join(other, "lang").where("source <> item").withColumnRenamed("number", "a")
    # Terms that only one source of a pair has count by their share, of which there are few different ones.
    shares = rated.groupBy("lang", F.col("number").alias("a"), "none", "p").agg(F.count("*").alias("n"))
    alone = (shares.join(other, "lang").where("a <> b")
             .groupBy("a", "b").agg(F.sum(F.col("n") * (_distance("p", "other_none") - _distance("none", "other_none"))).alias("value")))
    both = (rated.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p", "none")).alias("found")).where(F.size("found") > 1)
            .select("found").mapInArrow(_pair_corrections, "a long, b long, value long"))
    parts = alone.union(both)
    corrections = parts.union(parts.select("b", "a", "value")).groupBy("a", "b").agg(F.sum("value").alias("correction"))
    base = F.coalesce(F.col("terms") * _distance("none", "other_none"), F.lit(0))
    apart_pairs = (pairs.join(corrections, ["a", "b"], "left")
                   .select(*group, F.lit("pair").alias("part"), "item", (base + F.coalesce("correction", F.lit(0))).alias("value"))
                   .withColumn("rank", F.row_number().over(best("item"))))
    return apart_pairs.union(apart)
