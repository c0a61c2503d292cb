"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits one source rejects good text of another.  Here every
measure of a text is compared with how that measure is spread over the texts of
the same language and source.  The spread comes from a quantile sketch: counts of
texts in buckets whose bounds grow by a constant factor, so a quantile is found
within ``STEP``.  Sketches merge by adding counts, which gives the sketches of a
language and of the whole corpus without another look at the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import let, words

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Relative width of a sketch's buckets, and what is added so that zero has one.
STEP, ZERO = 0.02, 0.001
#: How many texts of its own a group needs to count as much as what surrounds it.
WEIGHT = 20
#: How many quartile distances beyond the quartiles a text may lie.
FENCE = 4.0
#: Per measure the least quartile distance, so that a source of uniform texts
#: does not reject a slightly different one.  ``FENCE`` times that of capitals is far
#: below 1, so that texts all in capitals are rejected; that of repeated words is the
#: base rule's 30 %, as good texts come close to it.
MEASURES = {"word_length": 0.5, "symbol_rate": 0.05, "line_rate": 0.02, "repeat_rate": 0.075, "capital_rate": 0.1}


def _repeated_words(found: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more."""
    def windows(hashes: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.when(F.size(hashes) > WINDOW, F.transform(
            at, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))).otherwise(
                F.array().cast("array<bigint>"))

    def repeated(pairs: Column) -> Column:
        """Starts of the repeated windows; equal windows are neighbours in ``pairs``."""
        same = lambda i, j: F.get(pairs, i)["h"].eqNullSafe(F.get(pairs, j)["h"])
        return F.sort_array(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: same(i, i - 1) | same(i, i + 1)),
            lambda i: F.get(pairs, i)["at"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def count(grams: Column) -> Column:
        pairs = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(
            let(pairs, lambda p: let(repeated(p), covered)))

    return let(F.transform(found, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), count))


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``SYMBOLS``), ``n_dup_lines`` (lines with a word that equal
    an earlier one), ``n_repeat_words`` (words in a window of eight words that
    occurs at least twice) and ``n_capitals`` (A-Z).

    A null text has no words.  Input columns with these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
    without = lambda kind: F.length(text) - F.length(F.regexp_replace(text, f"[{kind}]+", ""))
    found = let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    return (documents.drop(*names, "_words")
            .withColumn("_words", found)
            .withColumn("n_symbols", without(SYMBOLS).cast("long"))
            .withColumn("n_capitals", without("A-Z").cast("long"))
            .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumns({n: F.col("_words")[n] for n in ("n_words", "word_chars", "n_repeat_words")})
            .drop("_words"))


def _rates() -> dict[str, Column]:
    per = lambda x, y: F.coalesce(F.try_divide(F.col(x).cast("double"), F.col(y)), F.lit(0.0))
    return {"word_length": per("word_chars", "n_words"), "symbol_rate": per("n_symbols", "n_words"),
            "line_rate": per("n_dup_lines", "n_words"), "repeat_rate": per("n_repeat_words", "n_words"),
            "capital_rate": per("n_capitals", "word_chars")}


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def sketches(texts: DataFrame) -> DataFrame:
    """``(lang, source, measure, bucket, n)``: one mergeable sketch per language,
    source and measure of texts that pass the base rules."""
    # A filter on the measures would be moved below them and compute them again.
    passed = lambda v: F.when(~base_failed(), v)
    rates = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), passed(v).alias("value")) for m, v in _rates().items())))
    bucket = F.round(F.log(F.col("at.value") + ZERO) / F.log1p(F.lit(STEP))).cast("int")
    return (texts.select("lang", "source", rates.alias("at"))
            .groupBy("lang", "source", F.col("at.measure").alias("measure"), bucket.alias("bucket"))
            .agg(F.count("*").alias("n")).where("bucket is not null"))


def fences(counts: DataFrame) -> DataFrame:
    """``(lang, source, low, high)`` with the bounds of each measure by name.

    Bounds lie ``FENCE`` quartile distances outside the quartiles.  A language's
    are averaged with those of the corpus and a source's with the result, where n
    texts of its own weigh n to ``WEIGHT``: a small group follows the others and a
    large one itself, without a size at which its bounds jump.
    """
    levels = (["lang", "source"], ["lang"], [])

    def bounds(keys: list[str]) -> DataFrame:
        merged = counts.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
        all_of, upto = Window.partitionBy(*keys, "measure"), Window.partitionBy(*keys, "measure").orderBy("bucket")
        ranked = merged.select("*", F.sum("n").over(all_of).alias("total"), F.sum("n").over(upto).alias("rank"))
        value = lambda q: F.exp(F.min(F.when(F.col("rank") >= q * F.col("total"), F.col("bucket")))
                                * F.log1p(F.lit(STEP))) - ZERO
        least = reduce(lambda x, m: x.when(F.col("measure") == m, MEASURES[m]), MEASURES, F)
        quartiles = ranked.groupBy(*keys, "measure").agg(
            value(0.25).alias("q1"), value(0.75).alias("q3"), F.first("total").alias("total"))
        reach = FENCE * F.greatest(F.col("q3") - F.col("q1"), least)
        entry = F.struct("measure", F.struct((F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high")))
        return quartiles.groupBy(*keys).agg(
            F.first("total").alias(f"texts{len(keys)}"), F.map_from_entries(F.collect_list(entry)).alias(f"fence{len(keys)}"))

    own, by_lang, whole = map(bounds, levels)
    lang = by_lang.withColumnRenamed("lang", "_lang")

    def blended(own: str, texts: str, around: Column) -> Column:
        share = F.col(texts) / (F.col(texts) + WEIGHT)
        mean = lambda x, y: share * x + (1 - share) * y
        return F.transform_values(own, lambda m, at: F.struct(
            *(mean(at[side], around[m][side]).alias(side) for side in ("low", "high"))))

    return (own.join(lang, own["lang"].eqNullSafe(lang["_lang"]), "left").join(F.broadcast(whole))
            .withColumn("fence", blended("fence1", "texts1", F.col("fence0")))
            .select("lang", "source", blended("fence2", "texts2", F.col("fence")).alias("fence")))


def judged(texts: DataFrame, bounds: DataFrame) -> DataFrame:
    """``texts`` (measured) with ``base_failed`` and ``kept``.

    A text is kept when it passes the base rules and each measure lies within its
    group's bounds.  A group without any passing text has no bounds and no text
    to keep.
    """
    own = bounds.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("fence").alias("_fence"))
    joined = texts.join(own, texts["lang"].eqNullSafe(own["_lang"]) & texts["source"].eqNullSafe(own["_source"]), "left")
    inside = reduce(Column.__and__, (v.between(F.col("_fence")[m]["low"], F.col("_fence")[m]["high"])
                                     for m, v in _rates().items()))
    return (joined.withColumn("base_failed", base_failed())
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(False))))
            .drop("_lang", "_source", "_fence"))


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with their own columns.

    Texts are measured twice, for the sketches and for the verdict, which costs
    less than moving them.
    """
    # Measures take names of their own beside the documents' columns.
    narrow = documents.select(F.struct(*documents.columns).alias("_row"), "text", "lang", "source")
    texts = measured(narrow)
    return judged(texts, fences(sketches(texts))).where("kept").select("_row.*")
