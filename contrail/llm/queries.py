"""The text operators applied to a folder of tables, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import divergence, mixing, packing, passages, phrases, pii, quality, simhash, toxicity, trusted, urls
from contrail.llm.common import settled
from contrail.sources.tables import read_table

#: Address rules of the page filter.
PAGE_RULES = (
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    texts = settled(quality.measured(documents).drop("text"))
    return quality.judged(texts, quality.fences(quality.sketches(texts))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_capitals", "lang", "source")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of low quality and, given that, of toxicity."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.classified(read_table(spark, tables_dir, "documents"), labels, ["low_quality", "toxic"])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages that documents share, and which occurrences to remove."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and into which output shards."""
    documents = mixing.keyed(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    taken = mixing.mixed(documents.select(*mixing.KEY)).groupBy(*mixing.KEY, "copies", "source_size", "target").agg(
        # Words count once they have a shard.
        F.coalesce(F.sum(F.when(F.col("shard").isNotNull(), F.col("taken"))), F.lit(0)).alias("taken"),
        F.array_sort(F.collect_set("shard")).alias("shards"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", "size", "source_size", "target",
        # Equal rows share their words; the first ones take the remainder.
        (F.floor(F.col("taken") / F.col("copies")) + (F.col("_copy") <= F.col("taken") % F.col("copies")).cast("long")).alias("taken"),
        "source", "shards")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token ids lie in sequences of 2048 tokens."""
    return packing.packed(read_table(spark, tables_dir, "documents"), ids=False)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the exact kinds and all spans."""
    found = pii.personal_spans(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in pii.EXACT),
                        F.sha2(listed("exact"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judged(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being good, learned from documents labelled good and unlabelled ones.

    A fifth of the documents, by a checksum of the id, takes no part in learning.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    good = read_table(spark, tables_dir, "labels").where(~held_out & (F.col("quality") == 1)).select("doc_id")
    return trusted.scored(documents, good, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one apart."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents").select("text", "lang", "source"))
