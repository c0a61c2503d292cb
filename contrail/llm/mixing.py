"""Mixing text sources to target weights.

How much of each source the mix takes is fixed exactly: every source has its
documents in an order given by a hash, and the mix takes a whole number of passes
over them and then the beginning of one more.  What is taken lies in blocks of
neighbouring documents.  A splitting tree deals the blocks out to the output
shards: each node halves its shards and draws from a multivariate hypergeometric
distribution how many blocks of each source go left, as if all blocks had been
shuffled.  The blocks of a source, permuted, then fill its places, and each shard
is shuffled by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import let, settled, words

SEED = 17
#: Words of a block and of an output shard, about.
BLOCK_WORDS, SHARD_WORDS = 20_000, 4_000_000
#: Levels of the splitting tree after which its nodes are spread over all tasks again.
SPREAD_LEVELS = 6
#: What tells documents apart; rows equal in all of it are copies.
KEY = ("doc_id", "source", "size", "text_hash")


def keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with the columns of ``KEY`` that they lack; a null text has size 0."""
    return (documents.withColumn("size", F.size(words(F.col("text"))).cast("long"))
            .withColumn("text_hash", F.xxhash64("text")))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``(source, source_no, source_size, target)`` with the words to take of each source.

    Sources by code point, null last, have the ``weights`` in turn and share the
    size of all documents.  No target exceeds ``most`` times its source's size; the
    excess goes to the others by weight.  So a target is ``level * weight`` or its
    bound, and the level is found among the sources in order of bound per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("ratio", "source_no")
    weight = F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(F.col("source_no"), F.lit(len(weights))))
    shares = (sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
              .withColumn("source_no", F.row_number().over(by_name) - 1)
              .withColumn("weight", weight).withColumn("bound", most * F.col("source_size"))
              .withColumn("ratio", F.col("bound") / F.col("weight")))
    rest = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = shares.withColumn("level", level)
    reached = F.min_by(F.col("level"), F.when(F.col("ratio") >= F.col("level") * (1 - 1e-12), F.struct("ratio", "source_no")))
    return (levels.withColumn("level", reached.over(everyone))
            .withColumn("target", F.least("bound", F.col("level") * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


def running_start(rows: DataFrame, group: list[str], order: str, amount: str) -> DataFrame:
    """``rows`` with ``start``: the sum of ``amount`` over the rows of its ``group`` before it.

    ``order`` is a column of uniform hashes.  Sums are taken per value of the
    hash's first byte, of its first two bytes and then row by row, so a group of
    any size is spread over many tasks.
    """
    byte = lambda shift: F.shiftrightunsigned(order, shift).bitwiseAND(F.lit(255)).cast("int")
    rows = rows.withColumn("_one", byte(56)).withColumn("_two", byte(48))
    before = lambda keys, by: F.coalesce(F.sum("_sum").over(
        Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    two = rows.groupBy(*group, "_one", "_two").agg(F.sum(amount).alias("_sum"))
    one = (two.groupBy(*group, "_one").agg(F.sum("_sum").alias("_sum"))
           .select(*group, "_one", before(group, ["_one"]).alias("_base")))
    two = (two.withColumn("_within", before([*group, "_one"], ["_two"])).join(one, [*group, "_one"])
           .select(*group, "_one", "_two", (F.col("_base") + F.col("_within")).alias("_base")))
    ties = [c for c in ("doc_id", "size", "shard") if c in rows.columns]
    return (rows.withColumn("_sum", F.col(amount))
            .withColumn("_within", before([*group, "_one", "_two"], [order, *ties]))
            .join(two, [*group, "_one", "_two"]).withColumn("start", F.col("_base") + F.col("_within"))
            .drop("_one", "_two", "_sum", "_within", "_base"))


def hypergeometric(marked: Column, drawn: Column, total: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``total`` things are among ``drawn`` of them.

    ``chance`` (0 to 1) picks the outcome: outcomes from the most likely upward and
    then downward are passed until their probabilities, relative to the most
    likely's, reach that share of their sum.  Outcomes beyond twelve standard
    deviations have no weight in double precision.
    """
    def choose(k: Column, n: Column, rest: Column) -> Column:
        low, high = F.greatest(F.lit(0), n - rest), F.least(n, k)
        mode = F.greatest(low, F.least(high, F.floor((n + 1.0) * (k + 1.0) / (k + rest + 2.0)).cast("long")))
        reach = (12 * F.sqrt(F.least(n, k).cast("double")) + 12).cast("long")
        return let(F.struct(mode.alias("mode"), F.least(reach, high - mode).alias("up"),
                            F.least(reach, mode - low).alias("down")), lambda s: walk(k, n, rest, s))

    def walk(k: Column, n: Column, rest: Column, s: Column) -> Column:
        mode, up = s["mode"], s["up"]
        steps = F.sequence(F.lit(0).cast("long"), up + s["down"])
        outcome = lambda i: F.when(i <= up, mode + i).otherwise(mode - (i - up))
        # The probability of x + 1 over that of x.
        ratio = lambda x: ((k - x) * 1.0 * (n - x)) / ((x + 1.0) * (rest - n + x + 1.0))

        def weight(last: Column, i: Column) -> Column:
            return (F.when(i == 0, 1.0).when(i <= up, last * ratio(mode + i - 1))
                    .otherwise(F.when(i == up + 1, 1.0).otherwise(last) / ratio(mode - (i - up))))

        start = lambda: F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum"), F.lit(None).cast("long").alias("x"))
        passed = lambda aim: F.aggregate(steps, start(), lambda a, i: let(weight(a["last"], i), lambda w: F.struct(
            w.alias("last"), (a["sum"] + w).alias("sum"),
            F.coalesce(a["x"], F.when(a["sum"] + w >= aim, outcome(i))).alias("x"))))
        return let(passed(F.lit(float("inf")))["sum"], lambda whole: F.coalesce(passed(chance * whole)["x"], mode))

    return let(F.struct(marked.alias("k"), drawn.alias("n"), (total - marked).alias("rest")),
               lambda v: choose(v["k"], v["n"], v["rest"]))


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """``(source_no, shard, blocks)``: the ``blocks`` of each source dealt out to the shards."""
    counts = F.transform(F.array_sort(F.collect_list(F.struct("source_no", "blocks"))), lambda q: q["blocks"])
    nodes = quotas.agg(counts.alias("counts"), F.array_sort(F.collect_list("source_no")).alias("sources"))
    nodes = nodes.select("sources", "counts", F.lit(0).alias("first"), F.lit(shards).alias("width"))
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x)

    def left(counts: Column, first: Column, width: Column) -> Column:
        """Blocks of each source in the node's left half: the sources draw in turn."""
        start = lambda all_blocks: F.struct(
            F.array().cast("array<bigint>").alias("taken"), all_blocks.alias("total"),
            F.floor(all_blocks * F.floor(width / 2) / width).cast("long").alias("room"))
        chance = lambda i: (F.pmod(F.xxhash64(F.lit(SEED), first, width, i), F.lit(2**52)) + 0.5) / 2.0**52
        draw = lambda a, at: let(hypergeometric(at["n"], a["room"], a["total"], chance(at["i"])), lambda x: F.struct(
            F.concat(a["taken"], F.array(x)).alias("taken"), (a["total"] - at["n"]).alias("total"),
            (a["room"] - x).alias("room")))
        each = F.transform(counts, lambda n, i: F.struct(n.alias("n"), i.alias("i")))
        return let(total(counts), lambda t: F.aggregate(each, start(t), draw)["taken"])

    tasks = quotas.sparkSession.sparkContext.defaultParallelism
    for level in range(ceil(log2(shards)) if shards > 1 else 0):
        if level and level % SPREAD_LEVELS == 0:
            nodes = nodes.repartition(tasks, "first")
        half = F.floor(F.col("width") / 2).cast("int")
        children = let(left(F.col("counts"), F.col("first"), F.col("width")), lambda taken: F.array(
            F.struct(taken.alias("counts"), F.col("first").alias("first"), half.alias("width")),
            F.struct(F.zip_with("counts", taken, lambda n, x: n - x).alias("counts"),
                     (F.col("first") + half).alias("first"), (F.col("width") - half).alias("width"))))
        same = F.array(F.struct("counts", "first", "width"))
        nodes = (nodes.select("sources", F.explode(F.when(F.col("width") > 1, children).otherwise(same)).alias("node"))
                 .select("sources", "node.*"))
    cells = F.explode(F.arrays_zip("sources", "counts")).alias("cell")
    return (nodes.select(F.col("first").alias("shard"), cells)
            .select(F.col("cell.sources").alias("source_no"), "shard", F.col("cell.counts").alias("blocks")))


def mixed(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """What the mix takes: a row for each document and pass that takes words of it.

    ``sizes`` has the columns of ``KEY``.  The result adds ``copies`` (rows equal in
    the key), ``source_size``, ``target``, ``pass``, ``taken`` (the words taken of
    the copies together, from their beginning), ``shard`` and ``place`` (the order
    within the shard).  A document of which nothing is taken has one row with null
    ``pass``.  The result depends on the rows alone, not on their order.
    """
    documents = settled(sizes.groupBy(*KEY).agg(F.count("*").alias("copies")))
    targets = settled(source_targets(documents, weights, most))
    named = targets.withColumnRenamed("source", "_source")
    rows = (documents.join(named, documents["source"].eqNullSafe(named["_source"])).drop("_source")
            .withColumn("_all", F.col("size") * F.col("copies")).withColumn("_order", F.xxhash64(F.lit(SEED), "doc_id", "text_hash")))
    whole = F.round("target").cast("long")
    passes = F.sequence(F.lit(0), F.lit(most))
    part = lambda p: F.greatest(F.lit(0), F.least(F.col("_all"), whole - p * F.col("source_size") - F.col("start")))
    taken = F.filter(F.transform(passes, lambda p: F.struct(p.alias("pass"), part(p).alias("taken"))), lambda t: t["taken"] > 0)
    pieces = settled(running_start(rows, ["source_no"], "_order", "_all").withColumn("_taken", F.explode_outer(taken))
                     .select(*KEY, "copies", "source_no", "source_size", "target", "_taken.*",
                             F.floor(F.col("start") / BLOCK_WORDS).alias("block")))

    blocks = (pieces.where("taken > 0").select("source_no", "pass", "block").distinct()
              .withColumn("_order", F.xxhash64(F.lit(SEED), "source_no", "pass", "block")).withColumn("_one_block", F.lit(1)))
    total = pieces.agg(F.sum("taken")).first()[0] or 0
    cells = split_quotas(blocks.groupBy("source_no").agg(F.count("*").alias("blocks")), max(1, ceil(total / SHARD_WORDS)))
    cells = running_start(cells.where("blocks > 0").withColumn("_order", F.xxhash64(F.lit(SEED), "shard")), ["source_no"], "_order", "blocks")
    places = cells.select("source_no", "shard", F.explode(F.sequence("start", F.col("start") + F.col("blocks") - 1)).alias("start"))
    dealt = (running_start(blocks, ["source_no"], "_order", "_one_block").join(places, ["source_no", "start"])
             .select("source_no", "pass", "block", "shard"))
    return (pieces.join(dealt, ["source_no", "pass", "block"], "left")
            .withColumn("place", F.xxhash64(F.lit(SEED), "pass", "doc_id", "text_hash")).drop("source_no", "block"))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The texts of the mix with the columns of ``documents``, shard by shard.

    A document comes once for every pass that takes it.  The one document of a
    source at which its last pass ends keeps its first words only, and ``n_chars``
    follows.
    """
    names = ["_id", "_source", "_size", "_hash"]
    rows = documents.select(F.struct(*documents.columns).alias("_row"), "text", "doc_id", "source")
    rows = keyed(rows)
    taken = mixed(rows.select(*KEY), weights, most).where("taken > 0")
    taken = taken.select(*(F.col(k).alias(n) for k, n in zip(KEY, names, strict=True)), "shard", "place",
                         F.ceil(F.col("taken") / F.col("copies")).alias("taken"))
    same = reduce(Column.__and__, (rows[k].eqNullSafe(taken[n]) for k, n in zip(KEY, names, strict=True)))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)),
                                 F.lit(1), F.col("taken").cast("int")), "")
    text = F.when(F.col("taken") < F.col("size"), start).otherwise(F.col("text"))
    replaced = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return (rows.join(taken, same).withColumn("_text", text)
            .repartition("shard").sortWithinPartitions("shard", "place")
            .select(*(replaced.get(c, F.col(f"_row.`{c}`")).alias(c) for c in documents.columns)))
