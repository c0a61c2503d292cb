"""Filtering web addresses with rules and a character language model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import let, settled

#: Characters that the model tells apart; all others are one more, and one stands
#: for the start of an address.
LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789/.-"
SIZE = len(LETTERS) + 2
#: Longest run of characters that is counted: the table has at most SIZE**ORDER rows.
ORDER = 4
#: Weight of the shorter context's estimate, in characters seen.
SMOOTHING = 4.0
#: One in so many ruled addresses sets the threshold instead of the counts.
HELD_OUT = 5


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the paths that start with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str

    def name(self) -> str:
        return self.host + self.path


def parts(url: Column) -> dict[str, Column]:
    """``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    low = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return {"host": F.coalesce(low, F.lit("")), "path": F.coalesce(path, F.lit(""))}


def ruled(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    return F.coalesce(*(F.when(fits(r), F.struct(F.lit(r.name()).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in sorted(rules, key=lambda r: (-len(r.name()), r.name()))),
                      F.lit(None).cast("struct<rule: string, verdict: string>"))


def _runs(address: Column) -> Column:
    """Each character with the ``ORDER`` - 1 before it, as one number per place."""
    codes = F.transform(F.split(address, ""), lambda c: F.when(c == "", 0).otherwise(
        F.coalesce(F.nullif(F.instr(F.lit(LETTERS), c), F.lit(0)), F.lit(SIZE - 1))))
    run = lambda c, i: sum((F.coalesce(F.get(c, i - k), F.lit(0)) * SIZE**k for k in range(1, ORDER)), F.get(c, i))
    return let(F.filter(codes, lambda c: c > 0), lambda c: F.transform(c, lambda _, i: run(c, i).cast("int")))


def ratios(counts: DataFrame) -> DataFrame:
    """``(run, ratio)``: how much likelier the last character of a run is, after the
    others, in accepted addresses than in rejected ones (logarithm).

    ``counts`` has ``run``, ``allow`` and ``block``.  The estimate after a longer
    context is mixed with that after the next shorter one; a context never seen
    leaves the shorter one's.
    """
    table = counts
    for length in range(1, ORDER + 1):
        end, context = F.col("run") % SIZE**length, F.floor(F.col("run") % SIZE**length / SIZE)
        for name, key in (("run", end), ("context", context)):
            sums = counts.groupBy(key.alias(f"_{name}")).agg(*(F.sum(v).alias(f"_{name}_{v}") for v in ("allow", "block")))
            table = table.withColumn("_key", key).join(sums, F.col("_key") == F.col(f"_{name}")).drop("_key", f"_{name}")
        for v in ("allow", "block"):
            shorter = F.col(f"p_{v}") if length > 1 else F.lit(1 / SIZE)
            table = table.withColumn(f"p_{v}", (F.col(f"_run_{v}") + SMOOTHING * shorter) / (F.col(f"_context_{v}") + SMOOTHING))
        table = table.drop(*(f"_{n}_{v}" for n in ("run", "context") for v in ("allow", "block")))
    return table.select("run", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def judged(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides.  For all other addresses two models of
    characters after up to three others, one of the distinct addresses that the
    rules allow and one of those they block, give ``score``: the difference of the
    log-likelihoods per character.  ``verdict`` is ``allow`` from a threshold on, the
    one that parts held-out ruled addresses best (equal weight for both kinds).
    Without both kinds, and for an empty address, it is ``allow``.
    """
    at = F.col("host"), F.col("path")
    urls = pages.select("url").distinct().withColumns(parts(F.col("url"))).withColumn("_ruled", ruled(*at, rules))
    urls = settled(urls.select("url", "host", "path", "_ruled.*"))
    addresses = urls.select(F.concat("host", "path").alias("address"), "verdict").distinct()
    held_out = F.col("verdict").isNotNull() & (F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0)
    runs = addresses.select("address", "verdict", held_out.alias("held_out"), F.explode(_runs(F.col("address"))).alias("run"))
    counted = lambda v: F.count_if((F.col("verdict") == v) & ~F.col("held_out"))
    model = settled(ratios(settled(runs.groupBy("run").agg(counted("allow").alias("allow"), counted("block").alias("block")))))
    # At most SIZE ** ORDER rows of two numbers, whatever the number of addresses.
    scores = settled(runs.join(F.broadcast(model), "run").groupBy("address", "verdict", "held_out")
                     .agg(F.avg("ratio").alias("score")))

    bins = (scores.where("held_out").groupBy(F.floor(F.col("score") * 100).alias("bin"))
            .agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")))
    upto, everyone = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda v: F.try_divide(F.coalesce(F.sum(v).over(upto), F.lit(0)), F.sum(v).over(everyone))
    gain = bins.select("bin", (share("block") - share("allow")).alias("gain"))
    threshold = gain.agg((F.max_by("bin", F.struct("gain", -F.col("bin"))) / 100).alias("threshold"), F.max("gain").alias("gain"))

    judged_urls = (urls.withColumn("address", F.concat("host", "path"))
                   .join(scores.select("address", "score").distinct(), "address", "left").join(F.broadcast(threshold))
                   .withColumn("verdict", F.coalesce("verdict", F.when(
                       F.col("gain").isNotNull() & (F.col("score") < F.col("threshold")), "block").otherwise("allow")))
                   .select(F.col("url").alias("_url"), "host", "path", "rule", "verdict", "score"))
    rest = pages.drop("host", "path", "rule", "verdict", "score")
    return rest.join(judged_urls, rest["url"].eqNullSafe(judged_urls["_url"])).drop("_url")
