"""Repeatable train/test assignment by key, and label-mix checks.

The split is a pure function of the flight key (an md5 bucket), so it needs
no shuffle, no sort and no stored state, and it is the same on every run,
partitioning and engine.  A random split would change with partitioning and
could put two deliveries of one flight on different sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import keyed_bucket
from contrail.schema import TARGETS, Target

DEFAULT_SEED = 42
DEFAULT_CUT = 7000
BUCKETS = 10000


def is_train(bucket: Column, cut: int = DEFAULT_CUT) -> Column:
    return bucket < F.lit(cut)


def with_split(df: DataFrame, key: str = "FLIGHT_ID", seed: int = DEFAULT_SEED,
               cut: int = DEFAULT_CUT) -> DataFrame:
    """Add ``bucket`` and ``is_train`` (bucket < cut, about cut/10000 of keys)."""
    return (df.withColumn("bucket", keyed_bucket(F.col(key), seed, BUCKETS))
              .withColumn("is_train", is_train(F.col("bucket"), cut)))


def split_assignment(records: DataFrame, seed: int = DEFAULT_SEED, cut: int = DEFAULT_CUT) -> DataFrame:
    """One row per distinct flight with its bucket and side."""
    return with_split(records.select("FLIGHT_ID").distinct(), "FLIGHT_ID", seed, cut) \
        .select("FLIGHT_ID", "bucket", "is_train")


def train_test(df: DataFrame, key: str = "FLIGHT_ID", seed: int = DEFAULT_SEED,
               cut: int = DEFAULT_CUT) -> tuple[DataFrame, DataFrame]:
    """The training and test rows of ``df`` (two filters over one projection)."""
    b = keyed_bucket(F.col(key), seed, BUCKETS)
    return df.where(b < F.lit(cut)), df.where(b >= F.lit(cut))


def usable_condition(target: Target) -> Column:
    """Formula columns all non-null and the label 0 or 1."""
    cond = F.col(target.column).isin(0, 1)
    for c in target.formula.terms:
        cond = cond & F.col(c).isNotNull()
    return F.coalesce(cond, F.lit(False))


def usable_rows(current: DataFrame, target: Target) -> DataFrame:
    return current.where(usable_condition(target))


def split_balance(current: DataFrame, seed: int = DEFAULT_SEED, cut: int = DEFAULT_CUT) -> DataFrame:
    """Usable rows and label-1 share on each side of the split, per target.

    One pass over the current table computes the counts of all targets.
    """
    train = is_train(keyed_bucket(F.col("FLIGHT_ID"), seed, BUCKETS), cut)
    aggs = []
    for i, t in enumerate(TARGETS):
        ok = usable_condition(t)
        y1 = F.col(t.column) == 1
        aggs += [
            F.count(F.when(ok & train, 1)).alias(f"n_train_{i}"),
            F.count(F.when(ok & ~train, 1)).alias(f"n_test_{i}"),
            F.count(F.when(ok & train & y1, 1)).alias(f"p_train_{i}"),
            F.count(F.when(ok & ~train & y1, 1)).alias(f"p_test_{i}"),
        ]
    wide = current.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(t.column).alias("target"),
                 *[F.col(f"{n}_{i}").alias(n) for n in ("n_train", "n_test", "p_train", "p_test")])
        for i, t in enumerate(TARGETS)
    ])

    def rate(p: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(p).cast("double") / F.col(n).cast("double"))

    return wide.select(F.inline(rows)).select(
        "target",
        F.col("n_train").cast("bigint"),
        F.col("n_test").cast("bigint"),
        rate("p_train", "n_train").alias("train_rate"),
        rate("p_test", "n_test").alias("test_rate"),
    )


def class_balance(current: DataFrame) -> DataFrame:
    """Row count and share of each value of each target label (null included).

    The labels are unpivoted into one (target, label) column pair and counted
    in one aggregate; the total is a window over the tiny result.
    """
    stacked = current.select(F.explode(F.array(*[
        F.struct(F.lit(t.column).alias("target"), F.col(t.column).cast("int").alias("label"))
        for t in TARGETS
    ])).alias("s")).select("s.target", "s.label")
    counts = stacked.groupBy("target", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("target"))
    return counts.select("target", "label", "n_rows",
                         (F.col("n_rows").cast("double") / total.cast("double")).alias("share"))


_CURRENT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY FLIGHT_ID ORDER BY INGESTED_AT DESC) AS rn
  FROM flight_records) WHERE rn = 1
"""
_BUCKET = ("CAST(CAST(('0x' || substr(md5('42:' || CAST(FLIGHT_ID AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 "
           "AS INTEGER)")

TRAIN_TEST_SPLIT_SQL = f"""
SELECT FLIGHT_ID, {_BUCKET} AS bucket, {_BUCKET} < 7000 AS is_train
FROM (SELECT DISTINCT FLIGHT_ID FROM flight_records)
"""

_USABLE = {
    "CANCELLED": "AIRLINE IS NOT NULL AND FLIGHT_NUMBER IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL "
                 "AND SCHEDULED_DEPARTURE IS NOT NULL AND DISTANCE IS NOT NULL AND CANCELLED IN (0, 1)",
    "DEPARTURE_DELAY_INDEX": "AIRLINE IS NOT NULL AND FLIGHT_NUMBER IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL "
                             "AND SCHEDULED_DEPARTURE IS NOT NULL AND DEPARTURE_DELAY_INDEX IN (0, 1)",
    "ARRIVAL_DELAY_INDEX": "AIRLINE IS NOT NULL AND FLIGHT_NUMBER IS NOT NULL AND ORIGIN_AIRPORT IS NOT NULL "
                           "AND SCHEDULED_ARRIVAL IS NOT NULL AND ARRIVAL_DELAY_INDEX IN (0, 1)",
}

SPLIT_BALANCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS target,
  CAST(count(*) FILTER (WHERE {_BUCKET} < 7000) AS BIGINT) AS n_train,
  CAST(count(*) FILTER (WHERE {_BUCKET} >= 7000) AS BIGINT) AS n_test,
  CASE WHEN count(*) FILTER (WHERE {_BUCKET} < 7000) > 0 THEN
    CAST(count(*) FILTER (WHERE {_BUCKET} < 7000 AND {t} = 1) AS DOUBLE)
    / CAST(count(*) FILTER (WHERE {_BUCKET} < 7000) AS DOUBLE) END AS train_rate,
  CASE WHEN count(*) FILTER (WHERE {_BUCKET} >= 7000) > 0 THEN
    CAST(count(*) FILTER (WHERE {_BUCKET} >= 7000 AND {t} = 1) AS DOUBLE)
    / CAST(count(*) FILTER (WHERE {_BUCKET} >= 7000) AS DOUBLE) END AS test_rate
FROM ({_CURRENT}) WHERE {cond}"""
    for t, cond in _USABLE.items())

CLASS_BALANCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS target, CAST({t} AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM ({_CURRENT}) GROUP BY {t}"""
    for t in _USABLE)
