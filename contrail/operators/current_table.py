"""A stored table with one current row per key, merged batch by batch.

Rows lie in buckets by key, whose number doubles as the table grows.  A merge
rewrites only the buckets that new rows fall into (all of them when their number
grows), once, in a folder of its own, and then writes a manifest that says where
each bucket's rows are.  Readers follow the newest complete manifest, so a merge
that stops anywhere leaves the table as it was, and running it again gives the same
rows.  Earlier folders stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.deliveries import latest_per_key
from contrail.session import complete_folders

#: Rows of a bucket, about; a table with more has more buckets.
BUCKET_ROWS = 1_000_000
#: The most buckets of a table.  Beyond that they grow, and each is written by several tasks.
MOST_BUCKETS = 1 << 16
_BUCKET = "_bucket"


@dataclass(frozen=True)
class Manifest:
    """Where the rows of a table are: its number, and folder and rows of each bucket."""

    number: int = 0
    buckets: int = 1
    folders: dict[int, str] = field(default_factory=dict)
    n_rows: dict[int, int] = field(default_factory=dict)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def manifest(spark: SparkSession, path: str) -> Manifest:
    """The newest complete manifest of the table at ``path``."""
    number = max(map(int, complete_folders(spark, f"{path}/manifests")), default=0)
    if not number:
        return Manifest()
    rows = spark.read.parquet(f"{path}/manifests/{number:012d}").collect()
    return Manifest(number, rows[0]["buckets"] if rows else 1, {r["bucket"]: r["folder"] for r in rows},
                    {r["bucket"]: r["n_rows"] for r in rows})


def merge_current(rows: DataFrame, path: str, key: str, order: str) -> None:
    """Merge ``rows`` into the table at ``path``.

    A row replaces its key's row only with a greater ``order``, so late, repeated
    and replayed rows change nothing.
    """
    spark = rows.sparkSession
    old = manifest(spark, path)
    # Numbers of buckets are powers of two, so these counts give those of any number.
    coming = dict(map(tuple, rows.groupBy(_bucket(key, MOST_BUCKETS)).count().collect()))
    if not coming and old.number:
        return
    full = ceil((sum(coming.values()) + sum(old.n_rows.values())) / BUCKET_ROWS)
    buckets = max(old.buckets, min(MOST_BUCKETS, 1 << max(0, full - 1).bit_length()))
    touched = set(old.folders) if buckets > old.buckets else {b % buckets for b in coming}
    stored = [old.folders[b] for b in touched if b in old.folders]
    if stored:
        rows = spark.read.schema(rows.schema).parquet(*stored).unionByName(rows)
    folder = f"{path}/rows/{uuid.uuid4().hex}"
    # Rebalancing brings a bucket's rows together, but splits a large bucket over tasks.
    (latest_per_key(rows, key, order).withColumn(_BUCKET, _bucket(key, buckets)).hint("rebalance", _BUCKET)
     .write.partitionBy(_BUCKET).parquet(folder))
    kept = [(buckets, b, old.folders[b], old.n_rows[b]) for b in set(old.folders) - touched]
    written = spark.read.schema(f"{_BUCKET} int").parquet(folder).groupBy(_BUCKET).count().collect()
    merged = kept + [(buckets, b, f"{folder}/{_BUCKET}={b}", n) for b, n in written]
    spark.createDataFrame(merged, "buckets int, bucket int, folder string, n_rows long").coalesce(1) \
        .write.parquet(f"{path}/manifests/{old.number + 1:012d}")


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's current rows (none before the first merge)."""
    folders = manifest(spark, path).folders
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders.values())
