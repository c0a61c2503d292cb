"""Linking similar rows that share a bucket, without listing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one bucket that meet in one block; larger buckets become block pairs.
BLOCK = 8_192


def bucket_links(rows: DataFrame, payloads: DataFrame | None,
                 similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` that connect every two similar nodes of a bucket.

    ``rows`` has ``bucket`` and ``node`` (long).  ``payloads`` has one row of ``node``
    and ``payload`` (an array of numbers of any length) for each node;
    without it the node itself is compared.  ``similar(x, y)`` says for two aligned
    stacks of payloads which pairs are similar.  Every pair of a bucket is compared,
    but a pair that is already connected gives no link, so a bucket of n nodes gives
    fewer than n links per block.  A bucket larger than ``BLOCK`` is dealt into
    blocks, and each pair of blocks is a group of its own, so that no task holds a
    whole large bucket.
    """
    sizes = rows.groupBy("bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / (BLOCK // 2)).cast("int")
    dealt = (rows.join(sizes, "bucket")
             .withColumn("n", F.when(F.col("count") <= BLOCK, 1).otherwise(blocks))
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("n")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
             .where("n = 1 or own <> other")
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "node"))
    # Payloads join after the dealing, so that they move to their buckets only once.
    dealt = dealt.withColumn("payload", F.col("node")) if payloads is None else dealt.join(payloads, "node").select(
        "bucket", "node", "payload")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:  # the last bucket may go on in the next batch
                yield _links([*rest, batch.slice(0, cut)], similar)
                rest = []
            rest.append(batch.slice(cut))
        if rest:
            yield _links(rest, similar)

    return (dealt.repartition("bucket").sortWithinPartitions("bucket", "node")
            .mapInArrow(link, "a long, b long"))


def _links(batches: list[pa.RecordBatch], similar) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys, nodes = table.column(0).to_numpy(), table.column(1).to_numpy()
    column = table.column(2).chunk(0)
    if pa.types.is_list(column.type):
        load = np.empty(len(column), dtype=object)
        load[:] = column.to_numpy(zero_copy_only=False)
    else:
        load = column.to_numpy()
    label = np.arange(len(keys))
    found: list[tuple[int, int]] = []
    left = np.arange(len(keys) - 1)
    step = 1
    while True:
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        open_pairs = left[label[left] != label[left + step]]
        if len(open_pairs):
            hits = open_pairs[similar(load[open_pairs], load[open_pairs + step])]
            for i in hits.tolist():
                a, b = _root(label, i), _root(label, i + step)
                if a != b:
                    label[max(a, b)] = min(a, b)
                    found.append((i, i + step))
            if len(hits):
                while not np.array_equal(label, flat_label := label[label]):
                    label = flat_label
        step += 1
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(nodes[pairs[:, 0]]), pa.array(nodes[pairs[:, 1]])], ["a", "b"])


def _root(label: np.ndarray, i: int) -> int:
    while label[i] != i:
        i = label[i]
    return int(i)
