"""Random forests trained from counts, for flights with hundreds of level slots.

MLlib's own trainer keeps a number per slot and row, which for one-hot levels is a
hundred times the data.  Here a row keeps only the slots it fills, as bin numbers:

* Rows that fall into the same bins are equal to every tree, so they are counted
  once.  A tree's bootstrap sample takes a row that stands n times Poisson(n) times, as
  n rows drawn apart would be.
* Each level of all trees takes one pass, which counts labels per node and bin.  The bin of
  empty slots is what remains of the node's rows.
* Forests for cross-validation, each without one fold of the rows, share these passes.

The splits are chosen, and the trees pruned, as MLlib does it, and the result is an
MLlib model.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import work_path

# Functions that run in Python workers travel with their code, so executors need
# no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows, about, whose values place the bins of a slot (MLlib takes 10,000).
SAMPLE = 100_000
#: Rows that are counted at once.
BLOCK = 1 << 16
#: The least and the greatest number of rows of a task, about, unless there are fewer tasks than cores.
FEWEST, MOST = 1 << 14, 1 << 19
#: Counts that a task gathers before it passes them on.
GATHERED = 1 << 21
BLOCKS = "n_rows int, codes binary, labels binary, drawn binary, folds binary"
NODES = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, "
         "gain: double, leftChild: int, rightChild: int, "
         "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


def _entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of everything that MLlib vectors hold."""
    values, indices = vectors.field("values"), vectors.field("indices")
    length = values.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(length)), length)
    slot = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    sparse = vectors.field("type").to_numpy(zero_copy_only=False) == 0
    slot[sparse[row]] = indices.flatten().to_numpy(zero_copy_only=False)
    return row, slot, values.flatten().to_numpy(zero_copy_only=False)


def _thresholds(values: np.ndarray, zeros: int, most: int) -> np.ndarray:
    """At most ``most`` thresholds between different values, at about equal numbers of rows."""
    found, n = np.unique(values, return_counts=True)
    if zeros:
        found, at = np.unique(np.append(found, 0.0), return_inverse=True)
        n = np.bincount(at, np.append(n, zeros))
    between = (found[1:] + found[:-1]) / 2
    if len(between) <= most:
        return between
    wanted = n.sum() * np.arange(1, most + 1) / (most + 1)
    return between[np.unique(np.minimum(np.searchsorted(np.cumsum(n), wanted), len(between) - 1))]


@dataclass
class Bins:
    """Where each slot's bins start among all bins, its thresholds, and the bin of an empty slot."""

    start: np.ndarray
    cuts: np.ndarray
    empty: np.ndarray

    @classmethod
    def of(cls, sample: pa.Table, slots: int, most: int) -> Bins:
        _, slot, value = _entries(sample.column(0).combine_chunks())
        order = np.argsort(slot, kind="stable")
        ends = np.cumsum(np.bincount(slot, minlength=slots))
        cuts = [_thresholds(v, sample.num_rows - len(v), most) for v in np.split(value[order], ends[:-1])]
        start = np.append(0, np.cumsum([len(c) + 1 for c in cuts]))
        return cls(start, np.concatenate(cuts), np.array([np.searchsorted(c, 0.0) for c in cuts]))

    def thresholds(self, slot: int) -> np.ndarray:
        return self.cuts[self.start[slot] - slot:self.start[slot + 1] - slot - 1]

    @classmethod
    def merged(cls, parts: list[Bins]) -> tuple[Bins, np.ndarray]:
        """Bins with the thresholds of all ``parts``, and after which of them each part has one."""
        own = [[p.thresholds(s) for p in parts] for s in range(len(parts[0].empty))]
        cuts = [np.unique(np.concatenate(c)) for c in own]
        start = np.append(0, np.cumsum([len(c) + 1 for c in cuts]))
        ends = [np.stack([np.append(np.isin(c, part), False) for part in found]) for c, found in zip(cuts, own, strict=True)]
        return cls(start, np.concatenate(cuts), np.array([np.searchsorted(c, 0.0) for c in cuts])), np.concatenate(ends, axis=1)

    def codes(self, vectors: pa.StructArray) -> pa.ListArray:
        """The bins of every row's filled slots, those of empty slots left out."""
        row, slot, value = _entries(vectors)
        bins = np.zeros(len(slot), dtype=np.int64)
        width = np.diff(self.start) - 1
        one = width[slot] == 1
        bins[one] = value[one] > self.cuts[(self.start[:-1] - np.arange(len(width)))[slot[one]]]
        for s in np.unique(slot[width[slot] > 1]).tolist():
            at = slot == s
            bins[at] = np.searchsorted(self.thresholds(s), value[at])
        kept = bins != self.empty[slot]
        ends = np.cumsum(np.bincount(row[kept], minlength=len(vectors)))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                        pa.array((self.start[slot] + bins)[kept], pa.int32()))


def _drawn(keys: np.ndarray, n: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """How often each tree's sample takes rows that stand ``n`` times; the same for a key on every run."""
    x = keys.view(np.uint64) ^ (np.arange(1, trees + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    chance = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53
    drawn = np.empty(chance.shape, dtype=np.int64)
    for size in np.unique(n).tolist():
        low = max(0, int(size - 12 * size**0.5 - 12))
        counts = np.arange(low, int(size + 12 * size**0.5 + 24))
        # Logarithms of the Poisson weights, up to a constant.
        logs = np.cumsum(np.log(size) - np.log(np.maximum(counts, 1)))
        upto = np.cumsum(np.exp(logs - logs.max()))
        at = n == size
        drawn[:, at] = low + np.searchsorted(upto / upto[-1], chance[:, at], side="right")
    return drawn


def _blocks(train: DataFrame, n_rows: int, bins: Bins, trees: int, seed: int, fold: Column | None = None) -> DataFrame:
    """The training rows in blocks: bins, labels, how often each tree takes them, and their folds (0 to 127)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([bins.codes(batch.column(0)), *batch.columns[1:]], ["codes", "label", "fold"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            lists = rows.column("codes").combine_chunks()
            length = lists.value_lengths().to_numpy()
            codes = np.full((len(length), max(1, int(length.max()))), -1, dtype=np.int32)
            codes[np.arange(codes.shape[1]) < length[:, None]] = lists.flatten().to_numpy()
            folds = rows.column("fold").to_numpy()
            # Equal rows of different folds are drawn apart.
            keys = rows.column("key").to_numpy() + folds * np.int64(0x2545F4914F6CDD1D)
            drawn = _drawn(keys, rows.column("n").to_numpy(), trees, seed)
            drawn = drawn.astype(np.min_scalar_type(int(drawn.max())))
            columns = [codes.T.tobytes(), rows.column("label").to_numpy().astype(np.int8).tobytes(), drawn.tobytes(),
                       folds.astype(np.int8).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([len(length)], pa.int32()), *(pa.array([c], pa.binary()) for c in columns)],
                                              ["n_rows", "codes", "labels", "drawn", "folds"])

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BLOCK:
                yield packed()
                waiting.clear()
        if waiting:
            yield packed()

    tasks = max(1, min(n_rows // FEWEST, max(-(-n_rows // MOST), train.sparkSession.sparkContext.defaultParallelism)))
    fold = F.lit(0) if fold is None else fold
    counted = (train.select(F.unwrap_udt("features").alias("features"), "label", fold.cast("long").alias("fold")).coalesce(tasks)
               .mapInArrow(encode, "codes array<int>, label double, fold long").groupBy("codes", "label", "fold").agg(F.count("*").alias("n")))
    return (counted.select("codes", "label", "fold", "n", F.xxhash64("codes", "label").alias("key"))
            .coalesce(tasks).mapInArrow(pack, BLOCKS))


class Trees:
    """The nodes of all trees in the order they were made; those of one level stand together.

    A row goes from a node to ``child``, or to the next node if the split's slot has a bin from
    ``right`` to ``end``; if the slot, whose bins begin at ``first``, is empty, ``otherwise`` decides.
    A leaf is its own child.
    """

    def __init__(self, trees: int):
        self.child = np.arange(trees)
        self.first, self.right, self.end = (np.zeros(trees, dtype=np.int32) for _ in range(3))
        self.otherwise = np.zeros(trees, dtype=bool)

    def grow(self, nodes: np.ndarray, first: np.ndarray, right: np.ndarray, end: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """Split ``nodes``; returns the left child of each."""
        size, added = len(self.child), 2 * len(nodes)
        self.child = np.append(self.child, np.arange(size, size + added))
        self.first, self.right, self.end, self.otherwise = (
            np.append(a, np.zeros(added, a.dtype)) for a in (self.first, self.right, self.end, self.otherwise))
        self.child[nodes] = size + 2 * np.arange(len(nodes))
        self.first[nodes], self.right[nodes], self.end[nodes], self.otherwise[nodes] = first, right, end, otherwise
        return self.child[nodes]

    def reached(self, tree: int, codes: np.ndarray, depth: int) -> np.ndarray:
        """The node of each row (a column of ``codes``) at ``depth``."""
        node = np.full(codes.shape[1], tree)
        for _ in range(depth):
            right, end, otherwise = self.right[node], self.end[node], self.otherwise[node]
            goes = np.zeros(len(node), dtype=bool)
            for code in codes:
                goes |= (code >= right) & (code < end)
            if otherwise.any():
                first = self.first[node]
                filled = np.zeros(len(node), dtype=bool)
                for code in codes:
                    filled |= (code >= first) & (code < end)
                goes |= otherwise & ~filled
            node = self.child[node] + goes
        return node


def _label_counts(blocks: DataFrame, grown: Trees, bins: Bins, trees: int, left_out: list[int], depth: int,
                  level: tuple[int, int], tried: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each label per node of a level, and per node and bin of the slots tried there.

    There are ``trees`` trees for each fold of ``left_out``, which do not see its rows.
    Keys are ``2 * (node * width + bin) + label``; the bin after the last stands for all rows.
    """
    low, high = level
    width = int(bins.start[-1]) + 1
    slot_of = np.repeat(np.arange(len(bins.empty)), np.diff(bins.start)).astype(np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers, size = [], [], 0

        def gathered() -> tuple[np.ndarray, np.ndarray]:
            found, at = np.unique(np.concatenate(keys), return_inverse=True)
            return found, np.bincount(at, np.concatenate(numbers)).astype(np.int64)

        for batch in batches:
            for n_rows, *columns in zip(*batch.columns, strict=True):
                codes, labels, drawn, folds = (c.as_buffer() for c in columns)
                codes = np.frombuffer(codes, dtype=np.int32).reshape(-1, n_rows.as_py())
                labels, folds = (np.frombuffer(b, dtype=np.int8) for b in (labels, folds))
                drawn = np.frombuffer(drawn, dtype=f"u{drawn.size // (trees * len(labels))}").reshape(trees, -1)
                for tree in range(trees * len(left_out)):
                    times = drawn[tree % trees]
                    rows = np.flatnonzero((times > 0) & (folds != left_out[tree // trees]))
                    own = codes[:, rows]
                    node = grown.reached(tree, own, depth) - low
                    here = node >= 0
                    if not here.all():
                        rows, own, node = rows[here], own[:, here], node[here]
                    label, n = labels[rows], times[rows]
                    everything = np.bincount(2 * node + label, n, minlength=2)
                    at = np.flatnonzero(everything)
                    keys.append(2 * (at // 2 * width + width - 1) + at % 2)
                    numbers.append(everything[at])
                    for code in own:
                        used = np.flatnonzero((code >= 0) & tried[node, slot_of[code]])
                        keys.append(2 * (node[used] * width + code[used]) + label[used])
                        numbers.append(n[used])
                        size += len(used)
                if size > GATHERED:
                    keys, numbers = ([x] for x in gathered())
                    size = len(keys[0])
                    if size > GATHERED // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(keys[0]), pa.array(numbers[0])], ["key", "n"])
                        keys, numbers, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, gathered())), ["key", "n"])

    found = blocks.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return found.column("key").to_numpy(), found.column("n").to_numpy()


def _impurity(counts: np.ndarray) -> np.ndarray:
    """Gini impurity of pairs of label counts."""
    return 1 - ((counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)) ** 2).sum(axis=-1)


def _best_splits(bins: Bins, ends: np.ndarray, tried: np.ndarray, keys: np.ndarray, n: np.ndarray,
                 least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per node: label counts, the best gain, its slot and bin, and the label counts left of it.

    ``ends`` tells after which bins each node may be split.
    """
    width = int(bins.start[-1]) + 1
    place, label = keys // 2, keys % 2
    node, code = place // width, place % width
    whole = code == width - 1
    totals = np.zeros((len(tried), 2))
    totals[node[whole], label[whole]] = n[whole]
    # The bins of all tried slots of all nodes, one after the other.
    owner, slot = np.nonzero(tried)
    sizes = np.diff(bins.start)[slot]
    start = np.cumsum(sizes) - sizes
    counts = np.zeros((sizes.sum(), 2))
    slot_of = np.repeat(np.arange(len(bins.empty)), np.diff(bins.start))
    node, code, label, n = node[~whole], code[~whole], label[~whole], n[~whole]
    pair = np.searchsorted(owner * tried.shape[1] + slot, node * tried.shape[1] + slot_of[code])
    counts[start[pair] + code - bins.start[slot_of[code]], label] = n
    counts[start + bins.empty[slot]] += totals[owner] - np.add.reduceat(counts, start)
    upto = np.cumsum(counts, axis=0)
    left = upto - np.repeat(upto[start] - counts[start], sizes, axis=0)
    whole_of = np.repeat(totals[owner], sizes, axis=0)
    right = whole_of - left
    n_left, n_right, n_all = left.sum(axis=1), right.sum(axis=1), np.maximum(whole_of.sum(axis=1), 1)
    gain = _impurity(whole_of) - (n_left * _impurity(left) + n_right * _impurity(right)) / n_all
    nodes = np.repeat(owner, sizes)
    bin_of = np.arange(len(gain)) + np.repeat(bins.start[slot] - start, sizes)
    gain[(n_left < least) | (n_right < least) | ~ends[nodes, bin_of]] = -1.0
    first = np.searchsorted(nodes, np.arange(len(tried)))
    highest = np.maximum.reduceat(gain, first)
    equal = np.flatnonzero(gain == highest[nodes])
    best = equal[np.searchsorted(nodes[equal], np.arange(len(tried)))]
    pair = np.searchsorted(start, best, side="right") - 1
    return totals, highest, slot[pair], best - start[pair], left[best]


def _node_rows(tree: int, stats: dict[int, tuple], splits: dict[int, tuple]) -> list[tuple]:
    """A tree's nodes as MLlib stores them, parents first; two leaves with one prediction become one."""
    def build(node: int) -> list[tuple]:
        counts = np.asarray(stats[node])
        own = (float(counts[1] > counts[0]), float(_impurity(counts)), counts.tolist(), int(counts.sum()))
        if node in splits:
            gain, slot, threshold, child = splits[node]
            left, right = build(child), build(child + 1)
            if not (len(left) == len(right) == 1 and left[0][0] == right[0][0]):
                return [(*own, gain, slot, threshold, len(left)), *left, *right]
        return [(*own, -1.0, -1, None, 0)]

    rows = []
    for i, (*own, gain, slot, threshold, n_left) in enumerate(build(tree)):
        children = (i + 1, i + 1 + n_left) if n_left else (-1, -1)
        rows.append((tree, (i, *own, gain, *children, (slot, [] if threshold is None else [threshold], -1))))
    return rows


def train_forest(train: DataFrame, params: dict) -> RandomForestClassificationModel:
    """A forest of ``features`` and 0/1 ``label`` with the settings of MLlib's classifier.

    Impurity, slots tried per node and the bootstrap are MLlib's defaults.
    """
    return train_forests(train, params, F.lit(0), [-1])[0]


def train_forests(train: DataFrame, params: dict, fold: Column, left_out: list[int]) -> list[RandomForestClassificationModel]:
    """For each number of ``left_out``, the forest of all rows with another ``fold``; they are grown together."""
    spark, trees, seed = train.sparkSession, params["numTrees"], params["seed"]
    slots = train.select("features").first()["features"].size
    n_rows = train.count()
    share = min(1.0, SAMPLE / n_rows)
    sample = train.select(F.unwrap_udt("features").alias("features"), fold.alias("fold"))
    sample = (sample if share == 1 else sample.sample(share, seed)).toArrow()
    folds = sample.column("fold").to_numpy()
    # A forest is split at thresholds between its own rows only.
    bins, ends = Bins.merged([Bins.of(sample.filter(pa.array(folds != k)), slots, params["maxBins"] - 1) for k in left_out])
    n_tried = slots if trees == 1 else int(np.ceil(np.sqrt(slots)))
    roots = trees * len(left_out)
    grown, level, forest, stats, splits = Trees(roots), np.arange(roots), np.arange(roots) // trees, {}, {}
    blocks = _blocks(train, n_rows, bins, trees, seed, fold).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for depth in range(max(1, params["maxDepth"])):
            # Each forest tries the slots that it would try alone.
            draws = [np.random.default_rng([seed, depth]) for _ in left_out]
            tried = np.zeros((len(level), slots), dtype=bool)
            for own, k in zip(tried, forest, strict=True):
                own[draws[k].choice(slots, n_tried, replace=False)] = True
            found = _label_counts(blocks, grown, bins, trees, left_out, depth, (int(level[0]), int(level[-1]) + 1), tried)
            totals, gain, slot, at, left = _best_splits(bins, ends[forest], tried, *found, params["minInstancesPerNode"])
            stats.update(zip(level.tolist(), totals, strict=True))
            split = np.flatnonzero((gain > 0) & (gain >= params["minInfoGain"]) & (depth < params["maxDepth"]))
            if not len(split):
                break
            slot, at, nodes = slot[split], at[split], level[split]
            children = grown.grow(nodes, bins.start[slot], bins.start[slot] + at + 1, bins.start[slot + 1], bins.empty[slot] > at)
            for i, (node, child) in enumerate(zip(nodes.tolist(), children.tolist(), strict=True)):
                splits[node] = (float(gain[split[i]]), int(slot[i]), float(bins.thresholds(slot[i])[at[i]]), child)
                stats[child], stats[child + 1] = left[split[i]], totals[split[i]] - left[split[i]]
            level, forest = np.arange(children[0], children[-1] + 2), np.repeat(forest[split], 2)
    finally:
        blocks.unpersist()
    # MLlib makes a model with these settings, which then gets the trees.
    two = spark.createDataFrame([(Vectors.sparse(slots, {0: float(i)}), float(i)) for i in (0, 1)], ["features", "label"])
    plain = RandomForestClassifier(featuresCol="features", labelCol="label", **params).fit(two.coalesce(1))
    models = []
    for first in range(0, roots, trees):
        folder = work_path(spark, "forests", uuid.uuid4().hex)
        plain.save(folder)
        rows = [(tree, node) for tree in range(trees) for _, node in _node_rows(first + tree, stats, splits)]
        spark.createDataFrame(rows, NODES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/data")
        models.append(RandomForestClassificationModel.load(folder))
    return models
