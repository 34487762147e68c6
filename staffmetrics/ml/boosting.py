"""Gradient-boosted trees for a yes/no label, fitted by histograms.

Each feature is cut into at most ``BINS`` bins once, so a row is a byte per
feature.  Rows stay on the executors in blocks of arrays.  A Spark job adds up,
per node, feature and bin, how many rows there are and how far the trees so far
are off: one job for each level of a tree, or for all of them where the splits
can be foretold.  Only these sums reach the driver, which picks the splits, so its
share of the work does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
#: Cuts are looked for among this many quantiles, so that a feature of few values keeps all that are not very rare.
QUANTILES = 1024
BLOCK_ROWS = 2**17
#: The sum of all trees is written to the blocks after this many of them; tasks add the later ones as they go.
TREES_PER_WRITE = 4
#: Blocks are read for every tree, and must not be decoded on the JVM's side each time.
KEPT = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class Tree:
    """A full binary tree: node ``i`` leads to ``2i + 1`` (bin up to ``cut``) and ``2i + 2``; the last level are leaves."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray


def feature_cuts(rows: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Per feature, the ascending values that end its bins, the last bin excepted."""
    asked = F.array(*(F.lit(i / QUANTILES) for i in range(QUANTILES + 1)))
    found = rows.agg(*(F.percentile_approx(F.col(f).cast("double"), asked, 10 * QUANTILES).alias(f) for f in features)).first()
    cuts = []
    for f in features:
        values = np.array(found[f], dtype=float)
        ends = np.unique(values)
        if len(ends) > BINS:
            ends = np.unique(values[QUANTILES // BINS::QUANTILES // BINS])
        cuts.append(ends[ends < values[-1]])
    return cuts


def binned(columns: Sequence[np.ndarray], cuts: Sequence[np.ndarray]) -> np.ndarray:
    """The bin of every value, one line per feature."""
    return np.stack([np.searchsorted(c, x).astype(np.uint8) for x, c in zip(columns, cuts)])


def nodes_of(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Where each row stands in its level after going down ``levels`` levels."""
    at = np.zeros(bins.shape[1], dtype=np.uint8)
    # Plain numbers: one of NumPy's would have all bins widened to its size for the comparison.
    feature, cut = feature.tolist(), cut.tolist()
    for level in range(levels):
        right = np.zeros(len(at), dtype=bool)
        for i in range(2**level):
            node = 2**level - 1 + i
            right |= (at == i) & (bins[feature[node]] > cut[node])
        at = 2 * at + right
    return at


def added(margin: np.ndarray, bins: np.ndarray, trees: Sequence[Tree], depth: int) -> np.ndarray:
    """``margin`` plus what the trees say of each row."""
    for t in trees:
        margin = margin + t.value[nodes_of(bins, t.feature, t.cut, depth)]
    return margin


def _blocks(rows: DataFrame, features: Sequence[str], label: str, cuts: list[np.ndarray]) -> RDD:
    """The rows as (bins, label as -1 or 1, sum of the trees so far)."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            bins, labels = (np.concatenate(x, axis=-1) for x in zip(*parts))
            return pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "labels": [labels.tobytes()]}, pa.schema(
                {"bins": pa.binary(), "labels": pa.binary()}))
        parts, held = [], 0
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            parts.append((binned(columns[:-1], cuts), (2 * columns[-1] - 1).astype(np.int8)))
            held += batch.num_rows
            if held >= BLOCK_ROWS:
                yield block(parts)
                parts, held = [], 0
        if held:
            yield block(parts)

    def arrays(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels = np.frombuffer(row["labels"], dtype=np.int8)
        return np.frombuffer(row["bins"], dtype=np.uint8).reshape(len(features), -1), labels, np.zeros(len(labels))

    typed = rows.select(*(F.col(f).cast("double").alias(f) for f in features), F.col(label).cast("int").alias(label))
    return typed.mapInArrow(packed, "bins binary, labels binary").rdd.map(arrays)


def _pair_rows(blocks: RDD) -> np.ndarray:
    """How many rows lie in each bin of one feature and each of another.

    Every tree's root and the two nodes below it take their numbers of rows from here.
    """
    def rows(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        bins = block[0]
        out = np.empty((len(bins), BINS, len(bins), BINS), dtype=np.int64)
        for f, own in enumerate(bins):
            start = own.astype(np.intp) * BINS
            for g in range(f + 1):
                out[f, :, g] = np.bincount(start + bins[g], minlength=BINS**2).reshape(BINS, BINS)
                out[g, :, f] = out[f, :, g].T
        return out
    return blocks.map(rows).reduce(np.add)


def _level_rows(pairs: np.ndarray, feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
    """Rows by feature, node and bin for the first two levels of a tree, and for others below splits on one feature."""
    table = pairs[feature[0]]
    at = nodes_of(np.tile(np.arange(BINS, dtype=np.uint8), (len(pairs), 1)), feature, cut, level)
    return np.stack([table[at == i].sum(axis=0) for i in range(2**level)], axis=1)


def _errors(block: tuple[np.ndarray, np.ndarray, np.ndarray], later: list[Tree], first: bool, depth: int) -> np.ndarray:
    """How far the trees so far are off: the first tree learns the labels, the others the slope of the logistic loss."""
    bins, labels, margin = block
    signs = labels.astype(float)
    return signs if first else 4.0 * signs / (1.0 + np.exp(2.0 * signs * added(margin, bins, later, depth)))


def _split(n: np.ndarray, e: np.ndarray, possible: np.ndarray) -> tuple[int, int, float, tuple[float, float]]:
    """The split of a node that leaves the smallest squared error, from rows and summed errors by feature and bin.

    Returns its feature, its bin, by how much the error is smaller (0: leave the node whole) and the mean error of either side.
    """
    n, e = n.cumsum(axis=-1), e.cumsum(axis=-1)
    all_n, all_e = n[0, -1], e[0, -1]
    mean = all_e / max(all_n, 1)
    allowed = possible & (n > 0) & (n < all_n)
    saved = np.where(allowed, e**2 / np.maximum(n, 1) + (all_e - e)**2 / np.maximum(all_n - n, 1) - all_e * mean, 0.0)
    f, b = np.unravel_index(saved.argmax(), saved.shape)
    if saved[f, b] > 0:
        return f, b, saved[f, b], (e[f, b] / n[f, b], (all_e - e[f, b]) / (all_n - n[f, b]))
    return 0, BINS, 0.0, (mean, mean)


def _likely_splits(blocks: RDD, later: list[Tree], beside: int, possible: np.ndarray, depth: int,
                   pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and cuts above the last level of the next tree, if it splits the feature ``beside`` only."""
    errors = blocks.map(lambda b: np.bincount(b[0][beside], _errors(b, later, False, depth), BINS)).reduce(np.add)
    rows = pairs[beside][:, beside].diagonal()
    feature, cut = np.zeros(2**(depth - 1) - 1, int), np.full(2**(depth - 1) - 1, BINS)
    for level in range(depth - 1):
        at = nodes_of(np.tile(np.arange(BINS, dtype=np.uint8), (len(possible), 1)), feature, cut, level)
        for i in range(2**level):
            _, b, gain, _ = _split((rows * (at == i))[None], (errors * (at == i))[None], possible[[beside]])
            if gain > 0:
                feature[2**level - 1 + i], cut[2**level - 1 + i] = beside, b
    return feature, cut


def _errors_of_levels(blocks: RDD, later: list[Tree], feature: np.ndarray, cut: np.ndarray, depth: int) -> list[np.ndarray]:
    """Per level of a tree with these splits, the summed errors by feature, node and bin."""
    sizes = [2**level * BINS for level in range(depth)]
    small = np.uint8 if sizes[-1] <= 256 else np.intp

    def sums(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        bins = block[0]
        error = _errors(block, later, False, depth)
        starts = [nodes_of(bins, feature, cut, level).astype(small) * BINS for level in range(depth)]
        return np.stack([np.concatenate([np.bincount(start + own, error, size) for start, size in zip(starts, sizes)])
                         for own in bins])
    found = np.split(blocks.map(sums).reduce(np.add), np.cumsum(sizes)[:-1], axis=1)
    return [x.reshape(len(x), -1, BINS) for x in found]


def _level_sums(blocks: RDD, later: list[Tree], first: bool, feature: np.ndarray, cut: np.ndarray, level: int,
                depth: int, pairs: np.ndarray) -> np.ndarray:
    """Rows and summed errors by feature, node of the level and bin."""
    counted = level > 1

    def sums(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        bins = block[0]
        error = _errors(block, later, first, depth)
        start = nodes_of(bins, feature, cut, level).astype(np.intp) * BINS
        size = 2**level * BINS
        out = np.empty((1 + counted, len(bins), size))
        cell = np.empty_like(start)
        for f, own in enumerate(bins):
            np.add(start, own, out=cell)
            out[-1, f] = np.bincount(cell, error, size)
            if counted:
                out[0, f] = np.bincount(cell, minlength=size)
        return out.reshape(-1, len(bins), 2**level, BINS)
    found = blocks.map(sums).reduce(np.add)
    return found if counted else np.stack([_level_rows(pairs, feature, cut, level), found[0]])


def _grown(blocks: RDD, later: list[Tree], before: Tree | None, n_cuts: list[int], depth: int, step: float,
           pairs: np.ndarray) -> Tree:
    """The next tree after the tree ``before``: each node takes the split that leaves the smallest squared error.

    If the tree before split one feature only above its last level, this one
    probably does, too.  Its splits are then foretold from that feature, so that
    one job adds up all levels; levels below a split that comes out otherwise
    are added up anew.
    """
    inner = 2**depth - 1
    feature, cut, gain = np.zeros(inner, int), np.full(inner, BINS), np.zeros(inner)
    value = np.zeros(2**depth)
    possible = np.arange(BINS)[None, :] < np.array(n_cuts)[:, None]
    likely = None
    if before is not None and depth > 1 and len(set(before.feature[:2**(depth - 1) - 1])) == 1:
        likely = _likely_splits(blocks, later, before.feature[0], possible, depth, pairs)
        errors = _errors_of_levels(blocks, later, *likely, depth)
    for level in range(depth):
        above = slice(2**level - 1)
        if likely and (feature[above] == likely[0][above]).all() and (cut[above] == likely[1][above]).all():
            found = np.stack([_level_rows(pairs, feature, cut, level), errors[level]])
        else:
            found = _level_sums(blocks, later, before is None, feature, cut, level, depth, pairs)
        for i in range(2**level):
            node = 2**level - 1 + i
            feature[node], cut[node], gain[node], sides = _split(*found[:, :, i], possible)
            if level == depth - 1:
                value[2 * i:2 * i + 2] = sides
    return Tree(feature, cut, gain, value * (1.0 if before is None else step))


@dataclass(frozen=True)
class BoostedTrees:
    """Fitted trees with the features they look at and the values that end each feature's bins."""

    features: tuple[str, ...]
    cuts: list[np.ndarray]
    trees: list[Tree]
    depth: int

    def importances(self) -> np.ndarray:
        """By how much the splits on each feature lower the squared error, over all trees."""
        return sum(np.bincount(t.feature, t.gain, len(self.features)) for t in self.trees)

    def with_probability(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` and the probability of label 1."""
        cuts, trees, depth = self.cuts, self.trees, self.depth

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            bins = binned([c.to_numpy(dtype=float) for c in columns], cuts)
            return pd.Series(1.0 / (1.0 + np.exp(-2.0 * added(np.zeros(bins.shape[1]), bins, trees, depth))))

        return rows.withColumn(name, probability(*(F.col(f).cast("double") for f in self.features)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of one row to a new folder."""
        trees = [(t.feature.tolist(), t.cut.tolist(), t.gain.tolist(), t.value.tolist()) for t in self.trees]
        spark.createDataFrame(
            [(list(self.features), [c.tolist() for c in self.cuts], self.depth, trees)],
            "features array<string>, cuts array<array<double>>, depth int, "
            "trees array<struct<feature: array<int>, cut: array<int>, gain: array<double>, value: array<double>>>",
        ).coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        row = spark.read.parquet(path).first()
        return BoostedTrees(tuple(row["features"]), [np.array(c, dtype=float) for c in row["cuts"]],
                            [Tree(*(np.array(x) for x in t)) for t in row["trees"]], row["depth"])


def fit_boosted_trees(rows: DataFrame, features: Sequence[str], label: str, cuts: list[np.ndarray],
                      trees: int, depth: int, step: float) -> BoostedTrees:
    """Fit ``trees`` trees of ``depth`` levels on rows without gaps, labelled 0 or 1; ``cuts`` are their ``feature_cuts``."""
    n_cuts = [len(c) for c in cuts]
    blocks = _blocks(rows, features, label, cuts).persist(KEPT)
    pairs = _pair_rows(blocks)
    fitted: list[Tree] = []
    later: list[Tree] = []
    earlier = None
    for _ in range(trees):
        later.append(_grown(blocks, later, fitted[-1] if fitted else None, n_cuts, depth, step, pairs))
        fitted.append(later[-1])
        if earlier is not None:
            # The tree just grown has read all of the newer blocks, so they are stored.
            earlier.unpersist()
            earlier = None
        if len(later) == TREES_PER_WRITE:
            done = later
            earlier, later = blocks, []
            blocks = earlier.map(lambda b, done=done: (b[0], b[1], added(b[2], b[0], done, depth))).persist(KEPT)
    for kept in (earlier, blocks):
        if kept is not None:
            kept.unpersist()
    return BoostedTrees(tuple(features), cuts, fitted, depth)
