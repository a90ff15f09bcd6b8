"""Gradient-boosted trees over sparse features, for training tables of any size.

Every row is kept as the few bins that its non-zero features fall into, a
fraction of its vector's size, so that the rows stay in memory over all rounds.
For each level of a tree the tasks add up their rows' residuals by node and bin;
only these sums, whose size depends on the features alone, are brought together
to choose the splits.

Trees, losses and split candidates are those of MLlib's boosted classifier:
squared error over the residuals of the logistic loss, and at most ``bins`` bins a
feature, cut by the values in about 10,000 rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.expressions import ROW_KEY, hash_draw

#: A column of stored vectors, as its parts.
VECTOR_PARTS = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
#: Rows whose values decide where features are cut into bins.
ROWS_FOR_CUTS = 10_000
#: Least and most training rows in a task.
ROWS_PER_TASK = 50_000, 2_000_000
#: Up to so many tasks' sums are brought together in one step.
TASKS_ADDED_AT_ONCE = 32
#: Splits whose gains differ by less than this share are equally good; the first is taken.
SAME_GAIN = 1e-9
#: Gains up to this are rounding errors.
NO_GAIN = 1e-20


def cut_points(values: np.ndarray, rows: int, bins: int) -> np.ndarray:
    """Where to cut a feature into at most ``bins`` bins of similar size, from its non-zero values in ``rows`` rows."""
    found, counts = np.unique(values, return_counts=True)
    if rows > len(values):
        at = np.searchsorted(found, 0.0)
        found, counts = np.insert(found, at, 0.0), np.insert(counts, at, rows - len(values))
    between = (found[:-1] + found[1:]) / 2
    if len(found) <= bins:
        return between
    cuts, target = [], rows / bins
    reached = np.cumsum(counts)
    for before, after, cut in zip(reached[:-1], reached[1:], between):
        if abs(before - target) < abs(after - target):
            cuts.append(cut)
            target += rows / bins
    return np.array(cuts)


class Bins:
    """The features' bins, numbered through: feature f has the numbers from ``first[f]`` to ``first[f + 1] - 1``."""

    def __init__(self, cuts: list[np.ndarray]):
        self.cuts = np.concatenate([np.append(c, np.inf) for c in cuts])
        self.first = np.cumsum([0] + [len(c) + 1 for c in cuts])
        self.feature = np.repeat(np.arange(len(cuts)), np.diff(self.first))
        self.zero = self.first[:-1] + [np.searchsorted(c, 0.0) for c in cuts]
        self.count = len(self.cuts)

    def of(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Bin numbers of feature values; those in the bin of zero get the number ``count``, as absent ones do."""
        low, high = self.first[features], self.first[features + 1] - 1
        while (low < high).any():
            middle = (low + high) // 2
            right = values > self.cuts[middle]
            low, high = np.where(right & (low < high), middle + 1, low), np.where(right, high, middle)
        return np.where(low == self.zero[features], self.count, low)


@dataclass
class Tree:
    """A binary tree whose node i has the children 2 i + 1 and 2 i + 2; ``bin`` is the last one that goes left, -1 in leaves."""

    bin: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    @classmethod
    def of_depth(cls, depth: int) -> Tree:
        nodes = (2 << depth) - 1
        return cls(np.full(nodes, -1), np.zeros(nodes), np.zeros(nodes))

    def nodes_of(self, columns: np.ndarray, bins: Bins, steps: int) -> np.ndarray:
        """The node that each row is in after some steps from the root; a row is a column of bin numbers.

        A split looks for bins on the side of it where absent features are not:
        a row that has one of them goes there, any other row to the other side.
        """
        feature = bins.feature[self.bin]
        absent_right = bins.zero[feature] > self.bin
        begin = np.where(absent_right, bins.first[feature], self.bin + 1)
        end = np.where(absent_right, self.bin + 1, bins.first[feature + 1])
        # Numbers below the first one wrap round to large ones, so one comparison tells whether a bin is in range.
        begin, length = begin.astype(columns.dtype), (end - begin).astype(columns.dtype)
        at = np.zeros(columns.shape[1], np.int64)
        for _ in range(steps):
            first, many, found = begin[at], length[at], np.zeros(len(at), bool)
            for column in columns:
                found |= column - first < many
            at = np.where(self.bin[at] < 0, at, 2 * at + 1 + (found ^ absent_right[at]))
        return at


def _binned(batches: Iterator[pa.RecordBatch], bins: Bins) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, values = batch.column("indices"), batch.column("values")
        lengths = np.diff(features.offsets.to_numpy())
        rows = np.full((len(lengths), max(1, lengths.max(initial=0))), bins.count, np.min_scalar_type(bins.count))
        rows[np.arange(rows.shape[1]) < lengths[:, None]] = bins.of(features.flatten().to_numpy(), values.flatten().to_numpy())
        labels = 2.0 * batch.column("label").to_numpy() - 1
        yield pa.RecordBatch.from_pydict({"rows": [rows.tobytes()], "labels": [labels.tobytes()]})


def _sums(blocks: Iterator[tuple], tree: Tree, bins: Bins, level: int, nodes: np.ndarray) -> Iterator[np.ndarray]:
    """Rows and residuals by node and bin for some nodes of a level, and last those of the whole node."""
    width = bins.count + 1
    out = np.zeros((2, len(nodes), width))
    place = np.full(len(tree.bin), -1)
    place[nodes] = np.arange(len(nodes))
    for columns, _, _, residuals in blocks:
        at = place[tree.nodes_of(columns, bins, level)]
        if (at < 0).any():
            columns, residuals, at = columns[:, at >= 0], residuals[at >= 0], at[at >= 0]
        places = (at * width + columns).ravel()
        for found, weights in zip(out, (None, residuals)):
            spread = None if weights is None else np.tile(weights, len(columns))
            by_bin = np.bincount(places, spread, len(nodes) * width).reshape(len(nodes), width)
            by_bin[:, -1] = np.bincount(at, weights, len(nodes))
            found += by_bin
    yield out


def _split(tree: Tree, sums: np.ndarray, bins: Bins, level: int) -> bool:
    """Give each node of a level its best split and its children their values; whether there was any."""
    whole, by_bin = sums[..., -1:], sums[..., :-1]
    by_bin[..., bins.zero] += whole - np.add.reduceat(by_bin, bins.first[:-1], axis=-1)
    upto = np.concatenate([np.zeros_like(whole), np.cumsum(by_bin, axis=-1)], axis=-1)
    left = upto[..., 1:] - upto[..., bins.first[bins.feature]]
    right = whole - left
    possible = (left[0] > 0) & (right[0] > 0) & np.isfinite(bins.cuts)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[0] * right[0] / whole[0] ** 2 * (left[1] / left[0] - right[1] / right[0]) ** 2
    gain = np.where(possible, gain, 0.0)
    best = (gain >= gain.max(axis=1, keepdims=True) * (1 - SAME_GAIN)).argmax(axis=1)
    first = (1 << level) - 1
    if level == 0:
        tree.rows[0], tree.value[0] = whole[0, 0, 0], whole[1, 0, 0] / whole[0, 0, 0]
    found = [node for node, b in enumerate(best) if gain[node, b] > NO_GAIN]
    for node in found:
        tree.bin[first + node] = best[node]
        for child, side in enumerate((left, right), 2 * (first + node) + 1):
            rows, residuals = side[:, node, best[node]]
            tree.rows[child], tree.value[child] = rows, residuals / rows
    return bool(found)


def _advanced(block: tuple, tree: Tree, bins: Bins, weight: float, depth: int, unit: float) -> tuple:
    columns, labels, margins, _ = block
    margins = margins + weight * tree.value[tree.nodes_of(columns, bins, depth)]
    residuals = 4 * labels / (1 + np.exp(2 * labels * margins))
    return columns, labels, margins, np.rint(residuals / unit) * unit


def _smaller_children(tree: Tree, level: int) -> np.ndarray:
    """Of each two nodes that a split in the level above made, the one with fewer rows."""
    parents = np.arange((1 << level - 1) - 1, (1 << level) - 1)
    left = 2 * parents[tree.bin[parents] >= 0] + 1
    return np.where(tree.rows[left] <= tree.rows[left + 1], left, left + 1)


def _grown(blocks: RDD, bins: Bins, depth: int) -> Tree:
    """A tree for the residuals. Rows are added up for one child of each split; the other has what is left of the parent's sums."""
    tree, nodes, above = Tree.of_depth(depth), np.array([0]), None
    # The sums of few tasks are added up at once, without a further stage for each level.
    steps = 1 if blocks.getNumPartitions() <= TASKS_ADDED_AT_ONCE else 2
    for level in range(depth):
        first = (1 << level) - 1
        found = blocks.mapPartitions(partial(_sums, tree=tree, bins=bins, level=level, nodes=nodes)).treeReduce(np.add, steps)
        sums = np.zeros((2, 1 << level, bins.count + 1))
        sums[:, nodes - first] = found
        if level:
            parents = (nodes - 1) // 2
            sums[:, 4 * parents + 3 - nodes - first] = above[:, parents - first // 2] - found
        if not _split(tree, sums, bins, level):
            break
        above, nodes = sums, _smaller_children(tree, level + 1)
    return tree


def _bins_of(rows: DataFrame, count: int, size: int, bins: int) -> Bins:
    if count > ROWS_FOR_CUTS:
        rows = rows.where(hash_draw(42, "cuts", ROW_KEY) < ROWS_FOR_CUTS / count)
    seen = rows.select("indices", "values").toArrow()
    features, values = (seen.column(c).combine_chunks().flatten().to_numpy() for c in ("indices", "values"))
    features, values = features[values != 0], values[values != 0]
    order = np.argsort(features, kind="stable")
    parts = np.split(values[order], np.searchsorted(features[order], np.arange(1, size)))
    return Bins([cut_points(p, seen.num_rows, bins) if len(p) else np.array([]) for p in parts])


def tasks_for(rows: int, cores: int) -> int:
    """One task for each core, as every pass over the rows starts them anew, if ``ROWS_PER_TASK`` allows it."""
    most, fewest = (-(-rows // size) for size in ROWS_PER_TASK)
    return max(fewest, min(most, cores))


def fit_boosted_trees(rows: DataFrame, depth: int = 6, step: float = 0.1, rounds: int = 20, bins: int = 32) -> BoostedTreesModel:
    """Learn the 0/1 ``label`` from ``features``, a column of ``VECTOR_PARTS``; rows have a row key.

    Residuals are rounded to so many binary digits that their sums are exact. So
    equal tables give equal trees, in however many tasks their rows are added up.
    """
    size = F.coalesce("features.size", F.size("features.values"))
    count, size = rows.agg(F.count(F.lit(1)), F.max(size)).first()
    if not count:
        raise ValueError("boosted trees need at least one training row")
    every = F.sequence(F.lit(0), F.size("features.values") - 1)
    rows = rows.select(ROW_KEY, F.coalesce("features.indices", every).alias("indices"), "features.values", "label")
    bins = _bins_of(rows, count, size, bins)
    tasks = tasks_for(count, rows.sparkSession.sparkContext.defaultParallelism)
    stored = rows.repartition(tasks, ROW_KEY).mapInArrow(partial(_binned, bins=bins), "rows binary, labels binary")
    kind = np.min_scalar_type(bins.count)

    def block(row) -> tuple:
        labels = np.frombuffer(row.labels)
        columns = np.ascontiguousarray(np.frombuffer(row.rows, kind).reshape(len(labels), -1).T)
        # The first tree learns the labels themselves.
        return columns, labels, np.zeros(len(labels)), labels

    blocks, before = stored.rdd.map(block).persist(StorageLevel.MEMORY_AND_DISK_DESER), None
    # Residuals are at most 4, and a double holds whole numbers of up to 53 binary digits.
    unit = 2.0 ** (count.bit_length() - 51)
    trees, weights = [], [1.0] + [step] * (rounds - 1)
    for weight in weights:
        trees.append(_grown(blocks, bins, depth))
        if before is not None:
            before.unpersist()
        before = blocks
        advance = partial(_advanced, tree=trees[-1], bins=bins, weight=weight, depth=depth, unit=unit)
        blocks = blocks.map(advance).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    before.unpersist()
    blocks.unpersist()
    splits = np.stack([t.bin for t in trees])
    return BoostedTreesModel(
        treeWeights=weights,
        splitFeatures=np.where(splits < 0, -1, bins.feature[splits]).ravel().tolist(),
        thresholds=np.where(splits < 0, 0.0, bins.cuts[splits]).ravel().tolist(),
        values=np.stack([t.value for t in trees]).ravel().tolist(),
        nodeRows=np.stack([t.rows for t in trees]).ravel().tolist(),
    )


def _param(name: str, doc: str, converter=TypeConverters.toListFloat) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` (a vector, of class 0 and 1) and ``prediction`` to rows with ``features``.

    The trees' nodes follow each other, each tree's in the order of ``Tree``.
    """

    treeWeights = _param("treeWeights", "weight of each tree")
    splitFeatures = _param("splitFeatures", "feature that each node splits on, -1 in leaves", TypeConverters.toListInt)
    thresholds = _param("thresholds", "greatest value that goes left, for each node")
    values = _param("values", "mean residual of each node")
    nodeRows = _param("nodeRows", "training rows in each node")

    @keyword_only
    def __init__(self, treeWeights=None, splitFeatures=None, thresholds=None, values=None, nodeRows=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _by_tree(self, param: Param) -> np.ndarray:
        return np.array(self.getOrDefault(param)).reshape(len(self.getOrDefault(self.treeWeights)), -1)

    def nodes(self) -> list[SimpleNamespace]:
        """Each reachable node as ``treeID`` and ``nodeData``, named as in MLlib's saved trees."""
        features, thresholds, values, rows = map(self._by_tree, (self.splitFeatures, self.thresholds, self.values, self.nodeRows))
        out = []
        for tree, node in np.argwhere(rows > 0).tolist():
            inner = features[tree, node] >= 0
            split = SimpleNamespace(featureIndex=int(features[tree, node]), leftCategoriesOrThreshold=[thresholds[tree, node]], numCategories=-1)
            data = SimpleNamespace(
                id=node, prediction=values[tree, node], rawCount=rows[tree, node], split=split,
                leftChild=2 * node + 1 if inner else -1, rightChild=2 * node + 2 if inner else -1,
            )
            out.append(SimpleNamespace(treeID=tree, nodeData=data))
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features, thresholds, values = map(self._by_tree, (self.splitFeatures, self.thresholds, self.values))
        used = np.unique(features[features >= 0])
        places = np.where(features < 0, -1, np.searchsorted(used, features))
        trees = list(zip(self.getOrDefault(self.treeWeights), places, thresholds, values))
        steps = features.shape[1].bit_length() - 1

        @F.pandas_udf("double")
        def probability(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=float)
            rows, number = np.stack(rows.to_numpy()), np.arange(len(rows))
            margins = np.zeros(len(rows))
            for weight, place, threshold, value in trees:
                at = np.zeros(len(rows), np.int64)
                for _ in range(steps):
                    right = ~(rows[number, place[at]] <= threshold[at])
                    at = np.where(place[at] < 0, at, 2 * at + 1 + right)
                margins += weight * value[at]
            return pd.Series(1 / (1 + np.exp(-2 * margins)))

        slicer = VectorSlicer(inputCol="features", outputCol="_used", indices=used.tolist() or [0])
        one = F.col("_one")
        return (
            slicer.transform(dataset)
            .withColumn("_one", probability(vector_to_array("_used")))
            .withColumn("probability", array_to_vector(F.array(1 - one, one)))
            .withColumn("prediction", (one > 0.5).cast("double"))
            .drop("_used", "_one")
        )
