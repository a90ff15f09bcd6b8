"""Shapley values of boosted trees: what each model input adds to a prediction.

A prediction's value when only some inputs are known is the trees' mean over the
unknown ones: a split on an unknown input gives the mean of its branches, weighted
by the training rows that took each. An input's Shapley value is its effect
averaged over all orders in which the inputs can become known.

The values are sums over leaves. Only the few inputs on a leaf's path matter for
it, and each either leads to the leaf or away from it, so a small table per leaf
holds the contributions of every case.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.boosting import BoostedTreesModel
from blotter.operators.models import assembler_inputs, indexer_of

#: Rows whose leaf cases are looked up at a time.
ROWS_AT_ONCE = 4096


def contribution_table(unknown: np.ndarray) -> np.ndarray:
    """Contributions of the inputs on one path to a leaf of value 1, for each case.

    ``unknown`` holds, for each input, the share of training rows that its splits
    let pass. Bit k of a case tells whether input k leads to the leaf.
    """
    count = len(unknown)
    leads = (np.arange(1 << count)[:, None] >> np.arange(count)) & 1
    weights = [factorial(s) * factorial(count - s - 1) / factorial(count) for s in range(count)]
    out = np.zeros(leads.shape)
    for k in range(count):
        # Coefficient s: the sum over all choices of s known inputs among the others.
        known = np.zeros((len(leads), count))
        known[:, 0] = 1
        for i in set(range(count)) - {k}:
            more = known * unknown[i]
            more[:, 1:] += known[:, :-1] * leads[:, i, None]
            known = more
        out[:, k] = (leads[:, k] - unknown[k]) * (known @ weights)
    return out


@dataclass
class _Leaf:
    value: float
    #: For each input on the path: its splits as (split number, whether the path goes left).
    splits: dict[int, list[tuple[int, bool]]]
    unknown: np.ndarray
    table: np.ndarray = field(init=False)

    def __post_init__(self):
        self.table = self.value * contribution_table(self.unknown)


class TreeExplainer:
    """Contributions of grouped features to the log-odds that boosted trees give.

    ``nodes`` are the rows of the saved trees, ``weights`` the trees' weights and
    ``groups`` the input that each feature belongs to.
    """

    def __init__(self, nodes: list, weights: list[float], groups: np.ndarray, inputs: int):
        self.inputs = inputs
        trees: dict[int, dict] = {}
        for row in nodes:
            trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData
        self.features = sorted({n.split.featureIndex for t in trees.values() for n in t.values() if n.leftChild >= 0})
        place = {f: i for i, f in enumerate(self.features)}
        self._splits: list[tuple[int, np.ndarray, bool]] = []
        self._leaves: list[_Leaf] = []
        for number, tree in trees.items():
            open_ = [(tree[0], {}, {})]
            while open_:
                node, splits, passed = open_.pop()
                if node.leftChild < 0:
                    # A margin m stands for log-odds of 2 m.
                    value = 2.0 * weights[number] * node.prediction
                    self._leaves.append(_Leaf(value, splits, np.array([passed[g] for g in splits])))
                    continue
                group, at = int(groups[node.split.featureIndex]), len(self._splits)
                limits = np.array(node.split.leftCategoriesOrThreshold)
                self._splits.append((place[node.split.featureIndex], limits, node.split.numCategories >= 0))
                for child, left in ((tree[node.leftChild], True), (tree[node.rightChild], False)):
                    ahead = {g: list(s) for g, s in splits.items()}
                    ahead.setdefault(group, []).append((at, left))
                    share = child.rawCount / node.rawCount
                    open_.append((child, ahead, passed | {group: passed.get(group, 1.0) * share}))
        self.base = float(sum(leaf.value * leaf.unknown.prod() for leaf in self._leaves))

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """A row of input contributions for each row of the values of ``features``."""
        out = np.zeros((len(rows), self.inputs))
        for begin in range(0, len(rows), ROWS_AT_ONCE):
            part = rows[begin : begin + ROWS_AT_ONCE]
            left = [np.isin(part[:, f], limits) if categories else part[:, f] <= limits[0] for f, limits, categories in self._splits]
            found = out[begin : begin + ROWS_AT_ONCE]
            for leaf in self._leaves:
                case = np.zeros(len(part), np.int64)
                for k, splits in enumerate(leaf.splits.values()):
                    leads = np.logical_and.reduce([left[at] == side for at, side in splits])
                    case |= leads.astype(np.int64) << k
                if leaf.splits:
                    found[:, list(leaf.splits)] += leaf.table[case]
        return out


def explainer_of(unit: PipelineModel) -> TreeExplainer:
    """The explainer of a scoring unit that ends in boosted trees.

    The inputs are those that the feature chain assembles. The indicator slots
    of a category are one input.
    """
    model = next(s for s in unit.stages if isinstance(s, BoostedTreesModel))
    selector = next(s for s in unit.stages if isinstance(s, VectorSlicer))
    labels = [len(values) for values in indexer_of(unit).labelsArray]
    inputs = len(assembler_inputs())
    groups = np.repeat(np.arange(inputs), labels + [1] * (inputs - len(labels)))[selector.getIndices()]
    return TreeExplainer(model.nodes(), model.getOrDefault(model.treeWeights), groups, inputs)


def input_names() -> list[str]:
    """The 18 inputs in order, categories by their column."""
    return [name.removesuffix("_ohe") for name in assembler_inputs()]


def explained(scored: DataFrame, explainer: TreeExplainer) -> DataFrame:
    """Add base, contributions (one for each input, in order) and main_input to rows with ``features``.

    ``base`` is the log-odds without any known input. ``main_input`` has the
    contribution of greatest size, the first of equals.
    """

    def contributions(features: pd.Series) -> pd.Series:
        rows = np.stack(features.to_numpy()) if len(features) else np.zeros((0, len(explainer.features)))
        return pd.Series(list(explainer.contributions(rows)))

    used = VectorSlicer(inputCol="features", outputCol="_used", indices=explainer.features or [0])
    found = F.pandas_udf(contributions, "array<double>")(vector_to_array("_used"))
    sizes = F.transform("contributions", F.abs)
    names = F.array(*(F.lit(n) for n in input_names()))
    return (
        used.transform(scored)
        .withColumn("contributions", found)
        .withColumn("base", F.lit(explainer.base))
        .withColumn("main_input", F.get(names, F.array_position(sizes, F.array_max(sizes)).cast("int") - 1))
        .drop("_used")
    )
