"""Contributions of inputs against Shapley values by their definition."""

from itertools import permutations
from types import SimpleNamespace as Node

import numpy as np

from blotter.operators import explanations as X

INPUTS = 4
GROUPS = np.array([0, 0, 1, 2, 3])


def grown_tree(rng, tree, rows, depth=4):
    """A random tree over ``rows`` in the form in which trees are saved."""
    nodes = []

    def grow(rows, depth):
        node = Node(id=len(nodes), prediction=rng.normal(), rawCount=len(rows), leftChild=-1, rightChild=-1, split=None)
        nodes.append(Node(treeID=tree, nodeData=node))
        feature = int(rng.integers(rows.shape[1]))
        left = rows[:, feature] <= 0.5
        if depth and left.any() and not left.all():
            categories = feature == 1
            node.split = Node(featureIndex=feature, leftCategoriesOrThreshold=[0.0] if categories else [0.5], numCategories=2 if categories else -1)
            node.leftChild, node.rightChild = grow(rows[left], depth - 1), grow(rows[~left], depth - 1)
        return node.id

    grow(rows, depth)
    return nodes


def value(nodes, row, known):
    """A tree's mean over the unknown inputs."""
    tree = {n.nodeData.id: n.nodeData for n in nodes}

    def at(node):
        if node.leftChild < 0:
            return node.prediction
        left, right = tree[node.leftChild], tree[node.rightChild]
        if GROUPS[node.split.featureIndex] in known:
            return at(left if row[node.split.featureIndex] <= 0.5 else right)
        return (left.rawCount * at(left) + right.rawCount * at(right)) / node.rawCount

    return at(tree[0])


def test_contributions_average_over_all_orders():
    rng = np.random.default_rng(9)
    rows = rng.integers(0, 2, (40, len(GROUPS))).astype(float)
    trees = [grown_tree(rng, t, rows) for t in range(5)]
    weights = [1.0, 0.1, 0.1, 0.1, 0.1]
    explainer = X.TreeExplainer([n for t in trees for n in t], weights, GROUPS, INPUTS)

    def log_odds(row, known):
        return sum(2 * w * value(t, row, known) for t, w in zip(trees, weights))

    assert np.isclose(explainer.base, log_odds(rows[0], set()))
    orders = list(permutations(range(INPUTS)))
    for row, found in zip(rows[:8], explainer.contributions(rows[:8][:, explainer.features])):
        want = np.zeros(INPUTS)
        for order in orders:
            for k, one in enumerate(order):
                want[one] += log_odds(row, set(order[: k + 1])) - log_odds(row, set(order[:k]))
        assert np.allclose(found, want / len(orders))


def test_a_model_without_splits_has_no_contributions():
    leaf = Node(treeID=0, nodeData=Node(id=0, prediction=0.3, rawCount=5, leftChild=-1, rightChild=-1, split=None))
    explainer = X.TreeExplainer([leaf], [1.0], GROUPS, INPUTS)
    assert explainer.base == 0.6 and not explainer.contributions(np.zeros((3, 0))).any()
