"""Boosted trees against MLlib's, and how their rows are held."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from blotter.functions.expressions import ROW_KEY
from blotter.operators import boosting as B
from blotter.operators import models as M


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Rows with one indicator of 40 categories, a number that is often 0 and one with many values."""
    rng = np.random.default_rng(3)
    rows = []
    for key in range(3000):
        category, some, many = int(rng.integers(40)), float(rng.integers(-2, 3)), rng.normal()
        chance = 1 / (1 + np.exp(-(category % 5 - 2 + some * many)))
        rows.append((key, Vectors.sparse(42, [category, 40, 41], [1.0, some, many]), float(rng.random() < chance)))
    rows[0] = (0, Vectors.dense(rows[0][1].toArray()), rows[0][2])
    path = str(tmp_path_factory.mktemp("boosting") / "rows")
    spark.createDataFrame(rows, [ROW_KEY, "features", "label"]).write.parquet(path)
    return path


def test_trees_are_those_of_mllib(spark, stored, tmp_path):
    parts = spark.read.schema(f"{ROW_KEY} long, features {B.VECTOR_PARTS}, label double").parquet(stored)
    rows = spark.read.parquet(stored)
    B.fit_boosted_trees(parts, depth=4, rounds=4).save(str(tmp_path / "model"))
    ours = B.BoostedTreesModel.load(str(tmp_path / "model")).transform(rows)
    theirs = M.gbt(max_iter=4, maxDepth=4, stepSize=0.1).fit(rows).transform(rows)
    found, want = (
        np.array(df.orderBy(ROW_KEY).select(M.probability_of_one(df), "prediction").collect()) for df in (ours, theirs)
    )
    assert np.allclose(found, want, atol=1e-9)


def test_a_row_takes_little_room_however_many_features_there_are():
    bins = B.Bins([np.array([0.5])] * 5000)
    batch = B.pa.RecordBatch.from_pydict({"indices": [[7, 4999], [3]], "values": [[1.0, 1.0], [0.2]], "label": [1.0, 0.0]})
    (out,) = B._binned([batch], bins)
    rows = np.frombuffer(out.column("rows")[0].as_py(), np.uint16).reshape(2, -1)
    assert rows.tolist() == [[15, 9999], [10000, 10000]]


def test_features_without_any_difference_give_one_leaf(spark, tmp_path):
    rows = spark.createDataFrame([(i, Vectors.dense([2.0]), float(i % 4 == 0)) for i in range(8)], [ROW_KEY, "features", "label"])
    rows.write.parquet(str(tmp_path / "rows"))
    parts = spark.read.schema(f"{ROW_KEY} long, features {B.VECTOR_PARTS}, label double").parquet(str(tmp_path / "rows"))
    model = B.fit_boosted_trees(parts, rounds=1)
    assert [n.nodeData.rawCount for n in model.nodes()] == [8]
    found = model.transform(rows).agg(F.min(M.probability_of_one(rows)), F.max("prediction")).first()
    assert tuple(found) == pytest.approx((1 / (1 + np.exp(1.0)), 0.0))


def test_sums_of_residuals_are_exact_in_any_order():
    rng = np.random.default_rng(5)
    bins = B.Bins([np.array([0.5])])
    block = np.full((1, 5000), bins.count, np.uint8), rng.choice([-1.0, 1.0], 5000), rng.normal(size=5000), None
    residuals = B._advanced(block, B.Tree.of_depth(1), bins, weight=0.1, depth=1, unit=2.0**-38)[3]
    assert len({sum(rng.permutation(residuals).tolist()) for _ in range(20)}) == 1


def test_large_tables_are_dealt_to_one_task_for_each_core():
    assert [B.tasks_for(rows, 12) for rows in (1, 120_000, 10_000_000, 60_000_000)] == [1, 3, 12, 30]


def test_rows_are_added_up_for_the_smaller_child_of_each_split():
    tree = B.Tree.of_depth(2)
    tree.bin[:3], tree.rows[:] = [4, 2, -1], [10, 6, 4, 5, 1, 0, 0]
    assert B._smaller_children(tree, 1).tolist() == [2]
    assert B._smaller_children(tree, 2).tolist() == [4]
