"""Feature chain and model properties on small hand-built rows and the stored tables."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F
from blotter.operators import models as M
from blotter.plans import modelling as P


def test_index_order_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    test = spark.createDataFrame([("c",), ("a",), ("b",), ("zz",)], "v string")
    idx = StringIndexer(inputCol="v", outputCol="i", handleInvalid="keep", stringOrderType="frequencyDesc").fit(train)
    got = {r.v: r.i for r in idx.transform(test).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0, "zz": 3.0}
    ohe = OneHotEncoder(inputCols=["i"], outputCols=["o"], dropLast=True).fit(idx.transform(train))
    vecs = {r.v: r.o.toArray().tolist() for r in ohe.transform(idx.transform(test)).collect()}
    assert vecs["a"] == [0.0, 1.0, 0.0] and vecs["zz"] == [0.0, 0.0, 0.0]


def test_variance_selector_drops_only_constant_slots(spark):
    rows = [(1.0, 0.0, 5.0), (0.0, 1.0, 5.0), (0.0, 0.0, 5.0), (float("nan"), 0.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="v", handleInvalid="keep").transform(df)
    sel = M.VarianceSlotSelector(inputCol="v", outputCol="kept")
    assert list(sel.fit(vec).getIndices()) == [0, 1]


def test_variance_matches_brute_force(spark, tables_dir):
    from statistics import variance

    from blotter.operators import sampling as S

    got = {r.position: r.variance for r in P.variance_select(spark, tables_dir).collect()}
    train_ids = {
        r.id for r in S.train_test_split(P.model_rows(spark, tables_dir)).where("split = 'train'").select("id").collect()
    }
    train_only = {r.id for r in S.train_test_split(P.model_rows(spark, tables_dir)).where("split = 'test'").select("id").collect()}
    # Ids present in both splits (repeated records) cannot be told apart here; leave them out.
    vectors = [r.raw_features for r in P.assemble_features(spark, tables_dir).collect() if r.id in train_ids - train_only]
    width = len(vectors[0])
    for pos in [width - 1, width - 4, width - 8, width - 14]:
        col = [v[pos] for v in vectors]
        if pos in got:
            assert math.isclose(got[pos], variance(col), rel_tol=0.05)


def test_chain_save_load_and_unseen(spark, tables_dir, tmp_path):
    rows = P.model_rows(spark, tables_dir)
    run = P.fit_chain(spark, rows, str(tmp_path / "chain"))
    again = PipelineModel.load(str(tmp_path / "chain" / "feature_chain"))
    _, test_rows = P.split(rows)
    a = {r.id: r.features.toArray().tolist() for r in run.chain.transform(test_rows).collect()}
    b = {r.id: r.features.toArray().tolist() for r in again.transform(test_rows).collect()}
    assert a == b
    unseen = test_rows.limit(1).withColumn("beat", F.lit("NEVER-SEEN"))
    assert again.transform(unseen).count() == 1
    cyc = [s for s in again.stages if type(s).__name__ == "CyclicalEncoder"]
    assert sorted(s.getPeriod() for s in cyc) == [7.0, 12.0, 24.0]
    assert run.train.count() + run.test.count() == rows.count()


def test_split_is_fitted_on_train_only(spark, tables_dir, tmp_path):
    rows = P.model_rows(spark, tables_dir)
    run = P.fit_chain(spark, rows, str(tmp_path / "chain2"))
    train_rows, _ = P.split(rows)
    labels = M.indexer_of(run.chain).labelsArray[3]
    beats = {r.beat if r.beat is not None else "Unknown" for r in train_rows.select("beat").distinct().collect()}
    assert set(labels) == beats


def test_feature_groups_from_chain(spark, tables_dir):
    got = {r.feature_group: (r.feature_count, r.description) for r in P.feature_groups(spark, tables_dir).collect()}
    assert got["Categorical (OHE)"] == (4, "primary_type, iucr, location_description, beat")
    assert got["Numerical"] == (5, "district, community_area, x_coordinate, y_coordinate, domestic")
    assert got["Cyclical sin/cos"][0] == 6 and got["Geospatial ECEF"] == (3, "ecef_x, ecef_y, ecef_z")


def test_grid_summary_reads_the_run(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame(
        [(Vectors.dense([float(i % 7), float(i % 3)]), float(i % 2), i) for i in range(60)], ["features", "label", "id"]
    )
    est = LogisticRegression(maxIter=2)
    cv = M.cross_validate(est, {"regParam": [0.1, 0.01]}, df, folds=2, parallelism=1)
    rows = M.grid_summary(spark, {"LR": cv}).collect()
    assert [(r.model, r.param, r.values_tested) for r in rows] == [("LR", "regParam", "0.01, 0.1")]
    assert len(M.grid_results(cv)) == 2


def test_pilot_features_skip_incomplete_rows(spark, tables_dir):
    feats = P.pilot_features(spark, tables_dir)
    assert feats.where(F.size("features") != 17).count() == 0
    # Some located rows have no community area, and only few.
    located = spark.read.parquet(f"{tables_dir}/incident_records.parquet").where("latitude IS NOT NULL AND date IS NOT NULL").count()
    assert 0.8 * located < feats.count() < located


def test_unit_save_load_scores_identically(spark, tables_dir, tmp_path):
    rows = P.model_rows(spark, tables_dir)
    run = P.fit_chain(spark, rows, str(tmp_path / "unit_chain"))
    forest = M.random_forest(num_trees=5, max_bins=64).fit(run.train)
    unit = PipelineModel(stages=[*run.chain.stages, forest])
    path = str(tmp_path / "unit")
    unit.write().overwrite().save(path)
    unit.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    _, test_rows = P.split(rows)
    before = sorted(tuple(r) for r in M.scored_rows(unit.transform(test_rows)).collect())
    after = sorted(tuple(r) for r in M.scored_rows(loaded.transform(test_rows)).collect())
    assert len(before) == len(after)
    for a, b in zip(before, after):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) <= 1e-12
