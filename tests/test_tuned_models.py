"""Tuning, scoring and publishing jobs with small grids, against the limits that their results must keep."""

import pytest
from blotter.operators import models as M
from blotter.plans import modelling as P

GRIDS = {"RF": {"numTrees": [5], "maxDepth": [2, 8]}, "GBT": {"maxDepth": [3], "stepSize": [0.1]}}


def held_out(spark, tables_dir):
    return P.split(P._tuning_rows(spark, tables_dir))[1]


def test_the_better_setting_wins_and_the_unit_survives_a_reload(spark, tables_dir, tmp_path):
    chain_run = P.fit_chain(spark, P._tuning_rows(spark, tables_dir), str(tmp_path))
    run = P.tune(chain_run, "RF", GRIDS["RF"])
    metrics = dict(M.grid_results(run.cv))
    assert metrics["maxDepth=8, numTrees=5"] > metrics["maxDepth=2, numTrees=5"]
    assert run.cv.bestModel.getOrDefault("maxDepth") == 8
    unit, path = P.scoring_unit(run), str(tmp_path / "unit")
    unit.write().overwrite().save(path)
    rows = held_out(spark, tables_dir)
    first, again = (sorted(map(tuple, M.scored_rows(u.transform(rows)).collect())) for u in (unit, P.PipelineModel.load(path)))
    assert first == again


def test_publishing_gives_both_models_and_every_serving_table(spark, tables_dir):
    counts = {r.table_name: r.record_count for r in P.serving_publish(spark, tables_dir, GRIDS).collect()}
    assert counts == {"dataset_info": 5, "schema_info": 22, "feature_groups": 4, "grid_summary": 4, "ml_evaluation": 2}
    metrics = spark.table("serving.ml_evaluation").collect()
    assert {r.model for r in metrics} == set(P.MODEL_NAMES.values()) and min(r.auc_roc for r in metrics) >= 0.70


def test_training_job_reports_held_out_metrics(spark, tables_dir):
    metrics = P.arrest_model_training(spark, tables_dir, GRIDS).collect()
    assert {r.model for r in metrics} == set(P.MODEL_NAMES.values())
    assert all(r.auc_roc >= 0.70 and 0 < r.auc_pr <= 1 for r in metrics)
