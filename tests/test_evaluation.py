import math

import pytest
from blotter.plans import evaluation as P


def _scored(spark, pairs, model="m"):
    rows = [(model, float(s), float(l), 1.0 if s > 0.5 else 0.0) for s, l in pairs]
    return spark.createDataFrame(rows, "model string, score double, label double, prediction double")


def test_scenario_evaluation_shapes(spark, tables_dir):
    rows = P.scenario_evaluation(spark, tables_dir).collect()
    assert len(rows) == 9
    for r in rows:
        assert 0 < r.positives < r.rows and 0.0 <= r.auc_pr <= 1.0
        if r.scenario == "positives_40":
            assert abs(r.positives / r.rows - 0.4) < 0.05
        if r.scenario == "positives_10":
            assert abs(r.positives / r.rows - 0.1) < 0.05


def weighted_area(rows):
    """Area under the PR curve of (score, label, weight) rows: trapezoids from (0, first precision)."""
    total = sum(w for _, label, w in rows if label == 1.0)
    area = true = false = last = 0.0
    before = None
    for score in sorted({s for s, _, _ in rows}, reverse=True):
        true += sum(w for s, label, w in rows if s == score and label == 1.0)
        false += sum(w for s, label, w in rows if s == score and label != 1.0)
        precision = true / (true + false)
        area += (true / total - last) * (precision + (precision if before is None else before)) / 2
        last, before = true / total, precision
    return area


def test_scenario_areas_equal_those_of_weighted_rows(spark, tables_dir):
    """Downsampling gives about the area that all rows give when each is weighted by its chance to be kept."""
    scored = spark.read.parquet(f"{tables_dir}/model_predictions.parquet").toPandas()
    found = {(r.scenario, r.model): r.auc_pr for r in P.scenario_evaluation(spark, tables_dir).collect()}
    positive = scored["label"].mean()
    for scenario, share in (("positives_40", 0.4), ("positives_10", 0.1)):
        keep = {1.0: share / positive, 0.0: (1 - share) / (1 - positive)}
        for model, rows in scored.groupby("model"):
            grouped = rows.groupby(["score", "label"]).size().reset_index(name="n")
            weights = [(s, label, n * keep[label]) for s, label, n in grouped.itertuples(index=False)]
            assert abs(found[scenario, model] - weighted_area(weights)) <= 0.05
