"""Calibrated probabilities and the review queue against plain versions."""

import random

import pytest

from blotter.operators import predictions as O
from blotter.plans import evaluation as P

from sql_compare import assert_matches_sql


def plain_fit(pairs):
    """Isotonic regression by its max-min formula: score -> probability."""
    scores = sorted({s for s, _ in pairs})
    n = [sum(1 for s, _ in pairs if s == x) for x in scores]
    positive = [sum(y for s, y in pairs if s == x) for x in scores]

    def mean(a, b):
        return sum(positive[a : b + 1]) / sum(n[a : b + 1])

    size = range(len(scores))
    return {scores[i]: max(min(mean(a, b) for b in size if b >= i) for a in size if a <= i) for i in size}


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_probabilities_are_the_isotonic_fit(spark, partitions):
    rnd = random.Random(3)
    rows = [("a", s, float(rnd.random() < s)) for s in (rnd.randint(0, 40) / 40 for _ in range(300))]
    rows += [("b", s, y) for s, y in [(0.1, 0.0), (0.2, 1.0), (0.3, 0.0), (0.4, 1.0)]]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for copies in (1, 2):
            found = O.calibrated_probabilities(spark.createDataFrame(rows * copies, "model string, score double, label double")).collect()
            for model in "ab":
                want = plain_fit([(s, y) for m, s, y in rows if m == model])
                assert {r.score: pytest.approx(r.probability, abs=1e-12) for r in found if r.model == model} == want
            assert sum(r.incidents for r in found) == copies * len(rows)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_expected_arrests_equal_those_observed(spark, tables_dir):
    rows = P.calibrated_probabilities(spark, tables_dir).toPandas()
    assert not rows.duplicated(["model", "score"]).any()
    for _, model in rows.sort_values("score").groupby("model"):
        assert (model["incidents"] * model["probability"]).sum() == pytest.approx(model["arrests"].sum())
        assert model["probability"].is_monotonic_increasing


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_review_queue(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(P.review_queue(spark, tables), O.REVIEW_QUEUE_SQL, tables)
