"""The modelling jobs over the stored tables, against counts made in plain Python."""

from collections import Counter

import pytest
from blotter.operators import sampling as S
from blotter.operators.features import fill_missing
from blotter.plans import modelling as P
from blotter.plans import sampling
from blotter.schema import CATEGORICAL_COLUMNS


def test_indices_follow_frequency_and_vectors_follow_indices(spark, small_dir):
    rows = fill_missing(S.train_test_split(P.model_rows(spark, small_dir))).collect()
    order = {}
    for c in CATEGORICAL_COLUMNS:
        counts = Counter(r[c] for r in rows if r["split"] == "train")
        order[c] = {v: i for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v.encode())))}
    want = Counter((r.id, *(float(order[c].get(r[c], len(order[c]))) for c in CATEGORICAL_COLUMNS)) for r in rows)
    assert Counter(map(tuple, P.string_index(spark, small_dir).collect())) == want

    def place(vector, width):
        assert len(vector) == width and sum(vector) in (0.0, 1.0)
        return float(vector.index(1.0)) if 1.0 in vector else float(width)

    vectors = P.one_hot_encode(spark, small_dir).collect()
    found = Counter((r.id, *(place(r[f"{c}_ohe"], len(order[c])) for c in CATEGORICAL_COLUMNS)) for r in vectors)
    assert found == want


def test_json_export_writes_every_row_of_both_splits(spark, small_dir):
    tagged = S.train_test_split(P.model_rows(spark, small_dir))
    want = {r["split"]: r["count"] for r in tagged.groupBy("split").count().collect()}
    assert {r["split"]: r["rows"] for r in P.json_split_export(spark, small_dir).collect()} == want


def test_limit_sample_is_exact_and_spread_over_the_years(spark, tables_dir):
    located = spark.read.parquet(f"{tables_dir}/incident_records.parquet").where(
        "date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    drawn = sampling.limit_sample(spark, tables_dir, n=1000)
    assert drawn.count() == 1000
    years = located.join(drawn.select("id").distinct(), "id", "left_semi").select("year").distinct().count()
    assert years >= located.where("year > 2000").select("year").distinct().count()
    assert sampling.limit_sample(spark, tables_dir).count() == located.count()
