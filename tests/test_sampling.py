import math

from pyspark.sql import functions as F

from blotter.operators import sampling as S
from blotter.plans import sampling as P


def _within(count, n, f):
    return abs(count - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1


def _model_rows(spark, tables_dir):
    from blotter.operators.features import model_input
    from blotter.sources.tables import incidents

    return model_input(incidents(spark, tables_dir, row_key=True))


def test_random_rows_exact_and_stable(spark, tables_dir):
    a = sorted(tuple(r) for r in P.random_rows(spark, tables_dir).collect())
    assert len(a) == 5
    df = spark.read.parquet(f"{tables_dir}/incident_records.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = sorted(tuple(r) for r in P.random_rows(spark, tables_dir).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b
    small = df.limit(3)
    assert S.random_rows(small, k=5).count() == 3


def test_capped_sample_size(spark, tables_dir):
    rows = _model_rows(spark, tables_dir)
    n = rows.count()
    assert S.capped_sample(rows, target=n * 10).count() == n
    kept = S.capped_sample(rows, target=2000).count()
    assert _within(kept, n, 2000 / n)
    assert S.capped_sample(rows.limit(0), target=10).count() == 0


def test_split_is_disjoint_exhaustive_and_stable(spark, tables_dir):
    df = P.train_test_split(spark, tables_dir)
    n = df.count()
    train = df.where("split = 'train'").count()
    assert train + df.where("split = 'test'").count() == n
    assert _within(train, n, 0.8)
    again = P.train_test_split(spark, tables_dir).repartition(7)
    assert again.where("split = 'train'").count() == train


def test_split_independent_of_sample_draw(spark, tables_dir):
    rows = _model_rows(spark, tables_dir)
    tagged = S.train_test_split(rows).withColumn("d", S.draw(rows, 42, "sample"))
    train_low = tagged.where("split = 'train' AND d < 0.5").count()
    low = tagged.where("d < 0.5").count()
    assert _within(train_low, low, 0.8)


def test_stratified_keeps_class_shares(spark, tables_dir):
    rows = _model_rows(spark, tables_dir)
    full = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    kept = {r.label: r["count"] for r in S.stratified_sample(rows).groupBy("label").count().collect()}
    for c, n in full.items():
        assert _within(kept[c], n, 0.1)


def test_geo_sample_size(spark, tables_dir):
    from blotter.operators.features import feature_view
    from blotter.sources.tables import incidents

    view = feature_view(incidents(spark, tables_dir, row_key=True))
    assert _within(P.geo_sample(spark, tables_dir).count(), view.count(), 0.01)


def test_scenario_resample_hits_target_shares(spark, tables_dir):
    rows = _model_rows(spark, tables_dir)
    targets = spark.read.parquet(f"{tables_dir}/scenario_targets.parquet")
    kept = S.scenario_resample(rows, targets)
    pos40 = kept.where("scenario = 'positives_40'")
    n = pos40.count()
    share = pos40.where("label = 1.0").count() / n
    assert abs(share - 0.4) < 0.03
    listed = {r.value for r in targets.where("scenario = 'type_shift'").collect()}
    types = {r.primary_type for r in kept.where("scenario = 'type_shift'").select("primary_type").distinct().collect()}
    assert types <= listed


def test_copies_draw_independently(spark):
    df = spark.createDataFrame([(1, i) for i in range(4000)], "id long, _row_key long").withColumn("id", F.lit(1))
    kept = S.bernoulli(df, 0.5).count()
    assert _within(kept, 4000, 0.5)
