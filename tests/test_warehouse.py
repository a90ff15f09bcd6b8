"""Sinks and catalog tables: exact round trips, layout and rerun behaviour."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import warehouse as W
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources import catalog


def _rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def incidents_df(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/incident_records.parquet")


def test_parquet_round_trip(spark, tables_dir, incidents_df):
    assert _rows(W.parquet_write(spark, tables_dir)) == _rows(incidents_df)
    back = W.parquet_write(spark, tables_dir, codec="gzip")
    assert back.schema == incidents_df.schema


def test_external_table_keeps_files(spark, tables_dir, incidents_df):
    df = W.external_parquet_table(spark, tables_dir)
    assert _rows(df) == _rows(incidents_df)
    assert os.path.exists(f"{tables_dir}/incident_records.parquet")


def test_layout_one_file_per_year_bucket_and_pruning(spark, incidents_df, tmp_path):
    catalog.create_database(spark, "layout_test", str(tmp_path / "db"))
    name = "layout_test.crimes"
    catalog.partitioned_bucketed_table(incidents_df, name, path=str(tmp_path / "t"))
    assert _rows(spark.table(name), INCIDENT_COLUMNS) == _rows(incidents_df, INCIDENT_COLUMNS)
    for year_dir in glob.glob(str(tmp_path / "t" / "year=*")):
        buckets = [os.path.basename(f).split("_")[-1].split(".")[0] for f in glob.glob(f"{year_dir}/part-*")]
        assert len(buckets) == len(set(buckets))
    plan = spark.table(name).where("year = 2010")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2010" in plan
    # A second batch replaces only the years it carries.
    batch = incidents_df.where("year = 2010").withColumn("block", F.lit("REPLACED"))
    catalog.partitioned_bucketed_table(batch, name)
    t = spark.table(name)
    assert t.where("year = 2010").select("block").distinct().collect()[0].block == "REPLACED"
    assert t.where("year <> 2010 OR year IS NULL").count() == incidents_df.where("year <> 2010 OR year IS NULL").count()


def test_create_table_as_keeps_first_rows(spark, tables_dir):
    from blotter.operators.features import feature_view

    df = W.create_table_as(spark, tables_dir)
    view = feature_view(spark.read.parquet(f"{tables_dir}/incident_records.parquet"))
    assert _rows(df) == _rows(view, ["id", "primary_type", "arrest_flag"])


def test_csv_export_round_trip(spark, tables_dir, incidents_df):
    from blotter.operators.analysis import arrest_rate_by_district

    assert _rows(W.csv_export(spark, tables_dir)) == _rows(arrest_rate_by_district(incidents_df))


def test_text_table_keeps_commas(spark, tables_dir, incidents_df):
    got = _rows(W.text_table_overwrite(spark, tables_dir))
    want = _rows(incidents_df.groupBy("primary_type").count())
    assert got == want
    assert any(r[0] and "," in r[0] for r in got)


def test_external_csv_table(spark, tables_dir):
    want = spark.read.parquet(f"{tables_dir}/model_predictions.parquet")
    assert _rows(W.external_csv_table(spark, tables_dir)) == _rows(want, ["model", "id", "label", "prediction", "score"])


def test_rebuild_counts_and_rerun(spark, tables_dir, incidents_df, tmp_path):
    path = f"{tables_dir}/incident_records.parquet"
    first, got = (
        {r.table_name: (r.table_type, r.record_count) for r in W.rebuild_warehouse(spark, path, "rerun_test", str(tmp_path / "db")).collect()}
        for _ in range(2)
    )
    assert first == got
    n = incidents_df.count()
    complete = incidents_df.where("date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL").count()
    assert got["crimes"] == ("external", n)
    assert got["crimes_optimized"] == ("managed", n)
    assert got["crimes_features"] == ("view", complete)
    assert got["crimes_sample"] == ("managed", min(850_000, complete))
    assert got["arrest_balance"][0] == "view"


def test_rebuilt_feature_view_equals_operator(spark, tables_dir, tmp_path):
    from blotter.operators.features import feature_view

    path = f"{tables_dir}/incident_records.parquet"
    W.rebuild_warehouse(spark, path, "rebuild_test", str(tmp_path / "db"))
    sql_view = spark.table("rebuild_test.crimes_features")
    op_view = feature_view(spark.read.parquet(path))
    assert sql_view.columns == op_view.columns
    assert _rows(sql_view) == _rows(op_view)


def test_reconcile_and_dataset_info(spark, tables_dir):
    rec = {r.store: (r.rows, r.matches) for r in W.reconcile_counts(spark, tables_dir).collect()}
    n = spark.read.parquet(f"{tables_dir}/incident_records.parquet").count()
    assert rec == {"staging": (n, True), "warehouse": (n, True), "optimized": (n, True)}
    info = {r.table_name: r for r in W.dataset_info(spark, tables_dir).collect()}
    assert info["incident_records"].record_count == n and info["incident_records"].column_count == 22
    assert info["landing_lines"].description


def test_analysis_publish_equals_reports(spark, tables_dir, incidents_df):
    from blotter.operators import analysis as A

    got = {(r.query, r.group_value): r for r in W.analysis_publish(spark, tables_dir).collect()}
    for r in A.arrest_rate_by_district(incidents_df).collect():
        g = got[("q1", str(r.district))]
        assert (g.crime_count, g.arrests, g.arrest_rate) == (r.total_crimes, r.arrests, r.arrest_rate)
    for r in A.count_by_hour(incidents_df).collect():
        g = got[("q3", str(r.hour_of_day))]
        assert g.crime_count == r.crime_count and g.arrests is None
    assert {("q7", "true"), ("q7", "false")} <= set(got)
    assert spark.table("serving.q1_results").count() == A.arrest_rate_by_district(incidents_df).count()


def test_bucketed_layout_prunes_buckets_and_skips_the_shuffle(spark, incidents_df, tmp_path):
    from blotter.operators.analysis import arrest_rate_by_district

    catalog.create_database(spark, "bucket_test", str(tmp_path / "db"))
    name = "bucket_test.crimes"
    catalog.partitioned_bucketed_table(incidents_df, name, path=str(tmp_path / "t"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        one = spark.table(name).where("district = 5").groupBy("district").count()
        one = one._jdf.queryExecution().executedPlan().toString()
        grouped = spark.table(name).groupBy("district").count()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SelectedBucketsCount: 1 out of 22" in one
    assert "Exchange" not in grouped and "Bucketed: true" in grouped
    assert sorted(map(tuple, arrest_rate_by_district(spark.table(name)).collect())) == sorted(
        map(tuple, arrest_rate_by_district(incidents_df).collect())
    )
