import math

import pytest
from sql_compare import assert_matches_sql

from blotter.operators import features as FT
from blotter.plans import features as P

CASES = [
    ("decode_incident_time", FT.DECODE_INCIDENT_TIME_SQL),
    ("feature_view", FT.FEATURE_VIEW_SQL),
    ("model_input", FT.MODEL_INPUT_SQL),
    ("fill_missing", FT.FILL_MISSING_SQL),
    ("cyclical_encode", FT.CYCLICAL_ENCODE_SQL),
    ("geo_to_ecef", FT.GEO_TO_ECEF_SQL),
    ("filter_complete", FT.FILTER_COMPLETE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, sql):
    assert_matches_sql(getattr(P, name)(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(P, name)(spark, odd_dir), sql, odd_dir)


def test_time_decoding_ignores_session_zone(spark):
    import datetime as dt

    from blotter.functions.expressions import epoch_ms_to_timestamp, timestamp_to_epoch_ms

    # 2015-03-08 02:30 is a wall-clock hour skipped in New York; it must survive.
    df = spark.createDataFrame([(1441459800123,), (1425781800000,), (None,)], "ms long")
    for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select(epoch_ms_to_timestamp("ms").alias("t")).select(
            "t", timestamp_to_epoch_ms("t").alias("back")
        ).collect()
        assert rows[0].t == dt.datetime(2015, 9, 5, 13, 30, 0, 123000)
        assert rows[1].t == dt.datetime(2015, 3, 8, 2, 30)
        assert [r.back for r in rows] == [1441459800123, 1425781800000, None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_sunday_is_day_one(spark):
    ms = 1704585600000  # 2024-01-07 00:00, a Sunday
    df = spark.createDataFrame([(1, ms)], "id long, date long")
    assert FT.decode_incident_time(df).collect()[0].day_of_week == 1


def test_cyclical_encoder_values_and_save(spark, tmp_path):
    df = spark.createDataFrame([(0,), (6,), (12,), (None,)], "h int")
    enc = FT.CyclicalEncoder(inputCol="h", outputCol="hour", period=24)
    path = str(tmp_path / "enc")
    enc.save(path)
    loaded = FT.CyclicalEncoder.load(path)
    assert loaded.getPeriod() == 24.0
    rows = loaded.transform(df).collect()
    got = [(r.hour_sin, r.hour_cos) for r in rows]
    for (s, c), (ws, wc) in zip(got[:3], [(0, 1), (1, 0), (0, -1)]):
        assert abs(s - ws) < 1e-12 and abs(c - wc) < 1e-12
    assert got[3] == (None, None)


def test_ecef_known_points(spark):
    df = spark.createDataFrame([(0.0, 0.0), (90.0, 0.0), (41.88, -87.63), (None, 1.0)], "latitude double, longitude double")
    rows = FT.GeoToEcef().transform(df).collect()
    assert math.isclose(rows[0].ecef_x, 6378137, abs_tol=1e-6)
    assert math.isclose(rows[1].ecef_z, 6356752.314, abs_tol=1e-3)
    assert [round(v, 3) for v in (rows[2].ecef_x, rows[2].ecef_y, rows[2].ecef_z)] == [196668.693, -4751839.088, 4235689.383]
    assert rows[3].ecef_x is None


def test_fill_keeps_blank_text(spark):
    df = spark.createDataFrame([(None, " ", None)], "primary_type string, iucr string, district int")
    df = df.selectExpr("primary_type", "iucr", "'x' AS location_description", "CAST(NULL AS STRING) AS beat",
                       "district", "1 AS community_area", "2.0 AS x_coordinate", "CAST(NULL AS DOUBLE) AS y_coordinate")
    r = FT.fill_missing(df).collect()[0]
    assert r.primary_type == "Unknown" and r.iucr == " " and r.beat == "Unknown"
    assert r.district == -1.0 and r.community_area == 1.0 and r.y_coordinate == -1.0
