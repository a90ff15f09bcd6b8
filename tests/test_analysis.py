import pytest
from sql_compare import assert_matches_sql

from blotter.operators import analysis as A
from blotter.plans import analysis as P

CASES = [
    ("arrest_rate_by_district", A.ARREST_RATE_BY_DISTRICT_SQL),
    ("top_incident_types", A.TOP_INCIDENT_TYPES_SQL),
    ("count_by_hour", A.COUNT_BY_HOUR_SQL),
    ("arrest_rate_by_year", A.ARREST_RATE_BY_YEAR_SQL),
    ("count_by_month", A.COUNT_BY_MONTH_SQL),
    ("arrest_rate_by_area", A.ARREST_RATE_BY_AREA_SQL),
    ("arrest_rate_by_domestic", A.ARREST_RATE_BY_DOMESTIC_SQL),
    ("district_rate_ranking", A.DISTRICT_RATE_RANKING_SQL),
    ("class_counts", A.CLASS_COUNTS_SQL),
    ("count_by_year", A.COUNT_BY_YEAR_SQL),
    ("class_balance", A.CLASS_BALANCE_SQL),
    ("latest_years", A.LATEST_YEARS_SQL),
    ("arrest_rate_by_type", A.ARREST_RATE_BY_TYPE_SQL),
    ("arrest_rate_by_hour_and_type", A.ARREST_RATE_BY_HOUR_AND_TYPE_SQL),
    ("incidents_by_beat_year", A.INCIDENTS_BY_BEAT_YEAR_SQL),
    ("update_lag_by_year", A.UPDATE_LAG_BY_YEAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, sql):
    assert_matches_sql(getattr(P, name)(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(P, name)(spark, odd_dir), sql, odd_dir)


def test_rate_rounds_half_up(spark):
    from blotter.functions.expressions import rate

    df = spark.createDataFrame([(23, 160), (0, 0), (1, 3), (2, 3)], "a long, n long")
    got = [r[0] for r in df.select(rate("a", "n")).collect()]
    assert got == [14.38, None, 33.33, 66.67]


def test_rate_by_counts_null_flag_in_total_only(spark):
    df = spark.createDataFrame(
        [(1, True), (1, None), (1, False), (None, True)], "district int, arrest boolean"
    )
    out = A.arrest_rate_by_district(df).collect()
    assert [tuple(r) for r in out] == [(1, 3, 1, 33.33)]


def test_preview_takes_smallest_ids(spark, tables_dir):
    rows = P.preview(spark, tables_dir).collect()
    ids = [r.id for r in rows]
    assert ids == sorted(ids) and len(ids) == 10
    all_ids = sorted(r.id for r in spark.read.parquet(f"{tables_dir}/incident_records.parquet").select("id").collect())
    assert ids == all_ids[:10]
