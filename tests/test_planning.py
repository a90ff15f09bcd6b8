import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from sql_compare import assert_matches_sql

from blotter.operators import planning as P
from blotter.operators.drift import feature_drift
from blotter.plans import planning
from blotter.sources.tables import incidents


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_patrol_priorities_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(planning.patrol_priorities(spark, path), P.PATROL_PRIORITIES_SQL, path)


def test_forecast_beats_repeating_the_last_year_and_ignores_later_rows(spark, tables_dir):
    rows = incidents(spark, tables_dir)
    got = {(r.district, r.month): r for r in P.district_volume_forecast(rows).collect()}
    assert all(r.forecast is not None and r.forecast >= 0 for r in got.values())
    monthly = _monthly(rows)
    known = [r for r in got.values() if r.actual is not None]
    assert known and all(r.actual == monthly.get((r.district, r.month), 0) for r in known)
    error = sum(abs(r.forecast - r.actual) for r in known)
    naive = sum(abs(monthly.get((r.district, r.month.replace(year=r.month.year - 1)), 0) - r.actual) for r in known)
    assert error <= 1.1 * naive
    july = 1_751_328_000_000  # 2025-07-01
    before = {(r.district, r.month): r.forecast for r in P.district_volume_forecast(rows.where(f"date < {july}")).collect()}
    assert before == {k: r.forecast for k, r in got.items()}


def _monthly(rows):
    counts = Counter()
    for r in rows.where("date is not null and district is not null").select("district", "date").collect():
        day = datetime(1970, 1, 1) + timedelta(milliseconds=r.date)
        counts[r.district, date(day.year, day.month, 1)] += 1
    return counts


def _ecef(lat, lon):
    phi, lam, e2 = math.radians(lat), math.radians(lon), 6.69437999014e-3
    n = 6378137.0 / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    return n * math.cos(phi) * math.cos(lam), n * math.cos(phi) * math.sin(lam), n * (1 - e2) * math.sin(phi)


def test_hotspots_match_brute_force(spark, small_dir):
    rows = incidents(spark, small_dir).where("latitude is not null and longitude is not null").collect()
    at = {}
    for r in rows:
        at.setdefault((round(r.latitude, 3), round(r.longitude, 3)), []).append(r)
    points = {p: _ecef(*p) for p in at}
    near = {p: [q for q in points if math.dist(points[p], points[q]) <= 300] for p in points}
    dense = {p for p in points if sum(len(at[q]) for q in near[p]) >= max(5, len(rows) / 1000)}
    spots, left = [], set(dense)
    while left:
        spot, todo = set(), [left.pop()]
        while todo:
            p = todo.pop()
            spot.add(p)
            more = [q for q in near[p] if q in left]
            left -= set(more)
            todo += more
        spots.append(spot)
    spots.sort(key=lambda s: (-sum(len(at[p]) for p in s), min(s)))
    want = []
    for rank, spot in enumerate(spots, 1):
        own = [r for p in spot for r in at[p]]
        lats, lons = zip(*spot)
        want.append(
            (rank, len(own), sum(r.arrest is True for r in own), len({r.district for r in own} - {None}),
             min(lats), max(lats), min(lons), max(lons))
        )
    got = planning.incident_hotspots(spark, small_dir).drop("arrest_rate").orderBy("rank").collect()
    assert want and [tuple(r) for r in got] == want


def test_hotspots_of_an_empty_table(spark, small_dir):
    assert P.incident_hotspots(incidents(spark, small_dir).where("false")).count() == 0


def test_drift_statistic(spark):
    old = spark.createDataFrame([(1.0, "a", None), (2.0, "b", None), (3.0, "b", None), (4.0, None, None)], "x double, t string, e int")
    new = spark.createDataFrame([(3.0, "b", 1), (4.0, "é", 2)], "x double, t string, e int")
    one = {r.feature: r for r in feature_drift(old, new, ["x", "t", "e"]).collect()}
    other = {r.feature: r for r in feature_drift(new, old, ["x", "t", "e"]).collect()}
    assert one["x"].ks_statistic == 0.5 and (one["x"].old_rows, one["x"].new_rows) == (4, 2)
    assert one["x"].critical_value == pytest.approx(math.sqrt(-math.log(0.025) / 2 * 6 / 8))
    assert one["t"].ks_statistic == 0.5 and one["t"].old_rows == 3
    assert (one["e"].ks_statistic, one["e"].critical_value, one["e"].drifted) == (None, None, False)
    for name, r in one.items():
        assert (other[name].ks_statistic, other[name].drifted) == (r.ks_statistic, r.drifted)


def test_drift_of_shifted_values(spark):
    old = spark.range(2000).selectExpr("id % 100 as x", "id % 7 as same")
    new = spark.range(2000).selectExpr("id % 100 + 20 as x", "id % 7 as same")
    got = {r.feature: r for r in feature_drift(old, new, ["x", "same"]).collect()}
    assert got["x"].ks_statistic == pytest.approx(0.2) and got["x"].drifted
    assert got["same"].ks_statistic == 0 and not got["same"].drifted


def test_landed_batch_is_compared_with_the_warehouse(spark, small_dir):
    rows = planning.feature_drift(spark, small_dir).collect()
    assert len(rows) == 15 and all(r.old_rows > 0 and r.new_rows > 0 for r in rows)
    assert spark.table("serving.feature_drift").count() == 15
