"""Outlines of areas and near repeats against plain searches."""

import random
from fractions import Fraction

import numpy as np
import pytest

from blotter.operators import geography
from blotter.plans import planning, quality
from blotter.session import materialize, setting


def exactly_inside(points, p):
    """Whether p lies in the convex hull of some points: no line through two of them parts it from the rest."""
    def cross(a, b, c):
        (ax, ay), (bx, by), (cx, cy) = (tuple(map(Fraction, q)) for q in (a, b, c))
        return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)

    for a in points:
        for b in points:
            if a != b and all(cross(a, b, q) >= 0 for q in points) and cross(a, b, p) < 0:
                return False
    return True


def test_outlines_hold_their_edges_exactly():
    rnd = random.Random(2)
    for _ in range(60):
        points = [(rnd.randint(0, 6) / 10, 41 + rnd.randint(0, 6) / 10) for _ in range(rnd.randint(3, 9))]
        corners = geography.outline(*np.array(points).T)
        tested = [(x / 20, 41 + y / 20) for x in range(13) for y in range(13)]
        if len(corners) > 2:
            found = geography.inside(corners, *np.array(tested).T)
            assert found.tolist() == [exactly_inside(points, p) for p in tested]
    assert len(geography.outline(np.arange(5.0), np.arange(5.0))) == 2


def test_landed_incidents_match_their_areas(spark, tables_dir):
    box = "latitude BETWEEN 41.6 AND 42.1 AND longitude BETWEEN -87.9 AND -87.5 AND community_area IS NOT NULL"
    stored = spark.read.parquet(f"{tables_dir}/incident_records.parquet").where(box).toPandas()
    hulls = {int(a): geography.outline(g["longitude"], g["latitude"]) for a, g in stored.groupby("community_area")}
    outlines = geography.area_outlines(spark.read.parquet(f"{tables_dir}/incident_records.parquet").repartition(40)).collect()
    assert {r.community_area: list(zip(r.x, r.y)) for r in outlines} == {a: list(map(tuple, h)) for a, h in hulls.items() if len(h) > 2}
    rows = quality.community_area_match(spark, tables_dir).collect()
    assert rows and all(r.matching_areas == sorted(r.matching_areas) for r in rows)
    for r in rows:
        known = r.community_area in hulls and len(hulls[r.community_area]) > 2
        assert r.misplaced == (known and r.community_area not in r.matching_areas)


def test_areas_without_an_outline(spark):
    incidents = spark.createDataFrame([(5, 41.7, -87.6), (5, 41.8, -87.6), (None, 41.9, -87.6)], "community_area int, latitude double, longitude double")
    records = spark.createDataFrame([(1, 5, 41.7, -87.6), (2, None, 41.7, -87.6)], "id long, community_area int, latitude double, longitude double")
    found = geography.community_area_match(records, geography.area_outlines(incidents)).collect()
    assert sorted((r.id, r.matching_areas, r.misplaced) for r in found) == [(1, [], False), (2, [], False)]


WEEK = 7 * 86_400_000


def plain_repeats(rows, metres=200.0):
    """Followed ids of each category and week, over all pairs of located rows."""
    lat, lon = np.radians(rows["latitude"].to_numpy()), np.radians(rows["longitude"].to_numpy())
    n = 6378137.0 / np.sqrt(1 - 6.69437999014e-3 * np.sin(lat) ** 2)
    points = np.stack([n * np.cos(lat) * np.cos(lon), n * np.cos(lat) * np.sin(lon), n * (1 - 6.69437999014e-3) * np.sin(lat)], axis=1)
    out = {}
    for category, i in rows.reset_index(drop=True).groupby("primary_type").groups.items():
        ids, date, xyz = rows["id"].to_numpy()[i], rows["date"].to_numpy()[i], points[i]
        near = (((xyz[:, None] - xyz[None]) ** 2).sum(axis=2) <= metres**2) & (ids[:, None] != ids[None])
        later = date[None] - date[:, None]
        for week in range(1, 9):
            hit = near & (later > (week - 1) * WEEK) & (later <= week * WEEK)
            out[category, week] = (len(set(ids)), len(set(ids[hit.any(axis=1)])))
    return out


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_near_repeats(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{tables}/incident_records.parquet").toPandas()
    rows = rows.dropna(subset=["date", "latitude", "longitude", "primary_type"])
    found = planning.near_repeats(spark, tables).collect()
    assert {(r.primary_type, r.week): (r.incidents, r.followed) for r in found} == plain_repeats(rows)


def test_near_repeats_at_one_place(spark):
    # Made-up incidents: copies and one id twice at a place, a week's exact end, and another category.
    rows = [(1, 0), (1, 0), (1, 5), (2, WEEK), (3, WEEK + 1), (3, WEEK + 1)]
    rows = [(i, "THEFT", t, 41.8, -87.6) for i, t in rows] + [(4, "FRAUD", 1, 41.8, -87.6), (5, None, 1, 41.8, -87.6)]
    found = geography.near_repeats(spark.createDataFrame(rows, "id long, primary_type string, date long, latitude double, longitude double"))
    got = {(r.primary_type, r.week): r.followed for r in found.collect() if r.followed}
    assert got == {("THEFT", 1): 2, ("THEFT", 2): 1}


def test_near_pairs_are_reduced_where_they_meet(spark, capsys):
    columns = "id long, primary_type string, latitude double, longitude double, date long"
    rows = spark.createDataFrame([(i, "THEFT", 41.8, -87.6, i * 86_400_000) for i in range(3)], columns)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = geography.near_repeats(rows)
        found.explain()
        assert [r.followed for r in found.orderBy("week").collect()] == [2, 0, 0, 0, 0, 0, 0, 0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "hashpartitioning(point" not in plan


def test_points_are_shuffled_by_block_before_they_are_copied(spark, monkeypatch, capsys):
    def shown(rows):
        rows.explain()
        return materialize(rows)

    columns = "id long, primary_type string, latitude double, longitude double, date long"
    rows = spark.createDataFrame([(i, "THEFT", 41.8, -87.6 + i / 1000, i * 86_400_000) for i in range(60)], columns)
    monkeypatch.setattr(geography, "materialize", shown)
    monkeypatch.setattr(geography, "POINTS_PER_TASK", 20)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        found = geography.near_repeats(rows).orderBy("week").collect()
    assert [r.followed for r in found] == [59, 0, 0, 0, 0, 0, 0, 0]
    pairs = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    assert "SortMergeJoin" in pairs and pairs.count("Exchange hashpartitioning(primary_type") == pairs.count("Exchange") == 2
