"""Positions and areas: outlines, misplaced incidents and near repeats."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.expressions import geo_to_ecef, rate
from blotter.operators.analysis import complete_rows
from blotter.schema import CITY_BOX
from blotter.session import materialize, setting

#: Tasks' partial outlines of an area that are joined in one task before the last step.
JOINED_TOGETHER = 64
#: Bound on the rounding error of a difference of products, as a share of their sizes.
ROUNDING = 1e-15

WEEK = 7 * 86_400_000
#: Side of the cells in which near points meet, in multiples of what counts as near.
CELL_REACHES = 2
#: Cells in a block, along each axis of space and along time. Points are shuffled by block.
BLOCK_CELLS = {"x": 8, "y": 8, "z": 8, "t": 4}
POINTS_PER_TASK = 50_000
#: Off, a join takes rows as they are if both sides are dealt out by some of its keys.
DEALT_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def turn(ax: float, ay: float, bx: float, by: float, px: float, py: float) -> int:
    """On which side of the line from a to b the point p lies: 1 left, -1 right, 0 exactly on it.

    Where rounding could change the sign, exact fractions decide.
    """
    one, two = (bx - ax) * (py - ay), (by - ay) * (px - ax)
    cross = one - two
    if abs(cross) <= ROUNDING * (abs(one) + abs(two)):
        ax, ay, bx, by, px, py = map(Fraction, (ax, ay, bx, by, px, py))
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return (cross > 0) - (cross < 0)


def outline(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Corners of the convex hull of some points, counter-clockwise from the leftmost one.

    Points on one line give its two ends, equal points one.
    """
    points = np.unique(np.stack([x, y], axis=1), axis=0).tolist()
    if len(points) < 3:
        return np.array(points)

    def chain(points: list) -> list:
        corners: list = []
        for p in points:
            while len(corners) > 1 and turn(*corners[-2], *corners[-1], *p) <= 0:
                corners.pop()
            corners.append(p)
        return corners[:-1]

    return np.array(chain(points) + chain(points[::-1]))


def inside(corners: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which points lie in an outline, its edges and corners included."""
    (left, low), (right, high) = corners.min(axis=0), corners.max(axis=0)
    found = (x >= left) & (x <= right) & (y >= low) & (y <= high)
    for (ax, ay), (bx, by) in zip(corners, np.roll(corners, -1, axis=0)):
        at = np.flatnonzero(found)
        one, two = (bx - ax) * (y[at] - ay), (by - ay) * (x[at] - ax)
        cross = one - two
        within = cross >= 0
        for i in np.flatnonzero(np.abs(cross) <= ROUNDING * (np.abs(one) + np.abs(two))):
            within[i] = turn(*map(float, (ax, ay, bx, by, x[at[i]], y[at[i]]))) >= 0
        found[at[~within]] = False
    return found


def area_outlines(incidents: DataFrame, box: dict[str, float] = CITY_BOX) -> DataFrame:
    """Convex hull of each community area's positions in the city: community_area, x and y (arrays of corners).

    Each task reduces its rows to corners first, so only few points of an area
    meet, however many incidents it has. Areas whose positions all lie on one
    line have no outline.
    """
    rows = incidents.where(
        F.col("community_area").isNotNull()
        & F.col("latitude").between(box["lat_min"], box["lat_max"])
        & F.col("longitude").between(box["lon_min"], box["lon_max"])
    ).select(F.col("community_area").cast("int").alias("community_area"), F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    schema = "community_area int, x double, y double"

    def corners(rows: pd.DataFrame) -> pd.DataFrame:
        found = [(area, *p) for area, points in rows.groupby("community_area") for p in outline(points["x"], points["y"]).tolist()]
        return pd.DataFrame(found, columns=["community_area", "x", "y"])

    def in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = corners(batch if kept is None else pd.concat([kept, batch]))
        if kept is not None:
            yield kept

    partial = rows.mapInPandas(in_task, schema).withColumn("part", F.spark_partition_id() % JOINED_TOGETHER)
    joined = partial.groupBy("community_area", "part").applyInPandas(lambda p: corners(p[["community_area", "x", "y"]]), schema)

    def whole(rows: pd.DataFrame) -> pd.DataFrame:
        found = outline(rows["x"], rows["y"])
        one = [(rows["community_area"].iloc[0], found[:, 0], found[:, 1])] if len(found) > 2 else []
        return pd.DataFrame(one, columns=["community_area", "x", "y"])

    return joined.groupBy("community_area").applyInPandas(whole, "community_area int, x array<double>, y array<double>")


def community_area_match(records: DataFrame, outlines: DataFrame) -> DataFrame:
    """Every area whose outline contains a record's position, and whether the recorded area is not one of them.

    Expects located records with id and community_area. The outlines, at most
    one for each 16-bit area code, are held by every task.
    """
    areas = {r.community_area: np.array([r.x, r.y]).T for r in outlines.orderBy("community_area").collect()}

    @F.pandas_udf("array<int>")
    def matching(x: pd.Series, y: pd.Series) -> pd.Series:
        x, y = x.to_numpy(), y.to_numpy()
        found: list[list[int]] = [[] for _ in range(len(x))]
        for area, corners in areas.items():
            for i in np.flatnonzero(inside(corners, x, y)):
                found[i].append(area)
        return pd.Series(found, dtype=object)

    area, places = F.col("community_area").cast("int"), F.col("matching_areas")
    known = F.lit(False) if not areas else F.coalesce(area.isin(list(areas)), F.lit(False))
    return (
        records.select("id", area.alias("community_area"), matching("longitude", "latitude").alias("matching_areas"))
        .select("id", "community_area", "matching_areas", (known & ~F.coalesce(F.array_contains(places, area), F.lit(False))).alias("misplaced"))
    )


def near_repeats(incidents: DataFrame, metres: float = 200.0, weeks: int = 8) -> DataFrame:
    """How many incidents of each category another one followed, close by, in each of the next weeks.

    Incidents at one place and time are one point, with their smallest and
    greatest id: these two tell whether some other id is among them. Points meet
    in cells of space and time, each copied to all cells that lie in its reach. The
    shuffle is by blocks of many cells, and the copies are made after it, so that few
    points travel more than once. Two axes are enough for the cells: near points are
    near along each of them, and the
    ground lies nearly across the axis along which it is furthest from the Earth's
    centre. The join's pairs go straight into the smallest and greatest following id
    of each point and week, in the tasks that join them, so they are never stored or
    shuffled.
    """
    place = ["primary_type", "latitude", "longitude", "date"]
    rows = materialize(complete_rows(incidents).where(F.col("primary_type").isNotNull()).select("id", *place).distinct())
    x, y, z = geo_to_ecef("latitude", "longitude")
    points = materialize(
        rows.groupBy(*place).agg(F.min("id").alias("low"), F.max("id").alias("high")).select("*", x.alias("x"), y.alias("y"), z.alias("z"))
    )
    side, span = CELL_REACHES * metres, weeks * WEEK
    out = points.agg(F.count(F.lit(1)).alias("points"), *(F.avg(F.abs(F.col(c))).alias(c) for c in "xyz")).first()
    axes = [*sorted("xyz", key=lambda c: out[c] or 0.0)[:2], "t"]
    tasks = -(-out["points"] // POINTS_PER_TASK) or 1
    block = ["primary_type", *(f"block_{c}" for c in axes)]

    def block_of(number: Column, axis: str) -> Column:
        return F.floor(number / BLOCK_CELLS[axis])

    # The first and last cell that a point is copied to, along each axis.
    reached = {c: [F.floor((F.col(c) + by) / side) for by in (-metres, metres)] for c in axes[:2]}
    reached["t"] = [F.floor(F.col("date") / span) - 1, F.floor(F.col("date") / span)]
    own = {c: F.floor(F.col(c) / side) for c in axes[:2]} | {"t": reached["t"][1]}
    first = points.select(*place, "x", "y", "z", *(block_of(own[c], c).alias(f"block_{c}") for c in axes)).repartition(tasks, *block)
    first = first.select(
        F.struct(*place).alias("point"), F.col("date").alias("since"), *(F.col(c).alias(f"{c}0") for c in "xyz"),
        *block, *(own[c].alias(f"cell_{c}") for c in axes),
    )
    second = points.select("primary_type", "date", "x", "y", "z", "low", "high")
    for c in axes:
        second = second.withColumn(f"block_{c}", F.explode(F.sequence(*(block_of(n, c) for n in reached[c]))))
    second = second.repartition(tasks, *block)
    for c in axes:
        second = second.withColumn(f"cell_{c}", F.explode(F.sequence(*reached[c])))
        second = second.where(block_of(F.col(f"cell_{c}"), c) == F.col(f"block_{c}"))
    cell = [*block, *(f"cell_{c}" for c in axes)]

    later = F.col("date") - F.col("since")
    apart = reduce(Column.__add__, (F.pow(F.col(c) - F.col(f"{c}0"), 2) for c in "xyz"))
    found = (
        first.join(second, cell)
        .where((later > 0) & (later <= span) & (apart <= metres * metres))
        .groupBy(*cell, "point", F.ceil(later / WEEK).cast("int").alias("week"))
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .select("point.*", "week", "low", "high")
    )
    with setting(points.sparkSession, DEALT_BY_ALL_KEYS, "false"):
        found = materialize(found)
    other = (F.col("low") != F.col("id")) | (F.col("high") != F.col("id"))
    counts = rows.join(found, place).where(other).groupBy("primary_type", "week").agg(F.count_distinct("id").alias("followed"))
    totals = rows.groupBy("primary_type").agg(F.count_distinct("id").alias("incidents"))
    every = totals.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    return every.join(counts, ["primary_type", "week"], "left").select(
        "primary_type",
        "week",
        "incidents",
        F.coalesce("followed", F.lit(0)).cast("long").alias("followed"),
        rate(F.coalesce("followed", F.lit(0)), "incidents").alias("followed_rate"),
    )
