"""Reports for planning patrols: expected arrests, volume forecasts and hot spots.

Each first reduces the incident rows to counts per district, month or rounded
position; everything after that works on these small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.expressions import count_true, epoch_ms_to_timestamp, geo_to_ecef, hour_of_day, rate
from blotter.operators.components import connected_components
from blotter.session import materialize


def patrol_priorities(scored: DataFrame, incidents: DataFrame) -> DataFrame:
    """Rank districts and hours of day by the arrests that each model expects there.

    ``scored`` has model, id, label and score. An incident's time and district
    come from its most recently updated row (ties: earliest time, then smallest
    district); scored rows without them are left out.
    """
    order = F.struct(
        F.col("updated_on").isNull(), -F.col("updated_on"),
        F.col("date").isNull(), F.col("date"),
        F.col("district").isNull(), F.col("district"),
    )
    latest = incidents.groupBy("id").agg(F.min_by(F.struct("date", "district"), order).alias("v")).select("id", "v.*")
    placed = scored.join(latest.where("date is not null and district is not null"), "id")
    # Decimals add up to the same sum in any order.
    expected = F.round(F.sum(F.col("score").cast("decimal(20,12)")), 4).cast("double")
    totals = placed.groupBy("model", "district", hour_of_day("date").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("incidents"),
        expected.alias("expected_arrests"),
        count_true(F.col("label") == 1.0).alias("arrests"),
    )
    best = Window.partitionBy("model").orderBy(F.desc("expected_arrests"), "district", "hour_of_day")
    return totals.withColumn("priority", F.row_number().over(best).cast("int"))


PATROL_PRIORITIES_SQL = """
WITH latest AS (
  SELECT id, date, district FROM incident_records
  QUALIFY row_number() OVER (PARTITION BY id
      ORDER BY updated_on DESC NULLS LAST, date NULLS LAST, district NULLS LAST) = 1),
totals AS (
  SELECT model, district, hour(epoch_ms(date))::INTEGER AS hour_of_day, count(*)::BIGINT AS incidents,
         round(sum(score::DECIMAL(20, 12)), 4)::DOUBLE AS expected_arrests,
         (count(*) FILTER (WHERE label = 1.0))::BIGINT AS arrests
  FROM model_predictions JOIN latest USING (id)
  WHERE date IS NOT NULL AND district IS NOT NULL
  GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY model
             ORDER BY expected_arrests DESC, district, hour_of_day))::INTEGER AS priority
FROM totals
"""


def district_volume_forecast(incidents: DataFrame, first_month: str = "2025-07") -> DataFrame:
    """Forecast each district's incidents for the 12 months from ``first_month`` on.

    The forecast is the district's volume in the year before, spread over the
    months as all districts' incidents of the last three years are. Only rows
    before ``first_month`` enter it. ``actual`` is the month's count where the
    table reaches that far, else NULL.
    """
    month = F.trunc(epoch_ms_to_timestamp("date").cast("date"), "month")
    counts = materialize(
        incidents.where("date is not null and district is not null")
        .groupBy("district", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    start = F.to_date(F.lit(f"{first_month}-01"))
    past = counts.where(F.col("month") < start)
    last_year = F.when(F.col("month") >= F.add_months(start, -12), F.col("actual")).otherwise(0)
    levels = past.groupBy("district").agg(F.sum(last_year).alias("level"))

    whole = Window.partitionBy()
    monthly = past.where(F.col("month") >= F.add_months(start, -36)).groupBy("month").agg(F.sum("actual").alias("n"))
    season = monthly.groupBy(F.month("month").alias("of_year")).agg(F.avg("n").alias("n"))
    season = season.select("of_year", (F.col("n") / F.sum("n").over(whole)).alias("share"))

    months = F.sequence(start, F.add_months(start, 11), F.expr("interval 1 month"))
    ahead = levels.withColumn("month", F.explode(months)).withColumn("of_year", F.month("month"))
    last = counts.agg(F.max("month")).first()[0]
    known = F.when(F.col("month") <= F.lit(last), F.coalesce("actual", F.lit(0)))
    return (
        ahead.join(season, "of_year", "left")
        .join(counts, ["district", "month"], "left")
        .select(
            "district",
            "month",
            (F.col("level") * F.coalesce("share", F.lit(1 / 12))).alias("forecast"),
            known.cast("long").alias("actual"),
        )
    )


def _thousandths(degrees: str) -> Column:
    return F.round(F.round(F.col(degrees).cast("double"), 3) * 1000).cast("int")


def _pairs_within(positions: DataFrame, others: DataFrame, metres: float) -> DataFrame:
    """(at, other, n) of every position and every other at most ``metres`` away, itself included.

    Positions are dealt to cubes with sides of that length, so partners lie in
    the same or an adjacent cube, and cubes join by equality.
    """
    sides = ("x", "y", "z")

    def cube(side: str) -> Column:
        return F.floor(F.col(side) / metres)

    near = positions.select("at", *sides)
    for side in sides:
        near = near.withColumn(f"cube_{side}", F.explode(F.sequence(cube(side) - 1, cube(side) + 1)))
    there = others.select(
        F.col("at").alias("other"), "n", *(F.col(s).alias(f"other_{s}") for s in sides), *(cube(s).alias(f"cube_{s}") for s in sides)
    )
    squared = sum(((F.col(s) - F.col(f"other_{s}")) ** 2 for s in sides), F.lit(0.0))
    joined = near.join(there, [f"cube_{s}" for s in sides])
    return joined.where(squared <= metres * metres).select("at", "other", "n")


def incident_hotspots(
    incidents: DataFrame, metres: float = 300.0, least_rows: int = 5, least_share: float = 0.001
) -> DataFrame:
    """Cluster incident positions by density, across district boundaries.

    Positions are rounded to 3 decimals. One is dense if at least ``least_rows``
    rows, and at least ``least_share`` of all, lie within ``metres`` of it; dense
    positions that near to each other, and chains of them, form a hot spot.
    Rank 1 has the most incidents, ties by smallest position.
    """
    rows = materialize(
        incidents.where("latitude is not null and longitude is not null")
        .groupBy(_thousandths("latitude").alias("lat"), _thousandths("longitude").alias("lon"), "district")
        .agg(F.count(F.lit(1)).alias("n"), count_true("arrest").alias("arrests"))
        # Orders positions by latitude, then longitude.
        .withColumn("at", (F.col("lat") + 90_000).cast("long") * 1_000_000 + F.col("lon") + 180_000)
    )
    total = rows.agg(F.sum("n")).first()[0] or 0
    x, y, z = geo_to_ecef(F.col("lat") / 1000, F.col("lon") / 1000)
    positions = materialize(
        rows.groupBy("at", "lat", "lon").agg(F.sum("n").alias("n")).select("at", "n", x.alias("x"), y.alias("y"), z.alias("z"))
    )
    around = _pairs_within(positions, positions, metres).groupBy("at").agg(F.sum("n").alias("around"))
    enough = max(least_rows, least_share * total)
    dense = materialize(positions.join(around.where(F.col("around") >= enough), "at", "left_semi"))
    links = _pairs_within(dense, dense, metres).where("at < other").select("at", "other")
    spots = dense.join(connected_components(links), F.col("at") == F.col("node"), "left").select(
        "at", F.coalesce("root", "at").alias("spot")
    )
    found = rows.join(spots, "at").groupBy("spot").agg(
        F.sum("n").alias("incidents"),
        F.sum("arrests").alias("arrests"),
        F.count_distinct("district").alias("districts"),
        *((f(c) / 1000).alias(f"{name}_{full}") for c, full in (("lat", "latitude"), ("lon", "longitude"))
          for name, f in (("min", F.min), ("max", F.max))),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("incidents"), "spot")).cast("int")
    return found.select(
        rank.alias("rank"), "incidents", "arrests", rate("arrests", "incidents").alias("arrest_rate"), "districts",
        "min_latitude", "max_latitude", "min_longitude", "max_longitude",
    )
