"""Grouped volume and arrest-rate questions over incident rows.

All operators are lazy ``DataFrame -> DataFrame`` functions. Grouped counts
run as partial (map-side) and final hash aggregation, so a hot key such as a
district holding a tenth of all rows is reduced inside each task before the
shuffle. Top-k reports use ``orderBy().limit()``, which Spark plans as a
per-partition top-k followed by a single small merge.

Each operator has a reference SQL constant beside it (DuckDB dialect, the
table registered as a view under its own name) that states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.expressions import count_true, epoch_ms_to_timestamp, hour_of_day, rate


def rate_by(
    df: DataFrame,
    key: str,
    flag: str = "arrest",
    drop_null_key: bool = True,
    total_name: str = "total_crimes",
    positive_name: str = "arrests",
    rate_name: str = "arrest_rate",
) -> DataFrame:
    """Rows, positive rows and their percentage per value of ``key``.

    A NULL flag counts in the total but not as a positive. With
    ``drop_null_key`` rows whose key is NULL are left out; otherwise NULL is a
    group of its own. Ordered by key.
    """
    if drop_null_key:
        df = df.where(F.col(key).isNotNull())
    out = df.groupBy(key).agg(
        F.count(F.lit(1)).alias(total_name), count_true(flag).alias(positive_name)
    )
    return out.select(
        key, total_name, positive_name, rate(positive_name, total_name).alias(rate_name)
    ).orderBy(F.asc_nulls_last(key))


def _rate_sql(key: str, where: str) -> str:
    return f"""
SELECT {key},
       count(*)::BIGINT AS total_crimes,
       (count(*) FILTER (WHERE arrest))::BIGINT AS arrests,
       ((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS arrest_rate
FROM incident_records
WHERE {where}
GROUP BY {key}
"""


def arrest_rate_by_district(incidents: DataFrame) -> DataFrame:
    """Incidents, arrests and arrest rate per district; NULL districts dropped."""
    return rate_by(incidents, "district")


ARREST_RATE_BY_DISTRICT_SQL = _rate_sql("district", "district IS NOT NULL")


def top_incident_types(incidents: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent categories; ties by category (binary order, NULL last)."""
    counts = incidents.groupBy("primary_type").agg(F.count(F.lit(1)).alias("crime_count"))
    return counts.orderBy(F.desc("crime_count"), F.asc_nulls_last("primary_type")).limit(k)


TOP_INCIDENT_TYPES_SQL = """
SELECT primary_type, count(*)::BIGINT AS crime_count
FROM incident_records
GROUP BY primary_type
ORDER BY crime_count DESC, primary_type ASC NULLS LAST
LIMIT 15
"""


def count_by_hour(incidents: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows per hour of day of the epoch-millisecond time; empty hours absent."""
    return (
        incidents.where(F.col(date_col).isNotNull())
        .groupBy(hour_of_day(date_col).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("crime_count"))
        .orderBy("hour_of_day")
    )


COUNT_BY_HOUR_SQL = """
SELECT (floor(date / 3600000) % 24)::INTEGER AS hour_of_day, count(*)::BIGINT AS crime_count
FROM incident_records
WHERE date IS NOT NULL
GROUP BY 1
"""


def arrest_rate_by_year(incidents: DataFrame, first_year: int = 2001) -> DataFrame:
    """Incidents, arrests and arrest rate per stored year, from ``first_year`` on.

    The predicate is on the stored column, so on a year-partitioned table it
    prunes partitions.
    """
    return rate_by(incidents.where(F.col("year") >= first_year), "year")


ARREST_RATE_BY_YEAR_SQL = _rate_sql("year", "year >= 2001")


def count_by_month(incidents: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows per calendar month of the time, over all years."""
    return (
        incidents.where(F.col(date_col).isNotNull())
        .groupBy(F.month(epoch_ms_to_timestamp(date_col)).alias("month_num"))
        .agg(F.count(F.lit(1)).alias("crime_count"))
        .orderBy("month_num")
    )


COUNT_BY_MONTH_SQL = """
SELECT month(epoch_ms(date))::INTEGER AS month_num, count(*)::BIGINT AS crime_count
FROM incident_records
WHERE date IS NOT NULL
GROUP BY 1
"""


def arrest_rate_by_area(incidents: DataFrame) -> DataFrame:
    """Incidents, arrests and arrest rate per community area; NULL areas dropped."""
    return rate_by(incidents, "community_area")


ARREST_RATE_BY_AREA_SQL = _rate_sql("community_area", "community_area IS NOT NULL")


def arrest_rate_by_domestic(incidents: DataFrame) -> DataFrame:
    """Incidents, arrests and arrest rate for domestic and other incidents."""
    return rate_by(incidents, "domestic")


ARREST_RATE_BY_DOMESTIC_SQL = _rate_sql("domestic", "domestic IS NOT NULL")


def complete_rows(incidents: DataFrame) -> DataFrame:
    """Rows that have a time and a position -- the rows features and models use.

    The predicate is on the raw stored columns, so it reaches the Parquet scan.
    """
    return incidents.where(
        F.col("date").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


_COMPLETE = "date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"


def district_rate_ranking(incidents: DataFrame) -> DataFrame:
    """Districts of located, dated rows ranked by arrest rate; NULL district kept.

    Rank 1 is the highest rate; ties go to the smaller district, NULL last.
    The ranking window runs over the aggregated rows, one per district.
    """
    rates = rate_by(
        complete_rows(incidents),
        "district",
        drop_null_key=False,
        total_name="total",
    )
    order = Window.orderBy(F.desc("arrest_rate"), F.asc_nulls_last("district"))
    return rates.withColumn("rank", F.row_number().over(order).cast("int")).orderBy("rank")


DISTRICT_RATE_RANKING_SQL = f"""
WITH r AS (
  SELECT district, count(*)::BIGINT AS total,
         (count(*) FILTER (WHERE arrest))::BIGINT AS arrests,
         ((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*)))::DOUBLE / 100
             AS arrest_rate
  FROM incident_records WHERE {_COMPLETE}
  GROUP BY district)
SELECT district, total, arrests, arrest_rate,
       (row_number() OVER (ORDER BY arrest_rate DESC, district ASC NULLS LAST))::INTEGER AS rank
FROM r
"""


def class_counts(incidents: DataFrame) -> DataFrame:
    """Rows per arrest class (NULL its own class) among located, dated rows."""
    return complete_rows(incidents).groupBy("arrest").agg(F.count(F.lit(1)).alias("count"))


CLASS_COUNTS_SQL = f"""
SELECT arrest, count(*)::BIGINT AS count FROM incident_records WHERE {_COMPLETE} GROUP BY arrest
"""


def count_by_year(incidents: DataFrame) -> DataFrame:
    """Yearly volume of located, dated rows, ascending (NULL year its own group)."""
    return (
        complete_rows(incidents)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_last("year"))
    )


COUNT_BY_YEAR_SQL = f"""
SELECT year, count(*)::BIGINT AS count FROM incident_records WHERE {_COMPLETE} GROUP BY year
"""


def class_balance(incidents: DataFrame) -> DataFrame:
    """Each arrest class's rows and percentage of all rows.

    The grand total is a window over the aggregated rows (one per class), so
    no second scan of the table is needed.
    """
    counts = incidents.groupBy("arrest").agg(F.count(F.lit(1)).alias("record_count"))
    total = F.sum("record_count").over(Window.partitionBy())
    return counts.select(
        "arrest", "record_count", rate(F.col("record_count"), total).alias("pct_of_total")
    )


CLASS_BALANCE_SQL = """
WITH c AS (SELECT arrest, count(*)::BIGINT AS record_count FROM incident_records GROUP BY arrest)
SELECT arrest, record_count,
       ((20000 * record_count + sum(record_count) OVER ())
           // (2 * sum(record_count) OVER ()))::DOUBLE / 100 AS pct_of_total
FROM c
"""


def latest_years(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Row counts of the k latest stored years; NULL years dropped."""
    return (
        incidents.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("year"))
        .limit(k)
    )


LATEST_YEARS_SQL = """
SELECT year, count(*)::BIGINT AS records FROM incident_records
WHERE year IS NOT NULL GROUP BY year ORDER BY year DESC LIMIT 10
"""


def preview(df: DataFrame, k: int = 10, key: str = "id") -> DataFrame:
    """The first k rows in key order, unchanged."""
    return df.orderBy(F.asc_nulls_last(key)).limit(k)


def arrest_rate_by_type(incidents: DataFrame) -> DataFrame:
    """Incidents, arrests and arrest rate per offence category (NULL its own group)."""
    return rate_by(incidents, "primary_type", drop_null_key=False)


ARREST_RATE_BY_TYPE_SQL = _rate_sql("primary_type", "true")


def arrest_rate_by_hour_and_type(incidents: DataFrame) -> DataFrame:
    """Incidents, arrests and arrest rate per hour of day within each offence category.

    ``type_crimes`` is the category's number of dated rows over all hours; its
    window runs over the grouped rows, at most 24 for each category.
    """
    counts = (
        incidents.where(F.col("date").isNotNull())
        .groupBy("primary_type", hour_of_day("date").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("total_crimes"), count_true("arrest").alias("arrests"))
    )
    return counts.select(
        "*",
        rate("arrests", "total_crimes").alias("arrest_rate"),
        F.sum("total_crimes").over(Window.partitionBy("primary_type")).alias("type_crimes"),
    )


ARREST_RATE_BY_HOUR_AND_TYPE_SQL = """
WITH c AS (
  SELECT primary_type, hour(epoch_ms(date))::INTEGER AS hour_of_day, count(*)::BIGINT AS total_crimes,
         (count(*) FILTER (WHERE arrest))::BIGINT AS arrests
  FROM incident_records WHERE date IS NOT NULL GROUP BY ALL)
SELECT *, ((20000 * arrests + total_crimes) // (2 * total_crimes))::DOUBLE / 100 AS arrest_rate,
       (sum(total_crimes) OVER (PARTITION BY primary_type))::BIGINT AS type_crimes
FROM c
"""


def incidents_by_beat_year(incidents: DataFrame) -> DataFrame:
    """Yearly incident volume per police beat; NULL beats and years are groups too."""
    return incidents.groupBy("beat", "year").agg(F.count(F.lit(1)).alias("incidents"))


INCIDENTS_BY_BEAT_YEAR_SQL = """
SELECT beat, year, count(*)::BIGINT AS incidents FROM incident_records GROUP BY beat, year
"""


MS_PER_DAY = 86_400_000


def update_lag_by_year(incidents: DataFrame) -> DataFrame:
    """Per stored year: rows, rows changed after the incident, and the mean delay.

    ``updated_later`` counts rows whose ``updated_on`` is after ``date``;
    ``avg_lag_days`` is the mean of (updated_on - date) in days over rows that
    have both times. NULL years are a group.
    """
    lag = (F.col("updated_on") - F.col("date")) / F.lit(float(MS_PER_DAY))
    return incidents.groupBy("year").agg(
        F.count(F.lit(1)).alias("records"),
        count_true(F.col("updated_on") > F.col("date")).alias("updated_later"),
        F.avg(lag).alias("avg_lag_days"),
    )


UPDATE_LAG_BY_YEAR_SQL = """
SELECT year, count(*)::BIGINT AS records,
       (count(*) FILTER (WHERE updated_on > date))::BIGINT AS updated_later,
       avg((updated_on - date) / 86400000.0) AS avg_lag_days
FROM incident_records GROUP BY year
"""
