"""Analysis jobs: each reads the incident table from a tables folder and
returns one grouped report as a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import analysis as A
from blotter.sources.tables import incidents


def arrest_rate_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, arrests and arrest rate per police district (NULL districts left out)."""
    return A.arrest_rate_by_district(incidents(spark, tables_dir))


def top_incident_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most frequent offence categories with their counts."""
    return A.top_incident_types(incidents(spark, tables_dir), k=15)


def count_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident counts per hour of day of the incident time."""
    return A.count_by_hour(incidents(spark, tables_dir))


def arrest_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, arrests and arrest rate per stored year, from 2001 on."""
    return A.arrest_rate_by_year(incidents(spark, tables_dir))


def count_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident counts per calendar month, over all years."""
    return A.count_by_month(incidents(spark, tables_dir))


def arrest_rate_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, arrests and arrest rate per community area (NULL areas left out)."""
    return A.arrest_rate_by_area(incidents(spark, tables_dir))


def arrest_rate_by_domestic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, arrests and arrest rate for domestic and other incidents."""
    return A.arrest_rate_by_domestic(incidents(spark, tables_dir))


def district_rate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts of located, dated incidents ranked by arrest rate; the unknown district is kept."""
    return A.district_rate_ranking(incidents(spark, tables_dir))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per arrest class among located, dated incidents."""
    return A.class_counts(incidents(spark, tables_dir))


def count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly volume of located, dated incidents."""
    return A.count_by_year(incidents(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrest class's row count and share of all rows."""
    return A.class_balance(incidents(spark, tables_dir))


def latest_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the 10 most recent years."""
    return A.latest_years(incidents(spark, tables_dir), k=10)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 incident rows in id order, for a quick look."""
    return A.preview(incidents(spark, tables_dir), k=10)


def arrest_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, arrests and arrest rate per offence category."""
    return A.arrest_rate_by_type(incidents(spark, tables_dir))


def arrest_rate_by_hour_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, arrests and arrest rate per hour of day within each offence category."""
    return A.arrest_rate_by_hour_and_type(incidents(spark, tables_dir))


def incidents_by_beat_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly incident volume per police beat."""
    return A.incidents_by_beat_year(incidents(spark, tables_dir))


def update_lag_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: rows, rows changed after the incident and the mean delay in days."""
    return A.update_lag_by_year(incidents(spark, tables_dir))
