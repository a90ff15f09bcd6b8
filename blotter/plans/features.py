"""Feature jobs: views and encodings of the stored incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import features as FT
from blotter.sources.tables import incidents


def filter_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident rows that have a time and a position, unchanged."""
    return FT.filter_complete(incidents(spark, tables_dir))


def decode_incident_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident's wall-clock time and its hour, weekday, month and quarter."""
    return FT.decode_incident_time(incidents(spark, tables_dir))


def feature_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-column analysis view of located, dated incidents."""
    return FT.feature_view(incidents(spark, tables_dir))


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling columns of located, dated incidents, with the 0/1 arrest label."""
    return FT.model_input(incidents(spark, tables_dir))


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs with missing categories and area codes or coordinates filled."""
    return FT.fill_missing(FT.model_input(incidents(spark, tables_dir)))


def cyclical_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine of hour, weekday and month for each model row."""
    return FT.cyclical_encode(FT.model_input(incidents(spark, tables_dir)))


def geo_to_ecef(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident's position as WGS84 Earth-centred coordinates in metres."""
    return FT.geo_to_ecef_columns(incidents(spark, tables_dir))
