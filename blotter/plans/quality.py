"""Quality jobs over the stored incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import geography
from blotter.operators import quality as Q
from blotter.plans.common import publish
from blotter.session import run_dir
from blotter.sources import landing as L
from blotter.sources.tables import incidents, landing_lines


def quality_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the published quality snapshot and return it as read back (one row)."""
    return publish(spark, Q.quality_stats(incidents(spark, tables_dir)), "data_quality_stats", run_dir(spark, "quality-snapshot"))


def null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of rows with a NULL date, latitude, longitude and primary type."""
    return Q.null_rates(incidents(spark, tables_dir))


def geo_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest latitude and longitude of located rows."""
    return Q.geo_bounds(incidents(spark, tables_dir))


def year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year and the number of distinct years."""
    return Q.year_coverage(incidents(spark, tables_dir))


def check_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids and their difference (a warning)."""
    return Q.check_duplicate_ids(incidents(spark, tables_dir))


def check_geo_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located rows outside the city box, as a pass/fail row."""
    return Q.check_geo_box(incidents(spark, tables_dir))


def table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-line text summary: rows, unique ids, latest and earliest year."""
    return Q.table_summary(incidents(spark, tables_dir))


def warehouse_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table-level quality check as pass/fail rows, from one scan."""
    return Q.warehouse_quality_report(incidents(spark, tables_dir))


def schema_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident table's schema as (position, column_name, data_type) rows."""
    return Q.schema_info(spark, incidents(spark, tables_dir))


def enforce_constraints(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Annotate every distinct incident row with its broken load rules.

    Runs in quarantine mode: violations are written to a quarantine table and
    every distinct row is returned with ``valid`` and ``reasons``.
    """
    run = run_dir(spark, "constraints")
    path = quarantine_path or f"{run}/quarantine"
    Q.annotate_constraints(incidents(spark, tables_dir)).write.parquet(f"{run}/annotated")
    annotated = spark.read.parquet(f"{run}/annotated")
    annotated.where("NOT valid").write.mode("overwrite").parquet(path)
    return annotated


def location_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place names that differ only in case or surrounding spaces."""
    return Q.location_text_variants(incidents(spark, tables_dir))


def community_area_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The community areas that each landed incident may lie in, and whether its own is not among them.

    Areas are outlined by the stored incidents. Equal records count once.
    """
    records = L.csv_ingest(landing_lines(spark, tables_dir)).distinct()
    located = records.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    return geography.community_area_match(located, geography.area_outlines(incidents(spark, tables_dir)))
