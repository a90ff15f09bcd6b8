"""Readers of the stored tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.expressions import with_row_key

INCIDENTS = "incident_records"
LANDING = "landing_lines"
PREDICTIONS = "model_predictions"
SCENARIOS = "scenario_targets"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def incidents(spark: SparkSession, tables_dir: str, row_key: bool = False) -> DataFrame:
    """The incident table; ``row_key`` adds a per-stored-row key for random draws."""
    df = read_table(spark, tables_dir, INCIDENTS)
    return with_row_key(df) if row_key else df


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING)


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PREDICTIONS)


def scenario_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCENARIOS)
