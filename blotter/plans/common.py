"""Shared pieces of the jobs: the serving database and per-run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.session import shared_dir
from blotter.sources import catalog

SERVING_DATABASE = "serving"


def serving_database(spark: SparkSession, database: str = SERVING_DATABASE) -> str:
    """The database that holds published tables, created on first use."""
    catalog.create_database(spark, database, f"{shared_dir(spark)}/{database}.db")
    return database


def publish(spark: SparkSession, df: DataFrame, table: str, run: str) -> DataFrame:
    """Replace serving table ``table`` with the rows; its files go under ``run``."""
    db = serving_database(spark)
    return catalog.publish_table(df, f"{db}.{table}", f"{run}/serving/{table}")
