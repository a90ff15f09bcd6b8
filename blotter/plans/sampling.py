"""Sampling jobs over the stored incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.expressions import ROW_KEY
from blotter.operators import sampling as S
from blotter.operators.features import feature_view, model_input
from blotter.session import run_dir
from blotter.sources import catalog
from blotter.sources.tables import incidents, scenario_targets
from blotter.schema import INCIDENT_COLUMNS


def random_rows(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Exactly k incident rows drawn at random, fixed by the seed."""
    return S.random_rows(incidents(spark, tables_dir, row_key=True), k=k, seed=seed).select(*INCIDENT_COLUMNS)


def limit_sample(spark: SparkSession, tables_dir: str, n: int = 850_000, table: str = "crimes_sample") -> DataFrame:
    """Store n rows of the analysis view as the pilot table, unless it exists."""
    run = run_dir(spark, "limit-sample")
    rows = S.limit_sample(feature_view(incidents(spark, tables_dir, row_key=True)), n).drop(ROW_KEY)
    stored = catalog.create_table_as(rows, f"{table}_{run.rsplit('-', 1)[-1]}", f"{run}/{table}")
    return stored.select("id", "primary_type", "arrest_flag")


def capped_sample(spark: SparkSession, tables_dir: str, target: int = 1_000_000, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of model rows of about the target size."""
    rows = model_input(incidents(spark, tables_dir, row_key=True))
    return S.capped_sample(rows, target=target, seed=seed).select("id", "label")


def geo_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A 1% sample of located incidents with position and category, for a map."""
    return S.geo_sample(feature_view(incidents(spark, tables_dir, row_key=True)), fraction, seed)


def stratified_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """The same fraction of each label class of the model rows."""
    rows = model_input(incidents(spark, tables_dir, row_key=True))
    return S.stratified_sample(rows, "label", fraction, seed).select("id", "label")


def scenario_resample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Model rows downsampled to each scenario's class or category mix."""
    rows = model_input(incidents(spark, tables_dir, row_key=True))
    kept = S.scenario_resample(rows, scenario_targets(spark, tables_dir), seed=seed)
    return kept.select("scenario", "id", "label", "primary_type")


def train_test_split(spark: SparkSession, tables_dir: str, train_weight: float = 0.8, seed: int = 42) -> DataFrame:
    """Every model row tagged train (80%) or test (20%)."""
    rows = model_input(incidents(spark, tables_dir, row_key=True))
    return S.train_test_split(rows, train_weight, seed).select("id", "label", "split")


