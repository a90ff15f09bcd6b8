"""Planning jobs: where and when patrols are needed, and when models need retraining."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import geography, volumes
from blotter.operators import planning as P
from blotter.operators.drift import feature_drift as compare_features
from blotter.operators.features import MODEL_INPUT_COLUMNS, model_input
from blotter.plans.common import publish
from blotter.schema import INCIDENT_COLUMNS
from blotter.session import materialize, run_dir
from blotter.sources import landing as L
from blotter.sources.tables import incidents, landing_lines, predictions

log = logging.getLogger(__name__)


def patrol_priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts and hours of day ranked by the arrests that each model expects there."""
    return P.patrol_priorities(predictions(spark, tables_dir), incidents(spark, tables_dir))


def district_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's expected incidents for the 12 months from July 2025 on, with actual counts."""
    return P.district_volume_forecast(incidents(spark, tables_dir))


def near_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often an incident is followed by another of its category within 200 m, in each of the next 8 weeks."""
    return geography.near_repeats(incidents(spark, tables_dir))


def district_volume_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods between which each district's monthly incident volume changed level."""
    return volumes.district_volume_shifts(incidents(spark, tables_dir))


def incident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense clusters of incident positions, the busiest first."""
    return P.incident_hotspots(incidents(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the landed batch's model inputs with the warehouse's.

    The comparison is published as serving table ``feature_drift``, and a
    warning is logged if any feature drifted, since retraining is then due.
    """
    old = incidents(spark, tables_dir).select(*INCIDENT_COLUMNS).dropDuplicates()
    new = L.to_warehouse_types(L.csv_ingest(landing_lines(spark, tables_dir))).dropDuplicates()
    features = [c for c in MODEL_INPUT_COLUMNS if c != "id"]
    compared = materialize(compare_features(model_input(old), model_input(new), features))
    drifted = [r.feature for r in compared.where("drifted").select("feature").orderBy("feature").collect()]
    if drifted:
        log.warning("Retraining is due: the landed batch differs in %s", ", ".join(drifted))
    return publish(spark, compared, "feature_drift", run_dir(spark, "drift"))
