"""Evaluation jobs over the stored model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import evaluation as E
from blotter.operators import predictions as predictions_ops
from blotter.operators import sampling as S
from blotter.operators.features import model_input
from blotter.plans.common import publish
from blotter.session import materialize, run_dir
from blotter.sources import files
from blotter.functions.expressions import with_row_key
from blotter.sources.tables import incidents, predictions, scenario_targets


def auc_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of each model's held-out scores."""
    return E.auc_roc(predictions(spark, tables_dir))


def auc_pr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the precision-recall curve of each model's held-out scores."""
    return E.auc_pr(predictions(spark, tables_dir))


def accuracy_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and class-size-weighted F1 of each model's predicted classes."""
    return E.accuracy_f1(predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per model, label and predicted class, for a dashboard chart."""
    return E.confusion_matrix(predictions(spark, tables_dir))


def decision_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's cheapest decision threshold when a missed arrest costs three false alarms."""
    return E.decision_threshold(predictions(spark, tables_dir))


def calibrated_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of an arrest that each score of each model stands for."""
    return predictions_ops.calibrated_probabilities(predictions(spark, tables_dir))


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borderline predictions of each model, in the order in which people should review them."""
    return predictions_ops.review_queue(predictions(spark, tables_dir), latest_version(incidents(spark, tables_dir), ["primary_type"]))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the models, write the comparison as headed CSV and publish it."""
    run = run_dir(spark, "model-comparison")
    comparison = materialize(E.model_comparison(predictions(spark, tables_dir)))
    files.write_csv(comparison, f"{run}/ml_evaluation_csv", single_file=True)
    return publish(spark, comparison, "ml_evaluation", run)


def arrest_signal_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model comparison of two scorers computed from the data: category rate and district rate."""
    return E.arrest_signal_by_type(model_input(incidents(spark, tables_dir)))


def latest_version(incident_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per id, the values of ``columns`` from its most recently updated row.

    NULL update times are the oldest; ties go to the smallest primary type
    (NULL last). One grouped ``min_by``: partial aggregation before the
    shuffle keeps an id with very many versions from piling up in one task.
    """
    order = F.struct(
        F.col("updated_on").isNull(),
        F.lit(0) - F.col("updated_on"),
        F.col("primary_type").isNull(),
        F.col("primary_type"),
    )
    best = incident_rows.groupBy("id").agg(F.min_by(F.struct(*columns), order).alias("_v"))
    return best.select("id", *[F.col(f"_v.{c}").alias(c) for c in columns])


def scenario_evaluation(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """AUC-PR of each model on test sets resampled to each scenario's mix."""
    scored = with_row_key(predictions(spark, tables_dir))
    types = latest_version(incidents(spark, tables_dir), ["primary_type"])
    rows = materialize(scored.join(types, on="id", how="left"))
    kept = S.scenario_resample(rows, scenario_targets(spark, tables_dir), seed=seed, group_cols=["model"])
    counts = materialize(E.score_counts(kept, group_cols=["scenario", "model"]))
    areas = E.curve_areas(counts, ["scenario", "model"]).select("scenario", "model", "auc_pr")
    sizes = counts.groupBy("scenario", "model").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("label") == 1.0, F.col("n")).otherwise(0)).cast("long").alias("positives"),
    )
    return sizes.join(areas, on=["scenario", "model"]).select("scenario", "model", "rows", "positives", "auc_pr")
