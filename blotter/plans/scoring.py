"""Jobs around the served arrest model: promotion, decay over the years, and explanations."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.expressions import epoch_ms_to_timestamp, hash_draw, with_row_key
from blotter.operators import evaluation as E
from blotter.operators import explanations as X
from blotter.operators import models as M
from blotter.operators.features import complete_rows, model_input
from blotter.plans.ingest import merged_warehouse
from blotter.plans.modelling import fit_boosted_unit, model_rows
from blotter.schema import INCIDENT_COLUMNS
from blotter.session import materialize, run_dir
from blotter.sources import landing as L
from blotter.sources.tables import incidents, landing_lines

MODEL_COLUMNS = "model string, train_rows long, test_rows long, auc_roc double, auc_pr double, promoted boolean"


def retrain_and_promote(spark: SparkSession, tables_dir: str, held_out_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Retrain after a new batch, and serve the retrained model only if it is better on held-out new incidents.

    A share of the batch's ids is held out from both models. 'current' learns
    from the stored incidents, 'retrained' from the warehouse after the merge.
    The one with the greater area under the PR curve is saved, with its feature
    stages, as ``served_model`` in the run's folder; on a tie, or without
    held-out rows, the current one stays.
    """
    folder = run_dir(spark, "promotion")
    merged, accepted = merged_warehouse(spark, tables_dir)
    accepted = materialize(accepted)
    held_out = materialize(accepted.select("id").where(hash_draw(seed, "held out", "id") < held_out_share).distinct())
    test = materialize(model_input(accepted.join(held_out, "id", "left_semi")))

    def fit(name: str, rows: DataFrame):
        rows = with_row_key(rows.join(held_out, "id", "left_anti").select(*INCIDENT_COLUMNS))
        return fit_boosted_unit(spark, model_input(rows), f"{folder}/{name}")

    sources = {"current": incidents(spark, tables_dir), "retrained": merged}
    with ThreadPoolExecutor(max_workers=len(sources)) as pool:
        units = dict(zip(sources, pool.map(fit, sources, sources.values())))
    scored = [
        M.scored_rows(unit.transform(test)).select(F.lit(name).alias("model"), F.col("probability").alias("score"), "label", "prediction")
        for name, unit in units.items()
    ]
    areas = {r.model: r for r in E.curve_areas(E.score_counts(scored[0].unionByName(scored[1]))).collect()}
    area = {name: areas[name].auc_pr or 0.0 if name in areas else 0.0 for name in units}
    promoted = "retrained" if area["retrained"] > area["current"] else "current"
    units[promoted].write().overwrite().save(f"{folder}/served_model")
    test_rows = test.count()
    rows = []
    for name in units:
        found = areas.get(name)
        train_rows = spark.read.parquet(f"{folder}/{name}/rows").count()
        rows.append((name, train_rows, test_rows, found and found.auc_roc, found and found.auc_pr, name == promoted))
    return spark.createDataFrame(rows, MODEL_COLUMNS)


def model_decay_by_year(spark: SparkSession, tables_dir: str, last_train_year: int = 2015) -> DataFrame:
    """How a model that learned from the years up to ``last_train_year`` does in each later year.

    A row's year is the calendar year of its date. Every later row is scored.
    Areas are NULL for a year whose rows are all of one class.
    """
    rows = incidents(spark, tables_dir, row_key=True).withColumn("year", F.year(epoch_ms_to_timestamp("date")))
    unit = fit_boosted_unit(spark, model_input(rows.where(F.col("year") <= last_train_year)), run_dir(spark, "decay"))
    later = model_input(rows.where(F.col("year") > last_train_year), keep=("year",))
    scored = materialize(
        unit.transform(later).select("year", "label", "prediction", vector_to_array("probability")[1].alias("score"))
    )
    shares = scored.groupBy("year").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("arrest_share"), F.avg("score").alias("predicted_share")
    )
    areas = E.curve_areas(E.score_counts(scored, ["year"]), ["year"])
    return shares.join(areas, "year").select("year", "test_rows", "arrest_share", "predicted_share", "auc_roc", "auc_pr")


def landed_model_rows(lines: DataFrame) -> DataFrame:
    """Model-input rows of the landed records with a time and a position, equal records once."""
    return model_input(complete_rows(L.to_warehouse_types(L.csv_ingest(lines).distinct())))


def prediction_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each model input adds to the log-odds of an arrest, for every landed incident."""
    unit = fit_boosted_unit(spark, model_rows(spark, tables_dir), run_dir(spark, "explanations"))
    scored = unit.transform(landed_model_rows(landing_lines(spark, tables_dir)))
    scored = scored.withColumn("probability", M.probability_of_one(scored))
    return X.explained(scored, X.explainer_of(unit)).select(
        "id", "label", "probability", "base", "contributions", "main_input"
    )
