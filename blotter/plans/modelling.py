"""Modelling jobs: feature chain, pilot models, tuned models and their reports.

Training rows are written once per run (features as Parquet in the run
folder) before any model is fitted, so the many fits of a cross-validation
read a stored table instead of recomputing the feature chain, and a lost
executor costs a re-read, not a re-run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.expressions import ROW_KEY
from blotter.operators import evaluation as E
from blotter.operators import models as M
from blotter.operators import sampling as S
from blotter.operators.boosting import VECTOR_PARTS, fit_boosted_trees
from blotter.operators.features import feature_view, fill_missing, model_input
from blotter.schema import CATEGORICAL_COLUMNS
from blotter.session import run_dir
from blotter.sources import catalog, files
from blotter.sources.tables import incidents


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-input rows keyed by their stored position (for the random draws)."""
    return model_input(incidents(spark, tables_dir, row_key=True))


ROWS_PER_TRAINING_TASK = 10_000


def spread_for_training(df: DataFrame, rows_per_task: int = ROWS_PER_TRAINING_TASK) -> DataFrame:
    """Training rows dealt to tasks of about ``rows_per_task`` rows and kept for the fits.

    Training sets here are bounded samples that may sit in a few stored files;
    every boosting round or tree level is a distributed aggregation, so
    spreading the rows lets each round use the cluster. The number of tasks
    depends on the rows alone: a forest's bootstrap draws differ by task, and
    the fitted model must not change with the cluster. The rows are persisted (recomputed from the stored copy if an executor is lost);
    callers unpersist them after fitting.
    """
    n = df.count()
    return df.repartition(max(1, -(-n // rows_per_task)), ROW_KEY).persist()


def split(rows: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of an 80/20 hash split."""
    tagged = S.train_test_split(rows, 0.8, seed)
    return tagged.where("split = 'train'").drop("split"), tagged.where("split = 'test'").drop("split")


# ---------------------------------------------------------------------------
# Feature stages, one at a time


def _fill_split(spark: SparkSession, tables_dir: str):
    rows = fill_missing(S.train_test_split(model_rows(spark, tables_dir)))
    return rows, rows.where("split = 'train'")


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category indices fitted on the training rows, applied to every row."""
    rows, train = _fill_split(spark, tables_dir)
    indexer = StringIndexer(
        inputCols=CATEGORICAL_COLUMNS, outputCols=[f"{c}_idx" for c in CATEGORICAL_COLUMNS],
        handleInvalid="keep", stringOrderType="frequencyDesc",
    ).fit(train)
    return indexer.transform(rows).select("id", *[f"{c}_idx" for c in CATEGORICAL_COLUMNS])


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator vectors (as arrays) of the training-fitted category indices."""
    rows, train = _fill_split(spark, tables_dir)
    idx = [f"{c}_idx" for c in CATEGORICAL_COLUMNS]
    ohe = [f"{c}_ohe" for c in CATEGORICAL_COLUMNS]
    indexer = StringIndexer(inputCols=CATEGORICAL_COLUMNS, outputCols=idx, handleInvalid="keep").fit(train)
    encoder = OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True).fit(indexer.transform(train))
    out = encoder.transform(indexer.transform(rows)).select("id", *ohe)
    return M.as_arrays(out, ohe)


def _assembled(spark: SparkSession, tables_dir: str):
    rows = model_rows(spark, tables_dir)
    train, _ = split(rows)
    fitted = M.stages_before_selection(M.feature_chain()).fit(train)
    return rows, train, fitted


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 inputs as one vector (array) per row, NULLs kept as NaN."""
    rows, _, fitted = _assembled(spark, tables_dir)
    out = fitted.transform(rows).select("id", "raw_features", "label")
    return M.as_arrays(out, ["raw_features"])


def variance_select(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    """Kept slots (position, name, sample variance over training rows)."""
    _, train, fitted = _assembled(spark, tables_dir)
    selector = M.VarianceSlotSelector(inputCol="raw_features", outputCol="features", varianceThreshold=threshold)
    variances = selector.slot_variances(fitted.transform(train))
    names = M.assembled_names(fitted)
    kept = [
        (i, names[i], v) for i, v in enumerate(variances) if v != v or v > threshold
    ]
    return spark.createDataFrame(kept, "position int, feature string, variance double")


# ---------------------------------------------------------------------------
# The whole chain


@dataclass
class ChainRun:
    chain: PipelineModel
    train: DataFrame
    test: DataFrame
    folder: str


def fit_chain(spark: SparkSession, rows: DataFrame, folder: str, for_training: bool = False) -> ChainRun:
    """Split, fit the chain on train only, save it, and store train/test features.

    ``for_training`` spreads and persists the training features for a
    sequence of single fits (see ``spread_for_training``); release them with
    ``train.unpersist()``. Cross-validation already fits several settings at
    once, so the tuning jobs leave the rows as stored.
    """
    tagged = S.train_test_split(rows, 0.8, 42)
    chain = M.feature_chain().fit(tagged.where("split = 'train'").drop("split"))
    chain.write().overwrite().save(f"{folder}/feature_chain")
    chain = PipelineModel.load(f"{folder}/feature_chain")
    # Both splits go through the chain in one pass, stored by split.
    features = chain.transform(tagged).select("id", "features", "label", "split")
    features.write.mode("overwrite").partitionBy("split").parquet(f"{folder}/features")
    stored = spark.read.parquet(f"{folder}/features")
    train = stored.where("split = 'train'").drop("split")
    if for_training:
        train = spread_for_training(train)
    test = stored.where("split = 'test'").drop("split")
    return ChainRun(chain, train, test, folder)


def feature_chain_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test rows through the saved, reloaded chain: id, features, label."""
    run = fit_chain(spark, model_rows(spark, tables_dir), run_dir(spark, "feature-chain"))
    both = run.train.unionByName(run.test).select("id", "features", "label")
    return M.as_arrays(both, ["features"])


def json_split_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write train and test features as JSON lines, one folder each; count lines written."""
    run = fit_chain(spark, model_rows(spark, tables_dir), run_dir(spark, "json-export"))
    out = []
    for name, part in (("train", run.train), ("test", run.test)):
        path = f"{run.folder}/json/{name}"
        files.write_json(part.select("features", "label"), path)
        out.append(spark.read.text(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("split"), "rows"))
    return out[0].unionByName(out[1])


def feature_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled inputs per feature group, read from a fitted feature chain."""
    run = fit_chain(spark, model_rows(spark, tables_dir), run_dir(spark, "feature-groups"))
    return M.feature_groups(spark, run.chain)


def fit_concurrently(estimators: dict, train: DataFrame, workers: int | None = None) -> dict:
    """Fit independent estimators at the same time from driver threads.

    Each fit is a series of small distributed jobs (a boosted model runs
    several per round); running the families side by side keeps the
    cluster's cores busy instead of waiting on one family's job chain.
    """
    with ThreadPoolExecutor(max_workers=workers or max(1, len(estimators))) as pool:
        futures = {name: pool.submit(est.fit, train) for name, est in estimators.items()}
        return {name: f.result() for name, f in futures.items()}


def fit_boosted_unit(spark: SparkSession, rows: DataFrame, folder: str) -> PipelineModel:
    """Fit the feature chain and boosted trees (depth 6, step 0.1) to all ``rows``, as one unit that scores new rows.

    ``rows`` are model-input rows with a row key. They and their features are
    stored in ``folder``, so that the passes of the fits read them back.
    """
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    chain = M.feature_chain().fit(rows)
    chain.transform(rows).select(ROW_KEY, "features", "label").write.parquet(f"{folder}/features")
    train = spark.read.schema(f"{ROW_KEY} long, features {VECTOR_PARTS}, label double").parquet(f"{folder}/features")
    return PipelineModel(stages=[*chain.stages, fit_boosted_trees(train, depth=6, step=0.1)])


# ---------------------------------------------------------------------------
# Pilot models


def pilot_view(spark: SparkSession, tables_dir: str, n: int = 850_000) -> DataFrame:
    """Up to n rows of the analysis view, the pilot sample."""
    return S.limit_sample(feature_view(incidents(spark, tables_dir, row_key=True)), n)


def pilot_feature_rows(spark: SparkSession, tables_dir: str):
    """Pilot features of the stored sample; the sample is written once so that
    fitting and transforming see the same rows."""
    folder = run_dir(spark, "pilot-sample")
    pilot_view(spark, tables_dir).write.parquet(f"{folder}/crimes_sample")
    sample = spark.read.parquet(f"{folder}/crimes_sample")
    fitted = M.pilot_chain().fit(sample)  # on all sample rows: incomplete ones are skipped afterwards
    return fitted.transform(M.pilot_rows(sample)), fitted


def pilot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seventeen-slot pilot feature vectors of the stored sample."""
    feats, _ = pilot_feature_rows(spark, tables_dir)
    return M.as_arrays(feats.select("id", "features", "arrest_flag"), ["features"])


def _pilot_split(spark: SparkSession, tables_dir: str, spread: bool = True):
    feats, fitted = pilot_feature_rows(spark, tables_dir)
    folder = run_dir(spark, "pilot")
    feats.select("id", ROW_KEY, "features", F.col("arrest_flag").cast("double").alias("label")).write.parquet(
        f"{folder}/features"
    )
    stored = spark.read.parquet(f"{folder}/features")
    train, test = split(stored)
    return (spread_for_training(train) if spread else train), test, M.max_categories(fitted)


def _pilot_estimator(kind: str, bins: int):
    if kind == "logistic_regression":
        return M.logistic()
    if kind == "random_forest":
        return M.random_forest(num_trees=50, max_bins=bins)
    return M.gbt(max_iter=50, max_bins=bins)


def _train_pilot(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    train, test, bins = _pilot_split(spark, tables_dir)
    model = _pilot_estimator(kind, bins).fit(train)
    train.unpersist()
    return M.scored_rows(model.transform(test))


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on the pilot features, scored on the held-out rows."""
    return _train_pilot(spark, tables_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 50-tree random forest on the pilot features, scored on the held-out rows."""
    return _train_pilot(spark, tables_dir, "random_forest")


def train_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (50 rounds) on the pilot features, scored on the held-out rows."""
    return _train_pilot(spark, tables_dir, "gbt")


def feature_importance(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The 10 most important pilot features of a random forest, by name."""
    train, _, bins = _pilot_split(spark, tables_dir)
    forest = _pilot_estimator("random_forest", bins).fit(train)
    train.unpersist()
    return M.feature_importance(spark, forest, M.pilot_slot_names(), k)


def pilot_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three pilot models compared on held-out rows, ranked by AUC-PR."""
    # The three fits run side by side, so the rows are not spread further.
    train, test, bins = _pilot_split(spark, tables_dir, spread=False)
    models = fit_concurrently({kind: _pilot_estimator(kind, bins) for kind in E.DEFAULT_MODEL_ORDER}, train)
    scored = None
    for kind in E.DEFAULT_MODEL_ORDER:
        s = M.scored_rows(models[kind].transform(test)).select(
            F.lit(kind).alias("model"), F.col("probability").alias("score"), "label", "prediction"
        )
        scored = s if scored is None else scored.unionByName(s)
    comparison = E.model_comparison(scored)
    order = Window.orderBy(F.desc_nulls_last("auc_pr"), E._order_index(F.col("model"), E.DEFAULT_MODEL_ORDER))
    return comparison.select(
        "model", "auc_roc", "auc_pr", "accuracy", "f1", F.row_number().over(order).cast("int").alias("rank")
    )


# ---------------------------------------------------------------------------
# Tuned models


@dataclass
class TuneRun:
    chain_run: ChainRun
    cv: object
    predictions: DataFrame


def _tuning_rows(spark: SparkSession, tables_dir: str, target: int = 1_000_000) -> DataFrame:
    return S.capped_sample(model_rows(spark, tables_dir), target=target, seed=42)


def tune(chain_run: ChainRun, kind: str, grid: dict | None = None) -> TuneRun:
    """Cross-validate one model family on the stored training features and score test."""
    if kind == "RF":
        est, grid = M.random_forest(max_bins=500), grid or M.RF_GRID
    else:
        est, grid = M.gbt(max_iter=20, max_bins=500), grid or M.GBT_GRID
    cv = M.cross_validate(est, grid, chain_run.train)
    folder = chain_run.folder
    cv.bestModel.write().overwrite().save(f"{folder}/{kind}_best_model")
    spark = chain_run.train.sparkSession
    spark.createDataFrame(M.grid_results(cv), "setting string, mean_auc_pr double").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{folder}/{kind}_grid_results")
    preds = M.scored_rows(cv.bestModel.transform(chain_run.test))
    return TuneRun(chain_run, cv, preds)


def _tune_job(spark: SparkSession, tables_dir: str, kind: str, grid: dict | None) -> TuneRun:
    chain_run = fit_chain(spark, _tuning_rows(spark, tables_dir), run_dir(spark, f"tune-{kind.lower()}"))
    run = tune(chain_run, kind, grid)
    chain_run.train.unpersist()
    return run


def tune_random_forest(spark: SparkSession, tables_dir: str, grid: dict | None = None) -> DataFrame:
    """Random forest tuned by 3-fold cross-validation on AUC-PR, scored on test."""
    return _tune_job(spark, tables_dir, "RF", grid).predictions


def tune_gbt(spark: SparkSession, tables_dir: str, grid: dict | None = None) -> DataFrame:
    """Boosted trees tuned by 3-fold cross-validation on AUC-PR, scored on test."""
    return _tune_job(spark, tables_dir, "GBT", grid).predictions


def grid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searched grid of both tuning runs, per model and parameter."""
    chain_run = fit_chain(spark, _tuning_rows(spark, tables_dir), run_dir(spark, "grid-summary"))
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = {kind: pool.submit(tune, chain_run, kind) for kind in ("RF", "GBT")}
        runs = {kind: f.result().cv for kind, f in futures.items()}
    chain_run.train.unpersist()
    return M.grid_summary(spark, runs)


def scoring_unit(run: TuneRun) -> PipelineModel:
    """The fitted chain and the tuned classifier as one saveable unit."""
    return PipelineModel(stages=[*run.chain_run.chain.stages, run.cv.bestModel])


def predict(spark: SparkSession, tables_dir: str, grid: dict | None = None) -> DataFrame:
    """Score test model-input rows with the chain plus tuned forest, as one unit."""
    rows = _tuning_rows(spark, tables_dir)
    chain_run = fit_chain(spark, rows, run_dir(spark, "predict"))
    unit = scoring_unit(tune(chain_run, "RF", grid))
    chain_run.train.unpersist()
    _, test_rows = split(rows)
    return M.scored_rows(unit.transform(test_rows))


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the unit (overwriting), load it back and score the test rows with it."""
    rows = _tuning_rows(spark, tables_dir)
    chain_run = fit_chain(spark, rows, run_dir(spark, "save-load"))
    unit = scoring_unit(tune(chain_run, "RF"))
    chain_run.train.unpersist()
    path = f"{chain_run.folder}/unit"
    unit.write().overwrite().save(path)
    unit.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    _, test_rows = split(rows)
    return M.scored_rows(loaded.transform(test_rows))


MODEL_NAMES = {"RF": "Random Forest", "GBT": "Gradient Boosted Trees"}

PREDICTION_SCHEMA = "model string, id bigint, label double, prediction double, score double"
EVALUATION_SCHEMA = "model string, auc_roc double, auc_pr double, accuracy double, f1 double"


@dataclass
class TrainingResult:
    metrics: DataFrame
    comparison: DataFrame
    chain: PipelineModel
    runs: dict


def train_arrest_models(
    spark: SparkSession, rows: DataFrame, folder: str, database: str | None = None, grids: dict[str, dict] | None = None
) -> TrainingResult:
    """Sample, split, fit features on train, tune both families (over ``grids``), score and publish files.

    Writes: train/test JSON lines, the fitted chain and both best models,
    predictions and evaluation as headed CSV, and external tables over the
    two CSV folders (in ``database`` when given).
    """
    sample = S.capped_sample(rows, target=1_000_000, seed=42)
    chain_run = fit_chain(spark, sample, folder)
    for name, part in (("train", chain_run.train), ("test", chain_run.test)):
        files.write_json(part.select("features", "label"), f"{folder}/json/{name}")
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = {kind: pool.submit(tune, chain_run, kind, (grids or {}).get(kind)) for kind in ("RF", "GBT")}
        runs = {kind: f.result() for kind, f in futures.items()}
    chain_run.train.unpersist()
    scored = None
    for kind, run in runs.items():
        s = run.predictions.select(
            F.lit(MODEL_NAMES[kind]).alias("model"), "id", "label", "prediction", F.col("probability").alias("score")
        )
        scored = s if scored is None else scored.unionByName(s)
    scored.write.mode("overwrite").parquet(f"{folder}/predictions")
    scored = spark.read.parquet(f"{folder}/predictions")
    comparison = E.model_comparison(scored, list(MODEL_NAMES.values()))
    files.write_csv(scored, f"{folder}/predictions_csv")
    files.write_csv(comparison.drop("best"), f"{folder}/evaluation_csv", single_file=True)
    if database:
        options = {"header": "true", "quote": '"', "escape": '"'}
        catalog.external_table(
            spark, f"{database}.ml_predictions", f"{folder}/predictions_csv",
            T._parse_datatype_string(PREDICTION_SCHEMA), "csv", options,
        )
        catalog.external_table(
            spark, f"{database}.ml_evaluation_files", f"{folder}/evaluation_csv",
            T._parse_datatype_string(EVALUATION_SCHEMA), "csv", options,
        )
    metrics = files.read_csv(spark, f"{folder}/evaluation_csv", EVALUATION_SCHEMA)
    return TrainingResult(metrics, comparison, chain_run.chain, {k: r.cv for k, r in runs.items()})


def arrest_model_training(spark: SparkSession, tables_dir: str, grids: dict[str, dict] | None = None) -> DataFrame:
    """The whole modelling flow; held-out metrics of both tuned models."""
    folder = run_dir(spark, "arrest-models")
    database = "models_" + folder.rsplit("-", 1)[-1]
    catalog.create_database(spark, database, f"{folder}/{database}.db")
    return train_arrest_models(spark, model_rows(spark, tables_dir), folder, database, grids).metrics


def serving_publish(spark: SparkSession, tables_dir: str, grids: dict[str, dict] | None = None) -> DataFrame:
    """Rebuild the warehouse, train the models, then replace the five dashboard tables.

    Every value is computed from the warehouse, the fitted chain, the tuning
    runs and the held-out predictions. Returns each published table's row
    count as read back after its write.
    """
    from blotter.operators.quality import schema_info
    from blotter.plans.common import publish
    from blotter.plans.warehouse import rebuild_warehouse
    from blotter.sources.tables import INCIDENTS, table_path

    folder = run_dir(spark, "serving")
    database = "warehouse_" + folder.rsplit("-", 1)[-1]
    rebuild_warehouse(spark, table_path(tables_dir, INCIDENTS), database, f"{folder}/{database}.db")
    result = train_arrest_models(spark, model_rows(spark, tables_dir), f"{folder}/models", grids=grids)
    tables = {
        "dataset_info": catalog.dataset_info(spark, database),
        "schema_info": schema_info(spark, spark.table(f"{database}.crimes")),
        "feature_groups": M.feature_groups(spark, result.chain),
        "grid_summary": M.grid_summary(spark, result.runs),
        "ml_evaluation": result.comparison,
    }
    counts = []
    for name, df in tables.items():
        published = publish(spark, df, name, folder)
        counts.append(published.agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(name).alias("table_name"), "record_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
