"""Feature chain, classifiers, tuning and model reports (MLlib).

The feature chain is one ``Pipeline``: fills, cyclical and ECEF encodings,
string indexing, one-hot encoding, assembly, a variance slot selector and a
NULL filter. It is fitted on training rows only and saved whole, settings of
every stage included, so scoring new rows needs nothing else.

Fitting is distributed MLlib work: category vocabularies, slot variances and
tree statistics are aggregated across partitions; only model-sized results
(vocabularies, split candidates, coefficients) reach the driver.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.expressions import hash_draw
from blotter.operators.features import (
    CYCLES,
    FILL_MISSING_STATEMENT,
    CyclicalEncoder,
    GeoToEcef,
    cyclical_stages,
)
from blotter.schema import CATEGORICAL_COLUMNS

NUMERIC_FEATURES = ["district", "community_area", "x_coordinate", "y_coordinate", "domestic"]
CYCLICAL_FEATURES = [f"{o}_{f}" for _, o, _ in CYCLES for f in ("sin", "cos")]
ECEF_FEATURES = ["ecef_x", "ecef_y", "ecef_z"]


def _idx(c: str) -> str:
    return f"{c}_idx"


def _ohe(c: str) -> str:
    return f"{c}_ohe"


class VarianceSlotSelector(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the vector slots whose sample variance (divisor n-1) over the fitted
    rows is above a threshold; a slot whose variance is NaN is kept.

    Variances come from one distributed ``Summarizer`` aggregation; the fitted
    stage is a ``VectorSlicer`` over the kept positions, which keeps slot names.
    """

    varianceThreshold = Param(
        Params._dummy(), "varianceThreshold", "keep slots with variance above this", typeConverter=TypeConverters.toFloat
    )

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, varianceThreshold=0.0):
        super().__init__()
        self._setDefault(varianceThreshold=0.0)
        self._set(**self._input_kwargs)

    def slot_variances(self, dataset: DataFrame) -> list[float]:
        s = dataset.select(Summarizer.metrics("variance").summary(F.col(self.getInputCol())).alias("s")).first()
        return [float(v) for v in s.s.variance.toArray()]

    def _fit(self, dataset: DataFrame) -> VectorSlicer:
        t = self.getOrDefault(self.varianceThreshold)
        kept = [i for i, v in enumerate(self.slot_variances(dataset)) if math.isnan(v) or v > t]
        return VectorSlicer(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), indices=kept)


def assembler_inputs() -> list[str]:
    """The 18 assembled inputs in order: one-hot blocks, numerics, cyclical, ECEF."""
    return [_ohe(c) for c in CATEGORICAL_COLUMNS] + NUMERIC_FEATURES + CYCLICAL_FEATURES + ECEF_FEATURES


def feature_chain(variance_threshold: float = 0.0) -> Pipeline:
    """The unfitted feature chain from model-input rows to (id, features, label)."""
    return Pipeline(
        stages=[
            SQLTransformer(statement=FILL_MISSING_STATEMENT),
            *cyclical_stages(),
            GeoToEcef(latCol="latitude", lonCol="longitude", outputPrefix="ecef"),
            StringIndexer(
                inputCols=CATEGORICAL_COLUMNS,
                outputCols=[_idx(c) for c in CATEGORICAL_COLUMNS],
                handleInvalid="keep",
                stringOrderType="frequencyDesc",
            ),
            OneHotEncoder(
                inputCols=[_idx(c) for c in CATEGORICAL_COLUMNS],
                outputCols=[_ohe(c) for c in CATEGORICAL_COLUMNS],
                dropLast=True,
            ),
            VectorAssembler(inputCols=assembler_inputs(), outputCol="raw_features", handleInvalid="keep"),
            VarianceSlotSelector(inputCol="raw_features", outputCol="features", varianceThreshold=variance_threshold),
            SQLTransformer(statement="SELECT * FROM __THIS__ WHERE features IS NOT NULL AND label IS NOT NULL"),
        ]
    )


def stages_before_selection(chain: Pipeline) -> Pipeline:
    """The chain up to and including assembly (no slot selection, no filter)."""
    return Pipeline(stages=chain.getStages()[:-2])


def indexer_of(model: PipelineModel) -> StringIndexerModel:
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def assembled_names(model: PipelineModel) -> list[str]:
    """Names of the assembled slots: ``column=value`` for one-hot slots, else the input name."""
    labels = indexer_of(model).labelsArray
    names: list[str] = []
    for c, values in zip(CATEGORICAL_COLUMNS, labels):
        names += [f"{c}={v}" for v in values]
    return names + NUMERIC_FEATURES + CYCLICAL_FEATURES + ECEF_FEATURES


def as_arrays(df: DataFrame, cols: list[str]) -> DataFrame:
    """ML vectors as arrays of doubles, for plain tables and comparisons."""
    return df.withColumns({c: vector_to_array(F.col(c)) for c in cols})


# ---------------------------------------------------------------------------
# Pilot features

PILOT_CATEGORIES = ["primary_type", "iucr", "location_description", "beat", "district", "community_area"]
PILOT_USED = [
    "hour_of_day", "day_of_week", "month_of_year", *PILOT_CATEGORIES,
    "x_coordinate", "y_coordinate", "latitude", "longitude", "domestic",
]


def pilot_slot_names() -> list[str]:
    cyc = ["hour_sin", "hour_cos", "day_sin", "day_cos", "month_sin", "month_cos"]
    return cyc + [_idx(c) for c in PILOT_CATEGORIES] + ["x_coordinate", "y_coordinate", "latitude", "longitude", "domestic"]


def pilot_chain() -> Pipeline:
    """Seventeen slots: cyclical time, six indexed categories, coordinates and domestic."""
    text = SQLTransformer(
        statement="SELECT *, CAST(district AS STRING) AS district_txt, CAST(community_area AS STRING) AS community_area_txt, "
        "CASE WHEN domestic THEN 1.0D ELSE 0.0D END AS domestic_num FROM __THIS__"
    )
    month = CyclicalEncoder(inputCol="month_of_year", outputCol="month", period=12.0)
    sources = [c if c not in ("district", "community_area") else f"{c}_txt" for c in PILOT_CATEGORIES]
    indexer = StringIndexer(
        inputCols=sources, outputCols=[_idx(c) for c in PILOT_CATEGORIES], handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    inputs = pilot_slot_names()[:-1] + ["domestic_num"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="skip")
    return Pipeline(stages=[text, month, indexer, assembler])


def pilot_rows(view: DataFrame) -> DataFrame:
    """Analysis-view rows with every pilot input present."""
    cond = F.lit(True)
    for c in PILOT_USED:
        cond = cond & F.col(c).isNotNull()
    return view.where(cond)


def max_categories(model: PipelineModel) -> int:
    return max(len(v) for v in indexer_of(model).labelsArray) + 1


# ---------------------------------------------------------------------------
# Classifiers

def probability_of_one(df: DataFrame, col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


def scored_rows(predictions: DataFrame, label: str = "label") -> DataFrame:
    """(id, label, prediction, probability of class 1) from model output."""
    return predictions.select(
        "id",
        F.col(label).cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
        probability_of_one(predictions).alias("probability"),
    )


def logistic(label: str = "label", max_iter: int = 10) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter)


def random_forest(label: str = "label", num_trees: int = 50, max_bins: int = 32, seed: int = 42, **kw) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=num_trees, maxBins=max_bins, seed=seed, **kw)


def gbt(label: str = "label", max_iter: int = 20, max_bins: int = 32, seed: int = 42, **kw) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol=label, maxIter=max_iter, maxBins=max_bins, seed=seed, **kw)


def pr_evaluator(label: str = "label") -> BinaryClassificationEvaluator:
    """Exact (unbinned) area under the PR curve of the raw model scores."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol=label, metricName="areaUnderPR", numBins=0
    )


RF_GRID = {"numTrees": [20, 50], "maxDepth": [5, 10]}
GBT_GRID = {"maxDepth": [3, 6], "stepSize": [0.05, 0.1]}


def param_grid(estimator, grid: dict[str, list]) -> list:
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(estimator.getParam(name), values)
    return builder.build()


def with_folds(df: DataFrame, folds: int = 3, seed: int = 42, key: list[str] | None = None, col: str = "fold") -> DataFrame:
    """Fold numbers from a seeded hash draw, independent of the sample and split draws."""
    keys = key or (["_row_key"] if "_row_key" in df.columns else ["id"])
    d = hash_draw(seed, "fold", *keys)
    return df.withColumn(col, F.floor(d * folds).cast("int"))


def cross_validate(
    estimator, grid: dict[str, list], train: DataFrame, folds: int = 3, seed: int = 42, parallelism: int = 4
) -> CrossValidatorModel:
    """Choose a grid setting by k-fold mean AUC-PR, then refit it on all of ``train``.

    Ties go to the first setting in grid order. Folds come from ``with_folds``.
    """
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=param_grid(estimator, grid),
        evaluator=pr_evaluator(estimator.getLabelCol()),
        numFolds=folds,
        foldCol="fold",
        parallelism=parallelism,
        seed=seed,
    )
    return cv.fit(with_folds(train, folds, seed))


def grid_results(cv: CrossValidatorModel) -> list[tuple[str, float]]:
    """(setting, mean metric) per grid setting, in grid order."""
    out = []
    for pm, metric in zip(cv.getEstimatorParamMaps(), cv.avgMetrics):
        setting = ", ".join(f"{p.name}={v}" for p, v in sorted(pm.items(), key=lambda kv: kv[0].name))
        out.append((setting, float(metric)))
    return out


def _fmt(v) -> str:
    if isinstance(v, float) and v.is_integer() and not isinstance(v, bool):
        return str(int(v)) if abs(v) >= 1 else str(v)
    return str(v)


def grid_summary(spark: SparkSession, runs: dict[str, CrossValidatorModel]) -> DataFrame:
    """One row per model and searched parameter with its tested values, ascending."""
    rows = []
    for model, cv in runs.items():
        values: dict[str, set] = {}
        for pm in cv.getEstimatorParamMaps():
            for p, v in pm.items():
                values.setdefault(p.name, set()).add(v)
        for name in values:
            rows.append((model, name, ", ".join(_fmt(v) for v in sorted(values[name]))))
    return spark.createDataFrame(rows, "model string, param string, values_tested string")


def feature_groups(spark: SparkSession, chain: PipelineModel) -> DataFrame:
    """Assembled inputs per feature group, read from the fitted chain's stages."""
    indexer = indexer_of(chain)
    cyc = [s for s in chain.stages if isinstance(s, CyclicalEncoder)]
    geo = [s for s in chain.stages if isinstance(s, GeoToEcef)]
    assembler = next(s for s in chain.stages if isinstance(s, VectorAssembler))
    cyc_cols = [f"{s.getOutputCol()}_{f}" for s in cyc for f in ("sin", "cos")]
    geo_cols = [f"{s.getOrDefault(s.outputPrefix)}_{a}" for s in geo for a in ("x", "y", "z")]
    ohe_cols = set(indexer.getOutputCols())
    encoded = [c for c in assembler.getInputCols() if c.endswith("_ohe") and c[: -len("_ohe")] + "_idx" in ohe_cols]
    categorical = [c[: -len("_ohe")] for c in encoded]
    numerical = [c for c in assembler.getInputCols() if c not in encoded + cyc_cols + geo_cols]
    groups = [
        ("Categorical (OHE)", categorical),
        ("Numerical", numerical),
        ("Cyclical sin/cos", cyc_cols),
        ("Geospatial ECEF", geo_cols),
    ]
    return spark.createDataFrame(
        [(g, len(cols), ", ".join(cols)) for g, cols in groups],
        "feature_group string, feature_count int, description string",
    )


def feature_importance(spark: SparkSession, forest, names: list[str], k: int = 10) -> DataFrame:
    """The k most important features of a fitted forest by name; ties by name."""
    imp = forest.featureImportances.toArray()
    rows = sorted(zip(names, [float(x) for x in imp]), key=lambda r: (-r[1], r[0]))[:k]
    return spark.createDataFrame(rows, "feature string, importance double")
