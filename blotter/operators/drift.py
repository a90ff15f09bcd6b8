"""Drift between two sets of rows, feature by feature, by the Kolmogorov-Smirnov test."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import materialize

_VALUE = ["feature", "number", "text"]


def _value_counts(rows: DataFrame, features: list[str]) -> DataFrame:
    """Rows per feature and value; numbers stand in ``number``, texts in ``text``. NULLs are left out."""
    types = dict(rows.dtypes)
    entries = []
    for name in features:
        text = types[name] == "string"
        number, own = (F.lit(None), F.col(name)) if text else (F.col(name), F.lit(None))
        entries.append(
            F.struct(F.lit(name).alias("feature"), number.cast("double").alias("number"), own.cast("string").alias("text"))
        )
    values = rows.select(F.inline(F.array(*entries)))
    return values.where("number is not null or text is not null").groupBy(*_VALUE).agg(F.count(F.lit(1)).alias("n"))


def feature_drift(old: DataFrame, new: DataFrame, features: list[str], alpha: float = 0.05) -> DataFrame:
    """Compare each feature's distribution on two sides: one row per feature.

    ``ks_statistic`` is the largest difference between the sides' shares of
    values up to any value; texts are ordered by their bytes. A feature drifted
    if it exceeds ``critical_value`` at level ``alpha``. Both are NULL for a
    feature without values on one side, which then did not drift.

    Shares come from a distributed running sum over the distinct values: a range
    shuffle deals them in order over blocks, and each block starts where the
    earlier ones end.
    """
    sides = _value_counts(old, features).select(*_VALUE, F.col("n").alias("old"), F.lit(0).alias("new")).unionByName(
        _value_counts(new, features).select(*_VALUE, F.lit(0).alias("old"), F.col("n").alias("new"))
    )
    counts = sides.groupBy(*_VALUE).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    # Stored, so that every later step sees the same blocks.
    values = materialize(counts.repartitionByRange(*_VALUE).withColumn("block", F.spark_partition_id()))

    whole = Window.partitionBy("feature")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = values.groupBy("feature", "block").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    offsets = blocks.select(
        "feature",
        "block",
        *(F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in ("old", "new")),
        *(F.sum(s).over(whole).alias(f"{s}_rows") for s in ("old", "new")),
    )
    up_to = Window.partitionBy("feature", "block").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)
    old_share, new_share = (
        F.try_divide(F.col(f"{s}_before") + F.sum(s).over(up_to), F.col(f"{s}_rows")) for s in ("old", "new")
    )
    gaps = values.join(offsets, ["feature", "block"]).select(
        "feature", "old_rows", "new_rows", F.abs(old_share - new_share).alias("gap")
    )
    found = gaps.groupBy("feature").agg(
        F.max("old_rows").alias("old_rows"), F.max("new_rows").alias("new_rows"), F.max("gap").alias("ks_statistic")
    )

    n, m = F.col("old_rows").cast("double"), F.col("new_rows").cast("double")
    critical = F.sqrt(F.lit(-math.log(alpha / 2) / 2) * F.try_divide(n + m, n * m))
    names = old.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return (
        names.join(found, "feature", "left")
        .select(
            "feature",
            F.coalesce("old_rows", F.lit(0)).cast("long").alias("old_rows"),
            F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"),
            "ks_statistic",
            critical.alias("critical_value"),
        )
        .withColumn("drifted", F.coalesce(F.col("ks_statistic") > F.col("critical_value"), F.lit(False)))
    )
