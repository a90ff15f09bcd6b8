"""What to do with scored rows: calibrate their scores and queue doubtful ones for review."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import materialize

#: Largest distance of a borderline score from one half.
BORDERLINE = 0.1


def pooled(incidents: list[int], arrests: list[int]) -> list[int]:
    """Pool neighbours until the share of arrests rises from pool to pool; the number of items in each pool.

    The result is the same however the items were pooled before. Shares are
    compared as whole numbers, so equal ones are told exactly.
    """
    pools: list[list[int]] = []
    for n, positive in zip(incidents, arrests):
        pools.append([1, n, positive])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            items, n, positive = pools.pop()
            pools[-1] = [pools[-1][0] + items, pools[-1][1] + n, pools[-1][2] + positive]
    return [p[0] for p in pools]


def _numbered_pools(rows: pd.DataFrame, by: str, name: str) -> pd.DataFrame:
    """Add the number of each row's pool, in the order of column ``by``."""
    rows = rows.sort_values(by)
    sizes = pooled(rows["incidents"].tolist(), rows["arrests"].tolist())
    return rows.assign(**{name: [i for i, size in enumerate(sizes) for _ in range(size)]})


def calibrated_probabilities(scored: DataFrame) -> DataFrame:
    """The probability that each distinct score of a model stands for, by isotonic regression.

    Expects model, score and label. Probabilities never fall as the score
    rises, and are the closest such ones to the labels. A range shuffle deals
    the distinct scores into blocks; each is pooled on its own, and then the
    blocks' pools, of which few are left, are pooled over the whole model.
    """
    counts = scored.groupBy("model", "score").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("label") == 1.0).alias("arrests")
    )
    # Stored, so that every later step sees the same blocks.
    blocks = materialize(counts.repartitionByRange("model", "score").withColumn("block", F.spark_partition_id()))
    columns = "model string, score double, incidents long, arrests long, block int"
    pools = materialize(
        blocks.groupBy("model", "block").applyInPandas(lambda rows: _numbered_pools(rows, "score", "pool"), f"{columns}, pool long")
    )
    sums = pools.groupBy("model", "block", "pool").agg(
        F.min("score").alias("score"), F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests")
    )
    whole = sums.groupBy("model").applyInPandas(
        lambda rows: _numbered_pools(rows, "score", "level"), "model string, block int, pool long, score double, incidents long, arrests long, level long"
    )
    level = Window.partitionBy("model", "level")
    share = F.sum("arrests").over(level) / F.sum("incidents").over(level)
    return pools.join(whole.select("model", "block", "pool", share.alias("probability")), ["model", "block", "pool"]).select(
        "model", "score", "incidents", "arrests", "probability"
    )


def review_queue(scored: DataFrame, categories: DataFrame, borderline: float = BORDERLINE) -> DataFrame:
    """Borderline predictions of each model in the order in which people should review them.

    Expects model, id and score, and for each id its primary_type. The
    categories take turns: first the most doubtful prediction of each, then the
    second of each, and so on, so rare categories aren't crowded out.

    No category or model is ever sorted as a whole. Distances have four places,
    so a place is the number of rows at smaller distances, from counts, plus the
    place among the rows at the same distance.
    """
    distance = F.round(F.abs(F.col("score") - 0.5), 4)
    nearest = scored.groupBy("model", "id").agg(F.min(F.struct(distance.alias("distance"), "score")).alias("best"))
    rows = nearest.select("model", "id", "best.*").where(F.col("distance") <= borderline)
    rows = materialize(rows.join(categories.select("id", "primary_type"), "id", "left"))

    group = ["model", "primary_type", "distance"]
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("model", "primary_type").orderBy("distance").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select(*(F.col(c).alias(f"_{c}") for c in group), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("ahead"))
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    turn = F.col("ahead") + F.row_number().over(Window.partitionBy(*group).orderBy("id"))
    rows = rows.join(ahead, same).withColumn("turn", turn).select("model", "id", "primary_type", "score", "distance", "turn")

    # A turn has at most one row of each category; before it come, of each category, as many rows as there were turns.
    sizes = counts.groupBy("model", "primary_type").agg(F.sum("rows").alias("rows")).groupBy("model").agg(F.collect_list("rows").alias("sizes"))
    before = F.aggregate("sizes", F.lit(0).cast("long"), lambda n, size: n + F.least(size, F.col("turn") - 1))
    within = F.row_number().over(Window.partitionBy("model", "turn").orderBy("distance", "id"))
    return rows.join(sizes, "model").select("model", (before + within).alias("position"), "id", "primary_type", "score", "turn")


REVIEW_QUEUE_SQL = """
WITH nearest AS (
  SELECT model, id, min({'distance': round(abs(score - 0.5), 4), 'score': score}) AS best FROM model_predictions GROUP BY model, id),
latest AS (
  SELECT id, primary_type FROM incident_records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST, primary_type ASC NULLS LAST) = 1),
turns AS (
  SELECT model, n.id, primary_type, best.score AS score, best.distance AS distance,
         row_number() OVER (PARTITION BY model, primary_type ORDER BY best.distance, n.id) AS turn
  FROM nearest n LEFT JOIN latest USING (id) WHERE best.distance <= 0.1)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY turn, distance, id) AS position, id, primary_type, score, turn
FROM turns
"""
