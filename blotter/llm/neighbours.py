"""Approximate nearest neighbours with balanced posting lists.

Vectors are listed under the centroids of evenly filled clusters. A vector near
a boundary is listed under every centroid almost as close as its nearest. Every
task holds the centroids in memory and compares all of them; a query scans every
list whose centroid's distance is within a ratio of the nearest one's, however
many those are. Scores are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.batches import ROW, numbered
from blotter.session import materialize

NEAREST = 5
#: Vectors for each list, and the bound on the number of lists, whose centroids every task holds.
LIST_VECTORS = 500
MOST_LISTS = 8192
#: Average rows of a list that one task compares; once lists are longer, each is cut into parts.
PART_ROWS = 5_000
#: Vectors sampled for each list to place the centroids: 32 x 8192 vectors at most.
SAMPLED_FOR_LIST = 32
#: Distance ratios (squared) to the nearest centroid, for listing a vector and for scanning a list.
LISTED_WITHIN = 1.05
SCANNED_WITHIN = 1.35


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows of unit length (or centroids) of a and b."""
    return (a * a).sum(-1)[:, None] + (b * b).sum(-1) - 2 * a @ b.T


@dataclass
class Centroids:
    """Cluster centres."""

    points: np.ndarray

    @classmethod
    def place(cls, sample: np.ndarray, lists: int, seed: int = 3) -> Centroids:
        """Halve the sample again and again across its widest direction, so that clusters have equal sizes."""
        rng = np.random.default_rng(seed)
        parts = [sample]
        while len(parts) < min(lists, len(sample)):
            parts.sort(key=len)
            part = parts.pop()
            a, b = part[rng.choice(len(part), 2, replace=False)]
            for _ in range(4):
                nearer = ((part - a) ** 2).sum(1) <= ((part - b) ** 2).sum(1)
                if nearer.all() or not nearer.any():
                    break
                a, b = part[nearer].mean(0), part[~nearer].mean(0)
            order = np.argsort(part @ (a - b), kind="stable")
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        return cls(np.stack([p.mean(0) for p in parts]).astype(np.float32))

    def near(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (vector, centroid) within ``ratio`` of the vector's smallest squared distance."""
        distance = np.maximum(_squared(vectors, self.points), 0)  # rounding can leave a little below zero
        return np.nonzero(distance <= ratio * distance.min(axis=1, keepdims=True) + 1e-6)


def _near_lists(vectors: DataFrame, centroids: Centroids, ratio: float) -> DataFrame:
    """Repeat each row (with a column ``vector``) for every list near it, in column ``list``."""

    @F.pandas_udf("array<int>")
    def lists(column: pd.Series) -> pd.Series:
        out: list = []
        for at in range(0, len(column), 256):
            part = np.stack(column.iloc[at : at + 256].to_numpy()).astype(np.float64)
            part /= np.sqrt((part * part).sum(1, keepdims=True))
            rows, found = centroids.near(part.astype(np.float32), ratio)
            out += np.split(found, np.flatnonzero(np.diff(rows)) + 1)
        return pd.Series(out)

    return vectors.withColumn("list", F.explode(lists("vector")))


def _dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
    """Deal each list's rows over ``parts`` parts, and repeat them for each part of the other side."""
    each = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
    return rows.withColumn(own, F.pmod(F.xxhash64(ROW), F.lit(parts)).cast("int")).withColumn(other, each)


def _scan(queries: pd.DataFrame, listed: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The ``keep`` nearest listed vectors of each query, by exact cosine."""
    if queries.empty or listed.empty:
        return pd.DataFrame({"query": [], "row": [], "score": [], "ids": []})
    vectors = np.stack(listed["vector"].to_numpy()).astype(np.float64)
    asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    norms, lengths = np.sqrt((vectors * vectors).sum(1)), np.sqrt((asked * asked).sum(1))
    first = np.array([x[0] for x in listed["ids"]])
    count = min(keep, len(vectors))
    found = []
    for at in range(0, len(asked), 256):
        part, length = asked[at : at + 256], lengths[at : at + 256]
        near = (part @ vectors.T) / norms / length[:, None]
        # All rows that reach the last place's score, but for rounding, so that ties are decided by id.
        last = -np.partition(-near, count - 1, axis=1)[:, count - 1, None]
        query, row = np.nonzero(near >= last - 1e-12)
        # Row by row sums, so that a pair scores the same in every list.
        exact = np.concatenate([
            (vectors[row[i : i + 4096]] * part[query[i : i + 4096]]).sum(-1) for i in range(0, len(row), 4096)
        ]) / (norms[row] * length[query])
        order = np.lexsort((first[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < count
        found.append((query[kept] + at, row[kept], exact[kept]))
    query, row, exact = (np.concatenate(c) for c in zip(*found))
    return pd.DataFrame(
        {"query": queries[ROW].to_numpy()[query], "row": listed[ROW].to_numpy()[row], "score": exact, "ids": listed["ids"].to_numpy()[row]}
    )


def nearest(vectors: DataFrame, queries: str, nearest_count: int = NEAREST) -> DataFrame:
    """The nearest other rows of each row that the SQL condition ``queries`` selects.

    ``vectors`` has vec_id and vector (array of numbers). Returns query_id, rank
    (from 1), vec_id and score (cosine in double precision), ties to the smaller
    vec_id. Rows take no part if the id or vector is NULL, or the vector is
    empty, zero, holds a NULL or non-finite number, or is not of the commonest
    length. Equal vectors are listed once with their smallest ids, which are all
    that a result can contain, so copies cannot fill a list.
    """
    usable = (
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    rows = numbered(vectors.select(F.col("vec_id").cast("long"), "vector").where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))))
    schema = "query_id long, rank int, vec_id long, score double"
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return rows.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == size["size"])
    order = Window.partitionBy("vector").orderBy("vec_id", ROW)
    copies = rows.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= nearest_count + 1)
    distinct = numbered(copies.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    count = distinct.count()
    lists = min(MOST_LISTS, count // LIST_VECTORS + 1)
    share = SAMPLED_FOR_LIST * lists / count
    sample = distinct.where(F.pmod(F.xxhash64(ROW), F.lit(1 << 20)) <= share * (1 << 20)).select("vector").limit(2 * SAMPLED_FOR_LIST * lists)
    points = np.stack([*sample.toPandas()["vector"], distinct.select("vector").first()[0]]).astype(np.float64)
    centroids = Centroids.place(points / np.sqrt((points * points).sum(1, keepdims=True)), lists)

    asked = rows.where(queries).select("vec_id", F.col(ROW).alias("asked"), "vector").join(distinct.select("vector", ROW), "vector")
    asked = materialize(asked)
    wanted = asked.select(ROW, "vector").dropDuplicates([ROW])
    # Every query part meets every vector part of a list, so a task's memory is bounded and no pair is lost.
    parts, batches = (n // (lists * PART_ROWS) + 1 for n in (count, wanted.count()))
    listed = _dealt(_near_lists(distinct, centroids, LISTED_WITHIN), "part", parts, "batch", batches)
    scanned = _dealt(_near_lists(wanted, centroids, SCANNED_WITHIN), "batch", batches, "part", parts)
    task = ("list", "part", "batch")
    found = scanned.groupBy(*task).cogroup(listed.groupBy(*task)).applyInPandas(
        lambda q, v: _scan(q, v, nearest_count + 1), "query long, row long, score double, ids array<long>"
    )
    found = found.dropDuplicates(["query", "row"])
    # A query's own row is one of those listed under its own vector.
    own = F.array_position("ids", F.col("query_id"))
    others = F.when(
        (F.col("row") == F.col("query")) & (own > 0), F.filter("ids", lambda x, i: i + 1 != own)
    ).otherwise(F.col("ids"))
    rank = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select(F.col("vec_id").alias("query_id"), "asked", F.col(ROW).alias("query"))
        .join(found, "query")
        .select("query_id", "asked", "score", F.explode(others).alias("vec_id"))
        .withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= nearest_count)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, "vec_id % 50 = 0")
