"""SimHash near-duplicate detection with vantage-point trees.

A document's fingerprint holds, for each of 64 bits, whether most of its word
shingles' hashes have that bit. Near copies differ in few bits.

Fingerprints within r bits are found exactly. Distances of unrelated 64-bit
fingerprints all lie near 32, where a single tree could prune next to nothing,
so there is one tree for each of r + 1 bit ranges: a linked pair agrees on at
least one whole range, and there the two share a branch. Inside a branch,
fingerprints are ordered by their Hamming distance from a vantage point, and by
the triangle inequality only those whose distances differ by r or less are
compared. Branches too large for one task are first cut into shards by the
distances from two more vantage points; a fingerprint near a shard's boundary
also visits the shards that its partners may lie in.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import ROW, numbered, set_aside
from blotter.operators.components import connected_components
from blotter.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints of one branch that a single task compares; larger branches are cut into shards.
BRANCH_ROWS = 20_000
#: Two fixed fingerprints from whose distances large branches are cut.
VANTAGE_POINTS = (0x0F1E2D3C4B5A6978, 0x1234567812345678)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles as a signed 64-bit number.

    Fewer words than a shingle count as one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[shingle_words:] or starts[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def links_in_branches(branch: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the first one of its connected group, branch by branch.

    Returns the linked fingerprints and their group's first one: at most one
    link for each input row, however dense a group is.
    """
    prints = prints.view(np.uint64)
    order = np.lexsort((prints, branch))
    branch, prints = branch[order], prints[order]
    first = np.flatnonzero(np.r_[True, branch[1:] != branch[:-1]])
    vantage = np.repeat(prints[first], np.diff(np.r_[first, len(prints)]))
    distance = np.bitwise_count(prints ^ vantage).astype(np.int16)
    order = np.lexsort((prints, distance, branch))
    branch, prints, distance = branch[order], prints[order], distance[order]
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    near, step = np.arange(len(prints)), 1
    while len(near):
        near = near[near + step < len(prints)]
        near = near[(branch[near + step] == branch[near]) & (distance[near + step] - distance[near] <= max_bits)]
        linked = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        linked = linked[root[linked] != root[linked + step]]
        for i in linked.tolist():
            a, b = find(i), find(i + step)
            root[max(a, b)] = min(a, b)
        if len(linked):
            while not np.array_equal(up := root[root], root):
                root[:] = up
        step += 1
    moved = np.flatnonzero(root != np.arange(len(root)))
    return prints[moved].view(np.int64), prints[root[moved]].view(np.int64)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits.

    ``prints`` has one column of distinct signed 64-bit fingerprints. Pairs that
    other links already connect within a shard are left out.
    """
    prints = prints.toDF("print")
    edges = [round(64 * i / (max_bits + 1)) for i in range(max_bits + 2)]
    branches = prints.select(
        "print",
        F.explode(
            F.array(
                *(
                    F.xxhash64(F.lit(i), F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1))
                    for i, (a, b) in enumerate(zip(edges, edges[1:]))
                )
            )
        ).alias("branch"),
    )
    large = branches.groupBy("branch").count().where(F.col("count") > BRANCH_ROWS).select("branch", F.lit(True).alias("large"))
    near = [F.bit_count(F.col("print").bitwiseXOR(F.lit(v))) for v in VANTAGE_POINTS]
    visits = [
        F.xxhash64("branch", near[0] + i, near[1] + j)
        for i in range(max_bits + 1)
        for j in range(-max_bits, max_bits + 1)
        if (i - j) % 2 == 0  # one changed bit moves every distance by one
    ]
    shards = branches.join(large, "branch", "left").select(
        "print", F.explode(F.when(F.col("large"), F.array(*visits)).otherwise(F.array("branch"))).alias("branch")
    )
    tasks = 3 * prints.count() // BRANCH_ROWS + 1

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = links_in_branches(rows["branch"].to_numpy(), rows["print"].to_numpy(), max_bits)
        return pd.DataFrame({"a": a, "b": b})

    return (
        shards.groupBy(F.pmod("branch", F.lit(tasks)).alias("task"))
        .applyInPandas(lambda rows: link(rows), "a long, b long")
        .distinct()
    )


def near_duplicates(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id``, the smallest doc_id reachable over links, to rows of doc_id and print.

    ``prints`` must be a stored table: it is read several times. NULL ids never
    name a component, unless all its ids are NULL; then component_id is NULL.
    """
    texts = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("least_id")))
    groups = connected_components(close_fingerprints(texts.select("print"), max_bits))
    groups = groups.union(groups.select("root", "root").distinct())
    named = groups.join(texts, groups["node"] == texts["print"]).select("node", "root", "least_id")
    names = named.groupBy("root").agg(F.min("least_id").alias("group_id"))
    joined = named.join(names, "root").select(F.col("node").alias("print"), "group_id", F.lit(True).alias("grouped"))
    ids = texts.join(joined, "print", "left").select(
        "print", F.when(F.col("grouped"), F.col("group_id")).otherwise(F.col("least_id")).alias("component_id")
    )
    return prints.join(ids, "print")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group that it belongs to."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    prints = materialize(documents.select("doc_id", fingerprint_column(F.col("text")).alias("print")))
    return near_duplicates(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Of repeated rows one stays. A document with an id stays before one without.
    Columns are those of ``documents``.
    """
    own = set_aside(documents, "doc_id", "text")
    stored = numbered(own.withColumn("_print", fingerprint_column(F.col("text"), shingle_words)))
    # Groups are named by row, so that repeated and NULL ids cannot merge two groups.
    rows = near_duplicates(stored.select(F.col(ROW).alias("doc_id"), F.col("_print").alias("print")), max_bits)
    ids = stored.select(ROW, F.col("doc_id").alias("_id"))
    kept = (
        rows.withColumnRenamed("doc_id", ROW)
        .join(ids, ROW)
        .groupBy("component_id")
        .agg(F.min(F.struct(F.isnull("_id").alias("none"), "_id", ROW)).alias("best"))
        .select(F.col(f"best.{ROW}").alias(ROW))
    )
    return stored.join(kept, ROW, "left_semi").select(own.columns).toDF(*documents.columns)
