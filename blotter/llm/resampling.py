"""Importance resampling: draw the documents that look most like a target set.

Words and runs of words are hashed to buckets. A bucket's gain is the log ratio
of its frequency in the target and in the corpus, and a document's weight the
mean gain of its features. Gumbel noise on the weights makes the highest scores
a random draw without replacement, in which likelier documents come up more often.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.batches import by_size
from blotter.llm.totals import lists, total
from blotter.session import materialize

BUCKETS = 10_000
#: Words in the longest features.
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Gains and noise are whole thousandths.
SCALE = 1000
#: Bytes of text that are joined and searched at a time.
BATCH_BYTES = 4 << 20

#: Letters A-Z become small, digits and everything beyond ASCII stay, all else parts words.
_FORM = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_END = b"\n"
_TOKEN = re.compile(rb"[^ \n]+|\n")


def hashed_features(texts: list[str | None], longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words, in one array, with each text's number of features and of words.

    The texts are joined with end marks, and one search finds the words and marks
    of all of them. A run that has an end mark inside belongs to no text.
    """
    joined = b"".join((t or "").encode("utf-8", "replace").translate(_FORM) + _END for t in texts)
    found = _TOKEN.findall(joined)
    hashes = np.fromiter(map(crc32, found), np.uint32, len(found))
    ends = np.array([i for i in np.flatnonzero(hashes == crc32(_END)).tolist() if found[i] == _END])
    text = np.searchsorted(ends, np.arange(len(found)))
    words = np.diff(ends, prepend=-1) - 1
    is_word = np.ones(len(found), bool)
    is_word[ends] = False
    owner, values = [text[is_word]], [hashes[is_word]]
    runs = found
    for size in range(2, longest + 1):
        runs = [a + b" " + b for a, b in zip(runs, found[size - 1 :])]
        whole = is_word[: len(runs)] & (text[: len(runs)] == text[size - 1 :]) & is_word[size - 1 :]
        owner.append(text[: len(runs)][whole])
        values.append(np.fromiter(map(crc32, runs), np.uint32, len(runs))[whole])
    owner, values = np.concatenate(owner), np.concatenate(values)
    if longest > 1:
        values = values[np.argsort(owner, kind="stable")]
    return (values % buckets).astype(np.int32), np.bincount(owner, minlength=len(texts)), words


def with_features(documents: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """Replace column ``text`` by its features' ``buckets`` and its number of words, ``n_words``. NULL has no words."""

    @F.pandas_udf("buckets array<int>, n_words long")
    def features(texts: pd.Series) -> pd.DataFrame:
        found, words = [], []
        values = texts.fillna("").tolist()
        for a, b in by_size([len(t) for t in values], BATCH_BYTES):
            hashed, counts, n = hashed_features(values[a:b], longest, buckets)
            found += np.split(hashed, np.cumsum(counts)[:-1])
            words.append(n)
        return pd.DataFrame({"buckets": found, "n_words": np.concatenate(words) if words else np.zeros(0, np.int64)})

    kept = [c for c in documents.columns if c != "text"]
    return documents.select(*kept, features("text").alias("_found")).select(*kept, "_found.buckets", "_found.n_words")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs over all rows."""
    return total(
        features.select("buckets"),
        lambda batch: np.bincount(lists(batch.column("buckets"))[0], minlength=buckets),
        np.zeros(buckets, np.int64),
    )


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log frequency ratio in thousandths, rounded down; counts start at one."""
    n, whole, part = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [math.floor(SCALE * math.log(((t + 1) * (whole + n)) / ((s + 1) * (part + n)))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def _weighed(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """Replace ``buckets`` by ``n_features`` and ``weight``, the mean gain rounded down (0 without features)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = lists(batch.column("buckets"))
            sums = np.diff(np.r_[0, np.cumsum(gain[found])][np.r_[0, np.cumsum(sizes)]])
            at = batch.schema.get_field_index("buckets")
            columns = batch.columns[:at] + batch.columns[at + 1 :]
            names = [n for n in batch.schema.names if n != "buckets"]
            weight = sums // np.maximum(sizes, 1)
            columns += [pa.array(sizes.astype(np.int64)), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "n_features", "weight"])

    kept = [f for f in features.schema.fields if f.name != "buckets"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_features long, weight long"])
    return features.mapInArrow(weigh, schema)


def noise(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-SCALE * F.log(-F.log((draw + 0.5) / 4294967296.0)))


@dataclass
class Draw:
    """How many documents to draw, and from which."""

    percent: int = PERCENT
    least_words: int = LEAST_WORDS


def ranked(scored: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """Add ``rank``: the place from 1 among the drawn documents, NULL for the others.

    Expects doc_id, n_words and score. Documents are first counted by score, so
    none is sorted beyond its own score. The noise spreads the scores: each is
    shared by less than a thousandth of the documents, whatever their weights.
    """
    able = F.col("n_words") >= draw.least_words
    counts = materialize(scored.groupBy("score").agg(F.count_if(able).alias("_able")))
    wanted = counts.agg(F.sum("_able")).first()[0] or 0
    wanted = wanted * draw.percent // 100
    ahead = F.coalesce(F.sum("_able").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = counts.select("score", ahead.alias("_ahead"))
    within = F.row_number().over(Window.partitionBy("score").orderBy(F.when(able, 0).otherwise(1), F.col("doc_id").asc_nulls_last()))
    rank = F.col("_ahead") + within
    return scored.join(places, "score").withColumn("rank", F.when(able & (rank <= wanted), rank)).drop("_ahead")


def resampled(documents: DataFrame, target: DataFrame, draw: Draw = Draw(), longest: int = LONGEST) -> DataFrame:
    """Weigh all ``documents`` (doc_id, text) by their likeness to the texts of ``target``, and draw some.

    Returns doc_id, n_words, n_features, weight, score and rank, a row for each
    document, repeated rows included. NULL and empty texts have no features and
    weight 0. Equal scores go to the smaller doc_id, a NULL doc_id last.
    """
    features = materialize(with_features(documents.select("doc_id", "text"), longest))
    gain = gains(bucket_counts(features), bucket_counts(with_features(target.select("text"), longest)))
    scored = materialize(_weighed(features, gain).withColumn("score", F.col("weight") + noise(F.col("doc_id"))))
    return ranked(scored, draw).select("doc_id", "n_words", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts."""
    documents, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resampled(documents, target).select(
        "doc_id", "n_features", "weight", F.col("score").cast("long"), F.col("rank").cast("long")
    )
