"""Sampling and splitting operators.

Every random choice is a hash draw: a number in [0, 1) computed from a row
key, a seed and a salt naming the purpose. The same row gets the same draw on
every run, under any partitioning and after a task retry, and draws for
different purposes (sampling, splitting, folds, scenarios) are independent.

Rows are keyed by ``_row_key`` (their content and copy number, see
``with_row_key``) when present, so exact copies are separate rows; otherwise
by all their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.expressions import ROW_KEY, hash_draw
from blotter.session import broadcast_if_small, materialize


def _key_cols(df: DataFrame, key: list[str] | None) -> list[str]:
    if key:
        return key
    if ROW_KEY in df.columns:
        return [ROW_KEY]
    return df.columns


def draw(df: DataFrame, seed: int, salt: str, key: list[str] | None = None) -> Column:
    return hash_draw(seed, salt, *_key_cols(df, key))


def random_rows(df: DataFrame, k: int = 5, seed: int = 42, key: list[str] | None = None) -> DataFrame:
    """Exactly min(k, rows) rows, each row equally likely, none twice.

    The k smallest draws win; Spark plans this as a per-partition top-k and a
    small final merge, so no task ever holds more than k rows of state.
    """
    keys = _key_cols(df, key)
    d = hash_draw(seed, "rows", *keys)
    return df.withColumn("_draw", d).orderBy("_draw", *keys).limit(k).drop("_draw")


# Ranges of the hash draw that ``limit_sample`` counts.
DRAW_RANGES = 4096


def limit_sample(df: DataFrame, n: int = 850_000, seed: int = 42, key: list[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows, spread over the whole table and fixed by the seed.

    Counts the rows in each range of the hash draw, keeps whole ranges up to n
    and ranks rows only inside the range where n is reached.
    """
    keys = _key_cols(df, key)
    part = F.floor(hash_draw(seed, "limit", *keys) * DRAW_RANGES).cast("int")
    counts = {r["part"]: r["count"] for r in df.groupBy(part.alias("part")).count().collect()}
    kept = 0
    for last in range(DRAW_RANGES):
        size = counts.get(last, 0)
        if kept + size > n:
            rest = df.where(part == last).orderBy(hash_draw(seed, "limit", *keys), *keys).limit(n - kept)
            return df.where(part < last).unionAll(rest)
        kept += size
    return df


def bernoulli(df: DataFrame, fraction: float, seed: int = 42, salt: str = "sample", key: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if fraction >= 1.0:
        return df
    return df.where(draw(df, seed, salt, key) < F.lit(float(fraction)))


def capped_fraction(n_rows: int, target: int) -> float:
    """min(target / n, 1); 0 for an empty input."""
    if n_rows <= 0:
        return 0.0
    return min(target / n_rows, 1.0)


def capped_sample(df: DataFrame, target: int = 1_000_000, seed: int = 42, key: list[str] | None = None) -> DataFrame:
    """Bernoulli sample scaled so that about ``target`` rows remain.

    Needs the row count first (one counting job); an empty input gives an
    empty output.
    """
    f = capped_fraction(df.count(), target)
    if f <= 0.0:
        return df.limit(0)
    return bernoulli(df, f, seed, "sample", key)


def geo_sample(view: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of located rows with position and category, for a map."""
    return bernoulli(view, fraction, seed, "map").select("latitude", "longitude", "primary_type")


def stratified_sample(
    df: DataFrame,
    label: str = "label",
    fractions: dict | float = 0.1,
    seed: int = 42,
    key: list[str] | None = None,
) -> DataFrame:
    """Keep rows of each class with that class's fraction (one fraction for all by default).

    A class missing from a fractions mapping is dropped.
    """
    if isinstance(fractions, dict):
        frac = F.lit(0.0)
        for value, f in fractions.items():
            frac = F.when(F.col(label) == F.lit(value), F.lit(float(f))).otherwise(frac)
    else:
        frac = F.lit(float(fractions))
    return df.where(draw(df, seed, "strata", key) < frac)


def train_test_split(
    df: DataFrame,
    train_weight: float = 0.8,
    seed: int = 42,
    key: list[str] | None = None,
    split_col: str = "split",
) -> DataFrame:
    """Tag every row 'train' (probability ``train_weight``) or 'test'.

    One narrow pass: unlike ``randomSplit`` nothing is sorted, and the side of
    a row depends only on its key and the seed.
    """
    d = draw(df, seed, "split", key)
    return df.withColumn(split_col, F.when(d < F.lit(float(train_weight)), "train").otherwise("test"))


def scenario_resample(
    rows: DataFrame,
    targets: DataFrame,
    seed: int = 42,
    group_cols: list[str] | None = None,
    label: str = "label",
    key: list[str] | None = None,
) -> DataFrame:
    """Downsample real rows so each scenario's value mix matches target shares.

    ``targets`` has (scenario, column_name, value, share); ``column_name`` is
    ``label`` (values '1'/'0') or ``primary_type``. Per scenario (and per
    ``group_cols``, e.g. model): with n_v rows and share p_v for each listed
    value that has rows, m = min(n_v / p_v), and a row of value v is kept with
    probability p_v * m / n_v. Unlisted values are dropped.

    The per-value counts come from one small aggregate of (group, label,
    category) counts; the keep probabilities (one row per scenario, group and
    value) are stored once. Rows then meet the targets and the probabilities
    in broadcast joins: their keys have few distinct values, so a shuffle
    join would send a whole value (say, every negative row) to one task. Both
    sides are broadcast only after a check of their size. Reads ``rows``
    twice (counts, then the draw), so pass stored rows when they are costly.
    """
    group_cols = group_cols or []
    keys = _key_cols(rows, key)
    label_text = F.when(F.col(label) == 1.0, "1").when(F.col(label) == 0.0, "0")
    t = broadcast_if_small(
        targets.select(
            "scenario",
            F.col("column_name").alias("_column_name"),
            F.col("value").alias("_value"),
            F.col("share").cast("double").alias("_share"),
        )
    )

    def scenario_values(df: DataFrame) -> DataFrame:
        pairs = F.array(
            F.struct(F.lit("label").alias("c"), F.col("_label_text").alias("v")),
            F.struct(F.lit("primary_type").alias("c"), F.col("primary_type").alias("v")),
        )
        return df.select("*", F.explode(pairs).alias("_cv")).select(
            "*", F.col("_cv.c").alias("_column_name"), F.col("_cv.v").alias("_value")
        ).drop("_cv")

    # Per-value row counts from a small (group, label, category) aggregate.
    stats = rows.groupBy(*group_cols, label_text.alias("_label_text"), "primary_type").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    n_v = (
        scenario_values(stats)
        .join(t, on=["_column_name", "_value"])
        .groupBy("scenario", *group_cols, "_value", "_share")
        .agg(F.sum("_rows").alias("_n"))
    )
    m = (
        n_v.where(F.col("_share") > 0)
        .groupBy("scenario", *group_cols)
        .agg(F.min(F.col("_n") / F.col("_share")).alias("_m"))
    )
    probs = n_v.join(m, on=["scenario", *group_cols]).select(
        "scenario", *group_cols, "_value",
        (F.col("_share") * F.col("_m") / F.col("_n")).alias("_keep"),
    )
    probs = broadcast_if_small(materialize(probs))
    matched = scenario_values(rows.withColumn("_label_text", label_text)).join(t, on=["_column_name", "_value"])
    kept = matched.join(probs, on=["scenario", *group_cols, "_value"])
    d = hash_draw(seed, "scenario", F.col("scenario"), *keys)
    return kept.where(d < F.col("_keep")).drop("_column_name", "_value", "_share", "_keep", "_label_text")
