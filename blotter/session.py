"""Session-level helpers: recommended settings and the shared work folder.

Jobs that write intermediate or published data put it under the shared folder
the cluster names in ``spark.checkpoint.dir``. The library never creates a
session; it only reads settings from the one it is given.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans shuffles at
# runtime, coalesces small partitions and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the settings in ``RECOMMENDED_CONF`` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting for the queries that run inside the block; the previous value returns afterwards."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        return False
    return master.startswith("local")


_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    It is ``spark.checkpoint.dir`` when the session names one. Only a local
    session without that setting gets a fresh folder of its own (one per
    application, also used as its checkpoint folder). On a cluster the
    setting is required, since a machine-local folder would not be seen by
    executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their output"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FOLDERS:
        folder = tempfile.mkdtemp(prefix="blotter-")
        _LOCAL_FOLDERS[app] = folder
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(folder + "/checkpoints")
        except Exception:
            pass
    return _LOCAL_FOLDERS[app]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once, store it in the shared folder, and read it back.

    Used where a small intermediate result feeds several branches of one
    report: each branch then reads the stored copy instead of recomputing the
    input, and the lineage is cut there. One write job (a checkpoint would
    compute its input twice); the copy lives in the shared folder, so losing
    an executor does not lose it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


# Largest number of rows a side may have to be broadcast by ``broadcast_if_small``.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df, max_rows: int = BROADCAST_MAX_ROWS):
    """Mark ``df`` for broadcasting only after checking it has at most ``max_rows`` rows.

    For lookups whose join keys have very few distinct values (so a shuffle
    join would put a whole key in one task). The check counts at most
    ``max_rows + 1`` rows; a larger side is returned unmarked and the planner
    chooses a shuffle join.
    """
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
