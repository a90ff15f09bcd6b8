"""Continuous scoring of landed incidents with a saved arrest model.

The stream parses the files as they arrive, drops records that it has seen in
any earlier file, and appends the scored ones. Which files are done and which
records were seen is the stream's own state, kept with its checkpoint: after a
stop, the next start loads the saved model and goes on with the next file.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators import models as M
from blotter.operators.analysis import complete_rows
from blotter.operators.features import model_input
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources import landing as L

SCORED_SCHEMA = "id long, label double, prediction double, probability double"


def start_scoring_stream(
    spark: SparkSession,
    landing_dir: str,
    model_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring text files that arrive in ``landing_dir`` with the unit saved in ``model_dir``.

    Scored are the records that have 22 readable fields, a time and a position,
    each distinct record once. ``available_now`` processes what is there and
    stops; otherwise the stream keeps polling for new files.
    """
    unit = PipelineModel.load(model_dir)
    files = L.landed_stream(spark, landing_dir, files_per_batch)
    lines = files.select(F.col("_metadata.file_path").alias("file_name"), F.lit(0).alias("line_no"), F.col("value").alias("line"))
    records = complete_rows(L.to_warehouse_types(L.csv_ingest(lines))).dropDuplicates(INCIDENT_COLUMNS)
    scored = M.scored_rows(unit.transform(model_input(records)))
    writer = scored.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def scored_incidents(spark: SparkSession, out_dir: str) -> DataFrame:
    """All incidents scored so far."""
    return spark.read.schema(SCORED_SCHEMA).parquet(out_dir)
