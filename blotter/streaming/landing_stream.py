"""Continuous ingest of landed CSV page files with Structured Streaming.

New files in a landing folder are picked up by the file source, up to some
gigabytes at a time. Each micro-batch parses its lines with the batch load's
rules and stores the parsed lines under a folder named by the batch id, so
a batch that is replayed after a failure overwrites its own output instead
of adding to it. The stream's checkpoint records which files each batch
read, so a restarted stream resumes after the last committed batch:
nothing is lost and nothing is counted twice.

The output table is maintained incrementally. Whether an id is accepted
depends only on that id's records (identical records once; two distinct
records reject the id), so a batch re-decides only the ids it carries,
from their stored records in all batches, and rewrites only the year
partitions holding those ids' old or new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.schema import INCIDENT_COLUMNS
from blotter.sources import catalog
from blotter.sources import landing as L


def parsed_dir(out_dir: str) -> str:
    return f"{out_dir}/parsed"


def stored_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """All parsed lines stored so far (every committed or replayed batch)."""
    return spark.read.parquet(parsed_dir(out_dir)).drop("batch")


def refresh_output(spark: SparkSession, out_dir: str, table: str, batch_id: int) -> None:
    """Bring the output table and quarantine up to date after batch ``batch_id``."""
    batch = spark.read.parquet(f"{parsed_dir(out_dir)}/batch={batch_id}")
    ids = batch.where(F.col("id").isNotNull()).select("id").distinct()
    touched = stored_parsed(spark, out_dir).join(ids, on="id", how="left_semi")
    accepted, duplicates = L.accept_records(touched)
    rule_rejects = _rule_rejects(batch)
    quarantine = rule_rejects.unionByName(duplicates.where(F.col("reason") == "duplicate_id"))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    if not spark.catalog.tableExists(table):
        # The first batch, or a new process whose session catalog does not know the table yet.
        catalog.declare_layout(spark, table, f"{out_dir}/table", accepted.schema)
    current = spark.table(table).select(*INCIDENT_COLUMNS)
    old_rows = current.join(ids, on="id", how="left_semi")
    years = old_rows.select("year").unionByName(accepted.select("year")).distinct()
    in_years = current.join(years, current["year"].eqNullSafe(years["year"]), "left_semi")
    kept = in_years.join(ids, on="id", how="left_anti")
    side = f"{out_dir}/refresh/batch={batch_id}"
    kept.unionByName(accepted).write.mode("overwrite").parquet(side)
    rows = spark.read.parquet(side)
    kept_years = {r.year for r in rows.select("year").distinct().collect()}
    if kept_years:
        catalog.partitioned_bucketed_table(rows, table)
    for y in [r.year for r in years.collect()]:
        if y not in kept_years:
            value = "NULL" if y is None else str(int(y))
            spark.sql(f"ALTER TABLE {catalog.quote(table)} DROP IF EXISTS PARTITION (year = {value})")
    spark.catalog.refreshTable(table)


def _rule_rejects(parsed: DataFrame) -> DataFrame:
    """Lines of one batch that break a load rule, with the broken rules."""
    return parsed.where(F.size("reasons") > 0).select(
        "file_name", "line_no", "line", F.array_join("reasons", ";").alias("reason")
    )


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected line so far, once, with its reason."""
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch").distinct()


def process_batch(out_dir: str, table: str, name_pattern: str = "([^/]*)$"):
    """The ``foreachBatch`` function: parse, store by batch id, refresh the output."""

    def run(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        lines = L.lines_from_files(files, name_pattern)
        parsed = L.parse_records(lines)
        parsed.write.mode("overwrite").parquet(f"{parsed_dir(out_dir)}/batch={batch_id}")
        refresh_output(spark, out_dir, table, batch_id)

    return run


def start_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    table: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    name_pattern: str = "([^/]*)$",
) -> StreamingQuery:
    """Start ingesting text files that arrive in ``landing_dir``.

    ``available_now`` processes what is there and stops (a scheduled run);
    otherwise the stream keeps polling for new files.
    """
    files = L.landed_stream(spark, landing_dir, files_per_batch)
    writer = files.writeStream.foreachBatch(process_batch(out_dir, table, name_pattern)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, table: str) -> DataFrame:
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*INCIDENT_COLUMNS)
