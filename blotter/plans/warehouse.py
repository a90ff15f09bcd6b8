"""Warehouse jobs: stored copies, catalog tables, published reports and the
storage-format comparison. Every job writes under its own fresh run folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import analysis as A
from blotter.operators.features import FEATURE_VIEW_EXPRESSIONS, feature_view
from blotter.operators.sampling import limit_sample
from blotter.plans.common import publish
from blotter.schema import INCIDENT_COLUMNS, WAREHOUSE_SCHEMA
from blotter.session import run_dir
from blotter.sources import catalog, files
from blotter.sources.tables import INCIDENTS, incidents, predictions, read_table, table_path


def _run_database(spark: SparkSession, job: str) -> tuple[str, str]:
    run = run_dir(spark, job)
    database = f"{job.replace('-', '_')}_{run.rsplit('-', 1)[-1]}"
    catalog.create_database(spark, database, f"{run}/{database}.db")
    return run, database


def parquet_write(spark: SparkSession, tables_dir: str, codec: str = "snappy") -> DataFrame:
    """Write the incident table as Parquet with ``codec`` and read it back."""
    path = f"{run_dir(spark, 'parquet-write')}/crimes"
    files.write_parquet(incidents(spark, tables_dir), path, codec)
    return spark.read.parquet(path).select(*INCIDENT_COLUMNS)


def avro_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the incident table as Snappy Avro and read it back; raises where Avro is missing."""
    path = f"{run_dir(spark, 'avro-write')}/crimes"
    files.write_avro(incidents(spark, tables_dir), path, "snappy")
    return spark.read.format("avro").load(path).select(*INCIDENT_COLUMNS)


def external_parquet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare (twice) a catalog table over the stored incident files and read it."""
    _, database = _run_database(spark, "external")
    name = f"{database}.crimes"
    path = table_path(tables_dir, INCIDENTS)
    catalog.external_table(spark, name, path, WAREHOUSE_SCHEMA, comment="incident records")
    spark.sql(f"DROP TABLE {catalog.quote(name)}")
    return catalog.external_table(spark, name, path, WAREHOUSE_SCHEMA, comment="incident records")


def partitioned_bucketed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the incidents out by year (partitions) and district (22 buckets) and read back."""
    _, database = _run_database(spark, "layout")
    name = f"{database}.crimes_optimized"
    catalog.partitioned_bucketed_table(incidents(spark, tables_dir), name)
    return spark.table(name).select(*INCIDENT_COLUMNS)


def create_table_as(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the analysis view as a table if absent; a second call changes nothing."""
    run, database = _run_database(spark, "ctas")
    name = f"{database}.crimes_features"
    view = feature_view(incidents(spark, tables_dir))
    return catalog.create_table_as(view, name, f"{run}/crimes_features").select("id", "primary_type", "arrest_flag")


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the district report as headed CSV and read it back with its types."""
    path = f"{run_dir(spark, 'csv-export')}/q1_results"
    report = A.arrest_rate_by_district(incidents(spark, tables_dir))
    files.write_csv(report, path, single_file=True)
    return files.read_csv(spark, path, report.schema)


PREDICTION_CSV_SCHEMA = "model string, id bigint, label double, prediction double, score double"


def external_csv_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the predictions as headed CSV and declare a table over them."""
    run, database = _run_database(spark, "csv-table")
    path = f"{run}/predictions_csv"
    files.write_csv(predictions(spark, tables_dir).select("model", "id", "label", "prediction", "score"), path)
    schema = T._parse_datatype_string(PREDICTION_CSV_SCHEMA)
    options = {"header": "true", "quote": '"', "escape": '"'}
    return catalog.external_table(spark, f"{database}.predictions", path, schema, "csv", options)


def text_table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a comma-delimited text table with the rows per category (written twice)."""
    run, database = _run_database(spark, "text-table")
    counts = incidents(spark, tables_dir).groupBy("primary_type").agg(F.count(F.lit(1)).alias("crime_count"))
    name = f"{database}.type_counts"
    catalog.text_table_overwrite(counts, name)
    return catalog.text_table_overwrite(counts, name)


# Spark SQL body of the class balance view.
CLASS_BALANCE_BODY = """
SELECT arrest, record_count,
       CAST(round(try_divide(CAST(record_count AS DECIMAL(38,0)) * 100,
                             CAST(sum(record_count) OVER () AS DECIMAL(38,0))), 2) AS DOUBLE) AS pct_of_total
FROM (SELECT arrest, count(*) AS record_count FROM {source} GROUP BY arrest)
"""


def rebuild_warehouse(spark: SparkSession, incidents_path: str, database: str, location: str, sample_rows: int = 850_000) -> DataFrame:
    """Drop and recreate the warehouse database and its five objects.

    ``crimes`` is an external table over the stored files (dropping it keeps
    them); ``crimes_optimized`` is laid out by year and district;
    ``crimes_features`` and ``arrest_balance`` are views; ``crimes_sample``
    stores up to ``sample_rows`` rows of the feature view. Returns one row
    per object with its type and row count.
    """
    catalog.create_database(spark, database, location, replace=True)
    q = catalog.quote
    crimes = f"{database}.crimes"
    catalog.external_table(spark, crimes, incidents_path, WAREHOUSE_SCHEMA, comment="incident records as stored")
    catalog.partitioned_bucketed_table(spark.table(crimes), f"{database}.crimes_optimized")
    columns = [c for c in INCIDENT_COLUMNS if c not in ("date", "updated_on")]
    columns += [f"{e} AS {n}" for n, e in FEATURE_VIEW_EXPRESSIONS.items()]
    spark.sql(f"CREATE OR REPLACE VIEW {q(database + '.crimes_features')} AS SELECT {', '.join(columns)} "
              f"FROM {q(crimes)} WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    limit_sample(spark.table(f"{database}.crimes_features"), sample_rows).write.format("parquet").saveAsTable(
        f"{database}.crimes_sample"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {q(database + '.arrest_balance')} AS " + CLASS_BALANCE_BODY.format(source=q(crimes)))
    objects = [
        ("crimes", "external"), ("crimes_optimized", "managed"), ("crimes_features", "view"),
        ("crimes_sample", "managed"), ("arrest_balance", "view"),
    ]
    counts = catalog.table_counts(spark, [f"{database}.{n}" for n, _ in objects])
    kinds = spark.createDataFrame(objects, "table_name string, table_type string")
    return kinds.join(counts, on="table_name").select("table_name", "table_type", "record_count")


def warehouse_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the warehouse in a run folder of its own and list its objects with their row counts."""
    run = run_dir(spark, "warehouse")
    database = "warehouse_" + run.rsplit("-", 1)[-1]
    return rebuild_warehouse(spark, table_path(tables_dir, INCIDENTS), database, f"{run}/{database}.db")


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the staging, warehouse and laid-out copies, compared with staging."""
    _, database = _run_database(spark, "reconcile")
    staging = incidents(spark, tables_dir)
    warehouse = catalog.external_table(spark, f"{database}.crimes", table_path(tables_dir, INCIDENTS), WAREHOUSE_SCHEMA)
    catalog.partitioned_bucketed_table(warehouse, f"{database}.crimes_optimized")
    stores = [("staging", staging), ("warehouse", warehouse), ("optimized", spark.table(f"{database}.crimes_optimized"))]
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("store"), "rows") for name, df in stores],
    )
    staged = F.max(F.when(F.col("store") == "staging", F.col("rows"))).over(Window.partitionBy())
    return counts.select("store", "rows", (F.col("rows") == staged).alias("matches"))


TABLE_COMMENTS = {
    "incident_records": "Incident records, one row per incident version",
    "landing_lines": "Raw CSV lines of landed page files",
    "model_predictions": "Held-out rows scored by the trained classifiers",
    "scenario_targets": "Target value shares of the test-set scenarios",
}


def dataset_info(spark: SparkSession, tables_dir: str, pattern: str = "*") -> DataFrame:
    """Register the stored tables in one database and list them with computed counts."""
    _, database = _run_database(spark, "datasets")
    for name, comment in TABLE_COMMENTS.items():
        df = read_table(spark, tables_dir, name)
        catalog.external_table(spark, f"{database}.{name}", table_path(tables_dir, name), df.schema, comment=comment)
    return catalog.dataset_info(spark, database, pattern)


STORAGE_PAIRS = [("parquet", "snappy"), ("parquet", "gzip"), ("avro", "snappy")]


def storage_format_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole incident table once per format and codec; record size and time."""
    run = run_dir(spark, "storage")
    data = incidents(spark, tables_dir)
    rows = []
    for fmt, codec in STORAGE_PAIRS:
        path = f"{run}/{fmt}_{codec}"
        if fmt == "avro" and not files.avro_available(spark):
            rows.append((fmt, codec, None, None, False))
            continue
        writer = files.write_parquet if fmt == "parquet" else files.write_avro
        seconds = files.timed(lambda: writer(data, path, codec))
        rows.append((fmt, codec, files.data_file_bytes(spark, path), seconds, True))
    return spark.createDataFrame(
        rows, "format string, codec string, size_bytes bigint, import_seconds double, available boolean"
    )


ANALYSIS_QUERIES = [
    ("q1", A.arrest_rate_by_district, "district"),
    ("q2", A.top_incident_types, "primary_type"),
    ("q3", A.count_by_hour, "hour_of_day"),
    ("q4", A.arrest_rate_by_year, "year"),
    ("q5", A.count_by_month, "month_num"),
    ("q6", A.arrest_rate_by_area, "community_area"),
    ("q7", A.arrest_rate_by_domestic, "domestic"),
]


def analysis_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the seven reports, publish each as headed CSV and serving table, return them in long form."""
    run = run_dir(spark, "analysis-publish")
    source = incidents(spark, tables_dir)
    parts = []
    for name, query, key in ANALYSIS_QUERIES:
        # Publish first, then write the CSV from the published copy: one scan per report.
        published = publish(spark, query(source), f"{name}_results", run)
        files.write_csv(published, f"{run}/{name}", single_file=True)
        count_col = "total_crimes" if "total_crimes" in published.columns else "crime_count"
        parts.append(
            published.select(
                F.lit(name).alias("query"),
                F.col(key).cast("string").alias("group_value"),
                F.col(count_col).cast("long").alias("crime_count"),
                (F.col("arrests") if "arrests" in published.columns else F.lit(None)).cast("long").alias("arrests"),
                (F.col("arrest_rate") if "arrest_rate" in published.columns else F.lit(None)).cast("double").alias("arrest_rate"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
