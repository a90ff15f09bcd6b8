"""Catalog tables: external tables over files, laid-out managed tables,
create-if-absent tables, views, serving tables and catalog summaries.

Only the session catalog is used; no Hive metastore or database server is
required.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, database: str, location: str | None = None, replace: bool = False) -> None:
    """Create a database, optionally at a location; ``replace`` drops it and its objects first."""
    if replace:
        spark.sql(f"DROP DATABASE IF EXISTS {quote(database)} CASCADE")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{loc}")


def external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    source: str = "parquet",
    options: dict[str, str] | None = None,
    comment: str | None = None,
) -> DataFrame:
    """Declare a table over existing files; dropping the table keeps the files."""
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.catalog.createTable(
        name, path=path, source=source, schema=schema, description=comment, **(options or {})
    )
    return spark.table(name)


def partitioned_bucketed_table(
    df: DataFrame,
    name: str,
    partition_col: str = "year",
    bucket_col: str = "district",
    buckets: int = 22,
    path: str | None = None,
    replace: bool = False,
) -> None:
    """Write rows into a table partitioned by ``partition_col`` and bucketed by ``bucket_col``.

    Rows are first shuffled by (partition, bucket), so each task writes whole
    (partition, bucket) groups: at most one file per year and bucket. When the
    table exists, only the partitions that receive rows are replaced;
    ``replace`` replaces the table and its files instead.
    """
    spark = df.sparkSession
    laid_out = df.repartition(
        F.col(partition_col), F.pmod(F.hash(F.col(bucket_col)), F.lit(buckets))
    )
    if not replace and spark.catalog.tableExists(name):
        # insertInto takes the overwrite mode from the session only, not from the writer.
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            laid_out.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.catalog.refreshTable(name)
        return
    writer = laid_out.write.format("parquet").partitionBy(partition_col).bucketBy(buckets, bucket_col)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def declare_layout(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_col: str = "year",
    bucket_col: str = "district",
    buckets: int = 22,
) -> None:
    """Declare a partitioned, bucketed table over the files at ``path``, which may be none yet."""
    # Appending no rows makes the folder where it is missing and changes nothing elsewhere.
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_col).parquet(path)
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {quote(name)} ({columns}) USING parquet PARTITIONED BY ({quote(partition_col)}) "
        f"CLUSTERED BY ({quote(bucket_col)}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)


def create_table_as(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store the rows as a Parquet table at ``path`` unless a table ``name`` exists."""
    df.write.mode("ignore").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace a serving table with the rows, keeping their column types."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def text_table_overwrite(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace a comma-delimited text table whose values read back exactly.

    Values holding commas are quoted, outer spaces stay, an empty text is
    written as "" and NULL as ``\\N``.
    """
    writer = (
        df.write.mode("overwrite").format("csv")
        .option("quote", '"').option("escape", '"').option("header", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\\N")
    )
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def table_counts(spark: SparkSession, names: list[str], label: str = "table_name") -> DataFrame:
    """Row count per table as one DataFrame (one counting aggregation per table)."""
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(n.split(".")[-1]).alias(label), "record_count"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def dataset_info(spark: SparkSession, database: str, pattern: str = "*") -> DataFrame:
    """Tables of a database matching ``pattern`` with row and column counts and comments.

    Counts are computed from the tables, never typed in.
    """
    tables = [t for t in spark.catalog.listTables(database, pattern) if not t.isTemporary]
    meta = [
        (t.name, len(spark.table(f"{database}.{t.name}").columns), t.description)
        for t in tables
    ]
    info = spark.createDataFrame(meta, "table_name string, column_count int, description string")
    if not tables:
        return info.select("table_name", F.lit(0).cast("long").alias("record_count"), "column_count", "description")
    counts = table_counts(spark, [f"{database}.{t.name}" for t in tables])
    return counts.join(info, on="table_name").select(
        "table_name", "record_count", "column_count", "description"
    )
