"""Relational databases over JDBC: parallel range reads, whole-database
export to Parquet, and replacing serving tables.

Connection settings (URL, user, password, driver) always come from the
caller; nothing is stored in the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import write_parquet


def split_read(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int = 4,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of a numeric column.

    The bounds are the column's minimum and maximum, read with one small
    query. Spark's range reads put rows whose split value is NULL into the
    first range, so every row is read exactly once whatever the number of
    ranges.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, num_partitions), properties=props,
    )


def list_tables(spark: SparkSession, url: str, schema: str, properties: dict[str, str] | None = None) -> list[str]:
    """Names of the base tables of a database schema, from its information schema."""
    query = (
        "(SELECT table_name FROM information_schema.tables "
        f"WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE') t"
    )
    return [r[0] for r in spark.read.jdbc(url, query, properties=dict(properties or {})).collect()]


def export_tables(
    spark: SparkSession,
    url: str,
    tables: list[str],
    folder: str,
    split_column: str = "id",
    num_partitions: int = 4,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy each table to its own Snappy Parquet folder, reading in parallel ranges.

    Returns (table_name, rows_read, rows_written): rows read from the
    database and rows found in the written folder.
    """
    out = []
    for table in tables:
        data = split_read(spark, url, table, split_column, num_partitions, properties)
        path = f"{folder}/{table}"
        write_parquet(data, path, "snappy")
        out.append((table, data.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(out, "table_name string, rows_read bigint, rows_written bigint")


def publish(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace a serving table with the rows and read it back; a failed write raises."""
    df.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
    return df.sparkSession.read.jdbc(url, table, properties=dict(properties or {}))
