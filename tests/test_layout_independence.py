"""Draws follow row content, loads can be repeated, and text sinks keep every value."""

import pytest
from pyspark.sql import functions as F

from blotter.functions.expressions import with_row_key
from blotter.operators import sampling as S
from blotter.sources import catalog
from blotter.sources import landing as L
from blotter.streaming import landing_stream as LS
from test_streaming import HEADER, OTHER, V1, V2, _land, _run


def test_draws_do_not_depend_on_the_file_layout(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/incident_records.parquet")
    rows.repartitionByRange(5, F.desc("updated_on")).write.parquet(str(tmp_path / "sorted"))
    rows.write.partitionBy("year").parquet(str(tmp_path / "by_year"))
    found = []
    for stored in (rows, spark.read.parquet(str(tmp_path / "sorted")), spark.read.parquet(str(tmp_path / "by_year"))):
        keyed = with_row_key(stored.select(*rows.columns))
        split = S.train_test_split(keyed).select("id", "updated_on", "_row_key", "split")
        few = S.limit_sample(keyed, 100).select("_row_key")
        found.append((sorted(map(str, split.collect())), sorted(few.collect())))
        assert keyed.select("_row_key").distinct().count() == rows.count()
    assert found[0] == found[1] == found[2]
    assert len(found[0][1]) == 100


def test_limit_sample_takes_exactly_n_rows_from_all_years(spark, tables_dir):
    rows = with_row_key(spark.read.parquet(f"{tables_dir}/incident_records.parquet"))
    sample = S.limit_sample(rows, 2000)
    assert sample.count() == 2000
    years = rows.groupBy("year").count().where("count > 100").count()
    assert sample.select("year").distinct().count() >= years
    assert S.limit_sample(rows.limit(7), 10).count() == 7


def test_stream_goes_on_when_the_catalog_forgot_the_table(spark, tmp_path):
    catalog.create_database(spark, "restart_test", str(tmp_path / "db"))
    table = "restart_test.crimes"
    _land(tmp_path / "landing", "page_0.csv", [V1, OTHER])
    _run(spark, tmp_path, table)
    spark.sql(f"DROP TABLE {table}")
    _land(tmp_path / "landing", "page_1.csv", [V2, OTHER])
    _run(spark, tmp_path, table)
    assert [r.id for r in LS.ingested_rows(spark, table).collect()] == [8]


# Made-up values with outer spaces, commas, quotes, empty text and NULL.
VALUES = [(1, " a "), (2, "a"), (3, ""), (4, None), (5, 'x, "y"'), (6, "  ")]


@pytest.mark.parametrize("old, new", [("2015-01-01 00:00:00", '"2015-01-01 00:00:00,x"'), ("41.8", "41.8d")])
def test_values_that_do_not_read_as_their_type_are_rejected(spark, old, new):
    lines = [("f", i, x) for i, x in enumerate([HEADER, V1.replace(old, new), OTHER], 1)]
    accepted, rejected = L.accept_records(L.parse_records(spark.createDataFrame(lines, "file_name string, line_no long, line string")))
    assert [r.id for r in accepted.collect()] == [8]
    assert [r.line_no for r in rejected.collect()] == [2]


def test_no_table_matches(spark, tmp_path):
    catalog.create_database(spark, "empty_test", str(tmp_path / "db"))
    assert catalog.dataset_info(spark, "empty_test", "none*").collect() == []
