import pytest
from blotter.plans import quality as P


def test_schema_info_lists_columns_in_order(spark, tables_dir):
    rows = P.schema_info(spark, tables_dir).collect()
    assert [r.position for r in rows] == list(range(1, 23))
    assert rows[0].column_name == "id" and rows[0].data_type == "bigint"
    assert rows[11].data_type == "int"
