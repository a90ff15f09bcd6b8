"""Plan properties: pushed-down filters, pruned columns, no Python in the hot path."""

import re

import pytest

from blotter.plans import analysis, features, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_and_columns_reach_the_scan(spark, tables_dir):
    plan = _plan(analysis.arrest_rate_by_year(spark, tables_dir))
    assert "GreaterThanOrEqual(year,2001)" in plan
    assert re.search(r"ReadSchema: struct<arrest:boolean,year:int>", plan)


def test_complete_rows_filter_reaches_the_scan(spark, tables_dir):
    plan = _plan(features.model_input(spark, tables_dir))
    assert "IsNotNull(date)" in plan and "IsNotNull(latitude)" in plan and "IsNotNull(longitude)" in plan
    assert "Exchange" not in plan


def test_quality_report_scans_once(spark, tables_dir):
    plan = _plan(quality.warehouse_quality_report(spark, tables_dir))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
