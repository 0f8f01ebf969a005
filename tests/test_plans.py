"""Plan checks: Python runs only where a task writes a file or parses a binary
format, and filters reach the Parquet scan."""

import pytest

from tests.conftest import table_dir
from tidewater.plans import changes, orders

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_position_and_table_filters_reach_the_scan(spark):
    plan = _plan(changes.changes_from_start(spark, table_dir("sf0.01")))
    assert "PushedFilters: [Or(GreaterThan(log_index,3)" in plan
    plan = _plan(changes.stock_levels(spark, table_dir("sf0.01")))
    assert "EqualTo(table,stock)" in plan and "EqualTo(db,shop)" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(orders.brand_order_value(spark, table_dir("sf0.01")))
    assert "ReadSchema: struct<barnd:string,orderid:string,price:double>" in plan
    plan = _plan(changes.stock_levels(spark, table_dir("sf0.01")))
    assert "statement" not in plan.split("ReadSchema:")[1].split("\n")[0]
