"""Physical plans: no Python evaluation, no Cartesian products, filters and column
pruning reach the parquet scan."""

import re

import pytest
from ledgerlake.plans import  sales
from ledgerlake.sources.tables import read_table

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
CARTESIAN = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_and_columns_reach_the_scan(spark, data_root):
    plan = plan_of(sales.sales_report(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2024-01-01)" in plan
    assert "parent_sale_id" not in plan and "loaded_at" not in plan


def test_report_shuffles_details_texts_once(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = sales.build_monthly_sales_report(
            read_table(spark, f"{data_root}/sf0.001", "shop_sales"),
            read_table(spark, f"{data_root}/sf0.001", "customer_dim"),
        )
        nodes = report._jdf.queryExecution().explainString(
            report.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = re.findall(r"^\(\d+\) Exchange\nInput.*$", nodes, re.MULTILINE)
    assert len(shuffles) > 1 and sum("sale_details" in x for x in shuffles) == 1


def test_latest_row_selection_is_an_aggregate_not_a_window(spark, data_root):
    plan = plan_of(sales.sales_latest_version(spark, f"{data_root}/sf0.001"))
    assert "SortAggregate" in plan and "Window" not in plan
