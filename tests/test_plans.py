"""Plan shape: no Python UDFs, no cartesian products, catalogue joins broadcast."""

import re

import pytest

from gearwise import jobs

PLANNED = ["rpt_sales_summary", "rpt_category_growth", "category_revenue", "stock_optimization",
           "order_fulfillment", "customer_orders", "product_profitability",
           "fct_operations_performance", "rpt_inventory_status", "regional_monthly_sales"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_cartesian_product(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_lines_meet_catalogue_by_broadcast(spark, sf_dir):
    plan = _plan(jobs.rpt_sales_summary(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning(product_id" not in plan


def test_orders_are_not_shuffled_by_employee(spark, sf_dir):
    plan = _plan(jobs.fct_operations_performance(spark, sf_dir))
    # the outermost joins are those of orders with the two employee tables
    assert re.findall(r"(\w+Join) \[(\w+)#", plan)[:2] == [("BroadcastHashJoin", "staff_id")] * 2
