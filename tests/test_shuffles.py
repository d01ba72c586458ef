"""How often rows are shuffled, and by what, on small made-up frames."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from gearwise.operators.orders import orders_with_totals, priced_lines
from gearwise.plans import recommendations, sales
from gearwise.sources import bundle
from gearwise.sources.schemas import RAW_SCHEMAS

T = dt.datetime(2024, 5, 6)
ITEMS = "item_id long, order_id long, product_id long, quantity long, list_price double, discount double, extracted_at timestamp_ntz"
LOG = ("order_id long, customer_id long, order_status string, order_date timestamp_ntz, required_date timestamp_ntz, "
       "shipped_date timestamp_ntz, store_id long, staff_id long, extracted_at timestamp_ntz")


def shuffles(df) -> list[str]:
    """The columns that each shuffle of a plan divides rows by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [", ".join(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"Exchange (?:hash|range)partitioning\((.*?)\), ", plan)]


def items(spark):
    return spark.createDataFrame([(1, 1, 1, 2, 5.0, 0.1, T), (1, 1, 1, 2, 5.0, 0.1, T), (1, 1, 2, 1, 9.0, 0.0, T),
                                  (2, 1, 2, 1, 9.0, 0.0, T)], ITEMS)


def order_log(spark):
    return spark.createDataFrame([(1, 4, "4", T, T, T, 1, 1, T)], LOG)


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shared_orders_and_totals_meet_where_they_are_stored(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(bundle, "ORDERS_PER_TASK", 2)
    later = dt.datetime(2024, 6, 1)
    # made-up odd rows: an order in two versions, one without an id, one without lines, lines without an order
    raw = {"shop_orders": spark.createDataFrame(
        [(1, 7, 1, T, None, None, 1, 1, T), (1, 8, 4, T, None, None, 1, 1, later), (None, 7, 4, T, None, None, 1, 1, T),
         (2, None, 4, None, None, None, None, 1, T), (3, 7, 4, T, None, None, 1, 1, T)], RAW_SCHEMAS["shop_orders"]),
        "shop_order_items": spark.createDataFrame(
        [(1, 1, 1, 2, 5.0, 0.1, T), (1, 1, 1, 2, 5.0, 0.1, T), (2, None, 1, 1, 5.0, 0.0, T), (3, 9, 1, 1, 5.0, 0.0, T),
         (4, 3, 1, None, 5.0, None, T)], RAW_SCHEMAS["shop_order_items"])}
    plain = bundle.ShopSources(spark, raw=raw)
    shared = plain.shared()
    assert shared.orders.rdd.getNumPartitions() == shared.totals.rdd.getNumPartitions() == 3
    joined = orders_with_totals(shared.orders, shared.totals)
    assert shuffles(joined) == []
    with_lines = shared.lines.join(shared.orders.select("order_id", "store_id"), "order_id")
    assert shuffles(with_lines) == ["order_id"]
    assert with_lines.count() == 3
    assert sorted(map(str, joined.collect())) == sorted(map(str, orders_with_totals(plain.orders, plain.totals).collect()))


def test_category_revenue_alone_needs_no_row_per_order(spark):
    products = spark.createDataFrame([(1, "a", 1, 1, 5.0), (2, "b", 1, 1, 9.0)],
                                     "product_id long, product_name string, brand_id long, category_id long, list_price double")
    growth = sales.rpt_category_growth(
        order_log(spark), priced_lines(items(spark)), products, spark.createDataFrame([(1, "b")], "brand_id long, brand_name string"),
        spark.createDataFrame([(1, "c")], "category_id long, category_name string"))
    assert [(row.total_orders, row.net_revenue) for row in growth.collect()] == [(1, 36.0)]
    plan = growth.agg(F.sum("net_revenue"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Aggregate\(keys=\[[^]]*order_id", plan)


def test_summary_brings_its_groups_together_once(spark):
    products = spark.createDataFrame([(1, "a", 1, 1, 5.0), (2, "b", 1, 1, 9.0)],
                                     "product_id long, product_name string, brand_id long, category_id long, list_price double")
    summary = sales.rpt_sales_summary(
        order_log(spark), priced_lines(items(spark)), spark.createDataFrame([(1, "x", "y")], "store_id long, city string, state string"),
        products, spark.createDataFrame([(1, "b")], "brand_id long, brand_name string"),
        spark.createDataFrame([(1, "c")], "category_id long, category_name string"))
    assert [keys for keys in shuffles(summary) if "year_month" in keys or "customer_id" in keys] == [", ".join(sales.SUMMARY_KEYS)]
    assert sum(row.net_revenue for row in summary.collect()) == 36.0


def test_candidates_are_ranked_where_their_customer_is(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "CUSTOMERS_PER_TASK", 1)
    # made-up purchases: customers 4 to 6 buy two of three products each
    orders = spark.createDataFrame([(c, c, T) for c in (4, 5, 6)], "order_id long, customer_id long, order_date timestamp_ntz")
    bought = spark.createDataFrame([(4, 1), (4, 2), (5, 1), (5, 2), (6, 2), (6, 3)], "order_id long, product_id long")
    found = recommendations.product_recommendations(
        spark.createDataFrame([(4,), (5,), (6,)], "customer_id long"),
        spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "product_id long, product_name string"),
        orders, bought, dt.datetime(2024, 7, 1))
    assert {keys for keys in shuffles(found) if "customer_id" in keys} == {"customer_id"}
    assert sorted((row.customer_id, row.product_id) for row in found.collect()) == [(4, 3), (5, 3), (6, 1)]
