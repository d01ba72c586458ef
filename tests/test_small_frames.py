"""Queries without reference SQL, checked on small made-up frames against brute force."""

import datetime as dt

import pytest
from gearwise.operators.orders import priced_lines
from gearwise.plans import analytics

T = dt.datetime
ORDERS = ("order_id bigint, customer_id bigint, staff_id bigint, store_id bigint, "
          "order_status string, order_date timestamp_ntz, required_date date, "
          "shipped_date date, extracted_at timestamp_ntz")
ITEMS = ("item_id bigint, order_id bigint, product_id bigint, discount double, quantity int, "
         "list_price double, extracted_at timestamp_ntz")


def _orders(spark, rows):
    # made-up orders: (order_id, store_id, order_date)
    return spark.createDataFrame(
        [(o, 10 + o, 1, s, "4", d, None, None, d) for o, s, d in rows], ORDERS)


def _lines(spark, rows):
    # made-up lines: (order_id, product_id, quantity); a zero and a negative quantity included
    return priced_lines(spark.createDataFrame(
        [(i + 1, o, p, 0.0, q, 10.0, T(2024, 1, 1)) for i, (o, p, q) in enumerate(rows)], ITEMS))


def test_stock_turnover_matches_brute_force(spark):
    orders = _orders(spark, [(1, 1, T(2024, 3, 5)), (2, 1, T(2024, 11, 30)),
                             (3, 2, T(2023, 12, 31)), (4, 1, T(2022, 6, 1))])
    lines = _lines(spark, [(1, 7, 3), (1, 7, 3), (2, 7, 5), (3, 7, 9), (4, 7, 4), (2, 8, 0),
                           (2, 9, -1)])
    stocks = spark.createDataFrame([(1, 7, 4), (1, 7, 4), (1, 8, 0), (2, 7, 3), (1, 9, 2)],
                                   "store_id bigint, product_id bigint, quantity int")
    got = {(r.store_id, r.product_id): r for r in
           analytics.stock_turnover(stocks, lines, orders, as_of=dt.date(2025, 1, 6)).collect()}
    # window: 2024-01 .. 2024-12; store 1 product 7 sold 3+3+5 = 11 on 8 units on hand
    assert got[(1, 7)].units_sold_12m == 11
    assert got[(1, 7)].turnover_rate == pytest.approx(11 / 8)
    assert got[(1, 7)].days_of_inventory == pytest.approx(365 / (11 / 8))
    assert got[(2, 7)].units_sold_12m == 0 and got[(2, 7)].turnover_rate == 0
    assert got[(1, 8)].turnover_rate is None          # nothing on hand
    assert got[(1, 9)].units_sold_12m == -1           # a returned unit counts against sales


def test_churn_risk_labels(spark):
    # made-up lifetime value rows: (customer, orders, lifespan days, days since last order)
    rows = [(1, 5, 400, 10), (2, 5, 400, 350), (3, 1, 0, 200), (4, 1, 0, 400), (5, 0, None, None),
            (6, 3, 100, 120)]
    ltv = spark.createDataFrame(
        [(c, f"n{c}", n, 0.0, d, span, "x") for c, n, span, d in rows],
        "customer_id bigint, full_name string, total_orders bigint, lifetime_value double, "
        "days_since_last_order int, customer_lifespan_days int, retention_status string")
    got = {r.customer_id: r.churn_risk for r in analytics.churn_risk(ltv).collect()}
    # customer 1: gap 100 days, silent 10 -> Low; 2: 3.5 gaps -> High; 3: one order, 200 days ->
    # Medium; 4: over a year -> High; 5: no orders -> Unknown; 6: gap 50, 2.4 gaps -> Medium
    assert got == {1: "Low", 2: "High", 3: "Medium", 4: "High", 5: "Unknown", 6: "Medium"}


def test_sample_gives_every_store_an_order(spark):
    # made-up current orders: one store with a single order, one with many
    orders = _orders(spark, [(1, 5, T(2024, 1, 1))] + [(o, 6, T(2024, 1, 2)) for o in range(2, 400)])
    sample = analytics.order_sample_by_store(orders, fraction=0.01, seed=7)
    per_store = {r.store_id: r["count"] for r in sample.groupBy("store_id").count().collect()}
    assert per_store[5] == 1
    assert 1 <= per_store[6] <= 0.01 * 398 + 4 * (0.01 * 398) ** 0.5 + 1
    assert sample.select("order_id").distinct().count() == sample.count()
