"""Streaming jobs on small made-up extracts: late rows, moves, restarts and replays."""

import datetime as dt

from gearwise.sources.schemas import RAW_SCHEMAS
from gearwise.streaming import daily_revenue
from gearwise.streaming import orders as current

T = dt.datetime


def _order(order_id, store, day, extracted, status=4):
    return (order_id, 1, status, T(2024, 5, day), None, None, store, 9, extracted)


def _line(item, order_id, qty, price):
    return (item, order_id, 3, qty, price, 0.0, T(2024, 6, 1))


def _land(spark, rows, name, folder):
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


def test_daily_revenue_handles_late_lines_moves_and_restarts(spark, tmp_path):
    # made-up extracts, in two arrivals
    orders, lines = str(tmp_path / "orders"), str(tmp_path / "lines")
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    _land(spark, [_order(1, 10, 1, T(2024, 5, 1))], "shop_orders", orders)
    _land(spark, [_line(1, 1, 2, 5.0), _line(1, 1, 2, 5.0), _line(1, 2, 1, 7.0),
                  _line(1, 3, 1, 100.0)], "shop_order_items", lines)
    daily_revenue.run_store_daily_revenue(spark, orders, lines, log, ckpt)
    first = {(r.store_id, r.order_day): (r.orders, r.items, r.net_revenue)
             for r in daily_revenue.read_store_daily_revenue(spark, log).collect()}
    # order 2's line waits for its order; order 3 never arrives
    assert first == {(10, dt.date(2024, 5, 1)): (1, 4, 20.0)}
    # order 1 moves to store 11 on day 2; order 2 arrives; an older version of order 1 is late
    _land(spark, [_order(1, 11, 2, T(2024, 5, 9)), _order(2, 10, 1, T(2024, 5, 2)),
                  _order(1, 12, 3, T(2024, 5, 3))], "shop_orders", orders)
    daily_revenue.run_store_daily_revenue(spark, orders, lines, log, ckpt)
    daily_revenue.run_store_daily_revenue(spark, orders, lines, log, ckpt)  # nothing new
    second = {(r.store_id, r.order_day): (r.orders, r.items, r.net_revenue)
              for r in daily_revenue.read_store_daily_revenue(spark, log).collect()}
    assert second == {(11, dt.date(2024, 5, 2)): (1, 4, 20.0),
                      (10, dt.date(2024, 5, 1)): (1, 1, 7.0)}


def test_daily_revenue_counts_a_replayed_batch_once(spark, tmp_path):
    """Made-up extracts; the second batch stops after its orders are stored and is given again."""
    merge, target = daily_revenue._merger(str(tmp_path / "revenue"), 2), str(tmp_path / "revenue")

    def batch(orders, lines):
        return daily_revenue.order_events(spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"])).unionByName(
            daily_revenue.line_events(spark.createDataFrame(lines, RAW_SCHEMAS["shop_order_items"])))

    merge(batch([_order(1, 10, 1, T(2024, 5, 1)), _order(5, 10, 1, T(2024, 5, 1))], [_line(1, 1, 2, 5.0), _line(1, 5, 1, 1.0)]), 0)
    second = batch([_order(1, 11, 2, T(2024, 5, 9))], [_line(2, 1, 1, 7.0), _line(2, None, 1, 7.0)])
    for _ in range(2):
        merge(second, 1)
    got = {(r.store_id, r.order_day.day, r.orders, r.items, r.net_revenue)
           for r in daily_revenue.read_store_daily_revenue(spark, target).collect()}
    assert got == {(11, 2, 1, 3, 17.0), (10, 1, 1, 1, 1.0)}


def test_current_orders_keep_latest_version_across_restarts(spark, tmp_path):
    orders, log, ckpt = str(tmp_path / "orders"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    _land(spark, [_order(1, 10, 1, T(2024, 5, 9), status=4)], "shop_orders", orders)
    current.run_current_orders(spark, orders, log, ckpt)
    # an older, unshipped version arrives late and must not win
    _land(spark, [_order(1, 10, 1, T(2024, 5, 2), status=1), _order(2, 10, 3, T(2024, 5, 4))],
          "shop_orders", orders)
    current.run_current_orders(spark, orders, log, ckpt)
    got = {r.order_id: (r.order_status, r.extracted_at)
           for r in current.read_current_orders(spark, log).collect()}
    assert got == {1: ("4", T(2024, 5, 9)), 2: ("4", T(2024, 5, 4))}


def test_current_orders_with_a_running_trigger(spark, tmp_path):
    orders, log, ckpt = str(tmp_path / "orders"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    _land(spark, [_order(5, 10, 1, T(2024, 5, 9)), _order(6, 11, 2, T(2024, 5, 9))],
          "shop_orders", orders)
    query = current.run_current_orders(spark, orders, log, ckpt,
                                       trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.order_id for r in current.read_current_orders(spark, log).collect()) == [5, 6]
