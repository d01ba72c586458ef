"""Accuracy bounds of the approximate, sampled and learned analytics."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import duck_frame, duck_with_views
from gearwise import jobs
from gearwise.functions.columns import literal
from gearwise.plans.reference import reference_sql


@pytest.fixture(scope="module")
def duck(sf_dir):
    return duck_with_views(sf_dir)


@pytest.fixture(params=["sf0.01", "odd"])
def any_dir(request, sf_dir):
    from pathlib import Path
    return str(Path(sf_dir).parent / request.param)


def test_approx_distinct_customers_within_bounds(spark, any_dir):
    got = jobs.approx_distinct_customers(spark, any_dir).toPandas()
    exact = duck_frame(duck_with_views(any_dir), reference_sql("current_orders"))
    exact["year_month"] = exact["order_date"].dt.strftime("%Y-%m")
    truth = (exact.groupby(["store_id", "year_month"])
             .agg(orders=("order_id", "size"), n=("customer_id", "nunique")).reset_index())
    m = got.merge(truth, on=["store_id", "year_month"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["orders_x"] == m["orders_y"]).all()
    small = m["n"] <= 100
    assert (m.loc[small, "approx_customers"] == m.loc[small, "n"]).all()
    rel = (m["approx_customers"] - m["n"]).abs() / m["n"]
    assert (rel <= 0.05).all()


def test_order_sample_by_store_counts(spark, any_dir):
    orders = jobs.current_orders(spark, any_dir)
    sample = jobs.order_sample_by_store(spark, any_dir)
    again = jobs.order_sample_by_store(spark, any_dir)
    assert sorted(r.order_id for r in sample.collect()) == sorted(r.order_id for r in again.collect())
    assert sample.count() == sample.select("order_id").distinct().count()
    n = {r.store_id: r["count"] for r in orders.groupBy("store_id").count().collect()}
    k = {r.store_id: r["count"] for r in sample.groupBy("store_id").count().collect()}
    for store, total in n.items():
        got = k.get(store, 0)
        assert got >= 1
        assert abs(got - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 1
    assert sample.join(orders.select("order_id"), "order_id", "left_anti").count() == 0


def _auc(labels, scores):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = np.asarray(labels) == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_churn_model_ranks_about_as_well_as_order_counts(spark, sf_dir, folder):
    sf_dir = sf_dir.replace("sf0.01", folder)
    scored = jobs.churn_model(spark, sf_dir).toPandas()
    assert len(scored) > 0
    assert (scored["customer_id"] % 5 == 0).all()
    assert not scored["customer_id"].isin([1, 2, 3]).any()
    assert scored["churn_probability"].between(0, 1).all()
    orders = (jobs.current_orders(spark, sf_dir).where("order_date < '2024-07-01'")
              .groupBy("customer_id").count().toPandas())
    scored = scored.merge(orders, on="customer_id")
    by_count = _auc(scored["churned"].to_numpy(), -scored["count"].to_numpy())
    assert _auc(scored["churned"].to_numpy(), scored["churn_probability"].to_numpy()) >= by_count - 0.02


def test_rfm_segments_cover_customers(spark, sf_dir):
    seg = jobs.rfm_segments(spark, sf_dir)
    assert seg.count() == jobs.customer_orders(spark, sf_dir).count()
    names = {r.rfm_segment for r in seg.select("rfm_segment").distinct().collect()}
    assert names <= {"Champion", "Loyal", "Potential", "At Risk", "Lost"}
    assert len(names) >= 4


def test_reorder_quantities_top_up_low_stock(spark, sf_dir):
    r = jobs.reorder_quantities(spark, sf_dir)
    assert r.where(F.col("low_stock") & (F.col("reorder_quantity") < 0)).count() == 0
    assert r.where(~F.col("low_stock") & (F.col("reorder_quantity") != 0)).count() == 0


def test_demand_forecast_backtest(spark, sf_dir):
    """Forecast the last quarter of 2024 from history up to September and compare."""
    import datetime as dt
    from gearwise.plans import analytics
    from gearwise.sources.bundle import ShopSources
    s = ShopSources(spark, sf_dir)
    fc = analytics.demand_forecast(s.lines, s.orders, as_of=dt.date(2024, 10, 1), horizon=3)
    actual = (s.lines.join(s.orders, "order_id")
              .where(F.col("order_date") >= literal(dt.datetime(2024, 10, 1)))
              .where(F.col("order_date") < literal(dt.datetime(2025, 1, 1)))
              .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    last_year = (s.lines.join(s.orders, "order_id")
                 .where(F.col("order_date") >= literal(dt.datetime(2023, 10, 1)))
                 .where(F.col("order_date") < literal(dt.datetime(2024, 1, 1)))
                 .groupBy("product_id").agg(F.sum("quantity").alias("naive")))
    per_product = fc.groupBy("product_id").agg(F.sum("forecast_units").alias("fc"))
    m = (per_product.join(actual, "product_id", "full").join(last_year, "product_id", "full")
         .fillna(0, ["fc", "units", "naive"]).toPandas())
    bias = m["fc"].sum() / m["units"].sum()
    wape = (m["fc"] - m["units"]).abs().sum() / m["units"].sum()
    naive_wape = (m["naive"] - m["units"]).abs().sum() / m["units"].sum()
    assert 0.75 <= bias <= 1.25
    assert wape < naive_wape


def test_rfm_customer_ltv_uses_scored_segments(spark, sf_dir):
    ltv = jobs.rfm_customer_ltv(spark, sf_dir)
    assert ltv.count() == jobs.rpt_customer_ltv(spark, sf_dir).count()
    tiers = {r.customer_value_tier for r in ltv.select("customer_value_tier").distinct().collect()}
    assert len(tiers) >= 3
    assert ltv.where(F.col("rfm_segment").isNull() & (F.col("total_orders") > 0)).count() == 0
