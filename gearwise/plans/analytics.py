"""Analytics on top of the warehouse: sketches, samples, hierarchy, calendar views,
customer scoring, stock turnover, reordering and demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwise.functions.columns import money, month_index, ratio, year_month
from gearwise.operators.joins import broadcast_if_small
from gearwise.plans.sales import AS_OF

# --------------------------------------------------------------------------
# Sketches: distinct customers and order-value quantiles
# --------------------------------------------------------------------------

# DataSketches HLL with 2^14 buckets: about 0.8% relative standard error, and
# exact counts while a sketch is still in its small-cardinality coupon mode.
SKETCH_LG_K = 14
# Rank accuracy of the quantile summaries: rank error about 1 / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct customers per store and month, from mergeable theta sketches.

    The sketch is a fixed-size partial aggregate, so the hot flagship store
    and the walk-in accounts add no shuffle volume; sketches of finer groups
    can be stored and merged later (``theta_union_agg``) for other roll-ups.
    Counts below 2 to the power of ``lg_k`` are exact.
    """
    return (orders.groupBy("store_id", year_month("order_date").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.theta_sketch_agg("customer_id", lg_k).alias("_sketch"))
            .select("store_id", "year_month", F.col("orders").cast("bigint"),
                    F.theta_sketch_estimate("_sketch").cast("bigint").alias("approx_customers")))


def approx_order_value_quantiles(orders: DataFrame, totals: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per store."""
    values = (orders.select("order_id", "store_id")
              .join(totals.select("order_id", money("net").alias("value")), "order_id"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("store_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
            .select("store_id", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# --------------------------------------------------------------------------
# Stratified sample of current orders
# --------------------------------------------------------------------------

def _unit_hash(key: str, seed: int):
    """A uniform number in [0, 1) derived from the key and seed; repeatable."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def order_sample_by_store(orders: DataFrame, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """Each order with probability ``fraction``, plus one order for any store left empty.

    The draw is a hash of (order_id, seed), so reruns pick the same orders
    and no data moves to draw it.  A store whose draw came out empty gets its
    order with the smallest hash value, found with a per-store ``min_by``.
    """
    cols = ["order_id", "customer_id", "store_id", "staff_id", "order_status", "order_date",
            "extracted_at"]
    scored = (orders.select(*cols)
              .withColumn("order_status", F.col("order_status").cast("int"))
              .withColumn("_u", _unit_hash("order_id", seed)))
    drawn = scored.where(F.col("_u") < fraction).select(*cols)
    fallback = (scored.groupBy("store_id")
                .agg(F.min("_u").alias("_min_u"),
                     F.min_by(F.struct(*[c for c in cols if c != "store_id"]), "_u").alias("_r"))
                .where(F.col("_min_u") >= fraction)
                .select(*[F.col(f"_r.{c}").alias(c) if c != "store_id" else F.col(c)
                          for c in cols]))
    return drawn.unionByName(fallback)


# --------------------------------------------------------------------------
# Fulfilment and category rankings
# --------------------------------------------------------------------------

def on_time_rate(fulfillment: DataFrame) -> DataFrame:
    """Monthly on-time shipping rate per store from the order fulfilment labels."""
    status = F.col("fulfillment_status")
    g = (fulfillment.groupBy("store_id", year_month("order_date").alias("year_month"))
         .agg(F.count(F.lit(1)).alias("total_orders"),
              F.count_if(status == "On Time").alias("on_time_orders"),
              F.count_if(status == "Late").alias("late_orders"),
              F.count_if(status == "Overdue").alias("overdue_orders"),
              F.count_if(status == "Pending").alias("pending_orders")))
    return g.select(
        "store_id", "year_month",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("total_orders", "on_time_orders", "late_orders", "overdue_orders", "pending_orders")],
        ratio("on_time_orders", F.col("on_time_orders") + F.col("late_orders"))
        .alias("on_time_rate"))


def top_categories_monthly(category_rev: DataFrame, k: int = 3) -> DataFrame:
    """Categories ranked in the top ``k`` of their month (ties all kept)."""
    return (category_rev.where(F.col("revenue_rank") <= k)
            .select("year_month", "store_id", "category_id", "category_name", "net_revenue",
                    "revenue_rank"))


# --------------------------------------------------------------------------
# Reporting chain
# --------------------------------------------------------------------------

def staff_reporting_chain(spark: SparkSession, staffs: DataFrame,
                          max_depth: int | None = None) -> DataFrame:
    """Every direct and indirect manager of each employee, with the number of levels.

    A breadth-first walk as repeated joins of the frontier with the manager
    edges.  A pair (employee, ancestor) already reached is never extended
    again, so cycles end the walk; a manager id without a staff row is output
    and ends its branch.  Each round is checkpointed to keep the plan short.
    """
    edges = broadcast_if_small(staffs.where(F.col("manager_id").isNotNull())
                               .select(F.col("staff_id").alias("via"),
                                       F.col("manager_id").alias("next_id")))
    frontier = (staffs.where(F.col("manager_id").isNotNull())
                .select("staff_id", F.col("manager_id").alias("ancestor_id"),
                        F.lit(1).alias("depth"))
                .where(F.col("staff_id") != F.col("ancestor_id")))
    reached = frontier.checkpoint()
    frontier = reached
    depth = 1
    limit = max_depth if max_depth is not None else staffs.count()
    while depth < limit:
        step = (frontier.join(edges, frontier.ancestor_id == edges.via)
                .select("staff_id", F.col("next_id").alias("ancestor_id"),
                        F.lit(depth + 1).alias("depth"))
                .where(F.col("staff_id") != F.col("ancestor_id"))
                .dropDuplicates(["staff_id", "ancestor_id"])
                .join(reached.select("staff_id", "ancestor_id"), ["staff_id", "ancestor_id"],
                      "left_anti")
                .checkpoint())
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
        depth += 1
    return reached.select("staff_id", "ancestor_id", F.col("depth").cast("int"))


# --------------------------------------------------------------------------
# Calendar and regional views of the sales fact
# --------------------------------------------------------------------------

def regional_monthly_sales(orders: DataFrame, totals: DataFrame,
                           stores_dim: DataFrame) -> DataFrame:
    """Monthly net revenue, orders and customers per sales region and store type.

    Works at order grain (each order falls in exactly one group), so the order
    count is a plain count and only customers need a distinct aggregate.
    """
    per_order = (orders.select("order_id", "customer_id", "store_id", "order_date")
                 .join(totals.select("order_id", "net", "gross"), "order_id")
                 .join(broadcast_if_small(stores_dim.select("store_id", "region", "store_type")),
                       "store_id"))
    return (per_order.groupBy(year_month("order_date").alias("order_year_month"), "region",
                              "store_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.countDistinct("customer_id").cast("bigint").alias("customers"),
                 F.sum("net").alias("_net"), F.sum("gross").alias("_gross"))
            .select("order_year_month", "region", "store_type", "orders", "customers",
                    money("_net").alias("net_revenue"), money("_gross").alias("gross_revenue")))


def season_weekday_sales(orders: DataFrame, totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net revenue by season, fiscal quarter and day type per year, via the calendar."""
    days = broadcast_if_small(calendar.select("date_key", "year", "season", "fiscal_quarter",
                                              "day_type"))
    per_order = (orders.select("order_id", F.to_date("order_date").alias("date_key"))
                 .join(totals.select("order_id", "items", "net", "n_lines"), "order_id")
                 .join(days, "date_key"))
    return (per_order.groupBy("year", "season", "fiscal_quarter", "day_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.sum("items").cast("bigint").alias("units"),
                 F.sum("net").alias("_net"), F.sum("n_lines").alias("_n"))
            .select("year", "season", "fiscal_quarter", "day_type", "orders", "units",
                    money("_net").alias("net_revenue"),
                    ratio("_net", "_n").alias("avg_line_net")))


# --------------------------------------------------------------------------
# Customer scoring
# --------------------------------------------------------------------------

RFM_SEGMENTS = ("Champion", "Loyal", "Potential", "At Risk", "Lost")


def _quintile_score(value, cuts: list[float], higher_is_better: bool):
    """Score 1-5 from four cut points (20/40/60/80th percentiles)."""
    score = F.lit(1)
    for c in cuts:
        score = score + F.when(value > c, 1).otherwise(0)
    return score if higher_is_better else F.lit(6) - score


def rfm_segments(customer_metrics: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value 1-5 and assign a segment.

    Cut points are the 20/40/60/80th percentiles over customers with orders,
    from one approximate-percentile aggregate (twelve numbers reach the
    driver; no global sort).  Segments: Champion (R>=4, F>=4, M>=4); Loyal
    (F>=4, or R>=3 and F>=3); Potential (R>=4); At Risk (R<=2 and F+M>=6);
    else Lost.  Customers without orders are Lost with no scores.
    """
    buyers = customer_metrics.where(F.col("total_orders") > 0)
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = buyers.agg(
        F.percentile_approx("days_since_last_order", probs, 10_000).alias("r"),
        F.percentile_approx("total_orders", probs, 10_000).alias("f"),
        F.percentile_approx("total_amount", probs, 10_000).alias("m")).first()
    if cuts is None or cuts["r"] is None:
        r_cuts = f_cuts = m_cuts = [0.0] * 4
    else:
        r_cuts, f_cuts, m_cuts = list(cuts["r"]), list(cuts["f"]), list(cuts["m"])
    has = F.col("total_orders") > 0
    r = F.when(has, _quintile_score(F.col("days_since_last_order"), r_cuts, False))
    f = F.when(has, _quintile_score(F.col("total_orders"), f_cuts, True))
    m = F.when(has, _quintile_score(F.col("total_amount"), m_cuts, True))
    scored = customer_metrics.select(
        "customer_id", F.col("days_since_last_order").alias("recency_days"),
        F.col("total_orders").alias("frequency"), F.col("total_amount").alias("monetary"),
        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    R, Fq, M = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((R >= 4) & (Fq >= 4) & (M >= 4), "Champion")
               .when((Fq >= 4) | ((R >= 3) & (Fq >= 3)), "Loyal")
               .when(R >= 4, "Potential")
               .when((R <= 2) & (Fq + M >= 6), "At Risk")
               .otherwise("Lost"))
    return scored.select("*", F.concat(R.cast("string"), Fq.cast("string"), M.cast("string"))
                         .alias("rfm_score"), segment.alias("rfm_segment"))


def churn_risk(ltv: DataFrame) -> DataFrame:
    """Churn risk per customer of the lifetime value report.

    The customer's own pace sets the yardstick: the mean gap between orders
    (lifespan over orders minus one).  Silence of three gaps or more, or over
    a year, is High; over one and a half gaps, or over 180 days, Medium;
    otherwise Low.  One-time buyers are judged on recency alone; customers
    without orders are Unknown.
    """
    gap = ratio("customer_lifespan_days", F.col("total_orders") - 1)
    silence = ratio("days_since_last_order", gap)
    days = F.col("days_since_last_order")
    risk = (F.when(days.isNull(), "Unknown")
            .when((days > 365) | (silence >= 3), "High")
            .when((days > 180) | (silence >= 1.5), "Medium")
            .otherwise("Low"))
    return ltv.select("customer_id", "full_name", "total_orders", "lifetime_value",
                      "days_since_last_order", gap.alias("avg_days_between_orders"),
                      silence.alias("silence_ratio"), "retention_status",
                      risk.alias("churn_risk"))


# --------------------------------------------------------------------------
# Stock turnover, reorder quantities and demand forecast
# --------------------------------------------------------------------------

def _units_by_store_product_month(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return (lines.select("order_id", "product_id", "quantity")
            .join(orders.select("order_id", "store_id", "order_date"), "order_id")
            .groupBy("store_id", "product_id", month_index("order_date").alias("m"))
            .agg(F.sum("quantity").alias("units")))


def stock_turnover(stocks: DataFrame, lines: DataFrame, orders: DataFrame,
                   as_of: dt.date = AS_OF, window_months: int = 12) -> DataFrame:
    """Annual stock turnover per store and product.

    Units sold at the store in the ``window_months`` calendar months before
    ``as_of``, scaled to a year, over the units on hand (repeated stock rows
    of a position are summed).  Days of inventory is 365 over the turnover.
    Positions with nothing on hand have no turnover.
    """
    last = as_of.year * 12 + as_of.month - 1
    first = last - window_months + 1
    sold = (_units_by_store_product_month(lines, orders)
            .where(F.col("m").between(first, last))
            .groupBy("store_id", "product_id").agg(F.sum("units").alias("units_sold")))
    on_hand = stocks.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("on_hand"))
    annual = F.coalesce("units_sold", F.lit(0)) * (12.0 / window_months)
    turnover = F.when(F.col("on_hand") > 0, annual / F.col("on_hand"))
    return (on_hand.join(sold, ["store_id", "product_id"], "left")
            .select("store_id", "product_id", F.col("on_hand").cast("bigint"),
                    F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold_12m"),
                    turnover.alias("turnover_rate"),
                    ratio(F.lit(365.0), turnover).alias("days_of_inventory")))


def reorder_quantities(products: DataFrame, stocks: DataFrame, lines: DataFrame,
                       orders: DataFrame, as_of: dt.date = AS_OF, lead_time_months: float = 1.0,
                       safety_months: float = 0.5, target_months: float = 3.0,
                       window_months: int = 12) -> DataFrame:
    """Low-stock flag and recommended reorder quantity per product across stores.

    Demand is the mean monthly units sold over the ``window_months`` months
    before ``as_of``.  The reorder point covers the lead time plus a safety
    margin; a product at or below it is low on stock and is topped up to
    ``target_months`` of demand.  Negative stock counts as none on hand.
    """
    last = as_of.year * 12 + as_of.month - 1
    first = last - window_months + 1
    demand = (lines.select("order_id", "product_id", "quantity")
              .join(orders.select("order_id", "order_date"), "order_id")
              .where(month_index("order_date").between(first, last))
              .groupBy("product_id").agg((F.sum("quantity") / window_months)
                                         .alias("monthly_demand")))
    on_hand = stocks.groupBy("product_id").agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("on_hand"))
    d = F.coalesce("monthly_demand", F.lit(0.0))
    stock = F.coalesce("on_hand", F.lit(0))
    point = d * (lead_time_months + safety_months)
    qty = F.greatest(F.ceil(d * target_months - stock), F.lit(0))
    low = (stock <= point) & (d > 0)
    return (products.select("product_id", "product_name")
            .join(on_hand, "product_id", "left").join(demand, "product_id", "left")
            .select("product_id", "product_name", stock.cast("bigint").alias("total_stock"),
                    d.alias("monthly_demand"), point.alias("reorder_point"),
                    low.alias("low_stock"),
                    F.when(low, qty).otherwise(0).cast("bigint").alias("reorder_quantity")))


def demand_forecast(lines: DataFrame, orders: DataFrame, as_of: dt.date = AS_OF,
                    horizon: int = 3, history_months: int = 12) -> DataFrame:
    """Monthly units per store and product for the ``horizon`` months after ``as_of``.

    forecast = level * season.  The level is the store-product's mean monthly
    units over the last ``history_months`` complete months (months without
    sales count as zero).  The season is the chain-wide index of the target
    calendar month over the same window's years: units sold in that month of
    the year over the mean month.  Pooling the season over all products keeps
    it stable where a single product sells a few units a year.
    """
    last = as_of.year * 12 + as_of.month - 1
    first = last - history_months + 1
    monthly = _units_by_store_product_month(lines, orders).where(F.col("m") <= last)
    level = (monthly.where(F.col("m").between(first, last))
             .groupBy("store_id", "product_id")
             .agg((F.sum("units") / history_months).alias("level")))
    seasonal_years = 3
    chain = (monthly.where(F.col("m") > last - 12 * seasonal_years)
             .groupBy("m").agg(F.sum("units").alias("u"))
             .withColumn("moy", (F.col("m") - 1) % 12 + 1))
    overall = chain.agg(F.avg("u").alias("mean_u"))
    season = (chain.groupBy("moy").agg(F.avg("u").alias("moy_u"))
              .join(F.broadcast(overall), how="inner")
              .select("moy", ratio("moy_u", "mean_u").alias("season_index")))
    targets = level.select("*", F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon)))
                           .alias("target_m"))
    targets = targets.withColumn("moy", (F.col("target_m") - 1) % 12 + 1)
    out = targets.join(F.broadcast(season), "moy", "left")
    month_start = F.make_date(((F.col("target_m") - 1) / 12).cast("int"), F.col("moy"), F.lit(1))
    index = F.coalesce("season_index", F.lit(1.0))
    return out.select("store_id", "product_id",
                      F.date_format(month_start, "yyyy-MM").alias("forecast_month"),
                      F.col("level").alias("recent_monthly_units"),
                      index.alias("season_index"),
                      (F.col("level") * index).alias("forecast_units"))


# --------------------------------------------------------------------------
# Customer cohorts
# --------------------------------------------------------------------------

def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order cohort that orders again k months later.

    A customer's cohort is the month of their first order.  For every cohort
    and month offset with activity: the cohort size, the customers with an
    order in that month, and their share.  One grouped minimum per customer
    finds the cohorts; the offsets come from the orders joined to it on
    customer_id, and the distinct customers per (cohort, offset) are counted
    after a map-side reduction to one row per (customer, offset).
    """
    per_order = orders.select("customer_id", month_index("order_date").alias("m"))
    first = per_order.groupBy("customer_id").agg(F.min("m").alias("cohort_m"))
    active = (per_order.join(first, "customer_id")
              .select("customer_id", "cohort_m", (F.col("m") - F.col("cohort_m")).alias("k"))
              .distinct())
    sizes = first.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.groupBy("cohort_m", "k").agg(F.count(F.lit(1)).alias("active_customers"))
    month_start = F.make_date(((F.col("cohort_m") - 1) / 12).cast("int"),
                              (F.col("cohort_m") - 1) % 12 + 1, F.lit(1))
    return (counts.join(F.broadcast(sizes), "cohort_m")
            .select(F.date_format(month_start, "yyyy-MM").alias("cohort_month"),
                    F.col("k").cast("int").alias("months_since_first"),
                    F.col("cohort_size").cast("bigint"),
                    F.col("active_customers").cast("bigint"),
                    ratio("active_customers", "cohort_size").alias("retention_rate")))


def rfm_customer_ltv(customer_metrics: DataFrame, segments: DataFrame) -> DataFrame:
    """The lifetime value report with the scored RFM segment in place of ``Unknown``.

    With a real segment the value tiers (VIP, High, Medium, Low Value) can all
    occur; everything else follows the lifetime value report.
    """
    from gearwise.plans import dimensions, reports
    dim = (dimensions.dim_customers(customer_metrics).drop("rfm_segment")
           .join(segments.select("customer_id", "rfm_segment"), "customer_id", "left"))
    return reports.rpt_customer_ltv(dim).join(
        segments.select("customer_id", "rfm_segment", "rfm_score"), "customer_id", "left")


def store_staff_productivity(orders: DataFrame, totals: DataFrame,
                             staffs: DataFrame) -> DataFrame:
    """Orders and net revenue per store and month, per currently active employee.

    Sales are aggregated at order grain per (store, month); the active head
    count per store (a fixed-size table) is joined to that small result.  The
    active flag is the current one, so the ratio compares stores on today's
    staffing.
    """
    monthly = (orders.select("order_id", "store_id", "order_date")
               .join(totals.select("order_id", "net"), "order_id", "left")
               .groupBy("store_id", year_month("order_date").alias("year_month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("net").alias("_net")))
    active = broadcast_if_small(staffs.where(F.col("active") == 1).groupBy("store_id")
                                .agg(F.count(F.lit(1)).alias("active_staff")))
    net = F.coalesce(money("_net"), F.lit(0.0))
    staff = F.coalesce("active_staff", F.lit(0)).cast("bigint")
    return (monthly.join(active, "store_id", "left")
            .select("store_id", "year_month", F.col("orders").cast("bigint"),
                    net.alias("net_revenue"), staff.alias("active_staff"),
                    ratio(net, staff).alias("revenue_per_active_staff"),
                    ratio("orders", staff).alias("orders_per_active_staff")))
