"""Sales metrics per customer, product, store, month and category.

Every function takes staged or shared frames (see ``ShopSources``) and returns
a lazy DataFrame.  The common shape is: reduce order lines to the grain the
metric needs, join that to the order headers on ``order_id`` (both sides are
then partitioned on the key, so the join adds no shuffle of its own), and only
then group by the reporting key.  Lines are priced and named after they met their
orders, so that exact amounts and names aren't shuffled.  The small catalogue tables (brands,
categories, stores, products) are joined last; Spark broadcasts them when
their measured size is under the broadcast threshold and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwise.functions import labels
from decimal import Decimal

from gearwise.functions.columns import (AMOUNT_TYPE, PRICE_TYPE, QUANTITY_TYPE, days_between,
                                        literal, money, ratio, round2, year_month)
from gearwise.operators.joins import broadcast_if_small
from gearwise.operators.orders import orders_with_totals, with_amounts

AS_OF = dt.date(2025, 1, 6)
COST_RATIO = 0.6


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key of a table whose rows repeat only as exact copies.

    A grouped maximum over the remaining columns keeps the result partitioned
    by ``key`` so that it joins other per-key aggregates without a shuffle.
    """
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max(F.struct(*others)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in others]))


def _catalogue(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with brand and category names (null when the id is unknown)."""
    return (products
            .join(brands.select("brand_id", "brand_name"), "brand_id", "left")
            .join(categories.select("category_id", "category_name"), "category_id", "left"))


# --------------------------------------------------------------------------
# Per-customer recency, frequency and spend
# --------------------------------------------------------------------------

def customer_orders(customers: DataFrame, orders: DataFrame, totals: DataFrame,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency, spend and segment per customer, keeping customers without orders.

    ``avg_order_value`` is the mean net amount per order *line*.
    """
    per_customer = (orders_with_totals(orders.select("order_id", "customer_id", "order_date"),
                                       totals)
                    .groupBy("customer_id")
                    .agg(F.count("order_id").alias("total_orders"),
                         F.sum("net").alias("net"),
                         F.sum("n_lines").alias("n_lines"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date"),
                         F.countDistinct("order_date").alias("order_frequency")))
    people = one_row_per_key(
        customers.select("customer_id", "first_name", "last_name", "email", "phone", "city",
                         "state"), "customer_id")
    days = days_between("last_order_date", literal(as_of))
    return (people.join(per_customer, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "email", "phone", "city", "state",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce(money("net"), F.lit(0.0)).alias("total_amount"),
                    F.coalesce(money("net"), F.lit(0.0)).alias("monetary_value"),
                    "first_order_date", "last_order_date",
                    ratio("net", "n_lines").alias("avg_order_value"),
                    days.alias("days_since_last_order"),
                    F.coalesce("order_frequency", F.lit(0)).cast("bigint")
                    .alias("order_frequency"),
                    labels.customer_segment(days).alias("customer_segment")))


# --------------------------------------------------------------------------
# Per-product sales and profitability
# --------------------------------------------------------------------------

def _product_line_metrics(lines: DataFrame, orders: DataFrame,
                          products: DataFrame | None = None,
                          cost_ratio: float = COST_RATIO) -> DataFrame:
    """Per product over all its lines; order counts and dates only where the order exists."""
    joined = with_amounts(lines.select("order_id", "product_id", "quantity", "list_price", "discount")
                          .join(orders.select("order_id", "order_date",
                                              F.col("order_id").alias("existing_order")),
                                "order_id", "left"))
    aggs = [F.sum("quantity").alias("units"),
            F.sum("gross").alias("gross_sum"),
            F.sum("net").alias("net_sum"),
            F.sum("disc").alias("disc_sum"),
            F.avg(F.col("list_price") * (1 - F.col("discount"))).alias("avg_selling_price"),
            F.avg("discount").alias("avg_discount_rate"),
            F.countDistinct("existing_order").alias("n_orders"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date")]
    if products is not None:
        prices = broadcast_if_small(products.select("product_id", F.col("list_price").alias("P")))
        margin_share = F.lit(Decimal(str(round(1 - cost_ratio, 6))))
        catalogue_margin = (F.col("quantity").cast(QUANTITY_TYPE) * F.col("P").cast(PRICE_TYPE)
                            * margin_share).cast(AMOUNT_TYPE)
        joined = joined.join(prices, "product_id", "left")
        aggs.append(F.sum(catalogue_margin - F.col("disc")).alias("profit_sum"))
    return joined.groupBy("product_id").agg(*aggs)


def product_performance(products: DataFrame, brands: DataFrame, categories: DataFrame,
                        lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales volume, revenue, order count and sale dates per product, keeping unsold ones."""
    m = _product_line_metrics(lines, orders)
    return (_catalogue(products, brands, categories).join(m, "product_id", "left")
            .select("product_id", "product_name", "brand_name", "category_name", "model_year",
                    F.col("list_price").alias("original_price"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("total_quantity_sold"),
                    F.coalesce(money("net_sum"), F.lit(0.0)).alias("total_revenue"),
                    F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    "avg_selling_price", "first_sale_date", "last_sale_date"))


def product_profitability(products: DataFrame, brands: DataFrame, categories: DataFrame,
                          lines: DataFrame, orders: DataFrame,
                          cost_ratio: float = COST_RATIO) -> DataFrame:
    """Estimated cost, margin and profit per product from a fixed cost ratio."""
    m = _product_line_metrics(lines, orders, products, cost_ratio)
    P = F.col("list_price")
    profit = F.coalesce(money("profit_sum"), F.lit(0.0))
    gross = F.coalesce(money("gross_sum"), F.lit(0.0))
    net = F.coalesce(money("net_sum"), F.lit(0.0))
    n_orders = F.coalesce("n_orders", F.lit(0)).cast("bigint")
    return (_catalogue(products, brands, categories).join(m, "product_id", "left")
            .select("product_id", "product_name",
                    P.alias("selling_price"),
                    (P * cost_ratio).alias("estimated_cost_price"),
                    (P * (1 - cost_ratio)).alias("estimated_margin"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("total_units_sold"),
                    gross.alias("gross_revenue"), net.alias("net_revenue"),
                    F.coalesce(money("disc_sum"), F.lit(0.0)).alias("total_discounts"),
                    profit.alias("estimated_profit"),
                    (ratio(profit, gross) * 100).alias("profit_margin_percentage"),
                    n_orders.alias("orders_containing_product"),
                    "avg_discount_rate",
                    ratio(net, n_orders).alias("avg_revenue_per_order")))


# --------------------------------------------------------------------------
# Per-store and per-store-month sales
# --------------------------------------------------------------------------

def _order_grain_sums():
    return [F.count("order_id").alias("total_orders"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.sum("items").alias("items"),
            F.sum("net").alias("net"),
            F.sum("disc").alias("disc"),
            F.sum("n_lines").alias("n_lines"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date")]


def store_performance(stores: DataFrame, orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Orders, customers, items, revenue and date range per store, keeping idle stores."""
    per_store = (orders_with_totals(
        orders.select("order_id", "customer_id", "store_id", "order_date"), totals)
        .groupBy("store_id").agg(*_order_grain_sums()))
    return (stores.join(per_store, "store_id", "left")
            .select("store_id", "store_name", "city", "state", "street", "zip_code",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce("unique_customers", F.lit(0)).cast("bigint")
                    .alias("unique_customers"),
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("total_items_sold"),
                    F.coalesce(money("net"), F.lit(0.0)).alias("total_revenue"),
                    ratio("net", "n_lines").alias("avg_order_value"),
                    "first_order_date", "last_order_date"))


def monthly_store_trends(orders: DataFrame, stores: DataFrame, totals: DataFrame) -> DataFrame:
    """Monthly orders, revenue and growth over the store's previous row.

    The previous row is the previous month *with orders*, even across gaps.
    The window runs on store-month aggregates only, never on order rows.
    """
    monthly = (orders_with_totals(
        orders.select("order_id", "customer_id", "store_id", "order_date"), totals)
        .withColumn("sales_year", F.year("order_date"))
        .withColumn("sales_month", F.month("order_date"))
        .groupBy("store_id", "sales_year", "sales_month").agg(*_order_grain_sums()))
    w = Window.partitionBy("store_id").orderBy("sales_year", "sales_month")
    revenue = F.coalesce(money("net"), F.lit(0.0))
    prev = F.lag(revenue).over(w)
    return (monthly
            .join(stores.select("store_id", "store_name", "city", "state"), "store_id", "left")
            .select("store_id", "sales_year", "sales_month",
                    F.quarter(F.make_date("sales_year", "sales_month", F.lit(1)))
                    .alias("sales_quarter"),
                    F.format_string("%04d-%02d", "sales_year", "sales_month").alias("year_month"),
                    "store_name", "city", "state",
                    F.col("total_orders").cast("bigint").alias("total_orders"),
                    F.col("unique_customers").cast("bigint").alias("unique_customers"),
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("total_items_sold"),
                    revenue.alias("total_revenue"),
                    F.coalesce(money("disc"), F.lit(0.0)).alias("total_discounts_given"),
                    ratio("net", "n_lines").alias("avg_order_value"),
                    prev.alias("prev_month_revenue"))
            .withColumn("revenue_growth_pct",
                        ratio(F.col("total_revenue") - F.col("prev_month_revenue"),
                              "prev_month_revenue") * 100))


# --------------------------------------------------------------------------
# Category revenue per store and month
# --------------------------------------------------------------------------

def category_revenue_groups(categories: DataFrame, products: DataFrame, lines: DataFrame,
                            orders: DataFrame, stocks: DataFrame,
                            count_each_sale_once: bool = False) -> DataFrame:
    """Category-store-month groups with every line counted once per stock row of its product.

    The group values equal those of the left-join chain category -> product ->
    line -> order -> every stock row of the product, but the chain is never
    materialised: stock is first reduced to (row count n, quantity sum s) per
    product, and each line then carries weight max(n, 1) for its sums and s
    for the stock total.  The cost is one pass over the lines instead of
    lines x stock rows.  Unsold products form groups with null month and store.

    The chain multiplies every sale by the number of stock rows of its
    product, in any store, which inflates revenue.  ``count_each_sale_once``
    is the corrected reading: each sale counts once, and the stock total is
    each product's stock in the group's store, counted once per product.
    """
    stock = stocks.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_stock"),
                                             F.sum("quantity").alias("s_stock"))
    weight = F.lit(1) if count_each_sale_once else \
        F.greatest(F.coalesce("n_stock", F.lit(0)), F.lit(1))
    prods = (categories.select("category_id", "category_name")
             .join(products.select("product_id", "category_id"), "category_id", "left")
             .join(stock, "product_id", "left")
             .withColumn("w", weight))
    prods = broadcast_if_small(prods)
    sold = (with_amounts(lines.select("order_id", "product_id", "quantity", "list_price", "discount")
                         .join(orders.select("order_id", "store_id", "order_date",
                                             F.col("order_id").alias("existing_order")), "order_id", "left"))
            .join(prods, "product_id")
            .select("category_id", "category_name", "product_id", "store_id", "existing_order",
                    F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                    (F.col("net") * F.col("w").cast(QUANTITY_TYPE)).alias("w_net"),
                    (F.col("quantity") * F.col("w")).alias("w_units"),
                    (F.col("list_price") * F.col("w")).alias("w_price"),
                    F.col("w").alias("w"),
                    F.col("s_stock")))
    unsold = (prods.join(lines.select("product_id").distinct(), "product_id", "left_anti")
              .select("category_id", "category_name", "product_id",
                      F.lit(None).cast("bigint").alias("store_id"),
                      F.lit(None).cast("bigint").alias("existing_order"),
                      F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
                      F.lit(None).cast("decimal(38,8)").alias("w_net"),
                      F.lit(None).cast("bigint").alias("w_units"),
                      F.lit(None).cast("double").alias("w_price"),
                      F.lit(0).cast("bigint").alias("w"),
                      F.col("s_stock")))
    keys = ["year", "month", "store_id", "category_id", "category_name"]
    combos = sold.unionByName(unsold)
    groups = (combos.groupBy(*keys)
              .agg(F.sum("w_net").alias("net_revenue"),
                   F.countDistinct("existing_order").alias("total_orders"),
                   F.countDistinct("product_id").alias("products_in_category"),
                   F.sum("s_stock").alias("total_category_stock"),
                   F.sum("w_units").alias("total_units_sold"),
                   F.sum("w_price").alias("price_sum"),
                   F.sum(F.when(F.col("w_price").isNotNull(), F.col("w"))).alias("price_n")))
    if count_each_sale_once:
        in_store = stocks.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("q"))
        store_stock = (combos.select(*keys, "product_id").distinct()
                       .join(in_store, ["store_id", "product_id"], "left")
                       .groupBy(*keys).agg(F.sum("q").alias("total_category_stock")))
        base = groups.drop("total_category_stock")
        groups = (base.join(store_stock, [base[k].eqNullSafe(store_stock[k]) for k in keys],
                            "left")
                  .select(base["*"], store_stock["total_category_stock"]))
    return groups.withColumn("year_month",
                             F.when(F.col("year").isNotNull(),
                                    F.format_string("%04d-%02d", "year", "month")))


def category_revenue(categories: DataFrame, products: DataFrame, lines: DataFrame,
                     orders: DataFrame, stocks: DataFrame,
                     count_each_sale_once: bool = False) -> DataFrame:
    """Revenue, rank and share per category, store and month, with stock totals.

    See :func:`category_revenue_groups` for how sales meet stock rows and for
    the ``count_each_sale_once`` correction.
    """
    g = category_revenue_groups(categories, products, lines, orders, stocks,
                                count_each_sale_once)
    exact = F.coalesce("net_revenue", F.lit(Decimal(0)))
    net = money(exact)
    month = Window.partitionBy("year_month")
    return g.select(
        "year_month", "store_id", "category_id", "category_name",
        net.alias("net_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("products_in_category").cast("bigint").alias("products_in_category"),
        F.coalesce("total_category_stock", F.lit(0)).cast("bigint").alias("total_category_stock"),
        F.dense_rank().over(month.orderBy(net.desc())).cast("int").alias("revenue_rank"),
        (ratio(net, money(F.sum(exact).over(month))) * 100).alias("revenue_contribution_pct"))


# --------------------------------------------------------------------------
# Sales fact and monthly summary
# --------------------------------------------------------------------------

def fct_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Priced order lines joined to their (current) order; lines of unknown orders drop out."""
    return (with_amounts(lines.select("item_id", "order_id", "product_id", "quantity", "list_price", "discount")
                         .join(orders.drop("extracted_at"), "order_id"))
            .select("item_id", "order_id", "customer_id", "product_id", "staff_id", "store_id",
                    "order_date", "quantity", "list_price", "discount",
                    money("gross").alias("gross_amount"),
                    money("disc").alias("discount_amount"),
                    money("net").alias("net_amount"),
                    F.year("order_date").alias("order_year"),
                    F.month("order_date").alias("order_month"),
                    F.dayofmonth("order_date").alias("order_day"),
                    year_month("order_date").alias("order_year_month"),
                    "order_status", "required_date", "shipped_date"))


SUMMARY_KEYS = ("year_month", "city", "state", "brand_name", "category_name", "price_tier")


def rpt_sales_summary(orders: DataFrame, lines: DataFrame, stores: DataFrame,
                      products: DataFrame, brands: DataFrame,
                      categories: DataFrame) -> DataFrame:
    """Monthly sales per store city and state, brand, category and price tier.

    Lines first meet their order (a join partitioned on order_id) and are
    reduced to one row per (order, report group) without another shuffle;
    the report groups then count each row as one order, so only the customer
    count is a distinct aggregate.  Groups are small and many, so their rows are
    brought together once and both steps of that count run there.
    """
    catalogue = broadcast_if_small(
        _catalogue(products, brands, categories)
        .select("product_id", "brand_name", "category_name",
                labels.price_tier("list_price").alias("price_tier")))
    places = broadcast_if_small(stores.select("store_id", "city", "state"))
    per_order = (with_amounts(lines.select("order_id", "product_id", "quantity", "list_price", "discount")
                              .join(orders.select("order_id", "customer_id", "store_id", "order_date"),
                                    "order_id"))
                 .join(catalogue, "product_id")
                 .join(places, "store_id")
                 .groupBy("order_id", "customer_id", year_month("order_date").alias("year_month"),
                          "city", "state", "brand_name", "category_name", "price_tier")
                 .agg(F.sum("quantity").alias("items"), F.sum("gross").alias("gross"),
                      F.sum("disc").alias("disc"), F.sum("net").alias("net")))
    g = (per_order.repartition(*SUMMARY_KEYS).groupBy(*SUMMARY_KEYS)
         .agg(F.count(F.lit(1)).alias("total_orders"),
              F.countDistinct("customer_id").alias("unique_customers"),
              F.sum("items").alias("total_items_sold"),
              F.sum("gross").alias("gross_revenue"),
              F.sum("disc").alias("total_discounts"),
              F.sum("net").alias("net_revenue")))
    return g.select(
        *SUMMARY_KEYS,
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        F.col("total_items_sold").cast("bigint").alias("total_items_sold"),
        money("gross_revenue").alias("gross_revenue"),
        money("total_discounts").alias("total_discounts"),
        money("net_revenue").alias("net_revenue"),
        round2(ratio("net_revenue", "total_orders")).alias("avg_order_value"),
        round2(ratio("net_revenue", "unique_customers")).alias("avg_customer_value"),
        round2(ratio("total_discounts", "gross_revenue") * 100).alias("discount_rate_pct"))


def rpt_category_growth(orders: DataFrame, lines: DataFrame, products: DataFrame,
                        brands: DataFrame, categories: DataFrame,
                        sequence_per_brand: bool = False) -> DataFrame:
    """Monthly revenue per category, brand and price tier with running and rolling measures.

    Windows run over (category_name, price_tier) sequences ordered by year,
    month and then brand_name (nulls first), so each step is one report row.
    They run on the aggregated report rows only.

    The report has a row per brand but its sequences ignore the brand, so a
    "12-month" mean covers 12 rows, not 12 months.  ``sequence_per_brand``
    is the corrected reading: each (category, tier, brand) is its own
    sequence.
    """
    catalogue = broadcast_if_small(
        _catalogue(products, brands, categories)
        .select("product_id", "brand_name", "category_name",
                labels.growth_price_tier("list_price").alias("price_tier")))
    sold = (with_amounts(lines.select("order_id", "product_id", "quantity", "list_price", "discount")
                         .join(orders.select("order_id", "order_date"), "order_id"))
            .join(catalogue, "product_id"))
    g = (sold.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                      "category_name", "brand_name", "price_tier")
         .agg(F.sum("net").alias("net"), F.countDistinct("order_id").alias("total_orders")))
    series = ["category_name", "price_tier"] + (["brand_name"] if sequence_per_brand else [])
    seq = (Window.partitionBy(*series)
           .orderBy("year", "month", F.col("brand_name").asc_nulls_first()))
    ytd = (Window.partitionBy(*series, "year")
           .orderBy("month", F.col("brand_name").asc_nulls_first())
           .rowsBetween(Window.unboundedPreceding, 0))
    last12 = seq.rowsBetween(-11, 0)
    prev = F.lag("net").over(seq)
    # Running and rolling sums stay exact; the mean is the exact sum over the row count.
    rolling = ratio(F.sum("net").over(last12), F.count("net").over(last12))
    # The (category, tier) windows run first; the year-to-date window's keys
    # extend theirs, so it reuses the same partitioning and adds only a sort.
    out = (g.select("year", "month", "category_name", "brand_name", "price_tier", "net",
                    money("net").alias("net_revenue"),
                    F.col("total_orders").cast("bigint").alias("total_orders"),
                    money(F.col("net") - prev).alias("revenue_growth_abs"),
                    money(prev).alias("_prev"),
                    rolling.alias("revenue_12m_rolling_avg"))
           .withColumn("_prev_avg", F.lag("revenue_12m_rolling_avg").over(seq))
           .withColumn("revenue_ytd", money(F.sum("net").over(ytd))))
    return out.select(
        F.format_string("%04d-%02d", "year", "month").alias("year_month"),
        "category_name", "brand_name", "price_tier", "net_revenue", "total_orders",
        "revenue_ytd", "revenue_growth_abs",
        round2(ratio("revenue_growth_abs", "_prev") * 100).alias("revenue_growth_pct"),
        "revenue_12m_rolling_avg",
        round2(ratio(F.col("revenue_12m_rolling_avg") - F.col("_prev_avg"), "_prev_avg") * 100)
        .alias("growth_contribution_12m_pct"))
