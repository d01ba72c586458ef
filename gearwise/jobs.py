"""Runnable jobs: each takes a session and the folder holding the raw extracts.

These are the entry points a scheduler calls.  Each job reads only the
tables it needs (the reads are lazy), builds its plan from the library's
operators and returns the result DataFrame without collecting it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gearwise.plans import (analytics, baskets, checks, churn, dimensions, identities, inventory, loads, operations,
                            order_state, recommendations, repairs, reports, sales, warehouse)
from gearwise.session import checkpoint_root, new_work_dir
from gearwise.sources import ingest
from gearwise.sources.bundle import ShopSources
from gearwise.sources.tables import VersionedTable, write_in_order


def sources(spark: SparkSession, source_dir: str) -> ShopSources:
    """The lazily read raw and staged frames of the extracts in ``source_dir``."""
    return ShopSources(spark, source_dir)


# ---- staging ---------------------------------------------------------------

def clean_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged brands: typed, every row kept."""
    return sources(spark, source_dir).brands


def clean_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged categories: rows without a category_id dropped."""
    return sources(spark, source_dir).categories


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers: rows without a customer_id dropped, text as given."""
    return sources(spark, source_dir).customers


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products: rows without a product_id dropped."""
    return sources(spark, source_dir).products


def clean_staffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged employees, with the manager reference parsed strictly."""
    return sources(spark, source_dir).staffs


def clean_stocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged stock snapshot: typed, every row kept."""
    return sources(spark, source_dir).stocks


def clean_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged stores: rows without a store_id dropped."""
    return sources(spark, source_dir).stores


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order log: every version kept, optional dates parsed strictly."""
    return sources(spark, source_dir).order_log


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines: rows without an item_id dropped."""
    return sources(spark, source_dir).items


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest extracted version of every order."""
    s = sources(spark, source_dir)
    return s.orders.select("order_id", "customer_id", "order_status", "order_date",
                           "required_date", "shipped_date", "store_id", "staff_id",
                           "extracted_at")


# ---- per-entity metrics ----------------------------------------------------

def customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency, spend and segment per customer."""
    s = sources(spark, source_dir)
    return sales.customer_orders(s.customers, s.orders, s.totals)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales volume, revenue, order count and sale dates per product."""
    s = sources(spark, source_dir)
    return sales.product_performance(s.products, s.brands, s.categories, s.lines, s.orders)


def product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated cost, margin and profit per product."""
    s = sources(spark, source_dir)
    return sales.product_profitability(s.products, s.brands, s.categories, s.lines, s.orders)


def store_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers, items, revenue and date range per store."""
    s = sources(spark, source_dir)
    return sales.store_performance(s.stores, s.orders, s.totals)


def monthly_store_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per store with growth over the previous month."""
    s = sources(spark, source_dir)
    return sales.monthly_store_trends(s.orders, s.stores, s.totals)


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, rank and share per category, store and month, with stock."""
    s = sources(spark, source_dir)
    return sales.category_revenue(s.categories, s.products, s.lines, s.orders, s.stocks)


def product_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, spread and store count of stock per product."""
    s = sources(spark, source_dir)
    return inventory.product_stock(s.products, s.brands, s.categories, s.stocks)


def low_stock_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock positions at or below 10 units, labelled by severity."""
    s = sources(spark, source_dir)
    return inventory.low_stock_alerts(s.stocks, s.stores, s.products, s.brands, s.categories)


def stock_optimization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Velocity, coverage and restocking advice per stock position."""
    s = sources(spark, source_dir)
    return inventory.stock_optimization(s.stocks, s.stores, s.products, s.lines, s.orders)


def stock_revenue_impact(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Lost sales, stockout risk or tied-up capital per stock position, stored in order of urgency."""
    s = sources(spark, source_dir)
    report = inventory.stock_revenue_impact(stock_optimization(spark, source_dir), s.stores, s.products,
                                            s.brands, s.categories)
    table = VersionedTable(spark, target or new_work_dir(spark, "stock_revenue_impact"))
    return write_in_order(table, report, inventory.by_urgency())


def stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers between stores that fill shortages from other stores' excess stock."""
    s = sources(spark, source_dir)
    return inventory.stock_transfer_plan(s.stocks, s.stores, s.products, s.lines, s.orders)


def order_fulfillment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping status, delay and totals per order."""
    s = sources(spark, source_dir)
    return operations.order_fulfillment(s.orders, s.customers, s.staffs, s.stores,
                                        s.totals).drop("store_id")


def staff_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals per employee with store and manager."""
    s = sources(spark, source_dir)
    return operations.staff_performance(s.staffs, s.stores, s.orders, s.totals)


def staff_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue rank within store and tier per active employee."""
    s = sources(spark, source_dir)
    return operations.staff_revenue_ranking(s.staffs, s.stores, s.orders, s.totals)


# ---- dimensions ------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with region and lifetime value."""
    return dimensions.dim_customers(customer_orders(spark, source_dir))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with price tier, category group and age label."""
    s = sources(spark, source_dir)
    return dimensions.dim_products(s.products, s.brands, s.categories)


def dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension with full address, region and store type."""
    return dimensions.dim_stores(sources(spark, source_dir).stores)


def dim_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension with manager and store location."""
    s = sources(spark, source_dir)
    return dimensions.dim_staff(s.staffs, s.stores)


# ---- facts and reports -----------------------------------------------------

def _stored_by(column: str, df: DataFrame, label: str, target: str | None) -> DataFrame:
    """Store a result partitioned by a column and return the stored rows; a rerun replaces them."""
    spark = df.sparkSession
    table = VersionedTable(spark, target or new_work_dir(spark, label))
    table.write(df, [column])
    return table.read(df.schema).select(*df.columns)


def fct_sales(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Priced order-line fact, stored by order month in ``target`` (default: a fresh folder)."""
    s = sources(spark, source_dir)
    return _stored_by("order_year_month", sales.fct_sales(s.lines, s.orders), "fct_sales", target)


def fct_sales_trends(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store-month sales with growth labels, stored by month in ``target`` (default: a fresh folder)."""
    return _stored_by("year_month", reports.fct_sales_trends(monthly_store_trends(spark, source_dir)),
                      "fct_sales_trends", target)


def fct_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time revenue rank, share and labels per category."""
    s = sources(spark, source_dir)
    groups = sales.category_revenue_groups(s.categories, s.products, s.lines, s.orders,
                                           s.stocks)
    return reports.fct_category_performance(groups)


def fct_product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin and seller labels per product."""
    return reports.fct_product_profitability(product_profitability(spark, source_dir))


def fct_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock value and five-level status per stock position."""
    s = sources(spark, source_dir)
    opt = inventory.stock_optimization(s.stocks, s.stores, s.products, s.lines, s.orders)
    return inventory.fct_inventory(opt, s.products)


def fct_stock_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restock priority, value and velocity labels for low stock."""
    return inventory.fct_stock_alerts(low_stock_alerts(spark, source_dir))


def fct_operations_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order service labels with the seller's metrics and tier."""
    s = sources(spark, source_dir).shared()
    return operations.fct_operations_performance(
        operations.order_fulfillment(s.orders, s.customers, s.staffs, s.stores, s.totals),
        operations.staff_performance(s.staffs, s.stores, s.orders, s.totals),
        operations.staff_revenue_ranking(s.staffs, s.stores, s.orders, s.totals))


def fct_staff_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales measures per employee with store name."""
    return operations.fct_staff_performance(staff_performance(spark, source_dir))


def rpt_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per city, state, brand, category and price tier."""
    s = sources(spark, source_dir)
    return sales.rpt_sales_summary(s.orders, s.lines, s.stores, s.products, s.brands,
                                   s.categories)


def rpt_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category revenue with year-to-date, growth and 12-row mean."""
    s = sources(spark, source_dir)
    return sales.rpt_category_growth(s.orders, s.lines, s.products, s.brands, s.categories)


def rpt_customer_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer lifespan, retention, projected annual value and tier."""
    return reports.rpt_customer_ltv(dim_customers(spark, source_dir))


def rpt_inventory_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock, value and action labels per store name and product name."""
    s = sources(spark, source_dir)
    return inventory.rpt_inventory_status(s.stocks, s.stores, s.products, s.brands,
                                          s.categories, s.lines, s.orders)


# ---- data-quality checks ---------------------------------------------------

def _staged(s: ShopSources) -> dict[str, DataFrame]:
    """The nine staged tables by source name."""
    return {"shop_brands": s.brands, "shop_categories": s.categories,
            "shop_customers": s.customers, "shop_products": s.products,
            "shop_staffs": s.staffs, "shop_stocks": s.stocks, "shop_stores": s.stores,
            "shop_orders": s.order_log, "shop_order_items": s.items}


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null and uniqueness test results on the staged sources."""
    return checks.source_quality_report(_staged(sources(spark, source_dir)))


def line_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line keys carried by more than one staged line row."""
    return checks.line_key_duplicates(sources(spark, source_dir).items)


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines whose order or product does not exist."""
    s = sources(spark, source_dir)
    return checks.orphan_order_lines(s.items, s.order_log, s.products)


def orphan_order_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders referencing a missing customer, store or employee."""
    s = sources(spark, source_dir)
    return checks.orphan_order_references(s.orders, s.customers, s.stores, s.staffs)


def negative_line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines with a negative gross or net amount."""
    return checks.negative_line_amounts(sources(spark, source_dir).lines)


def sales_summary_revenue_cap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales summary rows above the revenue cap."""
    return checks.sales_summary_revenue_cap(rpt_sales_summary(spark, source_dir))


def category_growth_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category growth rows with negative revenue measures."""
    return checks.category_growth_non_negative(rpt_category_growth(spark, source_dir))


def report_relationship_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rows whose names are missing from the dimensions."""
    s = sources(spark, source_dir).shared()
    return checks.report_relationship_checks(
        sales.rpt_category_growth(s.orders, s.lines, s.products, s.brands, s.categories),
        sales.rpt_sales_summary(s.orders, s.lines, s.stores, s.products, s.brands, s.categories),
        inventory.rpt_inventory_status(s.stocks, s.stores, s.products, s.brands, s.categories,
                                       s.lines, s.orders),
        dimensions.dim_products(s.products, s.brands, s.categories),
        dimensions.dim_stores(s.stores))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total net revenue of each output, to expose fan-out and orphans."""
    return checks.revenue_reconciliation(revenue_outputs(sources(spark, source_dir).shared()))


def revenue_outputs(s: ShopSources) -> dict[str, tuple[DataFrame, str]]:
    """The outputs whose net revenue should agree, each with its revenue column."""
    return {
        "fct_sales": (sales.fct_sales(s.lines, s.orders), "net_amount"),
        "customer_orders": (sales.customer_orders(s.customers, s.orders, s.totals),
                            "total_amount"),
        "product_performance": (sales.product_performance(s.products, s.brands, s.categories,
                                                          s.lines, s.orders), "total_revenue"),
        "store_performance": (sales.store_performance(s.stores, s.orders, s.totals),
                              "total_revenue"),
        "monthly_store_trends": (sales.monthly_store_trends(s.orders, s.stores, s.totals),
                                 "total_revenue"),
        "order_fulfillment": (operations.order_fulfillment(s.orders, s.customers, s.staffs,
                                                           s.stores, s.totals), "order_total"),
        "staff_performance": (operations.staff_performance(s.staffs, s.stores, s.orders,
                                                           s.totals), "total_sales_revenue"),
        "rpt_sales_summary": (sales.rpt_sales_summary(s.orders, s.lines, s.stores, s.products,
                                                      s.brands, s.categories), "net_revenue"),
        "rpt_category_growth": (sales.rpt_category_growth(s.orders, s.lines, s.products,
                                                          s.brands, s.categories),
                                "net_revenue"),
    }


# ---- analytics -------------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per store and month."""
    return analytics.approx_distinct_customers(sources(spark, source_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-value quantiles per store."""
    s = sources(spark, source_dir)
    return analytics.approx_order_value_quantiles(s.orders, s.totals)


def order_sample_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable 1% sample of current orders, every store included."""
    return analytics.order_sample_by_store(sources(spark, source_dir).orders)


def companion_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most often bought together with each product."""
    s = sources(spark, source_dir)
    return baskets.companion_products(s.order_log, s.items, s.products)


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The people behind the customer accounts, with the orders and revenue of all their accounts."""
    s = sources(spark, source_dir)
    return identities.customer_identities(s.customers, s.orders, s.totals)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products new to each customer, learned from all orders before July 2024."""
    s = sources(spark, source_dir)
    return recommendations.product_recommendations(s.customers, s.products, s.orders, s.items, dt.datetime(2024, 7, 1))


def revenue_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each month's revenue was known at its close and in the five months after."""
    s = sources(spark, source_dir)
    return order_state.revenue_completeness(s.order_log, s.lines)


def on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly on-time shipping rate per store."""
    s = sources(spark, source_dir)
    return analytics.on_time_rate(
        operations.order_fulfillment(s.orders, s.customers, s.staffs, s.stores, s.totals))


def top_categories_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top three categories of each month and store."""
    return analytics.top_categories_monthly(category_revenue(spark, source_dir))


def staff_reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every direct and indirect manager of each employee."""
    checkpoint_root(spark)
    return analytics.staff_reporting_chain(spark, sources(spark, source_dir).staffs)


def regional_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per region and store type."""
    s = sources(spark, source_dir)
    return analytics.regional_monthly_sales(s.orders, s.totals, dimensions.dim_stores(s.stores))


def season_weekday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales by season, fiscal quarter and day type."""
    s = sources(spark, source_dir)
    return analytics.season_weekday_sales(s.orders, s.totals, dimensions.dim_time(spark))


def _stored_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer metrics written once to the checkpoint folder, for jobs that read them twice."""
    checkpoint_root(spark)
    return customer_orders(spark, source_dir).checkpoint()


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores and segment per customer."""
    return analytics.rfm_segments(_stored_customer_metrics(spark, source_dir))


def churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn risk label per customer from their own ordering pace."""
    return analytics.churn_risk(rpt_customer_ltv(spark, source_dir))


def stock_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual stock turnover and days of inventory per stock position."""
    s = sources(spark, source_dir)
    return analytics.stock_turnover(s.stocks, s.lines, s.orders)


def reorder_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low-stock flag and reorder quantity per product."""
    s = sources(spark, source_dir)
    return analytics.reorder_quantities(s.products, s.stocks, s.lines, s.orders)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units forecast per store and product for the next months."""
    s = sources(spark, source_dir)
    return analytics.demand_forecast(s.lines, s.orders)


def churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out churn probabilities from a model trained on order history."""
    s = sources(spark, source_dir)
    return churn.churn_model(s.orders, s.totals)


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily calendar dimension."""
    return dimensions.dim_time(spark)


# ---- stored tables ---------------------------------------------------------

def ingest_raw_sources(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stage every source as a new version of its table in ``target`` (default: a fresh folder)."""
    return ingest.ingest_raw_sources(spark, source_dir, target or new_work_dir(spark, "staged"))


def build_current_orders(spark: SparkSession, source_dir: str,
                         target: str | None = None) -> DataFrame:
    """Merge the order log into the current orders in ``target`` (default: a fresh folder)."""
    return loads.build_current_orders(sources(spark, source_dir),
                                      target or new_work_dir(spark, "current_orders"))


def order_change_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every state of every order with the time it was valid, added to the history in ``target``."""
    return order_state.update_order_history(sources(spark, source_dir).order_log,
                                            target or new_work_dir(spark, "order_history"))


def repaired_order_lines(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Order lines with repaired discounts and their problems; accepted and quarantined ones are stored apart."""
    s = sources(spark, source_dir)
    lines = repairs.repaired_order_lines(s.raw("shop_order_items"), s.raw("shop_orders"), s.raw("shop_products"))
    accepted, quarantined = repairs.store_repaired_lines(lines, target or new_work_dir(spark, "repaired_lines"))
    return accepted.unionByName(quarantined)


def dashboard_reports(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store the four dashboard reports, each in its own sort order; returns the place of every row."""
    s = sources(spark, source_dir).shared()
    target = target or new_work_dir(spark, "dashboards")
    customers = sales.customer_orders(s.customers, s.orders, s.totals)
    wanted = {
        "rpt_category_growth": (sales.rpt_category_growth(s.orders, s.lines, s.products, s.brands, s.categories),
                                ["category_name", "price_tier", "year_month"]),
        "rpt_sales_summary": (sales.rpt_sales_summary(s.orders, s.lines, s.stores, s.products, s.brands, s.categories),
                              ["year_month", "category_name"]),
        "rpt_customer_ltv": (reports.rpt_customer_ltv(dimensions.dim_customers(customers)),
                             ["-lifetime_value", "customer_id"]),
        "rpt_inventory_status": (inventory.rpt_inventory_status(s.stocks, s.stores, s.products, s.brands, s.categories,
                                                                s.lines, s.orders),
                                 ["-stock_value", "store_name", "product_name"]),
    }
    return reports.publish_in_order(spark, wanted, target)


# ---- whole warehouse -------------------------------------------------------

def full_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every table into a fresh warehouse folder; one summary row per table."""
    return warehouse.full_warehouse_build(sources(spark, source_dir),
                                          new_work_dir(spark, "warehouse"))


def warehouse_test_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then run and grade every declared data test on it."""
    root = new_work_dir(spark, "warehouse")
    warehouse.full_warehouse_build(sources(spark, source_dir), root).collect()
    return warehouse.warehouse_test_run(spark, root)


def category_revenue_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category revenue with each sale counted once and store stock counted once."""
    s = sources(spark, source_dir)
    return sales.category_revenue(s.categories, s.products, s.lines, s.orders, s.stocks,
                                  count_each_sale_once=True)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of first-order cohorts by months since first order."""
    return analytics.customer_cohort_retention(sources(spark, source_dir).orders)


def stock_coverage_store_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock coverage and advice per position from the store's own units sold."""
    s = sources(spark, source_dir)
    return inventory.stock_optimization(s.stocks, s.stores, s.products, s.lines, s.orders,
                                        store_own_units=True)


def category_growth_per_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category growth with its running and rolling measures sequenced per brand."""
    s = sources(spark, source_dir)
    return sales.rpt_category_growth(s.orders, s.lines, s.products, s.brands, s.categories,
                                     sequence_per_brand=True)


def rfm_customer_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lifetime value report with scored RFM segments driving the value tier."""
    metrics = _stored_customer_metrics(spark, source_dir)
    return analytics.rfm_customer_ltv(metrics, analytics.rfm_segments(metrics))


def store_staff_productivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and net revenue per store and month, per currently active employee."""
    s = sources(spark, source_dir)
    return analytics.store_staff_productivity(s.orders, s.totals, s.staffs)
