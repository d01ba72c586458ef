"""Incremental loads of the stored warehouse tables.

Every load computes its table from a batch of sources (``ShopSources``),
reads what is stored under ``target``, applies the table's load rule and
writes.  Tables that are rewritten use a new version and switch to it; tables
that only grow are appended to, those with a month partitioned by it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwise.functions.columns import literal
from gearwise.operators import incremental
from gearwise.operators.orders import latest_version
from gearwise.plans import dimensions, inventory, reports, sales
from gearwise.plans.order_state import ORDERS_PER_PART
from gearwise.session import checkpoint_root
from gearwise.sources.bundle import ShopSources
from gearwise.sources.tables import PartedTable, PartitionedTable

SALES_FACT_COLUMNS = ["item_id", "order_id", "customer_id", "product_id", "staff_id",
                      "store_id", "order_date", "order_status", "quantity", "list_price",
                      "discount", "gross_amount", "discount_amount", "net_amount"]
FIRST_WATERMARK = dt.datetime(1900, 1, 1)
FIRST_PERIOD = "1900-01"


def load_sales_fact(src: ShopSources, target: str) -> DataFrame:
    """Append priced lines of orders placed after the stored order_date watermark."""
    table = PartitionedTable(src.spark, target, ["order_year_month"])
    facts = (sales.fct_sales(src.lines, src.orders)
             .select(*SALES_FACT_COLUMNS, "order_year_month"))
    new = incremental.append_after_watermark(table.read(), facts, "order_date",
                                             FIRST_WATERMARK, partition="order_year_month")
    table.append(new)
    return table.read()


def load_sales_summary(src: ShopSources, target: str, summary: DataFrame | None = None) -> DataFrame:
    """Append monthly sales summary rows of months later than the latest stored month.

    ``summary`` is the report over all of ``src``, if the job has stored it already.
    """
    table = PartitionedTable(src.spark, target, ["year_month"])
    if summary is None:
        summary = _sales_summary(src, src.orders)
    table.append(incremental.append_new_periods(table.read(), summary, "year_month",
                                                FIRST_PERIOD))
    return table.read()


def load_sales_trends(src: ShopSources, target: str) -> DataFrame:
    """Append store-month growth rows of new months; growth uses the full history first."""
    table = PartitionedTable(src.spark, target, ["year_month"])
    trends = reports.fct_sales_trends(
        sales.monthly_store_trends(src.orders, src.stores, src.totals))
    table.append(incremental.append_new_periods(table.read(), trends, "year_month",
                                                FIRST_PERIOD))
    return table.read()


def load_customer_ltv(src: ShopSources, target: str, as_of: dt.date = sales.AS_OF) -> DataFrame:
    """Append customers not yet stored, or whose last order is later than any stored."""
    table = PartitionedTable(src.spark, target, [])
    ltv = reports.rpt_customer_ltv(dimensions.dim_customers(
        sales.customer_orders(src.customers, src.orders, src.totals, as_of)))
    table.append(incremental.append_new_or_changed(table.read(), ltv, "customer_id",
                                                   "last_order_date"))
    return table.read()


def load_inventory_status(src: ShopSources, target: str) -> DataFrame:
    """Insert inventory rows of (store_name, product_name) keys not yet stored."""
    table = PartitionedTable(src.spark, target, [])
    status = inventory.rpt_inventory_status(src.stocks, src.stores, src.products, src.brands,
                                            src.categories, src.lines, src.orders)
    table.append(incremental.insert_new_keys(table.read(), status,
                                             ["store_name", "product_name"]))
    return table.read()


def refresh_customer_orders(src: ShopSources, target: str,
                            as_of: dt.date = sales.AS_OF, parts: int = 32) -> DataFrame:
    """Replace every stored customer row whose customer_id appears in the new result.

    The table is divided by a hash of the customer; parts without a new row stay as they are.
    """
    table = PartedTable(src.spark, target, F.pmod(F.hash("customer_id"), F.lit(parts)))
    metrics = sales.customer_orders(src.customers, src.orders, src.totals, as_of)
    table.update(metrics, lambda stored, new: incremental.replace_by_key(stored, new, ["customer_id"]))
    stored = table.read()
    return metrics if stored is None else stored


def backfill_recent_months(src: ShopSources, target: str, months: int = 2) -> DataFrame:
    """Recompute the sales summary of its ``months`` latest months and overwrite only those."""
    table = PartitionedTable(src.spark, target, ["year_month"])
    if table.exists():
        table.overwrite_partitions(_latest_summary(src, months))
    else:
        table.append(_sales_summary(src, src.orders))
    return table.read()


def _sales_summary(src: ShopSources, orders: DataFrame) -> DataFrame:
    return sales.rpt_sales_summary(orders, src.lines, src.stores, src.products, src.brands,
                                   src.categories)


def _latest_summary(src: ShopSources, months: int) -> DataFrame:
    """Summary rows of the latest months that have any, from the orders of those months.

    A month whose orders have no lines has no rows in the summary; earlier months
    are then read too, until enough have rows or no order is left out.
    """
    checkpoint_root(src.spark)
    placed = (src.orders.select(F.trunc("order_date", "month").alias("start")).distinct()
              .orderBy(F.col("start").desc()))
    take = months
    while True:
        starts = [row["start"] for row in placed.limit(take).collect()]
        whole = len(starts) < take or starts[-1] is None
        orders = src.orders if whole else src.orders.where(
            F.col("order_date") >= literal(dt.datetime.combine(starts[-1], dt.time())))
        summary = _sales_summary(src, orders).checkpoint()
        latest = (summary.select("year_month").distinct()
                  .orderBy(F.col("year_month").desc()).limit(months))
        if whole or latest.count() == months:
            return summary.join(F.broadcast(latest), "year_month")
        take *= 4


def merge_current_orders(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of staged order rows into current orders, keeping later versions.

    The merge is the latest version over stored and batch rows together, so
    it is idempotent (a replayed batch changes nothing) and independent of
    how the log was split into batches.  Rows come divided by ranges of orders, as they are stored.
    """
    cols = ["order_id", "customer_id", "order_status", "order_date", "required_date",
            "shipped_date", "store_id", "staff_id", "extracted_at"]
    rows = batch.select(*cols).withColumn("order_status", F.col("order_status").cast("int"))
    if stored is not None:
        rows = stored.select(*cols).withColumn("order_status",
                                               F.col("order_status").cast("int")) \
            .unionByName(rows)
    return (latest_version(rows.repartitionByRange("order_id"), "order_id", "extracted_at")
            .withColumn("order_status", F.col("order_status").cast("string")))


def current_orders_table(spark: SparkSession, target: str) -> PartedTable:
    """Stored current orders, in ranges of order ids: new orders touch the latest ones."""
    return PartedTable(spark, target, F.call_function("div", F.col("order_id"), F.lit(ORDERS_PER_PART)), gather=False)


def build_current_orders(src: ShopSources, target: str) -> DataFrame:
    """Merge the staged order log into the stored current-orders table."""
    table = current_orders_table(src.spark, target)
    table.update(src.order_log, merge_current_orders)
    stored = table.read()
    return merge_current_orders(None, src.order_log) if stored is None else stored
