"""Shared order-level frames: current orders, priced lines and order totals.

Most metrics read the same three frames, so they are defined once here:

* ``current_orders``: the order extract is a log in which an order can appear
  several times (an early unshipped version and a later final one, plus exact
  repeats).  The current version of each order is the row with the latest
  ``extracted_at``.  It is computed with one hash aggregate on ``order_id``
  (``max_by`` per column), with no sort and no window.
  The status code stays an integer through the aggregate and becomes text
  afterwards, so every aggregation buffer is fixed-width.  Few orders have more
  than one version, so the log is divided by order first: its rows are a
  third smaller than buffers with a version for every column.
* ``priced_lines``: staged order lines with gross, discount and net amounts.
* ``order_totals``: lines reduced to order grain before they meet the order
  headers.  Because both frames are then hash-partitioned on ``order_id``, the
  join between them needs no further shuffle, and the order headers never meet
  the (larger) line table at line grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwise.functions.columns import discount_amount, gross_amount, net_amount

def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keep, per non-null ``key``, the row with the greatest ``version``.

    Rows tied on (key, version) must be identical copies, so each column can
    be taken with its own ``max_by``.  With fixed-width columns the buffers
    are fixed-width too and Spark runs this as a hash aggregate, with no sort.
    Rows that are already divided by ``key`` aren't shuffled again.
    """
    others = [c for c in df.columns if c not in (key, version)]
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max(version).alias(version),
                 *[F.max_by(c, version).alias(c) for c in others])
            .select(*df.columns))


def current_orders(staged_orders: DataFrame) -> DataFrame:
    """Latest version of every order from the staged order log."""
    as_code = staged_orders.withColumn("order_status", F.col("order_status").cast("int"))
    return (latest_version(as_code.repartition("order_id"), "order_id", "extracted_at")
            .withColumn("order_status", F.col("order_status").cast("string")))


def priced_lines(staged_items: DataFrame) -> DataFrame:
    """Staged lines with ``gross``, ``disc`` and ``net`` amounts; repeats all count."""
    return staged_items.select(
        "item_id", "order_id", "product_id", "quantity", "list_price", "discount",
        "extracted_at",
        gross_amount().alias("gross"),
        discount_amount().alias("disc"),
        net_amount().alias("net"))


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add the same amounts to lines with quantity, list_price and discount, for use after a shuffle."""
    return lines.withColumns({"gross": gross_amount(), "disc": discount_amount(), "net": net_amount()})


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order_id of the lines: line count, units and money sums."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("items"),
        F.sum("gross").alias("gross"),
        F.sum("disc").alias("disc"),
        F.sum("net").alias("net"))


def orders_with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Every current order with its line totals (null sums for lineless orders)."""
    return orders.join(totals, "order_id", "left")
