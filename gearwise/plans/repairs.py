"""Repair of order lines before they count as revenue; lines that can't be trusted are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwise.operators.joins import broadcast_if_small
from gearwise.sources.tables import VersionedTable


def repaired_order_lines(raw_items: DataFrame, raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """One row per different line, with its number of copies, a discount as a fraction, and all of its problems.

    A discount above 1 and up to 100 is a percentage.  Copies are counted before lines meet anything else, so repeating
    input rows changes only ``copies``.
    """
    columns = ["item_id", "order_id", "product_id", "quantity", "list_price", "discount", "extracted_at"]
    given = F.col("discount")
    lines = (raw_items.groupBy(*columns).agg(F.count("*").alias("copies"))
             .withColumn("same_number", F.count("*").over(Window.partitionBy("order_id", "item_id")))
             .withColumn("discount", F.when((given > 1) & (given <= 100), given / 100).otherwise(given)))
    orders = raw_orders.select("order_id").distinct().withColumn("known_order", F.lit(True))
    products = broadcast_if_small(raw_products.select("product_id").distinct()).withColumn("known_product", F.lit(True))
    problems = {
        "missing line number": F.col("item_id").isNull(),
        "repeated line number": F.col("item_id").isNotNull() & (F.col("same_number") > 1),
        "unknown order": F.col("known_order").isNull(),
        "unknown product": F.col("known_product").isNull(),
        "negative amount": (F.col("quantity") < 0) | (F.col("list_price") < 0),
        "bad discount": ~F.coalesce(F.col("discount").between(0, 1), F.lit(False)),
    }
    return (lines.join(products, "product_id", "left").join(orders, "order_id", "left")
            .select(*columns, "copies",
                    (F.col("quantity") * F.col("list_price") * (1 - F.col("discount"))).alias("net_amount"),
                    F.array_compact(F.array(*[F.when(applies, name) for name, applies in problems.items()])).alias("problems")))


def store_repaired_lines(lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Store accepted and quarantined lines as two tables in one pass; returns both.

    They lie in the folders ``quarantined=false`` and ``quarantined=true`` of the current version, and a reader sees
    both of one run.
    """
    table = VersionedTable(lines.sparkSession, target)
    marked = lines.withColumn("quarantined", F.size("problems") > 0)
    table.write(marked, ["quarantined"])
    stored = table.read(marked.schema)
    return tuple(stored.where(F.col("quarantined") == side).select(*lines.columns) for side in (False, True))
