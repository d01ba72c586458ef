"""What is bought together: products of one order, whatever the quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwise.llm.stored import stored

#: Products of a basket that one task pairs with the rest of it.
SLICE = 16


def companion_products(order_log: DataFrame, items: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products that most often share an order with each product.

    Equal baskets are counted and stored before any pair is made, so the work follows the number of different baskets.
    A large basket is cut into slices that different tasks pair with the whole; a basket never
    holds more than the catalogue.  Ties go to the companion in fewer baskets, then to the smaller id.
    """
    sold = (items.select("order_id", "product_id").distinct()
            .join(products.select("product_id"), "product_id", "left_semi")
            .join(order_log.select("order_id").distinct(), "order_id", "left_semi"))
    baskets = stored(sold.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
                     .groupBy("basket").agg(F.count("*").alias("orders")), "baskets")
    slices = (baskets.where(F.size("basket") > 1)
              .select("basket", "orders", F.explode(F.sequence(F.lit(1), F.size("basket"), F.lit(SLICE))).alias("start"))
              .repartition("basket", "start"))
    pairs = (slices.select("basket", "orders", F.explode(F.slice("basket", F.col("start"), F.lit(SLICE))).alias("a"))
             .select("orders", "a", F.explode(F.filter("basket", lambda b: b > F.col("a"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("orders").alias("orders_together")))
    both_ways = pairs.select("orders_together", F.inline(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))))

    per_product = (baskets.select("orders", F.explode("basket").alias("product_id"))
                   .groupBy("product_id").agg(F.sum("orders").alias("baskets"))
                   .join(products.select("product_id", "product_name"), "product_id"))
    companions = per_product.select(F.col("product_id").alias("companion_id"), F.col("baskets").alias("companion_baskets"),
                                    F.col("product_name").alias("companion_name"))
    best = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "companion_baskets", "companion_id")
    confidence = F.col("orders_together") / F.col("baskets")
    return (both_ways.join(companions, "companion_id")
            .withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= top)
            .join(per_product, "product_id")
            .crossJoin(F.broadcast(baskets.agg(F.sum("orders").alias("all_baskets"))))
            .select("product_id", "companion_rank", "product_name", "companion_id", "companion_name", "orders_together",
                    confidence.alias("confidence"),
                    (confidence / (F.col("companion_baskets") / F.col("all_baskets"))).alias("lift")))
