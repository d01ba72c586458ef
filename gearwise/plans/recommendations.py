"""Products that a customer hasn't bought yet, ranked by what all customers bought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwise.functions.columns import literal
from gearwise.llm.stored import stored
from gearwise.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from gearwise.plans.baskets import companion_products

#: Accounts that many walk-in customers share.
SHARED_ACCOUNTS = (1, 2, 3)
#: Companions of each bought product that compete with the best sellers.
COMPANIONS = 20
#: Baskets without a pattern that each product is taken to have had besides its own, so that few baskets prove little.
DOUBT = 50
#: Customers whose candidates one task ranks; each has some hundred.
CUSTOMERS_PER_TASK = 20_000


def product_recommendations(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame,
                            before: dt.datetime, top: int = 10,
                            shared_accounts: tuple[int, ...] = SHARED_ACCOUNTS) -> DataFrame:
    """The ``top`` products for each customer with a purchase ``before`` a time, by orders placed until then.

    A product scores its share of buyers among all customers, plus how much more often than
    usual it shares an order with what the customer bought, on average over those purchases.
    The best sellers that are new to the customer fill up the list, so it is only shorter
    where fewer products are left.  Ties go to the smaller product_id.

    Purchases are stored as one row per customer.  All candidates of a customer are made and
    ranked where that row is, so they are never shuffled.
    """
    placed = orders.where(F.col("order_date") < literal(before)).select("order_id", "customer_id")
    bought = (items.select("order_id", "product_id").join(products.select("product_id"), "product_id", "left_semi")
              .join(placed, "order_id").select("customer_id", "product_id").distinct()
              .join(customers.select("customer_id").distinct(), "customer_id", "left_semi"))
    purchases = stored(bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("own")), "purchases")
    people = purchases.count()
    buyers = (products.select("product_id").distinct()
              .join(purchases.select(F.explode("own").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("buyers")),
                    "product_id", "left")
              .select("product_id", F.coalesce(F.try_divide("buyers", F.lit(people)), F.lit(0.0)).alias("share")))
    # The catalogue as one row: a customer reads only as many best sellers as they can have bought, plus the list's length.
    sellers = buyers.agg(F.transform(F.array_sort(F.collect_list(F.struct((-F.col("share")).alias("order"), "product_id"))),
                                     lambda p: p.product_id).alias("sellers"))

    served = (purchases.where(~F.col("customer_id").isin(*shared_accounts))
              .repartition(people // CUSTOMERS_PER_TASK + 1, "customer_id"))
    best = (served.crossJoin(F.broadcast(sellers))
            .select("customer_id", F.explode(F.array_except(F.slice("sellers", F.lit(1), F.size("own") + top), "own")).alias("product_id"),
                    F.lit(0.0).alias("lift")))

    companions = companion_products(placed, items, products, COMPANIONS)
    usual = F.col("confidence") / F.col("lift")
    baskets = F.col("orders_together") / F.col("confidence")
    pull = companions.select("product_id", "companion_id", ((F.col("confidence") - usual) * baskets / (baskets + DOUBT)).alias("pull"))
    pull = pull.where("pull > 0")
    if products.limit(BROADCAST_MAX_ROWS // COMPANIONS + 1).count() <= BROADCAST_MAX_ROWS // COMPANIONS:
        pull = F.broadcast(pull)
    related = (served.select("customer_id", "own", F.explode("own").alias("product_id")).join(pull, "product_id")
               .where(~F.array_contains("own", F.col("companion_id")))
               .groupBy("customer_id", F.col("companion_id").alias("product_id"), F.size("own").alias("products"))
               .agg(F.sum("pull").alias("pull"))
               .select("customer_id", "product_id", (F.col("pull") / F.col("products")).alias("lift")))

    rank = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return (best.unionByName(related).groupBy("customer_id", "product_id").agg(F.max("lift").alias("lift"))
            .join(broadcast_if_small(buyers), "product_id")
            .select("customer_id", "product_id", F.round(F.col("share") + F.col("lift"), 12).alias("score"))
            .withColumn("recommendation_rank", F.row_number().over(rank)).where(F.col("recommendation_rank") <= top)
            .select("customer_id", "recommendation_rank", "product_id", "score"))
