"""People behind customer accounts: accounts that share an email, or a phone and a last name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwise.functions.columns import money
from gearwise.operators.components import connected_components
from gearwise.session import checkpoint_root

#: White space of any kind at either end of a text, separators between records included.
_EDGES = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def comparable(text: Column) -> Column:
    """A text in lower case without white space around it; null if nothing is left or it only says NULL."""
    bare = F.regexp_replace(F.lower(text), _EDGES, "")
    return F.when(~bare.isin("", "null"), bare)


def account_links(customers: DataFrame) -> DataFrame:
    """Pairs (a, b) that tie each account to the smallest one with the same email, or the same phone and last name.

    So a detail that many accounts share gives one link for each of them, not one for each pair.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    email, phone, name = comparable(F.col("email")), F.when(digits != "", digits), comparable(F.col("last_name"))
    details = (customers.select(F.col("customer_id").alias("b"), F.explode(F.array(
                   F.when(email.isNotNull(), F.struct(email.alias("first"), F.lit("").alias("second"))),
                   F.when(phone.isNotNull() & name.isNotNull(), F.struct(phone.alias("first"), name.alias("second"))))).alias("detail"))
               .where("detail is not null").distinct())
    smallest = details.groupBy("detail").agg(F.min("b").alias("a"), F.count("*").alias("accounts")).where("accounts > 1")
    return details.join(smallest, "detail").where("a != b").select("a", "b")


def customer_identities(customers: DataFrame, orders: DataFrame, totals: DataFrame) -> DataFrame:
    """One row for each person: all accounts tied by links, directly or through others, with their orders and revenue.

    Rows without an account's id are left out, and repeated rows of an account count once.
    Orders of accounts that aren't in ``customers`` belong to nobody.
    """
    checkpoint_root(customers.sparkSession)
    people = connected_components(account_links(customers)).toDF("customer_id", "person_id")
    sales = (orders.select("order_id", "customer_id", "order_date").join(totals.select("order_id", "net"), "order_id", "left")
             .groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("net").alias("net"),
                                         F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    return (customers.select("customer_id").where("customer_id is not null").distinct()
            .join(people, "customer_id", "left").join(sales, "customer_id", "left")
            .groupBy(F.coalesce("person_id", "customer_id").alias("person_id"))
            .agg(F.array_sort(F.collect_list("customer_id")).alias("account_ids"),
                 F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
                 F.coalesce(money(F.sum("net")), F.lit(0.0)).alias("lifetime_value"),
                 F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date")))
