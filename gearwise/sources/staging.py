"""Staging: typed, null-key-filtered views of the raw extracts.

Staging never trims, re-cases, deduplicates or merges: repeated rows, repeated
keys and dirty values all pass through so later checks can see them.  Optional
text fields that must become dates or integers are parsed strictly and give
null when the text is not exactly in the expected layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwise.functions.columns import parse_integer_text, parse_iso_date


def clean_brands(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("brand_id").cast("bigint"), F.col("brand_name").cast("string"))


def clean_categories(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("category_id").isNotNull())
            .select(F.col("category_id").cast("bigint"), F.col("category_name").cast("string")))


def clean_customers(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("customer_id").isNotNull())
            .select(F.col("customer_id").cast("bigint"),
                    *[F.col(c).cast("string") for c in
                      ("first_name", "last_name", "email", "phone", "city", "state",
                       "street", "zip_code")]))


def clean_products(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("product_id").isNotNull())
            .select(F.col("product_id").cast("bigint"), F.col("brand_id").cast("bigint"),
                    F.col("category_id").cast("bigint"),
                    F.col("product_name").cast("string"),
                    F.col("model_year").cast("int"), F.col("list_price").cast("double")))


def clean_staffs(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("staff_id").isNotNull())
            .select(F.col("staff_id").cast("bigint"), F.col("store_id").cast("bigint"),
                    parse_integer_text("manager_id").alias("manager_id"),
                    F.col("first_name").cast("string"), F.col("last_name").cast("string"),
                    F.col("email").cast("string"), F.col("phone").cast("string"),
                    F.col("active").cast("tinyint")))


def clean_stocks(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("store_id").cast("bigint"), F.col("product_id").cast("bigint"),
                      F.col("quantity").cast("int"))


def clean_stores(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("store_id").isNotNull())
            .select(F.col("store_id").cast("bigint"),
                    *[F.col(c).cast("string") for c in
                      ("store_name", "city", "state", "street", "zip_code", "phone", "email")]))


def clean_orders(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("order_id").isNotNull())
            .select(F.col("order_id").cast("bigint"), F.col("customer_id").cast("bigint"),
                    F.col("staff_id").cast("bigint"), F.col("store_id").cast("bigint"),
                    F.col("order_status").cast("string"),
                    F.col("order_date").cast("timestamp_ntz"),
                    parse_iso_date("required_date").alias("required_date"),
                    parse_iso_date("shipped_date").alias("shipped_date"),
                    F.col("extracted_at").cast("timestamp_ntz")))


def clean_order_items(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("item_id").isNotNull())
            .select(F.col("item_id").cast("bigint"), F.col("order_id").cast("bigint"),
                    F.col("product_id").cast("bigint"), F.col("discount").cast("double"),
                    F.col("quantity").cast("int"), F.col("list_price").cast("double"),
                    F.col("extracted_at").cast("timestamp_ntz")))


# Staging rule per source, and the key whose null rows it drops (None keeps all).
STAGING_RULES = {
    "shop_brands": (clean_brands, None),
    "shop_categories": (clean_categories, "category_id"),
    "shop_stores": (clean_stores, "store_id"),
    "shop_staffs": (clean_staffs, "staff_id"),
    "shop_products": (clean_products, "product_id"),
    "shop_stocks": (clean_stocks, None),
    "shop_customers": (clean_customers, "customer_id"),
    "shop_orders": (clean_orders, "order_id"),
    "shop_order_items": (clean_order_items, "item_id"),
}
