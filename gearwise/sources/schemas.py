"""Declared schemas of the nine raw source extracts.

Reading with a declared schema (rather than inferring one) keeps every run on
the same types and lets the Parquet scan prune columns from the start.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "shop_brands": _schema(("brand_id", LongType()), ("brand_name", StringType())),
    "shop_categories": _schema(("category_id", LongType()), ("category_name", StringType())),
    "shop_stores": _schema(
        ("store_id", LongType()), ("store_name", StringType()), ("phone", StringType()),
        ("email", StringType()), ("street", StringType()), ("city", StringType()),
        ("state", StringType()), ("zip_code", StringType())),
    "shop_staffs": _schema(
        ("staff_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("email", StringType()), ("phone", StringType()), ("active", IntegerType()),
        ("store_id", LongType()), ("manager_id", StringType())),
    "shop_products": _schema(
        ("product_id", LongType()), ("product_name", StringType()), ("brand_id", LongType()),
        ("category_id", LongType()), ("model_year", IntegerType()), ("list_price", DoubleType())),
    "shop_stocks": _schema(
        ("store_id", LongType()), ("product_id", LongType()), ("quantity", IntegerType())),
    "shop_customers": _schema(
        ("customer_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("phone", StringType()), ("email", StringType()), ("street", StringType()),
        ("city", StringType()), ("state", StringType()), ("zip_code", StringType())),
    "shop_orders": _schema(
        ("order_id", LongType()), ("customer_id", LongType()), ("order_status", IntegerType()),
        ("order_date", TimestampNTZType()), ("required_date", StringType()),
        ("shipped_date", StringType()), ("store_id", LongType()), ("staff_id", LongType()),
        ("extracted_at", TimestampNTZType())),
    "shop_order_items": _schema(
        ("item_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
        ("quantity", IntegerType()), ("list_price", DoubleType()), ("discount", DoubleType()),
        ("extracted_at", TimestampNTZType())),
}

SOURCE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)
