"""Conformed dimensions: customers, products, stores, staff and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwise.functions import labels
from gearwise.functions.columns import full_name, literal
from gearwise.plans.sales import AS_OF, COST_RATIO, _catalogue

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_HORIZON_DAYS = 365


def dim_customers(customer_metrics: DataFrame) -> DataFrame:
    """Customer profile with region and lifetime value, from the per-customer order metrics.

    The postal code is left empty and the RFM segment is ``Unknown`` in this
    dimension; ``rfm_segments`` scores customers separately.
    """
    zero = F.lit(0)
    return customer_metrics.select(
        "customer_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "phone", "email", "city", "state",
        F.lit("").alias("zip_code"), F.lit("Unknown").alias("rfm_segment"),
        labels.region("state").alias("region"),
        F.coalesce("total_orders", zero).cast("bigint").alias("total_orders"),
        F.coalesce("total_amount", zero.cast("double")).alias("lifetime_value"),
        F.coalesce("avg_order_value", zero.cast("double")).alias("avg_order_value"),
        F.coalesce("order_frequency", zero).cast("bigint").alias("order_frequency"),
        F.coalesce("monetary_value", zero.cast("double")).alias("monetary_value"),
        "first_order_date", "last_order_date", "days_since_last_order")


def dim_products(products: DataFrame, brands: DataFrame, categories: DataFrame,
                 cost_ratio: float = COST_RATIO) -> DataFrame:
    """Catalogue with price tier, category group, age label and estimated cost."""
    P = F.col("list_price")
    return _catalogue(products, brands, categories).select(
        "product_id", "product_name", "brand_name", "category_name", "model_year", "list_price",
        labels.price_tier(P).alias("price_tier"),
        labels.product_category_group("category_name").alias("product_category_group"),
        labels.product_age_category("model_year").alias("product_age_category"),
        (P * cost_ratio).alias("estimated_cost_price"),
        (P * (1 - cost_ratio)).alias("estimated_margin"))


def dim_stores(stores: DataFrame) -> DataFrame:
    """Store with full address, region and store type; text is not trimmed."""
    address = F.concat("street", F.lit(", "), "city", F.lit(", "), "state", F.lit(" "),
                       "zip_code")
    return stores.select(
        "store_id", "store_name", "phone", "email", "street", "city", "state", "zip_code",
        address.alias("full_address"), labels.region("state").alias("region"),
        labels.store_type("store_name").alias("store_type"))


def dim_staff(staffs: DataFrame, stores: DataFrame) -> DataFrame:
    """Employee with direct manager and store location."""
    managers = staffs.select(F.col("staff_id").alias("manager_id"),
                             F.col("first_name").alias("manager_first_name"),
                             F.col("last_name").alias("manager_last_name"))
    return (staffs.join(managers, "manager_id", "left")
            .join(stores.select("store_id", "store_name", F.col("city").alias("store_city"),
                                F.col("state").alias("store_state")), "store_id", "left")
            .select("staff_id", "first_name", "last_name",
                    full_name("first_name", "last_name").alias("full_name"),
                    "email", "phone", "active", "manager_first_name", "manager_last_name",
                    full_name("manager_first_name", "manager_last_name")
                    .alias("manager_full_name"),
                    "store_name", "store_city", "store_state"))


def dim_time(spark: SparkSession, start: dt.date = CALENDAR_START, as_of: dt.date = AS_OF,
             horizon_days: int = CALENDAR_HORIZON_DAYS) -> DataFrame:
    """Daily calendar from ``start`` up to, but excluding, ``as_of`` plus the horizon.

    Day of week counts Monday as 1.  The fiscal quarter rule lists February
    twice; the first match (Q4) wins.
    """
    end = as_of + dt.timedelta(days=horizon_days)
    n_days = (end - start).days
    d = F.date_add(literal(start), F.col("id").cast("int"))
    days = spark.range(n_days).select(d.alias("date_key"))
    dow = F.weekday("date_key") + 1
    return days.select(
        "date_key",
        F.year("date_key").alias("year"), F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"), dow.alias("day_of_week"),
        F.dayofyear("date_key").alias("day_of_year"), F.quarter("date_key").alias("quarter"),
        F.date_format("date_key", "yyyy-MM").alias("year_month"),
        F.concat(F.year("date_key").cast("string"), F.lit("-Q"),
                 F.quarter("date_key").cast("string")).alias("year_quarter"),
        labels.day_type(dow).alias("day_type"),
        labels.is_weekend(dow).alias("is_weekend"),
        F.date_format("date_key", "MMMM").alias("month_name"),
        F.date_format("date_key", "EEEE").alias("day_name"),
        labels.season(F.month("date_key")).alias("season"),
        labels.fiscal_quarter(F.month("date_key")).alias("fiscal_quarter"))
