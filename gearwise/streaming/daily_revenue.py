"""Store daily revenue maintained incrementally from the order and line streams.

Both extract streams are unioned into one event stream.  A stored table keeps, per
order, the latest version's store and day and the running line totals.  Each
micro-batch is merged into it, which reads and rewrites only the ranges of orders that
the batch touches.  A line that arrives before its order waits there and counts once
the order arrives; a later order version that moves the order to another store or day
moves its revenue with it.

For every order that a micro-batch touches, the result changes by minus its previous
(store, day) contribution and plus its new one.  These changes are summed per
(store, day) into a log partitioned by batch id; the result at any time is the sum of
the log.  A batch replayed after a restart starts from the orders as they were before
it and overwrites its own partition, so nothing is counted twice.

Money is kept in whole units of 1e-8 (exact for line amounts below 10^10).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwise.operators.orders import priced_lines
from gearwise.plans.order_state import ORDERS_PER_PART
from gearwise.sources.schemas import RAW_SCHEMAS
from gearwise.sources.staging import clean_order_items, clean_orders
from gearwise.sources.tables import PartedTable
from gearwise.streaming.orders import start

MONEY_UNITS = 100_000_000
STATE = ["o_ext", "store_id", "order_day", "items", "net_units", "n_lines"]


def order_events(raw_orders: DataFrame) -> DataFrame:
    o = clean_orders(raw_orders)
    return o.select(
        "order_id", F.unix_micros(F.col("extracted_at").cast("timestamp")).alias("o_ext"),
        "store_id", F.unix_date(F.to_date("order_date")).alias("order_day"),
        F.lit(0).cast("long").alias("items"), F.lit(0).cast("long").alias("net_units"),
        F.lit(0).cast("long").alias("n_lines"))


def line_events(raw_items: DataFrame) -> DataFrame:
    lines = priced_lines(clean_order_items(raw_items))
    return lines.select(
        "order_id", F.lit(None).cast("long").alias("o_ext"),
        F.lit(None).cast("long").alias("store_id"), F.lit(None).cast("int").alias("order_day"),
        F.col("quantity").cast("long").alias("items"),
        (F.col("net") * MONEY_UNITS).cast("long").alias("net_units"),
        F.lit(1).cast("long").alias("n_lines"))


def merge_order_events(stored: DataFrame | None, events: DataFrame) -> DataFrame:
    """Orders with the events added; what an order counted for before is kept beside what it counts for now."""
    rows = events.select("order_id", *STATE, F.lit(True).alias("touched"))
    if stored is not None:
        rows = stored.select("order_id", *STATE, F.lit(False).alias("touched")).unionByName(rows)
    counted = ~F.col("touched") & F.col("o_ext").isNotNull() & (F.col("n_lines") > 0)
    return rows.groupBy("order_id").agg(
        F.max("o_ext").alias("o_ext"), F.max_by("store_id", "o_ext").alias("store_id"),
        F.max_by("order_day", "o_ext").alias("order_day"),
        *[F.sum(name).alias(name) for name in ("items", "net_units", "n_lines")],
        F.max("touched").alias("touched"), F.max(counted).alias("counted"),
        *[F.max(F.when(counted, F.col(name))).alias(f"old_{name}") for name in ("store_id", "order_day", "items", "net_units")])


def revenue_changes(orders: DataFrame) -> DataFrame:
    """What the last events change per store and day: old contributions of the touched orders go, new ones come."""
    touched = orders.where("touched")
    gone = touched.where("counted").selectExpr(
        "old_store_id AS store_id", "old_order_day AS order_day", "-1L AS orders", "-old_items AS items", "-old_net_units AS net_units")
    come = touched.where("o_ext IS NOT NULL AND n_lines > 0").selectExpr(
        "store_id", "order_day", "1L AS orders", "items", "net_units")
    return gone.unionByName(come).groupBy("store_id", "order_day").agg(
        F.sum("orders").alias("orders"), F.sum("items").alias("items"),
        F.sum(F.col("net_units").cast("decimal(38,0)")).alias("net_units"))


def _merger(target: str, orders_per_part: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        orders = PartedTable(spark, f"{target}/orders", F.call_function("div", F.col("order_id"), F.lit(orders_per_part)))
        parts = orders.update(batch.where("order_id IS NOT NULL"), merge_order_events, batch_id)
        if parts:
            (revenue_changes(orders.read(parts)).withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{target}/changes"))
    return merge


def run_store_daily_revenue(spark: SparkSession, orders_path: str, items_path: str,
                            target: str, checkpoint: str,
                            files_per_batch: int | None = None, trigger: dict | None = None,
                            orders_per_part: int = ORDERS_PER_PART):
    """Consume the order and line files (all available now, by default) into ``target``, resumably."""
    def read(name, path):
        reader = spark.readStream.schema(RAW_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    events = (order_events(read("shop_orders", orders_path))
              .unionByName(line_events(read("shop_order_items", items_path))))
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_merger(target, orders_per_part))
              .queryName("store_daily_revenue"))
    return start(writer, trigger)


def read_store_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Current revenue per store and order day: the sum of all logged changes."""
    return (spark.read.parquet(f"{target}/changes")
            .groupBy("store_id", "order_day")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("items").cast("bigint").alias("items"),
                 F.sum("net_units").alias("net_units"))
            .where(F.col("orders") > 0)
            .select("store_id", F.date_from_unix_date("order_day").alias("order_day"),
                    "orders", "items",
                    (F.col("net_units").cast("decimal(38,0)") / MONEY_UNITS)
                    .cast("double").alias("net_revenue")))
