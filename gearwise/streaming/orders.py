"""Streaming maintenance of the current-orders table.

Each micro-batch of extracted order rows is merged into the stored table, which reads and
rewrites only the ranges of orders that the batch touches.  The latest version of an
order wins, so a batch replayed after a restart changes nothing.  Progress lives in the
checkpoint folder; a restarted query resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwise.plans.loads import current_orders_table, merge_current_orders
from gearwise.sources.schemas import RAW_SCHEMAS
from gearwise.sources.staging import clean_orders


def start(writer, trigger: dict | None):
    """Start a stream: drain what is available and wait (default), or run with ``trigger``.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``, for
    example ``{"processingTime": "1 minute"}``; the running query is returned.
    """
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None:
        query.awaitTermination()
    return query


def run_current_orders(spark: SparkSession, orders_path: str, table_path: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       trigger: dict | None = None):
    """Merge the order extract files (all available now, by default) into the stored table, resumably."""
    reader = spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current_orders_table(batch.sparkSession, table_path).update(batch, merge_current_orders)

    writer = (clean_orders(reader.parquet(orders_path)).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(merge)
              .queryName("current_orders"))
    return start(writer, trigger)


def read_current_orders(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest version of every order so far; None before the first one."""
    return current_orders_table(spark, table_path).read()
