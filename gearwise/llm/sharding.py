"""Contiguous shards of nearly equal byte size.

Rows are split into ranges of their order.  The byte totals of these ranges, summed up
in order, tell each range where it starts; a running sum inside each range then gives
every row its place in one global sequence of bytes, which is cut into equal parts.  No
task sees more than one range, and only the totals come together in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearwise.llm.stored import stored


def balanced_shards(rows: DataFrame, shards: int, size: Column, order_by: list[str]) -> DataFrame:
    """Give each row a ``shard`` from 0 and its ``slot`` there, from 0 without gaps.

    Shards follow the order of the columns ``order_by`` (nulls first), so each holds one
    range of it, and a row lies where its middle byte falls: a shard differs from the
    equal share by the size of one row at most.  Rows with equal order columns lie side by
    side, in an order that can differ between runs.  A null size counts as 0; if all sizes are
    0, everything lies in shard 0.  Shards can be empty where single rows are larger than a
    share.  All columns of the rows are kept, but for earlier ones named shard and slot; they
    travel along, so leave out long texts and join them later by id.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    slim = stored(rows.select(F.struct(*kept).alias("row"), F.struct(*order_by).alias("key"),
                              F.coalesce(size, F.lit(0)).cast("long").alias("size")), "shard-sizes")
    ranges = stored(slim.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "shard-ranges")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    share = ranges.agg((F.sum("size") / shards).alias("share"))

    inside = Window.partitionBy("part").orderBy("key")
    upto = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("bytes_before") + upto - F.col("size") / 2
    shard = F.least(F.coalesce(F.floor(F.try_divide(middle, F.col("share"))), F.lit(0)), F.lit(shards - 1)).cast("int")
    placed = (ranges.join(F.broadcast(starts), "part").crossJoin(F.broadcast(share))
              .select("row", shard.alias("shard"), (F.col("rows_before") + F.row_number().over(inside)).alias("place")))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows that have a shard and a slot as one folder for each shard, in order of their slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
