"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Each table hashes vectors by where they fall along a few Gaussian directions, cut
into cells.  A query visits its own bucket and then buckets a cell away in some
directions, in the order of how likely a near vector is to lie there.  It stops when
its estimated chance of meeting such a vector in any table is high enough.  The
candidates of all tables are ranked by their exact inner product.

Vectors are hashed in bands of similar length, each scaled by its own longest vector,
so a few long ones don't push the others together.  Queries that meet too few vectors
are compared with all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from math import erf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwise.llm.words import columns_of
from gearwise.session import checkpoint_root

TABLES, DIRECTIONS, CELL = 2, 5, 2.0
#: The distance at which a neighbour should still be found, for vectors of length 1, and the chance of that.
RADIUS, CHANCE = 1.2, 0.97
#: A bucket's vectors are compared in blocks of about 1 / this share of the table's first million.
BLOCK_ROWS = 1_000_000

_OFFSETS = np.array(list(itertools.product((0, -1, 1), repeat=DIRECTIONS)))
_cdf = np.vectorize(lambda z: 0.5 * (1 + erf(z / 2**0.5)), otypes=[float])


def _directions(table: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng([11, table])
    return draw.normal(size=(size, DIRECTIONS)), draw.uniform(0, CELL, DIRECTIONS)


def _key(table: int, cells: np.ndarray) -> np.ndarray:
    return ((cells + 512) << (10 * np.arange(DIRECTIONS))).sum(axis=-1) * TABLES + table


def lengthened(vectors: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """Scaled to length 1 by one more component, so that nearer means a larger inner product in a band."""
    scaled = vectors / longest[:, None]
    return np.column_stack([scaled, np.sqrt(np.clip(1 - (scaled**2).sum(axis=1), 0, None))])


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The bucket of each vector in each table."""
    keys = []
    for table in range(TABLES):
        a, b = _directions(table, vectors.shape[1])
        keys.append(_key(table, np.floor((vectors @ a + b) / CELL).astype(np.int64)))
    return np.stack(keys, axis=1)


def probes(query: np.ndarray) -> np.ndarray:
    """Buckets to visit for a query of length 1, likeliest first within each table."""
    keys = []
    for table in range(TABLES):
        a, b = _directions(table, len(query))
        place = (query @ a + b) / CELL
        cell = np.floor(place)
        edges = (np.arange(-1, 3)[:, None] - (place - cell)) * CELL / RADIUS
        chance = np.diff(_cdf(edges), axis=0)  # of a cell before, the same cell, a cell after
        each = np.prod(chance[_OFFSETS + 1, np.arange(DIRECTIONS)], axis=1)
        order = np.argsort(-each, kind="stable")
        enough = np.searchsorted(np.cumsum(each[order]), 1 - (1 - CHANCE) ** (1 / TABLES)) + 1
        keys.append(_key(table, cell.astype(np.int64) + _OFFSETS[order[:enough]]))
    return np.concatenate(keys)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` nearest vectors found: (query_id, rank, id, score), score an inner product.

    ``queries`` are rows of ``vectors``; a query isn't its own neighbour.  Ties go to
    the smaller id.  Vectors that are null, zero, of another length than the
    table's most frequent one, or that hold null or non-finite components take no
    part.  Equal vectors are searched once and share the result.
    """
    checkpoint_root(vectors.sparkSession)

    def valid(rows: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        fine = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        return (rows.select(F.col(id_col).cast("long").alias("id"), F.transform(v, lambda x: x + 0.0).alias("v"))
                .where(F.col("id").isNotNull() & fine & F.exists("v", lambda x: x != 0)))

    table = valid(vectors)
    sizes = table.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes.size if sizes else 0
    table = table.where(F.size("v") == size)
    blocks = max(1, -(-table.count() // BLOCK_ROWS))

    first = table.groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("n")).checkpoint()
    copies = first.where("n > 1")
    some_copies = (table.join(copies.select("v", "first"), "v")
                   .withColumn("place", F.row_number().over(Window.partitionBy("first").orderBy("id")))
                   .where(F.col("place") <= k + 1).select("first", "id"))
    asked = (valid(queries).where(F.size("v") == size).join(first.select("v", "first"), "v").select("id", "first").checkpoint())

    largest = F.array_max(F.transform("v", F.abs))
    length = largest * F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + (x / largest) * (x / largest)))
    banded = (first.select(F.col("first").alias("id"), "v", length.alias("length"))
              .withColumn("band", F.floor(F.log2("length") + 0.5)))
    longest = {row.band: row.longest for row in banded.groupBy("band").agg(F.max("length").alias("longest")).collect()}
    index = (banded.select("id", "v", "band")
             .mapInArrow(lambda batches: _indexed(batches, longest), "bucket long, id long, v array<double>, band long"))
    searched = (first.join(asked.select("first").distinct(), "first", "left_semi")
                .select(F.col("first").alias("id"), "v").checkpoint())
    found = _compare(searched.mapInArrow(_visits, "bucket long, id long, v array<double>"), index, k + 1, blocks).checkpoint()
    enough = found.groupBy("query").count().where(F.col("count") > k)
    few = searched.join(enough.select(F.col("query").alias("id")), "id", "left_anti")
    everything = first.select(F.lit(-1).cast("long").alias("bucket"), F.col("first").alias("id"), "v",
                              F.lit(0).cast("long").alias("band"))
    found = (found.join(enough, "query", "left_semi")
             .unionByName(_compare(few.withColumn("bucket", F.lit(-1).cast("long")), everything, k + 1, blocks)))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).drop("place")
    with_copies = (found.join(some_copies, "first", "left").select("query", F.coalesce("id", "first").alias("found"), "score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (asked.select(F.col("id").alias("query_id"), F.col("first").alias("query")).join(with_copies, "query")
            .where("found != query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(id_col), "score"))


def _compare(visits: DataFrame, index: DataFrame, k: int, blocks: int) -> DataFrame:
    """The k best vectors, and their ties, of each bucket that a query visits, in whatever band."""
    parts = F.broadcast(index.select("band", "bucket").distinct().withColumn("blocks", F.lit(blocks)))
    index = index.join(parts, ["band", "bucket"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    visits = (visits.join(parts, "bucket")
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))))
    keys = ["band", "bucket", "block"]
    asked, known = (rows.select(F.col("id").alias("id"), F.col("v").alias("v"),
                                *(F.col(key).cast("long").alias(f"{side}_{key}") for key in keys))
                    for side, rows in (("asked", visits), ("known", index)))
    return (asked.groupBy(*asked.columns[2:]).cogroup(known.groupBy(*known.columns[2:]))
            .applyInPandas(lambda q, x: _best(q, x, k), "query long, first long, score double")
            .groupBy("query", "first").agg(F.max("score").alias("score")))


def _indexed(batches: Iterator[pa.RecordBatch], longest: dict[int, float]) -> Iterator[pa.RecordBatch]:
    for ids, vectors, bands in columns_of(batches):
        rows = _rows(ids, vectors, buckets(lengthened(np.array(vectors), np.array([longest[band] for band in bands]))))
        yield rows.append_column("band", pa.array(np.repeat(np.array(bands, np.int64), TABLES)))


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, vectors in columns_of(batches, 200):
        x = np.array(vectors)
        x = np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))])
        yield _rows(ids, vectors, [probes(row) for row in x])


def _rows(ids: list, vectors: list, keys: list | np.ndarray) -> pa.RecordBatch:
    times = [len(each) for each in keys]
    at = pa.array(np.repeat(np.arange(len(ids)), times))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(list(keys))), pa.array(ids, pa.int64()).take(at),
                                       pa.array(vectors, pa.list_(pa.float64())).take(at)], ["bucket", "id", "v"])


def _best(queries: pd.DataFrame, index: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of a bucket, and their ties, for each query that visits it, a few queries at a time."""
    parts = [pd.DataFrame({"query": np.empty(0, np.int64), "first": np.empty(0, np.int64), "score": np.empty(0)})]
    if len(queries) and len(index):
        x, ids = np.stack(index["v"].to_numpy()), index["id"].to_numpy()
        for start in range(0, len(queries), 64):
            part = queries.iloc[start:start + 64]
            scores = np.stack(part["v"].to_numpy()) @ x.T
            least = np.partition(scores, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
            row, column = np.nonzero(scores >= least)
            parts.append(pd.DataFrame({"query": part["id"].to_numpy()[row], "first": ids[column],
                                       "score": scores[row, column]}))
    return pd.concat(parts[1:] or parts, ignore_index=True)
