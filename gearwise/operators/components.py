"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has the integer columns a and b; self-links, repeats and nulls have
    no effect.  Returns (node, component) for the nodes that have a link.  Each
    round ties every node to the smallest of its neighbours, first the larger and
    then the smaller ones, so that chains shorten to stars in a few rounds.  A
    checkpoint ends each round, and a node's neighbours are never gathered.
    """
    stars = (links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.least("a", "m").alias("a"), "b").distinct())
        least = larger.groupBy("b").agg(F.min("a").alias("m"))
        smaller = larger.join(least, "b")
        stars = (smaller.where("a != m").select(F.col("m").alias("a"), F.col("a").alias("b"))
                 .unionByName(least.select(F.col("m").alias("a"), "b")).distinct().checkpoint())
    return (stars.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .unionByName(stars.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
