"""Bounded samples of labelled texts, for fitting a classifier on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: With more labels than this, a column hardly holds classes.
MOST_LABELS = 1000


def labelled_sample(texts: DataFrame, rows: int, longest: int) -> list[tuple[str, object]]:
    """At most ``rows`` pairs (text, label) of each label of a table with the columns id, text and label.

    Rows are drawn by a hash of their id, so the choice depends neither on their
    order nor on partitions.  Null texts and labels don't count.  Of a longer text
    the sample has ``longest`` characters, from a place that the hash names too.
    """
    rank = F.xxhash64("id")
    known = texts.where("text is not null and label is not null")
    labels = [row.label for row in known.select("label").distinct().limit(MOST_LABELS + 1).collect()]
    if len(labels) > MOST_LABELS:
        raise ValueError(f"a classifier takes at most {MOST_LABELS} labels")
    chosen = None
    for label in sorted(labels):
        drawn = known.where(F.col("label") == F.lit(label)).select("id").orderBy(rank, "id").limit(rows)
        chosen = drawn if chosen is None else chosen.unionByName(drawn)
    if chosen is None:
        return []
    start = F.pmod(rank, F.greatest(F.length("text") - longest, F.lit(0)) + 1).cast("int") + 1
    found = (known.join(F.broadcast(chosen.distinct()), "id", "left_semi")
             .select("id", F.substring(F.col("text"), start, F.lit(longest)).alias("text"), "label"))
    return [(row.text, row.label) for row in sorted(found.collect(), key=lambda row: (row.id, row.text))]
