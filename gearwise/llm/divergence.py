"""How the word use of each source differs from the other sources of its language.

Texts are split at white space into chunks, such as ``word,``.  Each document's chunks are
counted, and summed up by language and source before they leave the task.  Every
chunk is then broken into terms once, however often it occurs, and its terms are joined back
to the counts.  That gives exact occurrences.  A term's documents lie between the most that
one of its chunks has and the sum over its chunks; only where the least number lies between
them, the lists of documents that rare chunks carry are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearwise.llm.stored import stored
from gearwise.llm.words import columns_of, lower_words

#: Characters between terms: all of ASCII but its letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000
_GROUP = ["lang", "source"]
#: A chunk's documents and occurrences in a block of documents; ``rare`` lists the documents if they are few.
CHUNKS = "lang string, chunk string, docs long, sources array<string>, times array<long>, block long, rare array<int>"


def source_divergence(docs: DataFrame, least_docs: int = 30, prior: int = 5, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by the shares of their terms.

    ``docs`` has text, lang and source (nulls are ''); other columns are ignored.  Terms are runs of letters
    and non-ASCII characters, with A-Z in lower case; each language keeps those in at least ``least_docs`` of its
    documents.  A term's share in a group is 1 + floor(10^9 * (count + prior) / (all + prior * terms)).

    Returns rows (lang, source, part, item, value, rank), ranked by value, then item.  Part ``pair`` has every other source
    of the language, with the sum of differences between the two sources' shares; part ``term`` has
    the ``top_terms`` terms of the source that lie furthest above their share in the language.
    """
    docs = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in _GROUP])
    chunks = stored(docs.mapInArrow(lambda batches: _count_chunks(batches, least_docs), CHUNKS), "chunks")
    kept, kept_chunks = frequent_terms(chunks, least_docs)
    counts = stored(chunks.select("lang", "chunk", "sources", "times").join(kept_chunks, ["lang", "chunk"])
                    .select("lang", "term", "n", F.explode(F.arrays_zip("sources", "times")).alias("part"))
                    .groupBy("lang", F.col("part.sources").alias("source"), "term").agg(F.sum(F.col("part.times") * F.col("n")).alias("n")),
                    "term-counts")

    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    sizes = counts.groupBy(*_GROUP).agg(F.sum("n").alias("size"))
    groups = (docs.select(*_GROUP).distinct().join(sizes, _GROUP, "left").join(vocabulary, "lang", "left")
              .na.fill(0, ["size", "terms"])
              .withColumn("unseen", _share(F.lit(0), prior))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    groups = stored(groups, "groups")
    shares = counts.join(groups, _GROUP).select(*_GROUP, "place", "term", _share(F.col("n"), prior).alias("share"))
    whole = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
             .join(groups.groupBy("lang").agg(F.sum("size").alias("size"), F.max("terms").alias("terms")), "lang")
             .select("lang", "term", _share(F.col("n"), prior).alias("usual")))
    above = (shares.join(whole, ["lang", "term"]).where("share > usual")
             .select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")))
    pairs = _pairs(shares, groups).select(*_GROUP, F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy(*_GROUP).orderBy(F.col("value").desc(), "item")
    rank = F.row_number().over(order)
    return (above.withColumn("rank", rank).where(F.col("rank") <= top_terms)
            .unionByName(pairs.withColumn("rank", rank)))


def _share(n: Column, prior: int) -> Column:
    """The share of a term seen n times, in whole billionths; exact for counts of any size."""
    below = F.col("size") + prior * F.col("terms")
    fits = n < 2**63 // SCALE - prior
    small = F.call_function("div", SCALE * (F.when(fits, n).otherwise(0).cast("long") + prior), below)
    large = F.call_function("div", SCALE * (n.cast("decimal(27,0)") + prior), below.cast("decimal(27,0)"))
    return F.when(F.col("terms") == 0, 0).when(fits, 1 + small).otherwise(1 + large)


def chunk_terms(chunks: DataFrame) -> DataFrame:
    """The terms of each distinct chunk: (chunk, term, n), with the chunk's documents by language in ``langs``.

    ``chunks`` can have many rows for a chunk, which all meet in one partition; each is split into terms once.
    """
    distinct = (chunks.select("lang", "chunk", "docs").repartition("chunk").groupBy("chunk", "lang").agg(F.sum("docs").alias("docs"))
                .groupBy("chunk").agg(F.collect_list(F.struct("lang", "docs")).alias("langs")))
    found = distinct.withColumn("terms", F.filter(F.split("chunk", SEPARATORS), lambda term: term != ""))
    return (found.select("chunk", "langs", "terms", F.explode(F.array_distinct("terms")).alias("term"))
            .select("chunk", "langs", "term", F.when(F.size("terms") == 1, 1).otherwise(
                F.size(F.filter("terms", lambda term: term == F.col("term")))).alias("n")))


def frequent_terms(chunks: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """The (lang, term) in at least ``least_docs`` documents, and the (lang, chunk, term, n) of the chunks they occur in.

    Documents are merged only for the few terms whose bounds leave it open, so long lists stay where they are.
    """
    terms = stored(chunk_terms(chunks), "chunk-terms").select("chunk", "term", "n", F.inline("langs"))
    bounds = stored(terms.groupBy("lang", "term").agg(F.max("docs").alias("least"), F.sum("docs").alias("most"))
                    .where(F.col("most") >= least_docs).select("lang", "term", (F.col("least") < least_docs).alias("open")), "term-bounds")
    undecided = stored(terms.join(bounds.where("open"), ["lang", "term"]).select("lang", "chunk", "term"), "open-chunks")
    merged = (chunks.select("lang", "chunk", "block", "rare").join(undecided, ["lang", "chunk"])
              .select("lang", "term", "block", F.explode("rare").alias("doc")).groupBy("lang", "term")
              .agg(F.countDistinct("block", "doc").alias("docs")).where(F.col("docs") >= least_docs))
    kept = stored(bounds.where("not open").select("lang", "term").unionByName(merged.select("lang", "term")), "kept-terms")
    return kept, stored(terms.join(kept, ["lang", "term"]).select("lang", "chunk", "term", "n"), "kept-chunks")


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources of a language, the sum of differences between their shares: (lang, source, item, value).

    Terms are spread over tasks.  A task holds a table of all pairs of sources, as the result does.
    """
    unseen: dict[str, np.ndarray] = {row["lang"]: np.array(row["unseen"], np.int64) for row in
                                     groups.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "unseen"))),
                                                                            lambda group: group["unseen"]).alias("unseen")).collect()}
    by_term = shares.groupBy("lang", "term").agg(F.collect_list("place").alias("places"), F.collect_list("share").alias("shares"))
    sums = (by_term.drop("term").mapInArrow(lambda batches: _differences(batches, unseen), "lang string, place int, other int, value long")
            .groupBy("lang", "place", "other").agg(F.sum("value").alias("value")))
    one = groups.select("lang", "source", "place")
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    return (one.join(other, "lang").where("place != other").join(sums, ["lang", "place", "other"], "left")
            .select(*_GROUP, "item", F.coalesce("value", F.lit(0)).alias("value")))


def _differences(batches: Iterator[pa.RecordBatch], unseen: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    sums = {lang: np.zeros((len(usual), len(usual)), np.int64) for lang, usual in unseen.items()}
    for langs, places, shares in columns_of(batches, 1000):
        by_lang = defaultdict(list)
        for lang, *term in zip(langs, places, shares):
            by_lang[lang].append(term)
        for lang, terms in by_lang.items():
            table = np.tile(unseen[lang], (len(terms), 1))
            for row, (at, values) in zip(table, terms):
                row[at] = values
            for place in range(table.shape[1]):
                sums[lang][place] += np.abs(table - table[:, place:place + 1]).sum(0)
    for lang, table in sums.items():
        place, other = np.nonzero(table)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(place), pa.string()), pa.array(place.astype(np.int32)), pa.array(other.astype(np.int32)),
             pa.array(table[place, other])], ["lang", "place", "other", "value"])


def _count_chunks(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Count the chunks of each document and sum them up, a block of documents at a time."""
    blocks = count(TaskContext.get().partitionId() << 32)
    block = _Block()
    for columns in columns_of(batches):
        for text, lang, source in zip(*columns):
            block.add(lower_words(text), lang, source)
        if block.size > 4_000_000:
            yield from block.counted(next(blocks), least_docs)
            block = _Block()
    if block.size:
        yield from block.counted(next(blocks), least_docs)


class _Block:
    """Chunks of some documents, each chunk of a language as a number."""

    def __init__(self):
        numbers = count()
        self.chunks: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(numbers.__next__))
        self.sources: dict[str, int] = defaultdict(count().__next__)
        self.found: list[np.ndarray] = []
        self.origin: list[int] = []
        self.size = 0

    def add(self, words: list[bytes], lang: str, source: str) -> None:
        self.found.append(np.fromiter(map(self.chunks[lang].__getitem__, words), np.int64, len(words)))
        self.origin.append(self.sources[source])
        self.size += len(words)

    def counted(self, block: int, least_docs: int) -> Iterator[pa.RecordBatch]:
        """A row for each chunk of a language: its documents, and its occurrences by source."""
        docs, total = len(self.found), sum(map(len, self.chunks.values()))
        doc = np.repeat(np.arange(docs), [len(found) for found in self.found])
        seen, times = np.unique(np.concatenate(self.found) * docs + doc, return_counts=True)
        chunk, doc = np.divmod(seen, docs)
        in_docs = np.bincount(chunk, minlength=total)
        rare = in_docs[chunk] < least_docs

        group, at = np.unique(chunk * len(self.sources) + np.array(self.origin)[doc], return_inverse=True)
        by_group = np.bincount(at, times).astype(np.int64)
        chunk_of_group, source = np.divmod(group, len(self.sources))

        def lists(owner: np.ndarray, values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(total + 1)).astype(np.int32), values)

        names = np.empty(total, object)
        langs = np.empty(total, object)
        for lang, numbers in self.chunks.items():
            places = np.fromiter(numbers.values(), np.int64, len(numbers))
            names[places], langs[places] = list(numbers), lang
        rows = pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(names, pa.binary()).cast(pa.string()), pa.array(in_docs),
             lists(chunk_of_group, pa.array(list(self.sources), pa.string()).take(pa.array(source))),
             lists(chunk_of_group, pa.array(by_group)), pa.array(np.full(total, block)), lists(chunk[rare], pa.array(doc[rare].astype(np.int32)))],
            ["lang", "chunk", "docs", "sources", "times", "block", "rare"])
        for start in range(0, total, 20_000):
            yield rows.slice(start, 20_000)
