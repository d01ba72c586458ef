"""Near-duplicate documents by b-bit MinHash.

Each document's minima give two things: band keys, which bring documents that may
be alike into the same bucket, and the low bits of every minimum, packed into
three integers.  Counting the bits that two packed signatures share estimates
their similarity once chance agreement is taken off; only pairs that may reach the
threshold are then confirmed on their full shingle sets.

Groups of copies cost no pairs among themselves.  Documents with the same words
stand for each other, and a bucket first tests its members against one document,
its hub.  Only members that this leaves apart from the hub's component are tested
against the rest of their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gearwise.llm.words import columns_of, filter_of, lower_words, may_hold, mix, window_hashes, word_hashes
from gearwise.operators.components import connected_components
from gearwise.session import checkpoint_root

BANDS, BAND_ROWS = 24, 4
MINIMA = BANDS * BAND_ROWS
BITS = 2
#: How far below the threshold an estimate may lie before a pair is dropped: five standard errors.
MARGIN = 0.21
#: Documents in a block when the members of one bucket are compared with each other.
BLOCK = 64
#: Blocks of one bucket whose comparisons make up a task.
SHARE = 8

_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, MINIMA), dtype=np.uint64)
_FACTORS, _OFFSETS = _SEEDS[0] | np.uint64(1), _SEEDS[1]


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``width`` words; a shorter text is one run."""
    words = lower_words(text)
    return np.unique(window_hashes(word_hashes(words), min(width, len(words)) or 1))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        values = shingles[start:start + 4096, None] * _FACTORS + _OFFSETS
        np.minimum(least, (values ^ (values >> np.uint64(32))).min(axis=0), out=least)
    return least


def pack(least: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, side by side in 64-bit integers."""
    low = (mix(least) & np.uint64(2**BITS - 1)).reshape(-1, 64 // BITS)
    return (low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64).view(np.int64)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two packed signatures, corrected for minima that agree in their low bits by chance."""
    differ = F.lit(0)
    for i in range(MINIMA * BITS // 64):
        x = a[i].bitwiseXOR(b[i])
        differ = differ + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    chance = 2.0**-BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns a row for each input row: the id, n_shingles (size of its set),
    component_id (the smallest id reachable over links, itself included) and kept
    (whether the row is its group's smallest id).  Texts that are null or have no
    word are linked with nothing.  A row without an id is kept, with a null
    component_id; rows that repeat an id share its component.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(
        lambda batches: _signatures(batches, shingle_words),
        "id long, n_shingles long, digest binary, bands array<long>, signature array<long>").checkpoint()

    some = signed.where("n_shingles > 0 and id is not null")
    copies = (some.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n").checkpoint())
    marked = some.select("id", "digest").join(copies, "digest")
    copied = marked.select(F.col("first").alias("a"), F.col("id").alias("b")).where("a != b")
    distinct = some.join(copied.select(F.col("b").alias("id")).distinct(), "id", "left_anti")

    bands = distinct.select("id", F.explode("bands").alias("band"))
    buckets = (bands.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
               .where("hub != last").drop("last").checkpoint())
    members = bands.join(buckets, "band").checkpoint()
    signatures = distinct.select("id", "signature")
    to_hub = members.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    likely = (to_hub.join(signatures.toDF("a", "sig_a"), "a").join(signatures.toDF("b", "sig_b"), "b")
              .where(estimated_similarity(F.col("sig_a"), F.col("sig_b")) >= similarity - MARGIN).select("a", "b"))
    links = _confirmed(likely, texts, shingle_words, similarity).checkpoint()

    strays = _links_to_strays(members, connected_components(links), distinct, texts, shingle_words, similarity)
    links = links.unionByName(strays).unionByName(copied)
    components = connected_components(links)
    return (signed.select("id", "n_shingles").join(components, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(BAND_ROWS, dtype=np.uint64)
    for ids, texts in columns_of(batches):
        sizes, digests, bands, signatures = [], [], [], []
        for text in texts:
            shingles = shingle_set(text, width)
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None), bands.append(None), signatures.append(None)
                continue
            least = minima(shingles)
            keys = (mix(least).reshape(BANDS, BAND_ROWS) * powers).sum(axis=1, dtype=np.uint64)
            digests.append(xxh3_128_digest(b" ".join(lower_words(text))))
            bands.append(mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            signatures.append(pack(least))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int64()))],
            ["id", "n_shingles", "digest", "bands", "signature"])


def _sets(batches: Iterator[pa.RecordBatch], width: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.array(may_hold(wanted, batch["id"].fill_null(0).to_numpy(zero_copy_only=False))))
        for ids, texts in columns_of([batch], 500):
            sets = [shingle_set(text, width).view(np.int64) for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "shingles"])


def _similar(a: Column, b: Column, similarity: float) -> Column:
    """Whether two shingle sets are similar enough; sizes that rule it out are compared first."""
    percent = round(similarity * 100)
    shared = F.size(F.array_intersect(a, b))
    return ((100 * F.least(F.size(a), F.size(b)) >= percent * F.greatest(F.size(a), F.size(b)))
            & ((100 + percent) * shared >= percent * (F.size(a) + F.size(b))))


def _shingles(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Shingle sets of these documents, and of a few others that a join on the id has to drop."""
    wanted = filter_of(ids, "id")
    return texts.mapInArrow(lambda batches: _sets(batches, width, wanted), "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = pairs.checkpoint()
    ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    sets = _shingles(texts, ids, width)
    return (pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
            .where(_similar(F.col("set_a"), F.col("set_b"), similarity)).select("a", "b"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """The members of buckets that hold strays, dealt into blocks of about BLOCK."""
    sizes = (members.groupBy("band").agg(F.count("*").alias("n"), F.max("stray").alias("open"))
             .where("open").select("band", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    return (members.join(sizes, "band")
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("shares", F.ceil(F.col("blocks") / SHARE)).drop("blocks"))


def _block_pairs(numbered: DataFrame, sets: DataFrame) -> DataFrame:
    """Blocks of about BLOCK strays beside blocks of their bucket's documents: (band, strays, docs).

    ``numbered`` says which document lies in which block; ``sets`` has what is compared.
    The blocks of strays in a large bucket are dealt over several tasks, and the number of
    tasks is stated, since comparing takes long where there is little to read.
    """
    tasks = int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = F.struct("id", "component", *(name for name in sets.columns if name != "id"))
    blocks = (numbered.join(sets, "id").groupBy("band", "shares", "stray", "block")
              .agg(F.collect_list(compared).alias("docs")))
    mine = blocks.where("stray").select("band", F.pmod("block", "shares").alias("share"),
                                        F.col("block").alias("mine"), F.col("docs").alias("strays"))
    others = blocks.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    return (mine.repartition(tasks, "band", "share").join(others.repartition(tasks, "band", "share"), ["band", "share"])
            .where("not stray or mine <= block"))


def _links_to_strays(members: DataFrame, components: DataFrame, distinct: DataFrame, texts: DataFrame,
                     width: int, similarity: float) -> DataFrame:
    """Links of documents that share a bucket with a hub but not the hub's component.

    Blocks of such strays meet blocks of the bucket's other documents, first with
    signatures only.  Shingle sets are read for the documents that this leaves with a
    likely partner, and compared in the same way.  Only a bit mask for each block, which
    may let a few other documents through, and confirmed links leave a comparison, so neither a large bucket nor its pairs are ever held as rows.
    A pair that shares several buckets is compared in one.
    """
    component = components.toDF("id", "component")
    labelled = (members.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
                .join(component.toDF("hub", "hub_component"), "hub", "left")
                .withColumn("stray", F.col("component") != F.coalesce("hub_component", "hub"))
                .select("band", "id", "component", "stray"))

    def likely(a: Column, b: Column) -> Column:
        return ((a.component != b.component)
                & (estimated_similarity(a.signature, b.signature) >= similarity - MARGIN)
                & (F.array_intersect(a.bands, b.bands)[0] == F.col("band")))

    def bit(key: Column) -> Column:
        place = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(64)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    pairs = F.flatten(F.transform("strays", lambda a: F.transform(
        F.filter("docs", lambda b: likely(a, b)), lambda b: F.struct(a.id.alias("a"), b.id.alias("b")))))
    none = F.lit(0).cast("long")
    masks = F.aggregate(
        pairs, F.struct(none.alias("a"), none.alias("b")),
        lambda found, pair: F.struct(found.a.bitwiseOR(bit(pair.a)).alias("a"), found.b.bitwiseOR(bit(pair.b)).alias("b")),
        lambda found: F.array(
            F.struct(F.col("mine").alias("block"), F.lit(True).alias("stray"), found.a.alias("mask")),
            F.struct(F.col("block").alias("block"), F.col("stray").alias("stray"), found.b.alias("mask"))))
    numbered = _in_blocks(labelled).checkpoint()
    partnered = (_block_pairs(numbered, distinct.select("id", "signature", "bands"))
                 .select("band", F.explode_outer(masks).alias("found")).select("band", "found.*").where("mask != 0")
                 .groupBy("band", "block", "stray").agg(F.bit_or("mask").alias("mask")))
    left = (numbered.join(partnered, ["band", "block", "stray"]).where(F.col("mask").bitwiseAND(bit(F.col("id"))) != 0)
            .select("band", "id", "component", "stray").checkpoint())
    sets = _shingles(texts, left.select("id").distinct(), width).dropDuplicates(["id"])
    links = F.flatten(F.transform("strays", lambda a: F.transform(
        F.filter("docs", lambda b: (a.component != b.component) & _similar(a.shingles, b.shingles, similarity)),
        lambda b: F.struct(a.id.alias("a"), b.id.alias("b")))))
    return (_block_pairs(_in_blocks(left), sets).select(F.explode_outer(links).alias("link"))
            .where("link is not null").select("link.a", "link.b").distinct())
