"""From raw documents to packed training sequences, a stage at a time.

Each stage reads all that its predecessor kept, as written to Parquet, so a lost
executor or a stopped run costs one stage at most.  All stages but the last return
documents with all of their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwise.llm import contamination, language, near_duplicates, packing, toxicity
from gearwise.llm.queries import vocabulary_file
from gearwise.llm.stored import stored
from gearwise.operators.joins import broadcast_if_small
from gearwise.session import new_work_dir, small_batches


#: Up to so many ids are sent to the documents; with more, the documents are shuffled.
BROADCAST_IDS = 1_000_000


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id isn't among the dropped ones; their texts stay where they lie while few are dropped."""
    ids = stored(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(broadcast_if_small(ids, BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labels finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), labels=labels)
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that no known language fits."""
    network = language.train_network(docs.select("doc_id", "text", "lang"))
    found = language.identify_language(docs.select(F.struct(*docs.columns).alias("doc"), F.col("text")), network)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.4)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    return without(docs, groups.where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contamination.benchmark_matches(docs.select("doc_id", "text"), benchmark)
    return without(docs, found)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of 1024 tokens."""
    return packing.pack_sequences(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder; the result is a stored table."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        with small_batches(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
