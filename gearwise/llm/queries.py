"""The operators over whole tables of a folder: documents, labels, pages, embeddings and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwise.llm import (contamination, divergence, language, layouts, main_text, near_duplicates, neighbours, packing,
                          sharding, toxicity)
from gearwise.llm.words import remainder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their 4-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, similarity=0.8)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a model of the labels of four fifths of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 5) == 0
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.train_toxicity(docs.where(~held_out), labels=labels)
    scores = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack_sequences(_table(spark, folder, "documents"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "loss_tokens")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    model = main_text.train_labeller(layouts.made_up_pages(1500))
    pages = _table(spark, folder, "pages")
    return (pages.select("page_id", "url", main_text.main_text(model, F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by a network trained on three quarters of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = remainder(F.col("doc_id"), 4) == 2
    network = language.train_network(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items."""
    return contamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_word_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their use of words."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal size; 8 bytes of each document hold its length."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = sharding.balanced_shards(docs, 24, F.col("size"), ["doc_id", "size", "text_crc32"])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
