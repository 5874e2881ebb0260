"""Prepares a text corpus for training: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, where
``docs`` is what the step before kept and ``folder`` holds the tables
``documents``, ``labels`` and ``benchmark``.  All steps but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import contamination, mixture, similar_sets, token_store, toxicity
from ledgerlake.llm.queries import word_count
from ledgerlake.llm.steps import stored
from ledgerlake.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that a classifier fitted on the labels finds toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(spark, docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = similar_sets.similar_documents(spark, docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(spark, copies, "copies"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that contain an item of the benchmark."""
    leaks = contamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(stored(spark, leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to weights 1, 2, 3 in turn; a document appears as often as the mix takes it."""
    sizes = docs.select("doc_id", F.array("source").alias("sources"), word_count().alias("size"))
    chosen, _ = mixture.mix(spark, sizes, weights=[1, 2, 3])
    repeats = (chosen.where("repeats > 0").groupBy(F.col("doc_id").alias("__id"))
               .agg(F.max("repeats").alias("__repeats")))
    taken = docs.join(repeats, F.col("doc_id") == F.col("__id"))
    return taken.withColumn("__turn", F.explode(F.sequence(F.lit(1), F.col("__repeats").cast("int")))).select(
        *docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary shards and look each document up in them."""
    store = fresh_folder(spark, "tokens")
    token_store.write_tokens(spark, docs, store, token_store.default_tokenizer())
    return token_store.stored_documents(spark, store, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), "stage")
    return docs
