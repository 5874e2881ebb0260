"""Helpers that the corpus operators share: stored steps, Arrow tasks, linked groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.session import fresh_folder, ship_library

# Size of the batches that Python tasks get; a longer text is a batch of its own.
BATCH_BYTES = 8 << 20


def stored(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    """Write a step to the shared folder and read it back.

    It cuts the lineage: a lost executor costs only the tasks of the running
    step, and later steps that use the rows twice do not compute them twice.
    """
    folder = fresh_folder(spark, purpose)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def arrow_tasks(frame: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """Run ``task`` over the Arrow batches of every partition, whole texts in batches of bounded size."""
    ship_library(frame.sparkSession)
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return frame.mapInArrow(task, schema)


def texts(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The two columns that most operators read, under fixed names, null text as empty."""
    return documents.select(F.col(key).cast("long").alias("doc_id"),
                            F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; component is its smallest node.

    Alternates two star operations: each node hands its larger, then its
    smaller neighbours to the smallest one it knows, until nothing changes.
    The links never outgrow their first number, and a chain shrinks by about
    half in each turn.  Joins go by node; adaptive execution splits busy ones.
    """
    edges = stored(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")))
        # The smallest node itself hands nothing on, so its own links stay.
        larger = stored(spark, larger.distinct(), "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").where("b > low")
                   .select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = stored(spark, smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
