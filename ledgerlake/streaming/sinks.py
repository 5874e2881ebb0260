"""Replay-safe micro-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, stream_id: str,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under its own (stream, batch) partition.

    Dynamic partition overwrite replaces exactly this batch's partitions, so
    a replay of the batch leaves one copy of its rows.  Rows are gathered by
    ``partition_by`` first, so that each partition gets few files.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    parts = ["stream_id", BATCH] + (partition_by or [])
    (df.withColumn("stream_id", F.lit(stream_id)).withColumn(BATCH, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def read_batches(spark, path: str, schema: StructType | str) -> DataFrame:
    """Everything the batches wrote so far; an empty frame of ``schema`` before the first."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def mark(spark, path: str, batch_id: int) -> None:
    """Record that a batch completed a step."""
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(path)


def marked(spark, path: str) -> bool:
    """Whether a batch completed the step that ``path`` marks."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema("batch_id long").parquet(path).count() > 0
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return False


def start(writer, available_now: bool = True, processing_time: str | None = None):
    """Start a stream writer: every ``processing_time`` (for example "1 minute") when given,
    otherwise until it has caught up (``available_now``) or continuously."""
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
