"""The transaction topic as a stream source, and publishing rows as messages.

In production the topic is Kafka (``spark-sql-kafka`` on the classpath).
A folder of landed records with the same ``key, value, topic, partition,
offset, timestamp, timestampType`` columns can stand in for it, which is
how recorded topics are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.messages import encode_value
from ledgerlake.schemas import MESSAGE_SCHEMA


def kafka_source(spark: SparkSession, servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None,
                 starting_offsets: str = "earliest",
                 min_partitions: int | None = None) -> DataFrame:
    """Subscribe to one Kafka topic; the checkpoint decides where a restart resumes.

    ``min_partitions`` lets Spark split the offset range of a large topic
    partition over several tasks, so a partition that carries a busy sender's
    messages is not read by one task alone.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def file_source(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed message records from Parquet files in ``folder``."""
    reader = (spark.readStream.schema(MESSAGE_SCHEMA)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def message_records(df: DataFrame, key_column: str = "sender_id") -> DataFrame:
    """One message per row: ``key`` is the key column as UTF-8, ``value`` the JSON payload."""
    key = F.col(key_column)
    return df.select(F.when(key.isNotNull(), F.encode(key, "UTF-8")).alias("key"),
                     encode_value(df).alias("value"))


def publish(df: DataFrame, key_column: str = "sender_id", *, servers: str | None = None,
            topic: str | None = None, folder: str | None = None) -> DataFrame:
    """Publish rows as keyed JSON messages to a Kafka topic or a folder of Parquet records."""
    records = message_records(df, key_column)
    if servers and topic:
        (records.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    elif folder:
        records.write.mode("overwrite").parquet(folder)
    else:
        raise ValueError("give servers and topic, or a folder")
    return records
