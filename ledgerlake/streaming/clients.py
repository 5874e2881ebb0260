"""Keeping the current client table in step with the client topic.

The table holds the latest state of every client ever seen, also of deleted
ones, whose rows are only marked.  So a change that arrives late never brings a
deleted client back.  Merging keeps the greatest state of each client, whatever
the order, and merging a state again changes nothing: a batch that is played
again needs no other care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.messages import is_json_object, typed_members
from ledgerlake.functions.times import iso_timestamp
from ledgerlake.plans.client_history import DETAILS
from ledgerlake.plans.silver import store
from ledgerlake.session import fresh_folder
from ledgerlake.sources.tables import Lakehouse
from ledgerlake.streaming.sinks import start

TABLE = "clients_live"
# What decides between two states of a client, greatest first.
ORDER = ["updated_at", "broker_time", "source_partition", "source_offset"]
_MEMBERS = ", ".join(f"{c} {'double' if c == 'current_balance' else 'string'}"
                     for c in ["customer_id", *DETAILS, "operation", "changed_at"])
_STATE = ("customer_id string, updated_at timestamp, broker_time timestamp, source_partition int, source_offset bigint, "
          + ", ".join(f"{c} {'double' if c == 'current_balance' else 'string'}" for c in DETAILS) + ", deleted boolean")
STATE_COLUMNS = ["customer_id", *ORDER, *DETAILS, "deleted"]


def exported_states(exports: DataFrame) -> DataFrame:
    """Client exports as states; of equal times a change from the topic wins."""
    return exports.where("customer_id is not null").select(
        "customer_id", F.col("exported_at").alias("updated_at"), F.lit(None).cast("timestamp").alias("broker_time"),
        F.lit(None).cast("int").alias("source_partition"), F.lit(None).cast("bigint").alias("source_offset"), *DETAILS,
        F.lit(False).alias("deleted"))


def changed_states(records: DataFrame) -> DataFrame:
    """Records of the client topic as states.

    A record counts if it is one JSON object with a ``customer_id`` and a readable
    ``changed_at``, both as text.  Members that are missing or of another type
    are null.
    """
    members = records.where(is_json_object(F.col("value").cast("string"))).select(
        typed_members("value", _MEMBERS).alias("m"), "timestamp", "partition", "offset")
    return members.select(
        F.col("m.customer_id").alias("customer_id"), iso_timestamp("m.changed_at").alias("updated_at"),
        F.col("timestamp").alias("broker_time"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), *[F.col(f"m.{c}").alias(c) for c in DETAILS],
        F.coalesce(F.col("m.operation") == "delete", F.lit(False)).alias("deleted"),
    ).where("customer_id is not null and updated_at is not null")


def merge_states(lake: Lakehouse, states: DataFrame, buckets: int = 64) -> None:
    """Merge states into the client table; only hash buckets that receive one are read and written.

    ``buckets`` counts when the table is created; choose it so that a bucket holds
    some hundred MB.
    """
    if not lake.exists(TABLE):
        lake.spark.sql(f"CREATE TABLE {lake.name(TABLE)} ({_STATE}, buckets int, bucket int) USING {lake.fmt} "
                       "PARTITIONED BY (buckets, bucket)")
    lake.refresh(TABLE)
    table = lake.spark.table(lake.name(TABLE))
    first = table.select("buckets").first()
    buckets = first.buckets if first else buckets
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")
    touched = [row.bucket for row in states.select(bucket.alias("bucket")).distinct().collect()]
    known = table.where(F.col("bucket").isin(touched)).select(*STATE_COLUMNS)
    latest = F.max(F.struct(*ORDER, *DETAILS, "deleted")).alias("state")
    merged = known.unionByName(states).groupBy("customer_id").agg(latest).select("customer_id", "state.*")
    staged = store(merged, f"{fresh_folder(lake.spark, 'clients')}/merged")
    lake.overwrite_partitions(staged.select("*", F.lit(buckets).alias("buckets"), bucket.alias("bucket")), TABLE)


def follow_client_topic(records: DataFrame, lake: Lakehouse, state: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Merge the client topic into the client table; ``state`` keeps the stream's position between runs."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        path = f"{state}/batches/{batch_id}"
        changed_states(batch).write.mode("overwrite").parquet(path)
        merge_states(lake, lake.spark.read.schema(_STATE).parquet(path))

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", f"{state}/checkpoint")
    return start(writer, available_now, processing_time)


def current_clients(lake: Lakehouse) -> DataFrame:
    """One row for each client that is not deleted, with the time of its latest change."""
    lake.refresh(TABLE)
    return lake.spark.table(lake.name(TABLE)).where("not deleted").select("customer_id", *DETAILS, "updated_at")
