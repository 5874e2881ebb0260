"""Matching fraud labels with streamed transactions, whichever arrives first.

Both inputs are streams.  Each batch of one side is stored and then joined with
all that is stored of the other side, so a pair is found when its second half
arrives, however late.  Streams may run at the same time: at worst both find a
pair, and a pair counts once.  If an earlier delivery of a transaction turns up,
its match is found as well and takes the place of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.times import strict_date
from ledgerlake.streaming.monitors import CHANGE_ROW_SCHEMA, kept_changes, run_changes
from ledgerlake.streaming.sinks import read_batches, start, write_batch

LABEL_SCHEMA = "transaction_id string, labeled_at string"
_LABELS = "transaction_id string, label_date date"
_DELIVERY = ["broker_time", "partition", "offset"]
_SHOWN = ["sender_id", "receiver_id", "transaction_amount", "transaction_datetime"]
_MATCHES = ("transaction_id string, label_date date, broker_time timestamp, partition int, offset bigint, sender_id string, "
            "receiver_id string, transaction_amount double, transaction_datetime timestamp")


def label_source(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Landed fraud flags as a stream."""
    return spark.readStream.schema(LABEL_SCHEMA).option("pathGlobFilter", file_glob).parquet(folder)


def _pairs(deliveries: DataFrame, labels: DataFrame) -> DataFrame:
    return deliveries.join(labels, "transaction_id").select("transaction_id", "label_date", *_DELIVERY, *_SHOWN)


def match_transactions(records: DataFrame, state: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Match each first delivery of a transaction with the labels stored in ``state``."""
    def found(changes: DataFrame) -> DataFrame:
        labels = read_batches(changes.sparkSession, f"{state}/labels", _LABELS).select("transaction_id", "label_date").distinct()
        return _pairs(changes.where("sign > 0"), labels)

    return run_changes(records, f"{state}/transactions", {"matches": (found, f"{state}/matches_of_transactions")},
                       available_now=available_now, processing_time=processing_time)


def match_labels(flags: DataFrame, state: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Store the labels of ``flags`` in ``state`` and match them with the transactions stored there."""
    labels = flags.select("transaction_id", strict_date("labeled_at").alias("label_date")).where("transaction_id is not null")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.distinct(), f"{state}/labels", batch_id, "labels")
        arrived = read_batches(spark, f"{state}/labels", f"{_LABELS}, batch_id int").where(F.col("batch_id") == batch_id)
        deliveries = read_batches(spark, kept_changes(f"{state}/transactions"), CHANGE_ROW_SCHEMA).where("sign > 0")
        write_batch(_pairs(deliveries, arrived.select("transaction_id", "label_date")), f"{state}/matches_of_labels",
                    batch_id, "labels")

    writer = labels.writeStream.foreachBatch(handle).option("checkpointLocation", f"{state}/label_checkpoint")
    return start(writer, available_now, processing_time)


def fraud_matches(spark: SparkSession, state: str) -> DataFrame:
    """Each label with its transaction as first delivered, and the days from transaction to label."""
    columns = ["transaction_id", "label_date", *_DELIVERY, *_SHOWN]
    found = [read_batches(spark, f"{state}/matches_of_{side}", _MATCHES).select(*columns) for side in ("transactions", "labels")]
    first = F.min(F.struct(*_DELIVERY, *_SHOWN)).alias("first")
    return (found[0].unionByName(found[1]).groupBy("transaction_id", "label_date").agg(first)
            .select("transaction_id", "label_date", *[F.col(f"first.{c}").alias(c) for c in _SHOWN],
                    F.datediff("label_date", F.to_date("first.transaction_datetime")).alias("lag_days")))
