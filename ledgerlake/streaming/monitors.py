"""Live views over the transaction topic.

* :func:`malformed_per_hour`: malformed records per broker hour, a native
  event-time window aggregation.
* :func:`run_changes`: keeps the first delivery of each transaction id
  (earliest broker time, then lower partition and offset).  Every micro-batch
  is folded to one delivery per id and compared with the stored ones.  A
  delivery that beats the one kept before produces a retraction of the old row
  and the new row, so downstream totals stay exact.  Nothing expires: a record
  or a redelivery counts the same however late it comes.
* Consumers of those changes (hourly volume, per-client balances) write
  additive per-batch deltas; their current value is the sum of the deltas.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.messages import decode_messages, malformed_reason
from ledgerlake.functions.money import MONEY, cents
from ledgerlake.schemas import BRONZE_COLUMNS
from ledgerlake.streaming.sinks import read_batches, start, write_batch

WINDOW_SCHEMA = "window_start timestamp, records bigint, malformed bigint, batch_id int"


def malformed_per_hour(records: DataFrame, out_path: str, checkpoint: str,
                       stream_id: str = "s0", available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Count records and malformed records per UTC hour of the broker time.

    Update mode writes each changed window per micro-batch; the current
    count of a window is the one from its latest batch.  No record is
    dropped as late: the state holds one small row per hour (under 9,000 a
    year), so it needs no watermark to stay bounded.
    """
    counts = (records.select("timestamp", malformed_reason("value").isNotNull().alias("bad"))
              .groupBy(F.window("timestamp", "1 hour"))
              .agg(F.count("*").alias("records"), F.count_if("bad").alias("malformed")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("window.start").alias("window_start"), "records",
                                 "malformed"), out_path, batch_id, stream_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    return start(writer, available_now, processing_time)


def latest_windows(spark, out_path: str) -> DataFrame:
    """Current value of every window written by :func:`malformed_per_hour`."""
    rows = read_batches(spark, out_path, WINDOW_SCHEMA)
    # Fixed-width values keep this a hash aggregation.
    return (rows.groupBy("window_start")
            .agg(F.max_by("records", "batch_id").cast("bigint").alias("records"),
                 F.max_by("malformed", "batch_id").cast("bigint").alias("malformed")))


# -- first delivery per transaction id ------------------------------------

_FIELDS = [c for c in BRONZE_COLUMNS if c != "transaction_id"]
_DELIVERY = ["broker_time", "partition", "offset", *_FIELDS]
CHANGE_ROW_SCHEMA = (
    "transaction_id string, sender_id string, receiver_id string, transaction_amount double, "
    "transaction_currency string, transaction_datetime timestamp, transaction_type string, "
    "transaction_location string, device_id string, broker_time timestamp, partition int, "
    "offset bigint, sign int")


def kept_changes(checkpoint: str) -> str:
    """Where a first-delivery stream stores its changes, which are also its state.

    They lie in its checkpoint folder, since neither is of use without the other.
    """
    return f"{checkpoint}/first_deliveries"


def first_deliveries(rows: DataFrame, name: str = "first") -> DataFrame:
    """``transaction_id`` and its first delivery as a struct; copies of an id fold before the shuffle."""
    return rows.groupBy("transaction_id").agg(F.min(F.struct(*_DELIVERY)).alias(name))


def first_delivery_changes(firsts: DataFrame, kept: DataFrame) -> DataFrame:
    """Changes that the first deliveries of a micro-batch make to those ``kept`` before.

    Each row carries ``sign`` +1 for the delivery now kept and -1 for one it
    replaces.  Of the kept rows only those of the batch's ids are folded; the
    ids are broadcast when they are few, and ``kept`` is then only scanned.
    """
    touched = kept.where("sign > 0").join(firsts.select("transaction_id"), "transaction_id", "left_semi")
    better = (firsts.join(first_deliveries(touched, "before"), "transaction_id", "left")
              .where(F.col("before").isNull() | (F.col("first") < F.col("before"))))
    signed = F.array(F.struct(F.col("first").alias("row"), F.lit(1).alias("sign")),
                     F.struct(F.col("before").alias("row"), F.lit(-1).alias("sign")))
    return (better.select("transaction_id", F.inline(signed)).where("row is not null")
            .select("transaction_id", *[F.col(f"row.{c}").alias(c) for c in _DELIVERY], "sign"))


def run_changes(records: DataFrame, checkpoint: str,
                consumers: dict[str, tuple[Callable[[DataFrame], DataFrame], str]],
                stream_id: str = "s0", available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Run the first-delivery stream and feed every micro-batch of changes to consumers.

    Records are parsed as bronze rows are; malformed records and those
    without an id are skipped.  ``consumers`` maps a name to ``(function of
    the changes, output path)``.  A batch is compared with the changes of
    earlier batches only and each output is written replay-safely, so a
    replay gives the same rows.
    """
    parsed = decode_messages(records, keep=["timestamp", "partition", "offset", "value"])
    keyed = (parsed.where(F.col("malformed_reason").isNull() & F.col("transaction_id").isNotNull())
             .select("transaction_id", F.col("timestamp").alias("broker_time"), "partition", "offset", *_FIELDS))
    path = kept_changes(checkpoint)

    def stored(spark) -> DataFrame:
        return read_batches(spark, path, f"{CHANGE_ROW_SCHEMA}, batch_id int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_deliveries(batch).persist()
        try:
            changes = first_delivery_changes(firsts, stored(spark).where(F.col("batch_id") < batch_id))
            write_batch(changes, path, batch_id, stream_id)
        finally:
            firsts.unpersist()
        changes = stored(spark).where(F.col("batch_id") == batch_id).drop("batch_id", "stream_id")
        for fn, out in consumers.values():
            write_batch(fn(changes), out, batch_id, stream_id)

    writer = keyed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return start(writer, available_now, processing_time)


def deduplicated(spark, changes_path: str) -> DataFrame:
    """Current first delivery of each id from the stored changes."""
    rows = read_batches(spark, changes_path, CHANGE_ROW_SCHEMA)
    return (first_deliveries(rows.where("sign > 0"))
            .select("transaction_id", *[F.col(f"first.{c}").alias(c) for c in _FIELDS]))


def hourly_volume_deltas(changes: DataFrame) -> DataFrame:
    """Signed per-hour changes of transaction count and money from a batch of changes."""
    timed = changes.where(F.col("transaction_datetime").isNotNull())
    amount = cents("transaction_amount")
    return (timed.groupBy(F.date_trunc("hour", "transaction_datetime").alias("window_start"))
            .agg(F.sum("sign").cast("bigint").alias("transactions"),
                 F.coalesce(F.sum(F.col("sign") * amount), F.lit(0)).cast("decimal(28,2)")
                 .alias("amount_total")))


def hourly_volume(spark, deltas_path: str) -> DataFrame:
    rows = read_batches(spark, deltas_path,
                        "window_start timestamp, transactions bigint, amount_total decimal(28,2)")
    return (rows.groupBy("window_start")
            .agg(F.sum("transactions").cast("bigint").alias("transactions"),
                 F.sum("amount_total").cast(MONEY).alias("amount_total"))
            .where(F.col("transactions") > 0))


def balance_deltas(clients: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Consumer: signed per-client received/sent changes for valid transactions."""
    ids = (clients.where(F.col("customer_id").isNotNull())
           .select(F.col("customer_id").alias("account_id")).distinct())

    def fn(changes: DataFrame) -> DataFrame:
        a = F.col("transaction_amount")
        ok = changes.where(F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull()
                           & F.col("transaction_datetime").isNotNull() & a.isNotNull()
                           & ~F.isnan(a) & (a > 0))
        amount = cents(a)
        entries = ok.select("sign", F.inline(F.array(
            F.struct(F.col("sender_id").alias("account_id"),
                     F.lit(0).cast(MONEY).alias("received"), amount.alias("sent")),
            F.struct(F.col("receiver_id").alias("account_id"), amount.alias("received"),
                     F.lit(0).cast(MONEY).alias("sent")))))
        return (entries.join(ids, "account_id", "left_semi")
                .groupBy("account_id")
                .agg(F.sum("sign").cast("bigint").alias("entries"),
                     F.sum(F.col("sign") * F.col("received")).cast("decimal(28,2)")
                     .alias("received"),
                     F.sum(F.col("sign") * F.col("sent")).cast("decimal(28,2)").alias("sent")))
    return fn


def client_balances(spark, deltas_path: str) -> DataFrame:
    rows = read_batches(spark, deltas_path, "account_id string, entries bigint, "
                        "received decimal(28,2), sent decimal(28,2)")
    totals = (rows.groupBy("account_id")
              .agg(F.sum("entries").alias("_entries"),
                   F.sum("received").cast(MONEY).alias("received"),
                   F.sum("sent").cast(MONEY).alias("sent"))
              .where(F.col("_entries") > 0))
    return totals.select(F.col("account_id").alias("customer_id"), "received", "sent",
                         (F.col("received") - F.col("sent")).cast(MONEY).alias("net_change"))
