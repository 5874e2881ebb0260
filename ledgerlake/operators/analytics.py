"""Reports over clean transactions.

All reports run as hash aggregations with map-side partial aggregation;
top-k uses a per-partition top-n instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.money import sum_cents
from ledgerlake.operators.ledger import classify_counterparties, client_ids
from ledgerlake.operators.transforms import month_names


def top_senders(txns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with the most distinct transactions, with the money they sent."""
    per = (txns.groupBy("sender_id")
           .agg(F.countDistinct("transaction_id").alias("transactions"),
                sum_cents("transaction_amount").alias("amount_total")))
    top = per.orderBy(F.col("transactions").desc(), F.col("sender_id").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("transactions").desc(), F.col("sender_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sender_id",
                      "transactions", "amount_total")


def daily_summary(txns: DataFrame) -> DataFrame:
    """Count, money and distinct senders per transaction date and type."""
    return (txns.groupBy("transaction_date", "transaction_type")
            .agg(F.count("*").alias("transactions"),
                 sum_cents("transaction_amount").alias("amount_total"),
                 F.countDistinct("sender_id").alias("senders")))


def hourly_activity(txns: DataFrame) -> DataFrame:
    """Transactions and mean amount per hour of the day present in the data."""
    return (txns.where(F.col("transaction_hour").isNotNull())
            .groupBy("transaction_hour")
            .agg(F.count("*").alias("transactions"),
                 F.avg("transaction_amount").alias("amount_avg")))


def approx_distinct_counterparties(txns: DataFrame, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of distinct receivers per sender, with exact transaction counts.

    The two are aggregated apart: an exact distinct count beside the sketch
    would shuffle a sketch per sender and transaction.
    """
    receivers = txns.groupBy("sender_id").agg(F.approx_count_distinct("receiver_id", rsd).alias("receivers"))
    counts = (txns.groupBy(F.col("sender_id").alias("_sender"))
              .agg(F.countDistinct("transaction_id").alias("transactions")))
    return (receivers.join(counts, F.col("sender_id").eqNullSafe(F.col("_sender")))
            .select("sender_id", "receivers", "transactions"))


def amount_percentiles(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of amounts per transaction type.

    Rank error is at most ``n / accuracy`` per group.
    """
    p = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], accuracy)
    return (txns.groupBy("transaction_type")
            .agg(F.count("*").alias("rows"), p.alias("_p"))
            .select("transaction_type", "rows", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")))


def monthly_totals(txns: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count and money per month number of ``transaction_date``, with the month's name."""
    per = (txns.withColumn("month_number", F.month("transaction_date").cast("int"))
           .where(F.col("month_number").isNotNull())
           .groupBy("month_number")
           .agg(F.count("*").alias("transactions"),
                sum_cents("transaction_amount").alias("amount_total")))
    names = F.broadcast(month_names(lookup))
    return (per.join(names, per["month_number"] == names["id"], "left")
            .select("month_number", "month_name", "transactions", "amount_total"))


def shared_devices(txns: DataFrame, min_senders: int = 3) -> DataFrame:
    """Devices used by at least ``min_senders`` distinct senders."""
    per = (txns.where(F.col("device_id").isNotNull())
           .groupBy("device_id")
           .agg(F.countDistinct("sender_id").alias("senders"),
                F.countDistinct("transaction_id").alias("transactions"),
                F.min("transaction_datetime").alias("first_seen"),
                F.max("transaction_datetime").alias("last_seen")))
    return per.where(F.col("senders") >= min_senders)


def flagged_ids(fraud_flags: DataFrame) -> DataFrame:
    """Distinct transaction ids carrying at least one fraud flag."""
    return (fraud_flags.where(F.col("transaction_id").isNotNull())
            .select("transaction_id").distinct())


def client_fraud_exposure(silver: DataFrame, fraud_flags: DataFrame,
                          raw_clients: DataFrame) -> DataFrame:
    """Per client: transactions sent, how many are flagged, and the flagged money.

    A transaction is one silver id; its amount is the largest among its rows.
    Work is reduced to one row per transaction and then one row per sender
    before meeting the client list.
    """
    # The set of senders of one id holds one value in practice, so the
    # greatest sender comes from a hash aggregation rather than a sort.
    per_txn = (silver.where(F.col("transaction_id").isNotNull())
               .groupBy("transaction_id")
               .agg(F.array_max(F.collect_set("sender_id")).alias("sender_id"),
                    F.max("transaction_amount").alias("amount")))
    flags = flagged_ids(fraud_flags).withColumn("_flagged", F.lit(True))
    tagged = per_txn.join(flags, "transaction_id", "left")
    is_flagged = F.coalesce(F.col("_flagged"), F.lit(False))
    per_sender = (tagged.groupBy("sender_id")
                  .agg(F.count("*").alias("sent"),
                       F.count_if(is_flagged).alias("flagged"),
                       sum_cents(F.when(is_flagged, F.col("amount"))).alias("flagged_amount")))
    clients = client_ids(raw_clients)
    out = clients.join(per_sender, clients["customer_id"] == per_sender["sender_id"], "left")
    return out.select("customer_id",
                      F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
                      F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"),
                      F.coalesce("flagged_amount", F.lit(0)).cast("decimal(18,2)")
                      .alias("flagged_amount"))


def one_row_per_id(silver: DataFrame, columns: list[str]) -> DataFrame:
    """Reduce to the row least in ``columns`` order (nulls first) for each transaction id."""
    rest = [c for c in columns if c != "transaction_id"]
    least = (silver.where(F.col("transaction_id").isNotNull())
             .groupBy("transaction_id")
             .agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_r")))
    return least.select("transaction_id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def fraud_rate_by_counterparty_class(silver: DataFrame, fraud_flags: DataFrame,
                                     raw_clients: DataFrame) -> DataFrame:
    """Flag rate of transactions per counterparty class."""
    txns = one_row_per_id(silver, list(silver.columns))
    classes = classify_counterparties(txns, raw_clients)
    flags = flagged_ids(fraud_flags).withColumn("_flagged", F.lit(True))
    tagged = classes.join(flags, "transaction_id", "left")
    return (tagged.groupBy("counterparty_class")
            .agg(F.count("*").alias("transactions"),
                 F.count_if(F.coalesce(F.col("_flagged"), F.lit(False))).alias("flagged"))
            .withColumn("rate", F.col("flagged") / F.col("transactions")))
