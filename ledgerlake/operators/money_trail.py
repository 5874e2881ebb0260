"""Following flagged money from account to account.

A transaction follows another if its sender is the other's receiver and it comes
within a given time after it.  The trail grows hop by hop from the flagged
transactions, and each hop is stored before the next begins.

Whether a transaction follows any of the last hop is read from running minima
over its account's time, not from pairs.  Time is cut into slots as long as the
allowed delay: what precedes a moment by at most one slot lies in the same slot
before it or in the slot before that, after the same moment.  So a busy account
spreads over as many tasks as there are slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.operators.analytics import flagged_ids
from ledgerlake.operators.sender_history import earliest_versions

def _followers(transactions: DataFrame, last: DataFrame, delay: int) -> DataFrame:
    """``transactions`` that follow one of ``last``, with the least ``origin_id`` among those they follow."""
    at = F.unix_micros("transaction_datetime")
    slot = F.floor(F.col("at") / F.lit(delay))
    # Money that arrives counts in its own slot and, one delay later, in the next.
    later = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    arrivals = (last.where("receiver_id is not null and transaction_datetime is not null")
                .select(F.col("receiver_id").alias("account"), at.alias("at"), "origin_id", later)
                .select("account", (F.col("at") + F.col("later") * F.lit(delay)).alias("at"), "later", "origin_id")
                .groupBy("account", "at", "later").agg(F.min("origin_id").alias("origin_id"))
                .withColumn("slot", slot))
    sent = transactions.withColumn("account", F.col("sender_id")).withColumn("at", at).withColumn("slot", slot)
    sent = sent.join(arrivals.select("account", "slot").distinct(), ["account", "slot"], "left_semi")
    rows = sent.unionByName(arrivals, allowMissingColumns=True)

    account = Window.partitionBy("account", "slot")
    before = account.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    after = account.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_slot = F.min(F.when(F.col("later") == 0, F.col("origin_id"))).over(before)
    slot_before = F.min(F.when(F.col("later") == 1, F.col("origin_id"))).over(after)
    return (rows.withColumn("same_slot", same_slot).withColumn("slot_before", slot_before)
            .where("later is null").withColumn("origin_id", F.least("same_slot", "slot_before"))
            .where("origin_id is not null").select(*transactions.columns, "origin_id"))


def trace_flagged_money(silver: DataFrame, fraud_flags: DataFrame, folder: str,
                        within: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """Every transaction that flagged money reaches, with the fewest hops from a flagged one.

    ``origin_id`` is the flagged transaction that many hops away, the least id if
    there are several.  Transactions from a party to itself are left out, and so
    are rows without an id.  A transaction without a time or without parties is
    followed by none.  Every hop is written to ``folder``, a new folder on shared
    storage.
    """
    spark = silver.sparkSession
    shown = ["transaction_id", "sender_id", "receiver_id", "transaction_datetime", "transaction_amount"]
    kept = earliest_versions(silver).where("transaction_id is not null and (sender_id = receiver_id) is not true")
    kept.select(*shown).write.parquet(f"{folder}/transactions")
    transactions = spark.read.parquet(f"{folder}/transactions")

    delay = within // dt.timedelta(microseconds=1)
    found = transactions.join(flagged_ids(fraud_flags), "transaction_id", "left_semi").select(
        "transaction_id", F.col("transaction_id").alias("origin_id"), F.lit(0).alias("hops"), *shown[1:])
    paths: list[str] = []
    while True:
        paths.append(f"{folder}/hop-{len(paths)}")
        found.write.parquet(paths[-1])
        last = spark.read.schema(found.schema).parquet(paths[-1])
        reached = spark.read.schema(found.schema).parquet(*paths)
        if last.isEmpty():
            return reached
        new = _followers(transactions, last, delay).join(reached.select("transaction_id"), "transaction_id", "left_anti")
        found = new.select("transaction_id", "origin_id", F.lit(len(paths)).alias("hops"), *shown[1:])
