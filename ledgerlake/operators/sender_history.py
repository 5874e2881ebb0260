"""What a sender had done up to the moment of each transaction.

Every figure depends on strictly earlier transactions alone, so later rows
never change it, and a model trained on it sees no future.

Figures over a period come from running totals: what was sent in the last 24
hours is the total before now less the total before the same moment yesterday.
Totals run within one hour of a sender and add the hours before, so a sender
with a large part of all transactions is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.money import MONEY, cents
from ledgerlake.schemas import SILVER_COLUMNS

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def earliest_versions(silver: DataFrame) -> DataFrame:
    """One row per transaction id: the earliest, and of equally early ones the least in column order, nulls last."""
    order = []
    for column in ["transaction_datetime", *SILVER_COLUMNS]:
        order += [F.col(column).isNull(), F.col(column)]
    keys = F.struct(*[key.alias(f"k{place}") for place, key in enumerate(order)])
    best = silver.groupBy("transaction_id").agg(F.min(keys).alias("k"))
    return best.select(*[F.col(f"k.k{2 * place + 3}").alias(column) for place, column in enumerate(SILVER_COLUMNS)])


def _totals_before(moments: DataFrame) -> DataFrame:
    """For each row ``(sender_id, at, n, amount, asks, shift)`` what the sender had sent strictly before ``at``."""
    moments = moments.withColumn("hour", F.floor(F.col("at") / _HOUR))
    within = Window.partitionBy("sender_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    real = F.when(F.col("n") > 0, F.col("at"))
    inside = moments.select("sender_id", "hour", "asks", "shift", F.sum("n").over(within).alias("n"),
                            F.sum("amount").over(within).alias("amount"), F.max(real).over(within).alias("last"))
    hours = moments.groupBy("sender_id", "hour").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"),
                                                     F.max(real).alias("last"))
    earlier = Window.partitionBy("sender_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(F.col("sender_id").alias("of"), F.col("hour").alias("from"), F.sum("n").over(earlier).alias("n0"),
                         F.sum("amount").over(earlier).alias("amount0"), F.max("last").over(earlier).alias("last0"))
    zero = F.lit(0)
    return inside.join(hours, (F.col("sender_id") == F.col("of")) & (F.col("hour") == F.col("from"))).select(
        "sender_id", "asks", "shift", (F.coalesce("n", zero) + F.coalesce("n0", zero)).alias("n"),
        (F.coalesce("amount", zero) + F.coalesce("amount0", zero)).alias("amount"), F.coalesce("last", "last0").alias("last"))


def _first_use(transactions: DataFrame, value: Column, name: str) -> DataFrame:
    """Add whether no earlier transaction of the sender had this ``value``."""
    rows = transactions.withColumn("_value", value)
    first = rows.groupBy(F.col("sender_id").alias("_of"), F.col("_value").alias("_used")).agg(F.min("_at").alias("_first"))
    same = F.col("sender_id").eqNullSafe(F.col("_of")) & F.col("_value").eqNullSafe(F.col("_used"))
    return (rows.join(first, same).withColumn(name, F.coalesce(F.col("_at") <= F.col("_first"), F.lit(True)))
            .drop("_of", "_used", "_first", "_value"))


def sender_history(silver: DataFrame) -> DataFrame:
    """Features of every transaction from its sender's earlier ones, one row per transaction id.

    ``sent_before`` and ``previous_time`` cover all earlier transactions,
    ``sent_24h`` and ``amount_24h`` those at most 24 hours earlier.
    ``new_device`` and ``new_location`` tell whether the sender used neither
    before; locations are compared without case and outer spaces.  Transactions
    at the same moment do not see each other.  A row without sender or time has
    no earlier transactions.
    """
    transactions = earliest_versions(silver).select(
        "transaction_id", "sender_id", "transaction_datetime", "transaction_amount", "device_id", "transaction_location",
        F.unix_micros("transaction_datetime").alias("_at"))
    sent = (transactions.where("sender_id is not null and _at is not null").groupBy("sender_id", F.col("_at").alias("at"))
            .agg(F.count("*").alias("n"), F.coalesce(F.sum(cents("transaction_amount")), F.lit(0)).alias("amount")))
    # Each moment asks for the totals before itself and before the same moment yesterday.
    asked = F.explode(F.array(F.lit(0), F.lit(_DAY)).cast("array<bigint>"))
    moments = sent.select("sender_id", "at", "n", "amount", asked.alias("shift")).select(
        "sender_id", (F.col("at") - F.col("shift")).alias("at"), F.when(F.col("shift") == 0, F.col("n")).otherwise(0).alias("n"),
        F.when(F.col("shift") == 0, F.col("amount")).otherwise(0).alias("amount"), F.col("at").alias("asks"), "shift")
    now, sign = F.col("shift") == 0, F.when(F.col("shift") == 0, 1).otherwise(-1)
    totals = _totals_before(moments).groupBy(F.col("sender_id").alias("_of"), F.col("asks")).agg(
        F.sum(F.when(now, F.col("n"))).alias("sent_before"), F.max(F.when(now, F.col("last"))).alias("last"),
        F.sum(sign * F.col("n")).alias("sent_24h"), F.sum(sign * F.col("amount")).alias("amount_24h"))
    rows = transactions.join(totals, (F.col("sender_id") == F.col("_of")) & (F.col("_at") == F.col("asks")), "left")
    rows = rows.drop("_of", "asks")
    rows = _first_use(rows, F.col("device_id"), "new_device")
    rows = _first_use(rows, F.lower(F.trim("transaction_location")), "new_location")
    return rows.select(
        "transaction_id", "sender_id", "transaction_datetime", F.coalesce("sent_before", F.lit(0)).alias("sent_before"),
        F.timestamp_micros("last").alias("previous_time"), F.coalesce("sent_24h", F.lit(0)).alias("sent_24h"),
        F.coalesce("amount_24h", F.lit(0)).cast(MONEY).alias("amount_24h"), "new_device", "new_location")
