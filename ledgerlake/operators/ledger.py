"""Accounts, balances, counterparties and fraud labels.

Balances are aggregated per account before any join, so a join only sees
one row per client.  Money is rounded to cents and summed as decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.money import MONEY, cents, sum_cents
from ledgerlake.functions.times import strict_date

DEBIT = "debit"
CREDIT = "credit"


def client_ids(raw_clients: DataFrame, id_column: str = "customer_id") -> DataFrame:
    """Distinct non-null client ids."""
    return (raw_clients.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).alias("customer_id")).distinct())


def opening_balances(raw_clients: DataFrame) -> DataFrame:
    """Each client's opening balance in cents from its latest export.

    Ties on the export time go to the greater balance; null or NaN count as 0.
    """
    bal = F.col("current_balance")
    usable = F.when(bal.isNull() | F.isnan(bal), F.lit(0.0)).otherwise(bal)
    # Two fixed-width hash aggregations: the greatest balance per export
    # time, then the balance of the latest export time.
    per_export = (raw_clients.where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id", "exported_at")
                  .agg(F.max(usable).alias("_balance")))
    latest = (per_export.groupBy("customer_id")
              .agg(F.max_by("_balance", "exported_at").alias("_balance"),
                   F.max("exported_at").alias("_t")))
    return latest.select("customer_id",
                         F.coalesce(cents(F.col("_balance")), F.lit(0).cast(MONEY))
                         .alias("opening_balance"))


def ledger_entries(txns: DataFrame) -> DataFrame:
    """A debit entry for the sender and a credit entry for the receiver of each row.

    ``signed`` is the cents amount with the sign of its effect on the balance.
    """
    amount = cents("transaction_amount")
    entries = F.array(
        F.struct(F.col("sender_id").alias("account_id"), F.lit(DEBIT).alias("direction"),
                 amount.alias("amount")),
        F.struct(F.col("receiver_id").alias("account_id"), F.lit(CREDIT).alias("direction"),
                 amount.alias("amount")))
    exploded = txns.select("transaction_id", "transaction_datetime", "transaction_date",
                           F.inline(entries))
    return (exploded.where(F.col("account_id").isNotNull())
            .withColumn("signed", F.when(F.col("direction") == DEBIT, -F.col("amount"))
                        .otherwise(F.col("amount"))))


def account_balances(txns: DataFrame, raw_clients: DataFrame) -> DataFrame:
    """Opening balance plus money received minus money sent, for clients only.

    Entries are summed per account first (map-side partial sums absorb a busy
    account), then joined to the client list.
    """
    entries = ledger_entries(txns)
    flows = entries.groupBy("account_id").agg(
        F.coalesce(F.sum(F.when(F.col("direction") == CREDIT, F.col("amount"))), F.lit(0))
        .cast(MONEY).alias("received"),
        F.coalesce(F.sum(F.when(F.col("direction") == DEBIT, F.col("amount"))), F.lit(0))
        .cast(MONEY).alias("sent"))
    opening = opening_balances(raw_clients)
    joined = opening.join(flows, opening["customer_id"] == flows["account_id"], "left")
    zero = F.lit(0).cast(MONEY)
    received = F.coalesce(F.col("received"), zero)
    sent = F.coalesce(F.col("sent"), zero)
    return joined.select(
        "customer_id", "opening_balance", received.alias("received"), sent.alias("sent"),
        (F.col("opening_balance") + received - sent).cast(MONEY).alias("balance"))


def running_balance(txns: DataFrame, raw_clients: DataFrame) -> DataFrame:
    """A client's balance after each of its entries, in time order.

    Entries are ordered by time, transaction id, debit before credit, then
    amount.  To keep a busy account from landing in one task, running sums
    are computed within (account, minute) buckets and offset by the totals
    of the account's earlier minutes, a window over one small row per
    bucket.  Opening balances join these rows: joined to the entries, they
    would gather each account's entries in one task again.
    """
    entries = ledger_entries(txns)
    bucket = ["account_id", "_minute"]
    entries = entries.withColumn("_minute", F.date_trunc("minute", "transaction_datetime"))
    order = [F.col("transaction_datetime").asc_nulls_last(), F.col("transaction_id"),
             F.when(F.col("direction") == DEBIT, 0).otherwise(1), F.col("amount")]
    within = Window.partitionBy(*bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = entries.groupBy(*bucket).agg(F.sum("signed").alias("_bucket_total"))
    earlier = Window.partitionBy("account_id").orderBy(
        F.col("_minute").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*bucket, F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0))
                            .alias("_before"))
    opening = opening_balances(raw_clients).withColumnRenamed("customer_id", "account_id")
    offsets = offsets.join(opening, "account_id")
    running = entries.withColumn("_within", F.sum("signed").over(within))
    out = running.join(offsets, [running[c].eqNullSafe(offsets[c]) for c in bucket], "inner")
    return out.select(
        running["account_id"].alias("customer_id"), "transaction_id", "transaction_datetime",
        "direction", F.col("amount").cast(MONEY).alias("amount"),
        (F.col("opening_balance") + F.col("_before") + F.col("_within")).cast(MONEY)
        .alias("balance_after"))


def daily_closing_balances(txns: DataFrame, raw_clients: DataFrame) -> DataFrame:
    """A client's closing balance on every date with at least one of its entries.

    Entries are netted per (account, date) first; the running sum then runs
    over one row per account and day.
    """
    daily = (ledger_entries(txns).groupBy("account_id", "transaction_date")
             .agg(F.sum("signed").alias("_net")))
    opening = opening_balances(raw_clients).withColumnRenamed("customer_id", "account_id")
    w = Window.partitionBy("account_id").orderBy(F.col("transaction_date").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.join(opening, "account_id", "inner")
            .select(F.col("account_id").alias("customer_id"),
                    F.col("transaction_date").alias("balance_date"),
                    (F.col("opening_balance") + F.sum("_net").over(w)).cast(MONEY)
                    .alias("closing_balance")))


def classify_counterparties(txns: DataFrame, raw_clients: DataFrame) -> DataFrame:
    """Tag rows internal, outgoing, incoming or external by which sides are clients.

    The client list is made distinct before joining, so repeated client rows
    never multiply transactions; null ids match nothing.  Adaptive execution
    broadcasts the list when it turns out small and splits a hot sender's
    partition otherwise.
    """
    clients = client_ids(raw_clients)
    s = clients.select(F.col("customer_id").alias("_s"), F.lit(True).alias("_sender_is_client"))
    r = clients.select(F.col("customer_id").alias("_r"),
                       F.lit(True).alias("_receiver_is_client"))
    tagged = (txns.join(s, txns["sender_id"] == s["_s"], "left")
              .join(r, F.col("receiver_id") == r["_r"], "left"))
    sc = F.coalesce(F.col("_sender_is_client"), F.lit(False))
    rc = F.coalesce(F.col("_receiver_is_client"), F.lit(False))
    cls = (F.when(sc & rc, "internal").when(sc, "outgoing").when(rc, "incoming")
           .otherwise("external"))
    return tagged.withColumn("counterparty_class", cls).drop(
        "_s", "_r", "_sender_is_client", "_receiver_is_client")


def first_transaction_dates(txns: DataFrame) -> DataFrame:
    """Earliest UTC date of a non-null time per transaction id."""
    return (txns.where(F.col("transaction_datetime").isNotNull()
                       & F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.min(F.to_date("transaction_datetime")).alias("transaction_date")))


def fraud_label_join(labels: DataFrame, txns: DataFrame, max_days: int = 3) -> DataFrame:
    """Link each label to its transaction with the lag in days and a window status.

    Statuses: ``invalid_label`` (label date unreadable), ``orphan`` (no
    transaction), ``in_window`` (0 to ``max_days`` days) or ``out_of_window``.
    Transactions are reduced to one date per id before the join, so the
    output has exactly one row per label.
    """
    firsts = first_transaction_dates(txns)
    joined = (labels.withColumn("label_date", strict_date("labeled_at"))
              .join(firsts, "transaction_id", "left"))
    lag = F.datediff("label_date", "transaction_date")
    status = (F.when(F.col("label_date").isNull(), "invalid_label")
              .when(F.col("transaction_date").isNull(), "orphan")
              .when(lag.between(0, max_days), "in_window")
              .otherwise("out_of_window"))
    return joined.select("transaction_id", "labeled_at", "label_date", "transaction_date",
                         lag.cast("int").alias("lag_days"), status.alias("status"))


def counterparty_flows(txns: DataFrame) -> DataFrame:
    """Money between each ordered (sender, receiver) pair over distinct rows."""
    return (txns.distinct().groupBy("sender_id", "receiver_id")
            .agg(F.count("*").alias("transactions"),
                 sum_cents("transaction_amount").alias("amount_total"),
                 F.min("transaction_datetime").alias("first_time"),
                 F.max("transaction_datetime").alias("last_time")))


def overdraft_events(running: DataFrame) -> DataFrame:
    """Entries after which a client's balance drops below zero from zero or above.

    Takes the output of :func:`running_balance`; the balance before an entry
    is recovered from the entry itself, so no second window is needed.
    """
    before = F.when(F.col("direction") == DEBIT, F.col("balance_after") + F.col("amount")) \
        .otherwise(F.col("balance_after") - F.col("amount")).cast(MONEY)
    return (running.withColumn("balance_before", before)
            .where((F.col("balance_before") >= 0) & (F.col("balance_after") < 0))
            .select("customer_id", "transaction_id", "transaction_datetime", "direction",
                    "amount", "balance_before", "balance_after"))
