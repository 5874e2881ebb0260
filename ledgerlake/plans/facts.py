"""The gold fact table: every clean transaction, linked to its parties' details of that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampType

from ledgerlake.operators.sender_history import earliest_versions
from ledgerlake.plans.client_history import client_history
from ledgerlake.plans.silver import store
from ledgerlake.schemas import TableSpec
from ledgerlake.session import fresh_folder
from ledgerlake.sources.tables import Lakehouse

TRANSACTION_FACTS = TableSpec("transaction_facts", StructType([
    StructField("transaction_id", StringType()),
    StructField("transaction_datetime", TimestampType()),
    StructField("transaction_date", DateType()),
    StructField("sender_id", StringType()),
    StructField("sender_version", TimestampType()),
    StructField("receiver_id", StringType()),
    StructField("receiver_version", TimestampType()),
    StructField("transaction_amount", DoubleType()),
]), "transaction_date")


def _with_version(facts: DataFrame, versions: DataFrame, party: str) -> DataFrame:
    """Add the start of the version of ``party`` that held at the time of each transaction.

    A client is one row with all its starts, so the join repeats no transaction.
    """
    held = F.array_max(F.filter("starts", lambda start: start <= F.col("transaction_datetime")))
    return (facts.join(versions, F.col(f"{party}_id") == F.col("customer_id"), "left")
            .withColumn(f"{party}_version", held).drop("customer_id", "starts"))


def build_facts(lake: Lakehouse, silver: DataFrame) -> DataFrame:
    """Bring the fact table in line with ``silver`` and the lakehouse's client history.

    Each transaction id has one row.  ``sender_version`` and ``receiver_version``
    are the ``valid_from`` of a version in the history, or null for a party that
    was no client yet.  Days that ``silver`` no longer holds leave the table.
    """
    versions = client_history(lake).groupBy("customer_id").agg(F.collect_list("valid_from").alias("starts"))
    facts = earliest_versions(silver).select(
        "transaction_id", "transaction_datetime", "transaction_date", "sender_id", "receiver_id", "transaction_amount")
    for party in ("sender", "receiver"):
        facts = _with_version(facts, versions, party)
    name = TRANSACTION_FACTS.name
    lake.create_partitioned_table(TRANSACTION_FACTS)
    staged = store(facts.select(*TRANSACTION_FACTS.schema.names), f"{fresh_folder(lake.spark, 'facts')}/staged")
    days = staged.select("transaction_date").distinct()
    gone = lake.table(name).select("transaction_date").distinct().join(days, "transaction_date", "left_anti").collect()
    lake.overwrite_partitions(staged, name, TRANSACTION_FACTS)
    for row in gone:
        if row.transaction_date is not None:
            lake.drop_partition(name, "transaction_date", row.transaction_date)
    lake.refresh(name)
    return lake.table(name, TRANSACTION_FACTS).select(*TRANSACTION_FACTS.schema.names)
