"""Named queries that run the streaming jobs over a recorded topic until drained.

The recorded topic is the ``transaction_messages`` table of a table folder,
one Parquet file or a folder of them, read as a file stream; against a live
broker the same jobs take :func:`ledgerlake.sources.messages.kafka_source`
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import table_jobs
from ledgerlake.plans.client_history import DETAILS
from ledgerlake.plans.reports import ISO_TS_SQL, PARSED_MESSAGES_SQL
from ledgerlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, BRONZE_TRANSACTIONS, MESSAGE_SCHEMA
from ledgerlake.session import fresh_folder, use_utc
from ledgerlake.sources.files import read_table, stream_table
from ledgerlake.streaming import clients, ingest, matches, monitors
from ledgerlake.streaming.sinks import read_batches

# Bounds a micro-batch when a recorded topic has many files.
FILES_PER_BATCH = 64


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, folder, "transaction_messages", MESSAGE_SCHEMA, FILES_PER_BATCH)


DRAIN_MESSAGES_SQL = ("SELECT topic, \"partition\", \"offset\", key, value, \"timestamp\" "
                      "FROM transaction_messages")


def drain_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the topic once, with its coordinates."""
    run = fresh_folder(spark, "drain")
    ingest.drain_messages(_topic(spark, folder), f"{run}/records",
                          f"{run}/checkpoint").awaitTermination()
    return read_batches(spark, f"{run}/records", MESSAGE_SCHEMA).select(*ingest.RECORD_COLUMNS)


STREAM_TO_BRONZE_SQL = (f"WITH {PARSED_MESSAGES_SQL} SELECT {', '.join(BRONZE_COLUMNS)} "
                        "FROM parsed WHERE reason IS NULL")


def stream_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze table after streaming the topic into it, malformed records set aside."""
    lake, run = table_jobs.new_lakehouse(spark, "ingest")
    ingest.stream_to_bronze(_topic(spark, folder), lake, f"{run}/stream").awaitTermination()
    return lake.table(BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS)


_TEXT_DETAILS = ", ".join(f"CASE WHEN json_type(txt, '$.{c}') = 'VARCHAR' THEN json_extract_string(txt, '$.{c}') END AS {c}"
                          for c in DETAILS if c != "current_balance")
APPLY_CLIENT_CHANGES_SQL = f"""
WITH r AS (SELECT *, try(decode(value)) AS txt FROM client_messages),
m AS (SELECT *, CASE WHEN json_type(txt, '$.changed_at') = 'VARCHAR'
                     THEN {ISO_TS_SQL.format("json_extract_string(txt, '$.changed_at')")} END AS updated_at
      FROM r WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
               AND json_type(txt, '$.customer_id') = 'VARCHAR'),
states AS (
  SELECT json_extract_string(txt, '$.customer_id') AS customer_id, {_TEXT_DETAILS},
         CASE WHEN json_type(txt, '$.current_balance') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(txt, '$.current_balance') AS DOUBLE) END AS current_balance, updated_at,
         coalesce(json_type(txt, '$.operation') = 'VARCHAR' AND json_extract_string(txt, '$.operation') = 'delete', false)
           AS deleted, "timestamp", "partition", "offset"
  FROM m WHERE updated_at IS NOT NULL
  UNION ALL
  SELECT customer_id, {", ".join(DETAILS)}, exported_at, false, NULL, NULL, NULL FROM raw_customers),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, "timestamp" DESC NULLS LAST,
             "partition" DESC NULLS LAST, "offset" DESC NULLS LAST,
             {", ".join(f"{c} DESC NULLS LAST" for c in DETAILS)}) AS r FROM states)
SELECT customer_id, {", ".join(DETAILS)}, updated_at FROM ranked WHERE r = 1 AND NOT deleted
"""


def apply_client_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The current clients after the export and every change of the client topic."""
    lake, run = table_jobs.new_lakehouse(spark, "clients")
    clients.merge_states(lake, clients.exported_states(read_table(spark, folder, "raw_customers")))
    records = stream_table(spark, folder, "client_messages", MESSAGE_SCHEMA, FILES_PER_BATCH)
    clients.follow_client_topic(records, lake, f"{run}/stream").awaitTermination()
    return clients.current_clients(lake)


STREAM_MALFORMED_COUNT_SQL = f"""
WITH {PARSED_MESSAGES_SQL}
SELECT date_trunc('hour', "timestamp") AS window_start, count(*) AS records,
       count(reason) AS malformed
FROM parsed GROUP BY 1
"""


def stream_malformed_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records and malformed records per broker hour, from the live stream."""
    run = fresh_folder(spark, "malformed")
    monitors.malformed_per_hour(_topic(spark, folder), f"{run}/windows",
                                f"{run}/checkpoint").awaitTermination()
    return monitors.latest_windows(spark, f"{run}/windows")


_FIRSTS = f"""
{PARSED_MESSAGES_SQL},
firsts AS (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
             ORDER BY "timestamp", "partition", "offset") AS r
           FROM parsed WHERE reason IS NULL AND transaction_id IS NOT NULL) WHERE r = 1)
"""

STREAM_DEDUPE_SQL = f"WITH {_FIRSTS} SELECT {', '.join(BRONZE_COLUMNS)} FROM firsts"


def stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of each transaction id from the stream."""
    run = fresh_folder(spark, "dedupe")
    monitors.run_changes(_topic(spark, folder), f"{run}/checkpoint", {}).awaitTermination()
    return monitors.deduplicated(spark, monitors.kept_changes(f"{run}/checkpoint"))


STREAM_HOURLY_VOLUME_SQL = f"""
WITH {_FIRSTS}
SELECT date_trunc('hour', transaction_datetime) AS window_start, count(*) AS transactions,
       CAST(coalesce(sum(round(CAST(CASE WHEN NOT isnan(transaction_amount)
            THEN transaction_amount END AS DECIMAL(38,18)), 2)), 0) AS DECIMAL(18,2)) AS amount_total
FROM firsts WHERE transaction_datetime IS NOT NULL GROUP BY 1
"""


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and money per event-time hour from the deduplicated stream."""
    run = fresh_folder(spark, "hourly")
    consumers = {"hourly": (monitors.hourly_volume_deltas, f"{run}/hourly")}
    monitors.run_changes(_topic(spark, folder), f"{run}/checkpoint",
                         consumers).awaitTermination()
    return monitors.hourly_volume(spark, f"{run}/hourly")


STREAM_BALANCE_UPDATES_SQL = f"""
WITH {_FIRSTS},
ok AS (SELECT *, round(CAST(transaction_amount AS DECIMAL(38,18)), 2) AS amt FROM firsts
       WHERE sender_id IS NOT NULL AND receiver_id IS NOT NULL
         AND transaction_datetime IS NOT NULL AND transaction_amount > 0
         AND NOT isnan(transaction_amount)),
c AS (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL),
e AS (SELECT receiver_id AS customer_id, amt AS received, 0 AS sent FROM ok
      UNION ALL SELECT sender_id, 0, amt FROM ok)
SELECT customer_id, CAST(sum(received) AS DECIMAL(18,2)) AS received,
       CAST(sum(sent) AS DECIMAL(18,2)) AS sent,
       CAST(sum(received) - sum(sent) AS DECIMAL(18,2)) AS net_change
FROM e WHERE customer_id IN (SELECT customer_id FROM c) GROUP BY customer_id
"""


def stream_balance_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client money received, sent and net, kept current from the stream."""
    run = fresh_folder(spark, "balances")
    clients = read_table(spark, folder, "raw_customers")
    consumers = {"balances": (monitors.balance_deltas(clients), f"{run}/balances")}
    monitors.run_changes(_topic(spark, folder), f"{run}/checkpoint",
                         consumers).awaitTermination()
    return monitors.client_balances(spark, f"{run}/balances")


STREAM_TO_SILVER_SQL = table_jobs.BRONZE_TO_SILVER_SQL


def stream_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that streaming promotion appends to silver from the landed bronze table."""
    from ledgerlake.streaming.promote import promoted_rows
    from ledgerlake.streaming.promote import stream_to_silver as promote
    lake, run = table_jobs.with_given_silver(spark, folder, "stream_silver")
    rows = stream_table(spark, folder, "bronze_transactions", BRONZE_SCHEMA)
    lookup = read_table(spark, folder, "months_lookup")
    promote(rows, lake, lookup, run, f"{run}/checkpoint").awaitTermination()
    return promoted_rows(spark, run)


STREAM_FRAUD_MATCHES_SQL = f"""
WITH {_FIRSTS},
l AS (SELECT DISTINCT transaction_id, CASE WHEN regexp_full_match(labeled_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
             THEN CAST(try_strptime(labeled_at, '%Y-%m-%d') AS DATE) END AS label_date FROM fraud_flags)
SELECT transaction_id, label_date, sender_id, receiver_id, transaction_amount, transaction_datetime,
       CAST(label_date - CAST(transaction_datetime AS DATE) AS INTEGER) AS lag_days
FROM firsts JOIN l USING (transaction_id)
"""


def stream_fraud_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud labels with their transactions of the live topic, both read as streams."""
    state = fresh_folder(spark, "matches")
    labels = stream_table(spark, folder, "fraud_flags", matches.LABEL_SCHEMA)
    running = [matches.match_transactions(_topic(spark, folder), state), matches.match_labels(labels, state)]
    for query in running:
        query.awaitTermination()
    return matches.fraud_matches(spark, state)
