"""Named queries that write lakehouse tables and read them back.

Each run works in a fresh namespace stored in a new folder under the
session's checkpoint root (a shared file system on a cluster), so runs
never collide and stored intermediates survive lost executors.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import quality
from ledgerlake.operators.generators import generate_clients as make_clients
from ledgerlake.operators.generators import generate_fraud_labels as make_fraud_labels
from ledgerlake.operators.generators import generate_transactions as make_transactions
from ledgerlake.operators.scoring import score_transactions, train_fraud_model, transaction_features
from ledgerlake.plans import client_history as history
from ledgerlake.plans import clients, facts, silver
from ledgerlake.schemas import (BRONZE_COLUMNS, BRONZE_TRANSACTIONS, CLIENT_SCHEMA, LAKEHOUSE_TABLES,
                                MONTHS_LOOKUP, SILVER_COLUMNS, SILVER_TRANSACTIONS, TableSpec)
from ledgerlake.session import fresh_folder, use_utc
from ledgerlake.sources.files import csv_scan, read_table, write_csv
from ledgerlake.sources.messages import message_records
from ledgerlake.sources.tables import Lakehouse


# SQL fragments for the statements of results below (DuckDB dialect, session zone UTC).
_REQUIRED = ("transaction_id IS NOT NULL AND sender_id IS NOT NULL AND receiver_id IS NOT NULL "
             "AND transaction_amount IS NOT NULL AND transaction_currency IS NOT NULL "
             "AND transaction_type IS NOT NULL AND transaction_location IS NOT NULL "
             "AND device_id IS NOT NULL AND NOT isnan(transaction_amount) "
             "AND transaction_amount > 0")
_MARK = "(SELECT coalesce(max(transaction_date), DATE '1970-01-01') FROM silver_transactions)"
_SILVER_SELECT = """
SELECT c.transaction_id, c.sender_id, c.receiver_id, c.transaction_amount,
       c.transaction_currency, c.transaction_datetime,
       CAST(c.transaction_datetime AS DATE) AS transaction_date, m.month_name AS transaction_month,
       strftime(c.transaction_datetime, '%H:%M:%S') AS transaction_time,
       CAST(hour(c.transaction_datetime) AS INTEGER) AS transaction_hour,
       c.transaction_type, c.transaction_location, c.device_id
FROM {0} c LEFT JOIN (SELECT id, min(month_name) AS month_name FROM months_lookup GROUP BY id) m
  ON m.id = month(c.transaction_datetime)
"""
_ISO_TS = ("CASE WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z?)?') "
           "THEN CAST(try_strptime(replace(replace({0}, 'Z', ''), ' ', 'T'), "
           "['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS TIMESTAMPTZ) END")
_ISO_DATE = ("CASE WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
             "THEN CAST(try_strptime({0}, '%Y-%m-%d') AS DATE) END")


def new_lakehouse(spark: SparkSession, purpose: str) -> tuple[Lakehouse, str]:
    """A fresh namespace and a run folder for one job."""
    use_utc(spark)
    folder = fresh_folder(spark, purpose)
    lake = Lakehouse(spark, f"{folder}/warehouse", f"ll_{purpose}_{uuid.uuid4().hex[:8]}")
    return lake, f"{folder}/run"


def with_given_silver(spark: SparkSession, folder: str, purpose: str) -> tuple[Lakehouse, str]:
    """A lakehouse whose silver table holds the given silver rows."""
    lake, run = new_lakehouse(spark, purpose)
    lake.create_partitioned_table(SILVER_TRANSACTIONS)
    lake.append_by_name(read_table(spark, folder, "silver_transactions"), SILVER_TRANSACTIONS.name)
    return lake, run


# -- silver loads ----------------------------------------------------------

BRONZE_TO_SILVER_SQL = "WITH c AS (SELECT DISTINCT * FROM bronze_transactions WHERE " \
    "transaction_datetime IS NOT NULL AND transaction_id NOT IN " \
    "(SELECT transaction_id FROM silver_transactions WHERE transaction_id IS NOT NULL) AND " \
    + _REQUIRED + ")" + _SILVER_SELECT.format("c")


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rows one incremental silver load appends: unloaded ids of any date, cleaned."""
    lake, run = with_given_silver(spark, folder, "b2s")
    bronze, lookup = read_table(spark, folder, "bronze_transactions"), read_table(
        spark, folder, "months_lookup")
    return silver.bronze_to_silver(lake, bronze, lookup, run).appended


BRONZE_TO_SILVER_STRICT_SQL = "WITH c AS (SELECT DISTINCT * FROM bronze_transactions WHERE " \
    f"CAST(transaction_datetime AS DATE) > {_MARK} AND (transaction_id IS NULL OR " \
    "transaction_id NOT IN (SELECT transaction_id FROM silver_transactions WHERE " \
    f"transaction_date >= {_MARK} AND transaction_id IS NOT NULL)) AND " \
    + _REQUIRED + ")" + _SILVER_SELECT.format("c")


def bronze_to_silver_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a load from the high-water mark on appends: after the mark, minus loaded ids."""
    lake, run = with_given_silver(spark, folder, "b2s_strict")
    bronze, lookup = read_table(spark, folder, "bronze_transactions"), read_table(
        spark, folder, "months_lookup")
    return silver.bronze_to_silver(lake, bronze, lookup, run, strict=True).appended


DAILY_CATCHUP_LOAD_SQL = "WITH p AS (SELECT DISTINCT * FROM bronze_transactions WHERE " \
    f"CAST(transaction_datetime AS DATE) > {_MARK} AND transaction_id NOT IN " \
    "(SELECT transaction_id FROM silver_transactions WHERE transaction_id IS NOT NULL) AND " \
    + _REQUIRED + "), c AS (SELECT * EXCLUDE (d, f) FROM (SELECT *, " \
    "CAST(transaction_datetime AS DATE) AS d, min(CAST(transaction_datetime AS DATE)) " \
    "OVER (PARTITION BY transaction_id) AS f FROM p) WHERE d = f)" + _SILVER_SELECT.format("c")


def daily_catchup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a day-by-day catch-up appends after the mark, one silver write per day."""
    lake, run = with_given_silver(spark, folder, "catchup")
    bronze, lookup = read_table(spark, folder, "bronze_transactions"), read_table(
        spark, folder, "months_lookup")
    return silver.daily_catchup_load(lake, bronze, lookup, run)


SILVER_UPSERT_SQL = "WITH v AS (SELECT * FROM bronze_transactions WHERE " \
    "transaction_datetime IS NOT NULL AND " + _REQUIRED + "), e AS (" \
    + _SILVER_SELECT.format("v") + "), pool AS (SELECT * FROM silver_transactions UNION " \
    "SELECT * FROM e) SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY " \
    "transaction_id ORDER BY transaction_datetime DESC NULLS LAST, transaction_amount DESC " \
    "NULLS LAST, sender_id, receiver_id, transaction_currency, transaction_date, " \
    "transaction_month, transaction_time, transaction_hour, transaction_type, " \
    "transaction_location, device_id) AS r FROM pool) WHERE r = 1"


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after merging valid bronze versions: one latest row per transaction id."""
    lake, run = with_given_silver(spark, folder, "upsert")
    bronze, lookup = read_table(spark, folder, "bronze_transactions"), read_table(
        spark, folder, "months_lookup")
    return silver.silver_upsert(lake, bronze, lookup, run)


REPAIR_SILVER_DUPLICATES_SQL = "SELECT DISTINCT * FROM silver_transactions"


# Calendar enrichment of cleaned bronze rows, as SQL over two views.
SILVER_ROWS_SQL = """
SELECT c.*, to_date(c.transaction_datetime) AS transaction_date,
       m.month_name AS transaction_month,
       date_format(c.transaction_datetime, 'HH:mm:ss') AS transaction_time,
       hour(c.transaction_datetime) AS transaction_hour
FROM {clean} c
LEFT JOIN (SELECT id, min(month_name) AS month_name FROM {lookup} GROUP BY id) m
  ON m.id = month(c.transaction_datetime)
WHERE c.transaction_datetime IS NOT NULL
"""

INSERT_SELECT_SQL = "WITH c AS (SELECT DISTINCT * FROM bronze_transactions WHERE " \
    "transaction_datetime IS NOT NULL AND " + _REQUIRED + ")" + _SILVER_SELECT.format("c")


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """An empty silver table after an INSERT ... BY NAME of cleaned, enriched bronze rows."""
    from ledgerlake.operators.cleaning import CleaningChain
    from ledgerlake.sources.views import sql_over_views
    lake, run = new_lakehouse(spark, "insert")
    lake.create_partitioned_table(SILVER_TRANSACTIONS)
    bronze = read_table(spark, folder, "bronze_transactions")
    clean = CleaningChain(silver.standard_rules()).run(bronze.select(*BRONZE_COLUMNS)).clean
    clean.write.mode("overwrite").parquet(f"{run}/clean")
    rows = sql_over_views(spark, SILVER_ROWS_SQL, clean=spark.read.parquet(f"{run}/clean"),
                          lookup=read_table(spark, folder, "months_lookup"))
    rows.createOrReplaceTempView(f"{lake.namespace}_rows")
    lake.insert_select(SILVER_TRANSACTIONS.name, f"SELECT * FROM {lake.namespace}_rows")
    return lake.table(SILVER_TRANSACTIONS.name).select(*SILVER_COLUMNS)


def repair_silver_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after storing every exact duplicate row once."""
    lake, run = with_given_silver(spark, folder, "repair")
    return silver.repair_silver_duplicates(lake, run)


# -- client and label landing ---------------------------------------------

LOAD_CLIENTS_SQL = (
    "SELECT DISTINCT first_name, last_name, phone_number, email, address AS c_address, "
    + _ISO_DATE.format("date_of_birth") + " AS birth_date, customer_id AS client_id, "
    + _ISO_TS.format("registration_datetime") + " AS registration_datetime "
    "FROM raw_customers WHERE customer_id IS NOT NULL")

CONFORM_CLIENTS_SQL = (
    "SELECT first_name, last_name, phone_number, email, address AS c_address, "
    + _ISO_DATE.format("date_of_birth") + " AS birth_date, customer_id AS client_id, "
    + _ISO_TS.format("registration_datetime") + " AS registration_datetime FROM raw_customers")

PARSE_TIMESTAMP_SQL = ("SELECT customer_id, registration_datetime, "
                       + _ISO_TS.format("registration_datetime")
                       + " AS registered_at FROM raw_customers")


def load_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Client rows one landing run appends to an empty bronze client table."""
    lake, run = new_lakehouse(spark, "clients")
    raw = read_table(spark, folder, "raw_customers")
    return clients.load_clients(lake, raw, run).appended.select(*CLIENT_SCHEMA.fieldNames())


LOAD_FRAUD_LABELS_SQL = ("SELECT DISTINCT transaction_id, CAST("
                         + _ISO_DATE.format("labeled_at")
                         + " AS TIMESTAMPTZ) AS labeled_at FROM fraud_flags "
                         "WHERE transaction_id IS NOT NULL")


def load_fraud_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label rows one landing run appends to an empty bronze label table."""
    lake, run = new_lakehouse(spark, "labels")
    flags = read_table(spark, folder, "fraud_flags")
    return clients.load_fraud_labels(lake, flags, run).appended


CLIENT_SNAPSHOT_UPSERT_SQL = (
    "SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY "
    "exported_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, "
    "phone_number DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST, "
    "date_of_birth DESC NULLS LAST, registration_datetime DESC NULLS LAST, "
    "current_balance DESC NULLS LAST) AS r FROM raw_customers WHERE customer_id IS NOT NULL) "
    "WHERE r = 1")


def client_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current-client table after merging all exports."""
    lake, _ = new_lakehouse(spark, "snapshot")
    return clients.client_snapshot_upsert(lake, read_table(spark, folder, "raw_customers"))


_CLIENT_DETAILS = ("first_name, last_name, phone_number, email, address, date_of_birth, registration_datetime, "
                   "current_balance")
CLIENT_HISTORY_SQL = f"""
WITH e AS (SELECT *, row({_CLIENT_DETAILS}) AS d, row_number() OVER (PARTITION BY customer_id, exported_at ORDER BY
             {" DESC NULLS LAST, ".join(_CLIENT_DETAILS.split(", "))} DESC NULLS LAST) AS r FROM raw_customers),
s AS (SELECT *, lag(d) OVER w AS before, row_number() OVER w AS nr FROM e WHERE r = 1
      WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at))
SELECT customer_id, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY customer_id ORDER BY exported_at) AS valid_to, {_CLIENT_DETAILS}
FROM s WHERE nr = 1 OR d IS DISTINCT FROM before
"""


def client_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each client's details with the period in which it held."""
    lake, _ = new_lakehouse(spark, "history")
    history.merge_exports(lake, read_table(spark, folder, "raw_customers"))
    return history.client_history(lake)


TRANSACTION_FACTS_SQL = f"""
WITH v AS ({CLIENT_HISTORY_SQL}),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_datetime NULLS LAST,
      {", ".join(f"{c} NULLS LAST" for c in SILVER_COLUMNS)}) AS r FROM silver_transactions) WHERE r = 1)
SELECT transaction_id, transaction_datetime, transaction_date, sender_id, s.valid_from AS sender_version,
       receiver_id, q.valid_from AS receiver_version, transaction_amount
FROM t LEFT JOIN v s ON s.customer_id = sender_id AND s.valid_from <= transaction_datetime
                    AND (s.valid_to IS NULL OR s.valid_to > transaction_datetime)
       LEFT JOIN v q ON q.customer_id = receiver_id AND q.valid_from <= transaction_datetime
                    AND (q.valid_to IS NULL OR q.valid_to > transaction_datetime)
"""


def transaction_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The gold fact table: clean transactions linked to their parties' details of that moment."""
    lake, _ = new_lakehouse(spark, "facts")
    history.merge_exports(lake, read_table(spark, folder, "raw_customers"))
    return facts.build_facts(lake, read_table(spark, folder, "silver_transactions"))


# -- catalog operations ---------------------------------------------------

BOOTSTRAP_LAKEHOUSE_SQL = """
SELECT table_name, CAST(column_count AS INTEGER) AS column_count,
       CAST(row_count AS BIGINT) AS row_count
FROM (VALUES ('bronze_transactions', 9, 0), ('bronze_clients', 8, 0),
             ('bronze_fraud_labels', 2, 0), ('months_lookup', 2, 12),
             ('silver_transactions', 13, 0)) t(table_name, column_count, row_count)
"""


def bootstrap_lakehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create the lakehouse tables twice over a catalog holding the given month lookup."""
    lake, _ = new_lakehouse(spark, "bootstrap")
    lake.create_partitioned_table(MONTHS_LOOKUP)
    lake.append_by_name(read_table(spark, folder, "months_lookup"), MONTHS_LOOKUP.name)
    lake.bootstrap()
    lake.bootstrap()
    rows = [(spec.name, lake.declared_columns(spec)) for spec in LAKEHOUSE_TABLES]
    counts = None
    for name, ncols in rows:
        one = lake.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(ncols).cast("int").alias("column_count"),
            F.col("row_count").cast("bigint"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


SEED_MONTHS_SQL = ("SELECT CAST(id AS INTEGER) AS id, month_name FROM (VALUES (1, 'JAN'), "
                   "(2, 'FEB'), (3, 'MAR'), (4, 'APR'), (5, 'MAY'), (6, 'JUN'), (7, 'JUL'), "
                   "(8, 'AUG'), (9, 'SEP'), (10, 'OCT'), (11, 'NOV'), (12, 'DEC')) "
                   "t(id, month_name)")


def seed_months(spark: SparkSession, folder: str) -> DataFrame:
    """The month lookup after seeding it twice over the given (doubled) rows."""
    lake, _ = new_lakehouse(spark, "months")
    lake.create_partitioned_table(MONTHS_LOOKUP)
    lake.append_by_name(read_table(spark, folder, "months_lookup"), MONTHS_LOOKUP.name)
    lake.seed_lookup()
    lake.seed_lookup()
    return lake.table(MONTHS_LOOKUP.name)


TABLE_ROUND_TRIP_SQL = "SELECT * FROM bronze_transactions"


def table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows saved to a catalog table and read back by name."""
    lake, _ = new_lakehouse(spark, "roundtrip")
    bronze = read_table(spark, folder, "bronze_transactions")
    bronze.select(*BRONZE_COLUMNS).write.saveAsTable(f"{lake.namespace}.bronze_copy")
    return spark.table(f"{lake.namespace}.bronze_copy")


PARTITIONED_BRONZE_LAYOUT_SQL = ("SELECT CAST(transaction_datetime AS DATE) AS partition_date, "
                                 "count(*) AS rows FROM bronze_transactions GROUP BY 1")


def partitioned_bronze_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per day partition of a bronze table partitioned by transaction day."""
    lake, _ = new_lakehouse(spark, "layout")
    lake.create_partitioned_table(BRONZE_TRANSACTIONS)
    lake.append_by_name(read_table(spark, folder, "bronze_transactions"),
                        BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS)
    stored = spark.table(lake.name(BRONZE_TRANSACTIONS.name))
    return (stored.groupBy(F.col(BRONZE_TRANSACTIONS.helper_column).alias("partition_date"))
            .agg(F.count("*").alias("rows")))


CREATE_TABLE_AS_SELECT_SQL = "SELECT * FROM bronze_transactions WHERE transaction_amount > 90"


def create_table_as_select(spark: SparkSession, folder: str) -> DataFrame:
    """``large_amounts`` after a create from amounts > 90 and a second create from > 50."""
    lake, _ = new_lakehouse(spark, "ctas")
    bronze = read_table(spark, folder, "bronze_transactions")
    lake.create_table_as_select("large_amounts", bronze.where(F.col("transaction_amount") > 90))
    lake.create_table_as_select("large_amounts", bronze.where(F.col("transaction_amount") > 50))
    return lake.table("large_amounts")


RECREATE_TABLE_SQL = "SELECT * FROM bronze_transactions WHERE transaction_type = 'transfer'"


def recreate_table(spark: SparkSession, folder: str) -> DataFrame:
    """``bronze_copy`` dropped, recreated empty, then given only the transfer rows."""
    lake, _ = new_lakehouse(spark, "recreate")
    spec = TableSpec("bronze_copy", BRONZE_TRANSACTIONS.schema, None)
    bronze = read_table(spark, folder, "bronze_transactions")
    lake.create_partitioned_table(spec)
    lake.append_by_name(bronze, spec.name)
    lake.recreate_table(spec)
    lake.append_by_name(bronze.where(F.col("transaction_type") == "transfer"), spec.name)
    return lake.table(spec.name)


APPEND_BY_NAME_SQL = ("SELECT device_id, receiver_id, sender_id, transaction_amount, "
                      "transaction_currency, transaction_datetime, transaction_id, "
                      "transaction_location, transaction_type FROM bronze_transactions")


def append_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows appended by name to a table whose columns are in alphabetical order."""
    lake, _ = new_lakehouse(spark, "byname")
    spec = TableSpec("bronze_sorted", _sorted_schema(BRONZE_TRANSACTIONS.schema), None)
    lake.create_partitioned_table(spec)
    lake.append_by_name(read_table(spark, folder, "bronze_transactions"), spec.name)
    return lake.table(spec.name)


def _sorted_schema(schema):
    from pyspark.sql.types import StructType
    return StructType(sorted(schema.fields, key=lambda f: f.name))


def csv_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Client records written as headed CSV, read back as text and made a table (twice)."""
    lake, run = new_lakehouse(spark, "csv")
    write_csv(read_table(spark, folder, "raw_customers"), f"{run}/customers_csv")
    for _ in range(2):
        lake.create_table_as_select("customers_csv", csv_scan(spark, f"{run}/customers_csv"))
    return lake.table("customers_csv")


QUARANTINE_BAD_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN transaction_id IS NULL THEN 'missing_value:transaction_id' END,
    CASE WHEN sender_id IS NULL THEN 'missing_value:sender_id' END,
    CASE WHEN receiver_id IS NULL THEN 'missing_value:receiver_id' END,
    CASE WHEN transaction_amount IS NULL OR isnan(transaction_amount)
         THEN 'missing_value:transaction_amount' END,
    CASE WHEN transaction_currency IS NULL THEN 'missing_value:transaction_currency' END,
    CASE WHEN transaction_type IS NULL THEN 'missing_value:transaction_type' END,
    CASE WHEN transaction_location IS NULL THEN 'missing_value:transaction_location' END,
    CASE WHEN device_id IS NULL THEN 'missing_value:device_id' END,
    CASE WHEN NOT isnan(transaction_amount) AND transaction_amount <= 0 THEN 'negative_value' END,
    CASE WHEN transaction_datetime IS NULL THEN 'missing_time' END,
    CASE WHEN sender_id = receiver_id THEN 'self_transfer' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT * FROM bronze_transactions))
WHERE len(reasons) > 0
"""


def quarantine_bad_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bronze rows that cannot reach silver, with every reason, as a stored table."""
    lake, _ = new_lakehouse(spark, "quarantine")
    rows = quality.quarantine_bad_transactions(read_table(spark, folder, "bronze_transactions"))
    rows.write.saveAsTable(f"{lake.namespace}.quarantine")
    return lake.table("quarantine")


def malformed_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable messages with raw bytes and reason, written to a rejects table."""
    from ledgerlake.plans.reports import malformed_messages
    lake, _ = new_lakehouse(spark, "rejects")
    malformed_messages(spark, folder).write.saveAsTable(f"{lake.namespace}.message_rejects")
    return lake.table("message_rejects")


def publish_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows published as keyed JSON records to a folder, read back."""
    _, run = new_lakehouse(spark, "publish")
    bronze = read_table(spark, folder, "bronze_transactions")
    message_records(bronze).write.mode("overwrite").parquet(f"{run}/topic")
    return spark.read.parquet(f"{run}/topic")


# -- generators and scoring --------------------------------------------------

def generate_clients(spark: SparkSession, folder: str) -> DataFrame:
    """As many seeded synthetic client records as the client export has."""
    use_utc(spark)
    return make_clients(spark, read_table(spark, folder, "raw_customers").count(), seed=5,
                        exported_at=dt.datetime(2026, 1, 1))


def generate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """100,000 seeded synthetic transactions among the exported clients."""
    use_utc(spark)
    return make_transactions(spark, read_table(spark, folder, "raw_customers"), 100000, seed=11,
                             start=dt.date(2025, 1, 1), end=dt.date(2025, 12, 31))


def generate_fraud_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded fraud labels for one in fifteen silver transactions, 0 to 3 days later."""
    use_utc(spark)
    return make_fraud_labels(read_table(spark, folder, "silver_transactions"), 1 / 15, seed=3)


# Transactions first seen on or after this date are scored; earlier ones train.
SCORING_CUTOFF = dt.date(2025, 10, 1)


def fraud_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud risk scores for recent transactions from a model trained on earlier flags."""
    _, run = new_lakehouse(spark, "scoring")
    silver_rows = read_table(spark, folder, "silver_transactions").select(*SILVER_COLUMNS)
    raw = read_table(spark, folder, "raw_customers")
    flags = read_table(spark, folder, "fraud_flags")
    features = transaction_features(silver_rows, raw)
    features.write.mode("overwrite").parquet(f"{run}/features")
    features = spark.read.parquet(f"{run}/features")
    model = train_fraud_model(features, flags, SCORING_CUTOFF, f"{run}/model")
    return score_transactions(model, features, SCORING_CUTOFF)
