"""Named read-only queries over a folder of lakehouse tables.

Each function takes a session and the folder holding ``<table>.parquet``
files and returns a lazy DataFrame.  Where a query's result can be stated
in plain SQL, the statement sits beside it as a ``*_SQL`` constant over
views named like the tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.messages import decode_messages, parse_with_schema, sample_schema
from ledgerlake.functions.times import calendar_columns, iso_timestamp
from ledgerlake.operators import analytics, incremental, ledger, money_trail, quality, transforms
from ledgerlake.operators.cleaning import CleaningChain
from ledgerlake.operators.message_fields import message_fields
from ledgerlake.operators.rules import (DropDuplicates, DropMissing, ExpressionRule, KeepPositive,
                                        RejectSelfTransfers, Rule, ValidateColumnTypes, ValidateDates,
                                        ValidateRegex)
from ledgerlake.operators.sender_history import sender_history
from ledgerlake.plans.clients import EMAIL_PATTERN
from ledgerlake.plans.silver import standard_rules
from ledgerlake.schemas import BRONZE_COLUMNS, RAW_CLIENT_COLUMNS, REQUIRED_COLUMNS, SILVER_COLUMNS
from ledgerlake.session import fresh_folder, use_utc
from ledgerlake.sources.files import read_table
from ledgerlake.sources.views import sql_over_views


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, n) for n in names]


def _checked(spark: SparkSession, name: str, rules: Rule | list[Rule], rows: DataFrame, key: str) -> DataFrame:
    """The rows that ``rules`` keep; what they found stays available in the session.

    The checked rows are stored once.  Temporary views show their other sides:
    ``<name>_findings`` each finding with the row's key, ``<name>_rejected`` the
    removed rows and ``<name>_counts`` the rows entering and leaving each rule.
    """
    result = CleaningChain(rules).run(rows).materialize(f"{fresh_folder(spark, name)}/checked")
    result.violations([key]).createOrReplaceTempView(f"{name}_findings")
    result.rejected.createOrReplaceTempView(f"{name}_rejected")
    result.counts().createOrReplaceTempView(f"{name}_counts")
    return result.clean


# Shared SQL fragments: cents rounding and the silver validity test.
_CENTS = "round(CAST({0} AS DECIMAL(38,18)), 2)"
_REQUIRED_OK = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS)


# -- filters and rules -------------------------------------------------------

LARGE_AMOUNT_SQL = "SELECT * FROM bronze_transactions WHERE transaction_amount > 90"


def large_amount_query(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transactions with an amount strictly above 90 (NaN passes, null fails)."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return transforms.threshold_filter(bronze, "transaction_amount", 90)


DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM bronze_transactions"


def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bronze rows; the rule's counts report how many copies went."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return _checked(spark, "drop_duplicates", DropDuplicates(), bronze, "transaction_id")


DROP_MISSING_SQL = (f"SELECT * FROM bronze_transactions WHERE {_REQUIRED_OK} "
                    "AND NOT isnan(transaction_amount)")


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with every required value present (a NaN amount counts as missing)."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return _checked(spark, "drop_missing", DropMissing(REQUIRED_COLUMNS), bronze, "transaction_id")


KEEP_POSITIVE_SQL = "SELECT * FROM bronze_transactions WHERE transaction_amount > 0"


def keep_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with an amount above zero; zero, negatives and null go, NaN stays."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return _checked(spark, "keep_positive", KeepPositive(["transaction_amount"]), bronze, "transaction_id")


REJECT_SELF_TRANSFERS_SQL = ("SELECT * FROM bronze_transactions WHERE sender_id IS NULL "
                             "OR receiver_id IS NULL OR sender_id <> receiver_id")


def reject_self_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows whose sender and receiver are not the same party."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return _checked(spark, "reject_self_transfers", RejectSelfTransfers(), bronze, "transaction_id")


# The only currency text the currency rule accepts.
USD = "USD"

CURRENCY_RULE_SQL = "SELECT * FROM bronze_transactions WHERE transaction_currency = 'USD'"


def currency_rule() -> ExpressionRule:
    """A user rule: the currency must be exactly 'USD'."""
    return ExpressionRule("currency_rule", "transaction_currency",
                          F.col("transaction_currency") == F.lit(USD), "invalid_currency")


def currency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows whose currency is exactly USD; others are reported."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return _checked(spark, "currency_rule", currency_rule(), bronze, "transaction_id")


CLEAN_TRANSACTIONS_SQL = (f"SELECT DISTINCT * FROM bronze_transactions WHERE {_REQUIRED_OK} "
                          "AND NOT isnan(transaction_amount) AND transaction_amount > 0")


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after the cleaning chain: duplicates, missing values, positive amounts."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return _checked(spark, "clean_transactions", standard_rules(), bronze, "transaction_id")


RULE_ROW_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM bronze_transactions),
m AS (SELECT * FROM d WHERE {_REQUIRED_OK} AND NOT isnan(transaction_amount)),
p AS (SELECT * FROM m WHERE transaction_amount > 0)
SELECT 'drop_duplicates' AS rule, 1 AS position,
       (SELECT count(*) FROM bronze_transactions) AS rows_in, (SELECT count(*) FROM d) AS rows_out
UNION ALL SELECT 'drop_missing', 2, (SELECT count(*) FROM d), (SELECT count(*) FROM m)
UNION ALL SELECT 'keep_positive', 3, (SELECT count(*) FROM m), (SELECT count(*) FROM p)
"""


def rule_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows entering and leaving each rule of the cleaning chain, from one pass."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return CleaningChain(standard_rules()).run(bronze).counts()


VIOLATION_REPORT_SQL = f"""
WITH g AS (SELECT *, count(*) AS n FROM bronze_transactions GROUP BY ALL),
dup AS (SELECT 'drop_duplicates' AS rule, NULL::VARCHAR AS column_name,
               'duplicate_row' AS error_type, transaction_id, n - 1 AS k FROM g WHERE n > 1),
miss AS (
  {' UNION ALL '.join(
      f"SELECT 'drop_missing', '{c}', 'missing_value', transaction_id, 1 FROM g WHERE "
      + (f"{c} IS NULL OR isnan({c})" if c == 'transaction_amount' else f"{c} IS NULL")
      for c in REQUIRED_COLUMNS)}),
kept AS (SELECT * FROM g WHERE {_REQUIRED_OK} AND NOT isnan(transaction_amount)),
neg AS (SELECT 'keep_positive', 'transaction_amount', 'negative_value', transaction_id, 1
        FROM kept WHERE transaction_amount <= 0),
allf AS (SELECT * FROM dup UNION ALL SELECT * FROM miss UNION ALL SELECT * FROM neg)
SELECT rule, column_name, error_type, transaction_id, CAST(sum(k) AS BIGINT) AS rows
FROM allf GROUP BY ALL
"""


def violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the cleaning chain by rule, column, error type and transaction id.

    The findings are written as JSON lines by the executors (nothing passes
    through the driver) and the report is read back from those files.
    """
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    found = CleaningChain(standard_rules()).run(bronze).violations(["transaction_id"])
    report = (found.groupBy("rule", "column_name", "error_type", "transaction_id")
              .agg(F.sum("rows").cast("bigint").alias("rows")))
    path = f"{fresh_folder(spark, 'violations')}/findings"
    report.write.mode("overwrite").json(path)
    return spark.read.schema(report.schema).json(path)


VALIDATE_EMAIL_SQL = (
    "SELECT customer_id, first_name, last_name, phone_number, email, address, date_of_birth, "
    "registration_datetime, current_balance FROM raw_customers "
    "WHERE regexp_matches(email, '^[A-Za-z0-9_.%+-]+@[A-Za-z0-9_.-]+\\.[a-zA-Z]{2,}$')")


def validate_email(spark: SparkSession, folder: str) -> DataFrame:
    """Client records whose email matches the export's email pattern."""
    (raw,) = _tables(spark, folder, "raw_customers")
    cols = [c for c in RAW_CLIENT_COLUMNS if c != "exported_at"]
    return _checked(spark, "validate_email", ValidateRegex({"email": EMAIL_PATTERN}), raw.select(*cols), "customer_id")


VALIDATE_BIRTH_DATES_SQL = (
    "SELECT customer_id, first_name, last_name, phone_number, email, address, "
    "CASE WHEN regexp_full_match(date_of_birth, '\\d{4}-\\d{2}-\\d{2}') "
    "THEN try_strptime(date_of_birth, '%Y-%m-%d')::DATE END AS date_of_birth, "
    "registration_datetime, current_balance FROM raw_customers")


def validate_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Client records with the birth date as a DATE; unreadable text becomes null."""
    (raw,) = _tables(spark, folder, "raw_customers")
    cols = [c for c in RAW_CLIENT_COLUMNS if c != "exported_at"]
    return _checked(spark, "validate_birth_dates", ValidateDates(["date_of_birth"]), raw.select(*cols), "customer_id")


# Expected silver column types checked by the type report.
EXPECTED_SILVER_TYPES = {
    "transaction_amount": "DECIMAL(18,2)",
    "transaction_hour": "BIGINT",
    "transaction_date": "DATE",
    "transaction_datetime": "TIMESTAMP",
    "amount_usd": "DOUBLE",
}


VALIDATE_TYPES_SQL = """
WITH d AS (SELECT column_name,
                  CASE column_type WHEN 'INTEGER' THEN 'INT'
                                   WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMP'
                                   ELSE column_type END AS actual_type
           FROM (DESCRIBE silver_transactions)),
e AS (SELECT * FROM (VALUES ('transaction_amount', 'DECIMAL(18,2)'),
                            ('transaction_hour', 'BIGINT'), ('transaction_date', 'DATE'),
                            ('transaction_datetime', 'TIMESTAMP'), ('amount_usd', 'DOUBLE'))
      t(column_name, expected_type))
SELECT e.column_name, e.expected_type, d.actual_type
FROM e JOIN d ON d.column_name = e.column_name
WHERE e.expected_type <> d.actual_type
"""


def validate_types(spark: SparkSession, folder: str) -> DataFrame:
    """Silver columns whose declared type differs from the expected one; reads no rows."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    return ValidateColumnTypes(EXPECTED_SILVER_TYPES).report(silver)


# -- incremental selection -----------------------------------------------

HIGH_WATER_MARK_SQL = ("SELECT coalesce(max(transaction_date), DATE '1970-01-01') AS mark "
                       "FROM silver_transactions")


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The latest loaded silver date, or 1970-01-01 when there is none."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    return incremental.high_water_mark_frame(silver)


_MARK = ("(SELECT coalesce(max(transaction_date), DATE '1970-01-01') FROM silver_transactions)")

INCREMENTAL_SLICE_SQL = (f"SELECT * FROM bronze_transactions "
                         f"WHERE CAST(transaction_datetime AS DATE) > {_MARK}")


def incremental_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows dated strictly after silver's high-water mark."""
    bronze, silver = _tables(spark, folder, "bronze_transactions", "silver_transactions")
    return incremental.incremental_slice(bronze, incremental.high_water_mark(silver))


INCREMENTAL_ANTI_JOIN_SQL = f"""
SELECT b.* FROM bronze_transactions b
WHERE CAST(b.transaction_datetime AS DATE) > {_MARK}
  AND (b.transaction_id IS NULL OR b.transaction_id NOT IN (
       SELECT transaction_id FROM silver_transactions
       WHERE transaction_date >= {_MARK} AND transaction_id IS NOT NULL))
"""


def incremental_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Rows after the mark minus ids silver holds on or after the mark date."""
    bronze, silver = _tables(spark, folder, "bronze_transactions", "silver_transactions")
    mark = incremental.high_water_mark(silver)
    return incremental.incremental_anti_join(incremental.incremental_slice(bronze, mark),
                                             silver, mark)


LATE_ARRIVAL_BACKFILL_SQL = f"""
SELECT b.* FROM bronze_transactions b
WHERE b.transaction_datetime IS NOT NULL
  AND CAST(b.transaction_datetime AS DATE) >= {_MARK} - 3
  AND (b.transaction_id IS NULL OR b.transaction_id NOT IN (
       SELECT transaction_id FROM silver_transactions
       WHERE transaction_date >= {_MARK} - 3 AND transaction_id IS NOT NULL))
"""


def late_arrival_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamped rows not yet loaded, within three days before the mark and later."""
    bronze, silver = _tables(spark, folder, "bronze_transactions", "silver_transactions")
    mark = incremental.high_water_mark(silver)
    return incremental.late_arrival_backfill(bronze, silver, mark, lookback_days=3)


# Rows dated after the mark, unless silver already has their id from the mark
# date on.  The mark is a literal, so the date bound reaches both scans.
NEW_ROWS_SQL = """
SELECT landed.* FROM {bronze} AS landed
LEFT ANTI JOIN {silver} AS kept
  ON kept.transaction_id = landed.transaction_id AND kept.transaction_date >= DATE '{mark}'
WHERE landed.transaction_datetime >= DATE '{mark}' + INTERVAL 1 DAY
"""


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    """Rows after the mark minus ids loaded since it, selected by SQL over views."""
    bronze, silver = _tables(spark, folder, "bronze_transactions", "silver_transactions")
    mark = incremental.high_water_mark(silver)
    return sql_over_views(spark, NEW_ROWS_SQL, {"mark": mark}, bronze=bronze, silver=silver)


BRONZE_SILVER_RECONCILIATION_SQL = f"""
WITH b AS (SELECT CAST(transaction_datetime AS DATE) AS txn_date, transaction_id,
                  ({_REQUIRED_OK} AND NOT isnan(transaction_amount)
                   AND transaction_amount > 0) AS valid
           FROM bronze_transactions WHERE transaction_datetime IS NOT NULL),
s AS (SELECT transaction_date AS txn_date, transaction_id FROM silver_transactions
      WHERE transaction_date IS NOT NULL),
dates AS (SELECT txn_date FROM b UNION SELECT txn_date FROM s)
SELECT d.txn_date,
  (SELECT count(DISTINCT transaction_id) FROM b WHERE b.txn_date = d.txn_date) AS bronze_ids,
  (SELECT count(DISTINCT transaction_id) FROM s WHERE s.txn_date = d.txn_date) AS silver_ids,
  (SELECT count(DISTINCT transaction_id) FROM b WHERE b.txn_date = d.txn_date AND b.valid
     AND transaction_id NOT IN (SELECT transaction_id FROM silver_transactions
                                WHERE transaction_id IS NOT NULL)) AS missing_ids
FROM dates d
"""


def bronze_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: bronze ids, silver ids and valid bronze ids that never reached silver."""
    bronze, silver = _tables(spark, folder, "bronze_transactions", "silver_transactions")
    return quality.bronze_silver_reconciliation(bronze, silver)


# -- calendar and lookup ------------------------------------------------

CALENDAR_COLUMNS_SQL = """
SELECT transaction_id, transaction_datetime,
       CAST(transaction_datetime AS DATE) AS transaction_date,
       strftime(transaction_datetime, '%H:%M:%S') AS transaction_time,
       CAST(hour(transaction_datetime) AS INTEGER) AS transaction_hour,
       CAST(month(transaction_datetime) AS INTEGER) AS month_number
FROM bronze_transactions
"""


def calendar_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Date, clock time, hour and month number of each bronze transaction time."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return calendar_columns(bronze.select("transaction_id", "transaction_datetime"))


MONTH_LOOKUP_JOIN_SQL = """
SELECT b.transaction_id, b.transaction_datetime, m.month_name AS transaction_month
FROM bronze_transactions b
LEFT JOIN (SELECT id, min(month_name) AS month_name FROM months_lookup GROUP BY id) m
  ON m.id = month(b.transaction_datetime)
"""


def month_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze transaction with its month name from the lookup."""
    bronze, lookup = _tables(spark, folder, "bronze_transactions", "months_lookup")
    return transforms.month_lookup_join(
        bronze.select("transaction_id", "transaction_datetime"), lookup,
        F.month("transaction_datetime"))


PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c + ' NULLS LAST' for c in ['transaction_datetime', 'transaction_id'] + [c for c in SILVER_COLUMNS if c not in ('transaction_datetime', 'transaction_id')])}) AS INTEGER) AS position, *
FROM silver_transactions
ORDER BY position LIMIT 20
"""


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty silver rows by time, id and the remaining columns."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    order = ["transaction_datetime", "transaction_id"] + [
        c for c in SILVER_COLUMNS if c not in ("transaction_datetime", "transaction_id")]
    return transforms.preview(silver.select(*SILVER_COLUMNS), order, 20)


_ROW_ORDER = ["transaction_datetime", "transaction_id", "sender_id", "receiver_id",
              "transaction_amount", "transaction_currency", "transaction_type",
              "transaction_location", "device_id"]

ROW_INDEX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c + ' NULLS LAST' for c in _ROW_ORDER)}) AS BIGINT)
       AS row_id, * FROM bronze_transactions
"""


def row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows numbered 1..n in a total order, computed per range partition."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return quality.row_index(bronze, _ROW_ORDER)


# -- parsing -------------------------------------------------------------

def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Client registration text as a UTC timestamp with microseconds; bad text is null."""
    (raw,) = _tables(spark, folder, "raw_customers")
    return raw.select("customer_id", "registration_datetime",
                      iso_timestamp("registration_datetime").alias("registered_at"))


def conform_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Client export records under the bronze client table's names and types."""
    (raw,) = _tables(spark, folder, "raw_customers")
    return transforms.conform_clients(raw)


CONFORM_FRAUD_LABELS_SQL = """
SELECT transaction_id,
       CASE WHEN regexp_full_match(labeled_at, '\\d{4}-\\d{2}-\\d{2}')
            THEN CAST(try_strptime(labeled_at, '%Y-%m-%d') AS TIMESTAMPTZ) END AS labeled_at
FROM fraud_flags
"""


def conform_fraud_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud flags with the label date as a UTC midnight timestamp."""
    (flags,) = _tables(spark, folder, "fraud_flags")
    return transforms.conform_fraud_labels(flags)


_KNOWN_FIELDS = ", ".join(f"'{c}'" for c in BRONZE_COLUMNS)
ISO_TS_SQL = ("CASE WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z?)?') "
               "THEN CAST(try_strptime(replace(replace({0}, 'Z', ''), ' ', 'T'), "
               "['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS TIMESTAMPTZ) END")

# Messages classified and decoded: every record with its malformed reason
# (or null) and, for decodable records, the nine typed bronze fields.
PARSED_MESSAGES_SQL = f"""
raw AS (SELECT *, try(decode(value)) AS txt FROM transaction_messages),
cls AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                       WHEN octet_length(value) = 0 THEN 'empty_value'
                       WHEN txt IS NULL OR NOT json_valid(txt) OR json_type(txt) <> 'OBJECT'
                         THEN 'invalid_json'
                       WHEN len(list_intersect(json_keys(txt), [{_KNOWN_FIELDS}])) = 0
                         THEN 'no_known_fields' END AS reason FROM raw),
parsed AS (SELECT topic, "partition", "offset", "timestamp", key, value, reason,
  {", ".join(
      f"CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.{c}') END AS {c}"
      if c not in ("transaction_amount", "transaction_datetime") else
      ("CASE WHEN reason IS NULL AND json_type(txt, '$.transaction_amount') IN "
       "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
       "THEN CAST(json_extract(txt, '$.transaction_amount') AS DOUBLE) END AS transaction_amount"
       if c == "transaction_amount" else
       "CASE WHEN reason IS NULL THEN "
       + ISO_TS_SQL.format("json_extract_string(txt, '$.transaction_datetime')")
       + " END AS transaction_datetime")
      for c in BRONZE_COLUMNS)}
  FROM cls)
"""

PARSE_JSON_SQL = (f"WITH {PARSED_MESSAGES_SQL} SELECT \"partition\", \"offset\", "
                  f"{', '.join(BRONZE_COLUMNS)}, reason IS NOT NULL AS malformed FROM parsed")


def parse_json(spark: SparkSession, folder: str) -> DataFrame:
    """Message payloads as the nine typed bronze columns, with a malformed flag."""
    (messages,) = _tables(spark, folder, "transaction_messages")
    decoded = decode_messages(messages, keep=["partition", "offset"])
    return decoded.select("partition", "offset", *BRONZE_COLUMNS,
                          F.col("malformed_reason").isNotNull().alias("malformed"))


MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH {PARSED_MESSAGES_SQL},
k AS (SELECT "timestamp", txt, unnest(json_keys(txt)) AS field_name FROM (
        SELECT "timestamp", try(decode(value)) AS txt FROM parsed WHERE reason IS NULL OR reason = 'no_known_fields')),
t AS (SELECT *, json_type(txt, '$."' || field_name || '"') AS t FROM k)
SELECT field_name, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'DOUBLE' THEN 'decimal' ELSE 'integer' END AS value_type,
       count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       field_name IN ({_KNOWN_FIELDS}) AS known
FROM t GROUP BY ALL
"""


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and value type that topic messages carry, and whether bronze keeps the field."""
    (messages,) = _tables(spark, folder, "transaction_messages")
    return message_fields(messages)


_FEATURE_ORDER = ", ".join(f"{c} NULLS LAST" for c in ["transaction_datetime", *SILVER_COLUMNS])
FRAUD_FEATURES_SQL = f"""
WITH t AS (SELECT *, lower(trim(transaction_location, ' ')) AS place,
             coalesce(round(CAST(CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount END AS DECIMAL(38,18)), 2), 0)
             AS cents FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_FEATURE_ORDER}) AS r
                            FROM silver_transactions) WHERE r = 1)
SELECT transaction_id, sender_id, transaction_datetime, count(*) OVER a AS sent_before,
       max(transaction_datetime) OVER a AS previous_time, count(*) OVER d AS sent_24h,
       CAST(coalesce(sum(cents) OVER d, 0) AS DECIMAL(18,2)) AS amount_24h,
       transaction_datetime = min(transaction_datetime) OVER (PARTITION BY sender_id, device_id) AS new_device,
       transaction_datetime = min(transaction_datetime) OVER (PARTITION BY sender_id, place) AS new_location
FROM t
WINDOW a AS (PARTITION BY sender_id ORDER BY transaction_datetime
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       d AS (PARTITION BY sender_id ORDER BY transaction_datetime
             RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def fraud_features(spark: SparkSession, folder: str) -> DataFrame:
    """What the sender of each clean transaction had done up to that moment."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    return sender_history(silver)


TRACE_FLAGGED_MONEY_SQL = f"""
WITH RECURSIVE t AS MATERIALIZED (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_FEATURE_ORDER}) AS r
                 FROM silver_transactions WHERE transaction_id IS NOT NULL)
  WHERE r = 1 AND (sender_id = receiver_id) IS NOT TRUE),
trail(transaction_id, origin_id, hops) USING KEY (transaction_id) AS (
  SELECT transaction_id, transaction_id, 0 FROM t WHERE transaction_id IN (SELECT transaction_id FROM fraud_flags)
  UNION
  SELECT b.transaction_id, min(trail.origin_id), min(trail.hops) + 1
  FROM trail JOIN t a ON a.transaction_id = trail.transaction_id
  JOIN t b ON b.sender_id = a.receiver_id AND b.transaction_datetime > a.transaction_datetime
          AND b.transaction_datetime <= a.transaction_datetime + INTERVAL 72 HOUR
  WHERE NOT EXISTS (FROM recurring.trail seen WHERE seen.transaction_id = b.transaction_id)
  GROUP BY b.transaction_id)
SELECT transaction_id, origin_id, hops, sender_id, receiver_id, transaction_datetime, transaction_amount
FROM trail JOIN t USING (transaction_id)
"""


def trace_flagged_money(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean transaction that flagged money reaches within three days a hop."""
    silver, flags = _tables(spark, folder, "silver_transactions", "fraud_flags")
    return money_trail.trace_flagged_money(silver, flags, fresh_folder(spark, "trail"))


# One example message, as the topic's producer writes it; its field types
# are inferred to parse payloads (the amount is then widened to DOUBLE).
SAMPLE_MESSAGE = ('{"transaction_id": "6f1c2a9e-0b7d-4c1e-9a55-1d2e3f4a5b6c", '
                  '"sender_id": "0a1b2c3d-4e5f-4a6b-8c7d-9e0f1a2b3c4d", '
                  '"receiver_id": "9f8e7d6c-5b4a-4392-8170-6f5e4d3c2b1a", '
                  '"transaction_amount": 42, "transaction_currency": "USD", '
                  '"transaction_datetime": "2025-03-14T09:26:53.589793", '
                  '"transaction_type": "purchase", "transaction_location": "Northport", '
                  '"device_id": "1234abcd-5678-4ef0-9abc-def012345678"}')


PARSE_JSON_BY_SAMPLE_SQL = f"""
WITH raw AS (SELECT "partition", "offset", value, try(decode(value)) AS txt
             FROM transaction_messages),
o AS (SELECT *, CASE WHEN coalesce(octet_length(value) > 0 AND txt IS NOT NULL
                                  AND json_valid(txt), false)
                     THEN txt END AS checked FROM raw),
j AS (SELECT *, CASE WHEN json_type(checked) = 'OBJECT' THEN checked END AS obj FROM o)
SELECT "partition", "offset", {", ".join(
    ("CASE WHEN json_type(obj, '$.transaction_amount') IN "
     "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
     "THEN CAST(json_extract(obj, '$.transaction_amount') AS DOUBLE) END AS transaction_amount")
    if c == "transaction_amount" else
    f"json_extract_string(obj, '$.{c}') AS {c}"
    for c in sorted(BRONZE_COLUMNS))}
FROM j
"""


def parse_json_by_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads parsed with a schema inferred from one sample message.

    Fields come out in alphabetical order, the time stays text, and the
    amount is overridden to DOUBLE so fractional amounts are not lost.
    """
    (messages,) = _tables(spark, folder, "transaction_messages")
    schema = sample_schema(spark, SAMPLE_MESSAGE, {"transaction_amount": "double"})
    return parse_with_schema(messages, schema, keep=["partition", "offset"])


MESSAGE_LATENESS_SQL = f"""
WITH {PARSED_MESSAGES_SQL}
SELECT CAST("timestamp" AS DATE) AS broker_date, count(*) AS records,
       count(transaction_datetime) AS timed,
       count(*) FILTER (WHERE epoch_us("timestamp") - epoch_us(transaction_datetime) > 3600000000)
         AS late,
       max((epoch_us("timestamp") - epoch_us(transaction_datetime)) / 1e6) AS max_lag_seconds
FROM parsed GROUP BY 1
"""


def message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker date: records, timed records, late ones and the largest lag in seconds."""
    (messages,) = _tables(spark, folder, "transaction_messages")
    decoded = decode_messages(messages, keep=["timestamp"])
    lag = (F.unix_micros("timestamp") - F.unix_micros("transaction_datetime")) / F.lit(1e6)
    timed = F.col("transaction_datetime").isNotNull()
    return (decoded.groupBy(F.to_date("timestamp").alias("broker_date"))
            .agg(F.count("*").alias("records"),
                 F.count_if(timed).alias("timed"),
                 F.count_if(timed & (lag > 3600)).alias("late"),
                 F.max(F.when(timed, lag)).alias("max_lag_seconds")))


MALFORMED_MESSAGES_SQL = (f"WITH {PARSED_MESSAGES_SQL} SELECT topic, \"partition\", \"offset\", "
                          "value AS raw_value, reason FROM parsed WHERE reason IS NOT NULL")


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot become bronze rows, with raw bytes and the reason (a batch read)."""
    (messages,) = _tables(spark, folder, "transaction_messages")
    decoded = decode_messages(messages, keep=["topic", "partition", "offset", "value"])
    return decoded.where(F.col("malformed_reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("value").alias("raw_value"),
        F.col("malformed_reason").alias("reason"))


# -- joins, ledger and fraud ------------------------------------------------

CLASSIFY_COUNTERPARTIES_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
SELECT transaction_id, sender_id, receiver_id,
  CASE WHEN sender_id IN (SELECT customer_id FROM c) AND receiver_id IN (SELECT customer_id FROM c) THEN 'internal'
       WHEN sender_id IN (SELECT customer_id FROM c) THEN 'outgoing'
       WHEN receiver_id IN (SELECT customer_id FROM c) THEN 'incoming'
       ELSE 'external' END AS counterparty_class
FROM bronze_transactions
"""


def classify_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze row tagged internal, outgoing, incoming or external."""
    bronze, raw = _tables(spark, folder, "bronze_transactions", "raw_customers")
    return ledger.classify_counterparties(
        bronze.select("transaction_id", "sender_id", "receiver_id"), raw)


FRAUD_LABEL_JOIN_SQL = """
WITH t AS (SELECT transaction_id, min(CAST(transaction_datetime AS DATE)) AS transaction_date
           FROM bronze_transactions WHERE transaction_datetime IS NOT NULL
           GROUP BY transaction_id),
l AS (SELECT transaction_id, labeled_at,
             CASE WHEN regexp_full_match(labeled_at, '\\d{4}-\\d{2}-\\d{2}')
                  THEN CAST(try_strptime(labeled_at, '%Y-%m-%d') AS DATE) END AS label_date
      FROM fraud_flags)
SELECT l.transaction_id, l.labeled_at, l.label_date, t.transaction_date,
       CAST(l.label_date - t.transaction_date AS INTEGER) AS lag_days,
       CASE WHEN l.label_date IS NULL THEN 'invalid_label'
            WHEN t.transaction_date IS NULL THEN 'orphan'
            WHEN l.label_date - t.transaction_date BETWEEN 0 AND 3 THEN 'in_window'
            ELSE 'out_of_window' END AS status
FROM l LEFT JOIN t ON l.transaction_id = t.transaction_id
"""


def fraud_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each fraud label linked to its transaction with lag in days and window status."""
    flags, bronze = _tables(spark, folder, "fraud_flags", "bronze_transactions")
    return ledger.fraud_label_join(flags, bronze, max_days=3)


COUNTERPARTY_FLOWS_SQL = f"""
SELECT sender_id, receiver_id, count(*) AS transactions,
       CAST(sum({_CENTS.format('transaction_amount')}) AS DECIMAL(18,2)) AS amount_total,
       min(transaction_datetime) AS first_time, max(transaction_datetime) AS last_time
FROM (SELECT DISTINCT * FROM silver_transactions) GROUP BY sender_id, receiver_id
"""


def counterparty_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Money between each ordered sender-receiver pair over distinct silver rows."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    return ledger.counterparty_flows(silver)


_OPENING = f"""
clients AS (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL),
latest AS (SELECT customer_id,
             arg_max(CASE WHEN current_balance IS NULL OR isnan(current_balance) THEN 0.0
                          ELSE current_balance END,
                     (exported_at, CASE WHEN current_balance IS NULL OR isnan(current_balance)
                                        THEN 0.0 ELSE current_balance END)) AS bal
           FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id),
opening AS (SELECT customer_id, CAST({_CENTS.format('bal')} AS DECIMAL(18,2)) AS opening_balance
            FROM latest),
d AS (SELECT DISTINCT * FROM silver_transactions),
entries AS (
  SELECT sender_id AS account_id, transaction_id, transaction_datetime, transaction_date,
         'debit' AS direction, {_CENTS.format('transaction_amount')} AS amount,
         -{_CENTS.format('transaction_amount')} AS signed FROM d WHERE sender_id IS NOT NULL
  UNION ALL
  SELECT receiver_id, transaction_id, transaction_datetime, transaction_date,
         'credit', {_CENTS.format('transaction_amount')}, {_CENTS.format('transaction_amount')}
  FROM d WHERE receiver_id IS NOT NULL)
"""

ACCOUNT_BALANCES_SQL = f"""
WITH {_OPENING}
SELECT o.customer_id, o.opening_balance,
  CAST(coalesce((SELECT sum(amount) FROM entries e WHERE e.account_id = o.customer_id AND direction = 'credit'), 0) AS DECIMAL(18,2)) AS received,
  CAST(coalesce((SELECT sum(amount) FROM entries e WHERE e.account_id = o.customer_id AND direction = 'debit'), 0) AS DECIMAL(18,2)) AS sent,
  CAST(o.opening_balance
       + coalesce((SELECT sum(signed) FROM entries e WHERE e.account_id = o.customer_id), 0)
       AS DECIMAL(18,2)) AS balance
FROM opening o
"""


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Opening balance plus received minus sent, per client, over distinct silver rows."""
    silver, raw = _tables(spark, folder, "silver_transactions", "raw_customers")
    return ledger.account_balances(silver.distinct(), raw)


RUNNING_BALANCE_SQL = f"""
WITH {_OPENING}
SELECT e.account_id AS customer_id, e.transaction_id, e.transaction_datetime, e.direction,
       CAST(e.amount AS DECIMAL(18,2)) AS amount,
       CAST(o.opening_balance + sum(e.signed) OVER (
            PARTITION BY e.account_id
            ORDER BY e.transaction_datetime, e.transaction_id,
                     CASE WHEN e.direction = 'debit' THEN 0 ELSE 1 END, e.amount
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance_after
FROM entries e JOIN opening o ON o.customer_id = e.account_id
"""


def running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """A client's balance after each of its entries, in time order."""
    silver, raw = _tables(spark, folder, "silver_transactions", "raw_customers")
    return ledger.running_balance(silver.distinct(), raw)


OVERDRAFT_EVENTS_SQL = f"""
WITH r AS ({RUNNING_BALANCE_SQL}),
b AS (SELECT *, CAST(CASE WHEN direction = 'debit' THEN balance_after + amount
                          ELSE balance_after - amount END AS DECIMAL(18,2)) AS balance_before
      FROM r)
SELECT customer_id, transaction_id, transaction_datetime, direction, amount, balance_before,
       balance_after
FROM b WHERE balance_before >= 0 AND balance_after < 0
"""


def overdraft_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions after which a client's balance falls below zero, with both balances."""
    silver, raw = _tables(spark, folder, "silver_transactions", "raw_customers")
    return ledger.overdraft_events(ledger.running_balance(silver.distinct(), raw))


DAILY_CLOSING_BALANCES_SQL = f"""
WITH {_OPENING},
daily AS (SELECT account_id, transaction_date, sum(signed) AS net FROM entries GROUP BY ALL)
SELECT d.account_id AS customer_id, d.transaction_date AS balance_date,
       CAST(o.opening_balance + sum(d.net) OVER (PARTITION BY d.account_id
            ORDER BY d.transaction_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(18,2)) AS closing_balance
FROM daily d JOIN opening o ON o.customer_id = d.account_id
"""


def daily_closing_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's closing balance on every day it had an entry."""
    silver, raw = _tables(spark, folder, "silver_transactions", "raw_customers")
    return ledger.daily_closing_balances(silver.distinct(), raw)


# -- aggregate reports ---------------------------------------------------

TOP_SENDERS_SQL = f"""
WITH per AS (SELECT sender_id, count(DISTINCT transaction_id) AS transactions,
                    CAST(sum({_CENTS.format('transaction_amount')}) AS DECIMAL(18,2)) AS amount_total
             FROM (SELECT DISTINCT * FROM silver_transactions) GROUP BY sender_id)
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, sender_id ASC NULLS LAST) AS INTEGER)
       AS rank, sender_id, transactions, amount_total
FROM per ORDER BY rank LIMIT 10
"""


def top_senders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten senders with the most distinct transactions, with money sent."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    return analytics.top_senders(silver.distinct(), 10)


DAILY_SUMMARY_SQL = f"""
SELECT transaction_date, transaction_type, count(*) AS transactions,
       CAST(sum({_CENTS.format('transaction_amount')}) AS DECIMAL(18,2)) AS amount_total,
       count(DISTINCT sender_id) AS senders
FROM (SELECT DISTINCT * FROM silver_transactions) GROUP BY transaction_date, transaction_type
"""


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, money and distinct senders per date and transaction type."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    return analytics.daily_summary(silver.distinct())


HOURLY_ACTIVITY_SQL = """
SELECT transaction_hour, count(*) AS transactions, avg(transaction_amount) AS amount_avg
FROM (SELECT DISTINCT * FROM silver_transactions) WHERE transaction_hour IS NOT NULL
GROUP BY transaction_hour
"""


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and mean amount per hour of the day."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    return analytics.hourly_activity(silver.distinct())


def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct receivers per sender, with exact transaction counts."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    return analytics.approx_distinct_counterparties(silver)


def amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per transaction type."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    return analytics.amount_percentiles(silver.distinct())


MONTHLY_TOTALS_SQL = f"""
WITH per AS (SELECT CAST(month(transaction_date) AS INTEGER) AS month_number, count(*) AS transactions,
                    CAST(sum({_CENTS.format('transaction_amount')}) AS DECIMAL(18,2)) AS amount_total
             FROM (SELECT DISTINCT * FROM silver_transactions)
             WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT per.month_number, m.month_name, per.transactions, per.amount_total
FROM per LEFT JOIN (SELECT id, min(month_name) AS month_name FROM months_lookup GROUP BY id) m
  ON m.id = per.month_number
"""


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count and money per month number of the transaction date, with month names."""
    silver, lookup = _tables(spark, folder, "silver_transactions", "months_lookup")
    return analytics.monthly_totals(silver.distinct(), lookup)


SHARED_DEVICES_SQL = """
SELECT device_id, count(DISTINCT sender_id) AS senders,
       count(DISTINCT transaction_id) AS transactions,
       min(transaction_datetime) AS first_seen, max(transaction_datetime) AS last_seen
FROM silver_transactions WHERE device_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT sender_id) >= 3
"""


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices used by three or more different senders."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    return analytics.shared_devices(silver, 3)


CLIENT_FRAUD_EXPOSURE_SQL = f"""
WITH t AS (SELECT transaction_id, max(sender_id) AS sender_id, max(transaction_amount) AS amount
           FROM silver_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
f AS (SELECT DISTINCT transaction_id FROM fraud_flags WHERE transaction_id IS NOT NULL),
tf AS (SELECT t.*, f.transaction_id IS NOT NULL AS flagged
       FROM t LEFT JOIN f ON f.transaction_id = t.transaction_id),
c AS (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
SELECT c.customer_id,
       CAST(count(tf.transaction_id) AS BIGINT) AS sent,
       CAST(count(tf.transaction_id) FILTER (WHERE tf.flagged) AS BIGINT) AS flagged,
       CAST(coalesce(sum({_CENTS.format('tf.amount')}) FILTER (WHERE tf.flagged), 0) AS DECIMAL(18,2))
         AS flagged_amount
FROM c LEFT JOIN tf ON tf.sender_id = c.customer_id GROUP BY c.customer_id
"""


def client_fraud_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: transactions sent, flagged ones and the flagged money."""
    silver, flags, raw = _tables(spark, folder, "silver_transactions", "fraud_flags",
                                 "raw_customers")
    return analytics.client_fraud_exposure(silver, flags, raw)


FRAUD_RATE_BY_COUNTERPARTY_CLASS_SQL = f"""
WITH t AS (SELECT transaction_id, arg_min(sender_id, ({', '.join(c for c in SILVER_COLUMNS if c != 'transaction_id')})) AS sender_id,
                  arg_min(receiver_id, ({', '.join(c for c in SILVER_COLUMNS if c != 'transaction_id')})) AS receiver_id
           FROM silver_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
c AS (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL),
f AS (SELECT DISTINCT transaction_id FROM fraud_flags WHERE transaction_id IS NOT NULL),
k AS (SELECT t.transaction_id,
        CASE WHEN sender_id IN (SELECT customer_id FROM c) AND receiver_id IN (SELECT customer_id FROM c) THEN 'internal'
             WHEN sender_id IN (SELECT customer_id FROM c) THEN 'outgoing'
             WHEN receiver_id IN (SELECT customer_id FROM c) THEN 'incoming'
             ELSE 'external' END AS counterparty_class,
        t.transaction_id IN (SELECT transaction_id FROM f) AS flagged
      FROM t)
SELECT counterparty_class, count(*) AS transactions, count(*) FILTER (WHERE flagged) AS flagged,
       (count(*) FILTER (WHERE flagged)) / count(*) AS rate
FROM k GROUP BY counterparty_class
"""


def fraud_rate_by_counterparty_class(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud flag rate of transactions per counterparty class."""
    silver, flags, raw = _tables(spark, folder, "silver_transactions", "fraud_flags",
                                 "raw_customers")
    return analytics.fraud_rate_by_counterparty_class(silver.select(*SILVER_COLUMNS), flags, raw)


# -- client and label landing reports ------------------------------------

CLIENT_LANDING_QUARANTINE_SQL = r"""
SELECT * FROM (
  SELECT customer_id, first_name, last_name, phone_number, email, address, date_of_birth,
         registration_datetime, current_balance, exported_at,
         list_filter([
           CASE WHEN customer_id IS NULL THEN 'missing_value:customer_id' END,
           CASE WHEN email IS NULL THEN 'missing_value:email'
                WHEN NOT regexp_matches(email, '^[A-Za-z0-9_.%+-]+@[A-Za-z0-9_.-]+\.[a-zA-Z]{2,}$')
                THEN 'regex_mismatch:email' END,
           CASE WHEN date_of_birth IS NOT NULL AND NOT (
                  regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}')
                  AND try_strptime(date_of_birth, '%Y-%m-%d') IS NOT NULL)
                THEN 'invalid_date:date_of_birth' END],
           lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT * FROM raw_customers))
WHERE len(reasons) > 0
"""


def client_landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client export records that fail a landing check, with every reason.

    Reasons, in order: a missing client id, a missing or malformed email,
    and a birth date that is present but not a real yyyy-MM-dd date.
    """
    (raw,) = _tables(spark, folder, "raw_customers")
    return quality.client_quarantine(raw.distinct(), EMAIL_PATTERN)


LABEL_QUALITY_REPORT_SQL = f"""
WITH j AS ({FRAUD_LABEL_JOIN_SQL})
SELECT label_date, count(*) AS labels,
       count(*) FILTER (WHERE status = 'invalid_label') AS invalid_label,
       count(*) FILTER (WHERE status = 'orphan') AS orphan,
       count(*) FILTER (WHERE status = 'in_window') AS in_window,
       count(*) FILTER (WHERE status = 'out_of_window') AS out_of_window
FROM j GROUP BY label_date
"""


def label_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per label date (null for unreadable text): labels by window status."""
    flags, bronze = _tables(spark, folder, "fraud_flags", "bronze_transactions")
    linked = ledger.fraud_label_join(flags, bronze, max_days=3)
    status = F.col("status")
    return (linked.groupBy("label_date")
            .agg(F.count("*").alias("labels"),
                 *[F.count_if(status == s).alias(s)
                   for s in ("invalid_label", "orphan", "in_window", "out_of_window")]))


SILVER_PARTITION_AUDIT_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM silver_transactions GROUP BY ALL)
SELECT transaction_date, CAST(sum(n) AS BIGINT) AS rows,
       count(DISTINCT transaction_id) AS distinct_ids,
       CAST(sum(n - 1) AS BIGINT) AS duplicate_copies
FROM g GROUP BY transaction_date
"""


def silver_partition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per silver date: rows, distinct ids and exact duplicate copies beyond the first."""
    (silver,) = _tables(spark, folder, "silver_transactions")
    grouped = quality.with_copies(silver.select(*SILVER_COLUMNS))
    return (grouped.groupBy("transaction_date")
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.countDistinct("transaction_id").alias("distinct_ids"),
                 F.sum(F.col("copies") - 1).cast("bigint").alias("duplicate_copies")))


# -- quality reports ------------------------------------------------------

QUALITY_SCORECARD_SQL = """
WITH t AS (SELECT count(*) AS n FROM bronze_transactions),
c AS (
  SELECT 'null_' || c AS check_name, f AS failing_rows FROM (
    SELECT unnest(['transaction_id','sender_id','receiver_id','transaction_amount',
                   'transaction_currency','transaction_datetime','transaction_type',
                   'transaction_location','device_id']) AS c,
           unnest([count(*) FILTER (WHERE transaction_id IS NULL),
                   count(*) FILTER (WHERE sender_id IS NULL),
                   count(*) FILTER (WHERE receiver_id IS NULL),
                   count(*) FILTER (WHERE transaction_amount IS NULL),
                   count(*) FILTER (WHERE transaction_currency IS NULL),
                   count(*) FILTER (WHERE transaction_datetime IS NULL),
                   count(*) FILTER (WHERE transaction_type IS NULL),
                   count(*) FILTER (WHERE transaction_location IS NULL),
                   count(*) FILTER (WHERE device_id IS NULL)]) AS f
    FROM bronze_transactions)
  UNION ALL SELECT 'nan_amount', count(*) FILTER (WHERE isnan(transaction_amount)) FROM bronze_transactions
  UNION ALL SELECT 'non_positive_amount', count(*) FILTER (WHERE NOT isnan(transaction_amount) AND transaction_amount <= 0) FROM bronze_transactions
  UNION ALL SELECT 'self_transfer', count(*) FILTER (WHERE sender_id = receiver_id) FROM bronze_transactions
  UNION ALL SELECT 'duplicate_copy', (SELECT count(*) FROM bronze_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_transactions))
  UNION ALL SELECT 'currency_not_usd', count(*) FILTER (WHERE transaction_currency <> 'USD') FROM bronze_transactions)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows, CAST(t.n AS BIGINT) AS total_rows,
       CASE WHEN t.n > 0 THEN failing_rows / t.n ELSE 0.0 END AS share
FROM c, t
"""


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """How many bronze rows fail each check, and their share of all rows."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return quality.quality_scorecard(bronze)


DUPLICATE_ID_CONFLICTS_SQL = f"""
WITH v AS (SELECT *, count(*) AS n FROM bronze_transactions
           WHERE transaction_id IS NOT NULL GROUP BY ALL)
SELECT transaction_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS copies,
       list_filter([{", ".join(
           f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
           f"THEN '{c}' END" for c in BRONZE_COLUMNS if c != "transaction_id")}],
                   lambda x: x IS NOT NULL) AS differing_columns
FROM v GROUP BY transaction_id HAVING count(*) > 1
"""


def duplicate_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids arriving in several versions, with the columns that differ between them."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return quality.duplicate_id_conflicts(bronze)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per bronze column: rows, exact nulls, approximate distinct values."""
    (bronze,) = _tables(spark, folder, "bronze_transactions")
    return quality.column_profile(bronze)

