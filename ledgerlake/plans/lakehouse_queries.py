"""Named queries that run the lasting lakehouse's jobs on the given bronze and silver rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import lakehouse
from ledgerlake.plans.table_jobs import _SILVER_SELECT, new_lakehouse
from ledgerlake.schemas import BRONZE_COLUMNS, BRONZE_TRANSACTIONS, MONTHS_LOOKUP, SILVER_COLUMNS, SILVER_TRANSACTIONS
from ledgerlake.sources.files import read_table
from ledgerlake.sources.tables import Lakehouse

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in BRONZE_COLUMNS) \
    + " AND NOT isnan(transaction_amount) AND transaction_amount > 0"


def filled_lakehouse(spark: SparkSession, folder: str, purpose: str) -> Lakehouse:
    """A lakehouse that holds the given bronze, silver and month rows."""
    lake, _ = new_lakehouse(spark, purpose)
    for spec in (BRONZE_TRANSACTIONS, SILVER_TRANSACTIONS, MONTHS_LOOKUP):
        lake.create_partitioned_table(spec)
        lake.append_by_name(read_table(spark, folder, spec.name), spec.name, spec)
    return lake


AUDITED_SILVER_LOAD_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM bronze_transactions WHERE transaction_datetime IS NOT NULL),
r AS (SELECT CAST(transaction_datetime AS DATE) AS txn_date, coalesce({_COMPLETE}, false) AS ok,
             transaction_id NOT IN (SELECT transaction_id FROM silver_transactions) AS fresh FROM d),
a AS (SELECT txn_date, count(*) AS rows, count(*) FILTER (ok) AS valid_rows,
             count(*) FILTER (ok AND fresh) AS new_rows FROM r GROUP BY 1)
SELECT txn_date, rows, valid_rows, valid_rows * 100 >= rows * 95 AS published,
       CASE WHEN valid_rows * 100 >= rows * 95 THEN new_rows ELSE 0 END AS appended_rows
FROM a
"""


def audited_silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Days of bronze that are published to silver, and those held back for too many bad rows."""
    return lakehouse.audited_load(filled_lakehouse(spark, folder, "audit"))


RELOADED_DAYS = (dt.date(2025, 9, 1), dt.date(2025, 9, 30))

RELOAD_SILVER_PERIOD_SQL = f"""
WITH outside AS (SELECT * FROM silver_transactions
                 WHERE transaction_date NOT BETWEEN DATE '{RELOADED_DAYS[0]}' AND DATE '{RELOADED_DAYS[1]}'),
c AS (SELECT DISTINCT * FROM bronze_transactions
      WHERE CAST(transaction_datetime AS DATE) BETWEEN DATE '{RELOADED_DAYS[0]}' AND DATE '{RELOADED_DAYS[1]}'
        AND {_COMPLETE} AND transaction_id NOT IN (SELECT transaction_id FROM outside))
{_SILVER_SELECT.format("c")} UNION ALL SELECT {', '.join(SILVER_COLUMNS)} FROM outside
"""


def reload_silver_period(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after its September rows were replaced by a fresh load from bronze."""
    lake = filled_lakehouse(spark, folder, "reload")
    lakehouse.reload_period(lake, *RELOADED_DAYS)
    return lake.table(SILVER_TRANSACTIONS.name).select(*SILVER_COLUMNS)


WANTED_TIMES = (dt.datetime(2025, 9, 8, 18, 30), dt.datetime(2025, 9, 15, 6))

BRONZE_TIME_RANGE_SQL = f"""
SELECT * FROM bronze_transactions WHERE transaction_datetime >= TIMESTAMPTZ '{WANTED_TIMES[0]}+00'
  AND transaction_datetime < TIMESTAMPTZ '{WANTED_TIMES[1]}+00'
"""


def bronze_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transactions of a range of times, from the bronze days that it touches."""
    lake, _ = new_lakehouse(spark, "range")
    lake.create_partitioned_table(BRONZE_TRANSACTIONS)
    lake.append_by_name(read_table(spark, folder, "bronze_transactions"), BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS)
    return lake.time_range(BRONZE_TRANSACTIONS, *WANTED_TIMES)
