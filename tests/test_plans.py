"""Physical plans: JVM-only batch reports, pushed filters, bounded broadcasts."""

import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

BATCH_REPORTS = [
    reports.clean_transactions, reports.violation_report, reports.rule_row_counts,
    reports.account_balances, reports.running_balance, reports.daily_closing_balances,
    reports.classify_counterparties, reports.fraud_label_join, reports.counterparty_flows,
    reports.top_senders, reports.daily_summary, reports.monthly_totals, reports.quality_scorecard,
    reports.duplicate_id_conflicts, reports.column_profile, reports.row_index,
    reports.parse_json, reports.message_lateness, reports.bronze_silver_reconciliation,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("query", BATCH_REPORTS, ids=lambda f: f.__name__)
def test_batch_reports_stay_in_the_jvm(spark, folder, query):
    plan = _plan(query(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_incremental_bounds_reach_the_scan(spark, folder):
    for query in (reports.incremental_slice, reports.incremental_anti_join,
                  reports.late_arrival_backfill):
        df = query(spark, folder)
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(transaction_datetime" in text, query.__name__


def test_month_lookup_is_broadcast(spark, folder):
    assert "BroadcastExchange" in _plan(reports.month_lookup_join(spark, folder))


def test_row_numbering_is_range_partitioned(spark, folder):
    # The numbers come from a stored copy, whose parts must be slices of the order.
    stored = spark.read.parquet(*reports.row_index(spark, folder).inputFiles())
    slices = stored.where("transaction_datetime is not null").groupBy("_pid").agg(
        F.min("transaction_datetime").alias("first"), F.max("transaction_datetime").alias("last")).orderBy("_pid").collect()
    assert len(slices) > 1
    assert all(one.last <= other.first for one, other in zip(slices, slices[1:]))


def test_column_projection_reaches_the_scan(spark, folder):
    plan = reports.calendar_columns_query(spark, folder)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<transaction_id:string,transaction_datetime:timestamp>" in plan


def test_day_filter_prunes_bronze_partitions(spark, folder):
    from ledgerlake.plans.table_jobs import new_lakehouse
    from ledgerlake.schemas import BRONZE_TRANSACTIONS
    from ledgerlake.sources.files import read_table
    lake, _ = new_lakehouse(spark, "prune")
    lake.create_partitioned_table(BRONZE_TRANSACTIONS)
    lake.append_by_name(read_table(spark, folder, "bronze_transactions"),
                        BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS)
    day = BRONZE_TRANSACTIONS.helper_column
    one_day = spark.table(lake.name(BRONZE_TRANSACTIONS.name)).where(
        F.col(day) == F.lit("2025-03-01").cast("date"))
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(" + day in plan
    assert one_day.count() == read_table(spark, folder, "bronze_transactions").where(
        F.to_date("transaction_datetime") == F.lit("2025-03-01").cast("date")).count()


def test_running_balance_splits_busy_accounts(spark, folder):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reports.running_balance(spark, folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    below = plan[plan.index("_within"):]
    below = below[below.index("Window ["):]
    assert re.match(r"Exchange hashpartitioning\(account_id#\d+, _minute#\d+", below[below.index("Exchange "):])


def test_distinct_sketch_is_per_sender(spark, folder):
    plan = _plan(reports.approx_distinct_counterparties(spark, folder))
    for line in plan.splitlines():
        if "approx_count_distinct" in line:
            assert "transaction_id" not in line
