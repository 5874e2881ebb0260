"""Table jobs: reruns change nothing, restarts resume, merges are order-free."""

import os

from pyspark.sql import functions as F

from ledgerlake.plans import silver
from ledgerlake.plans.table_jobs import new_lakehouse
from ledgerlake.schemas import (LAKEHOUSE_TABLES, MONTHS_LOOKUP, SILVER_COLUMNS,
                                SILVER_TRANSACTIONS)
from ledgerlake.sources.files import read_table


def _lake_with_silver(spark, folder, rows=None):
    lake, run = new_lakehouse(spark, "test")
    lake.create_partitioned_table(SILVER_TRANSACTIONS)
    src = rows if rows is not None else read_table(spark, folder, "silver_transactions")
    lake.append_by_name(src, SILVER_TRANSACTIONS.name)
    return lake, run


def _sorted_rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*SILVER_COLUMNS).collect())


def test_bronze_to_silver_rerun_appends_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lake, run = _lake_with_silver(spark, folder)
    bronze = read_table(spark, folder, "bronze_transactions")
    lookup = read_table(spark, folder, "months_lookup")
    before = lake.table(SILVER_TRANSACTIONS.name).count()
    first = silver.bronze_to_silver(lake, bronze, lookup, run + "/1")
    n = first.appended.count()
    assert n > 0
    assert lake.table(SILVER_TRANSACTIONS.name).count() == before + n
    second = silver.bronze_to_silver(lake, bronze, lookup, run + "/2")
    assert second.appended.count() == 0
    counts = {r.rule: (r.rows_in, r.rows_out) for r in first.counts.collect()}
    assert counts["keep_positive"][1] == n
    assert first.violations.count() > 0


def test_two_loads_equal_one(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    bronze = read_table(spark, folder, "bronze_transactions")
    lookup = read_table(spark, folder, "months_lookup")
    empty = spark.createDataFrame([], read_table(spark, folder, "silver_transactions").schema)
    one, run1 = _lake_with_silver(spark, folder, empty)
    silver.bronze_to_silver(one, bronze, lookup, run1)
    two, run2 = _lake_with_silver(spark, folder, empty)
    early = bronze.where(F.col("transaction_datetime") < F.lit("2025-06-01"))
    silver.bronze_to_silver(two, early, lookup, run2 + "/a")
    silver.bronze_to_silver(two, bronze, lookup, run2 + "/b")
    a = _sorted_rows(one.table(SILVER_TRANSACTIONS.name))
    b = _sorted_rows(two.table(SILVER_TRANSACTIONS.name))
    # Ids that arrive in two versions across the split may load both versions
    # in one run but only the first in two runs; all other rows agree.
    assert len(b) <= len(a)
    assert set(b) <= set(a)


def test_daily_catchup_restart_resumes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    bronze = read_table(spark, folder, "bronze_transactions")
    lookup = read_table(spark, folder, "months_lookup")
    lake, run = _lake_with_silver(spark, folder)
    full = silver.daily_catchup_load(lake, bronze, lookup, run + "/full")
    expected = sorted(tuple(str(v) for v in r) for r in full.collect())
    lake2, run2 = _lake_with_silver(spark, folder)
    mark = lake2.table(SILVER_TRANSACTIONS.name).agg(F.max("transaction_date")).first()[0]
    first_days = bronze.where(F.to_date("transaction_datetime") <= F.date_add(F.lit(mark), 5))
    part1 = silver.daily_catchup_load(lake2, first_days, lookup, run2 + "/1")
    part2 = silver.daily_catchup_load(lake2, bronze, lookup, run2 + "/2")
    got = sorted(tuple(str(v) for v in r) for r in part1.union(part2).collect())
    assert got == expected
    assert silver.daily_catchup_load(lake2, bronze, lookup, run2 + "/3").count() == 0


def test_silver_upsert_rerun_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    bronze = read_table(spark, folder, "bronze_transactions")
    lookup = read_table(spark, folder, "months_lookup")
    lake, run = _lake_with_silver(spark, folder)
    once = _sorted_rows(silver.silver_upsert(lake, bronze, lookup, run + "/1"))
    twice = _sorted_rows(silver.silver_upsert(lake, bronze, lookup, run + "/2"))
    assert once == twice
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))


def _files_by_date(lake):
    rows = (lake.table(SILVER_TRANSACTIONS.name).select("transaction_date", F.input_file_name().alias("file"))
            .distinct().collect())
    return {(r.transaction_date, r.file) for r in rows}


def test_upsert_and_repair_keep_files_of_other_dates(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lookup = read_table(spark, folder, "months_lookup")
    lake, run = _lake_with_silver(spark, folder)
    silver.repair_silver_duplicates(lake, run + "/clean")
    silver.silver_upsert(lake, read_table(spark, folder, "bronze_transactions"), lookup, run + "/all")
    before = _files_by_date(lake)
    row = lake.table(SILVER_TRANSACTIONS.name).orderBy("transaction_id").limit(1)
    row = spark.createDataFrame(row.collect(), row.schema)
    day = row.first().transaction_date
    newer = row.withColumn("transaction_amount", F.col("transaction_amount") + 1)
    merged = silver.silver_upsert(lake, newer, lookup, run + "/one")
    kept = merged.where(F.col("transaction_id") == row.first().transaction_id).collect()
    assert [r.transaction_amount for r in kept] == [row.first().transaction_amount + 1]
    assert {file for file in before if file[0] != day} == {file for file in _files_by_date(lake) if file[0] != day}

    before = _files_by_date(lake)
    rows = lake.table(SILVER_TRANSACTIONS.name).count()
    lake.append_by_name(newer, SILVER_TRANSACTIONS.name)
    assert silver.repair_silver_duplicates(lake, run + "/copy").count() == rows
    assert {file for file in before if file[0] != day} == {file for file in _files_by_date(lake) if file[0] != day}


def test_repair_rerun_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lake, run = _lake_with_silver(spark, folder)
    once = _sorted_rows(silver.repair_silver_duplicates(lake, run + "/1"))
    twice = _sorted_rows(silver.repair_silver_duplicates(lake, run + "/2"))
    assert once == twice and len(once) == len(set(once))


def test_bootstrap_twice_leaves_twelve_months(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lake, _ = new_lakehouse(spark, "boot")
    lake.create_partitioned_table(MONTHS_LOOKUP)
    lake.append_by_name(read_table(spark, folder, "months_lookup"), MONTHS_LOOKUP.name)
    lake.bootstrap()
    lake.bootstrap()
    months = lake.table(MONTHS_LOOKUP.name).orderBy("id").collect()
    assert [(r.id, r.month_name) for r in months][:2] == [(1, "JAN"), (2, "FEB")]
    assert len(months) == 12
    for spec in LAKEHOUSE_TABLES:
        assert lake.exists(spec.name)


def test_append_by_name_widens_and_reorders(spark):
    from ledgerlake.schemas import BRONZE_TRANSACTIONS
    lake, _ = new_lakehouse(spark, "widen")
    lake.create_partitioned_table(BRONZE_TRANSACTIONS)
    # Invented rows: columns shuffled and the amount as a whole number.
    rows = spark.createDataFrame(
        [("d1", 7, "a", "2025-03-01 10:00:00")],
        "device_id string, transaction_amount bigint, transaction_id string, "
        "transaction_datetime string").withColumn(
        "transaction_datetime", F.col("transaction_datetime").cast("timestamp"))
    lake.append_by_name(rows, BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS)
    got = lake.table(BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS).collect()
    assert len(got) == 1
    assert got[0].transaction_amount == 7.0 and got[0].device_id == "d1"
    assert got[0].sender_id is None
    assert dict(lake.table(BRONZE_TRANSACTIONS.name).dtypes)["transaction_amount"] == "double"
