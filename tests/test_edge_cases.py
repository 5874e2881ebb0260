"""Hand-built edge cases: empty targets, repeated ids, quoted formats, other time zones."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlake.functions.times import strict_date
from ledgerlake.operators import incremental, ledger
from ledgerlake.operators.cleaning import CleaningChain
from ledgerlake.operators.rules import ValidateDates
from ledgerlake.plans import reports
from ledgerlake.plans.silver import standard_rules
from ledgerlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from ledgerlake.sources.files import read_table

T = dt.datetime(2025, 3, 1, 23, 30, 0)


def _bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_empty_silver_gives_epoch_mark_and_selects_all_timed_rows(spark):
    silver = spark.createDataFrame([], SILVER_SCHEMA)
    assert incremental.high_water_mark(silver) == dt.date(1970, 1, 1)
    bronze = _bronze(spark, [("a", "s", "r", 1.0, "USD", T, "t", "X", "d"),
                             ("b", "s", "r", 1.0, "USD", None, "t", "X", "d"),
                             (None, "s", "r", 1.0, "USD", T, "t", "X", "d")])
    mark = incremental.high_water_mark(silver)
    picked = incremental.incremental_anti_join(incremental.incremental_slice(bronze, mark),
                                               silver, mark)
    assert sorted(str(r.transaction_id) for r in picked.collect()) == ["None", "a"]


def test_one_id_with_two_payloads_keeps_both(spark):
    rows = [("a", "s", "r", 1.0, "USD", T, "t", "X", "d"),
            ("a", "s", "r", 2.0, "USD", T, "t", "X", "d"),
            ("a", "s", "r", 2.0, "USD", T, "t", "X", "d")]
    clean = CleaningChain(standard_rules()).run(_bronze(spark, rows)).clean
    assert sorted(r.transaction_amount for r in clean.collect()) == [1.0, 2.0]


def test_two_labels_on_one_transaction(spark):
    bronze = _bronze(spark, [("a", "s", "r", 1.0, "USD", T, "t", "X", "d"),
                             ("a", "s", "r", 1.0, "USD", T + dt.timedelta(days=2), "t", "X", "d")])
    # Invented fraud flags for the test.
    labels = spark.createDataFrame([("a", "2025-03-02"), ("a", "2025-03-09"), ("a", "2025/03/02"),
                                    ("z", "2025-03-02")], "transaction_id string, labeled_at string")
    got = sorted((r.transaction_id, r.labeled_at, str(r.lag_days), r.status)
                 for r in ledger.fraud_label_join(labels, bronze).collect())
    assert got == [("a", "2025-03-02", "1", "in_window"), ("a", "2025-03-09", "8", "out_of_window"),
                   ("a", "2025/03/02", "None", "invalid_label"), ("z", "2025-03-02", "None", "orphan")]


def test_date_format_with_quotes(spark):
    df = spark.createDataFrame([("2024'07'01",), ("2024-07-01",), (None,)], "d string")
    rule = ValidateDates(["d"], "yyyy''MM''dd")
    result = CleaningChain(rule).run(df)
    values = [r.d for r in result.clean.collect()]
    assert dt.date(2024, 7, 1) in values and values.count(None) == 2
    assert [r.error_type for r in result.violations().collect()] == ["invalid_date"]
    padded = spark.createDataFrame([(" 2024-07-01",), ("2024-07-01\n",), ("2024-7-1",)], "d string")
    assert all(r[0] is None for r in padded.select(strict_date("d")).collect())


def test_calendar_columns_are_utc_in_any_session_zone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = reports.calendar_columns_query(spark, folder).where(
            F.col("transaction_datetime").isNotNull()).limit(50).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    bronze = read_table(spark, folder, "bronze_transactions")
    assert rows
    expect = {r.transaction_id: r for r in bronze.select(
        "transaction_id", F.to_date("transaction_datetime").alias("d"),
        F.hour("transaction_datetime").alias("h")).collect()}
    for r in rows:
        assert r.transaction_date == expect[r.transaction_id].d
        assert r.transaction_hour == expect[r.transaction_id].h
