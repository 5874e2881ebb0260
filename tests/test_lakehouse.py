"""Jobs on a lasting lakehouse: what a second, late or interrupted run does."""

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.times import iso_timestamp
from ledgerlake.operators.message_fields import message_fields
from ledgerlake.operators.sender_history import sender_history
from ledgerlake.plans import client_history, lakehouse
from ledgerlake.plans.table_jobs import new_lakehouse
from ledgerlake.schemas import (BRONZE_COLUMNS, BRONZE_SCHEMA, BRONZE_TRANSACTIONS, MESSAGE_SCHEMA, RAW_CLIENT_COLUMNS,
                                SILVER_SCHEMA, SILVER_TRANSACTIONS)
from ledgerlake.sources.messages import file_source, message_records
from ledgerlake.sources.tables import Lakehouse


def transaction(number, day, amount=5.0, hour=12, **more):
    row = dict(transaction_id=f"t{number}", sender_id="a", receiver_id="b", transaction_amount=amount,
               transaction_currency="USD", transaction_datetime=dt.datetime(2025, 9, day, hour), transaction_type="transfer",
               transaction_location="Northport", device_id="d")
    return tuple((row | more)[c] for c in BRONZE_COLUMNS)


def append_bronze(lake, rows):
    lake.create_partitioned_table(BRONZE_TRANSACTIONS)
    lake.append_by_name(lake.spark.createDataFrame(rows, BRONZE_SCHEMA), BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS)


def silver_ids(lake):
    return sorted(row.transaction_id for row in lake.table(SILVER_TRANSACTIONS.name).select("transaction_id").collect())


def data_files(lake, table):
    found = {}
    for folder, _, names in os.walk(lake.path(table).removeprefix("file:")):
        for name in names:
            if name.endswith(".parquet"):
                found[os.path.join(folder, name)] = os.stat(os.path.join(folder, name)).st_mtime_ns
    return found


def deliver(spark, topic, rows, partition):
    """Transactions as records of a made-up topic."""
    records = message_records(spark.createDataFrame(rows, BRONZE_SCHEMA)).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(partition).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    records.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(topic)


def test_cycles_go_on_where_the_last_one_stopped(spark, scratch):
    lake, _ = new_lakehouse(spark, "cycle")
    topic = os.path.join(scratch, "topic")
    deliver(spark, topic, [transaction(1, 1), transaction(2, 1), transaction(2, 1), transaction(3, 2, amount=-1.0)], 0)
    assert lakehouse.run_cycle(lake, file_source(spark, topic)).count() == 2
    deliver(spark, topic, [transaction(2, 3), transaction(4, 1)], 1)
    # A new catalog, as in a later session: the tables are found again by their files.
    later = Lakehouse(spark, lake.location, f"later_{uuid.uuid4().hex[:8]}")
    assert lakehouse.run_cycle(later, file_source(spark, topic)).count() == 1
    before = data_files(later, "")
    assert lakehouse.run_cycle(later, file_source(spark, topic)).count() == 0
    assert {path for path in data_files(later, "") if "_runs" not in path} == {path for path in before if "_runs" not in path}
    assert silver_ids(later) == ["t1", "t2", "t4"]
    assert later.table(BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS).count() == 6


def test_a_stopped_load_is_finished_by_the_next(spark, monkeypatch):
    lake, _ = new_lakehouse(spark, "stopped")
    append_bronze(lake, [transaction(1, 1), transaction(1, 2), transaction(2, 2)])
    append = lake.append_by_name

    def stops_half_way(rows, table, *more):
        append(rows.where("transaction_date = '2025-09-01'"), table, *more)
        raise OSError("made up for this test")

    monkeypatch.setattr(lake, "append_by_name", stops_half_way)
    with pytest.raises(OSError):
        lakehouse.load_silver(lake)
    monkeypatch.undo()
    assert lakehouse.load_silver(lake).count() == 0
    assert silver_ids(lake) == ["t1", "t1", "t2"]


def test_audit_publishes_days_with_enough_valid_rows(spark):
    lake, _ = new_lakehouse(spark, "audit")
    rows = [transaction(i, 1, amount=0.0 if i < 1 else 5.0) for i in range(20)]                 # exactly 95%
    rows += [transaction(100 + i, 2, device_id=None if i < 2 else "d") for i in range(21)]      # a little less
    append_bronze(lake, rows + rows[:1] * 30)
    first = {r.txn_date.day: tuple(r)[1:] for r in lakehouse.audited_load(lake).collect()}
    assert first == {1: (20, 19, True, 19), 2: (21, 19, False, 0)}
    assert silver_ids(lake) == sorted(f"t{i}" for i in range(1, 20))
    second = {r.txn_date.day: tuple(r)[1:] for r in lakehouse.audited_load(lake).collect()}
    assert second == {1: (20, 19, True, 0), 2: (21, 19, False, 0)}


def test_reload_replaces_only_its_period(spark):
    lake, _ = new_lakehouse(spark, "reload")
    append_bronze(lake, [transaction(i, i) for i in range(1, 9)])
    lakehouse.load_silver(lake)
    stray = spark.createDataFrame([("stray", "a", "b", 1.0, "USD", dt.datetime(2025, 9, 6), dt.date(2025, 9, 6), "SEP", "00:00:00",
                                    0, "transfer", "x", "d")], SILVER_SCHEMA)
    lake.overwrite_partitions(stray, SILVER_TRANSACTIONS.name)              # a bad load of the sixth
    lake.drop_partition(SILVER_TRANSACTIONS.name, "transaction_date", dt.date(2025, 9, 4))
    append_bronze(lake, [transaction(1, 5)])                                # held by a day outside the period
    outside = {path: time for path, time in data_files(lake, SILVER_TRANSACTIONS.name).items()
               if not any(f"=2025-09-0{day}" in path for day in (4, 5, 6))}
    for _ in range(2):
        lakehouse.reload_period(lake, dt.date(2025, 9, 4), dt.date(2025, 9, 6))
        assert silver_ids(lake) == [f"t{i}" for i in range(1, 9)]
    assert outside.items() <= data_files(lake, SILVER_TRANSACTIONS.name).items()


def test_reload_empties_days_without_valid_rows(spark):
    lake, _ = new_lakehouse(spark, "empty")
    append_bronze(lake, [transaction(1, 1)])
    lakehouse.load_silver(lake)
    lake.overwrite_partitions(spark.createDataFrame([], BRONZE_SCHEMA), BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS)
    lake.drop_partition(BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS.helper_column, dt.date(2025, 9, 1))
    assert lakehouse.reload_period(lake, dt.date(2025, 9, 1), dt.date(2025, 9, 2)).count() == 0
    assert silver_ids(lake) == []


def test_compaction_keeps_rows_and_rests_when_done(spark):
    lake, _ = new_lakehouse(spark, "compact")
    rows = [transaction(i, 1 + i % 2, transaction_datetime=None) if i % 5 == 0 else transaction(i % 7, 1 + i % 2) for i in range(30)]
    for part in range(3):
        append_bronze(lake, rows[part * 10:part * 10 + 10])
    append_bronze(lake, [transaction(99, 9, amount=float("nan"))])
    expected = sorted(map(str, lake.table(BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS).collect()))
    single = [path for path in data_files(lake, BRONZE_TRANSACTIONS.name) if "2025-09-09" in path]
    found = {r.partition_date: tuple(r)[1:] for r in lakehouse.compact(lake).collect()}
    assert found == {None: (6, 3, 1), dt.date(2025, 9, 1): (12, 3, 1), dt.date(2025, 9, 2): (12, 3, 1), dt.date(2025, 9, 9): (1, 1, 1)}
    files = data_files(lake, BRONZE_TRANSACTIONS.name)
    assert single[0] in files
    assert sorted(map(str, lake.table(BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS).collect())) == expected
    assert {r.files_before for r in lakehouse.compact(lake).collect()} == {1}
    assert data_files(lake, BRONZE_TRANSACTIONS.name) == files


def test_time_range_reads_only_its_days(spark):
    lake, _ = new_lakehouse(spark, "range")
    append_bronze(lake, [transaction(i, i, hour=h) for i in range(1, 9) for h in (0, 12)])
    noon = [dt.datetime(2025, 9, day, 12) for day in (2, 4, 6)]
    parts = [lake.time_range(BRONZE_TRANSACTIONS, *noon[i:i + 2]) for i in (0, 1)]
    whole = lake.time_range(BRONZE_TRANSACTIONS, noon[0], noon[2])
    assert sorted(parts[0].union(parts[1]).collect()) == sorted(whole.collect())
    assert whole.count() == 8
    days = {path.split("_day=")[1][:10] for path in parts[0].inputFiles()}
    plan = parts[0]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(transaction_datetime_day" in plan
    assert len(days) >= 3
    midnight = lake.time_range(BRONZE_TRANSACTIONS, dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 2))
    assert {r.transaction_datetime.day for r in midnight.collect()} == {1}
    assert lake.time_range(BRONZE_TRANSACTIONS, noon[1], noon[0]).count() == 0


def exports(spark, rows):
    """Made-up client exports ``(client, day, email, balance)``."""
    return spark.createDataFrame(
        [(c, "n", "m", "1", email, "s", None, None, balance, dt.datetime(2025, 1, day)) for c, day, email, balance in rows],
        ", ".join(f"{c} {'double' if c == 'current_balance' else 'timestamp' if c == 'exported_at' else 'string'}"
                  for c in RAW_CLIENT_COLUMNS))


def test_history_is_the_same_in_any_order_of_exports(spark):
    draw = random.Random(2)
    rows = [(client, day, draw.choice(["x", "y", None]), draw.choice([1.0, float("nan")])) for client in "abc"
            for day in draw.sample(range(1, 25), 9) for _ in range(draw.choice([1, 1, 2]))]
    rows += [("d", day, "x", 1.0) for day in (1, 5, 9)]
    expected = []
    for client in "abcd":
        best = {}
        for _, day, email, balance in (r for r in rows if r[0] == client):
            rank = ((email is not None, email or ""), (balance != balance, 0 if balance != balance else balance))
            best[day] = max(best.get(day, rank), rank)
        days = sorted(best)
        starts = [d for i, d in enumerate(days) if not i or best[d] != best[days[i - 1]]]
        expected += [(client, start, stop, best[start][0][1] or None) for start, stop in zip(starts, [*starts[1:], None])]

    def history(batches):
        lake, _ = new_lakehouse(spark, "history")
        for batch in batches:
            client_history.merge_exports(lake, exports(spark, batch), buckets=3)
        return sorted((r.customer_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.email)
                      for r in client_history.client_history(lake).collect())

    assert history([rows]) == sorted(expected)
    draw.shuffle(rows)
    assert history([rows[:12], rows[12:], rows[5:20], [("d", 5, "x", 1.0)]]) == sorted(expected)
    # A late export splits a version whose later exports had changed nothing.
    assert history([[("e", 1, "x", 1.0), ("e", 9, "x", 1.0)], [("e", 5, "y", 1.0)]]) == [
        ("e", 1, 5, "x"), ("e", 5, 9, "y"), ("e", 9, None, "x")]


def features(spark, rows):
    frame = spark.createDataFrame(rows, "id string, sender string, at string, amount double, device string, place string")
    silver = frame.select(
        F.col("id").alias("transaction_id"), F.col("sender").alias("sender_id"), F.lit("r").alias("receiver_id"),
        F.col("amount").alias("transaction_amount"), F.lit("USD").alias("transaction_currency"),
        iso_timestamp("at").alias("transaction_datetime"), F.lit(None).cast("date").alias("transaction_date"),
        F.lit("JAN").alias("transaction_month"), F.lit("").alias("transaction_time"), F.lit(0).alias("transaction_hour"),
        F.lit("t").alias("transaction_type"), F.col("place").alias("transaction_location"), F.col("device").alias("device_id"))
    return {r.transaction_id: (r.sent_before, r.sent_24h, float(r.amount_24h), r.new_device, r.new_location)
            for r in sender_history(silver).collect()}


def test_sender_history_sees_no_future(spark):
    rows = [("1", "a", "2025-01-01T10:00:00", 1.005, "x", "Rome"), ("2", "a", "2025-01-02T10:00:00", 2.0, "x", " ROME "),
            ("3", "a", "2025-01-02T10:00:00", float("nan"), "y", "Oslo"), ("4", "a", "2025-01-02T10:00:00.000001", 4.0, "y", "Rome"),
            ("4", "a", "2025-01-05T00:00:00", 9.0, "z", "Rome"), ("5", "b", "2025-01-02T11:00:00", 5.0, "x", "Rome"),
            ("6", None, "2025-01-02T11:00:00", 5.0, "x", "Rome")]
    expected = {"1": (0, 0, 0.0, True, True), "2": (1, 1, 1.01, False, False), "3": (1, 1, 1.01, True, True),
                "4": (3, 2, 2.0, False, False), "5": (0, 0, 0.0, True, True), "6": (0, 0, 0.0, True, True)}
    assert features(spark, rows) == expected
    later = features(spark, rows + [("7", "a", "2025-01-03T00:00:00", 1.0, "x", "Bern")])
    assert {key: value for key, value in later.items() if key != "7"} == expected
    assert later["7"] == (4, 3, 6.0, False, True)


def test_message_fields_tell_types_apart(spark):
    # Payloads made up for this test.
    texts = ['{"a":1.0,"b":' + "9" * 30 + ',"c":{"inner":1},"d":[1],"transaction_id":"5"}', '{"a":1e2,"A":null,"é":true}',
             '{"a":-7,"b":"7"}', '{"a":1} tail', "{}", "[1]", None]
    rows = spark.createDataFrame([(t and t.encode(), dt.datetime(2025, 1, i + 1)) for i, t in enumerate(texts)],
                                 "value binary, timestamp timestamp")
    found = {(r.field_name, r.value_type, r.records, r.first_seen.day, r.last_seen.day, r.known) for r in message_fields(rows).collect()}
    assert found == {("a", "decimal", 2, 1, 2, False), ("a", "integer", 1, 3, 3, False), ("b", "integer", 1, 1, 1, False),
                     ("b", "string", 1, 3, 3, False), ("c", "object", 1, 1, 1, False), ("d", "array", 1, 1, 1, False),
                     ("transaction_id", "string", 1, 1, 1, True), ("A", "null", 1, 2, 2, False), ("é", "boolean", 1, 2, 2, False)}
