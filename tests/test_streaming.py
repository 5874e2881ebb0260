"""Streaming jobs against batch brute force, across restarts and replayed batches."""

import datetime as dt
import glob
import json
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions.messages import decode_messages
from ledgerlake.functions.money import MONEY, cents
from ledgerlake.functions.times import strict_date
from ledgerlake.plans import stream_jobs
from ledgerlake.plans.table_jobs import new_lakehouse
from ledgerlake.schemas import BRONZE_TRANSACTIONS, MESSAGE_REJECTS, MESSAGE_SCHEMA
from ledgerlake.sources.files import read_table
from ledgerlake.sources.messages import file_source
from ledgerlake.streaming import ingest, matches, monitors

CHUNKS = 4


@pytest.fixture(scope="module")
def topic_files(data_dir, tmp_path_factory):
    """The recorded topic of sf0.01 cut into several files in broker-time order."""
    table = pq.read_table(os.path.join(data_dir, "sf0.01", "transaction_messages.parquet"))
    table = table.sort_by([("timestamp", "ascending"), ("partition", "ascending"),
                           ("offset", "ascending")])
    out = tmp_path_factory.mktemp("topic-chunks")
    step = (table.num_rows + CHUNKS - 1) // CHUNKS
    for i in range(CHUNKS):
        pq.write_table(table.slice(i * step, step), str(out / f"chunk_{i}.parquet"))
    return str(out)


def _copy(files_dir, target, names):
    os.makedirs(target, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(files_dir, n), os.path.join(target, n))


def _source(spark, folder):
    return file_source(spark, folder, "*.parquet", max_files_per_trigger=1)


def _all_messages(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "transaction_messages")


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _replay_last_batch(checkpoint):
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_stream_to_bronze_survives_restart_and_replay(spark, data_dir, topic_files, scratch, monkeypatch):
    names = sorted(os.listdir(topic_files))
    inbox, state = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    lake, _ = new_lakehouse(spark, "stream")
    _copy(topic_files, inbox, names[:2])
    ingest.stream_to_bronze(_source(spark, inbox), lake, state).awaitTermination()
    _copy(topic_files, inbox, names[2:])
    append = lake.append_by_name

    def stops_half_way(rows, table, *more):
        if table == MESSAGE_REJECTS.name:
            raise OSError("made up for this test")
        append(rows, table, *more)

    monkeypatch.setattr(lake, "append_by_name", stops_half_way)
    with pytest.raises(Exception, match="made up for this test"):
        ingest.stream_to_bronze(_source(spark, inbox), lake, state).awaitTermination()
    monkeypatch.undo()
    ingest.stream_to_bronze(_source(spark, inbox), lake, state).awaitTermination()
    _replay_last_batch(os.path.join(state, "checkpoint"))
    ingest.stream_to_bronze(_source(spark, inbox), lake, state).awaitTermination()
    decoded = decode_messages(_all_messages(spark, data_dir))
    bronze = lake.table(BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS)
    assert _rows(bronze) == _rows(decoded.where(F.col("malformed_reason").isNull()).select(*bronze.columns))
    assert lake.table(MESSAGE_REJECTS.name).count() == decoded.where("malformed_reason is not null").count()


@pytest.mark.parametrize("labels_first", [True, False])
def test_fraud_matches_in_any_order(spark, data_dir, topic_files, scratch, labels_first):
    names = sorted(os.listdir(topic_files))
    inbox, state, flags = (os.path.join(scratch, n) for n in ("inbox", "state", "flags"))
    all_flags = read_table(spark, os.path.join(data_dir, "sf0.01"), "fraud_flags")
    messages = _all_messages(spark, data_dir)

    def labels():
        matches.match_labels(matches.label_source(spark, flags), state).awaitTermination()

    # The last files come first, so that earlier deliveries correct later ones; then both streams start again.
    for turn, part in enumerate((names[2:], names[:2])):
        all_flags.where(F.pmod(F.hash("transaction_id"), F.lit(2)) == turn).write.mode("append").parquet(flags)
        if labels_first:
            labels()
        _copy(topic_files, inbox, part)
        matches.match_transactions(_source(spark, inbox), state).awaitTermination()
        if not labels_first:
            labels()
    first = (decode_messages(messages).where("malformed_reason is null").groupBy("transaction_id")
             .agg(F.min(F.struct("timestamp", "partition", "offset", "sender_id", "transaction_amount")).alias("first")))
    expected = (first.join(all_flags.select("transaction_id", strict_date("labeled_at").alias("label_date")).distinct(), "transaction_id")
                .select("transaction_id", "label_date", "first.sender_id", "first.transaction_amount"))
    found = matches.fraud_matches(spark, state)
    assert _rows(found.select(*expected.columns)) == _rows(expected)
    assert expected.count() > 0


def test_drain_delivers_each_record_once(spark, data_dir, topic_files, scratch):
    names = sorted(os.listdir(topic_files))
    inbox = os.path.join(scratch, "inbox")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _copy(topic_files, inbox, names[:1])
    ingest.drain_messages(_source(spark, inbox), out, ckpt).awaitTermination()
    _copy(topic_files, inbox, names[1:])
    ingest.drain_messages(_source(spark, inbox), out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select(*ingest.RECORD_COLUMNS)
    assert _rows(got) == _rows(_all_messages(spark, data_dir).select(*ingest.RECORD_COLUMNS))


@pytest.mark.parametrize("query", [stream_jobs.drain_messages, stream_jobs.apply_client_changes, stream_jobs.stream_to_silver,
                                   stream_jobs.stream_fraud_matches], ids=lambda f: f.__name__)
def test_tables_of_several_files_are_streamed_whole(spark, data_dir, scratch, query):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("transaction_messages", "client_messages", "bronze_transactions", "silver_transactions", "fraud_flags",
                 "raw_customers", "months_lookup"):
        read_table(spark, folder, name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    expected = _rows(query(spark, folder))
    assert expected and _rows(query(spark, scratch)) == expected


def test_draining_an_empty_or_missing_topic(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_jobs.drain_messages(spark, scratch)
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(os.path.join(scratch, "transaction_messages.parquet"))
    records = stream_jobs.drain_messages(spark, scratch)
    assert records.columns == ingest.RECORD_COLUMNS and records.count() == 0


def _first_deliveries(spark, data_dir):
    parsed = decode_messages(_all_messages(spark, data_dir))
    keyed = parsed.where(F.col("malformed_reason").isNull() & F.col("transaction_id").isNotNull())
    w = Window.partitionBy("transaction_id").orderBy("timestamp", "partition", "offset")
    return keyed.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def test_dedupe_hourly_and_balances_match_batch(spark, data_dir, topic_files, scratch):
    names = sorted(os.listdir(topic_files))
    inbox = os.path.join(scratch, "inbox")
    ckpt = os.path.join(scratch, "ckpt")
    clients = read_table(spark, os.path.join(data_dir, "sf0.01"), "raw_customers")
    consumers = {"changes": (lambda c: c, os.path.join(scratch, "changes")),
                 "hourly": (monitors.hourly_volume_deltas, os.path.join(scratch, "hourly")),
                 "balances": (monitors.balance_deltas(clients), os.path.join(scratch, "bal"))}
    _copy(topic_files, inbox, names[:2])
    monitors.run_changes(_source(spark, inbox), ckpt, consumers).awaitTermination()
    _copy(topic_files, inbox, names[2:])
    monitors.run_changes(_source(spark, inbox), ckpt, consumers).awaitTermination()

    firsts = _first_deliveries(spark, data_dir)
    bronze_cols = ["transaction_id", "sender_id", "receiver_id", "transaction_amount",
                   "transaction_currency", "transaction_datetime", "transaction_type",
                   "transaction_location", "device_id"]
    assert (_rows(monitors.deduplicated(spark, consumers["changes"][1]).select(*bronze_cols))
            == _rows(firsts.select(*bronze_cols)))

    timed = firsts.where(F.col("transaction_datetime").isNotNull())
    hourly = (timed.groupBy(F.date_trunc("hour", "transaction_datetime").alias("window_start"))
              .agg(F.count("*").alias("transactions"),
                   F.coalesce(F.sum(cents("transaction_amount")), F.lit(0)).cast(MONEY)
                   .alias("amount_total")))
    assert _rows(monitors.hourly_volume(spark, consumers["hourly"][1])) == _rows(hourly)

    a = F.col("transaction_amount")
    ok = firsts.where(F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull()
                      & F.col("transaction_datetime").isNotNull() & ~F.isnan(a) & (a > 0))
    ids = clients.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    recv = ok.groupBy(F.col("receiver_id").alias("customer_id")).agg(
        F.sum(cents(a)).alias("received"))
    sent = ok.groupBy(F.col("sender_id").alias("customer_id")).agg(F.sum(cents(a)).alias("sent"))
    both = (recv.join(sent, "customer_id", "full_outer").join(ids, "customer_id", "left_semi")
            .select("customer_id",
                    F.coalesce("received", F.lit(0)).cast(MONEY).alias("received"),
                    F.coalesce("sent", F.lit(0)).cast(MONEY).alias("sent"))
            .withColumn("net_change", (F.col("received") - F.col("sent")).cast(MONEY)))
    assert _rows(monitors.client_balances(spark, consumers["balances"][1])) == _rows(both)


def test_malformed_per_hour_matches_batch(spark, data_dir, topic_files, scratch):
    inbox = os.path.join(scratch, "inbox")
    _copy(topic_files, inbox, sorted(os.listdir(topic_files)))
    out, ckpt = os.path.join(scratch, "windows"), os.path.join(scratch, "ckpt")
    monitors.malformed_per_hour(_source(spark, inbox), out, ckpt).awaitTermination()
    decoded = decode_messages(_all_messages(spark, data_dir), keep=["timestamp"])
    expected = (decoded.groupBy(F.date_trunc("hour", "timestamp").alias("window_start"))
                .agg(F.count("*").alias("records"),
                     F.count_if(F.col("malformed_reason").isNotNull()).alias("malformed")))
    assert _rows(monitors.latest_windows(spark, out)) == _rows(expected)


def _record(tid, amount, broker, partition, offset):
    # Made-up transaction message for the tests.
    body = {"transaction_id": tid, "sender_id": "c1", "receiver_id": "c2",
            "transaction_amount": amount, "transaction_currency": "USD",
            "transaction_datetime": "2025-12-01T10:15:00", "transaction_type": "transfer",
            "transaction_location": "Northport", "device_id": "d1"}
    return (b"c1", json.dumps(body).encode(), "t", partition, offset, broker, 0)


def _run_batches(spark, scratch, batches):
    """Ids and amounts kept, hourly volume and balances after one micro-batch per list of records."""
    inbox, ckpt = os.path.join(scratch, "inbox"), os.path.join(scratch, "ckpt")
    os.makedirs(inbox)
    clients = spark.createDataFrame([("c1",), ("c2",)], "customer_id string")
    consumers = {"hourly": (monitors.hourly_volume_deltas, os.path.join(scratch, "hourly")),
                 "balances": (monitors.balance_deltas(clients), os.path.join(scratch, "bal"))}
    for i, rows in enumerate(batches):
        staged = os.path.join(scratch, f"stage{i}")
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(staged)
        shutil.copy(glob.glob(os.path.join(staged, "*.parquet"))[0], os.path.join(inbox, f"batch_{i}.parquet"))
        monitors.run_changes(_source(spark, inbox), ckpt, consumers).awaitTermination()
    kept = {r.transaction_id: r.transaction_amount
            for r in monitors.deduplicated(spark, monitors.kept_changes(ckpt)).collect()}
    hourly = [(r.transactions, float(r.amount_total))
              for r in monitors.hourly_volume(spark, consumers["hourly"][1]).collect()]
    balances = {r.customer_id: (float(r.received), float(r.sent))
                for r in monitors.client_balances(spark, consumers["balances"][1]).collect()}
    return kept, hourly, balances


def test_earlier_delivery_arriving_later_replaces_kept_row(spark, scratch):
    t0 = dt.datetime(2025, 12, 1, 11, 0, 0)
    kept, hourly, balances = _run_batches(spark, scratch, [
        [_record("x", 10, t0, 1, 5), _record("y", 7, t0, 1, 6)],
        [_record("x", 20, t0 - dt.timedelta(minutes=1), 0, 3)]])
    assert kept == {"x": 20.0, "y": 7.0}
    assert hourly == [(2, 27.0)]
    assert balances == {"c1": (0.0, 27.0), "c2": (27.0, 0.0)}


def test_late_partitions_redeliveries_and_huge_amounts_in_any_batches(spark, scratch):
    t0 = dt.datetime(2025, 12, 20, 11, 0, 0)
    records = [_record("x", 10, t0 - dt.timedelta(days=12), 1, 5), _record("y", 3, t0, 1, 6),
               _record("late", 5, t0 - dt.timedelta(days=11), 0, 3),
               _record("x", 10, t0 + dt.timedelta(days=9), 1, 7),
               _record("huge", 1e17, t0, 1, 8), _record("z", 2, t0 + dt.timedelta(days=9), 1, 9)]
    many = _run_batches(spark, os.path.join(scratch, "many"), [[record] for record in records])
    assert many == _run_batches(spark, os.path.join(scratch, "one"), [records])
    assert many[0] == {"x": 10.0, "y": 3.0, "late": 5.0, "huge": 1e17, "z": 2.0}
    assert many[1] == [(5, 20.0)]


def test_stream_to_silver_batches_and_replay(spark, data_dir, scratch):
    from ledgerlake.plans import table_jobs
    from ledgerlake.schemas import SILVER_TRANSACTIONS
    from ledgerlake.streaming.promote import bronze_stream, promoted_rows, stream_to_silver
    folder = os.path.join(data_dir, "sf0.01")
    table = pq.read_table(os.path.join(folder, "bronze_transactions.parquet"))
    step = (table.num_rows + 2) // 3
    chunks = os.path.join(scratch, "chunks")
    os.makedirs(chunks)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(chunks, f"part_{i}.parquet"))
    lake, run = table_jobs.with_given_silver(spark, folder, "promote")
    before = lake.table(SILVER_TRANSACTIONS.name).count()
    lookup = read_table(spark, folder, "months_lookup")
    inbox, ckpt = os.path.join(scratch, "inbox"), os.path.join(scratch, "ckpt")
    for i in range(3):
        _copy(chunks, inbox, [f"part_{i}.parquet"])
        stream_to_silver(bronze_stream(spark, inbox), lake, lookup, run, ckpt).awaitTermination()
    _replay_last_batch(ckpt)
    stream_to_silver(bronze_stream(spark, inbox), lake, lookup, run, ckpt).awaitTermination()
    promoted = promoted_rows(spark, run)
    once = table_jobs.bronze_to_silver(spark, folder)
    ids = {r[0] for r in promoted.select("transaction_id").collect()}
    assert ids == {r[0] for r in once.select("transaction_id").collect()}
    rows = [str(r) for r in promoted.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) <= {str(r) for r in once.collect()}
    assert lake.table(SILVER_TRANSACTIONS.name).count() == before + len(rows)


@pytest.mark.parametrize("stop", ["before", "during", "after"])
def test_promotion_finishes_a_stopped_append(spark, data_dir, scratch, monkeypatch, stop):
    from ledgerlake.plans import table_jobs
    from ledgerlake.schemas import SILVER_TRANSACTIONS
    from ledgerlake.streaming.promote import bronze_stream, promoted_rows, stream_to_silver
    folder = os.path.join(data_dir, "sf0.001")
    expected = _rows(table_jobs.bronze_to_silver(spark, folder))
    lake, run = table_jobs.with_given_silver(spark, folder, "stopped")
    before = lake.table(SILVER_TRANSACTIONS.name).count()
    lookup, append = read_table(spark, folder, "months_lookup"), lake.append_by_name

    def stopped(rows, table):
        if stop != "before":
            append(rows.where("crc32(transaction_id) % 2 = 0") if stop == "during" else rows, table)
        raise RuntimeError("stopped")

    def promote():
        rows = bronze_stream(spark, folder, "bronze_transactions.parquet")
        stream_to_silver(rows, lake, lookup, run, os.path.join(scratch, "ckpt")).awaitTermination()

    monkeypatch.setattr(lake, "append_by_name", stopped)
    with pytest.raises(Exception, match="stopped"):
        promote()
    monkeypatch.setattr(lake, "append_by_name", append)
    promote()
    assert _rows(promoted_rows(spark, run)) == expected
    assert lake.table(SILVER_TRANSACTIONS.name).count() == before + len(expected)
