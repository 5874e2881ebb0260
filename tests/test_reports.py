"""Queries without an exact SQL statement: approximations, generators, scoring, codecs."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.messages import decode_messages
from ledgerlake.operators.generators import generate_transactions
from ledgerlake.plans import reports, table_jobs
from ledgerlake.sources.files import read_table


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_counterparties_within_bound(spark, sf01):
    got = {r.sender_id: (r.receivers, r.transactions)
           for r in reports.approx_distinct_counterparties(spark, sf01).collect()}
    silver = read_table(spark, sf01, "silver_transactions")
    exact = {r.sender_id: (r.r, r.t) for r in silver.groupBy("sender_id").agg(
        F.countDistinct("receiver_id").alias("r"),
        F.countDistinct("transaction_id").alias("t")).collect()}
    assert got.keys() == exact.keys()
    for k, (r, t) in exact.items():
        assert abs(got[k][0] - r) <= max(0.05 * r, 2)
        assert got[k][1] == t


def test_column_profile_exact_counts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    bronze = read_table(spark, folder, "bronze_transactions")
    rows = {r.column_name: r for r in reports.column_profile(spark, folder).collect()}
    assert list(rows) == bronze.columns
    total = bronze.count()
    for c in bronze.columns:
        assert rows[c].rows == total
        assert rows[c].nulls == bronze.where(F.col(c).isNull()).count()
        exact = bronze.where(F.col(c).isNotNull()).select(c).distinct().count()
        assert abs(rows[c].distinct_values - exact) <= max(0.05 * exact, 2)


def test_amount_percentiles_rank_bound(spark, sf01):
    silver = read_table(spark, sf01, "silver_transactions").distinct()
    for r in reports.amount_percentiles(spark, sf01).collect():
        amounts = sorted(x[0] for x in silver.where(F.col("transaction_type") == r.transaction_type)
                         .select("transaction_amount").collect())
        n = len(amounts)
        assert r.rows == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_generated_transactions_properties(spark, sf01):
    raw = read_table(spark, sf01, "raw_customers")
    txns = generate_transactions(spark, raw, 3000, seed=11)
    rows = txns.collect()
    assert len(rows) == 3000
    assert len({r.transaction_id for r in rows}) == 3000
    clients = {r.customer_id for r in raw.where("customer_id is not null").collect()}
    kinds = {"internal": 0, "outgoing": 0, "incoming": 0}
    for r in rows:
        assert r.sender_id != r.receiver_id
        assert r.transaction_currency == "USD" and 1 <= r.transaction_amount <= 100
        assert r.transaction_amount == int(r.transaction_amount)
        s, v = r.sender_id in clients, r.receiver_id in clients
        assert s or v
        kinds["internal" if s and v else "outgoing" if s else "incoming"] += 1
    for k in kinds.values():
        assert 0.30 * 3000 <= k <= 0.37 * 3000
    again = generate_transactions(spark, raw.repartition(7), 3000, seed=11)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_generated_fraud_labels_rate_and_window(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = table_jobs.generate_fraud_labels(spark, folder)
    silver = read_table(spark, folder, "silver_transactions")
    firsts = silver.groupBy("transaction_id").agg(F.min("transaction_date").alias("d"))
    n = firsts.count()
    got = labels.join(firsts, "transaction_id").select(
        F.datediff(F.to_date("labeled_at"), "d").alias("lag")).collect()
    assert len(got) == labels.count()
    assert all(0 <= r.lag <= 3 for r in got)
    if n >= 10000:
        assert abs(len(got) / n - 1 / 15) <= 0.01


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_fraud_scoring_auc(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scores = table_jobs.fraud_scoring(spark, folder)
    flags = read_table(spark, folder, "fraud_flags").select("transaction_id").distinct() \
        .withColumn("y", F.lit(True))
    rows = scores.join(flags, "transaction_id", "left").collect()
    assert len(rows) == len({r.transaction_id for r in rows})
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    pairs = [(r.score, bool(r.y)) for r in rows]
    frauds = sum(1 for _, y in pairs if y)
    assert _auc(pairs) >= (0.70 if frauds >= 300 else 0.60)


def test_publish_round_trip(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    bronze = read_table(spark, folder, "bronze_transactions")
    records = table_jobs.publish_transactions(spark, folder)
    assert records.count() == bronze.count()
    as_messages = records.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    decoded = decode_messages(as_messages)
    cols = bronze.columns
    # Rows with all nine fields null publish as {} and decode as having no fields.
    all_null = " AND ".join(f"{c} IS NULL" for c in cols)
    want = (bronze.where(f"NOT ({all_null})")
            .withColumn("transaction_amount",
                        F.when(~F.isnan("transaction_amount"), F.col("transaction_amount"))))
    got = decoded.where(F.col("malformed_reason").isNull()).select(*cols)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    keys = records.where(F.col("key").isNotNull()).count()
    assert keys == bronze.where(F.col("sender_id").isNotNull()).count()
    sample = records.where(F.col("value").isNotNull()).first()
    assert isinstance(json.loads(bytes(sample.value).decode()), dict)


def test_csv_round_trip(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    raw = read_table(spark, folder, "raw_customers")
    table = table_jobs.csv_to_table(spark, folder)
    assert table.count() == raw.count()
    assert all(t == "string" for _, t in table.dtypes)
    text_cols = [c for c, t in raw.dtypes if t == "string"]
    got = sorted(tuple(r[c] or "" for c in text_cols) for r in table.collect())
    want = sorted(tuple(r[c] or "" for c in text_cols) for r in raw.collect())
    assert got == want
    import datetime as dt

    def key(r, parse):
        bal = r["current_balance"]
        bal = None if bal is None else float(bal) if parse else bal
        ts = r["exported_at"]
        if parse and ts is not None:
            ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).replace(tzinfo=None)
        return (r["customer_id"] or "", r["email"] or "", str(ts),
                "nan" if isinstance(bal, float) and math.isnan(bal) else repr(bal))
    assert sorted(key(r, True) for r in table.collect()) == \
        sorted(key(r, False) for r in raw.collect())


def test_parse_json_flags_and_fields(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    parsed = reports.parse_json(spark, folder)
    malformed = parsed.where("malformed")
    assert malformed.where(" OR ".join(f"{c} IS NOT NULL" for c in
                                       ["transaction_id", "sender_id", "device_id"])).count() == 0
    assert parsed.count() == read_table(spark, folder, "transaction_messages").count()
    by_sample = reports.parse_json_by_sample(spark, folder)
    assert by_sample.columns[2:] == sorted(by_sample.columns[2:])
    assert dict(by_sample.dtypes)["transaction_amount"] == "double"


def test_scoring_after_observed_rule_counts(spark, data_dir, scratch):
    from ledgerlake.operators.cleaning import CleaningChain
    from ledgerlake.plans.silver import standard_rules
    folder = os.path.join(data_dir, "sf0.001")
    bronze = read_table(spark, folder, "bronze_transactions")
    stored = CleaningChain(standard_rules()).run(bronze).materialize(scratch + "/annotated")
    assert stored.observed is not None
    table_jobs.fraud_scoring(spark, folder).write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("query, name, error, removes", [
    (reports.drop_duplicates, "drop_duplicates", "duplicate_row", True),
    (reports.drop_missing, "drop_missing", "missing_value", True),
    (reports.keep_positive, "keep_positive", "negative_value", True),
    (reports.reject_self_transfers, "reject_self_transfers", "self_transfer", True),
    (reports.currency_check, "currency_rule", "invalid_currency", True),
    (reports.clean_transactions, "clean_transactions", "duplicate_row", True),
    (reports.validate_email, "validate_email", "regex_mismatch", True),
    (reports.validate_birth_dates, "validate_birth_dates", "invalid_date", False),
])
def test_rule_queries_keep_what_they_found(spark, data_dir, query, name, error, removes):
    kept = query(spark, os.path.join(data_dir, "sf0.01")).count()
    assert spark.table(f"{name}_findings").where(F.col("error_type") == error).count() > 0
    counts = spark.table(f"{name}_counts").orderBy("position").collect()
    removed = spark.table(f"{name}_rejected").agg(F.sum("copies")).first()[0] or 0
    assert counts[-1].rows_out == kept and counts[0].rows_in - removed == kept
    assert (removed > 0) == removes
