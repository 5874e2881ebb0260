"""Fraud risk scoring of clean transactions.

Features are built with DataFrame aggregations over silver and the client
list: the amount, the hour, how many senders share the device, whether the
location is the sender's usual one and which sides are clients.  A
logistic regression from Spark ML, on standardised features, is trained on
flagged history and saved, so later runs can score new transactions with
the stored model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.analytics import flagged_ids
from ledgerlake.operators.ledger import classify_counterparties

FEATURES = ["log_amount", "large_amount", "hour", "small_hours", "device_senders", "shared_device",
            "away_from_home", "sender_client", "receiver_client", "sender_txns"]


def _place(c):
    """Location text compared without case or surrounding white space."""
    return F.lower(F.trim(F.col(c)))


def transaction_features(silver: DataFrame, raw_clients: DataFrame) -> DataFrame:
    """One feature row per transaction id, with its earliest transaction date.

    Device and sender statistics are aggregated once per device and per
    sender and joined back, so a busy sender or device is one aggregate row.
    Labels are not used, so the same features serve training and scoring.
    """
    rows = silver.where(F.col("transaction_id").isNotNull())
    rest = [c for c in silver.columns if c != "transaction_id"]
    per_id = (rows.groupBy("transaction_id")
              .agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_r"),
                   F.min("transaction_date").alias("first_date")))
    txns = per_id.select("transaction_id", "first_date",
                         *[F.col(f"_r.{c}").alias(c) for c in rest])
    devices = (rows.groupBy("device_id")
               .agg(F.countDistinct("sender_id").alias("device_senders")))
    usual = (rows.groupBy("sender_id", _place("transaction_location").alias("_loc"))
             .agg(F.count("*").alias("_n"))
             .groupBy("sender_id")
             .agg(F.max_by("_loc", F.struct("_n", "_loc")).alias("_home"),
                  F.sum("_n").alias("sender_txns")))
    tagged = classify_counterparties(txns, raw_clients)
    amount = F.col("transaction_amount")
    hour = F.hour("transaction_datetime")
    feats = tagged.join(devices, "device_id", "left").join(usual, "sender_id", "left")
    senders = F.coalesce("device_senders", F.lit(0)).cast("double")
    return feats.select(
        "transaction_id", "first_date",
        F.log1p(F.when(F.isnan(amount) | (amount < 0), None).otherwise(amount))
        .cast("double").alias("log_amount"),
        (amount >= 80).cast("double").alias("large_amount"),
        hour.cast("double").alias("hour"),
        (hour < 5).cast("double").alias("small_hours"),
        senders.alias("device_senders"),
        (senders > 1).cast("double").alias("shared_device"),
        (_place("transaction_location") != F.col("_home")).cast("double").alias("away_from_home"),
        F.col("counterparty_class").isin("internal", "outgoing").cast("double")
        .alias("sender_client"),
        F.col("counterparty_class").isin("internal", "incoming").cast("double")
        .alias("receiver_client"),
        F.coalesce("sender_txns", F.lit(0)).cast("double").alias("sender_txns"))


def train_fraud_model(features: DataFrame, fraud_flags: DataFrame, before: dt.date,
                      model_path: str | None = None) -> PipelineModel:
    """Fit the model on transactions first seen before ``before`` and save it if asked."""
    flags = flagged_ids(fraud_flags).withColumn("label", F.lit(1.0))
    train = (features.where(F.col("first_date") < F.lit(before))
             .join(flags, "transaction_id", "left")
             .withColumn("label", F.coalesce("label", F.lit(0.0)))
             .na.fill(0.0, FEATURES))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=20),
    ]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
        # The stored model carries no training summary (which holds the
        # session and cannot be shipped to tasks once the session has used
        # observations), so scoring runs with the stored copy.
        return PipelineModel.load(model_path)
    return model


def score_transactions(model: PipelineModel, features: DataFrame, since: dt.date) -> DataFrame:
    """Fraud probability in [0, 1] for transactions first seen on or after ``since``."""
    recent = features.where(F.col("first_date") >= F.lit(since)).na.fill(0.0, FEATURES)
    scored = model.transform(recent)
    return scored.select("transaction_id",
                         vector_to_array("probability")[1].cast("double").alias("score"))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
