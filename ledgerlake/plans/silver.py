"""Promoting bronze transactions to the silver table.

Every job computes what it will write, stores it once in a run folder
(which also cuts the lineage, so a lost executor recomputes from stored
files), and then appends or replaces silver partitions from that copy.
Errors propagate; nothing is swallowed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import CleaningChain, CleaningResult
from ledgerlake.operators.incremental import (high_water_mark, incremental_anti_join,
                                              incremental_slice, late_arrival_backfill,
                                              not_yet_loaded)
from ledgerlake.operators.quality import valid_for_silver
from ledgerlake.operators.rules import DropDuplicates, DropMissing, KeepPositive
from ledgerlake.operators.transforms import to_silver
from ledgerlake.schemas import BRONZE_COLUMNS, REQUIRED_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA, \
    SILVER_TRANSACTIONS
from ledgerlake.sources.tables import Lakehouse


def standard_rules() -> list:
    """The silver cleaning chain: duplicates, missing required values, positive amounts."""
    return [DropDuplicates(), DropMissing(REQUIRED_COLUMNS), KeepPositive(["transaction_amount"])]


@dataclass
class LoadRun:
    """What one load appended, with its rule counts and findings, all stored in ``folder``."""

    appended: DataFrame
    counts: DataFrame
    violations: DataFrame
    folder: str


def store(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    # The schema is given so that an empty result reads back as an empty frame.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _clean(lake: Lakehouse, candidates: DataFrame, lookup: DataFrame, folder: str) -> LoadRun:
    result: CleaningResult = CleaningChain(standard_rules()).run(candidates.select(*BRONZE_COLUMNS))
    result = result.materialize(f"{folder}/annotated")
    counts = store(result.counts(), f"{folder}/rule_counts")
    violations = result.violations(["transaction_id"])
    violations.write.mode("overwrite").json(f"{folder}/violations")
    rows = to_silver(result.clean, lookup)
    staged = store(rows, f"{folder}/appended")
    stored = lake.spark.read.schema(violations.schema).json(f"{folder}/violations")
    return LoadRun(staged.select(*SILVER_COLUMNS), counts, stored, folder)


def prepare_load(lake: Lakehouse, bronze: DataFrame, lookup: DataFrame, folder: str,
                 lookback_days: int | None = None, strict: bool = False) -> LoadRun:
    """Clean the new bronze rows and store in ``folder`` what silver is to get.

    By default a row is new when its id is in no silver row, whatever its
    date, so late arrivals load too; ``lookback_days`` bounds both scans to
    recent dates.  ``strict`` selects by date first: only rows
    dated after the high-water mark, minus ids loaded on or after it.
    """
    silver = lake.table(SILVER_TRANSACTIONS.name)
    if strict:
        mark = high_water_mark(silver)
        candidates = incremental_anti_join(incremental_slice(bronze, mark), silver, mark)
    elif lookback_days is not None:
        mark = high_water_mark(silver)
        candidates = late_arrival_backfill(bronze, silver, mark, lookback_days)
        candidates = candidates.where(F.col("transaction_id").isNotNull())
    else:
        candidates = not_yet_loaded(bronze, silver)
    return _clean(lake, candidates, lookup, folder)


def bronze_to_silver(lake: Lakehouse, bronze: DataFrame, lookup: DataFrame, folder: str,
                     lookback_days: int | None = None, strict: bool = False) -> LoadRun:
    """Append new bronze rows to silver after cleaning them, chosen as in :func:`prepare_load`."""
    load = prepare_load(lake, bronze, lookup, folder, lookback_days, strict)
    lake.append_by_name(load.appended, SILVER_TRANSACTIONS.name)
    return load


def finish_load(lake: Lakehouse, folder: str) -> None:
    """Append the rows that :func:`prepare_load` stored in ``folder`` and silver does not hold yet.

    For a load that stopped somewhere between its first and last appended row.
    """
    staged = lake.spark.read.schema(SILVER_SCHEMA).parquet(f"{folder}/appended").select(*SILVER_COLUMNS)
    held = (lake.table(SILVER_TRANSACTIONS.name).select(*SILVER_COLUMNS)
            .join(staged.select("transaction_id").distinct(), "transaction_id", "left_semi"))
    missing = store(staged.exceptAll(held.select(*SILVER_COLUMNS)), f"{folder}/missing")
    lake.append_by_name(missing, SILVER_TRANSACTIONS.name)


def daily_catchup_load(lake: Lakehouse, bronze: DataFrame, lookup: DataFrame,
                       folder: str) -> DataFrame:
    """Load the backlog after the mark one day at a time, oldest first.

    The plan for all days is computed in one pass: a row's rules are
    row-local and duplicates are removed within a day, so an id loads on the
    first day on which one of its rows passes, and later days skip it.  The
    result is stored by date and then appended one day per silver write; a
    restart recomputes from silver's new mark and resumes at the next day.
    """
    silver = lake.table(SILVER_TRANSACTIONS.name)
    mark = high_water_mark(silver)
    fresh = incremental_slice(bronze, mark).where(F.col("transaction_id").isNotNull())
    fresh = fresh.join(silver.select("transaction_id"), "transaction_id", "left_anti")
    passing = (fresh.select(*BRONZE_COLUMNS).where(valid_for_silver(fresh)).distinct()
               .withColumn("_day", F.to_date("transaction_datetime")))
    # First passing day per id from an aggregation (partial sums absorb an id
    # with very many rows), joined back instead of a window over each id.
    first = passing.groupBy("transaction_id").agg(F.min("_day").alias("_day"))
    plan = passing.join(first, ["transaction_id", "_day"], "left_semi").drop("_day")
    staged = store(to_silver(plan, lookup), f"{folder}/plan", "transaction_date")
    days = [r["transaction_date"] for r in
            staged.select("transaction_date").distinct().orderBy("transaction_date").collect()]
    for d in days:
        lake.append_by_name(staged.where(F.col("transaction_date") == F.lit(d)),
                            SILVER_TRANSACTIONS.name, rebalance=False)
    return staged.select(*SILVER_COLUMNS)


def _latest_version_key() -> F.Column:
    """A struct whose minimum is the latest version of a transaction.

    Latest time first, then the larger amount (NaN counts as the largest),
    then the least remaining columns, nulls last throughout; each null flag
    precedes its column so that an ascending struct order puts nulls last.
    """
    rest = [c for c in SILVER_COLUMNS if c not in ("transaction_id", "transaction_datetime",
                                                   "transaction_amount")]
    amount = F.col("transaction_amount")
    parts = [F.col("transaction_datetime").isNull().alias("n_time"),
             (-F.unix_micros("transaction_datetime")).alias("k_time"),
             amount.isNull().alias("n_amount"),
             (~F.isnan(amount)).alias("k_nan"),
             (-amount).alias("k_amount")]
    for c in rest:
        parts += [F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"k_{c}")]
    return F.struct(*parts)


def replace_dates(lake: Lakehouse, rows: DataFrame, touched: list[dt.date]) -> None:
    """Replace silver's partitions for ``touched`` dates with ``rows`` (stored first)."""
    name = SILVER_TRANSACTIONS.name
    present = {r["transaction_date"] for r in
               rows.select("transaction_date").distinct().collect()}
    lake.overwrite_partitions(rows, name)
    for d in touched:
        if d not in present:
            lake.drop_partition(name, "transaction_date", d)


def silver_upsert(lake: Lakehouse, bronze: DataFrame, lookup: DataFrame,
                  folder: str) -> DataFrame:
    """Merge valid bronze versions into silver so each id keeps its latest version.

    The latest version has the latest time, then the larger amount, then
    the least remaining columns.  Everything is aggregation: versions are
    folded per distinct row, then per id (map-side partial aggregation
    absorbs an id with very many versions).  Only ids that arrive or have
    several silver rows are folded; of the rest of silver just the id column
    is read.  An id is changed unless it had exactly one silver row and that
    row wins; only the date partitions of changed ids are rewritten.
    """
    silver = lake.table(SILVER_TRANSACTIONS.name).select(*SILVER_COLUMNS)
    valid = bronze.where(valid_for_silver(bronze)).select(*BRONZE_COLUMNS)
    incoming = to_silver(valid, lookup)
    repeated = silver.groupBy("transaction_id").count().where("count > 1")
    ids = valid.select("transaction_id").union(repeated.select("transaction_id")).distinct()
    ids = store(ids, f"{folder}/ids").withColumnRenamed("transaction_id", "_id")
    of_ids = F.col("transaction_id").eqNullSafe(F.col("_id"))
    pool = (silver.join(ids, of_ids, "left_semi").withColumn("_in_silver", F.lit(1))
            .unionByName(incoming.withColumn("_in_silver", F.lit(0)))
            .groupBy(*SILVER_COLUMNS)
            .agg(F.sum("_in_silver").alias("_silver_copies")))
    row = F.struct(*[F.col(c) for c in SILVER_COLUMNS if c != "transaction_id"],
                   F.col("_silver_copies"))
    per_id = (pool.groupBy("transaction_id")
              .agg(F.min(F.struct(_latest_version_key().alias("k"), row.alias("r"))).alias("_w"),
                   F.sum("_silver_copies").alias("_silver_rows"),
                   F.collect_set(F.when(F.col("_silver_copies") > 0, F.col("transaction_date")))
                   .alias("_silver_dates")))
    winners = per_id.select(
        "transaction_id", *[F.col(f"_w.r.{c}").alias(c) for c in SILVER_COLUMNS
                            if c != "transaction_id"],
        ((F.col("_silver_rows") != 1) | (F.col("_w.r._silver_copies") != 1)).alias("_changed"),
        F.array_union("_silver_dates", F.array(F.col("_w.r.transaction_date")))
        .alias("_dates"))
    winners = store(winners, f"{folder}/winners")
    touched = [r["d"] for r in winners.where("_changed")
               .select(F.explode("_dates").alias("d")).distinct().collect()]
    if touched:
        on_dates = F.col("transaction_date").isin(touched)
        rows = (silver.where(on_dates).join(ids, of_ids, "left_anti")
                .unionByName(winners.where(on_dates).select(*SILVER_COLUMNS)))
        rows = store(rows, f"{folder}/rewrite")
        replace_dates(lake, rows, touched)
    return lake.table(SILVER_TRANSACTIONS.name).select(*SILVER_COLUMNS)


def repair_silver_duplicates(lake: Lakehouse, folder: str) -> DataFrame:
    """Store every exact duplicate silver row once, rewriting only affected dates."""
    silver = lake.table(SILVER_TRANSACTIONS.name).select(*SILVER_COLUMNS)
    repeated = silver.groupBy(*SILVER_COLUMNS).count().where("count > 1")
    touched = [r["transaction_date"] for r in repeated.select("transaction_date").distinct().collect()]
    if touched:
        rows = store(silver.where(F.col("transaction_date").isin(touched)).distinct(), f"{folder}/rewrite")
        replace_dates(lake, rows, touched)
    return lake.table(SILVER_TRANSACTIONS.name).select(*SILVER_COLUMNS)


__all__ = ["standard_rules", "prepare_load", "finish_load", "bronze_to_silver", "daily_catchup_load", "silver_upsert",
           "repair_silver_duplicates", "LoadRun"]
