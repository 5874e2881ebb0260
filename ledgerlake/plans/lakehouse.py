"""Jobs on a lasting lakehouse: ingest, load, audit, reload and compact, run after run.

All that a later run needs lies in the lakehouse's folder: the tables, the
stream's position and the loads that are still open.  Every job can run alone
and on any schedule, and can be started again after it stopped anywhere.  Jobs
that write the same table run one after the other.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerlake.operators.quality import valid_for_silver
from ledgerlake.operators.transforms import to_silver
from ledgerlake.plans.silver import finish_load, prepare_load, replace_dates, store
from ledgerlake.schemas import (BRONZE_COLUMNS, BRONZE_TRANSACTIONS, MONTHS_LOOKUP, SILVER_COLUMNS, SILVER_TRANSACTIONS,
                                TableSpec)
from ledgerlake.sources.tables import Lakehouse
from ledgerlake.streaming.ingest import stream_to_bronze
from ledgerlake.streaming.sinks import read_batches

FILE_BYTES = 128 << 20


# -- open and finished runs --------------------------------------------------

def _log(lake: Lakehouse, job: str) -> str:
    return f"{lake.location}/_runs/{job}"


def _note(lake: Lakehouse, job: str, run: str, step: str) -> None:
    """Record that a run of ``job`` reached a step."""
    (lake.spark.createDataFrame([(run, step)], "run string, step string").coalesce(1)
     .write.mode("append").parquet(_log(lake, job)))


def _open_runs(lake: Lakehouse, job: str) -> list[str]:
    """Runs whose rows are stored but perhaps not all in the table."""
    steps = read_batches(lake.spark, _log(lake, job), "run string, step string")
    return [row.run for row in steps.groupBy("run").agg(F.count_if(F.col("step") == "done").alias("done"))
            .where("done = 0").orderBy("run").collect()]


def _new_run(lake: Lakehouse, job: str) -> str:
    return f"{lake.location}/_runs/{job}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _finish_appends(lake: Lakehouse, job: str) -> None:
    """Append what an earlier run of ``job`` had stored for silver but not appended."""
    for run in _open_runs(lake, job):
        finish_load(lake, run)
        _note(lake, job, run, "done")


def _append(lake: Lakehouse, job: str, run: str, rows: DataFrame) -> None:
    """Append rows that are stored in the run's folder, so that a later run can finish the work."""
    _note(lake, job, run, "stored")
    lake.append_by_name(rows, SILVER_TRANSACTIONS.name)
    _note(lake, job, run, "done")


# -- topic to bronze to silver -----------------------------------------------

def ingest_topic(lake: Lakehouse, records: DataFrame, every: str | None = None) -> None:
    """Append the topic's new records to bronze, until none is left or, with ``every``, for ever."""
    stream_to_bronze(records, lake, f"{lake.location}/_streams/transactions",
                     available_now=not every, processing_time=every).awaitTermination()


def _month_lookup(lake: Lakehouse) -> DataFrame:
    if not lake.exists(MONTHS_LOOKUP.name):
        lake.seed_lookup()
    return lake.table(MONTHS_LOOKUP.name)


def load_silver(lake: Lakehouse, lookback_days: int | None = None) -> DataFrame:
    """Clean the bronze rows whose id silver does not hold and append them; returns these rows.

    ``lookback_days`` bounds the rows and ids that are read to recent dates.
    """
    for spec in (BRONZE_TRANSACTIONS, SILVER_TRANSACTIONS):
        lake.create_partitioned_table(spec)
    _finish_appends(lake, "load")
    run = _new_run(lake, "load")
    bronze = lake.table(BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS)
    load = prepare_load(lake, bronze, _month_lookup(lake), run, lookback_days)
    _append(lake, "load", run, load.appended)
    return load.appended


def run_cycle(lake: Lakehouse, records: DataFrame) -> DataFrame:
    """Bring bronze and then silver up to date with the topic; returns the rows new in silver."""
    ingest_topic(lake, records)
    return load_silver(lake)


# -- audited and repeated loads ----------------------------------------------

def _complete(bronze: DataFrame):
    """True where no column is null and the amount is a number above zero."""
    return valid_for_silver(bronze, required=BRONZE_COLUMNS)


def audited_load(lake: Lakehouse, valid_percent: int = 95) -> DataFrame:
    """Append the new valid rows of each day whose rows are valid to ``valid_percent`` or more.

    Days below that are held back as a whole, so that a broken delivery can be
    mended before anybody reports on half of it.  Returns the audit: ``txn_date,
    rows, valid_rows, published, appended_rows`` for each day of bronze.  Repeated
    rows count once.
    """
    for spec in (BRONZE_TRANSACTIONS, SILVER_TRANSACTIONS):
        lake.create_partitioned_table(spec)
    _finish_appends(lake, "audit")
    run = _new_run(lake, "audit")
    bronze = lake.table(BRONZE_TRANSACTIONS.name, BRONZE_TRANSACTIONS).where("transaction_datetime is not null")
    rows = bronze.distinct().withColumn("txn_date", F.to_date("transaction_datetime"))
    rows = store(rows.withColumn("valid", _complete(rows)), f"{run}/rows")
    days = rows.groupBy("txn_date").agg(F.count("*").alias("rows"), F.count_if("valid").alias("valid_rows"))
    days = store(days.withColumn("published", F.col("valid_rows") * 100 >= F.col("rows") * valid_percent), f"{run}/days")
    held = lake.table(SILVER_TRANSACTIONS.name).select("transaction_id")
    fresh = (rows.where("valid").join(days.where("published").select("txn_date"), "txn_date", "left_semi")
             .join(held, "transaction_id", "left_anti"))
    staged = store(to_silver(fresh, _month_lookup(lake)), f"{run}/appended")
    _append(lake, "audit", run, staged)
    gained = staged.groupBy(F.col("transaction_date").alias("txn_date")).agg(F.count("*").alias("appended_rows"))
    return days.join(gained, "txn_date", "left").select(
        "txn_date", "rows", "valid_rows", "published", F.coalesce("appended_rows", F.lit(0)).alias("appended_rows"))


def reload_period(lake: Lakehouse, first: dt.date, last: dt.date) -> DataFrame:
    """Replace what silver holds for the days ``first`` to ``last`` with a fresh load from bronze.

    Only these days of bronze are read, and only their silver partitions are
    written; days for which bronze has no valid row end up empty.  An id that
    silver holds outside the period is not loaded again.  After a stop, the
    same call completes the work.  Returns the fresh rows.
    """
    run = _new_run(lake, "reload")
    start = dt.datetime.combine(first, dt.time())
    bronze = lake.time_range(BRONZE_TRANSACTIONS, start, dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))
    silver = lake.table(SILVER_TRANSACTIONS.name)
    inside = F.col("transaction_date").between(F.lit(first), F.lit(last))
    fresh = (bronze.where(_complete(bronze)).distinct()
             .join(silver.where(~inside).select("transaction_id"), "transaction_id", "left_anti"))
    fresh = store(to_silver(fresh, _month_lookup(lake)), f"{run}/fresh")
    held = [row.transaction_date for row in silver.where(inside).select("transaction_date").distinct().collect()]
    replace_dates(lake, fresh, held)
    return fresh.select(*SILVER_COLUMNS)


# -- compaction ----------------------------------------------------------------

def file_inventory(lake: Lakehouse, spec: TableSpec) -> DataFrame:
    """``day, rows, files, bytes`` of the data files of each partition; no data column is read."""
    lake.refresh(spec.name)
    files = (lake.spark.table(lake.name(spec.name))
             .groupBy(F.col(spec.helper_column).alias("day"), F.col("_metadata.file_path").alias("file"))
             .agg(F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes")))
    return files.groupBy("day").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def compact(lake: Lakehouse, spec: TableSpec = BRONZE_TRANSACTIONS, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each partition that has more of them than its size calls for.

    A partition below ``file_bytes`` ends up with one file; a larger one is
    left alone until it has twice as many as it needs.  The merged rows are
    stored first and then replace the partition, so a run that stopped
    half-way is finished by the next one.  Returns ``partition_date, rows,
    files_before, files_after`` for every partition.
    """
    for run in _open_runs(lake, "compact"):
        _swap(lake, spec, run)
    run = _new_run(lake, "compact")
    needed = F.ceil(F.col("bytes") / file_bytes).cast("int")
    before = store(file_inventory(lake, spec).withColumn("needed", needed), f"{run}/before")
    scattered = before.where("files > if(needed = 1, 1, 2 * needed)").select("day", "needed")
    days = [row.day for row in scattered.collect()]
    after = before
    if days:
        day = F.col(spec.helper_column)
        table = lake.spark.table(lake.name(spec.name))
        columns = table.columns
        chosen = table.where(day.isin([d for d in days if d is not None]) | (day.isNull() & F.lit(None in days)))
        # One row for each partition of the table, so its size is bounded.
        rows = chosen.join(F.broadcast(scattered), day.eqNullSafe(F.col("day")))
        part = F.pmod(F.xxhash64(*columns), F.col("needed")).cast("int")
        rows.select(*columns, part.alias("part")).write.parquet(f"{run}/rows")
        _note(lake, "compact", run, "stored")
        _swap(lake, spec, run)
        after = store(file_inventory(lake, spec), f"{run}/after")
    after = after.select(F.col("day").alias("day_after"), F.col("files").alias("files_after"))
    return before.join(after, F.col("day").eqNullSafe(F.col("day_after"))).select(
        F.col("day").alias("partition_date"), "rows", F.col("files").alias("files_before"), "files_after")


def _swap(lake: Lakehouse, spec: TableSpec, run: str) -> None:
    """Replace the partitions that a compaction has merged; doing it again changes nothing."""
    layout = lake.spark.table(lake.name(spec.name)).schema
    rows = lake.spark.read.schema(StructType([*layout.fields, StructField("part", IntegerType())])).parquet(f"{run}/rows")
    # All rows of a future file meet in one task.
    rows = rows.repartition(F.col(spec.helper_column), F.col("part"))
    lake.overwrite_partitions(rows, spec.name, spec, rebalance=False)
    _note(lake, "compact", run, "done")
