"""Every version of each client's details, with the period in which it held.

The history table keeps one row for each time at which a client was exported,
also where nothing had changed.  So an export that arrives late can split a
version into two around it, in whatever order exports are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.plans.silver import store
from ledgerlake.schemas import RAW_CLIENT_COLUMNS
from ledgerlake.session import fresh_folder
from ledgerlake.sources.tables import Lakehouse

DETAILS = [c for c in RAW_CLIENT_COLUMNS if c not in ("customer_id", "exported_at")]
TABLE = "client_versions"


def with_versions(exports: DataFrame) -> DataFrame:
    """One row per client and export time, with ``starts`` where its details differ from those before.

    ``valid_to`` is the next time at which a version starts.  Of exports with
    the same time the one greatest in its details counts.  Exports of a time
    fold before the sort, so a client has no more rows than there were exports.
    """
    folded = (exports.groupBy("customer_id", "exported_at")
              .agg(F.max(F.struct(*DETAILS)).alias("details")))
    client = Window.partitionBy("customer_id")
    before = F.lag("details").over(client.orderBy("exported_at"))
    marked = folded.withColumn("starts", ~F.col("details").eqNullSafe(before))
    later = client.orderBy(F.col("exported_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return marked.select("customer_id", "exported_at", "details.*", "starts",
                         F.min(F.when(F.col("starts"), F.col("exported_at"))).over(later).alias("valid_to"))


def merge_exports(lake: Lakehouse, exports: DataFrame, buckets: int = 64) -> None:
    """Merge client exports into the lasting history; merging some again changes nothing.

    The table is partitioned by a hash of the client id, and only buckets that
    receive an export are read and written.  ``buckets`` counts when the table
    is created; choose it so that a bucket holds some hundred MB.  Exports
    without a client id or time are left out.
    """
    if not lake.exists(TABLE):
        exports = exports.select(*RAW_CLIENT_COLUMNS)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in exports.schema.fields)
        lake.spark.sql(f"CREATE TABLE {lake.name(TABLE)} ({columns}, starts boolean, valid_to timestamp, buckets int, "
                       f"bucket int) USING {lake.fmt} PARTITIONED BY (buckets, bucket)")
    lake.refresh(TABLE)
    table = lake.spark.table(lake.name(TABLE))
    first = table.select("buckets").first()
    buckets = first.buckets if first else buckets
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")
    arrived = exports.select(*RAW_CLIENT_COLUMNS).where("customer_id is not null and exported_at is not null")
    touched = [row.bucket for row in arrived.select(bucket.alias("bucket")).distinct().collect()]
    known = table.where(F.col("bucket").isin(touched)).select(*RAW_CLIENT_COLUMNS)
    merged = store(with_versions(known.unionByName(arrived)), f"{fresh_folder(lake.spark, 'history')}/merged")
    lake.overwrite_partitions(merged.select("*", F.lit(buckets).alias("buckets"), bucket.alias("bucket")), TABLE)


def client_history(lake: Lakehouse) -> DataFrame:
    """``customer_id, valid_from, valid_to`` and the details: one row for each version."""
    lake.refresh(TABLE)
    return lake.spark.table(lake.name(TABLE)).where("starts").select(
        "customer_id", F.col("exported_at").alias("valid_from"), "valid_to", *DETAILS)
