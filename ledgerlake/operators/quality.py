"""Data-quality reports over bronze: scorecards, profiles, conflicts, quarantine.

Each report reads its input once.  Reports over distinct rows group by
all columns first; map-side partial aggregation folds repeated copies, so
a heavily repeated row costs one record in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType
from pyspark.sql.window import Window

from ledgerlake.operators.rules import q
from ledgerlake.schemas import REQUIRED_COLUMNS
from ledgerlake.session import fresh_folder


def _float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating-point columns."""
    return (F.col(c).isNull() | F.isnan(c)) if _float(df, c) else F.col(c).isNull()


def valid_for_silver(df: DataFrame, required: list[str] = REQUIRED_COLUMNS,
                     amount: str = "transaction_amount",
                     ts_column: str | None = "transaction_datetime") -> Column:
    """True where a row has every required value, a positive amount and a time."""
    ok = F.lit(True)
    for c in required:
        ok = ok & ~missing(df, c)
    ok = ok & (F.col(amount) > 0)
    if ts_column:
        ok = ok & F.col(ts_column).isNotNull()
    return F.coalesce(ok, F.lit(False))


def with_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with ``copies``, the number of input rows equal to each."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def quarantine_reasons(df: DataFrame, required: list[str] = REQUIRED_COLUMNS,
                       amount: str = "transaction_amount",
                       ts_column: str = "transaction_datetime",
                       left: str = "sender_id", right: str = "receiver_id") -> Column:
    """Every reason a row cannot go to silver, in a fixed order."""
    reasons = [F.when(missing(df, c), F.lit(f"missing_value:{c}")) for c in required]
    a = F.col(amount)
    reasons.append(F.when(a.isNotNull() & ~F.isnan(a) & (a <= 0), F.lit("negative_value")))
    reasons.append(F.when(F.col(ts_column).isNull(), F.lit("missing_time")))
    reasons.append(F.when(F.col(left).isNotNull() & (F.col(left) == F.col(right)),
                          F.lit("self_transfer")))
    return F.array_compact(F.array(*reasons))


def client_quarantine(clients: DataFrame, email_pattern: str,
                      id_column: str = "customer_id", email: str = "email",
                      birth_date: str = "date_of_birth") -> DataFrame:
    """Client records failing a landing check, each with every reason it fails."""
    from ledgerlake.functions.times import strict_date
    e, b = F.col(email), F.col(birth_date)
    reasons = F.array_compact(F.array(
        F.when(F.col(id_column).isNull(), F.lit(f"missing_value:{id_column}")),
        F.when(e.isNull(), F.lit(f"missing_value:{email}"))
         .when(~e.rlike(email_pattern), F.lit(f"regex_mismatch:{email}")),
        F.when(b.isNotNull() & strict_date(b).isNull(), F.lit(f"invalid_date:{birth_date}"))))
    return clients.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def quarantine_bad_transactions(bronze: DataFrame) -> DataFrame:
    """Distinct bronze rows that cannot go to silver, each with all its reasons."""
    rows = bronze.distinct()
    return (rows.withColumn("reasons", quarantine_reasons(rows))
            .where(F.size("reasons") > 0))


def quality_scorecard(bronze: DataFrame, left: str = "sender_id", right: str = "receiver_id",
                      amount: str = "transaction_amount",
                      currency: str = "transaction_currency") -> DataFrame:
    """Failing rows and their share for each check, from one grouped pass.

    Grouping by all columns yields the duplicate copies; every other check is
    a weighted sum over the same distinct rows.
    """
    cols = list(bronze.columns)
    grouped = with_copies(bronze)
    w = F.col("copies")
    checks: list[tuple[str, Column]] = [(f"null_{c}", F.col(c).isNull()) for c in cols]
    a = F.col(amount)
    checks += [
        ("nan_amount", F.isnan(a)),
        ("non_positive_amount", a.isNotNull() & ~F.isnan(a) & (a <= 0)),
        ("self_transfer", F.col(left).isNotNull() & (F.col(left) == F.col(right))),
        ("currency_not_usd", F.col(currency).isNotNull() & (F.col(currency) != "USD")),
    ]
    aggs = [F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), w)), F.lit(0))
            .cast("bigint").alias(name) for name, cond in checks]
    aggs.append(F.coalesce(F.sum(w - 1), F.lit(0)).cast("bigint").alias("duplicate_copy"))
    aggs.append(F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("_total"))
    names = [n for n, _ in checks] + ["duplicate_copy"]
    totals = grouped.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failing_rows"))
                        for n in names])
    return (totals.select(F.col("_total").alias("total_rows"), F.inline(stacked))
            .select("check_name", "failing_rows", "total_rows",
                    F.when(F.col("total_rows") > 0,
                           F.col("failing_rows") / F.col("total_rows"))
                    .otherwise(F.lit(0.0)).alias("share")))


def duplicate_id_conflicts(bronze: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Ids that arrive in more than one version, and which columns differ.

    A column differs when its values are not all equal across versions;
    null against a value counts as different (min/max ignore nulls, so the
    count of non-null values is compared with the number of versions).
    """
    cols = list(bronze.columns)
    versions = with_copies(bronze.where(F.col(key).isNotNull()))
    others = [c for c in cols if c != key]
    aggs = [F.count("*").alias("versions"), F.sum("copies").alias("copies")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    per_id = versions.groupBy(key).agg(*aggs).where(F.col("versions") > 1)
    diffs = []
    for c in cols:
        if c == key:
            continue
        differs = ((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                   | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("versions"))))
        diffs.append(F.when(F.coalesce(differs, F.lit(False)), F.lit(c)))
    return per_id.select(key, F.col("versions").cast("bigint"), F.col("copies").cast("bigint"),
                         F.array_compact(F.array(*diffs)).alias("differing_columns"))


def column_profile(df: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Per column: rows, exact nulls and an approximate count of distinct non-null values.

    Columns are stacked into (column, value-as-text) pairs and one grouped
    aggregation computes all three measures, so a single HyperLogLog++
    sketch serves every column; map-side partial aggregation reduces each
    task's rows to one per column before the shuffle.  Text keeps doubles
    and timestamps distinct (NaN is one value).  A 1.5% relative standard
    error keeps the 5% allowance beyond three standard errors.
    """
    def as_text(c: str) -> Column:
        # -0.0 equals 0.0, so both must give the same text.
        v = q(c)
        if _float(df, c):
            v = F.when(v == 0, F.lit(0.0)).otherwise(v)
        return v.cast("string")

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("v"))
                      for c in df.columns])
    order = {c: i for i, c in enumerate(df.columns)}
    stacked = df.select(F.inline(pairs))
    per_column = (stacked.groupBy("column_name")
                  .agg(F.count("*").alias("rows"),
                       F.count_if(F.col("v").isNull()).alias("nulls"),
                       F.approx_count_distinct("v", rsd).alias("distinct_values")))
    rank = F.element_at(F.create_map(*[x for c, i in order.items()
                                       for x in (F.lit(c), F.lit(i))]), F.col("column_name"))
    return per_column.select("column_name", F.col("rows").cast("bigint"),
                             F.col("nulls").cast("bigint"),
                             F.col("distinct_values").cast("bigint"), rank.alias("_pos")) \
        .orderBy("_pos").drop("_pos")


# Copies of one row expanded by a single task at most (larger groups of
# copies are split into chunks of this size over several tasks).
COPY_CHUNK = 1_000_000


def row_index(df: DataFrame, order_by: list[str], name: str = "row_id",
              partitions: int | None = None, copy_chunk: int = COPY_CHUNK) -> DataFrame:
    """Number rows 1..n in a total order without sending a hot group to one task.

    Copies of a row are folded first (map-side), so a heavily repeated row
    is one record.  Distinct rows are range-partitioned on the order, so
    every partition holds a contiguous slice of it and a busy minute spreads
    over several partitions.  A running count within each partition plus
    the row counts of the partitions before it gives each row's first
    number; the offsets come from one row per partition, a bounded table.
    Rows equal in every column take consecutive numbers.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = list(df.columns)
    keys = [q(c).asc_nulls_last() for c in order_by]
    folded = df.groupBy(*[q(c) for c in cols]).agg(F.count("*").alias("_copies"))
    # The range split samples its input and may fall otherwise when it is
    # computed again, so sizes and numbers both come from one stored copy.
    ranged = folded.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    folder = fresh_folder(spark, "row-index")
    ranged.write.parquet(folder)
    ranged = spark.read.schema(ranged.schema).parquet(folder)
    # Rows that tie in the order are numbered by their remaining columns.
    rest = [q(c).asc_nulls_last() for c in cols if c not in order_by]
    before = Window.partitionBy("_pid").orderBy(*keys, *rest).rowsBetween(
        Window.unboundedPreceding, -1)
    within = ranged.withColumn("_before", F.coalesce(F.sum("_copies").over(before), F.lit(0)))
    sizes = ranged.groupBy("_pid").agg(F.sum("_copies").alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                           .alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = within.join(F.broadcast(offsets), "_pid").withColumn(
        "_start", F.col("_offset") + F.col("_before") + 1)
    data = [q(c) for c in cols]
    small = numbered.where(F.col("_copies") <= copy_chunk).select(
        F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_copies") - 1))
        .alias(name), *data)
    chunks = (numbered.where(F.col("_copies") > copy_chunk)
              .select(*data, "_start", "_copies",
                      F.explode(F.sequence(F.lit(0).cast("bigint"),
                                           F.floor((F.col("_copies") - 1) / copy_chunk)))
                      .alias("_chunk"))
              .repartition(n, "_start", "_chunk"))
    lo = F.col("_start") + F.col("_chunk") * copy_chunk
    hi = F.least(F.col("_start") + F.col("_copies") - 1, lo + copy_chunk - 1)
    large = chunks.select(F.explode(F.sequence(lo, hi)).alias(name), *data)
    out = small.unionByName(large)
    return out.select(F.col(name).cast("bigint").alias(name), *data)


def bronze_silver_reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per date: distinct bronze ids, distinct silver ids, and valid bronze ids never loaded."""
    b = (bronze.where(F.col("transaction_datetime").isNotNull())
         .select(F.to_date("transaction_datetime").alias("txn_date"), "transaction_id",
                 valid_for_silver(bronze).alias("_valid")))
    loaded = silver.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    missing_rows = (b.where(F.col("_valid"))
                    .join(loaded, "transaction_id", "left_anti")
                    .groupBy("txn_date")
                    .agg(F.countDistinct("transaction_id").alias("missing_ids")))
    b_ids = b.groupBy("txn_date").agg(F.countDistinct("transaction_id").alias("bronze_ids"))
    s_ids = (silver.where(F.col("transaction_date").isNotNull())
             .groupBy(F.col("transaction_date").alias("txn_date"))
             .agg(F.countDistinct("transaction_id").alias("silver_ids")))
    out = b_ids.join(s_ids, "txn_date", "full_outer").join(missing_rows, "txn_date", "left")
    return out.select("txn_date",
                      F.coalesce("bronze_ids", F.lit(0)).cast("bigint").alias("bronze_ids"),
                      F.coalesce("silver_ids", F.lit(0)).cast("bigint").alias("silver_ids"),
                      F.coalesce("missing_ids", F.lit(0)).cast("bigint").alias("missing_ids"))
