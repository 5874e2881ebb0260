"""Row-level transforms: filters, conforming raw exports, calendar enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.times import calendar_columns, iso_timestamp, label_midnight, strict_date
from ledgerlake.schemas import BRONZE_COLUMNS, SILVER_COLUMNS


def threshold_filter(df: DataFrame, column: str = "transaction_amount",
                     threshold: float = 90) -> DataFrame:
    """Rows whose value is strictly above ``threshold``; NaN counts as above every number."""
    return df.where(F.col(column) > F.lit(threshold))


def conform_clients(raw: DataFrame) -> DataFrame:
    """Map client export records onto the bronze client table, typing dates and times.

    Text is copied unchanged; unparsable dates and times become null.
    """
    return raw.select(
        "first_name", "last_name", "phone_number", "email",
        F.col("address").alias("c_address"),
        strict_date("date_of_birth").alias("birth_date"),
        F.col("customer_id").alias("client_id"),
        iso_timestamp("registration_datetime").alias("registration_datetime"))


def conform_fraud_labels(flags: DataFrame) -> DataFrame:
    """Map fraud flags onto the bronze label table; the label date becomes UTC midnight."""
    return flags.select("transaction_id", label_midnight("labeled_at").alias("labeled_at"))


def month_names(lookup: DataFrame) -> DataFrame:
    """One name per month id, however often the lookup repeats a row.

    The result holds at most one row per month number 1 to 12, so it is
    safe to broadcast whatever the lookup table's size.
    """
    return (lookup.where(F.col("id").between(1, 12))
            .groupBy("id").agg(F.min("month_name").alias("month_name")))


def month_lookup_join(df: DataFrame, lookup: DataFrame, month: Column,
                      name_column: str = "transaction_month") -> DataFrame:
    """Attach the month name for ``month`` (a month-number expression) by a left join."""
    names = F.broadcast(month_names(lookup).withColumnRenamed("month_name", name_column))
    return (df.withColumn("_month_id", month)
              .join(names, F.col("_month_id") == names["id"], "left")
              .drop("_month_id", "id"))


def to_silver(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Bronze columns to the thirteen silver columns, with calendar columns."""
    cal = calendar_columns(df.select(*BRONZE_COLUMNS))
    named = month_lookup_join(cal, lookup, F.col("month_number"))
    return named.select(*SILVER_COLUMNS)


def total_order(columns: list[str]) -> list[Column]:
    """Ascending sort keys with nulls last; text sorts in binary order, NaN above numbers."""
    return [F.col(c).asc_nulls_last() for c in columns]


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered from 1 as ``position``.

    ``orderBy().limit()`` plans a per-partition top-n followed by a merge of
    n rows per partition, never a global sort.
    """
    top = df.orderBy(*total_order(order_by)).limit(n)
    # Numbering the n kept rows needs one small single-partition window.
    w = Window.orderBy(*total_order(order_by))
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)
