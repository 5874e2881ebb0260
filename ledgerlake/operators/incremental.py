"""Selecting what the next silver load must take from bronze.

The high-water mark is fetched as one row and passed to the selection as a
literal, so Parquet row-group statistics and the silver partition column
prune the scans (a scalar subquery would not be pushed down).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = dt.date(1970, 1, 1)


def high_water_mark_frame(silver: DataFrame, date_column: str = "transaction_date") -> DataFrame:
    """One row, ``mark``: the latest loaded date, or 1970-01-01 when there is none."""
    return silver.agg(F.coalesce(F.max(date_column), F.lit(EPOCH)).alias("mark"))


def high_water_mark(silver: DataFrame, date_column: str = "transaction_date") -> dt.date:
    """The mark as a Python date (one aggregated row reaches the driver)."""
    return high_water_mark_frame(silver, date_column).first()["mark"]


def start_of_day(day: dt.date):
    """The UTC instant at which ``day`` begins, as a timestamp literal."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def incremental_slice(bronze: DataFrame, mark: dt.date,
                      ts_column: str = "transaction_datetime") -> DataFrame:
    """Bronze rows whose UTC date is strictly after ``mark``; null times never pass.

    Written as a bound on the timestamp itself (not on its date) so that the
    comparison reaches the Parquet reader as a pushed filter.
    """
    return bronze.where(F.col(ts_column) >= start_of_day(mark + dt.timedelta(days=1)))


def loaded_ids(silver: DataFrame, since: dt.date, key: str = "transaction_id",
               date_column: str = "transaction_date") -> DataFrame:
    """Ids held by silver rows dated on or after ``since`` (prunes silver partitions)."""
    return silver.where(F.col(date_column) >= F.lit(since)).select(key)


def incremental_anti_join(df: DataFrame, silver: DataFrame, since: dt.date,
                          key: str = "transaction_id") -> DataFrame:
    """Remove rows whose id silver holds on or after ``since``; null ids are kept.

    A left anti join keeps null keys (they match nothing) and never
    multiplies rows, whatever the duplicates on the silver side.
    """
    return df.join(loaded_ids(silver, since, key), on=key, how="left_anti")


def late_arrival_backfill(bronze: DataFrame, silver: DataFrame, mark: dt.date,
                          lookback_days: int | None = 3, key: str = "transaction_id",
                          ts_column: str = "transaction_datetime") -> DataFrame:
    """Timestamped bronze rows not yet in silver, late arrivals included.

    With ``lookback_days`` both sides are bounded by ``mark - lookback_days``
    so that only recent partitions are scanned; ``None`` considers all rows.
    """
    timed = bronze.where(F.col(ts_column).isNotNull())
    if lookback_days is None:
        return timed.join(silver.select(key), on=key, how="left_anti")
    bound = mark - dt.timedelta(days=lookback_days)
    recent = timed.where(F.col(ts_column) >= start_of_day(bound))
    return incremental_anti_join(recent, silver, bound, key)


def not_yet_loaded(bronze: DataFrame, silver: DataFrame, key: str = "transaction_id",
                   ts_column: str = "transaction_datetime") -> DataFrame:
    """Timestamped bronze rows with a non-null id that no silver row holds."""
    timed = bronze.where(F.col(ts_column).isNotNull() & F.col(key).isNotNull())
    return timed.join(silver.select(key), on=key, how="left_anti")
