"""Column expressions shared by the operators; all run inside the JVM."""

from ledgerlake.functions.money import cents, sum_cents
from ledgerlake.functions.times import (calendar_columns, iso_timestamp, label_midnight,
                                        strict_date)

__all__ = ["cents", "sum_cents", "calendar_columns", "iso_timestamp", "label_midnight",
           "strict_date"]
