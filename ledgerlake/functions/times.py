"""Parsing of ISO text into dates and timestamps, and calendar columns.

Parsing is strict: the text must have exactly the documented layout, with
no surrounding white space, and must name a real calendar date; anything
else becomes null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then optionally 'T' or one space, HH:mm:ss, up to six fraction
# digits and an optional 'Z'.  \z rather than $ so a final newline fails.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?)?\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(text: Column | str) -> Column:
    """ISO date-time text to TIMESTAMP, read as UTC whatever the session zone.

    A date alone means midnight; microseconds are kept exactly.
    """
    t = _col(text)
    body = F.regexp_replace(F.regexp_replace(t, "Z$", ""), " ", "T")
    with_time = F.when(F.length(body) == 10, F.concat(body, F.lit("T00:00:00"))).otherwise(body)
    parsed = F.try_to_timestamp(F.concat(with_time, F.lit("+00:00")),
                                F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(t.rlike(ISO_DATETIME_PATTERN), parsed)


def strict_date(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text in ``fmt`` to DATE; bad layout or impossible dates give null.

    For the default format the layout is also checked digit by digit, since
    the parser alone accepts some short fields.
    """
    t = _col(text)
    parsed = F.try_to_date(t, fmt)
    if fmt == "yyyy-MM-dd":
        return F.when(t.rlike(ISO_DATE_PATTERN), parsed)
    return parsed


def label_midnight(text: Column | str) -> Column:
    """A yyyy-MM-dd label date as the TIMESTAMP of its UTC midnight."""
    d = strict_date(text)
    return F.try_to_timestamp(F.concat(d.cast("string"), F.lit("T00:00:00+00:00")),
                              F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def calendar_columns(df, ts_col: str = "transaction_datetime"):
    """Add date, 'HH:mm:ss' clock time, hour and month number (session zone UTC)."""
    ts = F.col(ts_col)
    return (df.withColumn("transaction_date", F.to_date(ts))
              .withColumn("transaction_time", F.date_format(ts, "HH:mm:ss"))
              .withColumn("transaction_hour", F.hour(ts).cast("int"))
              .withColumn("month_number", F.month(ts).cast("int")))
