"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["bronze_transactions", "silver_transactions", "transaction_messages", "client_messages", "raw_customers",
          "fraud_flags", "months_lookup", "customer"]


def data_folder(scale: str) -> str:
    """A table folder below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def canon(v, digits: int = 9):
    """A comparable form of one value: floats to ``digits`` significant digits, times in UTC."""
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v:.{digits}g}"))
    if isinstance(v, decimal.Decimal):
        return ("num", float(f"{float(v):.{digits}g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(f"{float(v):.{digits}g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(canon(x, digits) for x in v))
    return ("str", str(v))


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, label=""):
    assert list(spark_cols) == list(duck_cols), f"{label}: columns {spark_cols} != {duck_cols}"
    a = sorted(tuple(canon(v) for v in r) for r in spark_rows)
    b = sorted(tuple(canon(v) for v in r) for r in duck_rows)
    if a != b and len(a) == len(b):
        # Sums of doubles may differ in the last bits with the order of
        # addition; compare again at 6 significant digits.
        a = sorted(tuple(canon(v, 6) for v in r) for r in spark_rows)
        b = sorted(tuple(canon(v, 6) for v in r) for r in duck_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(b)} rows; spark only {only_a}; "
                             f"sql only {only_b}")
