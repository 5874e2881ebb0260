"""Trails of flagged money and the fact table, on small made-up transactions."""

import datetime as dt
import random

from ledgerlake.operators.money_trail import trace_flagged_money
from ledgerlake.plans import client_history, facts
from ledgerlake.plans.table_jobs import new_lakehouse
from ledgerlake.schemas import RAW_CLIENT_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA

START = dt.datetime(2025, 3, 1)
THREE_DAYS = dt.timedelta(days=3)


def silver(spark, rows):
    """Silver rows from ``(id, sender, receiver, time)``."""
    full = []
    for name, sender, receiver, at in rows:
        row = dict.fromkeys(SILVER_COLUMNS) | dict(transaction_id=name, sender_id=sender, receiver_id=receiver,
                                                   transaction_datetime=at, transaction_date=at.date() if at else None,
                                                   transaction_amount=5.0)
        full.append(tuple(row[c] for c in SILVER_COLUMNS))
    return spark.createDataFrame(full, SILVER_SCHEMA)


def expected_trail(rows, flagged):
    rows = [row for row in rows if row[1] is None or row[1] != row[2]]
    found = {row[0]: (row[0], 0) for row in rows if row[0] in flagged}
    last = set(found)
    while last:
        reached = {}
        for a in rows:
            for b in rows:
                if a[0] in last and b[0] not in found and a[2] is not None and a[2] == b[1] and a[3] and b[3] \
                        and a[3] < b[3] <= a[3] + THREE_DAYS:
                    origin, hops = found[a[0]]
                    reached[b[0]] = min(reached.get(b[0], (origin, hops + 1)), (origin, hops + 1))
        found |= reached
        last = set(reached)
    return found


def traced(spark, rows, flagged, folder):
    flags = spark.createDataFrame([(name, "2025-03-01") for name in flagged], "transaction_id string, labeled_at string")
    result = trace_flagged_money(silver(spark, rows), flags, folder).collect()
    assert len({row.transaction_id for row in result}) == len(result)
    return {row.transaction_id: (row.origin_id, row.hops) for row in result}


def test_trail_equals_all_pairs(spark, scratch):
    draw = random.Random(5)
    rows = [(f"t{n:03d}", draw.choice("abcdefgh"), draw.choice("abcdefgh"),
             START + dt.timedelta(hours=12 * draw.randrange(120))) for n in range(150)]
    rows += [("none", None, None, START), ("timeless", "a", "b", None)]
    flagged = ["t003", "t003", "t040", "t041", "timeless", "unknown", None]
    assert traced(spark, rows, flagged, f"{scratch}/trail") == expected_trail(rows, flagged)


def test_trail_bounds(spark, scratch):
    tick = dt.timedelta(microseconds=1)
    rows = [("flag", "a", "b", START), ("same moment", "b", "c", START), ("at once", "b", "d", START + tick),
            ("just", "b", "e", START + THREE_DAYS), ("late", "b", "f", START + THREE_DAYS + tick), ("self", "b", "b", START + tick)]
    assert traced(spark, rows, ["flag"], f"{scratch}/trail") == {"flag": ("flag", 0), "at once": ("flag", 1), "just": ("flag", 1)}
    assert traced(spark, rows, [], f"{scratch}/none") == {}


def test_facts_name_the_version_of_the_moment(spark):
    lake, _ = new_lakehouse(spark, "facts")
    types = ", ".join(f"{c} {'double' if c == 'current_balance' else 'timestamp' if c == 'exported_at' else 'string'}"
                      for c in RAW_CLIENT_COLUMNS)

    def merge(*days):
        client_history.merge_exports(lake, spark.createDataFrame(
            [("a", "A", "B", "1", f"{day}@x.test", None, None, None, 1.0, START + dt.timedelta(days=day)) for day in days],
            types), buckets=2)

    merge(1, 3)
    rows = [(f"t{day}", "a", "b", START + dt.timedelta(days=day)) for day in range(5)] + [("back", "b", "a", START + THREE_DAYS)]

    def versions(rows):
        return {row.transaction_id: tuple(v and v.day for v in (row.sender_version, row.receiver_version))
                for row in facts.build_facts(lake, silver(spark, rows)).collect()}

    expected = {"t0": (None, None), "t1": (2, None), "t2": (2, None), "t3": (4, None), "t4": (4, None), "back": (None, 4)}
    assert versions(rows + rows[:2]) == expected
    merge(9)                                             # later than every transaction
    assert versions(rows) == expected
    # A day that silver lost leaves the table too.
    assert versions(rows[1:]) == {name: found for name, found in expected.items() if name != "t0"}
