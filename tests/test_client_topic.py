"""The client topic: late, repeated and unreadable changes, and restarts."""

import datetime as dt
import json
import os

from ledgerlake.plans.table_jobs import new_lakehouse
from ledgerlake.schemas import MESSAGE_SCHEMA, RAW_CLIENT_COLUMNS
from ledgerlake.sources.messages import file_source
from ledgerlake.streaming import clients

DAY = dt.datetime(2025, 12, 1)


def deliver(spark, topic, values, first_offset):
    """Made-up changes as records of a topic."""
    rows = [(None, value if isinstance(value, bytes) else json.dumps(value).encode(), "clients", 0, first_offset + n,
             DAY + dt.timedelta(hours=first_offset + n), 0) for n, value in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


def change(client, day, operation="update", **more):
    return dict(customer_id=client, operation=operation, changed_at=f"2025-12-{day:02d}T00:00:00", **more)


def state(lake):
    return {row.customer_id: (row.email, row.current_balance, row.updated_at.day) for row in clients.current_clients(lake).collect()}


def test_changes_in_any_order_give_one_table(spark, scratch):
    lake, _ = new_lakehouse(spark, "topic")
    exports = [(name, "A", "B", "1", "old@x.test", None, None, None, 1.0, DAY - dt.timedelta(days=1))
               for name in ("kept", "changed", "gone", "back")]
    types = ", ".join(f"{c} {'double' if c == 'current_balance' else 'timestamp' if c == 'exported_at' else 'string'}"
                      for c in RAW_CLIENT_COLUMNS)
    clients.merge_states(lake, clients.exported_states(spark.createDataFrame(exports, types)), buckets=3)
    topic = os.path.join(scratch, "topic")
    deliver(spark, topic, [change("gone", 5, "delete"), change("changed", 4, email="new@x.test", current_balance="7"),
                           change("back", 2, "delete"), b"{", b"", b"[1]", change(7, 9), {"customer_id": "kept"}], 0)
    follow = lambda: clients.follow_client_topic(file_source(spark, topic), lake, f"{scratch}/state").awaitTermination()
    follow()
    assert state(lake) == {"kept": ("old@x.test", 1.0, 30), "changed": ("new@x.test", None, 4)}
    # Changes from before the deletion come late; a restart goes on from the position before.
    deliver(spark, topic, [change("gone", 3, email="late@x.test"), change("changed", 3, email="late@x.test"),
                           change("back", 6, "insert", email=5, current_balance=2), change("new", 1, email="n@x.test")], 10)
    follow()
    expected = {"kept": ("old@x.test", 1.0, 30), "changed": ("new@x.test", None, 4), "back": (None, 2.0, 6),
                "new": ("n@x.test", None, 1)}
    assert state(lake) == expected
    # Playing the whole topic again, as after a lost position, changes nothing.
    clients.follow_client_topic(file_source(spark, topic), lake, f"{scratch}/other").awaitTermination()
    assert state(lake) == expected
