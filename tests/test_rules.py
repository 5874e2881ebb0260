"""Cleaning rules on small hand-built inputs, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import CleaningChain
from ledgerlake.operators.rules import (DropDuplicates, DropMissing, ExpressionRule, KeepPositive,
                                        RejectSelfTransfers, ValidateColumnTypes, ValidateDates,
                                        )
from ledgerlake.plans.silver import standard_rules
from ledgerlake.schemas import BRONZE_SCHEMA

# Depots made up for these tests: one sound, one stored twice, and others each
# with some value missing, impossible or out of range.
DEPOTS = [
    (70, "Oulu", 14, "2023-11-30", "gate@oulu.example.org"),
    (71, "Graz", 0, "2023-02-29", "gate@graz"),
    (72, "Brno", 3, "30.11.2023", "gate brno@example.org"),
    (72, "Brno", 3, "30.11.2023", "gate brno@example.org"),
    (73, "Vigo", None, "2023-12-01", None),
    (74, "Cork", -2, "2024-02-29", "gate@cork.example.org"),
]


@pytest.fixture()
def depots(spark):
    return spark.createDataFrame(DEPOTS, "id bigint, town string, trucks bigint, opened string, contact string")


def findings(result, ids=("id",)):
    return sorted((r["rule"], r["column_name"], r["error_type"], r["id"], r["rows"])
                  for r in result.violations(list(ids)).collect())


def test_a_repeated_row_stays_once(depots):
    result = CleaningChain(DropDuplicates()).run(depots)
    assert sorted(r.id for r in result.clean.collect()) == [70, 71, 72, 73, 74]
    assert findings(result) == [("drop_duplicates", None, "duplicate_row", 72, 1)]
    assert [(r.rows_in, r.rows_out) for r in result.counts().collect()] == [(6, 5)]


def test_each_missing_column_is_reported(depots):
    result = CleaningChain(DropMissing(["trucks", "contact"])).run(depots)
    assert sorted(r.id for r in result.clean.collect()) == [70, 71, 72, 72, 74]
    assert findings(result) == [("drop_missing", "contact", "missing_value", 73, 1),
                                ("drop_missing", "trucks", "missing_value", 73, 1)]


def test_column_types_are_compared_by_meaning(depots):
    rule = ValidateColumnTypes({"trucks": "DOUBLE", "town": "STRING", "closed": "DATE"})
    assert [(r.column_name, r.expected_type, r.actual_type) for r in rule.report(depots).collect()] == [
        ("trucks", "DOUBLE", "BIGINT")]
    assert rule.transform(depots).count() == 6


def test_unreadable_dates_become_null_and_rows_stay(depots):
    result = CleaningChain(ValidateDates(["opened"])).run(depots)
    assert sorted((r.id, str(r.opened)) for r in result.clean.collect()) == [
        (70, "2023-11-30"), (71, "None"), (72, "None"), (72, "None"), (73, "2023-12-01"), (74, "2024-02-29")]
    assert {found[3] for found in findings(result)} == {71, 72}
    assert {found[:3] for found in findings(result)} == {("validate_dates", "opened", "invalid_date")}


def test_zero_negative_and_null_are_not_positive(depots):
    result = CleaningChain(KeepPositive(["trucks"])).run(depots)
    assert sorted(r.id for r in result.clean.collect()) == [70, 72, 72]
    assert {found[3] for found in findings(result)} == {71, 73, 74}


def test_chain_accepts_single_rule_and_rejects_other_objects(depots):
    assert CleaningChain(DropDuplicates()).run(depots).clean.count() == 5
    with pytest.raises(TypeError):
        CleaningChain(["not a rule"])
    with pytest.raises(ValueError):
        CleaningChain(DropDuplicates()).run(None)


def _txn(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_nan_amount_is_missing_but_passes_positive_rule(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1, 12, 0, 0)
    rows = [("a", "s", "r", float("nan"), "USD", t, "transfer", "X", "d"),
            ("b", "s", "r", 0.0, "USD", t, "transfer", "X", "d"),
            ("c", "s", "r", -1.0, "USD", t, "transfer", "X", "d"),
            ("d", "s", "r", None, "USD", t, "transfer", "X", "d"),
            ("e", "s", "r", 5.0, "USD", None, "transfer", "X", "d")]
    df = _txn(spark, rows)
    positive = CleaningChain(KeepPositive(["transaction_amount"])).run(df).clean
    assert sorted(r.transaction_id for r in positive.collect()) == ["a", "e"]
    assert any(math.isnan(r.transaction_amount) for r in positive.collect())
    chain = CleaningChain(standard_rules()).run(df)
    assert [r.transaction_id for r in chain.clean.collect()] == ["e"]


def test_nan_copies_are_duplicates_and_conservation_holds(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1, 12, 0, 0)
    row = ("a", "s", "r", float("nan"), None, t, "transfer", "X", "d")
    other = ("a", "s", "r", 3.0, "USD", t, "transfer", "X", "d")
    df = _txn(spark, [row, row, row, other, other])
    result = CleaningChain(standard_rules()).run(df)
    counts = {r.rule: (r.rows_in, r.rows_out) for r in result.counts().collect()}
    assert counts == {"drop_duplicates": (5, 2), "drop_missing": (2, 1),
                      "keep_positive": (1, 1)}
    kept = result.clean.count()
    rejected = result.rejected.agg(F.sum("copies")).first()[0]
    assert kept + rejected == df.count()


def test_empty_input_gives_zero_counts(spark):
    df = spark.createDataFrame([], BRONZE_SCHEMA)
    result = CleaningChain(standard_rules()).run(df)
    assert result.clean.count() == 0
    assert [(r.rows_in, r.rows_out) for r in result.counts().collect()] == [(0, 0)] * 3


def test_self_transfer_and_custom_rule(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    rows = [("a", "s", "s", 1.0, "USD", t, "transfer", "X", "d"),
            ("b", None, "s", 1.0, "usd", t, "transfer", "X", "d"),
            ("c", "s", "S", 1.0, "USD ", t, "transfer", "X", "d"),
            ("d", "s", "r", 1.0, None, t, "transfer", "X", "d")]
    df = _txn(spark, rows)
    kept = CleaningChain(RejectSelfTransfers()).run(df).clean
    assert sorted(r.transaction_id for r in kept.collect()) == ["b", "c", "d"]
    rule = ExpressionRule("currency_rule", "transaction_currency",
                          F.col("transaction_currency") == "USD", "invalid_currency")
    result = CleaningChain(rule).run(df)
    assert [r.transaction_id for r in result.clean.collect()] == ["a"]
    found = sorted((r.transaction_id, r.error_type)
                   for r in result.violations(["transaction_id"]).collect())
    assert found == [("b", "invalid_currency"), ("c", "invalid_currency"),
                     ("d", "missing_value")]


def test_column_names_with_spaces_and_dots(spark):
    df = spark.createDataFrame([(1, None), (2, 3)], "`a b` int, `c.d` int")
    result = CleaningChain([DropMissing(["c.d"]), DropDuplicates()]).run(df)
    assert result.clean.count() == 1


def test_row_index_with_hot_copies_and_hot_minute(spark):
    import datetime as dt

    from ledgerlake.operators.quality import row_index
    t = dt.datetime(2025, 1, 1, 12, 0, 0)
    hot = ("h", "s", "r", 1.0, "USD", t, "transfer", "X", "d")
    rows = [hot] * 25
    rows += [(f"m{i:02d}", "s", "r", 2.0, "USD", t + dt.timedelta(microseconds=i), "transfer",
              "X", "d") for i in range(30)]
    rows += [(None, None, None, None, None, None, None, None, None)] * 3
    rows += [("a", "s", "r", float("nan"), "USD", None, "transfer", "X", "d")]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    order = ["transaction_datetime", "transaction_id", "sender_id", "receiver_id",
             "transaction_amount", "transaction_currency", "transaction_type",
             "transaction_location", "device_id"]
    got = row_index(df, order, partitions=4, copy_chunk=4).collect()
    ids = sorted(r.row_id for r in got)
    assert ids == list(range(1, len(rows) + 1))
    pos = {}
    for r in got:
        pos.setdefault(r.transaction_id, []).append(r.row_id)
    assert sorted(pos["h"]) == list(range(1, 26))
    assert pos["m00"] == [26] and pos["m29"] == [55]
    assert pos["a"] == [56] and sorted(pos[None]) == [57, 58, 59]


def test_replacing_rule_after_a_dropping_rule(spark):
    df = spark.createDataFrame([(1, None, "invalid"), (2, 5, "2024-01-02"), (3, 6, "bad")],
                               "id int, age int, d string")
    result = CleaningChain([DropMissing(["age"]), ValidateDates(["d"])]).run(df)
    clean = sorted((r.id, str(r.d)) for r in result.clean.collect())
    assert clean == [(2, "2024-01-02"), (3, "None")]
    assert [(r.id, r.d) for r in result.rejected.collect()] == [(1, None)]


def test_row_index_is_gapless_when_a_column_is_not_ordered(spark):
    from ledgerlake.operators.quality import row_index
    df = spark.range(50_000).selectExpr("id % 97 AS bucket", "uuid() AS tag")
    numbers = row_index(df, ["bucket"], partitions=7).agg(
        F.count("*"), F.countDistinct("row_id"), F.min("row_id"), F.max("row_id")).first()
    assert tuple(numbers) == (50_000, 50_000, 1, 50_000)


def test_duplicates_on_some_columns_go_as_they_were(spark):
    rows = spark.createDataFrame([("a", 2.0), ("a", 1.0), ("a", 1.0), ("b", None), (None, 3.0), (None, 4.0)], "k string, v double")
    result = CleaningChain([KeepPositive(["v"]), DropDuplicates(["k"])]).run(rows)
    assert sorted(map(tuple, result.clean.collect()), key=str) == [("a", 1.0), (None, 3.0)]
    removed = {(row.k, row.v, row.rejected_by, row.copies) for row in result.rejected.collect()}
    assert removed == {("a", 2.0, "drop_duplicates", 1), ("a", 1.0, "drop_duplicates", 1), (None, 4.0, "drop_duplicates", 1),
                       ("b", None, "keep_positive", 1)}
