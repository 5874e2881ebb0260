"""Column functions against plain-Python definitions on generated text and numbers.

Each example is one batch of a few hundred values evaluated in a single Spark
job, which is why the generated inputs are deliberately large.
"""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.functions.money import cents
from ledgerlake.functions.times import iso_timestamp, strict_date

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z?)?")


def python_iso(text):
    """The ISO rule written out in Python: UTC, a date alone is midnight."""
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None
    micros = int((frac or "").ljust(6, "0") or 0)
    return base + dt.timedelta(microseconds=micros)


def python_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


digits = st.integers(min_value=0, max_value=99).map(lambda v: f"{v:02d}")
stamp = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, z, pad: (
        f"{pad}{y:04d}-{mo}-{d}" + (f"{sep}{h}:{mi}:{s}{frac}{z}" if sep else "")),
    st.integers(min_value=1, max_value=9999), digits, digits,
    st.sampled_from(["", "T", " ", "t", "  "]), digits, digits, digits,
    st.sampled_from(["", ".1", ".123456", ".1234567", "."]), st.sampled_from(["", "Z", "+01:00"]),
    st.sampled_from(["", "", "", " "]))
texts = st.one_of(stamp, st.text(max_size=12), st.none())


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow,
                                 HealthCheck.data_too_large])
@given(st.lists(texts, min_size=300, max_size=300))
def test_iso_timestamp_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(iso_timestamp("t")).collect()]
    assert got == [python_iso(v) for v in values]


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow,
                                 HealthCheck.data_too_large])
@given(st.lists(texts, min_size=300, max_size=300))
def test_strict_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(strict_date("t")).collect()]
    assert got == [python_date(v) for v in values]


amounts = st.one_of(
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
    st.integers(min_value=-100000, max_value=100000).map(lambda v: v / 1000),
    st.just(float("nan")), st.none())


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow,
                                 HealthCheck.data_too_large])
@given(st.lists(amounts, min_size=300, max_size=300))
def test_cents_round_half_up_from_shortest_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r[0] for r in df.select(cents("a")).collect()]
    want = [None if v is None or v != v else
            Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]
    assert got == want


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


def _brute_force_chain(rows):
    """The three silver rules written out in Python."""
    distinct = []
    for r in rows:
        if not any(all(_same(x, y) for x, y in zip(r, d)) for d in distinct):
            distinct.append(r)
    required = [0, 1, 2, 3, 4, 6, 7, 8]
    present = [r for r in distinct
               if all(r[i] is not None for i in required) and not (r[3] != r[3])]
    positive = [r for r in present if r[3] > 0]
    missing = sum(1 for r in distinct for i in required
                  if r[i] is None or (i == 3 and r[3] != r[3]))
    return distinct, present, positive, missing


def _canon(r):
    return tuple("nan" if isinstance(v, float) and v != v else repr(v) for v in r)


row_values = st.tuples(
    st.sampled_from(["a", "b", None]), st.sampled_from(["s", None]), st.sampled_from(["r"]),
    st.sampled_from([5.0, 0.0, -1.0, float("nan"), None]), st.sampled_from(["USD", "usd"]),
    st.sampled_from([dt.datetime(2025, 1, 1, 9), None]), st.sampled_from(["transfer"]),
    st.sampled_from(["X", None]), st.sampled_from(["d"]))


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow,
                                 HealthCheck.data_too_large])
@given(st.lists(row_values, min_size=40, max_size=120))
def test_cleaning_chain_matches_brute_force(spark, rows):
    from ledgerlake.operators.cleaning import CleaningChain
    from ledgerlake.plans.silver import standard_rules
    from ledgerlake.schemas import BRONZE_SCHEMA
    result = CleaningChain(standard_rules()).run(spark.createDataFrame(rows, BRONZE_SCHEMA))
    distinct, present, positive, missing = _brute_force_chain(rows)
    assert sorted(map(_canon, result.clean.collect())) == sorted(map(_canon, positive))
    counts = [(r.rows_in, r.rows_out) for r in result.counts().collect()]
    assert counts == [(len(rows), len(distinct)), (len(distinct), len(present)),
                      (len(present), len(positive))]
    found = {}
    for f in result.violations().collect():
        found[f.error_type] = found.get(f.error_type, 0) + f.rows
    assert found.get("duplicate_row", 0) == len(rows) - len(distinct)
    assert found.get("missing_value", 0) == missing
    assert found.get("negative_value", 0) == len(present) - len(positive)


def test_only_one_json_object_counts_as_valid(spark):
    from ledgerlake.functions.messages import malformed_reason
    # Payloads made up for this test, most of them deliberately broken.
    good = ['{"transaction_id":"a"}', ' {"transaction_id":"a","more":{"x":[1,2]}} \n', '{"transaction_id":"a","transaction_id":"b"}']
    bad = ["{'transaction_id':'a'}", '{"transaction_id":"a"} tail', '{"transaction_id":"a"}{"transaction_id":"b"}',
           '{"transaction_id":"a"},{"transaction_id":"b"}', '[{"transaction_id":"a"}]', '{"transaction_id":"a"',
           '{"transaction_id":"a"}]', '{"transaction_id":"a"}] any words', '{"transaction_id":"a"}],[{"transaction_id":"b"}',
           '{"transaction_id":"a"}}', '{"transaction_id":"a"}} any words', '{"transaction_id":"a"},"v":{"transaction_id":"b"}',
           '{"transaction_id":"a"},"w":{"transaction_id":"b"}}']
    rows = spark.createDataFrame([(text.encode(),) for text in good + bad], "value binary")
    reasons = [row[0] for row in rows.select(malformed_reason("value")).collect()]
    assert reasons == [None] * len(good) + ["invalid_json"] * len(bad)


def test_amounts_beyond_all_accounts_are_null_cents(spark):
    from ledgerlake.functions.money import cents
    rows = spark.createDataFrame([(1e16,), (1e300,), (1.005,)], "amount double").select(cents("amount")).collect()
    assert [str(row[0]) for row in rows] == ["None", "None", "1.01"]
