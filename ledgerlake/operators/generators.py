"""Seeded generators of synthetic clients, transactions and fraud labels.

Every random draw is a hash of (seed, field, row number), so the output
does not depend on how the work is partitioned or retried.  Rows are made
by ``spark.range`` on the executors; only the seed and sizes are on the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.quality import row_index
from ledgerlake.schemas import BRONZE_COLUMNS

# City names used for generated transaction locations.
CITIES = ["Northport", "Eastvale", "Westbrook", "Southmere", "Lakeside", "Rivertown",
          "Hillcrest", "Stonebridge", "Fairhaven", "Oakford"]

# Word lists for generated client names and email domains.
FIRST_NAMES = ["Ada", "Bruno", "Carla", "Dmitri", "Elena", "Farid", "Greta", "Hugo", "Ines",
               "Jonas", "Keiko", "Luis", "Mara", "Nils", "Olga", "Pavel"]
LAST_NAMES = ["Almeida", "Berg", "Costa", "Dahl", "Eriksen", "Fischer", "Garcia", "Hansen",
              "Ito", "Jensen", "Kowalski", "Larsen", "Moreau", "Novak", "Olsen", "Petrov"]
EMAIL_DOMAINS = ["mail.example", "post.example", "inbox.example"]

_TWO_53 = float(2 ** 53)


def draw(seed: int, field: str, row: Column) -> Column:
    """A uniform 64-bit draw for ``row`` and ``field`` (non-negative BIGINT)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row), F.lit(2 ** 62))


def unit(seed: int, field: str, row: Column) -> Column:
    """A uniform draw in [0, 1)."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row), F.lit(2 ** 53))
            .cast("double") / F.lit(_TWO_53))


def uuid_text(seed: int, field: str, row: Column) -> Column:
    """A UUID-shaped id (8-4-4-4-12 hex digits) from the md5 of seed, field and row."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _pick(words: list[str], d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]),
                        (d % F.lit(len(words)) + 1).cast("int"))


def generate_clients(spark: SparkSession, n: int, seed: int = 7, exported_at: dt.datetime | None = None) -> DataFrame:
    """``n`` client export records with ids, names, contact data and a balance in [-1000, 1000].

    ``exported_at`` is a time in UTC, by default the present.
    """
    r = F.col("id")
    first = _pick(FIRST_NAMES, draw(seed, "first", r))
    last = _pick(LAST_NAMES, draw(seed, "last", r))
    birth = F.date_add(F.lit(dt.date(1940, 1, 1)), (draw(seed, "birth", r) % 25000).cast("int"))
    reg = F.timestamp_seconds(F.lit(1577836800) + draw(seed, "reg", r) % F.lit(170000000))
    return spark.range(n).select(
        uuid_text(seed, "client", r).alias("customer_id"),
        first.alias("first_name"), last.alias("last_name"),
        F.format_string("555-%04d-%04d", (draw(seed, "ph1", r) % 10000).cast("int"),
                        (draw(seed, "ph2", r) % 10000).cast("int")).alias("phone_number"),
        F.concat(first, F.lit("."), last, F.lit("@"),
                 _pick(EMAIL_DOMAINS, draw(seed, "dom", r))).alias("email"),
        F.format_string("%d Main Street\n%s", (draw(seed, "street", r) % 9000 + 100).cast("int"),
                        _pick(CITIES, draw(seed, "city", r))).alias("address"),
        F.date_format(birth, "yyyy-MM-dd").alias("date_of_birth"),
        F.date_format(reg, "yyyy-MM-dd'T'HH:mm:ss").alias("registration_datetime"),
        F.round(unit(seed, "balance", r) * 2000 - 1000, 2).alias("current_balance"),
        (F.lit(f"{exported_at.isoformat()}Z").cast("timestamp") if exported_at else F.current_timestamp())
        .alias("exported_at"))


def indexed_clients(raw_clients: DataFrame) -> DataFrame:
    """Distinct non-null client ids numbered 0..m-1 in id order, without a global sort."""
    ids = (raw_clients.where(F.col("customer_id").isNotNull())
           .select("customer_id").distinct())
    numbered = row_index(ids, ["customer_id"], "idx")
    return numbered.select((F.col("idx") - 1).alias("idx"), "customer_id")


SCENARIOS = ["internal", "outgoing", "incoming"]


def generate_transactions(spark: SparkSession, raw_clients: DataFrame, n: int, seed: int = 11,
                          start: dt.date = dt.date(2025, 1, 1),
                          end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """``n`` USD transactions of 1 to 100 among clients, in three equal scenarios.

    internal: client to a different client; outgoing: client to a fresh
    outside id; incoming: the reverse.  The receiver of an internal transfer
    is ``(sender + 1 + draw mod (m - 1)) mod m``, never the sender.  Needs at
    least two clients.
    """
    clients = indexed_clients(raw_clients)
    m = clients.count()
    if m < 2:
        raise ValueError("transactions need at least two clients")
    r = F.col("id")
    span = int((dt.datetime.combine(end, dt.time()) - dt.datetime.combine(start, dt.time()))
               .total_seconds()) + 86400
    start_s = int(dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc).timestamp())
    scen = (draw(seed, "scenario", r) % 3).cast("int")
    a = draw(seed, "party", r) % F.lit(m)
    b = (a + 1 + draw(seed, "other", r) % F.lit(m - 1)) % F.lit(m)
    base = spark.range(n).select(
        r, scen.alias("scen"), a.alias("a_idx"), b.alias("b_idx"),
        uuid_text(seed, "txn", r).alias("transaction_id"),
        uuid_text(seed, "outsider", r).alias("outsider"),
        (draw(seed, "amount", r) % 100 + 1).cast("double").alias("transaction_amount"),
        (F.lit(start_s * 1000000) + draw(seed, "time", r) % F.lit(span * 1000000))
        .alias("_micros"),
        _pick(["purchase", "transfer"], draw(seed, "type", r)).alias("transaction_type"),
        _pick(CITIES, draw(seed, "loc", r)).alias("transaction_location"),
        uuid_text(seed, "device", draw(seed, "dev", r) % F.lit(max(m, 2) * 2))
        .alias("device_id"))
    ca = clients.select(F.col("idx").alias("a_idx"), F.col("customer_id").alias("a_id"))
    cb = clients.select(F.col("idx").alias("b_idx"), F.col("customer_id").alias("b_id"))
    joined = base.join(ca, "a_idx").join(cb, "b_idx")
    sender = (F.when(F.col("scen") == 2, F.col("outsider")).otherwise(F.col("a_id")))
    receiver = (F.when(F.col("scen") == 0, F.col("b_id"))
                .when(F.col("scen") == 1, F.col("outsider")).otherwise(F.col("a_id")))
    return joined.select(
        "transaction_id", sender.alias("sender_id"), receiver.alias("receiver_id"),
        "transaction_amount", F.lit("USD").alias("transaction_currency"),
        F.timestamp_micros("_micros").alias("transaction_datetime"),
        "transaction_type", "transaction_location", "device_id").select(*BRONZE_COLUMNS)


def generate_fraud_labels(silver: DataFrame, rate: float = 1 / 15, seed: int = 3) -> DataFrame:
    """Label each distinct transaction id with probability ``rate``, 0 to 3 days after it.

    The label time is UTC midnight of a date 0 to 3 days after the id's
    earliest transaction date.  Each id has its own seeded draw.
    """
    ids = (silver.where(F.col("transaction_id").isNotNull())
           .groupBy("transaction_id").agg(F.min("transaction_date").alias("_d")))
    tid = F.col("transaction_id")
    picked = ids.where(unit(seed, "label", tid) < F.lit(rate))
    lag = (draw(seed, "lag", tid) % 4).cast("int")
    day = F.date_add(F.col("_d"), lag)
    return picked.select("transaction_id",
                         F.try_to_timestamp(F.concat(day.cast("string"), F.lit("T00:00:00+00:00")),
                                            F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
                         .alias("labeled_at"))
