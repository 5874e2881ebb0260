"""Table layouts of the lakehouse.

Bronze holds transactions as they land, silver the cleaned and
calendar-enriched rows, plus bronze client and fraud-label tables and the
month lookup.  All columns are nullable; no keys are declared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (BinaryType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

BRONZE_COLUMNS = [
    "transaction_id", "sender_id", "receiver_id", "transaction_amount",
    "transaction_currency", "transaction_datetime", "transaction_type",
    "transaction_location", "device_id",
]

# Columns a silver row must have; the time is checked separately.
REQUIRED_COLUMNS = [
    "transaction_id", "sender_id", "receiver_id", "transaction_amount",
    "transaction_currency", "transaction_type", "transaction_location", "device_id",
]

CALENDAR_COLUMNS = ["transaction_date", "transaction_month", "transaction_time", "transaction_hour"]

SILVER_COLUMNS = (BRONZE_COLUMNS[:6] + CALENDAR_COLUMNS + BRONZE_COLUMNS[6:])

# Month lookup seed rows: month number and its three-letter upper-case name.
MONTH_NAMES = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_TYPES = {
    "transaction_amount": DoubleType(),
    "transaction_datetime": TimestampType(),
    "transaction_date": DateType(),
    "transaction_hour": IntegerType(),
}

BRONZE_SCHEMA = StructType([StructField(c, _TYPES.get(c, StringType())) for c in BRONZE_COLUMNS])
SILVER_SCHEMA = StructType([StructField(c, _TYPES.get(c, StringType())) for c in SILVER_COLUMNS])

CLIENT_SCHEMA = StructType([
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("phone_number", StringType()),
    StructField("email", StringType()),
    StructField("c_address", StringType()),
    StructField("birth_date", DateType()),
    StructField("client_id", StringType()),
    StructField("registration_datetime", TimestampType()),
])

FRAUD_LABEL_SCHEMA = StructType([
    StructField("transaction_id", StringType()),
    StructField("labeled_at", TimestampType()),
])

MONTHS_SCHEMA = StructType([
    StructField("id", IntegerType()),
    StructField("month_name", StringType()),
])

# Records as a Kafka source delivers them.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Raw client export records, before conforming to CLIENT_SCHEMA.
RAW_CLIENT_COLUMNS = [
    "customer_id", "first_name", "last_name", "phone_number", "email", "address",
    "date_of_birth", "registration_datetime", "current_balance", "exported_at",
]


@dataclass(frozen=True)
class TableSpec:
    """A table of the lakehouse.

    ``partition_by`` is ``None``, a column name, or ``(transform, column)``
    with transform ``"day"`` or ``"month"``.  Formats without partition
    transforms store the derived value in ``helper_column``.  ``origin`` lists
    columns that tell where a row came from; readers do not see them.
    """

    name: str
    schema: StructType
    partition_by: str | tuple[str, str] | None = None
    origin: StructType = StructType([])

    @property
    def helper_column(self) -> str | None:
        if isinstance(self.partition_by, tuple):
            transform, column = self.partition_by
            return f"{column}_{transform}"
        return None

    @property
    def partition_column(self) -> str | None:
        if isinstance(self.partition_by, tuple):
            return self.helper_column
        return self.partition_by


# The topic record that a streamed row came from; null for rows loaded otherwise.
RECORD_ORIGIN = StructType([
    StructField("source_topic", StringType()),
    StructField("source_partition", IntegerType()),
    StructField("source_offset", LongType()),
])

# Records that could not become a row, with their bytes.
REJECT_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("raw_value", BinaryType()),
    StructField("reason", StringType()),
])

BRONZE_TRANSACTIONS = TableSpec("bronze_transactions", BRONZE_SCHEMA, ("day", "transaction_datetime"), RECORD_ORIGIN)
MESSAGE_REJECTS = TableSpec("message_rejects", REJECT_SCHEMA)
BRONZE_CLIENTS = TableSpec("bronze_clients", CLIENT_SCHEMA, ("month", "registration_datetime"))
BRONZE_FRAUD_LABELS = TableSpec("bronze_fraud_labels", FRAUD_LABEL_SCHEMA, ("month", "labeled_at"))
MONTHS_LOOKUP = TableSpec("months_lookup", MONTHS_SCHEMA, None)
SILVER_TRANSACTIONS = TableSpec("silver_transactions", SILVER_SCHEMA, "transaction_date")

# Creation order: raw (bronze) layer, then lookups, then silver.
LAKEHOUSE_TABLES = [BRONZE_TRANSACTIONS, BRONZE_CLIENTS, BRONZE_FRAUD_LABELS, MONTHS_LOOKUP,
                    SILVER_TRANSACTIONS]
