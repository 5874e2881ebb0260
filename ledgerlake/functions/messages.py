"""Decoding and encoding of transaction message payloads.

A payload is one UTF-8 JSON object carrying the nine bronze fields.  The
decoder classifies every record and parses the fields with a declared
schema, entirely with built-in JSON functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, FloatType, StringType, StructField, StructType,
                               _parse_datatype_string)

from ledgerlake.functions.times import iso_timestamp
from ledgerlake.schemas import BRONZE_COLUMNS

# Fields as carried in the JSON; the time stays text until it is parsed.
PAYLOAD_SCHEMA = StructType(
    [StructField(c, DoubleType() if c == "transaction_amount" else StringType())
     for c in BRONZE_COLUMNS])

# Reasons a record cannot become a bronze row, in the order they are checked.
NULL_VALUE = "null_value"
EMPTY_VALUE = "empty_value"
INVALID_JSON = "invalid_json"
NO_KNOWN_FIELDS = "no_known_fields"

# Microsecond ISO text without zone, the wire format for times.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, with nothing before or after it but white space.

    The reader takes the first value of a text and ignores the rest.  So the
    text is read as the only element of an array and as the only member of an
    object; no text with more than one value can close both.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    element = F.from_json(F.concat(F.lit("["), text, F.lit("\n]")), "array<map<string,string>>", options)
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("\n}")), "map<string,string>", options)
    return F.coalesce(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull()
                      & (F.size(element) == 1) & element[0].isNotNull()
                      & (F.map_keys(member) == F.array(F.lit("v"))), F.lit(False))


def malformed_reason(value: Column | str) -> Column:
    """Why a payload cannot be decoded, or null when it can."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    keys = F.json_object_keys(text)
    known = F.arrays_overlap(keys, F.array(*[F.lit(c) for c in BRONZE_COLUMNS]))
    return (F.when(v.isNull(), F.lit(NULL_VALUE))
             .when(F.octet_length(v) == 0, F.lit(EMPTY_VALUE))
             .when(~is_json_object(text), F.lit(INVALID_JSON))
             .when(~F.coalesce(known, F.lit(False)), F.lit(NO_KNOWN_FIELDS)))


def payload_fields(value: Column | str) -> Column:
    """Parse the payload into a struct of the nine raw fields (time as text).

    A field given as JSON text where a number is declared is null: the
    parser reads the special words NaN and Infinity from text, and no JSON
    number can take those values, so they are cleared as well.
    """
    v = F.col(value) if isinstance(value, str) else value
    parsed = F.from_json(v.cast("string"), PAYLOAD_SCHEMA,
                         {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    amount = parsed["transaction_amount"]
    clean_amount = F.when(~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf"))), amount)
    return parsed.withField("transaction_amount", clean_amount)


def decode_messages(messages: DataFrame, keep: list[str] | None = None,
                    parse_time: bool = True) -> DataFrame:
    """Add the nine bronze columns and ``malformed_reason`` to message records.

    Malformed records get null in all nine fields.  ``keep`` lists record
    columns to carry along (default: all of them).
    """
    keep = list(messages.columns) if keep is None else keep
    reason = malformed_reason("value")
    fields = payload_fields("value")
    staged = messages.select(*keep, reason.alias("malformed_reason"), fields.alias("_payload"))
    ok = F.col("malformed_reason").isNull()
    cols = []
    for c in BRONZE_COLUMNS:
        raw = F.col("_payload")[c]
        if c == "transaction_datetime" and parse_time:
            raw = iso_timestamp(raw)
        cols.append(F.when(ok, raw).alias(c))
    return staged.select(*keep, *cols, "malformed_reason")


def typed_members(value: Column | str, schema: str) -> Column:
    """Members of a JSON object as a struct; a member that is not of its declared JSON type is null.

    ``schema`` declares each member as ``string`` or ``double``.  The parser alone
    would turn a number into text.
    """
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    written = F.from_json(text, "map<string,variant>")
    members = []
    for field in _parse_datatype_string(schema).fields:
        kind = F.schema_of_variant(F.element_at(written, F.lit(field.name)))
        fits = kind == "STRING" if isinstance(field.dataType, StringType) else kind.rlike("^(BIGINT|DOUBLE|DECIMAL)")
        members.append(F.when(fits, parsed[field.name]).alias(field.name))
    return F.struct(*members)


def encode_value(df: DataFrame) -> Column:
    """JSON object of the nine bronze fields as UTF-8 bytes.

    Times are written in UTC with exactly six fraction digits; a NaN amount
    is written as null; null fields are left out.
    """
    amount = F.col("transaction_amount")
    fields = [F.when(~F.isnan(amount), amount).alias(c) if c == "transaction_amount"
              else F.col(c) for c in BRONZE_COLUMNS]
    return F.encode(F.to_json(F.struct(*fields),
                              {"timestampFormat": WIRE_TIMESTAMP_FORMAT,
                               "ignoreNullFields": "true"}), "UTF-8")


def sample_schema(spark: SparkSession, sample: str,
                  overrides: dict[str, str] | None = None) -> StructType:
    """Schema inferred from one sample JSON object, with type overrides by field name.

    Inference orders fields alphabetically and reads a whole number as BIGINT,
    which is why amounts are overridden to DOUBLE.
    """
    ddl = spark.range(1).select(F.schema_of_json(F.lit(sample))).first()[0]
    inferred = _parse_datatype_string(ddl)
    overrides = overrides or {}
    return StructType([StructField(f.name, _parse_datatype_string(overrides[f.name])
                                   if f.name in overrides else f.dataType)
                       for f in inferred.fields])


def parse_with_schema(messages: DataFrame, schema: StructType,
                      keep: list[str] | None = None) -> DataFrame:
    """Parse payloads with ``schema``; values that are not a JSON object give all nulls.

    Text given where a number is declared gives null.
    """
    keep = keep or []
    text = F.col("value").cast("string")
    is_object = is_json_object(text)
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    cols = []
    for f in schema.fields:
        v = parsed[f.name]
        if isinstance(f.dataType, (DoubleType, FloatType)):
            v = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
        cols.append(F.when(is_object, v).alias(f.name))
    return messages.select(*keep, *cols)
