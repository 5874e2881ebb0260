"""Which fields and value types the messages of a topic carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.messages import is_json_object
from ledgerlake.schemas import BRONZE_COLUMNS


def message_fields(messages: DataFrame, known: list[str] = BRONZE_COLUMNS) -> DataFrame:
    """One row for each field name and value type, with the number of records and their first and last broker time.

    Types are ``string, integer, decimal, boolean, null, object`` and ``array``;
    a number is an integer if it is written without fraction and exponent,
    however long it is.  Only records that are one JSON object count, and of
    these only the object's own members.  ``known`` marks the fields that the
    declared schema reads, so all others are lost on the way to bronze.
    """
    spark = messages.sparkSession
    # Of a name that an object repeats, one value counts; by default the whole record would be null.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("value").cast("string")
    objects = messages.where(is_json_object(text)).select(
        "timestamp", F.try_parse_json(text).alias("variant"), F.from_json(text, "map<string,string>").alias("texts"))
    # The variant knows each value's type, but stores 1.0 as 1; the text tells the two apart.
    members = objects.lateralJoin(spark.tvf.variant_explode(F.col("variant").outer())).select(
        "timestamp", F.col("key").alias("field_name"), F.schema_of_variant("value").alias("stored"),
        F.element_at("texts", F.col("key")).alias("written"))
    kind = (F.when(F.col("stored") == "STRING", "string").when(F.col("stored") == "BOOLEAN", "boolean")
            .when(F.col("stored") == "VOID", "null").when(F.col("stored").startswith("OBJECT"), "object")
            .when(F.col("stored").startswith("ARRAY"), "array")
            .when(F.col("written").rlike(r"^-?\d+$"), "integer").otherwise("decimal"))
    return (members.groupBy("field_name", kind.alias("value_type"))
            .agg(F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .withColumn("known", F.col("field_name").isin(known)))
