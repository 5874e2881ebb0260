"""Reading the lakehouse's tables from a folder of Parquet tables, at once or as streams, and CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<folder>/<name>.parquet``, be it a single file or a folder of files."""
    folder = folder.rstrip("/")
    # A missing table is an error here, as in read_table, and not an empty stream.
    spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream takes a single file only by a pattern; this one matches the table's name alone.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, quoting values so that line breaks, commas and
    quotes survive and leading or trailing white space is kept."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .csv(path))


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV: every column is text, named from the header, spaces kept."""
    return (spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
