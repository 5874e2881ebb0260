"""Continuous promotion of landed bronze rows to silver.

Each micro-batch runs the same job as a batch load: rows whose id silver
does not hold yet are cleaned, given calendar columns and appended.  A batch
marks when its rows are stored and when they are appended.  A replay of a
finished batch is skipped; one that stopped in between appends those of the
stored rows that silver lacks, so promotion is exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, SILVER_TRANSACTIONS
from ledgerlake.sources.tables import Lakehouse
from ledgerlake.streaming.sinks import mark, marked, start


def bronze_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed bronze rows from Parquet files in ``folder`` as a stream."""
    reader = spark.readStream.schema(BRONZE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_to_silver(rows: DataFrame, lake: Lakehouse, lookup: DataFrame, folder: str,
                     checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Promote every micro-batch of bronze rows into the lakehouse's silver table.

    Each batch keeps its rule counts, findings and appended rows under
    ``folder/batches/<batch id>``.
    """
    from ledgerlake.plans.silver import finish_load, prepare_load

    spark = rows.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"{folder}/batches/{batch_id}"
        if marked(spark, f"{run}/done"):
            return
        if marked(spark, f"{run}/prepared"):
            finish_load(lake, run)
        else:
            load = prepare_load(lake, batch, lookup, run)
            mark(spark, f"{run}/prepared", batch_id)
            lake.append_by_name(load.appended, SILVER_TRANSACTIONS.name)
        mark(spark, f"{run}/done", batch_id)

    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return start(writer, available_now, processing_time)


def promoted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows appended so far by :func:`stream_to_silver` runs writing to ``folder``."""
    from pyspark.errors import AnalysisException
    try:
        return (spark.read.schema(SILVER_SCHEMA).parquet(f"{folder}/batches/*/appended")
                .select(*SILVER_COLUMNS))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], SILVER_SCHEMA)
