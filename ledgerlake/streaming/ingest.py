"""Landing the transaction topic: raw records, and parsed rows into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.messages import decode_messages
from ledgerlake.schemas import BRONZE_COLUMNS, BRONZE_TRANSACTIONS, MESSAGE_REJECTS, TableSpec
from ledgerlake.sources.tables import Lakehouse, helper_value
from ledgerlake.streaming.sinks import mark, marked, start, write_batch

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None = None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return start(writer, available_now, processing_time)


def drain_messages(records: DataFrame, out_path: str, checkpoint: str, stream_id: str = "s0",
                   available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Copy every record with its coordinates to ``out_path``, exactly once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*RECORD_COLUMNS), out_path, batch_id, stream_id)
    return _start(records, handle, checkpoint, available_now, processing_time)


def stream_to_bronze(records: DataFrame, lake: Lakehouse, state: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Parse each message with the declared schema and append it to the lakehouse's bronze table.

    Records that cannot be decoded go, with their raw bytes and the reason, to
    the table of rejects instead of becoming all-null bronze rows.  ``state``
    is the folder of the stream's position; with the same folder, a later run
    goes on where the last one stopped.

    Every stored row names its topic record.  If a batch is played again after
    it stopped half-way, only the records that the tables lack are appended.
    """
    for spec in (BRONZE_TRANSACTIONS, MESSAGE_REJECTS):
        lake.create_partitioned_table(spec)
    position = ["topic", "partition", "offset"]
    origin = BRONZE_TRANSACTIONS.origin.names

    def handle(batch: DataFrame, batch_id: int) -> None:
        steps = f"{state}/batches/{batch_id}"
        if marked(lake.spark, f"{steps}/done"):
            return
        again = marked(lake.spark, f"{steps}/started")
        if not again:
            mark(lake.spark, f"{steps}/started", batch_id)
        decoded = decode_messages(batch, keep=[*position, "value"]).persist()
        try:
            well = F.col("malformed_reason").isNull()
            good = decoded.where(well).select(*BRONZE_COLUMNS, *[F.col(c).alias(o) for c, o in zip(position, origin)])
            bad = decoded.where(~well).select(*position, F.col("value").alias("raw_value"),
                                              F.col("malformed_reason").alias("reason"))
            for spec, rows, record in ((BRONZE_TRANSACTIONS, good, origin), (MESSAGE_REJECTS, bad, position)):
                if again:
                    rows = _not_stored(rows, lake, spec, record)
                lake.append_by_name(rows, spec.name, spec)
        finally:
            decoded.unpersist()
        mark(lake.spark, f"{steps}/done", batch_id)

    return _start(records, handle, f"{state}/checkpoint", available_now, processing_time)


def _not_stored(rows: DataFrame, lake: Lakehouse, spec: TableSpec, record: list[str]) -> DataFrame:
    """``rows`` whose topic record the table does not hold yet; only the partitions of ``rows`` are read."""
    lake.refresh(spec.name)
    held = rows.sparkSession.table(lake.name(spec.name))
    if spec.helper_column:
        days = [row.day for row in rows.select(helper_value(spec).alias("day")).distinct().collect()]
        day = F.col(spec.helper_column)
        held = held.where(day.isin([d for d in days if d is not None]) | (day.isNull() & F.lit(None in days)))
    return rows.join(held.select(*record), record, "left_anti")
