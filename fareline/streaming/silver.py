"""Silver ``fact_trips`` kept in step with bronze as an append-only stream.

Bronze trip files are read as a file stream; for each bronze partition that a
micro-batch has a file of, the whole partition is read again and replaces the
silver partition of the same key. A batch replayed after a failure therefore rewrites
the same partitions, and a full silver refresh writes the same keys, so no
mix of runs adds a row twice. The checkpoint records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.plans.layers import append_silver_trips, replace_silver_trips, silver_trip_rows
from fareline.streaming.sources import table_stream
from fareline.warehouse import KEY_COLUMN, Warehouse, partition_key


def start_silver_trip_stream(
    wh: Warehouse, checkpoint: str | None = None, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    stream = table_stream(wh, "bronze", "fact_trips", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        inside = F.contains("source_path", F.lit(f"/{KEY_COLUMN}="))
        replace_silver_trips(wh, silver_trip_rows(batch.where(~inside)))
        keys = batch.where(inside).select(partition_key(F.col("source_path"))).distinct()
        append_silver_trips(wh, [r[0] for r in keys.collect()])

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint or wh.checkpoint_path("silver_fact_trips")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_silver_trip_stream(wh: Warehouse, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the stream until it has caught up; returns silver ``fact_trips``."""
    q = start_silver_trip_stream(wh, checkpoint, True, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return wh.read("silver", "fact_trips")
