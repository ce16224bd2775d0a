"""Trip files loaded into bronze as they land, exactly once.

The control row's stage folder is a file stream (names filtered by its glob,
file content never read by the stream itself). Each micro-batch hands its new
files to the batch loader, which parses them, stores their rows in partitions
keyed by file and writes their load-log rows last. The stream's checkpoint
records the files each batch took; a batch replayed after a stop replaces the
same partitions, and files the log already lists are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline import fs
from fareline.plans import ingest
from fareline.sources.stage import stage_prefix
from fareline.warehouse import Warehouse

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_file_load_stream(
    wh: Warehouse,
    control_row: Row,
    run_time: dt.datetime,
    user: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    spark = wh.spark
    folder = f"{wh.stage_root}/{control_row['file_path']}"
    fs.mkdirs(spark, folder)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", control_row["file_pattern"])
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select("path")
    prefix = stage_prefix(spark, wh.stage_root)
    table = control_row["bronze_table_name"].lower()

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(F.substring("path", len(prefix) + 1, 1 << 30).alias("file_path"))
        done = ingest.loaded_files(wh).where(F.col("table_name") == table).select("file_path")
        paths = sorted(r[0] for r in new.join(done, "file_path", "left_anti").collect())
        if paths:
            ingest.load_files(wh, control_row, paths, run_time, user)

    writer = files.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint or wh.checkpoint_path(f"file_load_{control_row['metadata_id']}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_file_load_stream(wh: Warehouse, control_row: Row, run_time, user, **kw) -> None:
    q = start_file_load_stream(wh, control_row, run_time, user, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
