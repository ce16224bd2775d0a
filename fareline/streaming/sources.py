"""Streaming reads of warehouse tables.

A table is its attached paths plus the folder of rows appended under the
warehouse root; each becomes a file stream and the streams are unioned. A
single attached file is streamed as its folder filtered to that file name.
Every row carries ``source_path``, the file it was read from.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline import fs
from fareline.warehouse import Warehouse


def table_stream(wh: Warehouse, layer: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    spark = wh.spark
    schema = wh.declared_schema(layer, name)
    own = wh.path(layer, name)
    fs.mkdirs(spark, own)
    streams = []
    for src in wh.attached.get((layer, name), []) + [own]:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if src != own and not fs.is_dir(spark, src):
            reader = reader.option("pathGlobFilter", posixpath.basename(src.rstrip("/")))
            src = posixpath.dirname(src.rstrip("/"))
        df = reader.parquet(src)
        streams.append(
            df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("source_path"))
        )
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
