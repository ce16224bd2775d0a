"""The landing stage: a folder of landed files, one sub-folder per source.

``list_stage`` lists files with their landing time (file modification time,
UTC) without reading their content. ``read_stage_lines`` reads files as raw
lines and numbers them from 1 within each file. The numbering is distributed:
each input split counts its lines, a small per-file running sum over the
splits gives each split's offset, and a line's number is its split's offset
plus its position in the split. No file is ever sorted in one task, however
large it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from fareline import fs
from fareline.warehouse import work_root

LISTING_SCHEMA = StructType(
    [StructField("file_path", StringType()), StructField("landed_at", TimestampNTZType())]
)


def _relative(path_col, prefix: str):
    return F.substring(path_col, len(prefix) + 1, 1 << 30)


def decoded_path(path):
    """A file path as it was landed: Spark reports paths URL-encoded, but for ``+``."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def stage_prefix(spark: SparkSession, stage_root: str) -> str:
    return fs.qualified(spark, stage_root).rstrip("/") + "/"


def list_stage(spark: SparkSession, stage_root: str, folders: list[str] | None = None) -> DataFrame:
    """``(file_path, landed_at)`` for every file under the stage (or under the
    given sub-folders only), with paths relative to the stage root."""
    roots = [stage_root] if folders is None else [f"{stage_root}/{f}".rstrip("/") for f in folders]
    roots = [r for r in roots if fs.has_data_files(spark, r)]
    if not roots:
        return spark.createDataFrame([], LISTING_SCHEMA)
    prefix = stage_prefix(spark, stage_root)
    tz = spark.conf.get("spark.sql.session.timeZone")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([fs.escape_glob(r) for r in roots])
        .select("path", "modificationTime")
        .distinct()
    )
    return listing.select(
        _relative(F.col("path"), prefix).alias("file_path"),
        F.convert_timezone(
            F.lit(tz), F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz")
        ).alias("landed_at"),
    )


def read_stage_lines(spark: SparkSession, stage_root: str, files: list[str]) -> DataFrame:
    """``(file_path, line_no, line)`` for every line of the given stage files.

    Lines end at ``\\n`` only; their bytes are kept as they are, so invalid
    UTF-8 can still be detected.
    """
    prefix = stage_prefix(spark, stage_root)
    paths = [fs.escape_glob(prefix + f) for f in files]
    raw = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            decoded_path(F.col("_metadata.file_path")).alias("qualified_path"),
            F.input_file_block_start().alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("qualified_path", "split_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("lines")
    )
    before = Window.partitionBy("qualified_path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("offset", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    # One small row per input split. Stored, its real size is known, and Spark
    # picks the join from it.
    counted = f"{work_root(spark).rstrip('/')}/fareline/splits-{uuid.uuid4().hex[:12]}"
    splits.write.parquet(counted)
    splits = spark.read.schema(splits.schema).parquet(counted)
    return raw.join(splits, ["qualified_path", "split_start"]).select(
        _relative(F.col("qualified_path"), prefix).alias("file_path"),
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "line",
    )
