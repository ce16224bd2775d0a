"""Files that were loaded twice under different names, and how to take them back.

A file's fingerprint sums up the hashes of its lines, so neither their order nor
a shuffle of whole rows matters. Files with equal fingerprints are then compared
line by line. Withdrawn files are listed in ``audit/withdrawn_files``; bronze is
read without their rows, and the loader still counts them as loaded.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.plans import journal, layers
from fareline.schemas import BRONZE_TABLES, LINEAGE_COLUMNS, WITHDRAWN_FILES_SCHEMA, has_lineage
from fareline.warehouse import KEY_COLUMN, Warehouse, file_key

JOB = "withdraw_resent_files"


def line_hash(columns: list[str]) -> Column:
    """A hash of a line that tells NULLs apart by their column."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def resent_files(rows: DataFrame) -> DataFrame:
    """Files of one table that hold the same lines as a file loaded before them.

    Two files are copies when they have the same ``file_row_num`` values and, at
    each, equal values (NULL equals NULL). The one loaded first stays, or the one with the
    smaller name. Returns ``source_file``, ``kept_file`` and ``rows_removed``.
    """
    line = ["file_row_num", *(c for c in rows.columns if c not in LINEAGE_COLUMNS)]
    lines = rows.where("source_file is not null").groupBy("source_file", line_hash(line).alias("hash")).agg(
        F.count("*").alias("n"), F.min("load_timestamp").alias("loaded")
    )
    files = lines.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.sum(F.col("hash").cast("decimal(38,0)")).alias("total"), F.bit_xor("hash").alias("mixed"),
        F.sum("n").alias("rows_removed"), F.min("loaded").alias("loaded"),
    ).checkpoint()
    found = []
    while True:
        alike = files.groupBy("lines", "total", "mixed").agg(
            F.min(F.struct(F.col("loaded").isNull(), "loaded", "source_file"))["source_file"].alias("kept_file"), F.count("*").alias("files")
        )
        likely = files.join(alike.where("files > 1"), ["lines", "total", "mixed"]).where("source_file != kept_file")
        likely = likely.select("source_file", "kept_file", "rows_removed").checkpoint()
        if likely.isEmpty():
            break
        copies = likely.join(_differing(rows, line, likely), "source_file", "left_anti").checkpoint()
        found.append(copies)
        # Files that only share a fingerprint with the one that stays may still be copies of each other.
        files = files.join(likely.join(copies, "source_file", "left_anti"), "source_file", "left_semi").checkpoint()
    return functools.reduce(DataFrame.union, found, likely)


def _differing(rows: DataFrame, line: list[str], likely: DataFrame) -> DataFrame:
    """The likely copies that have a line which the file that stays lacks, or lack one that it has."""
    named = rows.select("source_file", F.struct(*line).alias("line"))
    theirs = named.join(likely, "source_file").select("source_file", "line", F.lit(1).alias("side"))
    kept = named.withColumnRenamed("source_file", "kept_file").join(likely, "kept_file").select("source_file", "line", F.lit(2).alias("side"))
    sides = theirs.union(kept).groupBy("source_file", "line").agg(F.bit_or("side").alias("sides"))
    return sides.where("sides != 3").select("source_file").distinct()


def withdraw_resent_files(wh: Warehouse, run_time: dt.datetime, user: str) -> DataFrame:
    """Withdraws the copies from every table with lineage and rebuilds silver and the marts.

    Returns one row per file withdrawn so far. A run without copies changes
    nothing; a stopped run is finished by the next.
    """
    found = [
        resent_files(wh.read("bronze", t)).select(F.lit(t).alias("table_name"), "source_file", "kept_file", "rows_removed")
        for t in BRONZE_TABLES
        if has_lineage(t)
    ]
    copies = functools.reduce(DataFrame.union, found)
    keyed = copies.withColumn(KEY_COLUMN, file_key(F.concat_ws("|", "table_name", "source_file")))
    steps = {
        "withdraw": lambda run: wh.append_keyed("audit", "withdrawn_files", keyed),
        "rebuild": lambda run: layers.materialize_layers(wh),
    }
    journal.run_steps(wh, JOB, steps, lambda: not copies.isEmpty(), run_time, user)
    return wh.read("audit", "withdrawn_files", WITHDRAWN_FILES_SCHEMA)
