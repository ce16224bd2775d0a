"""Loading landed CSV files into bronze, with row lineage and a load log.

One control row names a bronze table, a stage folder, a file-name glob and a
file format. A load run:

1. lists the stage and keeps, per active control row, the files in its folder
   whose name matches its glob and that were not loaded before (a path already
   in the table's lineage or in the load log);
2. reads those files as numbered lines, parses them by the row's format and
   judges each line good or bad;
3. appends good rows to bronze with ``source_file``, ``file_row_num`` and
   ``load_timestamp`` (tables without lineage get the data columns only);
4. writes one load-log row per file, after the file's rows are stored;
5. optionally moves every processed file to the control row's archive folder.

Rows and log rows are stored in partitions keyed by the landed file, written
with dynamic partition overwrite. A run that stops after storing rows but
before logging them is simply re-run: the file is not yet logged, so it is
loaded again and its partition is replaced, never doubled.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fareline import fs
from fareline.functions import glob_match, is_true_text
from fareline.functions.conversions import ntz_literal
from fareline.schemas import (
    BRONZE_TABLES,
    LINEAGE_COLUMNS,
    LOAD_LOG_SCHEMA,
    REQUIRED_COLUMNS,
    UNIQUE_COLUMNS,
    bronze_schema,
    has_lineage,
)
from fareline.sources.csv_formats import parse_lines
from fareline.sources.stage import list_stage, read_stage_lines
from fareline.warehouse import KEY_COLUMN, Warehouse, file_key, file_key_of, partition_key

LOADED = "LOADED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"
LOAD_FAILED = "LOAD_FAILED"
BRONZE_SCHEMA_NAME = "BRONZE"


def active_control_rows(control: DataFrame) -> DataFrame:
    """Control rows whose text flag reads ``true`` once trimmed, in any case."""
    return control.where(is_true_text("is_active"))


def _folder(path_col) -> F.Column:
    return F.regexp_extract(path_col, r"^(.*/)", 1)


def loaded_files(wh: Warehouse) -> DataFrame:
    """``(table_name, file_path)`` of every file already loaded: files the
    load log lists, and paths in the lineage of the rows a table held before
    this warehouse loaded anything (its attached rows).

    Rows this loader appends are always logged after they are stored, so a
    file whose rows were stored but whose log row is missing (a run that
    stopped in between) counts as not loaded: the next run loads it again,
    replacing its partition, and logs it.
    """
    frames = [
        wh.read("audit", "load_log").select(
            F.lower("target_table_name").alias("table_name"), F.col("file_name").alias("file_path")
        )
    ]
    for t in BRONZE_TABLES:
        if has_lineage(t):
            frames.append(
                wh.read_attached("bronze", t).select(
                    F.lit(t).alias("table_name"), F.col("source_file").alias("file_path")
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("file_path").isNotNull()).distinct()


def discover_files(control: DataFrame, listing: DataFrame, loaded: DataFrame) -> DataFrame:
    """Files each active control row would load next.

    A file matches a row when its path starts with the row's ``file_path`` and
    the rest, holding no ``/``, matches ``file_pattern`` (case-sensitive glob).
    The match is an equi-join on the file's folder, then a filter.
    """
    ctl = active_control_rows(control).select(
        "metadata_id",
        F.lower("bronze_table_name").alias("table_name"),
        F.col("file_path").alias("folder"),
        "file_pattern",
        _folder(F.col("file_path")).alias("folder_dir"),
    )
    files = listing.select("file_path", "landed_at", _folder(F.col("file_path")).alias("folder_dir"))
    rest = F.expr("substring(file_path, length(folder) + 1)")
    matched = files.join(ctl, "folder_dir").where(
        F.col("file_path").startswith(F.col("folder"))
        & ~rest.contains("/")
        & glob_match(rest, F.col("file_pattern"))
    )
    return matched.join(loaded, ["table_name", "file_path"], "left_anti").select(
        "metadata_id",
        F.col("table_name").alias("bronze_table_name"),
        "file_path",
        "landed_at",
    )


@dataclass
class LoadResult:
    """What one control row's load stored."""

    metadata_id: int
    table_name: str
    files: list[str]
    rows: DataFrame
    log: DataFrame


def _status(row_count, error_count) -> F.Column:
    return (
        F.when(error_count == 0, F.lit(LOADED))
        .when(row_count == 0, F.lit(LOAD_FAILED))
        .otherwise(F.lit(PARTIALLY_LOADED))
    )


def _reject_known_values(wh: Warehouse, table: str, column: str, parsed: DataFrame) -> DataFrame:
    """Marks good lines as bad whose ``column`` value the table or an earlier good line holds.

    Lines are compared by file path, then number. Rows that a stopped run
    stored for one of these files belong to that file: its own lines may load
    them again, which replaces them, and other files' lines may not.
    """
    good = parsed.where(~F.col("is_header") & F.col("error").isNull())
    own = file_key(F.col("file_path"))
    held = wh.read_with_source("bronze", table).select(column, partition_key(F.col("source_path")).alias("holder")).distinct()
    free = good.select(column, "file_path", "line_no", own.alias("own")).join(held, column, "left").groupBy(column, "file_path", "line_no").agg(
        F.bool_and(F.col("holder").isNull() | (F.col("holder") == F.col("own"))).alias("free")
    )
    first = free.where("free").groupBy(column).agg(F.min(F.struct("file_path", "line_no")).alias("first"))
    known = ~F.coalesce(F.struct("file_path", "line_no") == F.col("first"), F.lit(False)) & ~F.col("is_header") & F.col("error").isNull()
    error = F.struct(F.format_string(f"{column} '%s' is already loaded", F.col(column).cast("string")).alias("message"), F.lit(column).alias("column"))
    rejected = F.struct(F.col("landed").alias("line"), F.lit("repeated").alias("reason"), F.lit(column).alias("column_name"))
    return parsed.join(first, column, "left").withColumns(
        {"error": F.when(known, error).otherwise(F.col("error")), "rejected": F.when(known, rejected).otherwise(F.col("rejected"))}
    )


def _store_rows(
    wh: Warehouse, control_row: Row, files: list[str], lines: DataFrame, run_time: dt.datetime, user: str
) -> tuple[DataFrame, DataFrame]:
    """Parses one control row's numbered lines and appends the good rows to
    bronze. Returns the (unwritten) load-log rows of its files and its bad lines."""
    spark = wh.spark
    table = control_row["bronze_table_name"].lower()
    schema = bronze_schema(table)
    data_cols = [f for f in schema.fields if f.name not in LINEAGE_COLUMNS]
    when_loaded = ntz_literal(run_time)
    parsed = parse_lines(lines, control_row["file_format_type"], data_cols, REQUIRED_COLUMNS.get(table, ()))
    if table in UNIQUE_COLUMNS:
        parsed = _reject_known_values(wh, table, UNIQUE_COLUMNS[table], parsed)
    # Rows, rejected lines and log are all read from this, so that lines are parsed once.
    parsed = parsed.checkpoint()

    good = parsed.where(~F.col("is_header") & F.col("error").isNull())
    lineage = []
    if has_lineage(table):
        lineage = [
            F.col("file_path").alias("source_file"),
            (F.col("line_no") - 1).alias("file_row_num"),
            when_loaded.alias("load_timestamp"),
        ]
    rows = good.select(*[f.name for f in data_cols], *lineage, file_key(F.col("file_path")).alias(KEY_COLUMN))
    wh.append_keyed("bronze", table, rows)

    rejected = parsed.where(F.col("rejected").isNotNull()).select(
        F.lit(control_row["metadata_id"]).cast("bigint").alias("metadata_id"), "file_path", "line_no", "rejected.*",
        file_key(F.concat_ws("|", F.lit(table), F.col("file_path"))).alias(KEY_COLUMN),
    )

    stats = parsed.where(~F.col("is_header")).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("row_parsed"),
        F.count_if(F.col("error").isNull()).alias("row_count"),
        F.min(
            F.when(
                F.col("error").isNotNull(),
                F.struct("line_no", F.col("error.message").alias("message"), F.col("error.column").alias("column")),
            )
        ).alias("first_error"),
    )
    listed = spark.createDataFrame([(f,) for f in files], StructType([StructField("file_path", StringType())]))
    row_count = F.coalesce("row_count", F.lit(0)).cast("bigint")
    row_parsed = F.coalesce("row_parsed", F.lit(0)).cast("bigint")
    log = listed.join(stats, "file_path", "left").select(
        F.lit(BRONZE_SCHEMA_NAME).alias("target_schema_name"),
        F.col("file_path").alias("file_name"),
        F.lit(control_row["bronze_table_name"]).alias("target_table_name"),
        when_loaded.alias("last_load_time"),
        _status(row_count, row_parsed - row_count).alias("status"),
        row_count.alias("row_count"),
        row_parsed.alias("row_parsed"),
        F.col("first_error.message").alias("first_error_message"),
        F.col("first_error.line_no").alias("first_error_line_number"),
        F.col("first_error.column").alias("first_error_col_name"),
        (row_parsed - row_count).alias("error_count"),
        F.lit(user).alias("created_by"),
        file_key(F.concat_ws("|", F.lit(table), F.col("file_path"))).alias(KEY_COLUMN),
    )
    return log, rejected


def _result(wh: Warehouse, control_row: Row, files: list[str]) -> LoadResult:
    """What a control row's load stored, read back from its partitions."""
    spark = wh.spark
    table = control_row["bronze_table_name"].lower()
    schema = bronze_schema(table)
    paths = wh.keyed_paths("bronze", table, file_keys(files))
    rows = (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
        if paths
        else spark.createDataFrame([], schema)
    )
    log_paths = wh.keyed_paths("audit", "load_log", file_keys([f"{table}|{f}" for f in files]))
    log = (
        spark.read.schema(LOAD_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(*log_paths)
        if log_paths
        else spark.createDataFrame([], LOAD_LOG_SCHEMA)
    )
    return LoadResult(int(control_row["metadata_id"]), table, list(files), rows, log)


def load_batch(
    wh: Warehouse, plan: list[tuple[Row, list[str]]], run_time: dt.datetime, user: str
) -> list[LoadResult]:
    """Loads several control rows' files in one pass.

    Every file is read and numbered once (one scan, checkpointed so the
    numbering is fixed), each control row's rows are parsed from that and
    appended to its bronze table, rejected lines are kept in
    ``audit/rejected_lines``, and the load log of all files is written last.
    """
    if not plan:
        return []
    all_files = sorted({f for _, files in plan for f in files})
    lines = read_stage_lines(wh.spark, wh.stage_root, all_files).checkpoint()
    read = {r[0] for r in lines.select("file_path").distinct().collect()}
    unread = [f for f in all_files if f not in read and fs.size_of(wh.spark, f"{wh.stage_root}/{f}")]
    if unread:
        raise RuntimeError(f"no lines were read from {unread}")
    stored = [_store_rows(wh, row, files, lines.where(F.col("file_path").isin(files)), run_time, user) for row, files in plan]
    log, rejected = (functools.reduce(DataFrame.unionByName, part) for part in zip(*stored, strict=True))
    wh.append_keyed("audit", "rejected_lines", rejected)
    wh.append_keyed("audit", "load_log", log)
    return [_result(wh, row, files) for row, files in plan]


def load_files(
    wh: Warehouse,
    control_row: Row,
    files: list[str],
    run_time: dt.datetime,
    user: str,
) -> LoadResult:
    """Parses and stores the given stage files for one control row."""
    return load_batch(wh, [(control_row, list(files))], run_time, user)[0]


def file_keys(paths: list[str]) -> list[str]:
    """Partition keys under which the given files' rows are stored."""
    return [file_key_of(p) for p in paths]


def plan_loads(wh: Warehouse, metadata_ids: list[int] | None = None) -> list[tuple[Row, list[str]]]:
    """The control rows with files to load now, each with its file list."""
    control = wh.read("audit", "file_control")
    folders = sorted(
        {r[0] for r in active_control_rows(control).select(_folder(F.col("file_path"))).distinct().collect()}
    )
    listing = list_stage(wh.spark, wh.stage_root, folders)
    found = discover_files(control, listing, loaded_files(wh))
    if metadata_ids is not None:
        found = found.where(F.col("metadata_id").isin(list(metadata_ids)))
    by_row: dict[int, list[str]] = {}
    for r in found.select("metadata_id", "file_path").collect():
        by_row.setdefault(int(r["metadata_id"]), []).append(r["file_path"])
    if not by_row:
        return []
    rows = control.where(F.col("metadata_id").isin(list(by_row))).collect()
    return [(r, sorted(by_row[int(r["metadata_id"])])) for r in sorted(rows, key=lambda r: r["metadata_id"])]


def run_loads(
    wh: Warehouse,
    run_time: dt.datetime,
    user: str,
    metadata_ids: list[int] | None = None,
) -> list[LoadResult]:
    """Loads every discovered file of the chosen (default: all active) control rows."""
    return load_batch(wh, plan_loads(wh, metadata_ids), run_time, user)


def archive_processed(wh: Warehouse) -> DataFrame:
    """Moves every file that the load log lists and that is still on the stage.

    A file goes to its control row's archive folder, followed by its name after
    the row's folder. A path that landed again after it was archived stays, as
    it was not loaded a second time. Files that an earlier, stopped run left behind are moved
    as well. Raises when a file can't be moved, after moving the others.
    """
    control = active_control_rows(wh.read("audit", "file_control"))
    log = wh.read("audit", "load_log").select(F.lower("target_table_name").alias("table_name"), F.col("file_name").alias("file_path"))
    folders = sorted({r[0] for r in control.select(_folder(F.col("file_path"))).distinct().collect()})
    none_loaded = log.limit(0)
    waiting = discover_files(control, list_stage(wh.spark, wh.stage_root, folders), none_loaded)
    waiting = waiting.withColumnRenamed("bronze_table_name", "table_name").join(log, ["table_name", "file_path"], "left_semi")
    rows = control.select("metadata_id", F.col("file_path").alias("folder"), F.col("archive_file_path").alias("archive"))
    moved, failed = [], []
    for r in waiting.join(rows, "metadata_id").select("metadata_id", "file_path", "folder", "archive").collect():
        target = r.archive + r.file_path[len(r.folder) :]
        if fs.exists(wh.spark, f"{wh.stage_root}/{target}"):
            continue
        done = fs.move(wh.spark, f"{wh.stage_root}/{r.file_path}", f"{wh.stage_root}/{target}")
        (moved if done else failed).append((r.metadata_id, r.file_path, target))
    if failed:
        raise RuntimeError(f"these files could not be archived: {[(f, t) for _, f, t in failed]}")
    return wh.spark.createDataFrame(moved, "metadata_id bigint, file_path string, archive_path string")


def latest_landing(spark: SparkSession, stage_root: str) -> dt.datetime | None:
    """The newest landing time on the stage: a natural run time for a load
    that starts once the monthly drop has landed."""
    row = list_stage(spark, stage_root).agg(F.max("landed_at")).collect()[0]
    return row[0]


def union_all(frames: list[DataFrame], schema) -> DataFrame:
    if not frames:
        return SparkSession.getActiveSession().createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_run_summary(log: DataFrame) -> DataFrame:
    """One row per load run (load time) and target table from the load log:
    files by status, rows loaded, lines parsed and lines rejected."""
    return log.groupBy("last_load_time", "target_schema_name", "target_table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == LOADED).alias("files_loaded"),
        F.count_if(F.col("status") == PARTIALLY_LOADED).alias("files_partially_loaded"),
        F.count_if(F.col("status") == LOAD_FAILED).alias("files_failed"),
        F.sum("row_count").alias("rows_loaded"),
        F.sum("row_parsed").alias("lines_parsed"),
        F.sum("error_count").alias("lines_rejected"),
    )
