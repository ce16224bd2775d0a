"""The warehouse: one storage root holding bronze, silver, gold and audit layers.

Tables are Parquet folders under ``<root>/<layer>/<name>``. An existing table
(for example the current bronze tables of an environment) can be *attached*
read-only: reading it returns the attached rows plus every row appended under
the warehouse root, and appends never touch the attached files.

Appends are written into partitions keyed by the unit of work (a landed file,
a source file) with dynamic partition overwrite, so replaying a unit after a
failure replaces its own rows instead of adding them twice.
"""

from __future__ import annotations

import contextlib
import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline import fs
from fareline.schemas import AUDIT_SCHEMAS, BRONZE_SCHEMAS

LAYERS = ("bronze", "silver", "gold", "audit", "stage")
KEY_COLUMN = "file_key"
OPEN_FILES = 8
# What a file counts for when Spark fills tasks of 128 MB: no more than OPEN_FILES then share one.
FILE_COST = (128 << 20) // OPEN_FILES


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint folder.

    On a cluster this must name shared storage, so it is read from the
    session (``spark.checkpoint.dir``). Only a local-mode session without one
    gets a fresh local folder. Reliable checkpoints are enabled under it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        base = tempfile.mkdtemp(prefix="fareline-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


@contextlib.contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = OPEN_FILES) -> Iterator[None]:
    """Within this block, tasks write partitioned tables without sorting their rows first.

    A task keeps a file open for each partition it meets. This suits rows that come
    file by file; only those beyond ``open_files`` partitions in a task are sorted, so
    tasks are given few files to read.
    """
    wanted = {"spark.sql.maxConcurrentOutputFileWriters": open_files, "spark.sql.files.openCostInBytes": FILE_COST}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass
class Warehouse:
    """Layered table storage rooted at ``root``.

    ``attached`` maps ``(layer, name)`` to read-only Parquet paths whose rows
    belong to that table. ``owned`` is true when this process created the
    root, which is the only case where a job may delete folders inside it.
    """

    spark: SparkSession
    root: str
    attached: dict[tuple[str, str], list[str]] = field(default_factory=dict)
    owned: bool = False

    @classmethod
    def create(cls, spark: SparkSession, name: str = "warehouse", attached=None) -> Warehouse:
        base = work_root(spark).rstrip("/")
        root = f"{base}/fareline/{name}-{uuid.uuid4().hex[:12]}"
        fs.mkdirs(spark, root)
        return cls(spark, root, dict(attached or {}), owned=True)

    @classmethod
    def over_tables(cls, spark: SparkSession, tables_dir: str, name: str = "warehouse") -> Warehouse:
        """A fresh warehouse whose bronze and audit tables start as the
        ``<name>.parquet`` tables found in ``tables_dir``."""
        attached: dict[tuple[str, str], list[str]] = {}
        for t in BRONZE_SCHEMAS:
            attached[("bronze", t)] = [f"{tables_dir.rstrip('/')}/{t}.parquet"]
        for t in ("file_control", "grant_history", "catalog_objects"):
            attached[("audit", t)] = [f"{tables_dir.rstrip('/')}/{t}.parquet"]
        return cls.create(spark, name, attached)

    # ---- paths ---------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    @property
    def stage_root(self) -> str:
        return f"{self.root}/stage"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    # ---- reads -----------------------------------------------------------
    def declared_schema(self, layer: str, name: str) -> StructType | None:
        if layer in ("bronze", "silver"):
            return BRONZE_SCHEMAS.get(name)
        if layer == "audit":
            return AUDIT_SCHEMAS.get(name)
        return None

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        """All rows of a table: attached paths plus rows stored under the root.

        Rows of withdrawn files are left out of bronze.
        """
        schema = schema or self.declared_schema(layer, name)
        parts: list[DataFrame] = []
        for src in self.attached.get((layer, name), []):
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            parts.append(reader.parquet(src))
        own = self.path(layer, name)
        if fs.has_data_files(self.spark, own) or not parts:
            reader = self.spark.read.option("recursiveFileLookup", "true")
            if schema is not None:
                reader = reader.schema(schema)
            if not fs.has_data_files(self.spark, own):
                if schema is None:
                    raise FileNotFoundError(own)
                return self.spark.createDataFrame([], schema)
            parts.append(reader.parquet(own))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if schema is not None:
            out = out.select(*schema.fieldNames())
        withdrawn = self.path("audit", "withdrawn_files")
        if layer == "bronze" and "source_file" in out.columns and fs.has_data_files(self.spark, withdrawn):
            files = self.read("audit", "withdrawn_files").where(F.col("table_name") == name)
            out = out.join(files.select("source_file"), "source_file", "left_anti").select(*out.columns)
        return out

    def read_with_source(self, layer: str, name: str) -> DataFrame:
        """Like ``read``, plus ``source_path``: the file each row was read from."""
        schema = self.declared_schema(layer, name)
        paths = list(self.attached.get((layer, name), []))
        own = self.path(layer, name)
        recursive = []
        if fs.has_data_files(self.spark, own):
            recursive.append(own)
        parts = []
        for src, rec in [(p, False) for p in paths] + [(p, True) for p in recursive]:
            reader = self.spark.read.schema(schema)
            if rec:
                reader = reader.option("recursiveFileLookup", "true")
            df = reader.parquet(src)
            parts.append(df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("source_path")))
        if not parts:
            from pyspark.sql.types import StringType, StructField, StructType

            empty = StructType(list(schema.fields) + [StructField("source_path", StringType())])
            return self.spark.createDataFrame([], empty)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_attached(self, layer: str, name: str) -> DataFrame:
        """Only the attached (pre-existing) rows of a table."""
        schema = self.declared_schema(layer, name)
        parts = [self.spark.read.schema(schema).parquet(p) for p in self.attached.get((layer, name), [])]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_appended(self, layer: str, name: str) -> DataFrame:
        """Only the rows stored under the root (not the attached ones)."""
        schema = self.declared_schema(layer, name)
        own = self.path(layer, name)
        if not fs.has_data_files(self.spark, own):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(own)

    def read_stored(
        self, layer: str, name: str, columns: list[str] | None = None, empty: StructType | None = None
    ) -> DataFrame:
        """Reads a table written under the root, keeping its stored schema.

        A table without rows has no files to tell its schema; ``empty`` is then used.
        """
        if empty is not None and not fs.has_data_files(self.spark, self.path(layer, name)):
            df = self.spark.createDataFrame([], empty)
        else:
            df = self.spark.read.parquet(self.path(layer, name))
        return df.select(*columns) if columns else df

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.attached.get((layer, name))) or fs.has_data_files(
            self.spark, self.path(layer, name)
        )

    # ---- writes ----------------------------------------------------------
    def overwrite(self, layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        if (layer, name) in self.attached:
            raise ValueError(f"{layer}.{name} is attached read-only; write a new table")
        path = self.path(layer, name)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace_partitions(self, layer: str, name: str, df: DataFrame, partition_by: list[str]) -> str:
        """Overwrites only the partitions present in ``df`` (idempotent appends)."""
        path = self.path(layer, name)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
        return path

    def append_keyed(self, layer: str, name: str, df: DataFrame, key: str = KEY_COLUMN) -> str:
        """Stores rows under their unit-of-work key; a replay replaces them."""
        return self.replace_partitions(layer, name, df, [key])

    def keyed_paths(self, layer: str, name: str, keys: list[str], key: str = KEY_COLUMN) -> list[str]:
        base = self.path(layer, name)
        return [f"{base}/{key}={k}" for k in keys if fs.exists(self.spark, f"{base}/{key}={k}")]

    def drop_partition(self, layer: str, name: str, column: str, value: str) -> None:
        """Removes one partition folder; allowed only in a root made by this process."""
        if not self.owned:
            raise PermissionError("this warehouse root was not created by this process")
        target = f"{self.path(layer, name)}/{column}={value}"
        if fs.exists(self.spark, target):
            fs.delete_owned(self.spark, target, self.root)


def file_key(path_col) -> F.Column:
    """Stable partition key of a file path: the first 32 hex digits of its SHA-256."""
    return F.substring(F.sha2(path_col, 256), 1, 32)


def partition_key(source_path) -> F.Column:
    """The key of the partition that a stored file lies in, or of the file itself when it lies in none."""
    stored = F.regexp_extract(source_path, f"/{KEY_COLUMN}=([^/]+)/", 1)
    return F.when(stored != "", stored).otherwise(file_key(source_path))


def file_key_of(path: str) -> str:
    """``file_key`` computed on the driver for a known path."""
    return hashlib.sha256(path.encode("utf-8")).hexdigest()[:32]
