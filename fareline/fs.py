"""Small file-system helpers over Hadoop's FileSystem API.

They run on the Spark driver and touch metadata only (existence, listing,
renames), so they work the same on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def size_of(spark: SparkSession, path: str) -> int:
    """Length of one file in bytes."""
    fs, jpath = _fs(spark, path)
    return int(fs.getFileStatus(jpath).getLen())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the directory tree holds at least one non-hidden file."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories directly under ``path``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def move(spark: SparkSession, src: str, dst: str) -> bool:
    """Moves one file, creating the destination folder; returns success."""
    fs, jsrc = _fs(spark, src)
    jdst = _jvm_path(spark, dst)
    fs.mkdirs(jdst.getParent())
    return bool(fs.rename(jsrc, jdst))


def delete_owned(spark: SparkSession, path: str, owner_root: str) -> None:
    """Deletes a folder inside a root this process created itself."""
    if not path.startswith(owner_root.rstrip("/") + "/"):
        raise ValueError(f"{path} is outside {owner_root}")
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark's file sources report it."""
    fs, jpath = _fs(spark, path)
    return str(fs.makeQualified(jpath).toString())


def escape_glob(path: str) -> str:
    """Escapes Hadoop glob characters so a path is read literally."""
    out = []
    for ch in path:
        if ch in "[]{}*?\\":
            out.append("\\")
        out.append(ch)
    return "".join(out)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())
