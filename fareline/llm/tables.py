"""Work tables and sizing shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.warehouse import work_root

BLOCK_BYTES = 16 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the session's shared checkpoint folder and reads it back.

    This cuts lineage with files that outlive any executor and lets several
    later steps read one result.
    """
    spark = df.sparkSession
    path = f"{work_root(spark).rstrip('/')}/fareline-llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Total UTF-8 bytes of a text column."""
    return docs.agg(F.coalesce(F.sum(F.octet_length(column)), F.lit(0))).first()[0]


def bucket_count(total_bytes: int, per_bucket: int = BLOCK_BYTES) -> int:
    """Buckets so that each holds about ``per_bucket`` bytes of the given total."""
    return max(1, -(-int(total_bytes) // per_bucket))
