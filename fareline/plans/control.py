"""Control-table maintenance and registry-driven table copies.

``register_control_rows`` appends new file-control rows. Each gets a fresh
``metadata_id`` above every existing one (unique; order and gaps not
promised) and the created/updated user and time of the run for audit columns
it leaves out; an explicit NULL in an audit column is rejected with an error.
The ids come from the current maximum plus a per-row monotonically increasing
id, so no single task numbers the rows; the new rows are written once and
read back, so ids never change after assignment.

``copy_registered_tables`` copies each active registry row's source table to
its target and returns the registry with status, error code, user and time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.conversions import ntz_literal
from fareline.schemas import CONTROL_AUDIT_COLUMNS, FILE_CONTROL_SCHEMA, TABLE_REGISTRY_SCHEMA
from fareline.warehouse import Warehouse


def register_control_rows(wh: Warehouse, new_rows: DataFrame, user: str, now: dt.datetime) -> DataFrame:
    """Appends ``new_rows`` to ``audit.file_control``; returns them as stored."""
    spark = wh.spark
    existing = wh.read("audit", "file_control")
    top = existing.agg(F.max("metadata_id")).collect()[0][0] or 0
    defaults = {
        "created_by": F.lit(user),
        "updated_by": F.lit(user),
        "created_at": ntz_literal(now),
        "updated_at": ntz_literal(now),
    }
    cols = []
    for f in FILE_CONTROL_SCHEMA.fields:
        if f.name == "metadata_id":
            cols.append((F.lit(top + 1) + F.monotonically_increasing_id()).cast("bigint").alias(f.name))
        elif f.name in CONTROL_AUDIT_COLUMNS and f.name in new_rows.columns:
            given = F.col(f.name).cast(f.dataType)
            cols.append(
                F.when(given.isNull(), F.raise_error(F.lit(f"{f.name} must not be NULL")))
                .otherwise(given)
                .cast(f.dataType)
                .alias(f.name)
            )
        elif f.name in CONTROL_AUDIT_COLUMNS:
            cols.append(defaults[f.name].alias(f.name))
        elif f.name in new_rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    batch = f"batch-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    path = f"{wh.path('audit', 'file_control')}/{batch}"
    new_rows.select(*cols).write.mode("errorifexists").parquet(path)
    return spark.read.schema(FILE_CONTROL_SCHEMA).parquet(path)


def copy_registered_tables(
    spark: SparkSession,
    registry: DataFrame,
    resolve: Callable[[str, str, str], str],
    user: str,
    now: dt.datetime,
) -> DataFrame:
    """Copies every active registry row's source to its target.

    ``resolve(db, schema, table)`` gives a table's storage path. A copy is
    one Spark read and one overwrite; a failure is recorded on its row
    (status ``FAILED`` and the error class as code) and the others go on.
    Inactive rows are returned as ``SKIPPED``.
    """
    out = []
    for r in registry.collect():
        row = r.asDict()
        if not row.get("is_active"):
            row.update(status="SKIPPED", error_code=None)
        else:
            try:
                src = resolve(row["source_db"], row["source_schema"], row["source_table"])
                dst = resolve(row["target_db"], row["target_schema"], row["target_table"])
                spark.read.parquet(src).write.mode("overwrite").parquet(dst)
                row.update(status="SUCCESS", error_code=None)
            except Exception as exc:
                code = getattr(exc, "getCondition", lambda: None)() or type(exc).__name__
                row.update(status="FAILED", error_code=str(code))
        row.update(current_username=user, last_updated_timestamp=now)
        out.append(tuple(row[f.name] for f in TABLE_REGISTRY_SCHEMA.fields))
    return spark.createDataFrame(out, TABLE_REGISTRY_SCHEMA)
