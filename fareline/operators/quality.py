"""Rule-driven data-quality checks and column profiles.

Rules have three sections; an absent section is empty::

    null_checks:   [{table, columns}]   NULL values per column, pass at 0
    unique_checks: [{table, columns}]   rows minus distinct non-NULL values of
                                        each column on its own (a NULL counts
                                        as a duplicate), pass at 0
    count_checks:  [{table, min_count}] rows, pass when >= min_count

Every table is scanned once: all of its checks are columns of one aggregate,
and only the small result reaches the driver. Names are validated against the
schemas before anything is scanned.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType

RESULT_SCHEMA = (
    "check_type string, table_name string, column_name string, "
    "observed bigint, threshold bigint, passed boolean"
)
SECTIONS = ("null_checks", "unique_checks", "count_checks")
DEFAULT_RULES = Path(__file__).resolve().parent.parent / "config" / "quality_rules.yml"


class QualityCheckFailed(RuntimeError):
    """Raised by ``raise_on_failure`` when any check of a suite failed."""


def load_rules(path: str | Path = DEFAULT_RULES) -> dict:
    import yaml

    with open(path) as fh:
        doc = yaml.safe_load(fh) or {}
    return doc.get("data_quality_checks", doc)


def _resolve(tables: Mapping[str, DataFrame], table: str, column: str | None = None) -> str | None:
    if table not in tables:
        raise ValueError(f"quality rule names unknown table {table!r}")
    if column is None:
        return None
    by_lower = {c.lower(): c for c in tables[table].columns}
    if column.lower() not in by_lower:
        raise ValueError(f"quality rule names unknown column {table}.{column}")
    return by_lower[column.lower()]


def validate_rules(tables: Mapping[str, DataFrame], rules: Mapping) -> dict[str, list]:
    """Normalises the rules and checks every table and column name."""
    out: dict[str, list] = {s: list(rules.get(s) or []) for s in SECTIONS}
    for s in ("null_checks", "unique_checks"):
        for rule in out[s]:
            for c in rule["columns"]:
                _resolve(tables, rule["table"], c)
    for rule in out["count_checks"]:
        _resolve(tables, rule["table"])
        int(rule["min_count"])
    return out


def quality_suite(tables: Mapping[str, DataFrame], rules: Mapping) -> DataFrame:
    """One row per rule column (one per count rule), then a ``suite`` row
    whose ``observed`` is the number of failed checks."""
    rules = validate_rules(tables, rules)
    spark = SparkSession.getActiveSession()
    per_table: dict[str, list[tuple[str, str | None, int]]] = {}
    for kind, section in (("null", "null_checks"), ("unique", "unique_checks")):
        for rule in rules[section]:
            for c in rule["columns"]:
                per_table.setdefault(rule["table"], []).append((kind, c, 0))
    for rule in rules["count_checks"]:
        per_table.setdefault(rule["table"], []).append(("count", None, int(rule["min_count"])))

    frames = []
    for table, checks in per_table.items():
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("rows")]
        rows_of_checks = []
        for i, (kind, c, threshold) in enumerate(checks):
            real = _resolve(tables, table, c)
            if kind == "null":
                aggs.append(F.count_if(F.col(f"`{real}`").isNull()).alias(f"v{i}"))
                observed = F.col(f"v{i}")
            elif kind == "unique":
                aggs.append(F.count_distinct(F.col(f"`{real}`")).alias(f"v{i}"))
                observed = F.col("rows") - F.col(f"v{i}")
            else:
                observed = F.col("rows")
            rows_of_checks.append(
                F.struct(
                    F.lit(kind).alias("check_type"),
                    F.lit(table).alias("table_name"),
                    F.lit(c).cast("string").alias("column_name"),
                    observed.cast("bigint").alias("observed"),
                    F.lit(threshold).cast("bigint").alias("threshold"),
                )
            )
        frames.append(df.agg(*aggs).select(F.explode(F.array(*rows_of_checks)).alias("c")).select("c.*"))

    if frames:
        checks_df = functools.reduce(lambda a, b: a.unionByName(b), frames)
    else:
        checks_df = spark.createDataFrame([], RESULT_SCHEMA).drop("passed")
    passed = F.when(F.col("check_type") == "count", F.col("observed") >= F.col("threshold")).otherwise(
        F.col("observed") <= F.col("threshold")
    )
    checks_df = checks_df.withColumn("passed", passed)
    suite = checks_df.agg(F.count_if(~F.col("passed")).alias("failed")).select(
        F.lit("suite").alias("check_type"),
        F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("failed").cast("bigint").alias("observed"),
        F.lit(0).cast("bigint").alias("threshold"),
        (F.col("failed") == 0).alias("passed"),
    )
    return checks_df.unionByName(suite)


def raise_on_failure(result: DataFrame) -> None:
    """Ends a run with a failing status when any check failed, listing all."""
    failed = result.where(~F.col("passed") & (F.col("check_type") != "suite")).collect()
    if failed:
        lines = [
            f"{r.check_type} {r.table_name}.{r.column_name}: observed {r.observed}, threshold {r.threshold}"
            for r in failed
        ]
        raise QualityCheckFailed("; ".join(lines))


def _sketchable(df: DataFrame, c: str) -> F.Column:
    """HLL sketches take integers, strings and bytes; other types are counted
    through their text form, which is distinct exactly when the value is."""
    dtype = df.schema[c].dataType
    col = F.col(f"`{c}`")
    if isinstance(dtype, (IntegerType, LongType)):
        return col
    # A sketch ignores empty text, so every text gets a first character.
    text = F.hex(col) if isinstance(dtype, BinaryType) else col.cast("string")
    return F.concat(F.lit("."), text)


def _exact_profile(table: str, df: DataFrame, column: str) -> DataFrame:
    """One column's exact profile: its scan reads no other column, and equal values merge before they travel."""
    values = df.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "row_count", "null_count", "distinct_count")


def column_profile(tables: Mapping[str, DataFrame], approximate: bool = False, lg_k: int = 14) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of every table.

    ``approximate`` replaces exact distinct counts by HyperLogLog sketches
    with ``2**lg_k`` buckets (about 0.8% standard error at the default 14,
    so estimates stay well inside 5% of the exact count). A sketch is a fixed
    few kilobytes per column and task, and sketches merge across tasks, so
    the estimate needs no shuffle of distinct values.
    """
    if not approximate:
        return functools.reduce(DataFrame.unionByName, [_exact_profile(t, df, c) for t, df in tables.items() for c in df.columns])
    frames = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        items = []
        for i, c in enumerate(df.columns):
            col = F.col(f"`{c}`")
            aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_k)).alias(f"d{i}"))
            items.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").cast("bigint").alias("null_count"),
                    F.col(f"d{i}").alias("distinct"),
                )
            )
        frames.append(
            df.agg(*aggs).select(
                F.lit(table).alias("table_name"), "rows", F.explode(F.array(*items)).alias("c")
            )
        )
    out = functools.reduce(lambda a, b: a.unionByName(b), frames)
    return out.select(
        "table_name",
        F.col("c.column_name").alias("column_name"),
        F.col("rows").cast("bigint").alias("row_count"),
        F.col("c.null_count").alias("null_count"),
        F.col("c.distinct").cast("double").alias("approx_distinct"),
    )
