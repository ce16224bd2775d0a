"""Which columns can be joined: how many of one column's values another one holds.

Every distinct value is looked up once, with the columns that hold it. Values
held by the same columns are then counted together, so that pairs of columns are
made from a few such groups and not from the values.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def _column_values(table: str, df: DataFrame, column: str) -> DataFrame:
    """The column's distinct values as text, each with its rows; the scan reads no other column."""
    is_time = isinstance(df.schema[column].dataType, (TimestampType, TimestampNTZType))
    values = df.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n")).where("value is not null")
    holder = F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"))
    return values.select(F.lit(is_time).alias("is_time"), F.col("value").cast("string").alias("value"), holder.alias("holder"), "n")


def column_inclusions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per ordered pair of different columns that share a value.

    ``unmatched_rows`` counts the first column's rows whose value the other one
    lacks; NULLs are no values. Text is compared as written, dates as
    ``yyyy-MM-dd`` and whole numbers as digits; timestamps match only timestamps.
    """
    values = [_column_values(t, df, c) for t, df in tables.items() for c in df.columns]
    held = functools.reduce(DataFrame.unionByName, values).groupBy("is_time", "value")
    held = held.agg(F.collect_list(F.struct("holder", "n")).alias("found"))
    held = held.select(F.array_sort("found.holder").alias("holders"), F.explode("found").alias("own"))
    groups = held.groupBy(F.col("own.holder").alias("holder"), "holders")
    groups = groups.agg(F.count(F.lit(1)).alias("n_values"), F.sum("own.n").alias("n_rows")).checkpoint()

    totals = groups.groupBy("holder").agg(F.sum("n_values").alias("distinct_values"), F.sum("n_rows").alias("all_rows"))
    pairs = groups.withColumn("other", F.explode("holders")).where("holder != other").groupBy("holder", "other")
    pairs = pairs.agg(F.sum("n_values").alias("found_values"), F.sum("n_rows").alias("matched_rows"))
    return pairs.join(totals, "holder").select(
        "holder.table_name",
        "holder.column_name",
        F.col("other.table_name").alias("other_table"),
        F.col("other.column_name").alias("other_column"),
        "distinct_values",
        "found_values",
        (F.col("all_rows") - F.col("matched_rows")).alias("unmatched_rows"),
        (F.col("found_values") == F.col("distinct_values")).alias("included"),
    )
