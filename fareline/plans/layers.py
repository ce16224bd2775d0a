"""Building and refreshing the silver and gold layers.

* ``refresh_silver`` rebuilds the eight silver tables in full as positional
  copies of bronze.
* ``materialize_layers`` refreshes silver, then stores the marts in dependency
  order: executive, city (read from the stored executive mart), passenger and
  corrected passenger. Gold tables are partitioned by ``start_of_month`` and
  carry their column tags in the Parquet schema.
* ``incremental_gold`` carries newly loaded trips into silver and recomputes
  only the month slices they touch, replacing those partitions in place.
* ``promote_bronze_tables`` deploys bronze to another environment root.

Silver ``fact_trips`` is partitioned by a key of the bronze file each row came
from. A full refresh rewrites every partition; an incremental or streaming
append replaces only the partitions of the bronze files it carries, so replays
and mixes of both never duplicate a row.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from fareline import fs
from fareline.operators.rollups import daily_trip_rollup
from fareline.plans import marts
from fareline.schemas import BRONZE_SCHEMAS, BRONZE_TABLES, SILVER_COLUMNS
from fareline.warehouse import KEY_COLUMN, Warehouse, partition_key, unsorted_writes

GOLD_PARTITION = "start_of_month"
GOLD_TABLES = ("executive_mart", "city_mart", "passenger_mart", "passenger_mart_corrected")
DAILY = "trip_daily_rollup"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def _count_row(df: DataFrame, **labels: str) -> DataFrame:
    cols = [F.lit(v).alias(k) for k, v in labels.items()]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(*cols, "row_count")


def positional_copy(df: DataFrame, names: tuple[str, ...] | list[str], table: str) -> DataFrame:
    """Renames columns by position after checking the column count."""
    if len(df.columns) != len(names):
        raise ValueError(
            f"{table}: source has {len(df.columns)} columns, target lists {len(names)}"
        )
    return df.toDF(*names)


def silver_trip_rows(trips_with_source: DataFrame) -> DataFrame:
    """Silver trip rows keyed by the bronze partition they were read from, or by the file outside of one."""
    cols = list(SILVER_COLUMNS["fact_trips"])
    return trips_with_source.select(*cols, partition_key(F.col("source_path")).alias(KEY_COLUMN))


def refresh_silver(wh: Warehouse, tables: tuple[str, ...] = BRONZE_TABLES) -> DataFrame:
    """Rebuilds each silver table in full from bronze; returns row counts."""
    counts = []
    for t in tables:
        cols = SILVER_COLUMNS[t]
        if t == "fact_trips":
            src = wh.read_with_source("bronze", t)
            positional_copy(src.drop("source_path"), cols, t)
            renamed = src.toDF(*cols, "source_path")
            with unsorted_writes(renamed.sparkSession):
                wh.overwrite("silver", t, silver_trip_rows(renamed), partition_by=[KEY_COLUMN])
        else:
            data = positional_copy(wh.read("bronze", t), cols, t)
            wh.overwrite("silver", t, data)
        counts.append(_count_row(wh.read("silver", t), table_name=t))
    return _union_all(counts)


def append_silver_trips(wh: Warehouse, bronze_partitions: list[str]) -> None:
    """Copies the given bronze ``fact_trips`` partitions into silver,
    replacing (never duplicating) the partitions of their source files."""
    paths = wh.keyed_paths("bronze", "fact_trips", bronze_partitions)
    if not paths:
        return
    schema = BRONZE_SCHEMAS["fact_trips"]
    src = (
        wh.spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(*paths)
        .select("*", F.col("_metadata.file_path").alias("source_path"))
    )
    replace_silver_trips(wh, silver_trip_rows(src))


def replace_silver_trips(wh: Warehouse, rows: DataFrame) -> None:
    """Stores silver trip rows, replacing the partitions that they belong to."""
    with unsorted_writes(rows.sparkSession):
        wh.replace_partitions("silver", "fact_trips", rows, [KEY_COLUMN])


# ---- gold --------------------------------------------------------------------


def silver_inputs(wh: Warehouse, layer: str = "silver") -> dict[str, DataFrame]:
    return {t: wh.read(layer, t) for t in BRONZE_TABLES}


def compute_executive(tables: dict[str, DataFrame], dates: DataFrame | None = None) -> DataFrame:
    return marts.executive_mart(
        tables["fact_trips"],
        tables["dim_date"] if dates is None else dates,
        tables["dim_city"],
        tables["fact_passenger_summary"],
        tables["monthly_target_trips"],
        tables["monthly_target_new_passengers"],
        daily=tables.get(DAILY),
    )


def compute_passenger(
    tables: dict[str, DataFrame], corrected: bool, dates: DataFrame | None = None
) -> DataFrame:
    return marts.passenger_mart(
        tables["fact_passenger_summary"],
        tables["dim_city"],
        tables["dim_date"] if dates is None else dates,
        tables["fact_trips"],
        tables["monthly_target_new_passengers"],
        tables["monthly_target_trips"],
        tables["city_target_passenger_rating"],
        corrected=corrected,
        daily=tables.get(DAILY),
    )


def _gold_layout(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", F.col(GOLD_PARTITION))


def store_mart(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Stores a mart in full, laid out by month, and returns it as stored."""
    wh.overwrite("gold", name, _gold_layout(df), partition_by=[GOLD_PARTITION])
    return read_mart(wh, name)


def read_mart(wh: Warehouse, name: str) -> DataFrame:
    """A stored mart in its declared column order (the partition column is
    read back last, so it is moved to its place)."""
    return wh.read_stored("gold", name, marts.MART_COLUMNS[name], mart_schema(wh.spark, name))


def mart_schema(spark: SparkSession, name: str) -> StructType:
    """The schema of a mart, column tags included, from its plan over empty tables."""
    empty = {t: spark.createDataFrame([], schema) for t, schema in BRONZE_SCHEMAS.items()}
    if name.startswith("passenger_mart"):
        return compute_passenger(empty, name == "passenger_mart_corrected").schema
    executive = compute_executive(empty)
    return (executive if name == "executive_mart" else marts.city_mart(executive, empty["dim_repeat_trip_distribution"])).schema


def with_daily_rollup(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Adds the per-day trip rollup, computed once and checkpointed, so the
    marts built from it scan the trip table a single time."""
    out = dict(tables)
    out[DAILY] = daily_trip_rollup(tables["fact_trips"]).checkpoint()
    return out


# The per-day trip rollup kept beside gold: sums and counts per (date, city),
# partitioned by calendar month and by the silver partition the trips are in.
# Every mart reads trips only through it, summed over those parts. New trips add
# their own parts, and loading or refreshing them again replaces just these.
ROLLUP_PARTITION = "rollup_month"
ROLLUP_MEASURES = (
    "trips", "revenue", "distance", "passenger_rating_sum", "passenger_rating_n",
    "driver_rating_sum", "driver_rating_n", "distance_new", "distance_repeated",
    "revenue_new", "revenue_repeated", "trips_new", "trips_repeated",
)


def _store_rollup_parts(wh: Warehouse, trips: DataFrame, replace_all: bool = False) -> None:
    """Stores the rollup of ``trips``, which carry ``KEY_COLUMN``, part by part."""
    daily = daily_trip_rollup(trips, KEY_COLUMN).withColumn(ROLLUP_PARTITION, F.trunc("date", "month"))
    daily = daily.hint("rebalance", F.col(ROLLUP_PARTITION), F.col(KEY_COLUMN))
    write = wh.overwrite if replace_all else wh.replace_partitions
    write("gold", DAILY, daily, [ROLLUP_PARTITION, KEY_COLUMN])


def keyed_silver_trips(wh: Warehouse) -> DataFrame:
    """Silver trips with the key of the partition that holds them."""
    schema = StructType([*BRONZE_SCHEMAS["fact_trips"].fields, StructField(KEY_COLUMN, StringType())])
    if not fs.has_data_files(wh.spark, wh.path("silver", "fact_trips")):
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(schema).parquet(wh.path("silver", "fact_trips"))


def store_trip_rollup(wh: Warehouse) -> DataFrame:
    """Stores the per-day rollup of all silver trips; returns it as read."""
    _store_rollup_parts(wh, keyed_silver_trips(wh), replace_all=True)
    return read_trip_rollup(wh)


def new_trip_rows(wh: Warehouse, bronze_partitions: list[str]) -> DataFrame | None:
    """The rows of the given bronze trip partitions with their partition key, or None without any."""
    paths = wh.keyed_paths("bronze", "fact_trips", bronze_partitions)
    if not paths:
        return None
    rows = wh.spark.read.schema(BRONZE_SCHEMAS["fact_trips"]).option("recursiveFileLookup", "true").parquet(*paths)
    return rows.withColumn(KEY_COLUMN, partition_key(F.col("_metadata.file_path")))


def add_to_trip_rollup(wh: Warehouse, bronze_partitions: list[str]) -> None:
    """Adds newly loaded trip partitions to the stored rollup, or replaces their parts."""
    new_rows = new_trip_rows(wh, bronze_partitions)
    if new_rows is not None:
        _store_rollup_parts(wh, new_rows)


def read_trip_rollup(wh: Warehouse) -> DataFrame:
    """The stored rollup per month, date and city, over all parts."""
    trips = wh.spark.createDataFrame([], BRONZE_SCHEMAS["fact_trips"])
    empty = daily_trip_rollup(trips).withColumn(ROLLUP_PARTITION, F.trunc("date", "month")).schema
    parts = wh.read_stored("gold", DAILY, empty=empty)
    return parts.groupBy(ROLLUP_PARTITION, "date", "city_id").agg(*[F.sum(c).alias(c) for c in ROLLUP_MEASURES])


def build_gold(wh: Warehouse, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stores the trip rollup, then the four marts; returns the marts as stored."""
    store_trip_rollup(wh)
    return build_marts(wh, tables)


def build_marts(wh: Warehouse, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stores the four marts in dependency order from the stored trip rollup and
    the other tables; returns them as stored."""
    tables = dict(tables)
    tables[DAILY] = read_trip_rollup(wh).checkpoint()
    out = {"executive_mart": store_mart(wh, "executive_mart", compute_executive(tables))}
    city = marts.city_mart(out["executive_mart"], tables["dim_repeat_trip_distribution"])
    out["city_mart"] = store_mart(wh, "city_mart", city)
    out["passenger_mart"] = store_mart(wh, "passenger_mart", compute_passenger(tables, False))
    out["passenger_mart_corrected"] = store_mart(
        wh, "passenger_mart_corrected", compute_passenger(tables, True)
    )
    return out


def materialize_layers(wh: Warehouse) -> DataFrame:
    """Full refresh: silver, then gold; returns one row count per stored table."""
    silver_counts = refresh_silver(wh).select(F.lit("silver").alias("layer"), "*")
    gold = build_gold(wh, silver_inputs(wh))
    gold_counts = [_count_row(df, layer="gold", table_name=name) for name, df in gold.items()]
    return _union_all([silver_counts] + gold_counts)


def changed_months(new_trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Calendar months that the given trip rows fall in, with row counts.
    Rows with a NULL date or a date outside the calendar are left out."""
    return (
        new_trips.join(dates.select("date", "start_of_month"), "date")
        .groupBy("start_of_month")
        .agg(F.count(F.lit(1)).alias("new_rows"))
    )


def rebuild_trip_rollup(wh: Warehouse, months: list) -> None:
    """Recomputes the stored rollup of the calendar months that the given
    ``start_of_month`` values cover from silver trips (after a correction that
    changed or removed trips); parts left empty are removed."""
    dates = wh.read("silver", "dim_date").where(F.col(GOLD_PARTITION).isin(months))
    parts = sorted(r[0] for r in dates.select(F.trunc("date", "month")).distinct().collect())
    trips = keyed_silver_trips(wh).where(F.trunc("date", "month").isin(parts)).checkpoint()
    _store_rollup_parts(wh, trips)
    filled = trips.where("date is not null and city_id is not null").select(F.trunc("date", "month"), KEY_COLUMN).distinct()
    written = {(r[0].isoformat(), r[1]) for r in filled.collect()}
    for month in (p.isoformat() for p in parts):
        for folder in fs.list_dirs(wh.spark, f"{wh.path('gold', DAILY)}/{ROLLUP_PARTITION}={month}"):
            if (month, folder.partition("=")[2]) not in written:
                wh.drop_partition("gold", DAILY, ROLLUP_PARTITION, f"{month}/{folder}")


def month_inputs(wh: Warehouse, months: list):
    """The silver tables, the trip rollup and the calendar restricted to the
    given months: everything a month-slice refresh reads. Trips come only
    through the rollup's month partitions, never from the trip table."""
    tables = dict(silver_inputs(wh))
    dates = tables["dim_date"].where(F.col(GOLD_PARTITION).isin(months))
    # Exact date bounds of those calendar months prune the rollup partitions.
    lo, hi = dates.agg(F.min("date"), F.max("date")).collect()[0]
    if lo is None:
        return None
    tables[DAILY] = (
        read_trip_rollup(wh)
        .where(F.col(ROLLUP_PARTITION).between(F.trunc(F.lit(lo), "month"), F.trunc(F.lit(hi), "month")))
        .where(F.col("date").between(F.lit(lo), F.lit(hi)))
    )
    return tables, dates


def refresh_gold_months(wh: Warehouse, months: list) -> None:
    """Recomputes the given month slices of every stored mart from the stored
    trip rollup and the silver tables, and replaces just those partitions; a
    slice left empty is removed."""
    if not months:
        return
    inputs = month_inputs(wh, months)
    if inputs is None:
        return
    tables, dates = inputs

    def replace(name: str, df: DataFrame) -> DataFrame:
        slices = df.checkpoint()
        written = {r[0] for r in slices.select(GOLD_PARTITION).distinct().collect()}
        wh.replace_partitions("gold", name, _gold_layout(slices), [GOLD_PARTITION])
        for m in months:
            if m not in written:
                wh.drop_partition("gold", name, GOLD_PARTITION, m.isoformat())
        return slices

    # The city slices are built from the executive slices exactly as stored.
    executive = replace("executive_mart", compute_executive(tables, dates))
    replace("city_mart", marts.city_mart(executive, tables["dim_repeat_trip_distribution"]))
    replace("passenger_mart", compute_passenger(tables, False, dates))
    replace("passenger_mart_corrected", compute_passenger(tables, True, dates))


def incremental_gold(wh: Warehouse, bronze_partitions: list[str]) -> DataFrame:
    """Carries the given newly loaded bronze trip partitions into silver and
    refreshes only the gold months their rows touch; returns the stored
    executive mart. Running it again for the same partitions changes nothing."""
    new_rows = new_trip_rows(wh, bronze_partitions)
    if new_rows is not None:
        months = [
            r[0]
            for r in changed_months(new_rows, wh.read("silver", "dim_date"))
            .select("start_of_month")
            .collect()
        ]
        append_silver_trips(wh, bronze_partitions)
        _store_rollup_parts(wh, new_rows)
        refresh_gold_months(wh, sorted(months))
    return read_mart(wh, "executive_mart")


# ---- promotion -----------------------------------------------------------------


def promote_bronze_tables(
    spark: SparkSession, source: Warehouse, target_root: str, tables: tuple[str, ...] = BRONZE_TABLES
) -> DataFrame:
    """Replaces each bronze table at ``target_root`` with an empty table of its
    declared schema, then appends every source row by column position."""
    counts = []
    for t in tables:
        schema = BRONZE_SCHEMAS[t]
        path = f"{target_root.rstrip('/')}/bronze/{t}"
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        src = source.read("bronze", t)
        if len(src.columns) != len(schema.fields):
            raise ValueError(f"{t}: {len(src.columns)} source columns, {len(schema.fields)} declared")
        typed = src.select(
            *[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(src.columns, schema.fields)]
        )
        typed.write.mode("append").parquet(path)
        counts.append(
            _count_row(spark.read.schema(schema).parquet(path), table_name=t).withColumnRenamed(
                "row_count", "target_rows"
            )
        )
    return _union_all(counts)


def gold_partitions(wh: Warehouse, name: str) -> list[str]:
    return sorted(d.split("=", 1)[1] for d in fs.list_dirs(wh.spark, wh.path("gold", name)) if "=" in d)
