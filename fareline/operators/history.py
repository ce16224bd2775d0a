"""City names as they were on a trip's date.

Cities are loaded again under new names. Joining trips to every row of a city
repeats them, and joining the latest row rewrites old reports. Here each city
becomes one row with its renamings in order of load, so that an equi-join on the
city finds a trip's name without comparing dates across tables. Renamings are
few, however often a file is sent again, and that row stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def city_renamings(cities: DataFrame) -> DataFrame:
    """One row per ``city_id`` with ``names``: structs ``since``, ``city_name`` wherever the name changed.

    Of rows loaded at the same time, the greatest file and line number counts.
    A name that was loaded as NULL is a change like any other.
    """
    row = F.struct("source_file", "file_row_num", "city_name")
    loads = cities.where("city_id is not null").groupBy("city_id", F.col("load_timestamp").alias("since"))
    loads = loads.agg(F.max(row)["city_name"].alias("city_name"))
    earlier = Window.partitionBy("city_id").orderBy("since")
    before = F.lag(F.struct("city_name")).over(earlier)
    loads = loads.withColumn("changed", before.isNull() | ~before["city_name"].eqNullSafe(F.col("city_name")))
    change = F.struct("since", "city_name")
    return loads.where("changed").groupBy("city_id").agg(F.array_sort(F.collect_list(change)).alias("names"))


def with_city_name_then(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Adds ``city_name``, the name last loaded before the trip's date began, to every row of ``trips``.

    Trips older than the first load of their city take its first name. The name
    is NULL for trips without a date or city, and for cities never loaded.
    """
    named = trips.join(city_renamings(cities), "city_id", "left")
    known = F.filter("names", lambda n: n["since"] < F.col("date").cast("timestamp_ntz"))
    name = F.coalesce(F.try_element_at(known, F.lit(-1)), F.get("names", F.lit(0)))["city_name"]
    return named.select(*[F.col(c) for c in trips.columns], F.when(F.col("date").isNotNull(), name).alias("city_name"))
