"""Data diagnostics behind the marts' quiet behaviours.

* ``trips_without_dimension``: trips the star join drops.
* ``duplicate_trip_ids``: trip ids loaded more than once, resends vs conflicts.
* ``conflicting_city_names``: city ids with several names (they repeat trips).
* ``invalid_text_values``: text the marts read as numbers or dates but cannot.
* ``target_coverage``: target rows per city-month beside its trips.

All are joins and aggregations; dimension keys are de-duplicated before they
are joined so a repeated key never multiplies the fact rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import month_key, text_to_date
from fareline.functions.conversions import COUNT_TEXT, DATE_TEXT, DECIMAL_TEXT

TRIP_COLUMNS = [
    "trip_id", "date", "city_id", "passenger_type",
    "distance_travelled_km", "fare_amount", "passenger_rating", "driver_rating",
]


def trips_without_dimension(trips: DataFrame, dates: DataFrame, cities: DataFrame) -> DataFrame:
    """Every trip row whose date or city finds no calendar or city row."""
    known_dates = dates.select("date").distinct().select("date", F.lit(True).alias("has_date"))
    known_cities = cities.select("city_id").distinct().select("city_id", F.lit(True).alias("has_city"))
    flagged = trips.join(known_dates, "date", "left").join(known_cities, "city_id", "left")
    return flagged.where(F.col("has_date").isNull() | F.col("has_city").isNull()).select(
        *TRIP_COLUMNS,
        F.col("has_date").isNull().alias("missing_date"),
        F.col("has_city").isNull().alias("missing_city"),
    )


def duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Non-NULL trip ids on more than one row, with their distinct versions.

    Whole rows are first counted per distinct version (NULL equals NULL in a
    grouping key), then versions are counted per id: two partial aggregates,
    never a list of rows per id.
    """
    versions = (
        trips.where(F.col("trip_id").isNotNull())
        .groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = versions.groupBy("trip_id").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("row_count") > 1).select(
        "trip_id",
        F.col("row_count").cast("bigint"),
        F.col("versions").cast("bigint"),
        (F.col("versions") > 1).alias("conflicting"),
    )


def conflicting_city_names(cities: DataFrame) -> DataFrame:
    """City ids with more than one distinct non-NULL name, names sorted by
    code point (binary string order)."""
    pairs = cities.where(F.col("city_id").isNotNull()).groupBy("city_id", "city_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_city = pairs.groupBy("city_id").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sort_array(F.collect_list("city_name")).alias("names"),
    )
    return per_city.where(F.size("names") > 1)


# Text columns the marts convert, with the check each one needs.
CHECKED_TEXT = {
    "fact_passenger_summary": {
        "month": "date",
        "new_passengers": "count",
        "repeat_passenger": "count",
        "total_passengers": "count",
    },
    "dim_repeat_trip_distribution": {"month": "date", "repeat_passenger_count": "count"},
    "monthly_target_new_passengers": {"month": "date", "target_new_passengers": "count"},
    "city_target_passenger_rating": {"target_avg_passenger_rating": "number"},
}


def _issue(value: F.Column, kind: str) -> F.Column:
    if kind == "date":
        real = value.rlike(DATE_TEXT) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
        return (
            F.when(~real, F.lit("not_a_date"))
            .when(F.substring(value, 9, 2) != F.lit("01"), F.lit("not_first_day"))
        )
    if kind == "count":
        return F.when(~value.rlike(COUNT_TEXT), F.lit("not_a_count"))
    return F.when(~value.rlike(DECIMAL_TEXT), F.lit("not_a_number"))


def is_unreadable(table: str) -> F.Column:
    """Whether a row of ``table`` holds text that will not convert to its date or number."""
    found = [
        F.coalesce(_issue(F.col(c), k).isin("not_a_date", "not_a_count", "not_a_number"), F.lit(False))
        for c, k in CHECKED_TEXT.get(table, {}).items()
    ]
    return functools.reduce(lambda a, b: a | b, found, F.lit(False))


def invalid_text_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per non-NULL checked value that will not convert or join."""
    frames = []
    for table, columns in CHECKED_TEXT.items():
        df = tables[table]
        items = [
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), _issue(F.col(c), k).alias("issue"))
            for c, k in columns.items()
        ]
        frames.append(
            df.select(
                F.lit(table).alias("table_name"),
                "source_file",
                "file_row_num",
                F.explode(F.array(*items)).alias("v"),
            ).select("table_name", "source_file", "file_row_num", "v.*")
        )
    out = functools.reduce(lambda a, b: a.unionByName(b), frames)
    return out.where(F.col("value").isNotNull() & F.col("issue").isNotNull())


def target_coverage(trips: DataFrame, trip_targets: DataFrame, new_targets: DataFrame) -> DataFrame:
    """Trips and target rows per city and ``yyyy-MM``.

    Each table is reduced to counts per key first (a partial aggregate), then
    the three small results are stacked and summed: no outer joins.
    """

    def counts(df: DataFrame, month: F.Column, name: str) -> DataFrame:
        keyed = df.select("city_id", month.alias("month")).where(
            F.col("city_id").isNotNull() & F.col("month").isNotNull()
        )
        c = keyed.groupBy("city_id", "month").agg(F.count(F.lit(1)).alias("n"))
        return c.select(
            "city_id",
            "month",
            *[(F.col("n") if k == name else F.lit(0).cast("bigint")).alias(k) for k in ("trips", "trip_target_rows", "new_target_rows")],
        )

    stacked = (
        counts(trips, month_key("date"), "trips")
        .unionByName(counts(trip_targets, month_key("month"), "trip_target_rows"))
        .unionByName(counts(new_targets, month_key(text_to_date("month")), "new_target_rows"))
    )
    return stacked.groupBy("city_id", "month").agg(
        *[F.sum(k).cast("bigint").alias(k) for k in ("trips", "trip_target_rows", "new_target_rows")]
    )
