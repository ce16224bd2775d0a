"""Monthly scorecard per city in which every fact counts once.

The marts keep repeated trips, re-sent files and renamed cities as they were
loaded, so their totals grow with each repeat. The scorecard first settles on
one version of each fact and sets aside the rows that leave a doubt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import month_key, text_to_count, text_to_double
from fareline.operators.diagnostics import TRIP_COLUMNS, is_unreadable
from fareline.warehouse import Warehouse

MONTHLY = ["city_id", "month"]
SCORECARD_COLUMNS = [
    "city_id", "month", "city_name", "total_trips", "total_revenue", "avg_passenger_rating",
    "new_passengers", "repeat_passenger", "total_passengers", "total_target_trips",
    "target_new_passengers", "target_avg_passenger_rating",
]
REVISED_TABLES = (
    "dim_city", "fact_passenger_summary", "monthly_target_trips",
    "monthly_target_new_passengers", "city_target_passenger_rating",
)


def trip_versions(trips: DataFrame) -> DataFrame:
    """The distinct trip rows, each with the number of ``versions`` that its id has.

    Repeats are merged before the shuffle, so an id on very many rows stays cheap.
    Rows without an id are spread, and each counts alone.
    """
    alone = F.when(F.col("trip_id").isNull(), F.xxhash64(*TRIP_COLUMNS))
    versions = F.count("*").over(Window.partitionBy("trip_id", alone))
    return trips.select(*TRIP_COLUMNS).distinct().withColumn("versions", versions)


def settled_trips(trips: DataFrame) -> DataFrame:
    """One row per trip id that has a single version; equal rows count once."""
    return _settled(trip_versions(trips))


def unsettled_trips(trips: DataFrame) -> DataFrame:
    """The distinct trip rows without an id, or whose id has several versions."""
    return _unsettled(trip_versions(trips))


def _settled(versions: DataFrame) -> DataFrame:
    return versions.where("trip_id is not null and versions = 1").drop("versions")


def _unsettled(versions: DataFrame) -> DataFrame:
    return versions.where("trip_id is null or versions > 1").drop("versions")


def latest_rows(table: DataFrame, keys: dict[str, F.Column], values: list[str]) -> DataFrame:
    """The ``values`` of the row loaded last for each key, even where they are NULL."""
    order = ["load_timestamp", "source_file", "file_row_num", *values]
    last = table.groupBy(*[c.alias(name) for name, c in keys.items()]).agg(F.max(F.struct(*order)).alias("last"))
    return last.select(*keys, *[f"last.{v}" for v in values])


def monthly_scorecard(tables: dict[str, DataFrame], settled: DataFrame | None = None) -> DataFrame:
    """Trips, passengers and targets per city and ``yyyy-MM``, each counted once.

    A city and month appear when a kept trip, passenger count or target has
    them. ``total_trips`` is 0 without trips; other missing values are NULL.
    ``settled`` gives the trips to count when they are already known.
    """
    kept = {name: tables[name].where(~is_unreadable(name)) for name in REVISED_TABLES}
    city = {"city_id": F.col("city_id")}
    by_text = city | {"month": month_key(F.try_to_date("month", "yyyy-MM-dd"))}

    settled = settled_trips(tables["fact_trips"]) if settled is None else settled
    trips = settled.groupBy("city_id", month_key("date").alias("month")).agg(
        F.count("*").alias("trips"), F.sum("fare_amount").alias("total_revenue"),
        F.avg("passenger_rating").alias("avg_passenger_rating"),
    )
    counts = ["new_passengers", "repeat_passenger", "total_passengers"]
    monthly = [
        latest_rows(kept["fact_passenger_summary"], by_text, counts),
        latest_rows(kept["monthly_target_trips"], city | {"month": month_key("month")}, ["total_target_trips"]),
        latest_rows(kept["monthly_target_new_passengers"], by_text, ["target_new_passengers"]),
    ]
    out = trips.dropna(subset=MONTHLY)
    for part in monthly:
        out = out.join(part.dropna(subset=MONTHLY), MONTHLY, "full")
    names = latest_rows(kept["dim_city"], city, ["city_name"])
    ratings = latest_rows(kept["city_target_passenger_rating"], city, ["target_avg_passenger_rating"])
    out = out.join(names, "city_id", "left").join(ratings, "city_id", "left")
    converted = {c: text_to_count(c) for c in [*counts, "target_new_passengers"]}
    return out.withColumns(
        converted | {
            "total_trips": F.coalesce("trips", F.lit(0)),
            "target_avg_passenger_rating": text_to_double("target_avg_passenger_rating"),
        }
    ).select(*SCORECARD_COLUMNS)


def quarantine_doubtful_rows(wh: Warehouse) -> DataFrame:
    """Stores the bronze rows that the scorecard leaves out, as ``audit/quarantined_<table>``; returns the trips it counts.

    The trips are settled once and stored, so that both parts are read from there.
    """
    wh.overwrite("audit", "trip_versions", trip_versions(wh.read("bronze", "fact_trips")))
    versions = wh.read_stored("audit", "trip_versions")
    wh.overwrite("audit", "quarantined_fact_trips", _unsettled(versions))
    for name in REVISED_TABLES:
        wh.overwrite("audit", f"quarantined_{name}", wh.read("bronze", name).where(is_unreadable(name)))
    return _settled(versions)
