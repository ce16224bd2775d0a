"""Which trips the scorecard counts, on small made-up rows."""

import datetime as dt

from fareline import jobs
from fareline.plans.scorecard import settled_trips, unsettled_trips
from fareline.schemas import BRONZE_SCHEMAS

DAY = dt.date(2025, 1, 31)


def trip(trip_id, fare):
    return trip_id, DAY, "MX01", "new", 5, fare, None, 7


def test_repeated_trips_count_once_and_conflicts_are_set_aside(spark):
    rows = [trip("a", 10), trip("a", 10), trip("b", 10), trip("b", 11), trip("b", 11), trip("c", None), trip(None, 1)]
    trips = spark.createDataFrame(rows, BRONZE_SCHEMAS["fact_trips"])
    assert {(r.trip_id, r.fare_amount) for r in settled_trips(trips).collect()} == {("a", 10), ("c", None)}
    aside = sorted(((r.trip_id, r.fare_amount) for r in unsettled_trips(trips).collect()), key=repr)
    assert aside == [("b", 10), ("b", 11), (None, 1)]


def test_the_scorecard_settles_trips_only_once(spark, sf001):
    read = jobs.monthly_scorecard(spark, sf001).inputFiles()
    assert any("trip_versions" in f for f in read) and not any("fact_trips.parquet" in f for f in read)
