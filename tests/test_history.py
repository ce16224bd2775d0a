"""Trips take the city name that was in force on their date."""

import datetime as dt
import random

from fareline.operators.history import city_renamings, with_city_name_then

CITIES = "city_id string, city_name string, source_file string, file_row_num long, load_timestamp timestamp_ntz"
DAY = dt.datetime(2024, 3, 1)


def name_then(cities, city, date):
    rows = [c for c in cities if c[0] == city]
    if date is None or not rows:
        return None
    known = [c for c in rows if c[4] < dt.datetime.combine(date, dt.time())]
    when = max(c[4] for c in known) if known else min(c[4] for c in rows)
    return max((c for c in rows if c[4] == when), key=lambda c: (c[2], c[3]))[1]


def test_names_match_a_search_of_every_row(spark):
    rng = random.Random(5)
    cities = [
        (rng.choice(["A", "B", "C"]), rng.choice(["x", "y", None]), f"f{rng.randrange(3)}", i, DAY + dt.timedelta(hours=12 * rng.randrange(20)))
        for i in range(60)
    ]
    cities += cities[:5]
    trips = [(i, rng.choice(["A", "B", "C", "D", None]), (DAY + dt.timedelta(days=rng.randrange(-2, 13))).date()) for i in range(300)]
    trips += [(900, "A", None), (901, "A", DAY.date()), (901, "A", DAY.date())]
    found = with_city_name_then(
        spark.createDataFrame(trips, "trip_id long, city_id string, date date"), spark.createDataFrame(cities, CITIES)
    )
    assert found.columns == ["trip_id", "city_id", "date", "city_name"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([(*t, name_then(cities, *t[1:])) for t in trips], key=repr)


def test_files_sent_again_add_no_renaming(spark):
    cities = [("A", "x" if i < 50 else "y", "f", 1, DAY + dt.timedelta(days=i)) for i in range(100)]
    row = city_renamings(spark.createDataFrame(cities, CITIES)).first()
    assert [tuple(n) for n in row.names] == [(DAY, "x"), (DAY + dt.timedelta(days=50), "y")]


def test_empty_tables(spark):
    trips = spark.createDataFrame([("A", DAY.date())], "city_id string, date date")
    assert with_city_name_then(trips, spark.createDataFrame([], CITIES)).first().city_name is None
    assert with_city_name_then(trips.limit(0), spark.createDataFrame([], CITIES)).count() == 0
