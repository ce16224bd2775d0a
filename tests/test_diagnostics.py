"""Diagnostics on small made-up rows with the awkward values they exist for."""

import datetime as dt

from fareline.operators import diagnostics
from fareline.schemas import BRONZE_SCHEMAS

D = dt.date
T0 = dt.datetime(2024, 2, 15, 2, 0)


def frame(spark, name, rows):
    schema = BRONZE_SCHEMAS[name]
    if "source_file" in schema.fieldNames():
        rows = [tuple(r) + ("f.csv", i + 1, T0) for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, schema)


def test_invalid_text_values(spark):
    tables = {
        "fact_passenger_summary": frame(spark, "fact_passenger_summary", [
            ("2025-02-30", "MX01", "1O2", "007", " 12", ),
            ("2025-12-15", "MX01", None, "3", "4"),
            ("Dec-2025", "MX01", "1", "2.5", "3"),
        ]),
        "dim_repeat_trip_distribution": frame(spark, "dim_repeat_trip_distribution", [
            ("2025-12-01 ", "MX01", "2-Trips", "-1"),
        ]),
        "monthly_target_new_passengers": frame(spark, "monthly_target_new_passengers", [
            ("2025-12-01", "MX01", "2.5"),
        ]),
        "city_target_passenger_rating": frame(spark, "city_target_passenger_rating", [
            ("MX01", "7.75"), ("MX02", "7."), ("MX03", ".5"), ("MX04", "8.10"), ("MX05", None),
        ]),
    }
    got = {(r.table_name, r.file_row_num, r.column_name): (r.value, r.issue)
           for r in diagnostics.invalid_text_values(tables).collect()}
    assert got == {
        ("fact_passenger_summary", 1, "month"): ("2025-02-30", "not_a_date"),
        ("fact_passenger_summary", 1, "new_passengers"): ("1O2", "not_a_count"),
        ("fact_passenger_summary", 1, "total_passengers"): (" 12", "not_a_count"),
        ("fact_passenger_summary", 2, "month"): ("2025-12-15", "not_first_day"),
        ("fact_passenger_summary", 3, "month"): ("Dec-2025", "not_a_date"),
        ("fact_passenger_summary", 3, "repeat_passenger"): ("2.5", "not_a_count"),
        ("dim_repeat_trip_distribution", 1, "month"): ("2025-12-01 ", "not_a_date"),
        ("dim_repeat_trip_distribution", 1, "repeat_passenger_count"): ("-1", "not_a_count"),
        ("monthly_target_new_passengers", 1, "target_new_passengers"): ("2.5", "not_a_count"),
        ("city_target_passenger_rating", 2, "target_avg_passenger_rating"): ("7.", "not_a_number"),
        ("city_target_passenger_rating", 3, "target_avg_passenger_rating"): (".5", "not_a_number"),
    }


def test_trips_without_dimension_compare_keys_exactly(spark):
    trips = frame(spark, "fact_trips", [
        ("a", D(2024, 1, 1), "MX01", "new", 1, 1, 1, 1),
        ("b", D(2024, 1, 1), " MX01 ", "new", 1, 1, 1, 1),
        ("c", None, "MX01", "new", 1, 1, 1, 1),
        ("d", D(2030, 1, 1), None, "new", 1, 1, 1, 1),
        ("d", D(2030, 1, 1), None, "new", 1, 1, 1, 1),
    ])
    dates = frame(spark, "dim_date", [(D(2024, 1, 1), D(2024, 1, 1), "January", "Weekday")] * 2)
    cities = frame(spark, "dim_city", [("MX01", "Porto"), ("MX01", "PORTO")])
    got = sorted((r.trip_id, r.missing_date, r.missing_city)
                 for r in diagnostics.trips_without_dimension(trips, dates, cities).collect())
    assert got == [("b", False, True), ("c", True, False), ("d", True, True), ("d", True, True)]


def test_duplicates_and_conflicting_names(spark):
    trips = frame(spark, "fact_trips", [
        ("a", D(2024, 1, 1), "MX01", None, 1, 1, 1, 1),
        ("a", D(2024, 1, 1), "MX01", None, 1, 1, 1, 1),
        ("b", D(2024, 1, 1), "MX01", "new", 1, 1, 1, 1),
        ("b", D(2024, 1, 1), "MX01", "new", 1, 2, 1, 1),
        ("b", D(2024, 1, 1), "MX01", "new", 1, 2, 1, 1),
        (None, D(2024, 1, 1), "MX01", "new", 1, 1, 1, 1),
        (None, D(2024, 1, 1), "MX01", "new", 1, 1, 1, 1),
        ("c", D(2024, 1, 1), "MX01", "new", 1, 1, 1, 1),
    ])
    got = {r.trip_id: (r.row_count, r.versions, r.conflicting) for r in diagnostics.duplicate_trip_ids(trips).collect()}
    assert got == {"a": (2, 1, False), "b": (3, 2, True)}
    cities = frame(spark, "dim_city", [
        ("MX02", "Vessany Bay"), ("MX02", "VESSANY BAY"), ("MX02", "Vessany Bay "), ("MX02", None),
        ("MX03", "Caf\u00e9"), ("MX03", "Cafe\u0301"), ("MX04", "One"), ("MX04", "One"), (None, "x"), (None, "y"),
    ])
    got = {r.city_id: (r.row_count, r.names) for r in diagnostics.conflicting_city_names(cities).collect()}
    assert got == {
        "MX02": (4, ["VESSANY BAY", "Vessany Bay", "Vessany Bay "]),
        "MX03": (2, sorted(["Caf\u00e9", "Cafe\u0301"])),
    }


def test_target_coverage_counts(spark):
    trips = frame(spark, "fact_trips", [
        ("a", D(2024, 1, 3), "MX01", "new", 1, 1, 1, 1),
        ("b", D(2024, 1, 4), "MX01", "new", 1, 1, 1, 1),
        ("c", None, "MX01", "new", 1, 1, 1, 1),
        ("d", D(2024, 2, 4), None, "new", 1, 1, 1, 1),
    ])
    trip_targets = frame(spark, "monthly_target_trips", [(D(2024, 1, 15), "MX01", 5), (D(2024, 1, 1), "MX01", 6), (D(2024, 3, 1), "MX02", 1)])
    new_targets = frame(spark, "monthly_target_new_passengers", [("2024-03-01", "MX02", "1")])
    got = {(r.city_id, r.month): (r.trips, r.trip_target_rows, r.new_target_rows)
           for r in diagnostics.target_coverage(trips, trip_targets, new_targets).collect()}
    assert got == {("MX01", "2024-01"): (2, 2, 0), ("MX02", "2024-03"): (0, 1, 1)}
