"""Hand-worked rows: the marts, the quality rules and the masks on seven trips.

The rows are made up for the tests; every expected value was worked by hand.

Every month is January 2024. Trip t6 names a city with no city row and t7 a
date with no calendar row, so the marts drop both.
"""

import datetime as dt

import pytest

from fareline.operators import masking, quality
from fareline.schemas import BRONZE_SCHEMAS

D = dt.date
T0 = dt.datetime(2024, 2, 15, 2, 0)


def lineage(rows, name="f.csv"):
    return [tuple(r) + (name, i + 1, T0) for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def tables(spark):
    return golden_frames(spark)


def golden_frames(spark):
    s = BRONZE_SCHEMAS
    data = {
        "dim_city": lineage([("A", "Alpha"), ("B", "Beta")]),
        "dim_date": [
            (D(2024, 1, 1), D(2024, 1, 1), "January", "Weekday"),
            (D(2024, 1, 2), D(2024, 1, 1), "January", "Weekday"),
            (D(2024, 1, 6), D(2024, 1, 1), "January", "Weekend"),
        ],
        "fact_passenger_summary": lineage(
            [("2024-01-01", "A", "2", "3", "5"), ("2024-01-01", "B", "0", "0", "0")]
        ),
        "dim_repeat_trip_distribution": lineage(
            [("2024-01-01", "A", "2-Trips", "2"), ("2024-01-01", "A", "3-Trips", "1")]
        ),
        "monthly_target_trips": lineage([(D(2024, 1, 1), "A", 10)]),
        "monthly_target_new_passengers": lineage([("2024-01-01", "A", "4"), ("2024-01-01", "B", "0")]),
        "city_target_passenger_rating": lineage([("A", "7.5")]),
        "fact_trips": [
            ("t1", D(2024, 1, 1), "A", "New", 10, 100, 8, 9),
            ("t2", D(2024, 1, 2), "A", "repeated", 20, 150, 6, 7),
            ("t3", D(2024, 1, 6), "A", "new", 0, 30, 10, None),
            ("t4", D(2024, 1, 6), "A", "guest", 5, 50, 4, 5),
            ("t5", D(2024, 1, 2), "B", "REPEATED", 8, 80, 7, 7),
            ("t6", D(2024, 1, 2), "Z", "new", 1, 10, 5, 5),
            ("t7", D(2024, 2, 1), "A", "new", 1, 10, 5, 5),
        ],
    }
    return {k: spark.createDataFrame(v, s[k]) for k, v in data.items()}


def by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_quality_rules_on_seven_trips(tables):
    rules = {
        "null_checks": [{"table": "fact_trips", "columns": ["driver_rating"]}],
        "unique_checks": [{"table": "fact_trips", "columns": ["trip_id", "city_id", "driver_rating"]}],
        "count_checks": [{"table": "fact_trips", "min_count": 7}, {"table": "fact_trips", "min_count": 8}],
    }
    out = quality.quality_suite({"fact_trips": tables["fact_trips"]}, rules).collect()
    got = {(r.check_type, r.column_name, r.threshold): (r.observed, r.passed) for r in out}
    assert got[("null", "driver_rating", 0)] == (1, False)
    assert got[("unique", "trip_id", 0)] == (0, True)
    assert got[("unique", "city_id", 0)] == (4, False)
    assert got[("unique", "driver_rating", 0)] == (4, False)
    assert got[("count", None, 7)] == (7, True)
    assert got[("count", None, 8)] == (7, False)
    assert got[("suite", None, 0)] == (4, False)
    with pytest.raises(quality.QualityCheckFailed):
        quality.raise_on_failure(quality.quality_suite({"fact_trips": tables["fact_trips"]}, rules))


def test_quality_rejects_unknown_names_and_handles_empty(spark, tables):
    with pytest.raises(ValueError):
        quality.quality_suite(tables, {"null_checks": [{"table": "fact_trips", "columns": ["month"]}]})
    with pytest.raises(ValueError):
        quality.quality_suite(tables, {"count_checks": [{"table": "no_table", "min_count": 1}]})
    empty = spark.createDataFrame([], BRONZE_SCHEMAS["dim_city"])
    out = quality.quality_suite(
        {"dim_city": empty},
        {"null_checks": [{"table": "dim_city", "columns": ["city_id"]}], "count_checks": [{"table": "dim_city", "min_count": 1}]},
    ).collect()
    got = {r.check_type: (r.observed, r.passed) for r in out}
    assert got == {"null": (0, True), "count": (0, False), "suite": (1, False)}
    suite_only = quality.quality_suite(tables, {}).collect()
    assert [(r.check_type, r.observed, r.passed) for r in suite_only] == [("suite", 0, True)]


def test_string_mask_and_tag_rules(tables):
    cities = masking.tag_columns(tables["dim_city"], {"city_name": {"PII_INFO": "STRING_INFO"}})
    assert {r.city_name for r in masking.masked_view(cities, "ANALYST_READ").collect()} == {"**MASKED**"}
    # A numeric tag on text and a text tag on a number mask nothing.
    mixed = masking.tag_columns(
        tables["dim_city"],
        {"city_name": {"PII_INFO": "NUMERIC_INFO"}, "file_row_num": {"PII_INFO": "STRING_INFO"}},
    )
    assert sorted(map(tuple, masking.masked_view(mixed, None).collect())) == sorted(
        map(tuple, tables["dim_city"].collect())
    )
    with pytest.raises(ValueError):
        masking.tag_columns(tables["dim_city"], {"city_name": {"PII_INFO": "SECRET"}})
    free = masking.tag_columns(tables["dim_city"], {"city_name": {"SENSITIVITY": "anything"}})
    assert masking.column_tags(free) == [("city_name", "SENSITIVITY", "anything")]
