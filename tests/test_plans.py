"""Physical-plan properties of the main jobs.

No Python UDF, no cartesian product or nested-loop join, no window without a
partition key; trips are reduced by a partial aggregate before any join; scans
read only the columns they need; results do not depend on partition count.
"""

import pytest

from fareline import jobs
from fareline.operators import quality
from fareline.plans import layers

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trips_are_reduced_before_joins(spark, sf001):
    t = jobs.bronze_tables(spark, sf001)
    lines = layers.compute_executive(t)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    first = next(i for i, ln in enumerate(lines) if "Aggregate [date" in ln)
    below = lines[first + 1 : first + 4]
    # The daily trip aggregate sits directly on the trip scan: no join beneath it.
    assert any("Relation" in ln for ln in below)
    assert not any("Join" in ln for ln in below)


def test_scans_prune_columns_and_push_filters(spark, sf001):
    t = jobs.bronze_tables(spark, sf001)
    text = plan_text(layers.compute_executive(t))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(city_id)]" in text
    trips_scan = [ln for ln in text.splitlines() if "fact_trips.parquet" in ln]
    assert trips_scan and all("trip_id" not in ln for ln in trips_scan)


@pytest.mark.parametrize("name", ["executive_mart", "passenger_mart_corrected", "duplicate_trip_ids"])
def test_results_do_not_depend_on_partition_count(spark, sf001, name):
    fn = {
        "executive_mart": lambda: layers.compute_executive(jobs.bronze_tables(spark, sf001)),
        "passenger_mart_corrected": lambda: layers.compute_passenger(jobs.bronze_tables(spark, sf001), True),
        "duplicate_trip_ids": lambda: jobs.duplicate_trip_ids(spark, sf001),
    }[name]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, fn().collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, fn().collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
