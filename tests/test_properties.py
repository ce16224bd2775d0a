"""Laws the marts must keep on the generated tables."""

from pyspark.sql import functions as F

from fareline import jobs
from fareline.operators.diagnostics import trips_without_dimension
from fareline.plans import layers


def test_passenger_counts_are_corrected_times_days(spark, sf001):
    t = jobs.bronze_tables(spark, sf001)
    days = t["dim_date"].groupBy("start_of_month", "month_name").agg(F.count(F.lit(1)).alias("days"))
    key = ["city_id", "city_name", "month_key", "month_name", "start_of_month"]
    written = layers.compute_passenger(t, False).select(*key, "total_passengers", "repeat_passenger_rate")
    fixed = layers.compute_passenger(t, True).select(
        *key, F.col("total_passengers").alias("fixed_total"), F.col("repeat_passenger_rate").alias("fixed_rate")
    )
    joined = written.join(fixed, key).join(days, ["start_of_month", "month_name"]).collect()
    assert joined
    for r in joined:
        if r.fixed_total is not None:
            assert r.total_passengers == r.fixed_total * r.days
        assert r.repeat_passenger_rate == r.fixed_rate
