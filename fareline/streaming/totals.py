"""Running trip totals per city, month and day type over a trip stream.

Trips stream from bronze and join the static calendar and city tables as in
the executive mart; a stateful aggregation keeps counts, sums and rating
averages per group in the checkpoint. No watermark is set, so a trip of any
date updates its group. Each batch writes the complete result, replacing the
previous one, so a restarted batch simply rewrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.functions import month_key
from fareline.streaming.sources import table_stream
from fareline.warehouse import Warehouse

TOTALS_COLUMNS = [
    "city_id", "city_name", "month", "month_name", "start_of_month", "day_type",
    "total_trips", "total_revenue", "total_distance_km", "avg_passenger_rating", "avg_driver_rating",
]


def running_totals(trips: DataFrame, dates: DataFrame, cities: DataFrame) -> DataFrame:
    joined = trips.join(dates.select("date", "start_of_month", "month_name", "day_type"), "date").join(
        cities.select("city_id", "city_name"), "city_id"
    )
    return joined.groupBy(
        "city_id", "city_name", month_key("start_of_month").alias("month"), "month_name", "start_of_month", "day_type"
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("fare_amount").alias("total_revenue"),
        F.sum("distance_travelled_km").alias("total_distance_km"),
        F.avg("passenger_rating").alias("avg_passenger_rating"),
        F.avg("driver_rating").alias("avg_driver_rating"),
    )


def start_trip_totals_stream(
    wh: Warehouse, output: str, checkpoint: str | None = None, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    trips = table_stream(wh, "bronze", "fact_trips", max_files_per_trigger).drop("source_path")
    totals = running_totals(trips, wh.read("bronze", "dim_date"), wh.read("bronze", "dim_city"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(*TOTALS_COLUMNS).write.mode("overwrite").parquet(output)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint or wh.checkpoint_path("trip_totals")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_trip_totals_stream(wh: Warehouse, output: str | None = None, **kw) -> DataFrame:
    output = output or wh.path("gold", "trip_totals")
    q = start_trip_totals_stream(wh, output, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return wh.spark.read.parquet(output).select(*TOTALS_COLUMNS)
