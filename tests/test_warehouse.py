"""Warehouse storage rules and small expression helpers, on made-up rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fareline.functions import glob_match, is_true_text, valid_bigint_text, valid_date_text
from fareline.schemas import BRONZE_SCHEMAS
from fareline.warehouse import KEY_COLUMN, OPEN_FILES, Warehouse, unsorted_writes

CITY = BRONZE_SCHEMAS["dim_city"]
T0 = dt.datetime(2024, 1, 15, 2, 0)


def test_attached_rows_plus_appends(spark):
    folder = tempfile.mkdtemp(prefix="fareline-wh-")
    spark.createDataFrame([("A", "Alpha", "f1.csv", 1, T0)], CITY).write.parquet(f"{folder}/dim_city.parquet")
    wh = Warehouse(spark, Warehouse.create(spark, "w").root, {("bronze", "dim_city"): [f"{folder}/dim_city.parquet"]}, owned=True)
    assert wh.read("bronze", "dim_city").count() == 1
    extra = spark.createDataFrame([("B", "Beta", "f2.csv", 1, T0)], CITY).withColumn(KEY_COLUMN, F.lit("k1"))
    wh.append_keyed("bronze", "dim_city", extra)
    wh.append_keyed("bronze", "dim_city", extra)
    assert sorted(r.city_id for r in wh.read("bronze", "dim_city").collect()) == ["A", "B"]
    assert [r.city_id for r in wh.read_attached("bronze", "dim_city").collect()] == ["A"]
    assert [r.city_id for r in wh.read_appended("bronze", "dim_city").collect()] == ["B"]
    assert wh.read("bronze", "dim_city").columns == CITY.fieldNames()
    with pytest.raises(ValueError):
        wh.overwrite("bronze", "dim_city", extra)


def test_only_an_owned_root_drops_partitions(spark):
    wh = Warehouse.create(spark, "w")
    borrowed = Warehouse(spark, wh.root, owned=False)
    with pytest.raises(PermissionError):
        borrowed.drop_partition("gold", "executive_mart", "start_of_month", "2024-01-01")
    wh.drop_partition("gold", "executive_mart", "start_of_month", "2024-01-01")


def test_text_checks(spark):
    rows = [
        ("fact_trips_1.csv", "fact_trips_*.csv", True),
        ("fact_trips_1.csv.bak", "fact_trips_*.csv", False),
        ("fact_tripsX1.csv", "fact_trips_?.csv", False),
        ("fact_trips_1.csv", "fact_trips_?.csv", True),
        ("a+b.csv", "a+b.csv", True),
        ("aab.csv", "a+b.csv", False),
        ("[x].csv", "[x].csv", True),
        ("x.csv", "[x].csv", False),
        ("FACT_trips_1.csv", "fact_trips_*.csv", False),
    ]
    df = spark.createDataFrame(rows, "name string, pattern string, want boolean")
    got = df.select("want", glob_match(F.col("name"), F.col("pattern")).alias("got")).collect()
    assert all(r.want == r.got for r in got)
    flags = spark.createDataFrame([("TRUE",), (" True ",), ("true",), ("FALSE",), ("yes",), (None,)], "v string")
    assert [r[0] for r in flags.select(is_true_text("v")).collect()] == [True, True, True, False, False, False]
    nums = spark.createDataFrame([("12",), ("+5",), ("-0",), ("12km",), ("2.5",), ("9223372036854775808",)], "v string")
    assert [r[0] for r in nums.select(valid_bigint_text("v")).collect()] == [True, True, True, False, False, False]
    dates = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("2025-13-01",), ("2025-1-01",)], "v string")
    assert [r[0] for r in dates.select(valid_date_text("v")).collect()] == [True, False, False, False]


def test_tasks_read_few_files_while_they_write_unsorted(spark, tmp_path):
    path = str(tmp_path / "small_files")
    spark.range(1200).repartition(120).write.parquet(path)
    with unsorted_writes(spark):
        rows = spark.read.parquet(path).select(F.spark_partition_id().alias("task"), F.col("_metadata.file_path").alias("file"))
        most = rows.groupBy("task").agg(F.count_distinct("file").alias("files")).agg(F.max("files")).first()[0]
    assert most <= OPEN_FILES
