"""Jobs that run twice, or after a stop, end with the tables of a single run. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from fareline.operators.quality import column_profile
from fareline.plans import ingest, layers
from fareline.functions.conversions import valid_bigint_text
from fareline.warehouse import Warehouse
from tests.test_ingest import RUN, TRIPS, USER, wh, write_file
from tests.test_layers import folder, new_trips, rows, tables

__all__ = ["folder", "tables", "wh"]


def test_file_names_with_spaces_and_signs_load_and_are_archived_after_a_stop(wh):
    names = ["a b", "5%", "c+d", "é", "%20"]
    for name in names:
        write_file(wh.stage_root.removeprefix("file:"), f"trips/fact_trips_{name}.csv", TRIPS[:2])
    ingest.run_loads(wh, RUN, USER)
    assert wh.read("bronze", "fact_trips").count() == len(names)
    assert ingest.archive_processed(wh).count() == len(names)
    assert ingest.archive_processed(wh).count() == 0


def test_gold_refreshed_twice_counts_new_trips_once(spark, folder):
    wh = Warehouse.over_tables(spark, folder, "twice")
    layers.materialize_layers(wh).collect()
    wh.append_keyed("bronze", "fact_trips", new_trips(spark).withColumn("file_key", F.lit("k1")))
    once = rows(layers.incremental_gold(wh, ["k1"]))
    assert rows(layers.incremental_gold(wh, ["k1"])) == once
    layers.materialize_layers(wh).collect()
    assert rows(layers.incremental_gold(wh, ["k1"])) == once


def test_empty_marts_empty_text_and_line_ends(spark, folder, tables):
    wh = Warehouse.over_tables(spark, folder, "none")
    none = layers.compute_executive({**tables, "fact_trips": tables["fact_trips"].limit(0)})
    assert layers.store_mart(wh, "executive_mart", none).count() == 0
    text = spark.createDataFrame([("",), ("x",)], "t string")
    assert round(column_profile({"t": text}, approximate=True).first().approx_distinct) == 2
    ends = spark.createDataFrame([("12",), ("12\n",), ("12\r",)], "t string")
    assert [r[0] for r in ends.select(valid_bigint_text("t")).collect()] == [True, False, False]
