"""Layer refreshes: silver copies, streams, incremental gold, promotion, control rows.

The tables are small made-up rows written to a temporary folder per test module.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fareline.plans import control, layers
from fareline.schemas import BRONZE_SCHEMAS, FILE_CONTROL_SCHEMA
from fareline.streaming import silver as silver_stream
from fareline.streaming import totals as totals_stream
from fareline.warehouse import KEY_COLUMN, Warehouse
from tests.test_golden import golden_frames

D = dt.date


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def folder(spark, tables):
    out = tempfile.mkdtemp(prefix="fareline-layers-")
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}.parquet")
    t = dt.datetime(2022, 1, 3)
    ctl = [(1, "FACT_TRIPS", "s", "trips/", "archive/trips/", "s/archive/trips/", "fact_trips_*.csv",
            "CSV_FORMAT", "TRUE", "deploy", t, "deploy", t)]
    spark.createDataFrame(ctl, FILE_CONTROL_SCHEMA).write.parquet(f"{out}/file_control.parquet")
    return out


@pytest.fixture()
def tables(spark):
    return golden_frames(spark)


def new_trips(spark):
    return spark.createDataFrame(
        [
            ("n1", D(2024, 1, 6), "A", "new", 7, 70, 9, 9),
            ("n2", D(2024, 1, 1), "B", "rep", 3, 33, 1, None),
            ("n3", D(2024, 1, 1), "B", "rep", 3, 33, 1, None),
            ("n4", None, "A", "new", 1, 1, 1, 1),
        ],
        BRONZE_SCHEMAS["fact_trips"],
    )


def test_refresh_silver_copies_bronze(spark, folder, tables):
    wh = Warehouse.over_tables(spark, folder, "t")
    counts = {r.table_name: r.row_count for r in layers.refresh_silver(wh).collect()}
    assert counts == {t: df.count() for t, df in tables.items()}
    for t, df in tables.items():
        assert rows(wh.read("silver", t)) == rows(df)
        assert wh.read("silver", t).columns == df.columns
    with pytest.raises(ValueError):
        layers.positional_copy(tables["dim_city"], ("a", "b"), "dim_city")


def test_silver_stream_adds_exactly_the_appended_rows(spark, folder, tables):
    wh = Warehouse.over_tables(spark, folder, "t")
    ckpt = wh.checkpoint_path("silver")
    assert rows(silver_stream.run_silver_trip_stream(wh, ckpt)) == rows(tables["fact_trips"])
    extra = new_trips(spark).withColumn(KEY_COLUMN, F.lit("batch1"))
    wh.append_keyed("bronze", "fact_trips", extra)
    expected = rows(tables["fact_trips"].unionByName(new_trips(spark)))
    assert rows(silver_stream.run_silver_trip_stream(wh, ckpt)) == expected
    assert rows(silver_stream.run_silver_trip_stream(wh, ckpt)) == expected
    # A full refresh and a fresh stream converge on the same rows.
    layers.refresh_silver(wh, ("fact_trips",))
    assert rows(silver_stream.run_silver_trip_stream(wh, wh.checkpoint_path("fresh"))) == expected


def test_changed_months(spark, tables):
    got = layers.changed_months(new_trips(spark), tables["dim_date"]).collect()
    assert [(r.start_of_month, r.new_rows) for r in got] == [(D(2024, 1, 1), 3)]


def test_streaming_totals_match_executive(spark, folder, tables):
    wh = Warehouse.over_tables(spark, folder, "t")
    out = totals_stream.run_trip_totals_stream(wh, checkpoint=wh.checkpoint_path("totals"), max_files_per_trigger=1)
    ex = layers.compute_executive(tables).select(*totals_stream.TOTALS_COLUMNS)
    assert rows(out) == rows(ex)


def test_promotion_replaces_then_appends(spark, folder, tables):
    source = Warehouse.over_tables(spark, folder, "src")
    target = Warehouse.create(spark, "dst")
    for _ in range(2):
        counts = {r.table_name: r.target_rows for r in layers.promote_bronze_tables(spark, source, target.root).collect()}
    assert counts == {t: df.count() for t, df in tables.items()}
    promoted = spark.read.parquet(f"{target.root}/bronze/dim_city")
    assert [(f.name, f.dataType) for f in promoted.schema] == [(f.name, f.dataType) for f in BRONZE_SCHEMAS["dim_city"]]
    assert rows(promoted) == rows(tables["dim_city"])


def test_control_rows_get_fresh_ids_and_audit_defaults(spark, folder):
    wh = Warehouse.over_tables(spark, folder, "t")
    now = dt.datetime(2026, 1, 20, 9, 0)
    new = wh.read("audit", "file_control").drop("metadata_id", "created_by", "created_at", "updated_by", "updated_at")
    new = new.unionByName(new).withColumn("file_path", F.concat(F.lit("v2/"), "file_path"))
    added = control.register_control_rows(wh, new, "ops", now).collect()
    ids = [r.metadata_id for r in added]
    assert len(set(ids)) == 2 and min(ids) > 1
    assert all(r.created_by == "ops" and r.updated_at == now for r in added)
    assert wh.read("audit", "file_control").count() == 3
    explicit = new.withColumn("created_by", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        control.register_control_rows(wh, explicit, "ops", now)


def test_streaming_totals_resume_from_checkpoint(spark, folder, tables):
    wh = Warehouse.over_tables(spark, folder, "t")
    ckpt = wh.checkpoint_path("totals")
    totals_stream.run_trip_totals_stream(wh, checkpoint=ckpt)
    wh.append_keyed("bronze", "fact_trips", new_trips(spark).withColumn(KEY_COLUMN, F.lit("late")))
    out = rows(totals_stream.run_trip_totals_stream(wh, checkpoint=ckpt))
    full = dict(tables)
    full["fact_trips"] = tables["fact_trips"].unionByName(new_trips(spark))
    assert out == rows(layers.compute_executive(full).select(*totals_stream.TOTALS_COLUMNS))
    assert rows(totals_stream.run_trip_totals_stream(wh, checkpoint=ckpt)) == out


def test_month_slice_left_empty_is_removed(spark, folder, tables):
    wh = Warehouse.over_tables(spark, folder, "t")
    layers.materialize_layers(wh).collect()
    assert layers.gold_partitions(wh, "executive_mart") == ["2024-01-01"]
    # Silver trips lose every January trip (as after a correction upstream).
    kept = wh.read("silver", "fact_trips").where(F.col("date") >= D(2024, 2, 1)).collect()
    wh.overwrite("silver", "fact_trips", spark.createDataFrame(kept, BRONZE_SCHEMAS["fact_trips"]))
    layers.rebuild_trip_rollup(wh, [D(2024, 1, 1)])
    assert layers.read_trip_rollup(wh).where(F.col("date") < D(2024, 2, 1)).count() == 0
    layers.refresh_gold_months(wh, [D(2024, 1, 1)])
    assert layers.gold_partitions(wh, "executive_mart") == []
    assert layers.gold_partitions(wh, "city_mart") == []
    assert layers.read_mart(wh, "passenger_mart").count() == 2


def test_month_refresh_reads_no_trip_table(spark, folder):
    wh = Warehouse.over_tables(spark, folder, "t")
    layers.materialize_layers(wh).collect()
    tables, dates = layers.month_inputs(wh, [D(2024, 1, 1)])
    for df in (layers.compute_executive(tables, dates), layers.compute_passenger(tables, True, dates)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "silver/fact_trips" not in plan and "fact_trips.parquet" not in plan
        assert "trip_daily_rollup" in plan and "PartitionFilters: [isnotnull(rollup_month" in plan


def test_silver_trips_are_written_without_sorting_them(spark, tmp_path):
    trips = [(str(i), dt.date(2025, 1, 1), "MX01", "new", 5, 10, None, 7) for i in range(5000)]
    for name in ("a", "b"):
        spark.createDataFrame(trips, BRONZE_SCHEMAS["fact_trips"]).coalesce(1).write.parquet(f"{tmp_path}/trips/{name}")
    wh = Warehouse.create(spark, "unsorted", {("bronze", "fact_trips"): [f"{tmp_path}/trips/*"]})
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
    limits = []

    class Recorded(Warehouse):
        def overwrite(self, layer, name, df, partition_by=None):
            limits.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            return super().overwrite(layer, name, df, partition_by)

    recorded = Recorded(spark, wh.root, wh.attached, owned=True)
    assert layers.refresh_silver(recorded, ("fact_trips",)).collect()[0].row_count == 10000
    assert int(limits[0]) > 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == before
