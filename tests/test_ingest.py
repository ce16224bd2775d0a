"""File loading: formats, bad lines, the load log, reruns, archiving and streams.

All files and control rows here are made up for the tests; the stage is a
folder the test writes with plain Python.
"""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from fareline.plans import ingest
from fareline.schemas import BRONZE_SCHEMAS, FILE_CONTROL_SCHEMA
from fareline.sources.csv_formats import split_quoted
from fareline.sources.stage import read_stage_lines
from fareline.streaming import file_load
from fareline.warehouse import Warehouse

RUN = dt.datetime(2026, 1, 15, 3, 0)
USER = "test_loader"
T = dt.datetime(2022, 1, 3, 9, 30)


def control_rows():
    def row(i, table, folder, pattern, fmt, active="TRUE"):
        return (i, table, "landing_stage", folder, f"archive/{folder}", f"landing_stage/archive/{folder}",
                pattern, fmt, active, "deploy", T, "deploy", T)

    return [
        row(1, "FACT_TRIPS", "trips/", "fact_trips_*.csv", "CSV_FORMAT"),
        row(2, "DIM_CITY", "dim_city/", "dim_city_*.csv", "CSV_FORMAT_WITH_HEADER", " True "),
        row(3, "DIM_REPEAT_TRIP_DISTRIBUTION", "repeat_trips/", "dim_repeat_trip_distribution_*.csv", "CSV_FORMAT"),
        row(4, "MONTHLY_TARGET_TRIPS", "targets/", "monthly_target_trips_*.csv", "CSV_FORMAT"),
        row(5, "FACT_TRIPS", "trips_legacy/", "trips_*.txt", "CSV_FORMAT", "FALSE"),
        row(6, "DIM_DATE", "calendar/", "dim_date_*.csv", "CSV_FORMAT"),
    ]


TRIPS = [
    b"trip_id,date,city_id,passenger_type,distance_travelled_km,fare_amount,passenger_rating,driver_rating",
    b"T1,2025-12-01,MX01,new,10,100,8,9",
    b"T2, 2025-12-02 , MX01 ,Repeated,+5,50,,7",
    b"T3,2025-12-03,MX01,new,12km,100,8,9",
    b"T4,2025-12-04,MX01,new,3",
    b"T5,2025-13-01,MX01,new,3,30,3,3",
    b"T6,2025-12-05,Caf\xe9,new,3,30,3,3",
    b"T7,2025-12-06,MX02,guest,9223372036854775808,1,1,1",
    b"T8,2025-07-06,MX02,,2,20,2,2",
]
CITIES = [
    b" CITY_NAME , City_Id ",
    b'"North, ""Old"" Quay",MX01',
    b"  Plain Town  ,MX02",
    b"Caf\xe9e Ridge,MX03",
    b"Too,Many,Fields",
]


def write_file(root, rel, lines, mtime=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(b"\n".join(lines))
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


@pytest.fixture()
def wh(spark):
    tables = tempfile.mkdtemp(prefix="fareline-tables-")
    spark.createDataFrame(control_rows(), FILE_CONTROL_SCHEMA).write.parquet(f"{tables}/file_control.parquet")
    for name, schema in BRONZE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tables}/{name}.parquet")
    w = Warehouse.over_tables(spark, tables, "ingest-test")
    os.makedirs(w.stage_root, exist_ok=True)
    return w


def log_by_file(results):
    return {r.file_name: r.asDict() for res in results for r in res.log.collect()}


def test_positional_trips_good_and_bad_lines(spark, wh):
    write_file(wh.stage_root, "trips/fact_trips_001.csv", TRIPS)
    results = ingest.run_loads(wh, RUN, USER, [1])
    rows = {r.trip_id: r for r in results[0].rows.collect()}
    assert set(rows) == {"T1", "T2", "T8"}
    t2 = rows["T2"]
    assert t2.date == dt.date(2025, 12, 2) and t2.city_id == " MX01 " and t2.distance_travelled_km == 5
    assert t2.passenger_rating is None
    assert rows["T8"].passenger_type is None
    log = log_by_file(results)["trips/fact_trips_001.csv"]
    assert (log["status"], log["row_parsed"], log["row_count"], log["error_count"]) == ("PARTIALLY_LOADED", 8, 3, 5)
    assert log["first_error_line_number"] == 4 and log["first_error_col_name"] == "distance_travelled_km"
    assert log["target_table_name"] == "FACT_TRIPS" and log["created_by"] == USER
    assert log["last_load_time"] == RUN


def test_header_format_quotes_trim_and_repair(spark, wh):
    write_file(wh.stage_root, "dim_city/dim_city_202512.csv", CITIES)
    results = ingest.run_loads(wh, RUN, USER, [2])
    rows = {r.city_id: r for r in results[0].rows.collect()}
    assert rows["MX01"].city_name == 'North, "Old" Quay'
    assert rows["MX02"].city_name == "Plain Town"
    assert rows["MX03"].city_name == "Caf�e Ridge"
    assert rows["MX01"].file_row_num == 1 and rows["MX01"].source_file == "dim_city/dim_city_202512.csv"
    assert rows["MX01"].load_timestamp == RUN
    log = log_by_file(results)["dim_city/dim_city_202512.csv"]
    assert (log["status"], log["row_count"], log["error_count"], log["first_error_line_number"]) == (
        "PARTIALLY_LOADED", 3, 1, 5,
    )


def test_header_only_and_all_bad_files(spark, wh):
    write_file(wh.stage_root, "repeat_trips/dim_repeat_trip_distribution_x.csv", [b"month,city_id,trip_count,repeat_passenger_count"])
    write_file(wh.stage_root, "targets/monthly_target_trips_fix.csv", [b"month,city_id,total_target_trips", b"Dec-2025,MX01,3", b"2025-12-01,MX01,n/a"])
    results = ingest.run_loads(wh, RUN, USER, [3, 4])
    log = log_by_file(results)
    assert (log["repeat_trips/dim_repeat_trip_distribution_x.csv"]["status"], log["repeat_trips/dim_repeat_trip_distribution_x.csv"]["row_parsed"]) == ("LOADED", 0)
    bad = log["targets/monthly_target_trips_fix.csv"]
    assert (bad["status"], bad["row_count"], bad["error_count"], bad["first_error_line_number"]) == ("LOAD_FAILED", 0, 2, 2)
    assert bad["first_error_col_name"] == "month"


def test_discovery_rules_and_rerun(spark, wh):
    write_file(wh.stage_root, "trips/fact_trips_a.csv", TRIPS[:2])
    write_file(wh.stage_root, "trips/other.csv", TRIPS[:2])
    write_file(wh.stage_root, "trips/sub/fact_trips_b.csv", TRIPS[:2])
    write_file(wh.stage_root, "trips_legacy/trips_1.txt", TRIPS[:2])
    write_file(wh.stage_root, "calendar/readme.txt", [b"x"])
    plan = ingest.plan_loads(wh)
    assert [(r["metadata_id"], files) for r, files in plan] == [(1, ["trips/fact_trips_a.csv"])]
    ingest.run_loads(wh, RUN, USER)
    assert ingest.plan_loads(wh) == []
    assert ingest.run_loads(wh, RUN, USER) == []
    assert wh.read("bronze", "fact_trips").count() == 1


def test_lines_with_very_many_quotes(spark, wh):
    rows = [*CITIES[:2], b",".join([b'"a,b"'] * 20_000), b'"' * 30_001 + b",MX04", CITIES[2]]
    write_file(wh.stage_root, "dim_city/dim_city_202601.csv", rows)
    results = ingest.run_loads(wh, RUN, USER, [2])
    assert sorted(r.city_id for r in results[0].rows.collect() if r.city_id in ("MX01", "MX02")) == ["MX01", "MX02"]
    log = log_by_file(results)["dim_city/dim_city_202601.csv"]
    assert log["row_parsed"] == 4 and log["first_error_message"] == "expected 2 fields, found 20000"


def test_commas_outside_quotes_separate_fields(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choice('a ",') for _ in range(rng.randrange(14))) for _ in range(3000)]
    found = spark.createDataFrame([(x,) for x in lines], "line string").select("line", split_quoted(F.col("line")))
    for line, fields in found.collect():
        cuts = [-1, *(i for i, c in enumerate(line) if c == "," and line[i:].count('"') % 2 == 0), len(line)]
        parts = [line[a + 1 : b].strip(" ") for a, b in zip(cuts, cuts[1:])]
        parts = [p[1:-1].replace('""', '"').strip(" ") if len(p) > 1 and p[0] == p[-1] == '"' else p for p in parts]
        assert fields == [p or None for p in parts], line


CALENDAR = b"date,start_of_month,month_name,day_type"


def day(date, kind=b"Weekday"):
    return b",".join([date, date[:8] + b"01", b"January", kind])


def test_calendar_days_load_once(spark, wh):
    write_file(wh.stage_root, "calendar/dim_date_a.csv", [CALENDAR, day(b"2026-01-01"), day(b"2026-01-02")])
    ingest.run_loads(wh, RUN, USER, [6])
    again = [day(b"2026-01-02"), day(b"2026-01-03"), b" 2026-01-03 ,2026-01-01,January,Weekday", day(b"2026-01-04", b""), day(b"2026-01-04"), day(b"2026-02-30")]
    write_file(wh.stage_root, "calendar/dim_date_c.csv", [CALENDAR, *again])
    write_file(wh.stage_root, "calendar/dim_date_b.csv", [CALENDAR, day(b"2026-01-04", b"Weekend")])
    log = log_by_file(ingest.run_loads(wh, RUN, USER, [6]))
    assert log["calendar/dim_date_b.csv"]["row_count"] == 1
    assert (log["calendar/dim_date_c.csv"]["row_count"], log["calendar/dim_date_c.csv"]["error_count"]) == (1, 5)
    days = wh.read("bronze", "dim_date").collect()
    assert sorted((r.date.day, r.day_type) for r in days) == [(1, "Weekday"), (2, "Weekday"), (3, "Weekday"), (4, "Weekend")]
    rejected = wh.read("audit", "rejected_lines").where("file_path like '%_c.csv'").collect()
    assert sorted((r.line_no, r.reason, r.column_name) for r in rejected) == [
        (2, "repeated", "date"), (4, "repeated", "date"), (5, "value", "day_type"), (6, "repeated", "date"), (7, "value", "date"),
    ]


def test_stopped_calendar_load_adds_no_day_twice(spark, wh):
    ctl = wh.read("audit", "file_control").where("metadata_id = 6").collect()[0]
    write_file(wh.stage_root, "calendar/dim_date_b.csv", [CALENDAR, day(b"2026-01-01")])
    lines = read_stage_lines(spark, wh.stage_root, ["calendar/dim_date_b.csv"])
    ingest._store_rows(wh, ctl, ["calendar/dim_date_b.csv"], lines, RUN, USER)
    # The run stopped before its log write, and a file with a smaller name landed meanwhile.
    write_file(wh.stage_root, "calendar/dim_date_a.csv", [CALENDAR, day(b"2026-01-01"), day(b"2026-01-02")])
    log = log_by_file(ingest.run_loads(wh, RUN, USER, [6]))
    assert {f[-5]: r["row_count"] for f, r in log.items()} == {"a": 1, "b": 1}
    assert sorted(r.date.day for r in wh.read("bronze", "dim_date").collect()) == [1, 2]


def test_path_that_lands_again_stays_on_the_stage(spark, wh):
    write_file(wh.stage_root, "trips/fact_trips_a.csv", TRIPS[:2])
    ingest.run_loads(wh, RUN, USER)
    ingest.archive_processed(wh)
    again = write_file(wh.stage_root, "trips/fact_trips_a.csv", TRIPS[:3])
    assert ingest.run_loads(wh, RUN, USER) == []
    assert ingest.archive_processed(wh).count() == 0 and os.path.exists(again)


def test_line_numbers_across_many_splits(spark, wh):
    lines = [b"month,city_id,trip_count,repeat_passenger_count"] + [
        f"2025-12-01,C{i:06d},2-Trips,{i}".encode() for i in range(1, 30001)
    ]
    write_file(wh.stage_root, "repeat_trips/dim_repeat_trip_distribution_big.csv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        numbered = read_stage_lines(spark, wh.stage_root, ["repeat_trips/dim_repeat_trip_distribution_big.csv"])
        assert numbered.rdd.getNumPartitions() > 5
        results = ingest.run_loads(wh, RUN, USER, [3])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    bad = results[0].rows.where(F.col("repeat_passenger_count").cast("bigint") != F.col("file_row_num")).count()
    assert bad == 0 and results[0].rows.count() == 30000


def test_archive_moves_processed_files_once(spark, wh):
    src = write_file(wh.stage_root, "trips/fact_trips_a.csv", TRIPS)
    content = open(src, "rb").read()
    write_file(wh.stage_root, "trips_legacy/trips_1.txt", TRIPS[:2])
    results = ingest.run_loads(wh, RUN, USER)
    moved = ingest.archive_processed(wh).collect()
    assert [(r.metadata_id, r.file_path, r.archive_path) for r in moved] == [
        (1, "trips/fact_trips_a.csv", "archive/trips/fact_trips_a.csv")
    ]
    assert not os.path.exists(src)
    assert open(os.path.join(wh.stage_root, "archive/trips/fact_trips_a.csv"), "rb").read() == content
    assert os.path.exists(os.path.join(wh.stage_root, "trips_legacy/trips_1.txt"))
    again = ingest.run_loads(wh, RUN, USER)
    assert again == [] and ingest.archive_processed(wh).count() == 0


def test_file_stream_loads_each_file_once(spark, wh):
    ctl = wh.read("audit", "file_control").where("metadata_id = 1").collect()[0]
    ckpt = wh.checkpoint_path("trip-stream")
    write_file(wh.stage_root, "trips/fact_trips_1.csv", TRIPS[:3], mtime=1_700_000_000)
    write_file(wh.stage_root, "trips/fact_trips_2.csv", [TRIPS[0], TRIPS[8]], mtime=1_700_000_100)
    file_load.run_file_load_stream(wh, ctl, RUN, USER, checkpoint=ckpt, max_files_per_trigger=1)
    assert sorted(r.trip_id for r in wh.read("bronze", "fact_trips").collect()) == ["T1", "T2", "T8"]
    # A restart after catching up adds nothing; a later file is loaded next time.
    file_load.run_file_load_stream(wh, ctl, RUN, USER, checkpoint=ckpt)
    assert wh.read("bronze", "fact_trips").count() == 3
    write_file(wh.stage_root, "trips/fact_trips_3.csv", [TRIPS[0], TRIPS[1].replace(b"T1", b"T9")], mtime=1_700_000_200)
    file_load.run_file_load_stream(wh, ctl, RUN, USER, checkpoint=ckpt)
    assert sorted(r.trip_id for r in wh.read("bronze", "fact_trips").collect()) == ["T1", "T2", "T8", "T9"]
    logged = sorted(r.file_name for r in wh.read("audit", "load_log").collect())
    assert logged == ["trips/fact_trips_1.csv", "trips/fact_trips_2.csv", "trips/fact_trips_3.csv"]
    # A fresh checkpoint skips files the log already lists.
    file_load.run_file_load_stream(wh, ctl, RUN, USER, checkpoint=wh.checkpoint_path("fresh"))
    assert wh.read("bronze", "fact_trips").count() == 4


def test_replayed_load_replaces_its_rows(spark, wh):
    write_file(wh.stage_root, "trips/fact_trips_a.csv", TRIPS)
    ctl = wh.read("audit", "file_control").where("metadata_id = 1").collect()[0]
    ingest.load_files(wh, ctl, ["trips/fact_trips_a.csv"], RUN, USER)
    ingest.load_files(wh, ctl, ["trips/fact_trips_a.csv"], RUN, USER)
    assert wh.read("bronze", "fact_trips").count() == 3
    assert wh.read("audit", "load_log").count() == 1


def test_rows_stored_without_a_log_row_are_reloaded_once(spark, wh):
    write_file(wh.stage_root, "dim_city/dim_city_202512.csv", CITIES)
    ctl = wh.read("audit", "file_control").where("metadata_id = 2").collect()[0]
    lines = read_stage_lines(spark, wh.stage_root, ["dim_city/dim_city_202512.csv"])
    # Rows stored, then the run stops before its log write.
    ingest._store_rows(wh, ctl, ["dim_city/dim_city_202512.csv"], lines, RUN, USER)[0].count()
    assert wh.read("bronze", "dim_city").count() == 3 and wh.read("audit", "load_log").count() == 0
    plan = ingest.plan_loads(wh)
    assert [files for _, files in plan] == [["dim_city/dim_city_202512.csv"]]
    ingest.run_loads(wh, RUN, USER)
    assert wh.read("bronze", "dim_city").count() == 3
    assert wh.read("audit", "load_log").count() == 1
    assert ingest.plan_loads(wh) == []


def test_each_line_is_parsed_once(wh, spark, monkeypatch):
    write_file(wh.stage_root, "trips/fact_trips_202512.csv", TRIPS)
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(line_no):
        parsed.add(1)
        return line_no

    parse = ingest.parse_lines
    monkeypatch.setattr(ingest, "parse_lines", lambda *given: parse(*given).withColumn("line_no", counted("line_no")))
    ingest.run_loads(wh, RUN, USER)
    assert parsed.value == len(TRIPS)
