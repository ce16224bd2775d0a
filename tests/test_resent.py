"""Withdrawing files that were loaded twice; all rows here are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareline.operators.diagnostics import conflicting_city_names
from fareline.plans import ingest, journal, resent
from fareline.schemas import BRONZE_SCHEMAS
from fareline.warehouse import Warehouse

FIRST, LATER = dt.datetime(2025, 1, 15), dt.datetime(2025, 2, 15)
FILES = {
    "a.csv": (FIRST, [("C1", "One"), ("C2", None)]),
    "b_resent.csv": (LATER, [("C1", "One"), ("C2", None)]),
    "a_again.csv": (FIRST, [("C1", "One"), ("C2", None)]),
    "nulls_elsewhere.csv": (LATER, [("C1", "One"), (None, "C2")]),
    "other_order.csv": (LATER, [("C2", None), ("C1", "One")]),
    "more.csv": (LATER, [("C1", "One"), ("C2", None), ("C3", "Three")]),
    "more_resent.csv": (LATER, [("C1", "One"), ("C2", None), ("C3", "Three")]),
    "part.csv": (LATER, [("C1", "One")]),
}
COPIES = [("a_again.csv", "a.csv", 2), ("b_resent.csv", "a.csv", 2), ("more_resent.csv", "more.csv", 3)]


def city_rows(spark):
    rows = [(*line, name, n, at) for name, (at, lines) in FILES.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame([*rows, ("C9", "no file", None, 1, FIRST), ("C9", "no file", None, 1, FIRST)], BRONZE_SCHEMAS["dim_city"])


@pytest.mark.parametrize("hashed", [True, False])
def test_only_equal_files_are_copies(spark, monkeypatch, hashed):
    if not hashed:
        # Every line has the same hash, so files of equal length share a fingerprint.
        monkeypatch.setattr(resent, "line_hash", lambda columns: F.col("file_row_num"))
    assert sorted(tuple(r) for r in resent.resent_files(city_rows(spark)).collect()) == COPIES
    assert resent.resent_files(city_rows(spark).limit(0)).count() == 0


def test_withdrawn_rows_leave_bronze_for_good(spark, tmp_path):
    for name, schema in BRONZE_SCHEMAS.items():
        table = city_rows(spark) if name == "dim_city" else spark.createDataFrame([], schema)
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    wh = Warehouse.over_tables(spark, str(tmp_path), "resent-test")
    found = resent.withdraw_resent_files(wh, LATER, "tester").collect()
    assert sorted(tuple(r) for r in found) == [("dim_city", *c) for c in COPIES]
    left = {r.source_file for r in wh.read("bronze", "dim_city").collect()}
    assert left == {None, *FILES} - {c[0] for c in COPIES}
    assert wh.read("silver", "dim_city").count() == wh.read("bronze", "dim_city").count() == 12
    assert conflicting_city_names(wh.read("silver", "dim_city")).count() == 0
    assert {c[0] for c in COPIES} <= {r.file_path for r in ingest.loaded_files(wh).collect()}
    assert len(resent.withdraw_resent_files(wh, LATER, "tester").collect()) == 3
    assert len(journal.runs(wh, resent.JOB)) == 1
