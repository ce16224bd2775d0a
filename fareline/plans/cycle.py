"""The monthly cycle: load what has landed, archive it, refresh silver, replace the marts.

The first cycle of a warehouse builds silver and the trip rollup in full. Later
ones carry only the newly loaded trip files into both, and rebuild the small
tables and the marts, which read trips through the rollup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fareline.operators.diagnostics import CHECKED_TEXT, is_unreadable
from fareline.plans import ingest, journal, layers
from fareline.schemas import BRONZE_TABLES
from fareline.warehouse import Warehouse

JOB = "monthly_refresh"


def monthly_refresh(wh: Warehouse, run_time: dt.datetime, user: str) -> DataFrame:
    """Runs one cycle and returns the stored executive mart.

    A stopped cycle is finished first, from the step where it stopped. Without
    new files nothing changes. Rows that the marts can't read as dates or
    numbers are left out of them and kept in ``audit/quarantined_<table>``.
    """
    steps = {
        "load": lambda run: ingest.run_loads(wh, run.run_time, run.created_by),
        "archive": lambda run: ingest.archive_processed(wh),
        "silver": lambda run: _refresh_silver(wh, _new_trip_partitions(wh, run)),
        "gold": lambda run: _refresh_gold(wh, _new_trip_partitions(wh, run)),
    }
    journal.run_steps(wh, JOB, steps, lambda: bool(ingest.plan_loads(wh)), run_time, user)
    return layers.read_mart(wh, "executive_mart")


def _new_trip_partitions(wh: Warehouse, run: Row) -> list[str] | None:
    """Partitions of the trip files that a cycle loaded, or None in the first cycle."""
    if run.run == 1:
        return None
    log = wh.read("audit", "load_log").where((F.lower("target_table_name") == "fact_trips") & (F.col("last_load_time") == F.lit(run.run_time)))
    return ingest.file_keys([r.file_name for r in log.select("file_name").distinct().collect()])


def _refresh_silver(wh: Warehouse, trip_partitions: list[str] | None) -> None:
    if trip_partitions is None:
        layers.refresh_silver(wh)
        return
    layers.append_silver_trips(wh, trip_partitions)
    layers.refresh_silver(wh, tuple(t for t in BRONZE_TABLES if t != "fact_trips"))


def _refresh_gold(wh: Warehouse, trip_partitions: list[str] | None) -> None:
    tables = layers.silver_inputs(wh)
    for name in CHECKED_TEXT:
        wh.overwrite("audit", f"quarantined_{name}", tables[name].where(is_unreadable(name)))
        tables[name] = tables[name].where(~is_unreadable(name))
    if trip_partitions is None:
        layers.store_trip_rollup(wh)
    else:
        layers.add_to_trip_rollup(wh, trip_partitions)
    layers.build_marts(wh, tables)
