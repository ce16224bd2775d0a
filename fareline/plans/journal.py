"""A journal of the finished steps of long jobs, so that a stopped run resumes.

``audit/job_journal`` gets one row when a run starts and one after each of its
steps. Steps must be safe to repeat: the one that was under way when a run
stopped is done again, with the run's own time and user.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Row
from pyspark.sql import functions as F

from fareline.schemas import JOB_JOURNAL_SCHEMA
from fareline.warehouse import KEY_COLUMN, Warehouse

STARTED, FINISHED = "started", "finished"


def runs(wh: Warehouse, job: str) -> list[tuple[Row, set[str]]]:
    """Each run of a job, oldest first, with the steps it has done."""
    steps: dict[int, tuple[Row, set[str]]] = {}
    for row in wh.read("audit", "job_journal").where(F.col("job") == job).orderBy("run").collect():
        steps.setdefault(row.run, (row, set()))[1].add(row.step)
    return list(steps.values())


def _record(wh: Warehouse, run: Row, step: str) -> Row:
    row = Row(**run.asDict() | {"step": step})
    entry = wh.spark.createDataFrame([tuple(row[c] for c in JOB_JOURNAL_SCHEMA.fieldNames())], JOB_JOURNAL_SCHEMA)
    wh.append_keyed("audit", "job_journal", entry.withColumn(KEY_COLUMN, F.concat_ws("-", "job", "run", "step")))
    return row


def run_steps(
    wh: Warehouse, job: str, steps: dict[str, Callable[[Row], object]], needed: Callable[[], bool], run_time: dt.datetime, user: str
) -> list[Row]:
    """Finishes a stopped run of ``job``, then starts a new one if it is ``needed``; returns the runs it finished."""
    done = runs(wh, job)
    pending = [run for run, found in done if FINISHED not in found]
    finished = []
    for resumed in (True, False):
        if resumed and not pending or not resumed and not needed():
            continue
        run = pending[0] if resumed else _record(wh, Row(job=job, run=len(done) + 1, step=STARTED, run_time=run_time, created_by=user), STARTED)
        already = done[-1][1] if resumed else set()
        for name, step in steps.items():
            if name not in already:
                step(run)
                _record(wh, run, name)
        finished.append(_record(wh, run, FINISHED))
    return finished
