"""Candidate keys against a test of every set of columns."""

from itertools import combinations

import pytest

from fareline import jobs
from fareline.operators.candidate_keys import candidate_keys


def every_key(columns, rows):
    distinct, keys = set(rows), []
    for size in range(1, len(columns) + 1):
        for places in combinations(range(len(columns)), size):
            if any(set(k) <= set(places) for k in keys):
                continue
            if len({tuple(r[p] for p in places) for r in distinct}) == len(distinct):
                keys.append(places)
    return {
        (tuple(columns[p] for p in k), any(r[p] is None for r in rows for p in k), len(rows) - len(distinct)) for k in keys
    }


def check(tables, **options):
    got = {}
    for r in candidate_keys(tables, **options).collect():
        got.setdefault(r.table_name, []).append((tuple(r.key_columns), r.has_nulls, r.repeated_rows))
    for name, df in tables.items():
        assert len(got[name]) == len(set(got[name]))
        assert set(got[name]) == every_key(df.columns, [tuple(r) for r in df.collect()]), name


@pytest.mark.parametrize("sample_rows", [0, 3, 1000])
def test_small_tables(spark, sample_rows):
    rows = [(1, "a", None, 2**53), (1, "b", None, 2**53 + 1), (2, "a", 1, 2**53), (2, "a ", 1, 2**53), (2, "a ", 1, 2**53)]
    schema = "x int, y string, z int, big bigint"
    pairs = [(a, b, a ^ b) for a in range(4) for b in range(4)]
    tables = {
        "mixed": spark.createDataFrame(rows, schema),
        "empty": spark.createDataFrame([], schema),
        "one": spark.createDataFrame([(None, None, None, None)] * 3, schema),
        "pairs": spark.createDataFrame(pairs, "a int, b int, c int"),
    }
    check(tables, sample_rows=sample_rows)


def test_bronze_tables(spark, odd):
    check(jobs.bronze_tables(spark, odd), sample_rows=1000)
