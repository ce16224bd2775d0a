"""The smallest sets of columns that identify the rows of a table.

Sets are tried by size, and a set that contains a key is never tried. Two cheap
tests come before a count over the whole table, and both only drop sets that
cannot be keys: rows of a small sample that agree in a set disprove it, and so do
columns with too few distinct values between them. What is left is counted
exactly, all tables in one job per size, each count reading only its own columns.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
KEY_SCHEMA = "table_name string, key_columns array<string>, has_nulls boolean, repeated_rows bigint"

ColumnSet = tuple[str, ...]


def _distinct_counts(tables: Mapping[str, DataFrame], wanted: Iterable[tuple[str, ColumnSet]]) -> dict[tuple[str, ColumnSet], int]:
    """Distinct rows of each wanted table and column set, NULL being a value like any other."""
    wanted = list(wanted)
    if not wanted:
        return {}
    counts = [
        tables[table].select(*[F.col(f"`{c}`") for c in columns]).distinct().agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        for i, (table, columns) in enumerate(wanted)
    ]
    return {wanted[r.i]: r.n for r in functools.reduce(DataFrame.unionByName, counts).collect()}


def _row_counts(df: DataFrame) -> tuple[int, set[str]]:
    """All rows of a table, and its columns that hold a NULL."""
    nulls = [F.coalesce(F.bool_or(F.col(f"`{c}`").isNull()), F.lit(False)) for c in df.columns]
    rows, has_null = df.agg(F.count(F.lit(1)), F.array(*nulls)).first()
    return rows, {c for c, found in zip(df.columns, has_null, strict=True) if found}


def candidate_keys(tables: Mapping[str, DataFrame], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per table and key, with ``has_nulls`` and the table's ``repeated_rows``.

    Rows that are equal in every column count as one, and NULL equals NULL. In a
    table with fewer than two different rows every column is a key.
    ``sample_rows`` changes the running time only, never the result.
    """
    spark = next(iter(tables.values())).sparkSession
    samples = {t: {tuple(r) for r in df.limit(sample_rows).collect()} for t, df in tables.items()}
    whole = {t: tuple(df.columns) for t, df in tables.items()}
    singles = {(t, (c,)) for t, columns in whole.items() for c in columns}
    counts = _distinct_counts(tables, sorted(singles | set(whole.items())))
    keys: dict[str, list[ColumnSet]] = {t: [] for t in tables}

    def possible(table: str, columns: ColumnSet) -> bool:
        if any(set(key) <= set(columns) for key in keys[table]):
            return False
        if math.prod(counts[table, (c,)] for c in columns) < counts[table, whole[table]]:
            return False
        places = [whole[table].index(c) for c in columns]
        return len({tuple(row[p] for p in places) for row in samples[table]}) == len(samples[table])

    for size in range(1, max(map(len, whole.values())) + 1):
        tried = [(t, s) for t, columns in whole.items() for s in combinations(columns, size) if possible(t, s)]
        counts |= _distinct_counts(tables, [c for c in tried if c not in counts])
        for table, columns in tried:
            if counts[table, columns] == counts[table, whole[table]]:
                keys[table].append(columns)

    found = []
    for table, df in tables.items():
        rows, null_columns = _row_counts(df)
        repeated = rows - counts[table, whole[table]]
        found += [(table, list(key), not null_columns.isdisjoint(key), repeated) for key in keys[table]]
    return spark.createDataFrame(found, KEY_SCHEMA)
