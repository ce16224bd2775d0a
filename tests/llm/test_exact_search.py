import math

import numpy as np
import pytest

from fareline.llm import exact_search
from fareline.llm.exact_search import top_matches


def brute_force(rows, k):
    def whole(vector):
        if vector is None or any(x is None or not math.isfinite(x) for x in vector):
            return None
        return [math.floor(256 * x) for x in vector]

    vectors = [(vec_id, whole(vector)) for vec_id, vector in rows]
    out = []
    for i, (query_id, query) in enumerate(vectors):
        if query is None or query_id is None or query_id % 50:
            continue
        found = []
        for j, (vec_id, other) in enumerate(vectors):
            if i != j and other is not None and len(other) == len(query):
                score = sum(a * b for a, b in zip(query, other, strict=True))
                score = max(-(2**63) + 1, min(2**63 - 1, score))
                found.append((-score, vec_id is None, vec_id))
        out += [(query_id, rank + 1, vec_id, -lost) for rank, (lost, _, vec_id) in enumerate(sorted(found)[:k])]
    return out


def made_up_rows():
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=24)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(150)]
    rows += [(50, rows[3][1]), (50, rows[3][1]), (None, rows[50][1]), (2000, None), (2001, [None] * 24), (2050, [float("nan")] * 24)]
    rows += [(2100, [float("inf")] * 24), (2150, []), (2151, []), (2200, [1.0, 2.0]), (2250, [0.0] * 24)]
    rows += [(3000, [1e300, 1.0, 1.0]), (3001, [2.0, -1e300, 3.0]), (3002, [3e10, 5e9, 7.0]), (3050, [4e7, 1.0, 3.0])]
    return rows


@pytest.mark.parametrize(("block", "shard", "k"), [(1 << 15, 1 << 14, 5), (4, 20, 5), (3, 50, 1000)])
def test_matches_brute_force(spark, monkeypatch, block, shard, k):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(exact_search, "SHARD_ROWS", shard)
    monkeypatch.setattr(exact_search, "MERGED", 3)
    rows = made_up_rows()
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, row int, block int").repartition(3)
    got = top_matches(table, "vec_id % 50 = 0", k).collect()

    def plain(found):
        return sorted((q, r, -1 if v is None else v, s) for q, r, v, s in found)

    assert plain(got) == plain(brute_force(rows, k))


def test_without_rows_or_queries(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    assert top_matches(table, "vec_id = 50").count() == 0
    assert top_matches(table.limit(0), "true").count() == 0
    assert [tuple(r) for r in top_matches(table, "vec_id = 1").collect()] == [(1, 1, 2, 256 * 512)]
