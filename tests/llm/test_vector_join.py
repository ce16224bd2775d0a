import numpy as np

from fareline.llm import vector_join
from fareline.llm.vector_join import near_vectors


def brute_force(rows):
    good = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    linked = np.zeros((len(rows), len(rows)), bool)
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if good[i] and good[j] and len(a) == len(b):
                linked[i, j] = linked[j, i] = np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
    label = [r[0] for r in rows]
    for _ in rows:
        label = [min([label[i], *(label[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(rows))]
    return sorted((r[0], int(n), x, r[0] == x) for r, n, x in zip(rows, linked.sum(axis=1), label, strict=True))


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "CHUNK", 16)
    rng = np.random.default_rng(1)
    vectors = []
    for size in (1, 2, 5, 60):
        centre = rng.normal(size=32)
        vectors += [centre + rng.normal(size=32) * 0.12 for _ in range(size)]
    vectors += list(rng.normal(size=(60, 32)))
    rows = [[float(x) for x in v] for v in vectors]
    rows += [rows[4]] * 4 + [[2 * x for x in rows[5]], None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    rows += [[float("inf")] + [1.0] * 31]
    rows = list(enumerate(rows))
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, node int")
    got = sorted(tuple(r) for r in near_vectors(table).collect())
    want = brute_force(rows)
    assert sum(n for _, n, _, _ in got) >= 0.98 * sum(n for _, n, _, _ in want)
    assert all(g[1] <= w[1] for g, w in zip(got, want, strict=True))
    assert [g[2:] for g in got] == [w[2:] for w in want]
    assert near_vectors(table.limit(0)).count() == 0
