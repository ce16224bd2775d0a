import numpy as np
import pytest

from fareline.llm.quality import HALF, ByteNetwork, fit, score_quality, train
from tests.conftest import data_dir


def test_held_out_documents_are_told_apart(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    rows = score_quality(docs, train(docs, labels)).where("held_out").join(labels, "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert len(bad) > 50 and len(good) > 300
    assert (good[:, None] > bad[None, :]).mean() > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


@pytest.mark.parametrize("size", [0, 1, 3, HALF, HALF + 1, 5 * HALF, 300 * HALF + 7])
def test_score_covers_the_whole_text(size):
    net, rng = ByteNetwork(), np.random.default_rng(size)
    data = rng.integers(1, 256, size, dtype=np.uint8)
    padded = np.concatenate([data, np.zeros(net.tables.shape[0], np.uint8)])
    places = range(max(1, size))
    response = np.array([sum(t[padded[p + k]] for k, t in enumerate(net.tables)) for p in places])
    halves = [response[i : i + HALF].max(axis=0) for i in range(0, len(response), HALF)]
    chunks = [np.maximum(a, b) for a, b in zip(halves, halves[1:], strict=False)] or halves
    want = net.probability(np.maximum(chunks, 0).mean(axis=0))
    got = net.score(np.concatenate([data, data]), np.array([0, size, 2 * size]))
    assert np.allclose(got, want, atol=1e-5)


def test_odd_inputs(docs_of):
    net = fit([], [])
    assert score_quality(docs_of([]), net).count() == 0
    rows = score_quality(docs_of([(1, None, 0.5), (1, "", 0.5), (None, "x", 0.5)], ", score double"), net).collect()
    assert [r.score for r in rows] == [0.5] * 3 and not rows[2].held_out
    one_kind = fit(["a"] * 9, [1] * 9)
    assert one_kind.score(np.zeros(0, np.uint8), np.array([0, 0]))[0] == pytest.approx(0.95)


def test_training_reads_whole_texts():
    # Made-up texts: the bad ones differ from the good ones in one late passage.
    rng = np.random.default_rng(3)
    prose = lambda n: " ".join(rng.choice(["tree", "river", "stone", "cloud", "field"], n))
    texts = [prose(1000) + (" $$$###$$$###" * 40 if i % 2 else "") for i in range(300)]
    net = fit(texts[:200], [1 - i % 2 for i in range(200)])
    score = lambda text: net.score(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))[0]
    assert all((score(text) > 0.5) == (i % 2 == 0) for i, text in enumerate(texts[200:]))


def test_texts_beyond_the_byte_limit_are_left_out(spark, docs_of):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    docs = docs_of([(i, "ab" * 10 if i % 2 else "cd" * 1000) for i in range(40)])
    assert not train(docs, labels, max_bytes=1000).out.any()
    assert train(docs, labels).out.any()
