"""The whole pipeline on made-up documents, with the case that each stage is there for."""

import random

import numpy as np

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n))
    junk = lambda: "$# " * 100
    item, passage, copied = prose(14), prose(60), prose(80)
    rows = [(i, prose(50) if i % 2 else junk()) for i in range(100)]
    rows += [(200, copied), (201, copied + " end"), (None, copied)]
    rows += [(300, f"{prose(40)} {passage}"), (301, f"{prose(41)} {passage}")]
    rows += [(400, f"{prose(30)} {item} {prose(30)}"), (None, f"{prose(30)} {item} {prose(30)}"), (400, prose(70))]
    docs = spark.createDataFrame(
        [(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = sorted(r.doc_id for r in packed if r.piece == 0)
    assert kept == [*range(1, 100, 2), 200, 300, 301, 400]
    lengths = {r.doc_id: r.length for r in packed}
    assert lengths[301] < 0.6 * lengths[300]
    _, places = np.unique([r.sequence_id for r in packed], return_inverse=True)
    assert np.bincount(places, [r.length for r in packed]).max() <= 1024


def test_stages_pass_an_empty_table_on(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
