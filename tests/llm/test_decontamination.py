import random

from pyspark.sql import functions as F

from fareline.llm import decontamination
from fareline.llm.decontamination import (
    _windows,
    find_leaks,
    fingerprinted,
    hamming_blocks,
    plain_shingles,
    without_leaks,
    word_array,
)


def brute_force(docs, items):
    found = {}
    shingles = lambda w: [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    bag = lambda s: {(x, s[: i + 1].count(x)) for i, x in enumerate(s)}
    for doc, text in docs:
        words = (text or "").lower().split()
        for item, passage in items:
            wanted = bag(shingles((passage or "").lower().split()))
            n = len((passage or "").split())
            for start in range(max(1, len(words) - n + 1)) if wanted else ():
                window = bag(shingles(words[start : start + n]))
                score = len(window & wanted) / len(window | wanted)
                if score >= 0.8:
                    found[doc, item] = max(score, found.get((doc, item), 0))
    return found


def test_matches_brute_force(spark, docs_of):
    rng = random.Random(8)
    prose = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(n)]
    passages = [prose(n) for n in (5, 9, 14, 20, 30, 45, 45)] + [["one", "two", "three"], []]
    docs = []
    for _ in range(300):
        leak = list(rng.choice(passages[:7]))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(leak))
            leak[at : at + rng.randrange(2)] = prose(rng.randrange(2))
        docs.append(prose(rng.randrange(40)) + leak[rng.randrange(3) :] + prose(rng.randrange(40)))
    docs += [prose(50) + p[at:] + p[:at] + prose(50) for p in passages[5:7] for at in range(1, len(p), 3)]
    docs = [(i, " ".join(w).title() if i % 2 else "\n".join(w)) for i, w in enumerate(docs)] + [(900, None), (901, "")]
    items = [(i, " ".join(w)) for i, w in enumerate(passages)] + [(99, None)]
    want = brute_force(docs, items)
    assert len(want) > 50
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs_of(docs), table).collect()}
    assert got == want


def test_fingerprints_within_the_radius_agree_on_a_block(spark):
    codes = spark.range(200).select(F.xxhash64("id").alias("a"), F.rand(3).alias("r"))
    flips = F.aggregate(
        F.transform(F.sequence(F.lit(0), F.lit(23)), lambda i: F.pmod(F.xxhash64("a", i), F.lit(64)).cast("int")),
        F.lit(0).cast("long"),
        lambda x, b: x.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b)),
    )
    near = codes.select(hamming_blocks(F.col("a")).alias("x"), hamming_blocks(F.col("a").bitwiseXOR(flips)).alias("y"))
    assert near.where(F.size(F.array_intersect("x", "y")) == 0).count() == 0


def test_simhash_takes_the_majority_and_empty_tables_work(spark, docs_of):
    row = fingerprinted(docs_of([(1, "a b c d e f g h")]).select(plain_shingles(word_array("text")).alias("w")), "w", "").first()
    bits = [sum(x >> b & 1 for x in row.shingles) > len(row.shingles) / 2 for b in range(64)]
    assert [bool(row.code >> b & 1) for b in range(64)] == bits
    empty = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs_of([]), empty).count() == 0


def test_large_benchmarks_shuffle_texts_without_their_word_arrays(spark, docs_of, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(decontamination, "stored", lambda df, name: df)
    item = "a b c d e f g h"
    items = spark.createDataFrame([(item.split(), 8)], "item array<string>, n int")
    items = items.select("n", plain_shingles(F.col("item")).alias("plain"), F.lit(7).cast("long").alias("passage"))
    windows = spark.createDataFrame([(item,)], "text string").select(plain_shingles(word_array("text"))).first()
    found = _windows(docs_of([(1, f"x y {item} z"), (None, item), (3, "a b c d e")]), items, 0.8)
    shuffled = [
        line for line in found._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        ).split("\n\n") if "Exchange" in line.split("\n")[0]
    ]
    assert shuffled and not any("words" in part for part in shuffled)
    rows = {(r.doc_id, tuple(r.passages), tuple(r.plain)) for r in found.collect()}
    assert rows == {(1, (7,), tuple(windows[0])), (None, (7,), tuple(windows[0]))}


def test_short_items_are_exact_runs_and_marked(spark, docs_of):
    table = spark.createDataFrame([(1, "The  Red fox"), (2, "red fox"), (3, " \n"), (4, "fox the"), (5, None)], "item_id long, text string")
    docs = [(1, "see the red\nFOX run"), (1, "see the red\nFOX run"), (2, "the red foxes"), (None, "Red fox"), (4, "")]
    got = {tuple(r) for r in find_leaks(docs_of(docs), table).collect()}
    assert got == {(1, 1, 1.0, True), (1, 2, 1.0, True), (None, 2, 1.0, True)}


def test_items_with_a_common_phrase_are_compared_only_where_they_may_match(spark, docs_of):
    phrase = "which of the following words comes right after"
    items = [(i, f"{phrase} a{i} b{i} c{i} d{i} e{i} f{i} g{i} h{i}") for i in range(300)]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = [(i, f"x y {items[i][1]} z") for i in range(20)] + [(50, f"{phrase} something else entirely , as we all know by now")]
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs_of(docs), table).collect()} == {(i, i) for i in range(20)}
    words = table.select("item_id", word_array("text").alias("item"), F.xxhash64("text").alias("passage"))
    table = words.select("passage", F.size("item").alias("n"), plain_shingles(F.col("item")).alias("plain"))
    found = _windows(docs_of(docs), table, 0.8)
    assert found.where(F.size("passages") > 1).count() == 0


def test_rows_leave_by_their_own_text(spark, docs_of):
    item = "one two three four five six seven"
    table = spark.createDataFrame([(1, item), (2, "clean text")], "item_id long, text string")
    docs = docs_of([(1, item, 7), (1, "clean text", 8), (None, item, 9), (None, None, 10), (3, "", 11)], ", similarity int")
    kept = without_leaks(docs, table)
    assert kept.columns == docs.columns
    assert sorted(r.similarity for r in kept.collect()) == [8, 10, 11]
    assert without_leaks(docs_of([]), table).count() == 0
