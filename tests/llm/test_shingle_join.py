import random
import re
import tracemalloc

import numpy as np
import pandas as pd

from fareline.llm import shingle_join
from fareline.llm.hashing import pack40
from fareline.llm.shingle_join import one_of_similar, similar_documents


def brute_force(rows):
    """Component per row by comparing every pair of shingle sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    lowest = {}
    for (doc, _), x in zip(rows, label, strict=True):
        lowest[x] = min(lowest.get(x, doc), doc)
    return sorted((d, len(s), lowest[x]) for (d, _), s, x in zip(rows, sets, label, strict=True))


def edited(rng, words, share):
    return [rng.choice("klmnopqr") * 3 if rng.random() < share else w for w in words]


def test_matches_brute_force_on_copies_edits_and_shared_passages(docs_of):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    passage = [word() for _ in range(30)]
    texts = []
    for size in (1, 3, 5, 6, 7, 9, 12, 20, 40, 90, 300, 1500):
        base = [word() for _ in range(size)]
        texts.append(" ".join(base))
        texts += [" ".join(edited(rng, base, share)) for share in (0, 0.01, 0.02, 0.03, 0.04, 0.06)]
        texts += [" ".join(base[1:]), " ".join(base[: size * 9 // 10 + 1]), " ".join(base + passage)]
    texts += [" ".join([word() for _ in range(n)] + passage) for n in range(5, 60, 3)]
    texts += ["", None, " \t\n", "One two", "one\vTWO", "Été à la mer", "été à la mer"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    got = sorted(tuple(r) for r in similar_documents(docs_of(rows)).collect())
    assert got == brute_force(rows)


def test_large_group_of_edited_copies(docs_of):
    rng = random.Random(6)
    base = [str(rng.randrange(10**6)) for _ in range(120)]
    rows = [(i, " ".join(edited(rng, base, rng.random() * 0.06))) for i in range(700)]
    got = sorted(tuple(r) for r in similar_documents(docs_of(rows)).collect())
    assert got == brute_force(rows)


def test_empty_table_repeated_rows_and_clashing_columns(docs_of):
    assert similar_documents(docs_of([])).count() == 0
    rows = [(1, "a b c d e f", 7), (1, "a b c d e f", 7), (2, "a b c d e f", None), (None, "x", 1)]
    got = similar_documents(docs_of(rows, ", node int")).collect()
    assert sorted(map(tuple, got), key=repr) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 1, None)]


def test_rows_without_an_id_are_compared_and_one_of_each_group_stays(docs_of):
    words = [str(i) for i in range(200)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "x"]), " ".join(words[::-1])
    rows = [(5, text), (None, near), (None, near), (None, other), (None, other), (5, near), (7, "a b"), (7, "b a"), (8, None)]
    got = similar_documents(docs_of([r for r in rows if r != (5, near)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 5), (0, 5), (5, 5), (7, 7), (7, 7), (8, 8)]
    kept = [tuple(r) for r in one_of_similar(docs_of(rows)).collect()]
    assert len(kept) == 5 and {(None, other), (7, "a b"), (7, "b a"), (8, None)} < set(kept)
    assert [doc for doc, held in kept if held in (text, near)] == [5]


def test_first_shingles_of_similar_sets_have_enough_in_common():
    rng = random.Random(7)
    for percent in (30, 80, 95):
        for _ in range(2000):
            common, more, less = rng.randrange(1, 60), rng.randrange(12), rng.randrange(12)
            if 100 * common < percent * (common + more + less):
                continue
            values = rng.sample(range(10**6), common + more + less)
            sets = sorted(values[: common + more]), sorted(values[:common] + values[common + more :])
            counts, needs = shingle_join.first_shingles(np.array([len(s) for s in sets]), percent)
            shared = set(sets[0][: counts[0]]) & set(sets[1][: counts[1]])
            assert len(shared) >= needs.max() >= 1


def test_members_that_reach_the_lowest_one_are_compared_once(docs_of, monkeypatch):
    rng = random.Random(8)
    base = [str(rng.randrange(10**6)) for _ in range(300)]
    near = [" ".join([*base[:i], "x", *base[i + 1 :]]) for i in range(200)]
    compared, compare = [], shingle_join._compare_pieces
    monkeypatch.setattr(shingle_join, "CHUNK", 10)
    monkeypatch.setattr(
        shingle_join, "_compare_pieces", lambda kept, pieces, percent: compared.append(pieces.count()) or compare(kept, pieces, percent)
    )
    got = similar_documents(docs_of(list(enumerate(near)))).collect()
    assert {r.component_id for r in got} == {0}
    assert sum(compared) < 2 * len(near)


def test_shared_shingles_are_counted_in_few_rows():
    nodes = np.arange(5000)
    keys = np.tile(np.arange(3, dtype=np.uint64), len(nodes))
    row = {"keys": pack40(keys), "nodes": nodes.tobytes(), "sizes": np.full(len(nodes), 3, "<i4").tobytes()}
    parts = shingle_join._shared_counter(4)(pd.DataFrame([row, row]))
    assert len(parts) == 4
    counted = pd.concat([shingle_join._sum_counts(part) for _, part in parts.groupby("part")]).sort_values("node")
    assert counted["node"].tolist() == nodes.tolist() and set(counted["shared"]) == {3}


def test_a_full_bucket_of_shingles_is_ranked_in_little_memory():
    rng = np.random.default_rng(1)
    sets = shingle_join.BUCKET_BYTES // 8 // 400
    keys = pack40(rng.integers(0, 2**64, sets * 400, dtype=np.uint64))
    nodes = rng.integers(0, 2**62, sets, dtype=np.int64).tobytes()
    block = pd.DataFrame({"keys": [keys], "sizes": [np.full(sets, 400, "<i4").tobytes()], "nodes": [nodes]})
    tracemalloc.start()
    shingle_join._ranker(8)(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 128 << 20
