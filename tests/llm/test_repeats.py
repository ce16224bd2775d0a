import random

import numpy as np
import pyarrow as pa

from fareline.llm import repeats
from fareline.llm.repeats import remove_repeats


def brute_force(rows, length):
    seen, out = set(), []
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


def made_up_texts(rng):
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [letters(n) for n in (60, 95, 99, 100, 101, 130, 300)]
    texts = []
    for _ in range(60):
        parts = [letters(rng.randrange(200)) for _ in range(3)]
        for _ in range(2):
            parts.insert(rng.randrange(3), rng.choice(passages)[rng.randrange(20) :])
        texts.append("".join(parts))
    texts += texts[:5] + ["x" * 350, "x" * 99, "y" * 100, "ab" * 200, "", None, letters(3000) * 2]
    return texts


def test_matches_brute_force(docs_of):
    rng = random.Random(3)
    rows = list(enumerate(made_up_texts(rng)))
    rng.shuffle(rows)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs_of(rows)).collect())
    assert got == brute_force(rows, 100)


def test_long_texts_are_cut_into_pieces():
    size = 3 * repeats.PIECE + 5
    batch = pa.RecordBatch.from_pydict({"text": ["a" * size]})
    windows = [(shift, len(data) - 99) for _, data, _, shift in repeats._pieces(batch, 100)]
    covered = np.concatenate([np.arange(a, a + n) for a, n in windows])
    assert np.array_equal(covered, np.arange(size - 99))


def test_odd_inputs(docs_of):
    assert remove_repeats(docs_of([])).count() == 0
    text = "é" * 120
    rows = [(None, text, 1), (5, text, 2), (5, text, 2), (5, "b" + text, 3)]
    got = remove_repeats(docs_of(rows, ", mark int")).collect()
    by_size = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got)
    assert [x[:2] for x in by_size] == [(0, 240), (5, 240), (5, 240), (5, 241)]
    assert by_size[0][2] == 240 and by_size[1] == by_size[2]
