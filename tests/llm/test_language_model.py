import math
import random
from collections import Counter

import pytest

from fareline.llm import language_model
from fareline.llm.language_model import score_documents


def brute_force(rows, order):
    texts = [(doc, (text or "").lower().split()) for doc, text in rows]
    counts = Counter()
    for _, words in texts:
        for n in range(1, order + 1):
            counts.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    total = sum(len(w) for _, w in texts)

    def score(words, i, n):
        if n == 1:
            return counts[(words[i],)] / total
        gram = tuple(words[i - n + 1 : i + 1])
        return counts[gram] / counts[gram[:-1]] if counts[gram] >= 2 else 0.4 * score(words, i, n - 1)

    return {doc: sum(math.log10(score(w, i, min(order, i + 1))) for i in range(len(w))) for doc, w in texts}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_brute_force(docs_of, monkeypatch, order):
    monkeypatch.setattr(language_model, "BATCH_TEXT", 2000)
    monkeypatch.setattr(language_model, "BUCKET_TEXT", 5000)
    rng = random.Random(order)
    rows = [(i, " ".join(rng.choice("abcdefgh") * rng.choice((1, 1, 2)) for _ in range(rng.randrange(60)))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "Once only here"), (903, "once"), (904, "the the the " * 400)]
    got = {r.doc_id: r.log_score for r in score_documents(docs_of(rows), order).collect()}
    assert got == pytest.approx(brute_force(rows, order))


def test_two_words_of_context_by_default(docs_of):
    rows = [(1, "a b c"), (2, "a b c"), (3, "d b e"), (4, "d b e")]
    got = {r.doc_id: r.log_score for r in score_documents(docs_of(rows)).collect()}
    assert got == pytest.approx(brute_force(rows, 3))


def test_odd_inputs(docs_of):
    assert score_documents(docs_of([])).count() == 0
    rows = score_documents(docs_of([(None, "a b", 1), (3, None, 2), (3, None, 2)], ", batch int")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.mean_log_score is None) for r in rows) == [(0, 2, False), (3, 0, True), (3, 0, True)]
