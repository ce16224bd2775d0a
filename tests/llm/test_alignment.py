import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fareline.llm import alignment
from fareline.llm.alignment import align_texts


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(rows, files):
    """Encodes whole texts and compares every token of one tokenizer with every one of the other."""
    a_model, b_model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    rest = [b for b in range(256) if not (32 < b < 127 or 160 < b != 173)]
    to_bytes = {chr(b): b for b in range(256) if b not in rest} | {chr(256 + i): b for i, b in enumerate(rest)}
    texts = []
    for doc_id, text in rows:
        links, groups, a, b = [], [], [], []
        if text:
            a = a_model.encode(" " + text, add_special_tokens=False).ids
            b = b_model.encode(text)
            a_parts = [bytes(to_bytes[c] for c in a_model.id_to_token(i)) for i in a]
            b_parts = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_model.id_to_piece(i)]]
            if b"".join(a_parts) != (" " + text).encode() or b"".join(b_parts) != (" " + text).encode():
                a, b, a_parts, b_parts = [], [], [], []
            a_ends = [sum(map(len, a_parts[: i + 1])) for i in range(len(a))]
            b_ends = [sum(map(len, b_parts[: i + 1])) for i in range(len(b))]
            for i, a_end in enumerate(a_ends):
                for j, b_end in enumerate(b_ends):
                    if max(a_end - len(a_parts[i]), b_end - len(b_parts[j])) < min(a_end, b_end):
                        links.append((a[i], b[j]))
            start = 0
            for end in sorted(set(a_ends) & set(b_ends)):
                sides = [",".join(str(t) for t, e in zip(ids, ends, strict=True) if start < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))]
                groups.append("|".join(sides))
                start = end
        texts.append((doc_id, len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in texts for pair in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return sorted(
        (repr(d), a, b, len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for d, a, b, groups, links in texts
    )


def made_up_rows():
    texts = [
        "The quick brown fox", "the the the", "", None, " ", "  two  spaces ", "tab\tand\nline\n\n end", "<|endoftext|> and </s> <s>x", "naïve café, größer",
        "日本語のテキスト と 漢字", "emoji 🚕🚕 rides", "low▁line", "nul\x00byte", "a" * 300, "x y   z", "unfamiliarities' don't 12345", "\u0085 \x1c x",
    ]
    return [(i, t) for i, t in enumerate(texts * 2)] + [(None, "no id"), (3, "the the the")]


@pytest.mark.parametrize("segment", [1 << 24, 300])
def test_matches_brute_force(spark, docs_of, files, monkeypatch, segment):
    monkeypatch.setattr(alignment, "SEGMENT_TEXT", segment)
    rows = made_up_rows()
    docs = docs_of([(d, t, 1, "x") for d, t in rows], ", a int, segment string").repartition(2)
    got = sorted((repr(r[0]), *r[1:]) for r in align_texts(docs, *files).collect())
    assert got == brute_force(rows, files)


def test_long_texts_are_read_in_strips(files, monkeypatch):
    texts = [t for _, t in made_up_rows()]
    pair = alignment.tokenizer_pair(*files)
    whole = alignment.AlignedWords(texts, pair)
    monkeypatch.setattr(alignment, "STRIP", 7)
    strips = alignment.AlignedWords(texts, pair)
    assert [n is None for n in whole.texts] == [n is None for n in strips.texts]
    for a, b in zip(whole.texts, strips.texts, strict=True):
        assert a is b is None or [whole.groups()[0][i] for i in a] == [strips.groups()[0][i] for i in b]


def test_empty_table(docs_of, files):
    assert align_texts(docs_of([(1, "x")]).limit(0), *files).count() == 0
