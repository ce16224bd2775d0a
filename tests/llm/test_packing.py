import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fareline.llm import packing, tokens
from fareline.llm.packing import best_fit, document_pieces, pack_sequences
from fareline.llm.token_files import decode_block, encode_block, read_token_files, write_token_files
from fareline.llm.tokens import PieceEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "a  b c", " lead", "trail ", "x\n y", "a\x1c b", "don't  stop 's  \n\n q", "<|endoftext|> a <|endoftext|>b c",
    "é  b   c", "", "\x85 x y", "a <|x b", "　 wide space", None, "🙂 🙂🙂", "word " * 3000,
]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_encode_as_the_whole_text(plain):
    rng = random.Random(4)
    texts = [t or "" for t in ODD] + ["".join(rng.choice("ab'1. \n\t é") for _ in range(60)) for _ in range(500)]
    assert [x.tolist() for x in PieceEncoder(TOKENIZER).encode(texts)] == [plain(t) for t in texts]


def test_pieces_of_many_scripts_encode_as_the_whole_text(plain):
    rng = random.Random(6)
    signs = ["<|endoftext|>", "<|endof", "text|>", "'s", *"a b  .'!\n\t\r\x0b\x1c\x85\xa0\u3000\u2003é я р ქ 中 ế1²½٣“”«🙂\u0301ªא_\x00"]
    texts = ["".join(rng.choices(rng.sample(signs, 9), k=rng.randrange(25))) for _ in range(4000)]
    assert [x.tolist() for x in PieceEncoder(TOKENIZER).encode(texts)] == [plain(t) for t in texts]


def test_a_word_is_learned_once_whatever_follows_it():
    encoder = PieceEncoder(TOKENIZER)
    encoder.encode([" sorrel señor été"])
    encoder.encode([" sorrel! señor, été."])
    assert {p.decode() for p in encoder.known} == {" sorrel", " señor", " été", "!", ",", "."}


def test_remembered_pieces_are_bounded(plain, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 2000)
    encoder = PieceEncoder(TOKENIZER)
    for i in range(50):
        text = f"{'中文' * 200}{i} word{i} again"
        assert encoder.encode([text])[0].tolist() == plain(text)
        assert len(encoder.known) < 20


def test_blocks_round_trip():
    rng = np.random.default_rng(2)
    for top in (1, 2, 300, 50257, 2**32):
        for n in (1, 7, 1024):
            ids = rng.integers(0, top, n).astype("<u4")
            ids[::50] = top - 1
            assert np.array_equal(decode_block(b"pad" + encode_block(ids), 3), ids)


def test_token_files_round_trip(spark, docs_of, plain, tmp_path):
    rows = [(i * 7 % 31, t) for i, t in enumerate(ODD * 2)] + [(None, "no id")]
    write_token_files(docs_of(rows), str(tmp_path / "ids"), TOKENIZER)
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc, text) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = [*plain(text), 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    write_token_files(docs_of([]), str(tmp_path / "none"), TOKENIZER)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_pieces_are_packed_without_gaps(docs_of, plain, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 60)
    rng = random.Random(9)
    rows = list(enumerate(ODD + ["a b " * rng.randrange(300) for _ in range(300)]))
    got = pack_sequences(document_pieces(docs_of(rows), TOKENIZER)).collect()
    texts, bins = dict(rows), {}
    for r in got:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
        ids = [*plain(texts[r.doc_id]), 2]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        assert r.length == 1024 or r.piece == 0
    for members in bins.values():
        ends = [0, *np.cumsum([n for _, n in sorted(members)]).tolist()]
        assert [o for o, _ in sorted(members)] == ends[:-1] and ends[-1] <= 1024
    total = sum(r.length for r in got)
    assert total == sum(len(plain(t)) + 1 for t in texts.values())
    assert len(bins) <= 1.02 * total / 1024 + 1
    assert pack_sequences(document_pieces(docs_of([]), TOKENIZER)).count() == 0


def test_best_fit_prefers_the_tightest_bin():
    assert best_fit(np.array([6, 7, 3, 4, 10]), 10).tolist() == [2, 1, 1, 2, 0]


def test_small_pieces_fill_the_last_tokens(spark, monkeypatch):
    lengths = [1021] * 40 + [1023] * 40 + [1024] * 3 + [3] * 40 + [1] * 40
    for group_items in (50, 1000):
        monkeypatch.setattr(packing, "GROUP_ITEMS", group_items)
        got = pack_sequences(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")).collect()
        places = {}
        for r in got:
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert sorted(r.doc_id for r in got) == list(range(len(lengths)))
        for members in places.values():
            ends = [0, *np.cumsum([n for _, n in sorted(members)]).tolist()]
            assert [o for o, _ in sorted(members)] == ends[:-1] and ends[-1] <= 1024
        assert len(places) == 83 if group_items == 1000 else len(places) <= 90
    tiny = spark.createDataFrame([(i, 2) for i in range(1024)], "doc_id long, length long")
    monkeypatch.setattr(packing, "GROUP_ITEMS", 5000)
    assert pack_sequences(tiny).select("sequence_id").distinct().count() == 2
