"""Where the tokens of two tokenizers meet, and which ids stand for each other.

Tokenizer A is a byte-level BPE file, B a sentencepiece model with byte
fallback. Both always end a token before a single space between two visible
characters, so texts are cut into *words* there, and the distinct words of many
texts are aligned at once: the ends of A's and B's tokens are looked up in two
dictionaries, the ends they share cut both id lists into groups, and the tokens
of a group that overlap are linked.

Texts are dealt into *segments*. A first pass counts the linked id pairs of
each segment; each segment then asks once for the corpus-wide counts of its own
pairs, however often its texts use them, and a second pass adds them up per text.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fareline.llm.tables import stored

SEGMENT_TEXT = 4 << 20
STRIP = 1 << 20
#: How byte-level BPE files split a text before they merge.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS = re.compile(r"(?<=\S)(?= \S)")
_ODD_SPACE = re.compile(r" (?:\s|$)|^ ")
_SEGMENTS = "segment long, is_text boolean, doc_id long, text string, a long, b long, times long"
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _byte_values() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: visible Latin-1 as is, the rest from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """Two tokenizers and the bytes of their tokens.

    ``byte_bpe`` is a tokenizer file whose merges are in the order of their ids,
    so its vocabulary alone says which merge comes first.
    """

    def __init__(self, byte_bpe: str, piece_model: str):
        with open(byte_bpe, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if sorted(merged) != merged:
            raise ValueError(f"{byte_bpe}: the merges are not in the order of their ids")
        values = _byte_values()
        ranks = {bytes(map(values.__getitem__, entry)): i for entry, i in model["vocab"].items() if values.keys() >= set(entry)}
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for part, i in ranks.items():
            self.a_bytes[i] = part
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_sizes, self.b_sizes = np.array(list(map(len, self.a_bytes))), np.array(list(map(len, self.b_bytes)))

    def encode_b(self, words: list[str]) -> list[list[int]]:
        """B's ids of words after a space, which sentencepiece adds by itself."""
        return self.b.encode(words, num_threads=1)


_pairs: dict[tuple[str, str], TokenizerPair] = {}


def tokenizer_pair(byte_bpe: str, piece_model: str) -> TokenizerPair:
    """This process's tokenizers for two files."""
    if (byte_bpe, piece_model) not in _pairs:
        _pairs[byte_bpe, piece_model] = TokenizerPair(byte_bpe, piece_model)
    return _pairs[byte_bpe, piece_model]


class AlignedWords:
    """The distinct words of some texts, aligned. Each word follows a space.

    ``texts`` has the word numbers of each text, or None for a text without tokens. ``codes``
    are the id pairs (B's id in the high half) of all words' links, word after
    word, and ``n_a``, ``n_b`` and ``n_links`` each word's counts.
    """

    def __init__(self, texts: list[str | None], pair: TokenizerPair):
        number: dict[str, int] = {}
        numbered = [self._numbers(t, number) if t else None for t in texts]
        kept = self._align(list(number), pair)
        self.texts = [n if n is not None and kept[n].all() else None for n in numbered]

    @staticmethod
    def _numbers(text: str, number: dict[str, int]) -> np.ndarray:
        out, start, text = [], 0, " " + text
        while start < len(text):
            cut = _WORDS.search(text, start + STRIP) if len(text) > start + STRIP else None
            end = cut.start() if cut else len(text)
            part = text[start + 1 : end]
            words = [w[1:] for w in _WORDS.split(f" {part}")] if _ODD_SPACE.search(part) else part.split(" ")
            for word in set(words).difference(number):
                number[word] = len(number)
            out.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
            start = end
        return np.concatenate(out)

    def _align(self, words: list[str], pair: TokenizerPair) -> np.ndarray:
        sizes, b = np.fromiter((len(w.encode()) + 1 for w in words), np.int64, len(words)), pair.encode_b(words)
        kept, b_ids = np.ones(len(words), bool), _flat(b)
        if b"".join(map(pair.b_bytes.__getitem__, b_ids.tolist())) != _joined(words).encode():
            kept = np.array([b"".join(map(pair.b_bytes.__getitem__, ids)) == f" {w}".encode() for w, ids in zip(words, b, strict=True)], bool)
            b_ids, sizes = _flat([ids for ids, keep in zip(b, kept, strict=True) if keep]), sizes * kept
            words = [w for w, keep in zip(words, kept, strict=True) if keep]
        # A's merges never cross the start of a word, and its tokens always keep the bytes.
        a_ids = pair.a.encode_to_numpy(_joined(words), disallowed_special=()).astype(np.int64)
        # Offsets run on from word to word.
        a_ends, b_ends, self.word_ends = np.cumsum(pair.a_sizes[a_ids]), np.cumsum(pair.b_sizes[b_ids]), np.cumsum(sizes)
        a_before, b_before = np.zeros((2, int(sizes.sum()) + 1), np.int64)
        a_before[a_ends], b_before[b_ends] = 1, 1
        # Between two successive ends of either side lies exactly one overlap of an A and a B token.
        ends = np.flatnonzero(a_before | b_before)
        self.codes = b_ids[np.cumsum(b_before)[ends - 1]] << 32 | a_ids[np.cumsum(a_before)[ends - 1]]
        self.a_ids, self.b_ids, self.a_ends, self.b_ends = a_ids, b_ids, a_ends, b_ends
        self.n_a, self.n_b, self.n_links = (self._per_word(x) for x in (a_ends, b_ends, ends))
        return kept

    def _per_word(self, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(ends, self.word_ends, "right"), prepend=0)

    def groups(self) -> tuple[list[str], np.ndarray]:
        """Each word's groups as text, every one with a semicolon at its end, and their number."""
        a_at = dict(zip(self.a_ends.tolist(), range(1, len(self.a_ends) + 1), strict=True))
        b_at = dict(zip(self.b_ends.tolist(), range(1, len(self.b_ends) + 1), strict=True))
        shared = sorted(a_at.keys() & b_at.keys())
        a_cuts, b_cuts = (list(map(at.__getitem__, shared)) for at in (a_at, b_at))
        a, b = list(map(str, self.a_ids.tolist())), list(map(str, self.b_ids.tolist()))
        text = [
            f"{a[i] if j - i == 1 else ','.join(a[i:j])}|{b[k] if m - k == 1 else ','.join(b[k:m])};"
            for i, j, k, m in zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts, strict=False)
        ]
        sizes = self._per_word(np.array(shared, np.int64))
        ends = np.cumsum(sizes).tolist()
        return ["".join(text[i:j]) for i, j in zip([0, *ends], ends, strict=False)], sizes


def _joined(words: list[str]) -> str:
    return " " + " ".join(words) if words else ""


def _lengths(rows: list) -> np.ndarray:
    return np.fromiter(map(len, rows), np.int64, len(rows))


def _flat(rows: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(rows), np.int64)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of successive runs of ``values``; runs may be empty."""
    ends = np.concatenate([[0], np.cumsum(values)])
    at = np.concatenate([[0], np.cumsum(sizes)])
    return ends[at[1:]] - ends[at[:-1]]


def _schema(text: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, text.split(", "))])


def _batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    n = len(columns["segment"])
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def align_texts(docs: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """Aligns the tokens of every whole text with a leading space.

    Returns per row ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), of ``n_groups`` and
    of ``n_links`` (overlapping tokens of A and B), and the ``groups`` themselves,
    as ``a1,a2|b1;a3|b2,b3``. A pair of ids counts the links that hold it in all
    texts: ``count_sum`` adds up the counts of the row's links, and ``n_best`` is how many of them
    have the highest count of their B id. Names of special tokens are ordinary
    text. Null and empty texts, and those whose bytes a tokenizer changes, have
    no tokens. Repeated rows count each time; other columns are ignored.
    """
    schema = _schema(_SEGMENTS)

    def counted(segment: int, held: list[pa.RecordBatch]):
        words = AlignedWords([t for part in held for t in part["text"].to_pylist()], tokenizer_pair(byte_bpe, piece_model))
        for part in held:
            yield _batch(schema, segment=[segment] * len(part), is_text=[True] * len(part), doc_id=part["doc_id"], text=part["text"])
        times = np.bincount(np.concatenate([*(n for n in words.texts if n is not None), np.zeros(0, np.int64)]), minlength=len(words.n_links))
        pairs, which = np.unique(words.codes, return_inverse=True)
        sums = np.bincount(which, np.repeat(times, words.n_links), len(pairs)).astype(np.int64)
        pairs, sums = pairs[sums > 0], sums[sums > 0]
        columns = {"a": pairs & 0xFFFFFFFF, "b": pairs >> 32, "times": sums}
        yield _batch(schema, segment=np.full(len(pairs), segment), is_text=np.zeros(len(pairs), bool), **columns)

    def count(batches):
        segment, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for low in range(0, len(batch), 100):
                held.append(batch.slice(low, 100))
                size += held[-1]["text"].nbytes + 100 * len(held[-1])
                if size >= SEGMENT_TEXT:
                    yield from counted(segment, held)
                    segment, held, size = segment + 1, [], 0
        if held:
            yield from counted(segment, held)

    def add_up(rows: pa.Table) -> pa.Table:
        docs, pairs = rows.filter(rows["is_text"]), rows.filter(pc.invert(rows["is_text"]))
        words = AlignedWords(docs["text"].to_pylist(), tokenizer_pair(byte_bpe, piece_model))
        codes = pairs["b"].to_numpy() << 32 | pairs["a"].to_numpy()
        order = np.argsort(codes)
        counts = np.append(pairs["count"].to_numpy()[order], 0)
        best = np.append(pairs["best"].to_numpy(zero_copy_only=False)[order], False).astype(np.int64)
        # Words that only occur in texts without tokens have no counts and are not used below.
        at = np.searchsorted(codes[order], words.codes)
        groups, n_groups = words.groups()
        worth = [words.n_a, words.n_b, n_groups, words.n_links, _sums(best[at], words.n_links), _sums(counts[at], words.n_links)]
        texts = [np.zeros(0, np.int64) if n is None else n for n in words.texts]
        flat, lengths = np.concatenate(texts), _lengths(texts)
        columns = [docs["doc_id"], *(pa.array(_sums(w[flat], lengths), pa.int64()) for w in worth)]
        columns.append(pa.array(["".join(map(groups.__getitem__, n.tolist()))[:-1] for n in texts], pa.string()))
        return pa.Table.from_arrays(columns, schema=_schema(_ALIGNED))

    parts = stored(docs.select("doc_id", "text").mapInArrow(count, _SEGMENTS), "segments")
    asked = parts.where("not is_text")
    counts = stored(asked.groupBy("a", "b").agg(F.sum("times").alias("count")), "pairs")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.select("segment", "is_text", "a", "b").join(counts, ["a", "b"])
    rows = parts.where("is_text").select("segment", "is_text", "doc_id", "text").unionByName(answers, allowMissingColumns=True)
    return rows.groupBy("segment").applyInArrow(add_up, _ALIGNED)
