"""Fast token ids from a byte-level BPE tokenizer file.

Such a tokenizer first splits a text into runs of letters, digits or signs,
each with the space before it. Where two neighbouring characters alone tell
that a run ends, the text is cut into pieces. A worker remembers the ids of the
pieces it has met, and only new ones go through the tokenizer, many at a time.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Bytes of remembered pieces, each with what Python needs besides its text and ids.
REMEMBERED = 160 << 20
PIECE = 170
UNSURE, LETTER, DIGIT, SIGN, QUOTE, OTHER, SPACE = range(7)


def _kind(char: str) -> int:
    if char in " \t\r\n'":
        return QUOTE if char == "'" else SPACE
    return {"L": LETTER, "N": DIGIT, "C": UNSURE, "Z": UNSURE}.get(unicodedata.category(char)[0], SIGN)


def _kinds() -> tuple[bytes, np.ndarray]:
    """Kinds of ASCII characters, and of longer ones by their first two bytes."""
    longer = np.zeros(1 << 16, np.uint8)
    for code in range(0x80, 0x800):
        longer[int.from_bytes(chr(code).encode())] = _kind(chr(code))
    longer[0xE000:] = OTHER
    # White space of three bytes starts with these.
    longer[[0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380]] = UNSURE
    return bytes(map(_kind, map(chr, range(0x80)))) + bytes(0x80), longer


def _ends() -> bytes:
    """Whether a piece ends between two kinds, at 8 * the first + the second."""
    ends = np.zeros((32, 8), np.uint8)
    ends[LETTER:SPACE, SPACE] = 1
    ends[LETTER:OTHER, LETTER:OTHER] = 1 - np.eye(4, dtype=np.uint8)
    # Signs and quotes can form one run, and a quote can start a contraction.
    ends[[SIGN, QUOTE, QUOTE], [QUOTE, SIGN, LETTER]] = 0
    return ends.tobytes()


_ASCII, _LONGER = _kinds()
_ENDS = _ends()


def _piece_ends(data: bytes) -> np.ndarray:
    """For each byte but the first, whether a piece ends before it."""
    kinds = np.frombuffer(bytearray(data.translate(_ASCII)), np.uint8)
    if not data.isascii():
        values = np.frombuffer(data, np.uint8)
        first = np.flatnonzero(values >= 0xC0)
        lead = values[first]
        kind = _LONGER[lead.astype(np.uint16) << 8 | values[first + 1]]
        for place, least in enumerate((0xC0, 0xC0, 0xE0, 0xF0)):
            kinds[first[lead >= least] + place] = kind[lead >= least]
    return np.frombuffer((kinds[:-1] << 3 | kinds[1:]).tobytes().translate(_ENDS), bool)


class PieceEncoder:
    """Encodes texts as the tokenizer itself does, without adding special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.sizes[list(added)] = list(map(len, added.values()))
        self.named = re.compile(b"|".join(map(re.escape, sorted(added.values(), key=len, reverse=True))) or b"(?!)")
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def _learn(self, pieces: list[bytes]) -> None:
        """Remembers the ids of pieces; the bytes of tokens tell where each piece ends."""
        encoded = self.tokenizer.encode_batch_fast([[p.decode() for p in pieces]], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded[0].ids, "<u4")
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        cuts = (4 * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1)).tolist()
        flat = ids.tobytes()
        self.held += len(pieces) * PIECE + int(ends[-1]) + len(flat)
        self.known |= {p: flat[a:b] for p, a, b in zip(pieces, [0, *cuts], cuts, strict=False)}

    def _pieces(self, texts: list[bytes], starts: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Where pieces start and end in the joined texts, and the pieces."""
        data = b"".join(texts)
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = _piece_ends(data)
        for start, text in zip(starts.tolist(), texts, strict=False):
            for name in self.named.finditer(text):
                a, b = name.span()
                cut[start + a : start + b] = False
                cut[[start + a, start + b]] = True
        cut[starts] = True
        edges = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
        return edges, pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).dictionary_encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        encoded = [t.encode() for t in texts]
        starts = np.cumsum([0, *map(len, encoded)])
        if not starts[-1]:
            return [np.zeros(0, "<u4") for _ in texts]
        edges, pieces = self._pieces(encoded, starts)
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in distinct if p not in self.known]
        if new:
            self._learn(new)
        ids = [self.known[p] for p in distinct].__getitem__
        cuts = np.searchsorted(edges, starts).tolist()
        which = pieces.indices.to_numpy()
        return [np.frombuffer(b"".join(map(ids, which[a:b].tolist())), "<u4") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
