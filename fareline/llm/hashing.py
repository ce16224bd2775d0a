"""Vectorised text hashing for Arrow batches, and packed hash blocks.

A *slice* is a run of documents from one Arrow batch, held as one byte array
plus offsets, so that the hashing below costs a few array passes per byte and
its memory is bounded by the slice size instead of the batch size.

Hashes of large inputs travel between tasks as packed *blocks*: a hash picks
its bucket by its high bits and is stored as its low 40 bits, so the effective
width grows with the number of buckets and a bucket's chance of a false match
does not depend on the size of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WORD_BREAKS = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)

_RANDOM = np.random.default_rng(20240229)
BYTE_CODES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
PLACE_FACTORS = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WORD_BREAKS)] = False
_LOWER_CODES = BYTE_CODES.copy()
_LOWER_CODES[65:91] = BYTE_CODES[97:123]

_powers: dict[str, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    key = "inverse" if inverse else "base"
    have = _powers.get(key)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES), BASE_INVERSE if inverse else BASE)
        factors[0] = 1
        have = np.multiply.accumulate(factors)
        if n <= 4 * SLICE_BYTES:
            _powers[key] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser that spreads every input bit over the word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(text: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into ``(first row, bytes, offsets)`` slices of whole texts.

    A slice holds at most ``limit`` bytes, or a single longer text. Null texts
    are empty.
    """
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    if text.null_count:
        text = text.fill_null("")
    text = text.cast(pa.large_string())
    buffers = text.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(text):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(text))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, A-Z lower-cased, and each text's word offsets."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _IS_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.cumsum(_LOWER_CODES[data] * powers(len(data)))
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    hashes = (sums[last] - before) * powers(len(data), inverse=True)[first]
    hashes = mix(hashes + (last - first + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return hashes, np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words in each text, with each text's offsets.

    A text of fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    counts = np.diff(offsets)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(per_text)])
    owner = np.repeat(np.arange(len(counts)), per_text)
    start = offsets[:-1][owner] + (np.arange(out_offsets[-1]) - out_offsets[:-1][owner])
    length = np.minimum(counts, width)[owner]
    total = length.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for place in range(width):
        total += np.where(place < length, padded[start + place] * PLACE_FACTORS[place], np.uint64(0))
    return mix(total), out_offsets


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, with new offsets."""
    parts = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    return (np.concatenate(parts) if parts else values), np.concatenate([[0], np.cumsum(sizes)])


def bucket_of(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket numbers from the high 24 bits of the hashes."""
    return ((hashes >> np.uint64(40)) * np.uint64(n_buckets) >> np.uint64(24)).astype(np.int64)


def pack40(hashes: np.ndarray) -> bytes:
    """The low 40 bits of each hash, five bytes apiece."""
    return np.ascontiguousarray(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack40(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 5, 8), dtype=np.uint8)
    out[:, :5] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 5)
    return out.view("<u8").reshape(-1)


def pack_numbers(numbers: np.ndarray, noisy: int = 0) -> bytes:
    """Unsigned numbers byte by byte: the lowest ``noisy`` bytes of all as they are, the higher ones compressed."""
    planes = np.ascontiguousarray(numbers, dtype="<u8").view(np.uint8).reshape(-1, 8).T
    return zlib.compress(planes[noisy:].tobytes(), 1) + planes[:noisy].tobytes()


def unpack_numbers(packed: bytes, noisy: int = 0) -> np.ndarray:
    reader = zlib.decompressobj()
    high = np.frombuffer(reader.decompress(packed), dtype=np.uint8).reshape(8 - noisy, -1)
    low = np.frombuffer(reader.unused_data, dtype=np.uint8).reshape(noisy, high.shape[1])
    return np.ascontiguousarray(np.concatenate([low, high]).T).view("<u8").reshape(-1)


def pack_sorted(hashes: np.ndarray) -> bytes:
    """The high 52 bits of ascending hashes, as the steps between them.

    The more hashes there are, the smaller the steps: a million take under five bytes apiece.
    """
    return pack_numbers(np.diff(hashes >> np.uint64(12), prepend=np.uint64(0)), noisy=4)


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed, noisy=4), dtype=np.uint64)


def low40(hashes: np.ndarray) -> np.ndarray:
    """The low 40 bits of each hash as rows of five bytes."""
    return np.ascontiguousarray(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, :5]


def bucket_rows(
    bucket: np.ndarray, n_buckets: int, entries: dict[str, np.ndarray], owner: np.ndarray, owners: dict[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Deals entries into one row per bucket.

    ``bucket`` and the ``entries`` columns have one item per entry, ``owner`` gives its
    position in the ``owners`` columns. A row holds each column's items as
    bytes, the owners that occur in it, and how many entries each has (``sizes``).
    """
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        at = order[cuts[b] : cuts[b + 1]]
        own, sizes = np.unique(owner[at], return_counts=True)
        row = {name: column[at].tobytes() for name, column in entries.items()}
        row |= {name: column[own].tobytes() for name, column in owners.items()}
        row["sizes"] = sizes.astype("<i4").tobytes()
        columns = [pa.array([b], pa.int32()), *(pa.array([x], pa.binary()) for x in row.values())]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", *row])


def joined(rows, dtype: str) -> np.ndarray:
    """One array from the byte values of a block column."""
    return np.frombuffer(b"".join(rows), dtype)


def occurs_again(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once; takes less memory than sorting every column."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    del ordered
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
