"""Removal of byte strings that occur earlier in the corpus.

Suffixes are ordered only through the threshold length, most significant digit
first, and a suffix leaves the sort as soon as its group is decided:

1. The first digit is an *anchor*: the substring of ``ANCHOR`` bytes with the
   lowest hash in a window. Equal windows have equal anchors, and one anchor
   stands for a run of neighbouring windows, so about one suffix in 35 is dealt
   out. Anchors that occur once end here.
2. The second digit is the whole stretch of text under the run. In a group of
   equal stretches every window but the earliest occurrence's is a repeat.
3. Only where one anchor has different stretches, at the edges of copied
   passages, are single windows compared through their full length, in the
   bucket of their anchor.

A document's place is its ``doc_id``; ids that are null come last, and documents
that share an id are ordered by a hash of their text. Rows equal in both count
as one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.hashing import (
    BYTE_CODES,
    bucket_of,
    bucket_rows,
    joined,
    low40,
    mix,
    occurs_again,
    powers,
    slices,
    unpack40,
)
from fareline.llm.tables import bucket_count, stored, text_bytes

LENGTH = 100
ANCHOR = 32
#: Anchors are the lowest hashes around; hashing them again spreads them over all buckets.
ANCHOR_SALT = np.uint64(0x2545F4914F6CDD1D)
PIECE = 1 << 19
BUCKET_TEXT = 32 << 20
LAST = 2**63 - 1
DOC = "place long, mark long"
WHOLE, PARTLY = 0, 1
CUT_COLUMNS = ("n_bytes", "n_removed", "n_spans", "kept", "text")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges of ``docs (place, mark, text)`` covered by earlier strings of ``length`` bytes.

    Returns ``(place, mark, runs)`` for documents with any; ``runs`` packs
    pairs of 64-bit integers, start and number of neighbouring repeated strings.
    """
    total = text_bytes(docs)
    buckets = bucket_count(total, BUCKET_TEXT)
    schema = "bucket int, key binary, stretch binary, start binary, count binary, place binary, mark binary, sizes binary"
    anchors = docs.mapInArrow(_anchor_blocks(buckets, length), schema)
    judged = stored(anchors.groupBy("bucket").applyInPandas(_judge_stretches, DOC + ", bucket int, kind int, runs binary"), "anchors")

    open_runs = judged.where(F.col("kind") == PARTLY).groupBy("place", "mark").agg(
        F.collect_list(F.struct("bucket", "runs")).alias("open")
    )
    windows = docs.join(open_runs, ["place", "mark"]).mapInArrow(
        _window_blocks(buckets, length), "bucket int, key binary, start binary, place binary, mark binary, sizes binary"
    )
    single = windows.groupBy("bucket").applyInPandas(_judge_windows, DOC + ", runs binary")
    return judged.where(F.col("kind") == WHOLE).select("place", "mark", "runs").union(single)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts earlier.

    Returns the rows of ``docs`` with ``text`` replaced by what remains, without
    characters that were cut apart, and with ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the exact remaining bytes);
    columns of these names are replaced. Null texts are empty.
    """
    text = F.coalesce("text", F.lit(""))
    keys = [F.coalesce("doc_id", F.lit(LAST)).alias("place"), F.xxhash64(text).alias("mark")]
    runs = repeated_spans(docs.select(*keys, text.alias("text")), length)
    runs = runs.groupBy("place", "mark").agg(F.collect_list("runs").alias("runs"))
    keyed = docs.select(F.struct("*").alias("row"), *keys)
    cut = keyed.join(runs, ["place", "mark"], "left").select("row", _cutter(length)("row.text", "runs").alias("cut"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in CUT_COLUMNS]
    return cut.select(*others, *[F.col("cut")[c].alias(c) for c in CUT_COLUMNS])


# ---- windows and anchors ---------------------------------------------------


def _pieces(batch: pa.RecordBatch, length: int):
    """Cuts texts into pieces whose windows of ``length`` bytes cover each text once.

    Yields ``(first row, data, offsets, shift)``; ``shift`` is the place of a
    long text's piece in that text.
    """
    for first, data, offsets in slices(batch.column("text"), PIECE):
        if len(offsets) > 2 or len(data) <= 2 * PIECE:
            yield first, data, offsets, 0
            continue
        for low in range(0, len(data) - length + 1, PIECE):
            piece = data[low : low + PIECE + length - 1]
            yield first, piece, np.array([0, len(piece)]), low


def _string_hashes(sums: np.ndarray, start: np.ndarray | slice, size) -> np.ndarray:
    """Hashes of substrings from running sums that begin with zero."""
    if isinstance(start, slice):
        n = len(sums) - size
        return mix((sums[size:] - sums[:n]) * powers(n, inverse=True))
    hashes = (sums[start + size] - sums[start]) * powers(len(sums), inverse=True)[start]
    return mix(hashes + np.uint64(0x9FB21C651E98DF25) * np.asarray(size, np.uint64))


def _running_sums(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(len(data)), out=out[1:])
    return out


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of neighbouring windows that share an anchor.

    Returns the anchors' hashes, the hashes of the stretches under the runs,
    and each run's first window, number of windows and document.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    sums = _running_sums(data)
    width = min(ANCHOR, length)
    keys = _string_hashes(sums, slice(None), width)
    ranked = keys & ~np.uint64(2**24 - 1) | np.arange(len(keys), dtype=np.uint64)
    lowest = (_lowest(ranked, length - width + 1) & np.uint64(2**24 - 1)).astype(np.int64)
    place = np.arange(len(lowest))
    doc = np.searchsorted(offsets, place, side="right") - 1
    valid = np.flatnonzero(place + length <= offsets[doc + 1])
    if not len(valid):
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    lowest, doc = lowest[valid], doc[valid]
    heads = np.flatnonzero(np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (doc[1:] != doc[:-1])]))
    count = np.diff(np.concatenate([heads, [len(valid)]]))
    start = valid[heads]
    anchors = mix(keys[lowest[heads]] + ANCHOR_SALT)
    return anchors, _string_hashes(sums, start, count + length - 1), start, count, doc[heads]


def _anchor_blocks(n_buckets: int, length: int):
    def run(batches):
        for batch in batches:
            place, mark = batch.column("place").to_numpy(), batch.column("mark").to_numpy()
            for first, data, offsets, shift in _pieces(batch, length):
                keys, stretches, start, count, doc = anchor_runs(data, offsets, length)
                own = slice(first, first + len(offsets) - 1)
                entries = {
                    "key": low40(keys), "stretch": low40(stretches),
                    "start": (start - offsets[doc] + shift).astype("<u4"), "count": count.astype("<u4"),
                }
                yield from bucket_rows(bucket_of(keys, n_buckets), n_buckets, entries, doc, {"place": place[own], "mark": mark[own]})

    return run


def _window_blocks(n_buckets: int, length: int):
    def run(batches):
        for batch in batches:
            place, mark = batch.column("place").to_numpy(), batch.column("mark").to_numpy()
            runs = batch.column("open")
            for first, data, offsets, shift in _pieces(batch, length):
                found = []
                for i in range(len(offsets) - 1):
                    for part in runs[first + i].as_py():
                        at = expand(joined([part["runs"]], "<i8")) - shift
                        at = at[(at >= 0) & (at + length <= offsets[i + 1] - offsets[i])] + offsets[i]
                        found.append((at, np.full(len(at), i), np.full(len(at), part["bucket"])))
                start, doc, bucket = (np.concatenate(x) for x in zip(*found, strict=True))
                keys = _string_hashes(_running_sums(data), start, length)
                own = slice(first, first + len(offsets) - 1)
                entries = {"key": keys, "start": (start - offsets[doc] + shift).astype("<u4")}
                yield from bucket_rows(bucket, n_buckets, entries, doc, {"place": place[own], "mark": mark[own]})

    return run


# ---- groups of equal strings -----------------------------------------------


def expand(runs: np.ndarray) -> np.ndarray:
    """Every window start of packed runs."""
    start, count = runs.reshape(-1, 2).T
    ends = np.cumsum(count)
    return np.repeat(start - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


def _documents(block: pd.DataFrame):
    """Documents of a block, and per entry the document's rank in corpus order."""
    place, mark = joined(block["place"], "<i8"), joined(block["mark"], "<i8")
    order = np.lexsort([mark, place])
    new = np.concatenate([[False], (np.diff(place[order]) != 0) | (np.diff(mark[order]) != 0)])
    rank = np.empty(len(place), np.int64)
    rank[order] = np.cumsum(new)
    firsts = order[np.concatenate([[0], np.flatnonzero(new)])]
    return place[firsts], mark[firsts], np.repeat(rank, joined(block["sizes"], "<i4"))


def _changes(*columns: np.ndarray) -> np.ndarray:
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for c in columns:
        changed[1:] |= c[1:] != c[:-1]
    return changed


def _packed(place, mark, doc, start, count) -> pd.DataFrame:
    """One row per document with its runs, from entries in any order."""
    order = np.lexsort([start, doc])
    doc, runs = doc[order], np.stack([start[order], count[order]], axis=1).astype("<i8")
    heads = np.flatnonzero(_changes(doc))
    cuts = np.concatenate([heads, [len(doc)]])
    packed = [runs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pd.DataFrame({"place": place[doc[heads]], "mark": mark[doc[heads]], "runs": packed})


def _judge_stretches(bucket: tuple, block: pd.DataFrame) -> pd.DataFrame:
    place, mark, doc = _documents(block)
    key = np.concatenate([unpack40(x) for x in block["key"]])
    at = np.flatnonzero(occurs_again(key))
    stretch = np.concatenate([unpack40(x) for x in block["stretch"]])[at]
    start, count = joined(block["start"], "<u4")[at].astype(np.int64), joined(block["count"], "<u4")[at]
    key, doc = key[at], doc[at]
    order = np.lexsort([start, doc, stretch, key])
    key, stretch, doc, start, count = (x[order] for x in (key, stretch, doc, start, count))
    same = ~_changes(key, stretch, doc, start)
    key, stretch, doc, start, count = (x[~same] for x in (key, stretch, doc, start, count))
    earliest = _changes(key, stretch)
    group = np.cumsum(_changes(key)) - 1
    mixed = np.bincount(group, earliest)[group] > 1 if len(key) else earliest
    out = []
    for kind, some in ((WHOLE, ~earliest), (PARTLY, earliest & mixed)):
        out.append(_packed(place, mark, doc[some], start[some], count[some]).assign(bucket=bucket[0], kind=kind))
    return pd.concat(out)[["place", "mark", "bucket", "kind", "runs"]]


def _judge_windows(block: pd.DataFrame) -> pd.DataFrame:
    place, mark, doc = _documents(block)
    key, start = joined(block["key"], "<u8"), joined(block["start"], "<u4").astype(np.int64)
    order = np.lexsort([start, doc, key])
    key, doc, start = key[order], doc[order], start[order]
    again = ~_changes(key) & _changes(key, doc, start)
    order = np.lexsort([start[again], doc[again]])
    doc, start = doc[again][order], start[again][order]
    heads = np.flatnonzero(_changes(doc, start - np.arange(len(start))))
    count = np.diff(np.concatenate([heads, [len(start)]]))
    return _packed(place, mark, doc[heads], start[heads], count)


# ---- removal ---------------------------------------------------------------


def _cutter(length: int):
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]

    def cut(text: str | None, packed: list[bytes] | None):
        data = np.frombuffer((text or "").encode(), np.uint8)
        if not packed:
            return len(data), 0, 0, data.tobytes(), text or ""
        start, count = joined(packed, "<i8").reshape(-1, 2).T
        edges = np.zeros(len(data) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + count + length - 1, -1)
        gone = np.cumsum(edges)[:-1] > 0
        kept = data[~gone].tobytes()
        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return len(data), int(gone.sum()), spans, kept, kept.decode("utf-8", "ignore")

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary, text string")
    def run(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = [cut(t.as_py(), r.as_py()) for t, r in zip(texts, runs, strict=True)]
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], CUT_COLUMNS)

    return run
