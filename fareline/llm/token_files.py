"""Token files: documents' token ids in patched frame-of-reference blocks.

Documents are written in ascending ``doc_id`` order. Each row of the Parquet
files is a *segment* of whole documents whose ids are cut into blocks of
``BLOCK`` ids. A block stores its minimum, the ids less the minimum in as many
bits as ``PERCENTILE`` per cent of them need, and the remaining ids in a list
of exceptions. ``index`` holds the byte at which each block starts, so one
document can be read without decoding the rest of its segment.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.tables import bucket_count, text_bytes
from fareline.llm.tokens import encoder

BLOCK = 1024
PERCENTILE = 95
SEGMENT_IDS = 1 << 17
FILE_TEXT = 32 << 20
_HEAD = struct.Struct("<IHHB")
SEGMENT = "part int, first long, total long, docs binary, sizes binary, index binary, blocks binary"


def encode_block(ids: np.ndarray) -> bytes:
    """Packs up to ``BLOCK`` unsigned 32-bit ids."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype("<u4")
    width = int(np.partition(rest, k := (len(rest) - 1) * PERCENTILE // 100)[k]).bit_length()
    beyond = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    size = 2 if width <= 16 else 4
    bits = np.unpackbits(rest.astype(f"<u{size}").view(np.uint8).reshape(-1, size), axis=1, bitorder="little")[:, :width]
    head = _HEAD.pack(low, len(ids), len(beyond), width)
    return head + beyond.astype("<u2").tobytes() + rest[beyond].tobytes() + np.packbits(bits, bitorder="little").tobytes()


def decode_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    low, count, n_beyond, width = _HEAD.unpack_from(data, at)
    at += _HEAD.size
    places = np.frombuffer(data, "<u2", n_beyond, at)
    beyond = np.frombuffer(data, "<u4", n_beyond, at + 2 * n_beyond)
    packed = np.frombuffer(data, np.uint8, (count * width + 7) // 8, at + 6 * n_beyond)
    size = 2 if width <= 16 else 4
    bits = np.zeros((count, 8 * size), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    rest = np.packbits(bits, axis=1, bitorder="little").view(f"<u{size}").reshape(-1).astype("<u4")
    rest[places] = beyond
    return rest + np.uint32(low)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Writes the ids of every whole text, each followed by ``end_id``, to the folder ``path``.

    Null texts hold only ``end_id``. Rows without a ``doc_id`` come first.
    """

    def segment(first, held):
        ids = np.concatenate([x for _, x in held])
        blocks = [encode_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
        starts = np.cumsum([0, *map(len, blocks[:-1])]).astype("<i8")
        names = pa.array([d for d, _ in held], pa.int64())
        docs_bytes = names.fill_null(0).to_numpy().astype("<i8").tobytes() + np.packbits(names.is_null()).tobytes()
        sizes = np.array([len(x) for _, x in held], "<i8").tobytes()
        row = [TaskContext.get().partitionId(), first, len(ids), docs_bytes, sizes, starts.tobytes(), b"".join(blocks)]
        kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
        names = [f.split()[0] for f in SEGMENT.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

    def run(batches):
        held, size, first = [], 0, 0
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                encoded = encoder(tokenizer).encode([t or "" for t in part.column("text").to_pylist()])
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoded, strict=True):
                    held.append((doc, np.append(ids, np.uint32(end_id)).astype("<u4")))
                    size += len(ids) + 1
                    if size >= SEGMENT_IDS:
                        yield segment(first, held)
                        held, size, first = [], 0, first + size
        if held:
            yield segment(first, held)

    files = bucket_count(text_bytes(docs), FILE_TEXT)
    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the folder: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.frombuffer(row["sizes"], "<i8")
                docs = np.frombuffer(row["docs"], "<i8", len(sizes))
                missing = np.unpackbits(np.frombuffer(row["docs"], np.uint8, offset=8 * len(sizes)), count=len(sizes))
                ids = np.concatenate([decode_block(row["blocks"], at) for at in np.frombuffer(row["index"], "<i8").tolist()])
                ends = np.cumsum(sizes)
                columns = [
                    pa.array(docs, mask=missing.astype(bool)), pa.array(ends - sizes + row["first"] + row["before"]), pa.array(sizes),
                    pa.array([ids[b - n : b].tobytes() for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENT).parquet(path)
    totals = {r.part: r.total for r in segments.groupBy("part").agg(F.sum("total").alias("total")).collect()}
    parts, before = [], 0
    for part in sorted(totals):
        parts.append((part, before))
        before += totals[part]
    offsets = spark.createDataFrame(parts, "part int, before long")
    return segments.join(F.broadcast(offsets), "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
