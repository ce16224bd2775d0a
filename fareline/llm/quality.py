"""Document quality scores from a small byte-level convolutional network.

Learned filters slide over the UTF-8 bytes of the whole text. Their strongest
responses are pooled in chunks that overlap by half, averaged over the chunks,
and combined into one probability. The network is numpy only: it is fitted on
a bounded sample of labelled texts and applied to Arrow batches in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.hashing import slices

TRAINING_TEXTS = 4000
TRAINING_BYTES = 32 << 20
FILTERS, REACH, HALF = 16, 4, 256
EPOCHS, BATCH, RATE = 15, 64, 0.01
ACCEPT = 0.3


class ByteNetwork:
    """Weights of the network: per-place byte tables, filter offsets and output weights."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.tables = rng.normal(0, 0.3, (REACH, 256, FILTERS)).astype(np.float32)
        self.shift = np.zeros(FILTERS, np.float32)
        self.out = rng.normal(0, 0.3, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at each byte that has ``REACH - 1`` bytes after it."""
        n = data.shape[-1] - REACH + 1
        total = self.tables[0][data[..., :n]]
        for place in range(1, REACH):
            total += self.tables[place][data[..., place : place + n]]
        return total

    def probability(self, features: np.ndarray) -> np.ndarray:
        z = features.astype(np.float64) @ self.out + self.bias[0]
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability for each text of a slice; every byte of it is covered."""
        sizes = np.diff(offsets)
        halves = np.maximum(1, -(-sizes // HALF))
        first = np.concatenate([[0], np.cumsum(halves)])
        pooled = np.empty((first[-1], FILTERS), np.float32)
        for i, size in enumerate(sizes):
            for low in range(0, int(halves[i]), 256):
                high = min(low + 256, int(halves[i]))
                piece = data[offsets[i] + low * HALF : min(offsets[i] + high * HALF + REACH - 1, offsets[i + 1])]
                here = max(1, min(int(size) - low * HALF, (high - low) * HALF))
                padded = np.zeros(here + REACH - 1, np.uint8)
                padded[: len(piece)] = piece
                cuts = np.arange(0, here, HALF)
                pooled[first[i] + low : first[i] + high] = np.maximum.reduceat(self.responses(padded), cuts, axis=0)
        chunk = pooled.copy()
        chunk[:-1] = np.maximum(pooled[:-1], pooled[1:])
        chunk[first[1:] - 1] = pooled[first[1:] - 1]
        used = np.ones(len(chunk), bool)
        used[first[1:][halves > 1] - 1] = False
        chunk = np.maximum(chunk + self.shift, 0) * used[:, None]
        features = np.add.reduceat(chunk, first[:-1], axis=0) / np.maximum(halves - 1, 1)[:, None]
        return self.probability(features)


def _training_chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of all texts, and where each text's chunks start among them."""
    pieces = [np.frombuffer((text or "").encode(), np.uint8) for text in texts]
    counts = np.array([max(1, -(-len(data) // HALF) - 1) for data in pieces])
    edges = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros((edges[-1], 2 * HALF + REACH - 1), np.uint8)
    for data, first, count in zip(pieces, edges, counts, strict=False):
        for j in range(count):
            piece = data[j * HALF :][: out.shape[1]]
            out[first + j, : len(piece)] = piece
    return out, edges


def _peaks(net: ByteNetwork, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in every chunk, and the bytes that gave it."""
    strongest = np.empty((len(chunks), FILTERS), np.float32)
    symbols = np.empty((REACH, len(chunks), FILTERS), np.uint8)
    for low in range(0, len(chunks), 256):
        part = chunks[low : low + 256]
        response = net.responses(part)
        peak = response.argmax(axis=1)
        strongest[low : low + 256] = np.take_along_axis(response, peak[:, None], axis=1)[:, 0]
        for place in range(REACH):
            symbols[place, low : low + 256] = np.take_along_axis(part, peak + place, axis=1)
    return strongest, symbols


def fit(texts: list[str], labels: list[int], seed: int = 1) -> ByteNetwork:
    """Fits the network by Adam on the logistic loss.

    With no text, or labels of one kind only, the score is constant: the
    smoothed share of label 1.
    """
    net, rng = ByteNetwork(seed), np.random.default_rng(seed)
    y = np.asarray(labels, np.float32)
    share = (y.sum() + 0.5) / (len(y) + 1)
    net.bias[0] = np.log(share / (1 - share))
    if len(set(labels)) < 2:
        net.out[:] = 0
        return net
    chunks, edges = _training_chunks(texts)
    weights = [net.tables, net.shift, net.out, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    filters, step = np.arange(FILTERS), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(y))
        for low in range(0, len(y), BATCH):
            at = order[low : low + BATCH]
            counts = edges[at + 1] - edges[at]
            data = np.concatenate([chunks[edges[i] : edges[i + 1]] for i in at])
            strongest, symbols = _peaks(net, data)
            pooled = strongest + net.shift
            starts = np.cumsum(counts) - counts
            features = np.add.reduceat(np.maximum(pooled, 0), starts, axis=0) / counts[:, None]
            error = (net.probability(features) - y[at]).astype(np.float32) / len(at)
            back = np.repeat(error / counts, counts)[:, None].astype(np.float32) * net.out * (pooled > 0)
            tables = np.zeros_like(net.tables)
            for place in range(REACH):
                np.add.at(tables[place], (symbols[place], np.broadcast_to(filters, back.shape)), back)
            step += 1
            gradients = [tables, back.sum(axis=0), error @ features, error.sum(keepdims=True)]
            for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def held_out(doc_id):
    """Whether a document belongs to the fifth that is never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS, max_bytes: int = TRAINING_BYTES) -> ByteNetwork:
    """Fits the network on labelled texts outside the held-out fifth.

    The sample holds at most ``max_texts`` labels, taken by a hash of the document
    id, and at most ``max_bytes`` of text: shorter texts come first, and those
    beyond the limit are left out. Each text of the sample is learned from as a
    whole. Only text and label are used.
    """
    known = labels.where(~held_out("doc_id") & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    sizes = texts.join(F.broadcast(sample), "doc_id").groupBy("size").count().orderBy("size").collect()
    longest, total = -1, 0
    for row in sizes:
        total += row["size"] * row["count"]
        if total > max_bytes:
            break
        longest = row["size"]
    rows = texts.where(F.col("size") <= longest).join(F.broadcast(sample), "doc_id").select("doc_id", "text", "quality").collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.text or ""))
    return fit([r.text for r in rows], [r.quality for r in rows])


def score_quality(docs: DataFrame, net: ByteNetwork, accept: float = ACCEPT) -> DataFrame:
    """Scores every whole text of ``docs``.

    Adds ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted``
    (1 from ``accept`` on) to the columns of ``docs``, replacing any of these
    names. Null texts score as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        scores = [shared.value.score(data, offsets) for _, data, offsets in slices(text)]
        return pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    scored = docs.withColumn("held_out", held_out("doc_id")).withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))
