"""Stupid-backoff language model scores of documents against their corpus.

Documents are dealt into batches. A batch sends its distinct n-grams, with
their counts, to the count table, which is partitioned by hash; each partition
sums the counts over all batches and answers every batch that asked. A frequent
n-gram thus travels once a batch, however often it occurs. The answers are
joined to the batch's n-grams again and summed per document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.hashing import (
    PLACE_FACTORS,
    bucket_of,
    mix,
    pack_numbers,
    pack_sorted,
    slices,
    unpack_numbers,
    unpack_sorted,
    word_hashes,
)
from fareline.llm.tables import bucket_count, text_bytes

ORDER = 3
BACKOFF = 0.4
MIN_COUNT = 2
BATCH_TEXT = 4 << 20
BUCKET_TEXT = 8 << 20


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, min_count: int = MIN_COUNT) -> DataFrame:
    """Scores each document with the n-gram counts of all of ``docs``.

    A word's score is the relative frequency of the longest n-gram that ends in
    it and occurs ``min_count`` times, times ``backoff`` for each shorter length
    it had to fall back to. (An n-gram that only this document holds, once, says
    nothing about it.) Returns one row per row: ``doc_id``, ``n_words``,
    ``log_score`` (the sum of base-10 logarithms) and ``mean_log_score``, which
    is null for texts without words. Other columns are ignored.
    """
    total = text_bytes(docs)
    batches, buckets = bucket_count(total, BATCH_TEXT), bucket_count(total, BUCKET_TEXT)
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).alias("batch"))

    def ask(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = np.unique(np.concatenate(_ngrams(rows["text"], order)[0]), return_counts=True)
        cuts = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
        out = [
            (key[0], b, pack_sorted(keys[x:y]), pack_numbers(counts[x:y]))
            for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if y > x
        ]
        return pd.DataFrame(out, columns=["batch", "bucket", "keys", "counts"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_sorted(x) for x in rows["keys"]]
        ends = np.cumsum([len(x) for x in keys])
        keys = np.concatenate(keys)
        counts = np.concatenate([unpack_numbers(x) for x in rows["counts"]]).astype(np.int64)
        order_ = np.argsort(keys)
        heads = np.flatnonzero(np.diff(keys[order_], prepend=~keys[order_[:1]]))
        sizes = np.diff(np.append(heads, len(keys)))
        totals = np.empty(len(keys), np.int64)
        totals[order_] = np.repeat(np.add.reduceat(counts[order_], heads), sizes)
        return rows[["batch", "bucket"]].assign(counts=[pack_numbers(x) for x in np.split(totals, ends[:-1])])

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        keys, places = _ngrams(rows["text"], order)
        known = np.concatenate([unpack_numbers(x) for x in answers.sort_values("bucket")["counts"]])
        distinct = np.unique(np.concatenate(keys))
        counts = [known[np.searchsorted(distinct, k)].astype(np.float64) for k in keys]
        offsets, place = places
        ratio = np.maximum(counts[1], 1) / counts[0][0]
        for n in range(2, order + 1):
            context = np.concatenate([[1.0], counts[n - 1][:-1]])
            longer = np.where(counts[n] >= min_count, counts[n] / context, backoff * ratio)
            ratio = np.where(place >= n - 1, longer, ratio)
        sums = np.concatenate([[0.0], np.cumsum(np.log10(ratio))])
        return pd.DataFrame({
            "doc_id": rows["doc_id"].astype("Int64"), "n_words": np.diff(offsets), "log_score": sums[offsets[1:]] - sums[offsets[:-1]]
        })

    asked = dealt.groupBy("batch").applyInPandas(ask, "batch long, bucket int, keys binary, counts binary")
    answers = asked.groupBy("bucket").applyInPandas(answer, "batch long, bucket int, counts binary")
    scored = dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInPandas(
        score, "doc_id long, n_words long, log_score double"
    )
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def _ngrams(texts: pd.Series, order: int):
    """Hashes of the n-grams that end at each word, for n from 0 to ``order``.

    The only n-gram of length 0 occurs once a word, so its count is the size of
    the corpus. Also returns each text's word offsets and each word's place.
    """
    words, offsets = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, data, bounds in slices(pa.array(texts, pa.string())):
        hashes, cuts = word_hashes(data, bounds)
        words.append(hashes)
        offsets.append(cuts[1:] + offsets[-1][-1])
    words, offsets = np.concatenate(words), np.concatenate(offsets)
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys, total = [np.full(max(1, len(words)), mix(np.zeros(1, np.uint64))[0])], np.zeros(len(words), np.uint64)
    for n in range(1, order + 1):
        total[n - 1 :] += words[: len(words) - n + 1] * PLACE_FACTORS[n]
        keys.append(mix(np.where(place >= n - 1, total, np.uint64(1)) + np.uint64(n)))
    return keys, (offsets, place)
