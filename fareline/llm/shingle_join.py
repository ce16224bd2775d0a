"""Jaccard self-join of documents on word shingles.

A document is the set of its distinct word shingles, in the order of their hashes.
Similar texts are found in three steps:

1. Similar sets share many of their first shingles. A text that shares fewer of
   them with other texts than a similar one would is similar to nothing and drops
   out. This removes unrelated texts that only quote the same passage.
2. The shingles of the rest are ordered from the rarest to the most frequent.
   Similar sets share one of the first, which shared passages seldom reach;
   texts that do fall into a common cluster.
3. The members of a cluster are compared exactly, except those already known to
   reach the same member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components, first_reached
from fareline.llm.hashing import (
    bucket_of,
    distinct_per_text,
    joined,
    mix,
    occurs_again,
    pack40,
    shingle_hashes,
    slices,
    unpack40,
    word_hashes,
)
from fareline.llm.tables import bucket_count, stored, text_bytes

WIDTH = 5
PERCENT = 80
CHUNK = 256
CHUNK_BYTES = 8 << 20
FLUSH_ENTRIES = 1_000_000
BUCKET_BYTES = 8 << 20
BLOCK_SCHEMA = "bucket int, keys binary, sizes binary, nodes binary"
RANKED_SCHEMA = "part int, nodes binary, keys binary, holders binary"


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest ``doc_id`` that similarity links
    reach. Texts that are null or hold no word have no shingles and only reach
    themselves. Rows without a ``doc_id`` are returned with a null component
    unless a copy or a similar text has an id. Other columns are ignored.
    """
    labelled = _labelled(docs, width, percent)
    lowest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    return labelled.join(lowest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")
    )


def one_of_similar(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Keeps one row of each group of similar documents, the one with the lowest ``doc_id``.

    Rows without an id come last, and rows that share one are told apart by
    their text. Texts without shingles are similar to nothing and all stay.
    """
    rows = _labelled(docs, width, percent).where("label is not null")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    rows = stored(rows.groupBy("label", row.alias("row")).agg(F.count("*").alias("copies")), "labels")
    rows = rows.join(rows.groupBy("label").agg(F.min("row").alias("first")), "label")
    rows = rows.select(
        F.col("row.doc_id").alias("that_id"), F.col("row.text_key").alias("that_key"), "copies",
        F.col("row").eqNullSafe(F.col("first")).alias("stays"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("that_id")) & (F.col("text_key") == F.col("that_key"))
    kept = docs.withColumn("text_key", F.xxhash64("text")).join(rows.where("not stays"), same, "left_anti")
    repeated = rows.where("stays and copies > 1")
    if not repeated.isEmpty():
        single = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
        kept = kept.join(repeated, same, "left_anti").unionByName(single)
    return kept.select(docs.columns)


def _labelled(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each row's ``doc_id``, ``text_key``, ``n_shingles`` and the label of its group, null without shingles."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    total = text_bytes(docs)
    described = "doc_id long, text_key long, n_shingles long, node long, need long"
    sets = stored(docs.mapInArrow(_describer(width, percent), described), "sets")

    n_buckets = bucket_count(total, BUCKET_BYTES)
    first = docs.select("text").mapInArrow(_text_signer(width, percent, n_buckets), BLOCK_SCHEMA)
    counts = _exchange(first, _shared_counter(n_buckets // 8 + 1), "part int, nodes binary, counts binary")
    shared = counts.groupBy("part").applyInPandas(_sum_counts, "node long, shared long")
    chosen = (
        sets.join(shared, "node").where("shared >= need")
        .groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row"))
        .select("row.doc_id", "row.text_key")
    )
    kept = docs.join(chosen, ["doc_id", "text_key"], "left_semi").select("text")
    unnamed = docs.where("doc_id is null").join(chosen.where("doc_id is null"), "text_key", "left_semi")
    kept = kept.unionByName(unnamed.select("text").distinct())
    kept = stored(kept.mapInArrow(_set_writer(width), "node long, shingles binary"), "shingles")

    kept_bytes = kept.agg(F.coalesce(F.sum(F.length("shingles")), F.lit(0))).first()[0]
    n_buckets = bucket_count(kept_bytes, BUCKET_BYTES)
    ranked = _exchange(kept.mapInArrow(_set_signer(n_buckets), BLOCK_SCHEMA), _ranker(n_buckets), RANKED_SCHEMA)
    rarest = ranked.groupBy("part").applyInPandas(_rarest_signer(percent, n_buckets), BLOCK_SCHEMA)
    clusters = connected_components(_exchange(rarest, _star_edges, "a long, b long"))
    links = _compare_clusters(kept, clusters, percent)
    groups = connected_components(links)

    labelled = sets.join(groups.withColumnRenamed("component", "reached"), sets.node == groups.node, "left")
    return labelled.select("doc_id", "text_key", "n_shingles", F.coalesce("reached", sets.node).alias("label"))


def _exchange(blocks: DataFrame, reduce, schema: str) -> DataFrame:
    return blocks.groupBy("bucket").applyInPandas(reduce, schema)


# ---- shingle sets ----------------------------------------------------------


def _sets(text: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in slices(text):
        yield first, *distinct_per_text(*shingle_hashes(*word_hashes(data, offsets), width))


def _nodes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _describer(width: int, percent: int):
    def describe(batches):
        for batch in batches:
            for first, values, offsets in _sets(batch.column("text"), width):
                sizes = np.diff(offsets)
                full = sizes > 0
                columns = [
                    batch.column("doc_id").slice(first, len(sizes)).cast(pa.int64()),
                    batch.column("text_key").slice(first, len(sizes)), pa.array(sizes, pa.int64()),
                    pa.array(_nodes(values, offsets), mask=~full), pa.array(first_shingles(sizes, percent)[1]),
                ]
                names = ["doc_id", "text_key", "n_shingles", "node", "need"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return describe


def _without_empty(offsets: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], offsets[1:][np.diff(offsets) > 0]])


def _set_writer(width: int):
    def write(batches):
        for batch in batches:
            for _, values, offsets in _sets(batch.column("text"), width):
                full = np.diff(offsets) > 0
                raw = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_nodes(values, offsets)[full]), pa.array(raw, pa.binary())], ["node", "shingles"]
                )

    return write


# ---- signatures ------------------------------------------------------------


def first_shingles(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many first shingles of each set to look at, and how many of them a similar set has among its own.

    A set of ``n`` shingles lacks at most ``n - least`` of those it would share with
    a similar one, so that many more shingles than ``k`` hold the first ``k`` common ones.
    """
    least = lambda n: -(-percent * n // 100)
    common = lambda n: np.minimum(3 * (n - least(n)) + 1, least(n))
    return sizes - least(sizes) + common(sizes), common(least(sizes))


class _Blocks:
    """Collects signatures and hands them out as one row per bucket."""

    def __init__(self, n_buckets: int):
        self.n_buckets, self.held, self.entries = n_buckets, [], 0

    def add(self, nodes: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> bool:
        self.held.append((nodes, keys, counts))
        self.entries += len(keys)
        return self.entries >= FLUSH_ENTRIES

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.entries:
            return
        nodes, keys, counts = (np.concatenate(x) for x in zip(*self.held, strict=True))
        self.held, self.entries = [], 0
        # Copies have the same signatures, so one of them stands for all.
        once = np.zeros(len(nodes), bool)
        once[np.unique(nodes, return_index=True)[1]] = True
        nodes, keys, counts = nodes[once], keys[np.repeat(once, counts)], counts[once]
        owner = np.repeat(np.arange(len(nodes)), counts)
        bucket = bucket_of(keys, self.n_buckets)
        order = np.argsort(bucket, kind="stable")
        bucket, owner = bucket[order], owner[order]
        rows, sets = _runs(bucket), _runs(bucket, owner)
        sizes = np.diff(np.append(sets, len(owner)))
        first_set = np.searchsorted(sets, rows)
        columns = [
            pa.array(bucket[rows], pa.int32()), _cut(pack40(keys[order]), rows * 5),
            _cut(sizes.astype("<i4").tobytes(), first_set * 4), _cut(nodes[owner[sets]].astype("<i8").tobytes(), first_set * 8),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "keys", "sizes", "nodes"])


def _cut(data: bytes, starts: np.ndarray) -> pa.Array:
    """Binary values that start at the given places of ``data``, each up to the next."""
    ends = np.append(starts, len(data)).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data)])


def _text_signer(width: int, percent: int, n_buckets: int):
    def run(batches):
        blocks = _Blocks(n_buckets)
        for batch in batches:
            for _, values, offsets in _sets(batch.column("text"), width):
                offsets = _without_empty(offsets)
                sizes = np.diff(offsets)
                counts = first_shingles(sizes, percent)[0]
                first = np.arange(len(values)) - np.repeat(offsets[:-1], sizes) < np.repeat(counts, sizes)
                if blocks.add(_nodes(values, offsets), mix(values[first]), counts):
                    yield from blocks.flush()
        yield from blocks.flush()

    return run


def _set_signer(n_buckets: int):
    def run(batches):
        blocks = _Blocks(n_buckets)
        for batch in batches:
            raw = [np.frombuffer(x.as_py(), np.uint64) for x in batch.column("shingles")]
            nodes = batch.column("node").to_numpy()
            for i in range(0, len(raw), 500):
                some = raw[i : i + 500]
                if blocks.add(nodes[i : i + 500], mix(np.concatenate(some)), np.array([len(x) for x in some])):
                    yield from blocks.flush()
        yield from blocks.flush()

    return run


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _ranker(n_parts: int):
    """Adds to each shingle of a bucket how many sets hold it; the rows are dealt by set."""

    def rank(block: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([unpack40(x) for x in block["keys"]])
        nodes = np.repeat(joined(block["nodes"], "<i8"), joined(block["sizes"], "<i4"))
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        once = _runs(keys, nodes)
        keys, nodes = keys[once], nodes[once]
        lengths = np.diff(np.append(_runs(keys), len(keys)))
        holders = np.repeat(lengths, lengths).astype("<i4")
        part = bucket_of(mix(nodes.view(np.uint64)), n_parts)
        order = np.lexsort((nodes, part))
        rows = []
        for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            rows.append((part[at[0]], nodes[at].tobytes(), pack40(keys[at]), holders[at].tobytes()))
        return pd.DataFrame(rows, columns=["part", "nodes", "keys", "holders"])

    return rank


def _rarest_signer(percent: int, n_buckets: int):
    """Deals the rarest shingles of each set: one more than a similar set may lack, and one in case two have the same key."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, holders = joined(rows["nodes"], "<i8"), joined(rows["holders"], "<i4")
        keys = np.concatenate([unpack40(x) for x in rows["keys"]])
        order = np.lexsort((keys, holders, nodes))
        nodes, holders, keys = nodes[order], holders[order], keys[order]
        heads = _runs(nodes)
        sizes = np.diff(np.append(heads, len(nodes)))
        place = np.arange(len(nodes)) - np.repeat(heads, sizes)
        chosen = (place < np.repeat((100 - percent) * sizes // 100 + 2, sizes)) & (holders > 1)
        blocks = _Blocks(n_buckets)
        counts = np.add.reduceat(chosen.astype(np.int64), heads)
        blocks.add(nodes[heads], mix(keys[chosen]), counts)
        found = [batch.to_pandas() for batch in blocks.flush()]
        return pd.concat(found) if found else pd.DataFrame(columns=["bucket", "keys", "sizes", "nodes"])

    return run


def _shared_entries(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Entries of one bucket whose signature occurs in more than one set: the set, and the lowest set that has it."""
    keys = np.concatenate([unpack40(x) for x in block["keys"]])
    again = occurs_again(keys)
    keys, nodes = keys[again], np.repeat(joined(block["nodes"], "<i8"), joined(block["sizes"], "<i4"))[again]
    if not len(keys):
        return nodes, nodes
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lengths = np.diff(np.concatenate([heads, [len(keys)]]))
    low = np.minimum.reduceat(nodes, heads)
    shared = np.repeat(low != np.maximum.reduceat(nodes, heads), lengths)
    return nodes[shared], np.repeat(low, lengths)[shared]


def _shared_counter(n_parts: int):
    """Counts the shared signatures of each set in a bucket; the counts are dealt by set into one row per part."""

    def count(block: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([unpack40(x) for x in block["keys"]])
        nodes = np.repeat(joined(block["nodes"], "<i8"), joined(block["sizes"], "<i4"))
        again = occurs_again(keys)
        keys, nodes = keys[again], nodes[again]
        # A copy repeats all signatures of its set, and each counts once.
        order = np.lexsort((keys, nodes))
        keys, nodes = keys[order], nodes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes = keys[new], nodes[new]
        nodes, counts = np.unique(nodes[occurs_again(keys)], return_counts=True)
        part = bucket_of(mix(nodes.view(np.uint64)), n_parts)
        order = np.argsort(part, kind="stable")
        part, nodes, counts = part[order], nodes[order], counts[order].astype("<i4")
        cuts = np.append(_runs(part), len(part)) if len(part) else [0]
        rows = [(part[a], nodes[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pd.DataFrame(rows, columns=["part", "nodes", "counts"])

    return count


def _sum_counts(rows: pd.DataFrame) -> pd.DataFrame:
    nodes, at = np.unique(joined(rows["nodes"], "<i8"), return_inverse=True)
    return pd.DataFrame({"node": nodes, "shared": np.bincount(at, joined(rows["counts"], "<i4"), len(nodes)).astype(np.int64)})


def _star_edges(block: pd.DataFrame) -> pd.DataFrame:
    nodes, low = _shared_entries(block)
    edges = pd.DataFrame({"a": nodes, "b": low}).drop_duplicates()
    return edges[edges["a"] != edges["b"]]


# ---- exact comparison ------------------------------------------------------


def _compare_clusters(kept: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links that connect the similar members of each cluster.

    Members are dealt into chunks. Each chunk is compared on its own first, together
    with the cluster's lowest member. Members that reach it need no comparison with
    each other; every other one is still compared with all members.
    """
    members = stored(clusters.join(kept.select("node", F.length("shingles").alias("size")), "node"), "members")
    dealt = members.join(members.groupBy("component").agg(_chunks(F.lit(True)).alias("chunks")), "component")
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    own = F.array(F.pmod(F.xxhash64("node"), "chunks"))
    chunk = F.explode(F.when(F.col("node") == F.col("component"), every).otherwise(own))
    pieces = dealt.select("*", chunk.alias("chunk")).select("node", "size", F.xxhash64("component", "chunk").alias("piece"))
    links = stored(_compare_pieces(kept, pieces, percent), "links")

    reached = links.select(F.col("a").alias("node"), F.col("b").alias("component"), F.lit(False).alias("apart")).distinct()
    rest = dealt.where("chunks > 1").drop("chunks").join(reached, ["node", "component"], "left")
    rest = rest.withColumn("apart", F.coalesce("apart", F.col("node") != F.col("component")))
    parts = rest.groupBy("component").agg(_chunks(F.col("apart")).alias("far"), _chunks(~F.col("apart")).alias("near"))
    rest = stored(rest.join(parts.where("far > 0"), "component"), "apart")
    if rest.isEmpty():
        return links
    chunk = F.when(F.col("apart"), F.pmod(F.xxhash64("node"), "far")).otherwise(F.col("far") + F.pmod(F.xxhash64("node"), "near"))
    others = F.sequence(F.lit(0), F.col("far") - 1 + F.when(F.col("apart"), F.col("near")).otherwise(0))
    pieces = rest.select("*", chunk.alias("chunk"), F.explode(others).alias("other")).select(
        "node", "size", F.xxhash64("component", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("piece")
    )
    return links.union(_compare_pieces(kept, pieces, percent))


def _chunks(chosen) -> F.Column:
    """Chunks for the chosen members of a cluster, so that each holds about ``CHUNK`` sets or ``CHUNK_BYTES`` at most."""
    number = F.count_if(chosen) / CHUNK
    return F.ceil(F.greatest(number, F.sum(F.when(chosen, F.col("size")).otherwise(0)) / CHUNK_BYTES))


def _compare_pieces(kept: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """Compares the sets of each piece; a task holds about as many bytes however often a set is repeated."""
    tasks = bucket_count(pieces.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    return (
        pieces.join(kept, "node").withColumn("task", F.pmod("piece", F.lit(tasks)))
        .groupBy("task").applyInPandas(_piece_linker(percent), "a long, b long")
    )


def _piece_linker(percent: int):
    """Links each set of a piece to the lowest one that it reaches there."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        for _, piece in rows.drop_duplicates(["piece", "node"]).sort_values("node").groupby("piece"):
            nodes = piece["node"].to_numpy()
            labels = linked_labels([np.frombuffer(x, np.uint64) for x in piece["shingles"]], percent)
            away = labels != np.arange(len(nodes))
            a.append(nodes[away])
            b.append(nodes[labels[away]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def linked_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that exact similarity links reach."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    order = np.argsort(values := np.concatenate(sets), kind="stable")
    owner = np.repeat(np.arange(n), sizes)[order]
    values = values[order]
    heads = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(heads) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    overlap = np.zeros((n, n), np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        grid = np.zeros((n, min(4096, int(column[b - 1]) - low + 1)), np.float32)
        grid[owner[a:b], column[a:b] - low] = 1
        overlap += grid @ grid.T
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    return first_reached(linked)
