"""Exact search for the vectors with the highest integer inner products.

Components are turned into whole numbers (``floor(scale * x)``), so scores are
exact and ties are real. Queries are dealt into blocks and candidates into
shards; each pair of a block and a shard is one tile, a matrix product that
keeps only the best of its shard for every query. The lists of a query's tiles
are then merged as a tree, ``MERGED`` lists at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored

SCALE = 256
BLOCK_ROWS, SHARD_ROWS = 1 << 15, 1 << 14
STRIP_SCORES = 1 << 22
MERGED = 16
_LONG = np.iinfo(np.int64)
_TILE = "query long, query_id long, shard long, best array<struct<lost: long, vec_id: long, row: long>>"


def top_matches(vectors: DataFrame, queries: Column | str, k: int = 5, scale: int = SCALE) -> DataFrame:
    """The ``k`` best matches, among all other rows, of each row for which ``queries`` is true.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, rows without one last. Vectors that are null or that hold null or non-finite
    components take no part, and vectors of different lengths don't meet. A query
    with fewer than ``k`` candidates has them all. Rows are told apart even if
    their ids or vectors repeat, so a query meets its own copies. Scores beyond
    64 bits are cut to the nearest such number. Other columns are ignored.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    asked = F.coalesce(F.expr(queries) if isinstance(queries, str) else queries, F.lit(False))
    rows = stored(
        vectors.where(usable).select("vec_id", numbers.alias("vector"), asked.alias("asked"), F.monotonically_increasing_id().alias("row")),
        "vectors",
    )
    n_rows, n_asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks, shards = -(-n_asked // BLOCK_ROWS) or 1, -(-n_rows // SHARD_ROWS) or 1

    def every(column, dealt, n):
        """One row per block (or shard) that the row must meet, beside its own shard (or block)."""
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(column), F.pmod(F.xxhash64("row"), F.lit(dealt[1])).cast("int").alias(dealt[0])

    asking = rows.where("asked").select("asked", "row", "vec_id", "vector", *every("shard", ("block", blocks), shards))
    offered = rows.select(F.lit(False).alias("asked"), "row", "vec_id", "vector", *every("block", ("shard", shards), blocks))
    tiles = asking.unionByName(offered).groupBy("block", "shard").applyInArrow(_tile(k, scale), _TILE)
    while shards > 1:
        shards = -(-shards // MERGED)
        tiles = tiles.groupBy("query", "query_id", F.expr(f"shard div {MERGED}").alias("shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        )
    found = tiles.select("query_id", F.posexplode("best").alias("place", "match"))
    return found.select(
        "query_id", (F.col("place") + 1).alias("rank"),
        F.when(F.col("match.vec_id") < _LONG.max, F.col("match.vec_id")).alias("vec_id"), F.bitwise_not("match.lost").alias("score"),
    )


def _matrices(table: pa.Table, scale: int):
    """Row keys, ids and whole-number components for each vector length, in the order of the ids."""
    vectors = pa.concat_arrays(table["vector"].chunks)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    row = table["row"].to_numpy()
    ids = table["vec_id"].fill_null(_LONG.max).to_numpy()
    flat = np.floor(scale * vectors.flatten().to_numpy())
    starts = np.cumsum(lengths) - lengths
    out = {}
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        at = at[np.lexsort((row[at], ids[at]))]
        out[length] = row[at], ids[at], flat[starts[at][:, None] + np.arange(length)]
    return out


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, in the fastest number type that can hold them."""
    with np.errstate(over="ignore"):
        reach = np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() * 1.001
    if reach < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if reach < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    if not a.shape[1]:
        return np.zeros((len(a), len(b)), np.int64)
    return np.clip(whole(a).astype(object) @ whole(b).astype(object).T, _LONG.min + 1, _LONG.max).astype(np.int64)


def best_columns(score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row, ties to the first columns."""
    k = min(k, score.shape[1])
    least = np.partition(score, score.shape[1] - k, axis=1)[:, score.shape[1] - k]
    row, column = np.nonzero(score >= least[:, None])
    order = np.lexsort((column, ~score[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _tile(k: int, scale: int):
    match = pa.struct([("lost", pa.int64()), ("vec_id", pa.int64()), ("row", pa.int64())])
    kinds = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("shard", pa.int64()), ("best", pa.list_(match))])

    def tile(rows: pa.Table) -> pa.Table:
        asking, offered, parts = rows.filter(rows["asked"]), rows.filter(pc.invert(rows["asked"])), []
        if len(asking) and len(offered):
            shard = asking["shard"][0].as_py()
            theirs = _matrices(offered, scale)
            for length, (rows, ids, asked) in _matrices(asking, scale).items():
                if length not in theirs:
                    continue
                other_rows, other_ids, other = theirs[length]
                # One more than k, as a query may find itself.
                strip = max(1, STRIP_SCORES // len(other))
                for low in range(0, len(rows), strip):
                    score = scores(asked[low : low + strip], other)
                    at, column = best_columns(score, k + 1)
                    others = other_rows[column] != rows[low + at]
                    at, column = at[others], column[others]
                    place = np.arange(len(at)) - np.searchsorted(at, at)
                    at, column = at[place < k], column[place < k]
                    asker, sizes = np.unique(at, return_counts=True)
                    found = pa.StructArray.from_arrays(
                        [pa.array(~score[at, column]), pa.array(other_ids[column]), pa.array(other_rows[column])], fields=list(match)
                    )
                    best = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), found)
                    columns = [pa.array(rows[low + asker]), pa.array(ids[low + asker]), pa.array(np.full(len(asker), shard, np.int64)), best]
                    parts.append(pa.Table.from_arrays(columns, schema=kinds))
        return pa.concat_tables(parts) if parts else kinds.empty_table()

    return tile
