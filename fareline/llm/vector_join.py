"""Near-duplicate vectors by p-stable hashing, verified by exact cosines.

Normalised vectors are projected on random directions and quantised; vectors
that agree on all ``PROJECTIONS`` of a table meet in a bucket. Two vectors with a
cosine of 0.95 meet in one of the ``TABLES`` with a probability over 0.99. Exact
copies are joined first. The members of a bucket are compared in blocks, so
that a bucket of any size is spread over tasks and pairs are never listed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components, first_reached
from fareline.llm.hashing import mix
from fareline.llm.tables import stored

COSINE = 0.95
TABLES, PROJECTIONS, WIDTH = 20, 11, 2.0
CHUNK = 1024
TASK_ROWS = 30_000


def bucket_codes(unit: np.ndarray, seed: int = 11) -> np.ndarray:
    """One 64-bit bucket code per vector and table."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    directions = rng.normal(size=(unit.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((unit @ directions + rng.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH).astype(np.int64)
    factors = rng.integers(0, 2**63, PROJECTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes = (steps.view(np.uint64).reshape(len(unit), TABLES, PROJECTIONS) * factors).sum(axis=2, dtype=np.uint64)
    return mix(codes + np.uint64(unit.shape[1])).view(np.int64)


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links vectors whose cosine is ``cosine`` or more.

    Returns one row per row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id that links reach) and ``kept``
    (whether that is the row's own id). Vectors that are null, empty or zero, or
    that hold null or non-finite components, link with nothing, and neither do
    vectors of different lengths. Other columns are ignored.
    """
    wide = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False),
    )
    wide = wide.withColumn("vector", F.when(usable, F.col("vector")))
    nodes = stored(
        wide.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "vectors",
    )

    def hashed(batches):
        for rows in batches:
            for _, same in rows.groupby(rows["vector"].str.len()):
                units = _units(same["vector"].to_numpy())
                yield pd.DataFrame({"node": same["node"], "codes": list(bucket_codes(units))})

    codes = stored(nodes.select("node", "vector").mapInPandas(hashed, "node long, codes array<long>"), "codes")
    places = codes.select("node", F.posexplode("codes").alias("table", "code"))
    full = places.groupBy("table", "code").agg(F.count("*").alias("n")).where("n > 1")
    pieces = places.join(full, ["table", "code"]).withColumn("chunks", F.ceil(F.col("n") / CHUNK))
    pieces = pieces.withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks"))
    pieces = pieces.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    low, high = F.least("chunk", "other"), F.greatest("chunk", "other")
    pieces = stored(pieces.select("node", "table", "chunk", (low != high).alias("across"), F.xxhash64("table", "code", low, high).alias("piece")), "pieces")
    tasks = -(-pieces.count() // TASK_ROWS) or 1
    compared = pieces.join(nodes, "node").join(codes, "node").withColumn("task", F.pmod("piece", F.lit(tasks)))
    found = stored(compared.groupBy("task").applyInPandas(_comparer(cosine), "node long, reached long, links long"), "found")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(links, "node", "left").join(groups, "node", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("reached")
    )
    out = wide.join(nodes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("reached", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of unit length; scaling by the largest component first keeps extreme ones finite."""
    rows = np.stack(vectors).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _comparer(cosine: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece")
        nodes, copies, chunks = (rows[c].to_numpy() for c in ("node", "copies", "chunk"))
        tables, across, codes = rows["table"].to_numpy(), rows["across"].to_numpy(), np.stack(rows["codes"].to_numpy())
        vectors, pieces = rows["vector"].to_numpy(), rows["piece"].to_numpy()
        cuts = [0, *(np.flatnonzero(pieces[1:] != pieces[:-1]) + 1), len(rows)]
        out = [pd.DataFrame({"node": nodes[:0], "reached": nodes[:0], "links": nodes[:0]})]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            piece = slice(low, high)
            unit = _units(vectors[piece])
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            node, labels, new = nodes[piece], first_reached(linked), linked.copy()
            for code in codes[piece, : tables[low]].T:
                new &= code[:, None] != code[None, :]
            if across[low]:
                new &= chunks[piece, None] != chunks[None, piece]
            links = new @ copies[piece]
            found = pd.DataFrame({"node": node, "reached": node[labels], "links": links})
            out.append(found[(links > 0) | (labels != np.arange(len(node)))])
        return pd.concat(out)

    return compare
