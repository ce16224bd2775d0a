"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Labels every node of ``links (a, b)`` with the smallest node it reaches.

    Returns ``(node, component)`` for the nodes that occur in a link. Each
    round hangs the larger neighbours of a node, then its smaller ones, on its
    smallest neighbour; the rounds end when the links no longer change, which
    takes about the logarithm of the longest path. Each round's links are
    written to the shared folder. Nulls and self-links are ignored.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b and a is not null and b is not null").distinct(),
        "links",
    )
    state = _state(edges)
    while state[0]:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        smallest = smallest.select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = stored(
            small.select("a", F.col("low").alias("b"))
            .union(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(),
            "links",
        )
        now = _state(edges)
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the link set: its size and an order-free hash sum."""
    row = edges.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count_distinct("a")
    ).first()
    return tuple(row)


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean link matrix, the first row that links reach."""
    labels = np.full(len(linked), -1)
    for first in range(len(linked)):
        if labels[first] < 0:
            front = np.zeros(len(linked), bool)
            front[first] = True
            while front.any():
                labels[front] = first
                front = linked[front].any(axis=0) & (labels < 0)
    return labels
