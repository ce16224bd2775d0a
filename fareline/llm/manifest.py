"""A Merkle manifest of a dataset: one root for all rows, and each row's proof.

The rows of every group (say, a source) are the leaves of a tree, and the roots
of these trees are the leaves of one more. Each node is labelled with the
interval of leaf ranks it covers. A level's nodes find their ancestors by
joining on the tree and the ancestor's bucket of ranks with containment of the
intervals; their siblings are what their own interval leaves of the parent's.
Levels shrink by ``FAN_OUT``, so no step gathers more than that many nodes, no
matter how many rows a group has.

A row's ``path`` holds, from its parent up to the root, the digests before and
after it. ``folded`` recomputes the root from a row's digest and its path, which
shows that the row is unchanged without reading any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.tables import stored

FAN_OUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (hex) of the columns, each as byte count, colon and value, or ``-`` if null."""
    fields = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def path_digest(path: Column | str) -> Column:
    """SHA-256 (hex) of all digests on a path, in order."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"]))), 256)


def folded(digest: Column | str, path: Column | str) -> Column:
    """The root that a row with this digest and path leads to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def build_manifest(
    docs: DataFrame, columns=COLUMNS, group: str = "source", order: str = "doc_id", keep: dict[str, Column] | None = None
) -> DataFrame:
    """The manifest of ``docs``: each row's ``leaf``, ``subroot``, ``root`` and ``path``.

    Leaves hash ``columns``. Within a ``group`` they ascend by ``order``, equal
    rows side by side; groups ascend as well, and nulls come first in both. The
    result has one row per row, with ``order`` and the columns ``keep`` as they
    are computed on ``docs``. An empty table has an empty manifest. Columns that
    are not named take no part.
    """
    kept = F.struct(F.col(order).alias("order"), *[c.alias(f"kept_{n}") for n, c in (keep or {}).items()])
    leaves = stored(
        docs.select(F.col(group).alias("group"), F.col(order).alias("place"), row_digest(*columns).alias("digest"), kept.alias("row")),
        "leaves",
    )
    leaves = _ranked(leaves)
    levels = _levels(leaves)
    tops = _tops(leaves, levels)
    # Trees lie in the order of their groups, so their number ranks them.
    subtrees = _ranked(tops.select(F.lit(0).alias("group"), F.col("tree").alias("place"), "digest", F.struct("tree").alias("row")))
    upper = _levels(subtrees)
    root = _tops(subtrees, upper).first()
    nowhere = subtrees.select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast(_PATH).alias("path")).distinct()
    reached = _paths(subtrees, upper, nowhere).select(F.col("row.tree").alias("tree"), F.col("digest").alias("subroot"), "path")
    rows = _paths(leaves, levels, stored(reached, "subroots"))
    return rows.select(
        F.col("row.order").alias(order), F.col("digest").alias("leaf"), "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"), "path",
        *[F.col(f"row.kept_{n}").alias(n) for n in keep or {}],
    )


_PATH = "array<struct<before: string, after: string>>"


def _ranked(leaves: DataFrame) -> DataFrame:
    """Gives each leaf its tree, the tree's size and the rank interval ``[low, high)``.

    Rows are sorted over all tasks at once and numbered where they lie; only the
    counts per group and task are summed up, so one group may hold most rows.
    """
    by = [F.asc_nulls_first("group"), F.asc_nulls_first("place"), F.asc("digest")]
    numbered = stored(
        leaves.repartitionByRange(*by).sortWithinPartitions(*by)
        .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}),
        "ranked",
    )
    tree = Window.partitionBy("group")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = numbered.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        F.col("group").alias("run_group"), F.col("part").alias("run_part"), "first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(tree).alias("size"), F.min("first").over(tree).alias("tree"),
    )
    here = (F.col("part") == F.col("run_part")) & F.col("group").eqNullSafe(F.col("run_group"))
    low = F.col("at") - F.col("first") + F.col("before")
    return numbered.join(runs, here).select("tree", "size", low.alias("low"), (low + 1).alias("high"), "digest", "row")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The inner nodes of all trees, one table per level from the leaves up, each with its children."""
    tallest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes, width = [], leaves, 1
    while width < tallest:
        child = [c for c in ("low", "high", "digest", "row") if c in nodes.columns]
        nodes = nodes.where(F.col("size") > width)
        width *= FAN_OUT
        nodes = nodes.groupBy("tree", F.expr(f"low div {width}").alias("bucket")).agg(
            F.first("size").alias("size"), F.min("low").alias("low"), F.max("high").alias("high"),
            F.array_sort(F.collect_list(F.struct(*child))).alias("children"),
        )
        nodes = stored(nodes.withColumn("digest", F.sha2(F.concat_ws("", "children.digest"), 256)), "nodes")
        levels.append(nodes)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The topmost node of each tree."""
    tops = [n.where("high - low = size").select("tree", "digest", "size", "high") for n in (leaves, *levels)]
    out = tops[0]
    for one in tops[1:]:
        out = out.union(one)
    return out.select("tree", "digest")


def _paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its path; ``above`` has ``(tree, subroot, path)`` of what lies over each tree."""
    nodes = None
    for height in range(len(levels), 0, -1):
        parents = levels[height - 1]
        attached = parents.where("high - low = size").join(above, "tree")
        if nodes is not None:
            bucket = F.expr(f"low div {FAN_OUT**height}")
            over = nodes.select("tree", bucket.alias("bucket"), F.col("low").alias("from"), F.col("high").alias("to"), "subroot", "path")
            inner = parents.where("high - low < size").join(over, ["tree", "bucket"]).where("low >= from and high <= to")
            attached = attached.unionByName(inner.select(attached.columns))
        nodes = attached.select("tree", "children", F.explode("children").alias("node"), "subroot", F.col("path").alias("upper"))
        before = F.filter("children", lambda c: c["high"] <= F.col("node.low"))["digest"]
        after = F.filter("children", lambda c: c["low"] >= F.col("node.high"))["digest"]
        step = F.struct(F.concat_ws("", before).alias("before"), F.concat_ws("", after).alias("after"))
        nodes = nodes.select("tree", "node.*", "subroot", F.concat(F.array(step), "upper").alias("path"))
    alone = leaves.where("size = 1").join(above, "tree").select("tree", "low", "high", "digest", "row", "subroot", "path")
    return alone if nodes is None else nodes.unionByName(alone)
