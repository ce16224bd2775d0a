import hashlib

import pytest
from pyspark.sql import functions as F

from fareline.llm.manifest import build_manifest, folded, path_digest, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree long, row int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """The root over a list of digests, and each one's siblings on the way there."""
    siblings, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    siblings[leaf] += [digests[j] for j in run if j != i]
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        digests = [h(*(digests[i] for i in run)) for run in runs]
    return digests[0], siblings


def brute_force(rows):
    def leaf(row):
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    first = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = []
    for source in first:
        ordered = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        built.append((ordered, [leaf(r) for r in ordered], *tree([leaf(r) for r in ordered])))
    root, above = tree([b[2] for b in built])
    return sorted(
        (repr(row[0]), digest, subroot, root, h(*own, *over))
        for (ordered, leaves, subroot, siblings), over in zip(built, above, strict=True)
        for row, digest, own in zip(ordered, leaves, siblings, strict=True)
    )


def made_up_rows():
    rows = [(i * 7 % 1000, "web", "en", i, f"Text {i}" * (i % 5)) for i in range(300)]
    rows += [(2000 + i, f"site {i:02}", "de", None, "größer") for i in range(17)]
    rows += [(3000, None, None, None, None), (3001, None, "", 0, ""), (3002, "", "en", 1, "x" * 200_000), (None, "é", "en", 1, "no id")]
    rows += [(3003, "same", "en", 4, "copy")] * 18
    return [(*r, "clash", 1, 2) for r in rows]


@pytest.mark.parametrize("n", [0, 1, 16, 17, None])
def test_matches_brute_force(spark, n):
    rows = made_up_rows()[:n]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = build_manifest(docs, keep={"leaf_again": row_digest("doc_id", "source", "lang", "n_chars", "text")})
    found = manifest.select("doc_id", "leaf", "subroot", "root", path_digest("path"), folded("leaf", "path"), "leaf_again").collect()
    assert sorted((repr(r[0]), *r[1:5]) for r in found) == (brute_force(rows) if rows else [])
    assert all(r[5] == r["root"] and r["leaf_again"] == r["leaf"] for r in found)


def test_changed_rows_miss_the_root(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    received = row_digest("doc_id", "source", "lang", "n_chars", F.lower("text"))
    found = build_manifest(docs, keep={"received": received}).select("root", "leaf", "received", folded("received", "path")).collect()
    assert {root == reached for root, leaf, new, reached in found if leaf == new} == {True}
    assert {root == reached for root, leaf, new, reached in found if leaf != new} == {False}
