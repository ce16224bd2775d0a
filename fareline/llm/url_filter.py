"""Allows or blocks web addresses by rules, and by a learned score where no rule fits.

The score is a logistic regression on hashed character n-grams of host and
path, fitted on a small table of labelled addresses. Everything is built from
DataFrame functions and the ``pyspark.ml`` pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4)
FEATURES = 1 << 14
LABELLED_ROWS = 5000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``host/path`` and what to do with that host, its subdomains, and paths that start so."""

    prefix: str
    verdict: str


def url_parts(url) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for a null address or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r.prefix), r)):
        name, slash, rest = rule.prefix.partition("/")
        same = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fits.append(F.when(same, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<prefix: string, verdict: string>")


def with_grams(urls: DataFrame) -> DataFrame:
    """Adds ``grams``: the character n-grams of ``host`` and ``path``, told apart by a leading mark."""
    def grams(text: Column, n: int) -> Column:
        last = F.greatest(F.length(text) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(n)))

    parts = [F.concat(F.lit("h^"), "host", F.lit("$")), F.concat(F.lit("p^"), "path", F.lit("$"))]
    marked = [F.transform(grams(p, n), lambda g, m=m: F.concat(F.lit(m), g)) for m, p in zip("hp", parts, strict=True) for n in GRAMS]
    return urls.withColumn("grams", F.concat(*marked))


def fit_url_model(labelled: DataFrame, max_rows: int = LABELLED_ROWS) -> PipelineModel | None:
    """Fits on at most ``max_rows`` distinct rows of ``labelled (host, path, verdict)``, chosen by hash.

    Returns None, which allows everything, unless both verdicts occur.
    """
    known = labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")).distinct()
    known = known.orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(max_rows)
    sample = with_grams(known).cache()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        stages = [
            HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
            LogisticRegression(maxIter=30, regParam=0.001, probabilityCol="chances", rawPredictionCol="raw", predictionCol="guess"),
        ]
        return Pipeline(stages=stages).fit(sample)
    finally:
        sample.unpersist()


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: PipelineModel | None) -> DataFrame:
    """Judges the ``url`` of every row.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits),
    ``verdict`` (the rule's, else the model's) and ``block_score`` (the model's
    probability of ``block``; null without a model). Other columns are ignored.
    """
    host, path = url_parts("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        urls = urls.withColumn("block_score", F.lit(None).cast("double"))
    else:
        urls = model.transform(with_grams(urls)).withColumn("block_score", F.get(vector_to_array("chances"), F.lit(1)))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return urls.select(
        "page_id", "host", "path", F.col("matched.prefix").alias("rule"),
        F.coalesce("matched.verdict", learned).alias("verdict"), "block_score",
    )


def labelled_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Addresses that a rule decides, as training rows."""
    judged = judge_urls(pages, rules, None).where("rule is not null")
    return judged.select("host", "path", "verdict")
