"""Finds benchmark passages inside documents, with DataFrame functions only.

Windows as long as an item are fingerprinted by SimHash and matched to item
fingerprints within a Hamming radius. The fingerprint is cut into one block
more than the radius, so two fingerprints within it agree on a block at least,
and an equi-join on blocks finds every such pair. Candidates are then verified
by the exact similarity of their shingles, each weighted by how often it occurs.

A similar window shares most of its shingles with the item, in whatever order,
so only windows that hold enough shingles of items of their length are taken,
and each is compared only with items of which it holds a rare shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.tables import stored

WIDTH = 5
SIMILARITY = 0.8
#: Texts that are 80 % alike differ in 10 of 64 bits, give or take 3.
RADIUS = 24
BROADCAST_ROWS = 500_000
#: Texts with candidate windows are marked by their hash modulo this number, so
#: that most others are left out before texts are shuffled. It bounds the broadcast.
MARKS = 1 << 20


def word_array(text) -> Column:
    """Lower-case words of a text; a text without words gives one empty word."""
    return F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), "[\\x09-\\x0D ]+")


def shingle_at(words, place) -> Column:
    return F.xxhash64(*[F.get(words, place + k) for k in range(WIDTH)])


def plain_shingles(words) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(words) - WIDTH), lambda i: shingle_at(words, i))


def numbered(shingles) -> Column:
    """Hashes each shingle with its ordinal among equal ones, so that sets of them are weighted."""
    return F.transform(
        shingles, lambda x, i: F.xxhash64(x, F.size(F.filter(F.slice(shingles, F.lit(1), i + 1), lambda y: y == x)))
    )


def fingerprinted(texts: DataFrame, shingles: str, name: str) -> DataFrame:
    """Replaces an array of shingles by ``<name>shingles`` and ``<name>code``, stored so that both are computed once."""
    texts = texts.withColumn(f"{name}weighted", numbered(F.col(shingles))).drop(shingles)
    texts = texts.withColumnRenamed(f"{name}weighted", f"{name}shingles")
    return stored(texts.withColumn(f"{name}code", simhash(F.col(f"{name}shingles"))), "fingerprints")


def simhash(shingles) -> Column:
    """64-bit SimHash: each bit is the majority of that bit over the shingles."""
    half = F.size(shingles) / 2
    ones = lambda b: F.aggregate(
        shingles, F.lit(0), lambda n, x: n + (F.call_function("getbit", x, b)).cast("int")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda code, b: code.bitwiseOR(
            F.when(ones(b) > half, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
        ),
    )


def hamming_blocks(code, radius: int = RADIUS) -> Column:
    """``radius + 1`` structs of block number and bits that together cover the fingerprint."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned(code, low).bitwiseAND(F.lit(2 ** (high - low) - 1).cast("long")).alias("bits"),
        )
        for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True))
    ])


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Benchmark items that occur in documents, exactly or with small edits.

    Returns ``doc_id``, ``item_id``, the best ``similarity`` of a window, for
    pairs that reach ``similarity``, and ``short``. Items of fewer than five
    words have no shingles: they are found as exact word sequences and marked
    as short, since ordinary prose may hold them too. Null texts and texts
    without words hold nothing. Repeated rows count once, rows without an id
    are reported under null, and other columns are ignored.
    """
    items = _passages(benchmark)
    leaks = _similar_windows(docs, items, similarity, radius).withColumn("short", F.lit(False))
    leaks = leaks.unionByName(_short_passages(docs, items))
    named = leaks.join(items.select("item_id", "passage"), "passage")
    return named.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.first("short").alias("short"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item of five words or more.

    Rows are judged by their own text: one that shares its id with a leaking row
    stays, and a leaking row without an id goes.
    """
    leaks = _similar_windows(docs, _passages(benchmark), similarity, radius)
    leaks = leaks.select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.xxhash64("text") == F.col("in_text"))
    return docs.join(leaks, same, "left_anti")


def _passages(benchmark: DataFrame) -> DataFrame:
    """Items with words: ``item_id``, their words ``item``, the number ``n`` of these and their hash ``passage``."""
    items = benchmark.select("item_id", word_array("text").alias("item")).where(F.get("item", F.lit(0)) != "")
    return stored(items.select("*", F.size("item").alias("n"), F.xxhash64("item").alias("passage")), "items")


def _short_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold the words of an item of fewer than ``WIDTH`` words in a row."""
    short = items.where(F.col("n") < WIDTH).select("passage", F.concat_ws(" ", "item").alias("run")).distinct()
    lengths = [row.n for row in items.where(F.col("n") < WIDTH).select("n").distinct().collect()]
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), word_array("text").alias("words"))
    runs_of = lambda n: F.when(F.size("words") >= n, F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.concat_ws(" ", F.slice("words", i, n))
    )).otherwise(F.array().cast("array<string>"))
    runs = F.array_distinct(F.concat(F.array().cast("array<string>"), *[runs_of(n) for n in lengths]))
    found = words.where(F.lit(bool(lengths))).select("doc_id", "text_key", F.explode(runs).alias("run")).join(short, "run")
    return found.select("doc_id", "text_key", "passage", F.lit(1.0).alias("similarity"), F.lit(True).alias("short"))


def _similar_windows(docs: DataFrame, items: DataFrame, similarity: float, radius: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``passage`` and ``similarity`` of windows that are as similar to an item as asked.

    A window is compared only with the items that it may resemble. Fingerprints
    that agree on several blocks meet in each; the first of them counts.
    """
    items = items.where(F.col("n") >= WIDTH).dropDuplicates(["passage"])
    items = stored(items.select("passage", "n", plain_shingles(F.col("item")).alias("plain")), "passages")
    windows = fingerprinted(_windows(docs, items, similarity), "plain", "")
    windows = windows.withColumn("passage", F.explode("passages")).drop("passages")
    windows = windows.withColumn("key", F.explode(hamming_blocks(F.col("code"), radius)))
    items = fingerprinted(items.drop("n"), "plain", "item_")
    items = items.withColumn("key", F.explode(hamming_blocks(F.col("item_code"), radius)))
    apart = F.col("code").bitwiseXOR(F.col("item_code"))
    first = F.get(F.filter(hamming_blocks(apart, radius), lambda b: b["bits"] == 0), F.lit(0))["block"]
    near = windows.join(items, ["passage", "key"]).where(F.bit_count(apart) <= radius).where(first == F.col("key.block"))
    common = F.size(F.array_intersect("shingles", "item_shingles"))
    near = near.withColumn("similarity", common / (F.size("shingles") + F.size("item_shingles") - common))
    return near.where(F.col("similarity") >= similarity).select("doc_id", "text_key", "passage", "similarity")


def _seeds(items: DataFrame, similarity: float) -> DataFrame:
    """Shingles of items by item length, each with the items that it makes candidates.

    A window similar to an item of ``m`` shingles holds at least
    ``similarity * m`` of them, and so at least one of any set that leaves fewer
    out. The shingles that the fewest items use make up that set, so a phrase
    that many items share brings up none of them.
    """
    spots = items.select("passage", "n", F.posexplode("plain").alias("spot", "seed"))
    spots = spots.join(spots.groupBy("seed").agg(F.count("*").alias("uses")), "seed")
    rank = F.row_number().over(Window.partitionBy("passage").orderBy("uses", "seed", "spot"))
    size = F.col("n") - WIDTH + 1
    spots = spots.withColumn("rare", rank <= size - F.ceil(similarity * size - 1e-6) + 1)
    return spots.groupBy("n", "seed").agg(F.collect_set(F.when(F.col("rare"), F.col("passage"))).alias("passages"))


def _windows(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Item-sized windows that could be as similar to an item as asked.

    Returns ``doc_id``, ``text_key``, the window's shingles ``plain`` and the
    ``passages`` it may resemble. Sets of ``a`` and ``b`` shingles reach a
    similarity ``s`` only with ``s * (a + b) / (1 + s)`` in common, so a window
    needs as many places whose shingle occurs in an item of its length. Each
    window start is taken under the first such place at or after it, and thus once.
    """
    seeds = stored(_seeds(items, similarity), "seeds")
    if seeds.count() <= BROADCAST_ROWS:
        seeds = F.broadcast(seeds)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    words = texts.select("doc_id", "text_key", word_array("text").alias("words")).where(F.size("words") >= WIDTH)
    places = words.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - WIDTH)).alias("place"))
    places = places.select(
        "doc_id", "text_key", "place", (F.size("words") - WIDTH + 1).alias("size"),
        shingle_at(F.col("words"), F.col("place")).alias("seed"),
    )
    shared = places.join(seeds, "seed").groupBy("doc_id", "text_key", "size", "n")
    shared = shared.agg(F.array_sort(F.collect_set(F.struct("place", "passages"))).alias("places"))
    wanted = F.col("n") - WIDTH + 1
    shared = shared.withColumn("width", F.least("size", wanted))
    need = F.ceil(similarity * (wanted + F.col("width")) / (1 + similarity) - 1e-6).cast("int")
    shared = shared.withColumn("need", F.greatest(F.lit(1), need)).where(F.size("places") >= F.col("need"))

    place = lambda i: F.get("places", i)["place"]

    def starts_under(i: Column) -> Column:
        first = F.greatest(F.lit(0), place(i + F.col("need") - 1) - F.col("width") + 1, F.coalesce(place(i - 1) + 1, F.lit(0)))
        last = F.least(place(i), F.col("size") - F.col("width"))
        inside = F.filter(F.slice("places", i + 1, F.col("width")), lambda p: p["place"] < last + F.col("width"))
        passages = F.array_distinct(F.flatten(F.transform(inside, lambda p: p["passages"])))
        return F.struct(first.alias("first"), last.alias("last"), passages.alias("passages"))

    starts = F.transform(F.sequence(F.lit(0), F.size("places") - F.col("need")), starts_under)
    starts = F.filter(starts, lambda r: (r["first"] <= r["last"]) & (F.size(r["passages"]) > 0))
    ranges = shared.select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), "width", starts.alias("starts"))
    ranges = stored(ranges, "ranges").where(F.size("starts") > 0)

    marks = ranges.select(F.pmod("in_text", F.lit(MARKS)).alias("mark")).distinct()
    texts = texts.withColumn("mark", F.pmod("text_key", F.lit(MARKS))).join(F.broadcast(marks), "mark", "left_semi")
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text"))
    found = texts.join(ranges.hint("shuffle_hash"), same)
    found = found.select("doc_id", "text_key", "width", "starts", word_array("text").alias("words"))
    found = found.select("doc_id", "text_key", "width", "starts", plain_shingles(F.col("words")).alias("all"))
    found = found.select("doc_id", "text_key", "width", "all", F.explode("starts").alias("range"))
    found = found.select("*", F.explode(F.sequence("range.first", "range.last")).alias("start"))
    return found.select("doc_id", "text_key", "range.passages", F.slice("all", F.col("start") + 1, F.col("width")).alias("plain"))
