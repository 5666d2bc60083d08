"""Finding benchmark passages in documents.

A passage is compared with document windows of its own length.  Windows stand
where a document shares a word shingle with an item, since without one the two
have nothing in common.  Window and item get a SimHash fingerprint of their
shingles; fingerprints are cut into blocks, and by the pigeonhole principle two
within the radius have a block with few differing bits, so looking up the
item's blocks with those bits flipped finds all of them.  The candidates are
verified by the exact similarity of the shingles, weighted by how often each
occurs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.quality_rules import spaced_words
from cinemetrics.llm.rows import lower_ascii, stored

SHINGLE = 5
BLOCKS, BLOCK_BITS = 8, 8
RADIUS = 23
# A shingle table up to this many rows (16 bytes each) is sent to every task.
BROADCAST_SHINGLES = 2_000_000


def flips(bits: int, errors: int) -> list[int]:
    """All masks of ``bits`` bits with at most ``errors`` of them set."""
    return [sum(1 << b for b in chosen) for k in range(errors + 1) for chosen in combinations(range(bits), k)]


def word_runs(words: Column, length: int) -> Column:
    """Hash of every run of so many words; none if there are fewer."""
    starts = F.sequence(F.lit(1), F.size(words) - (length - 1))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))
    return F.when(F.size(words) >= length, runs).otherwise(F.array().cast("array<bigint>"))


def _placed(hashes: Column) -> Column:
    return F.transform(hashes, lambda h, i: F.struct(i.alias("at"), h.alias("shingle")))


def shingle_hashes(words: Column) -> Column:
    """Hash of every run of five words; a shorter text is one run."""
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(1), n - (SHINGLE - 1)), lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))
    return F.when(n >= SHINGLE, runs).when(n > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))


def simhash(shingles: Column) -> Column:
    """64 bits: each tells whether most shingles have that bit set."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("long"),
        lambda acc, bit: acc.bitwiseOR(
            F.when(
                2 * F.aggregate(shingles, F.lit(0), lambda n, s: n + F.getbit(s, bit).cast("int")) > F.size(shingles),
                F.call_function("shiftleft", F.lit(1).cast("long"), bit),
            ).otherwise(F.lit(0).cast("long"))
        ),
    )


def block(fingerprint: Column, number: Column) -> Column:
    shifted = F.call_function("shiftrightunsigned", fingerprint, number * BLOCK_BITS)
    return shifted.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")


def similarity(a: Column, b: Column) -> Column:
    """Shared share of two lists of shingles, each weighted by its number of occurrences."""

    def times(items: Column, wanted: Column) -> Column:
        return F.size(F.filter(items, lambda x: x == wanted))

    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda total, s: total + F.least(times(a, s), times(b, s))
    )
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark passage, or one nearly like it.

    ``benchmark`` has item_id and text.  Returns a row per document and item:
    doc_id, item_id, start (first word of the best window, from 0), n_words and
    similarity.  Texts are compared in lower case (A to Z).  An item of fewer than
    five words is found where all its words stand in a row.

    Null or empty texts match nothing; a null id is matched like any other;
    rows that repeat an id count as one document; other columns are not used;
    an empty table on either side gives no rows.
    """
    items = stored(
        benchmark.select("item_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
        .select("item_id", spaced_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.size("words").alias("length"), shingle_hashes(F.col("words")).alias("item_shingles"))
        .withColumn("item_hash", simhash(F.col("item_shingles"))),
        "items",
    )
    places = items.select("length", F.posexplode("item_shingles").alias("at", "shingle")).distinct()
    known = places.groupBy("shingle").agg(F.collect_set(F.struct("length", "at")).alias("places"))
    if places.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).alias("text")
    )
    worded = texts.select("doc_id", spaced_words(F.col("text")).alias("words"))
    # Items shorter than a shingle are one run of words, looked up at every place.
    short = [r[0] for r in items.where(F.col("length") < SHINGLE).select("length").distinct().collect()]
    runs = shingle_hashes(F.col("words"))
    if short:
        runs = F.flatten(F.array(_placed(runs), *(_placed(word_runs(F.col("words"), n)) for n in sorted(short))))
        exploded = worded.select("doc_id", F.size("words").alias("n"), F.inline_outer(runs))
    else:
        exploded = worded.select("doc_id", F.size("words").alias("n"), F.posexplode_outer(runs).alias("at", "shingle"))
    seeds = (
        exploded.join(known, "shingle")
        .select("doc_id", "n", F.col("at").alias("seen"), F.inline("places"))
    )
    start = F.greatest(F.lit(0), F.least(F.col("seen") - F.col("at"), F.col("n") - F.col("length")))
    windows = stored(
        seeds.select("doc_id", start.alias("start"), "length").distinct()
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("windows")),
        "windows",
    )
    cut = (
        worded.join(windows.withColumnRenamed("doc_id", "__id"), F.col("doc_id").eqNullSafe(F.col("__id")))
        .select("doc_id", "words", F.inline("windows"))
        .withColumn("words", F.slice("words", F.col("start") + 1, F.col("length")))
        .select("doc_id", "start", "length", shingle_hashes(F.col("words")).alias("shingles"))
        .withColumn("hash", simhash(F.col("shingles")))
    )
    numbers = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("number")
    looked_up = stored(cut, "cut").select("*", numbers).withColumn("value", block(F.col("hash"), F.col("number")))
    masks = F.explode(F.array(*map(F.lit, flips(BLOCK_BITS, RADIUS // BLOCKS)))).alias("mask")
    offered = (
        items.select("*", numbers).select("*", masks)
        .withColumn("value", block(F.col("item_hash"), F.col("number")).bitwiseXOR(F.col("mask")))
    )
    near = (
        looked_up.join(offered, ["length", "number", "value"])
        .where(F.bit_count(F.col("hash").bitwiseXOR(F.col("item_hash"))) <= RADIUS)
        .withColumn("similarity", similarity(F.col("shingles"), F.col("item_shingles")))
        .where(F.col("similarity") >= min_similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), F.col("length").alias("n_words"))).alias("best")
    return near.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.n_words", "best.similarity"
    )
