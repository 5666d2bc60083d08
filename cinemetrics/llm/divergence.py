"""How the sources of a language differ in the words they use.

Texts are cut at blanks into chunks, less a full stop or comma at the end, which
repeat far more often than texts do.  Chunks are counted for each document, every distinct chunk is cut into
terms once, and the terms are joined back to the documents that hold it.  To
keep that join small, documents are read in blocks: a block is one row with the
documents of one language, its distinct chunks, and where each stands.  Chunks
of which no term can be frequent enough are left out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.llm.rows import stored
from cinemetrics.llm.tokens import small_batches
from cinemetrics.llm.words import distinct_words, marks_apart, ranges

# Runs of letters: everything but ASCII characters that are none.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000
SMOOTHING = 5
BLOCK_BYTES = 32_000_000
# Values of a table of sources by terms that one task compares.
TABLE_VALUES = 1_000_000

BLOCK = {
    "sources": pa.list_(pa.string()), "source_of": pa.list_(pa.int32()), "chunks": pa.list_(pa.string()),
    "held": pa.list_(pa.int32()), "docs": pa.list_(pa.int32()), "times": pa.list_(pa.int32()),
}
BLOCK_SQL = (
    "block long, lang string, sources array<string>, source_of array<int>, chunks array<string>, "
    "held array<int>, docs array<int>, times array<int>"
)


def chunk_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of (lang, source, text): ``held`` documents hold each chunk, which
    ``docs`` lists chunk after chunk with the ``times`` it stands there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in small_batches(whole, "text", BLOCK_BYTES):
                langs = batch.column("lang").dictionary_encode()
                for code, lang in enumerate(langs.dictionary.to_pylist()):
                    part = batch.filter(pc.equal(langs.indices, code))
                    sources = part.column("source").dictionary_encode()
                    chunks, index, counts = distinct_words(marks_apart(pc.ascii_lower(part.column("text"))))
                    doc = np.repeat(np.arange(len(part)), counts)
                    place, times = np.unique(index.astype(np.int64) * len(part) + doc, return_counts=True)
                    columns = {
                        "sources": sources.dictionary, "source_of": sources.indices, "chunks": chunks,
                        "held": np.bincount(place // len(part), minlength=len(chunks)), "docs": place % len(part), "times": times,
                    }
                    lists = [
                        pa.ListArray.from_arrays(pa.array([0, len(columns[c])], pa.int32()), pa.array(columns[c]).cast(kind.value_type))
                        for c, kind in BLOCK.items()
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([lang]), *lists], ["block", "lang", *BLOCK])
                    number += 1

    return docs.mapInArrow(run, BLOCK_SQL)


def term_counts(blocks: DataFrame, min_docs: int) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of terms, and documents that
    hold them.  Terms held by fewer than ``min_docs`` documents may be missing."""
    placed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("chunks", "held")).alias("at", "of")).select(
        "block", "lang", "at", F.col("of.chunks").alias("chunk"), F.col("of.held").alias("held")
    )
    cut = stored(
        placed.groupBy("chunk", "lang").agg(F.sum("held").alias("held")).select(
            "lang", "chunk", "held", F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0)).alias("terms")
        ),
        "chunks",
        compression="zstd",
    )
    # A document counts for each of its chunks here, so this is never too low.
    possible = (
        cut.select("lang", F.explode(F.array_distinct("terms")).alias("term"), "held")
        .groupBy("lang", "term").agg(F.sum("held").alias("most")).where(F.col("most") >= min_docs)
    )
    wanted = stored(
        cut.select("lang", F.explode("terms").alias("term"), "chunk").join(possible.select("lang", "term"), ["lang", "term"]),
        "chunk-terms",
        compression="zstd",
    )
    found = placed.select("block", "lang", "at", "chunk").join(wanted, ["lang", "chunk"]).select(F.col("block").alias("of_block"), "at", "term")
    # A task holds one block and its terms at a time, however many it is dealt.
    return (
        blocks.select("block", "lang", "sources", "source_of", "held", "docs", "times").groupBy("block")
        .cogroup(found.groupBy("of_block"))
        .applyInArrow(block_counts, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )


def block_counts(block: pa.Table, found: pa.Table) -> pa.Table:
    """Occurrences and documents of every term and source of a block.

    ``found`` has a row (at, term) for each term of the block's chunks.
    """
    held, docs, times, source_of = (
        block.column(c).combine_chunks().flatten().to_numpy(False).astype(np.int64) for c in ("held", "docs", "times", "source_of")
    )
    sources = block.column("sources").combine_chunks().flatten()
    at = found.column("at").to_numpy().astype(np.int64)
    terms = found.column("term").combine_chunks().dictionary_encode()
    places = ranges((np.cumsum(held) - held)[at], held[at])
    # The document of every place of a term, with the term in front.
    where = np.repeat(terms.indices.to_numpy(False).astype(np.int64), held[at]) * len(source_of) + docs[places]
    pairs, row = np.unique(where, return_inverse=True)
    n = np.bincount(row, times[places], len(pairs))
    groups, row = np.unique(pairs // len(source_of) * len(sources) + source_of[pairs % len(source_of)], return_inverse=True)
    return pa.table(
        {
            "lang": pa.array(block.column("lang").to_pylist() * len(groups), pa.string()),
            "source": sources.take(pa.array(groups % len(sources))),
            "term": terms.dictionary.take(pa.array(groups // len(sources))),
            "n": pa.array(np.bincount(row, n, len(groups)).astype(np.int64)),
            "docs": pa.array(np.bincount(row, minlength=len(groups)).astype(np.int64)),
        }
    )


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one."""
    whole = (F.lit(SCALE).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")).alias("whole")
    return F.call_function("div", whole, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def source_divergence(
    docs: DataFrame,
    min_docs: int = 30,
    top: int = 50,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Compare the use of terms by the sources of each language.

    A term is a run of letters, lower-cased in A to Z.  Each language keeps the
    terms found in at least ``min_docs`` of its documents; a source's share of
    one is smoothed and given in billionths.  Returns (lang, source, part, item,
    value, rank).  Part ``pair`` has a row for every other source of the
    language: the sum of the differences of their shares.  Part ``term`` has the
    ``top`` terms that the source uses more than its language does, and by how
    much.  Ranks start at 1, highest value first, ties by item.

    Nulls in any of the three columns are empty strings.  Repeated rows count as
    often as they come; a language without kept terms has pairs of value 0; a
    language with one source has no pairs; other columns are not used; no rows
    give no rows.
    """
    texts = docs.select(
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text")))
    )
    blocks = stored(chunk_blocks(texts), "chunk-blocks", compression="zstd")
    counts = stored(term_counts(blocks, min_docs), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_docs)
    used = stored(counts.join(kept.select("lang", "term", "lang_n"), ["lang", "term"]), "kept-terms")
    groups = blocks.select("lang", F.explode("sources").alias("source")).distinct()
    langs = used.groupBy("lang").agg(F.countDistinct("term").alias("lang_terms"), F.sum("n").alias("lang_total"))
    totals = (
        groups.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "lang_terms", "lang_total")))
    )
    totals = stored(totals, "sources")
    shares = used.join(totals, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("lang_terms")))
    more = (
        shares.withColumn("value", F.col("p") - share(F.col("lang_n"), F.col("lang_total"), F.col("lang_terms")))
        .where("value > 0")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    pairs = source_distances(shares, totals).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return terms.unionByName(pairs.withColumn("rank", F.row_number().over(order)))


def source_distances(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed differences of the shares of two sources.

    The terms of a language are dealt into parts, each compared as one table.
    """
    sizes = totals.groupBy("lang").agg(
        F.ceil(F.count("*") * F.max("lang_terms") / TABLE_VALUES).alias("parts")
    ).select("lang", F.greatest("parts", F.lit(1)).alias("parts"))
    unused = F.when(F.col("lang_terms") > 0, share(F.lit(0).cast("long"), F.col("total"), F.greatest("lang_terms", F.lit(1)))).otherwise(0)
    base = totals.join(sizes, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("number"), "source",
        F.lit(None).cast("string").alias("term"), unused.alias("p"),
    )
    dealt = shares.join(sizes, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("parts")).alias("number"), "source", "term", "p"
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        rest = part[part["term"].isna()].sort_values("source")
        sources, given = rest["source"].to_numpy(), part[part["term"].notna()]
        term, names = pd.factorize(given["term"])
        table = np.repeat(rest["p"].to_numpy(np.int64)[:, None], len(names), 1)
        table[pd.Index(sources).get_indexer(given["source"]), term] = given["p"]
        rows = [
            pd.DataFrame({"lang": part["lang"].iloc[0], "source": s, "item": sources, "value": np.abs(table - table[i]).sum(1)}).drop(i)
            for i, s in enumerate(sources)
        ]
        return pd.concat(rows)

    return (
        base.unionByName(dealt).groupBy("lang", "number")
        .applyInPandas(compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
