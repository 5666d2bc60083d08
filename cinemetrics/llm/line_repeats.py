"""Removing passages that repeat across documents, line by line.

Lines are hashed and winnowed.  A window is a run of lines that holds
``min_words`` words and would not if it lost its first or its last line, or that
is the shortest such run before or after some line.  Each window selects its
smallest line hash as fingerprint.  Neighbouring windows mostly select the same
place, so few places are kept, yet any two equal runs of enough words select the
same ones.  Places whose fingerprint occurs again are matches; each is extended
both ways over the windows that selected it, and a window counts as repeated when
its lines stand earlier.  Overlapping windows join to the longest equal runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.quality_rules import spaced_words
from cinemetrics.llm.rows import stored

MIN_WORDS = 50
# A window is kept as one number: its first line times this, plus how many lines follow.
# (With the last line instead, Spark's hash sets of such numbers would fill with collisions.)
SPAN = 1 << 32


def first_of(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int")


def last_of(span: Column) -> Column:
    return first_of(span) + span.bitwiseAND(F.lit(SPAN - 1)).cast("int")


def part_of(array: str, first: Column, last: Column) -> Column:
    """Elements ``first`` to ``last`` of an array column; ``slice`` would copy the whole array each time."""
    return F.transform(F.sequence(first, last), lambda i: F.get(array, i))


def selected_places(docs: DataFrame, min_words: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``places``: (fingerprint, windows) of each place that winnowing selects.

    ``windows`` holds (window, first, last): the hash of the lines of each window
    that selected the place, and the numbers of its outer lines, from 0.  Blank
    lines have a number but take no part in a window.
    """
    kept = docs.columns
    lines = F.filter(
        F.transform(
            F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"),
            lambda line, i: F.struct(
                F.xxhash64(line).alias("hash"), F.size(spaced_words(line)).alias("words"), i.alias("number")
            ),
        ),
        lambda line: line["words"] > 0,
    )
    found = docs.select(*kept, lines.alias("__lines"))
    # The line of every word, so that the other end of a window is one look-up.
    line_of = F.flatten(F.transform("__lines", lambda line, i: F.array_repeat(i, line["words"])))
    # Transformed, not ``__lines.hash``: Spark would take that out anew at every look-up.
    found = found.select(
        *kept,
        line_of.alias("__line_of"),
        F.transform("__lines", lambda line: line["hash"]).alias("__hashes"),
        F.transform("__lines", lambda line: line["number"]).alias("__numbers"),
    )

    def word_at(k: Column) -> Column:
        return F.get("__line_of", k)

    def span(first: Column, last: Column) -> Column:
        return first.cast("long") * SPAN + (last - first)

    after = F.transform(
        "__line_of",
        lambda line, k: F.when((k == 0) | (word_at(k - 1) != line), span(line, word_at(k + (min_words - 1)))),
    )
    before = F.transform(
        "__line_of",
        lambda line, k: F.when(
            word_at(k + 1).isNull() | (word_at(k + 1) != line), span(word_at(k - (min_words - 1)), line)
        ),
    )
    # In this order neither end of a window ever moves back, and so neither does the selected place.
    spans = F.sort_array(F.array_compact(F.array_union(after, before)))
    found = found.select(*kept, "__hashes", "__numbers", spans.alias("__spans"))

    def within(s: Column) -> Column:
        return part_of("__hashes", first_of(s), last_of(s))

    windows = F.transform(
        "__spans",
        lambda s: F.struct(
            F.xxhash64(within(s)).alias("window"),
            F.get("__numbers", first_of(s)).alias("first"),
            F.get("__numbers", last_of(s)).alias("last"),
        ),
    )
    chosen = F.transform("__spans", lambda s: first_of(s) + F.array_position(within(s), F.array_min(within(s))).cast("int") - 1)
    found = found.select(*kept, "__hashes", windows.alias("__windows"), chosen.alias("__chosen"))
    changes = F.filter(
        F.transform("__chosen", lambda p, i: F.when((i == 0) | (F.get("__chosen", i - 1) != p), i)),
        lambda i: i.isNotNull(),
    )
    found = found.select(*kept, "__hashes", "__windows", "__chosen", changes.alias("__changes"))
    places = F.transform(
        "__changes",
        lambda i, k: F.struct(
            F.get("__hashes", F.get("__chosen", i)).alias("fingerprint"),
            part_of("__windows", i, F.coalesce(F.get("__changes", k + 1), F.size("__windows")) - 1).alias("windows"),
        ),
    )
    return found.select(*kept, places.alias("places"))


def version_of(text: Column) -> Column:
    """Tells apart rows that carry one id but different texts."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def repeated_runs(docs: DataFrame, min_words: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, version, runs): lines of each document that repeat earlier text.

    ``runs`` holds (first, last) of every repeated window, in order.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), version_of(F.col(text_col)).alias("version"), F.col(text_col).alias("text")
    )
    places = stored(
        selected_places(texts.where("doc_id is not null"), min_words)
        # The outer form: the inner one adds a filter that computes the places again.
        .select("doc_id", "version", F.inline_outer("places"))
        .where("fingerprint is not null"),
        "places",
    )
    shared = places.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    matched = places.join(shared, "fingerprint").select("doc_id", "version", F.inline("windows"))
    earliest = (
        matched.groupBy("window")
        .agg(F.min(F.struct("doc_id", "version", "first", "last")).alias("source"), F.count("*").alias("n"))
        .where("n > 1")
        .select("window", "source")
    )
    same = (F.col("doc_id") == F.col("source.doc_id")) & (F.col("version") == F.col("source.version"))
    later = (
        matched.join(earliest, "window")
        .where(~same | (F.col("first") > F.col("source.last")))
        .select("doc_id", "version", "first", "last")
    )
    return later.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"))


def drop_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Delete runs of whole lines that stand earlier, in an earlier document or above.

    Only runs of at least ``min_words`` words count, so short lines that recur
    stay.  The first occurrence, by document id and line, is kept; inside one
    text, only runs that start after the first occurrence has ended are deleted.
    Blank lines are skipped in comparing and go with the run around them.
    Returns the columns of ``docs`` and ``lines_removed``; a text that loses
    nothing is returned as it was, and one that repeats as a whole becomes empty.

    A null text stays null; rows with a null id are left alone and do not count
    as earlier text.  Rows that repeat both id and text count as one document;
    those that repeat only the id are separate documents, in a fixed order.  An
    input column ``lines_removed`` is replaced.  No rows give no rows.
    """
    kept = [c for c in docs.columns if c != "lines_removed"]
    runs = repeated_runs(docs, min_words, id_col, text_col).select(
        F.col("doc_id").alias("__id"), F.col("version").alias("__version"), F.col("runs").alias("__runs")
    )
    joined = docs.select(*kept).join(
        runs, (F.col(id_col) == F.col("__id")) & (version_of(F.col(text_col)) == F.col("__version")), "left"
    )
    # Where texts lose lines: the lines between one run and the next, and those after the last.
    split = joined.withColumn("__all", F.when(F.col("__runs").isNotNull(), F.split(text_col, "\n")))

    def end_before(i: Column) -> Column:
        return F.coalesce(F.get("__runs", i - 1)["last"] + 1, F.lit(0))

    between = F.transform(
        "__runs",
        lambda run, i: F.when(
            run["first"] > end_before(i), part_of("__all", end_before(i), run["first"] - 1)
        ).otherwise(F.array().cast("array<string>")),
    )
    tail = F.slice("__all", end_before(F.size("__runs")) + 1, F.size("__all"))
    cut = split.withColumn("__left", F.concat(F.flatten(between), tail))
    text = F.when(F.col("__runs").isNull(), F.col(text_col)).otherwise(F.array_join("__left", "\n"))
    removed = F.when(F.col("__runs").isNull(), 0).otherwise(F.size("__all") - F.size("__left"))
    return cut.select(*(text.alias(c) if c == text_col else F.col(c) for c in kept), removed.alias("lines_removed"))
