"""Quality rules learned from labelled documents.

Every document gets a row of plain statistics.  A decision list is learned by
sequential covering: a rule is a conjunction of thresholds that grows by the
condition with most gain, is pruned on rows held out from growing, and covers
its documents before the next rule is sought.  The result is one Spark
expression of ordered conditions that a person can read and edit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.rows import stored

SYMBOLS = "[#*$%&|<>]"
BLANK_CHARS = "\t\n\x0b\x0c\r "
SAMPLE_ROWS = 50_000
BINS = 24
MAX_RULES = 12
MAX_CONDITIONS = 4
MIN_PRECISION = 0.9
MIN_COVER = 8


def without(text: Column, chars: str) -> Column:
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def spaced_words(text: Column) -> Column:
    for c in BLANK_CHARS[:-1]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_words(placed: Column, size: int) -> Column:
    """Words inside windows that occur twice or more.

    ``placed`` has (hash, place) of every window, sorted, so equal windows stand
    side by side.  Each repeated one adds the words up to the next, ``size`` at
    most.
    """
    n = F.size(placed)
    nothing = F.array(F.lit(None).cast("bigint"))
    hashes = F.transform(placed, lambda w: w["h"])
    beside = F.arrays_zip(
        placed.alias("w"),
        F.concat(nothing, F.slice(hashes, 1, n - 1)).alias("above"),
        F.concat(F.slice(hashes, 2, n), nothing).alias("below"),
    )
    again = F.filter(beside, lambda z: z["w"]["h"].eqNullSafe(z["above"]) | z["w"]["h"].eqNullSafe(z["below"]))
    return F.aggregate(
        F.array_sort(F.transform(again, lambda z: z["w"]["i"])),
        F.struct(F.lit(0).alias("sum"), F.lit(-size).alias("last")),
        lambda acc, i: F.struct((acc["sum"] + F.least(F.lit(size), i - acc["last"])).alias("sum"), i.alias("last")),
        lambda acc: acc["sum"],
    )


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``stats`` of counts over the whole text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kept = [F.col(c) for c in docs.columns if c != "stats"]
    words = docs.select(*kept, text.alias("__text"), spaced_words(text).alias("__words"))
    n = F.size("__words")
    windows = F.when(
        n > 5, F.transform(F.sequence(F.lit(1), n - 4), lambda i: F.xxhash64(F.slice("__words", i, 5)))
    )
    # An expression used inside a lambda would run once per element, so what
    # the next step looks into is a column of its own.
    hashed = words.withColumn("__windows", windows)
    again = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = F.when(again, F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    hashed = hashed.withColumn("__placed", placed)
    lines = F.filter(F.split("__text", "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANK_CHARS))) > 0)
    stats = F.struct(
        n.cast("long").alias("n_words"),
        F.length(without(F.col("__text"), BLANK_CHARS)).cast("long").alias("word_chars"),
        F.regexp_count("__text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated_words(F.col("__placed"), 5), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.array_distinct("__words")).cast("long").alias("n_distinct_words"),
        F.regexp_count("__text", F.lit("[A-ZÀ-ÖØ-Þ]")).cast("long").alias("n_capitals"),
        F.regexp_count("__text", F.lit("[!?.,;:]")).cast("long").alias("n_marks"),
        F.regexp_count("__text", F.lit("[0-9]")).cast("long").alias("n_digits"),
    )
    # Filters on an expanded column stay above it; below, they would repeat the
    # whole computation for every statistic that they test.
    return hashed.select(*kept, F.explode_outer(F.array(stats)).alias("stats"))


def features() -> dict[str, Column]:
    """What the rules may test: statistics in proportion to the text."""
    s = {c: F.col(f"stats.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
        "n_capitals", "n_marks", "n_digits",
    )}
    per = lambda a, b: F.coalesce(F.try_divide(s[a], s[b]), F.lit(0.0)).cast("double")
    return {
        "words": s["n_words"].cast("double"),
        "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "distinct_word_share": per("n_distinct_words", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "marks_per_word": per("n_marks", "n_words"),
        "digit_share": per("n_digits", "word_chars"),
        "words_per_line": per("n_words", "n_lines"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float
    bin: int

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    precision: float

    def column(self) -> Column:
        out = self.conditions[0].column()
        for c in self.conditions[1:]:
            out = out & c.column()
        return out

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def verdict(rules: list[Rule]) -> Column:
    """The first rule a document meets, as text; null where it meets none."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule.column(), F.lit(str(rule))).otherwise(out)
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str) -> DataFrame:
    """Documents with a label, at most about ``rows`` of them, chosen by a hash of their id.

    The chosen labels are few by construction, so they are broadcast and only
    their documents' texts are measured.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(chosen.withColumnRenamed("doc_id", id_col)), id_col)


def learn_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text"
) -> list[Rule]:
    """Rules that reject documents like those labelled ``quality`` 0.

    ``labels`` has doc_id and quality (0 or 1).  At most about ``sample_rows``
    labelled documents are used; every tenth part of a feature's range between
    its quantiles is a possible limit.  A rule is kept when at least
    MIN_PRECISION of the held-out documents it rejects are labelled 0.
    Without labels of both kinds there are no rules.
    """
    values = features()
    sample = with_statistics(
        labelled_sample(docs.select(id_col, text_col), labels, sample_rows, id_col), text_col
    ).select(
        (F.col("quality") == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64(id_col, F.lit("fold")), F.lit(3)) == 0).alias("held"),
        *(v.alias(name) for name, v in values.items()),
    )
    sample = stored(sample, "labelled")
    steps = [i / BINS for i in range(1, BINS)]
    cuts = sample.where("bad = 1").agg(*(F.percentile_approx(c, steps, 1000).alias(c) for c in values)).first()
    good = sample.where("bad = 0").agg(*(F.percentile_approx(c, steps, 1000).alias(c) for c in values)).first()
    if any(row[0] is None for row in (cuts, good)):
        return []
    limits = {c: sorted({*cuts[c], *good[c]}) for c in values}
    bins = F.array(*(bin_of(F.col(c), limits[c]) for c in values))
    # One task reads the bounded sample, so counting needs no shuffle.
    rows = stored(sample.select("bad", "held", bins.alias("bins")).coalesce(1), "binned").coalesce(1)
    names = list(values)

    def met(conditions: list[Condition]) -> Column:
        out = F.lit(True)
        for c in conditions:
            at = F.col("bins")[names.index(c.feature)]
            out = out & (at > c.bin if c.above else at <= c.bin)
        return out

    rules: list[Rule] = []
    left = rows
    while len(rules) < MAX_RULES:
        grown = grow(left.where("not held"), names, limits, met)
        if not grown:
            break
        conditions, precision = prune(left.where("held"), grown, met)
        if precision < MIN_PRECISION:
            break
        rules.append(Rule(tuple(conditions), precision))
        left = left.where(~met(conditions))
    return rules


def bin_of(value: Column, limits: list[float]) -> Column:
    """Number of limits under the value."""
    return F.size(F.filter(F.array(*map(F.lit, limits)), lambda limit: limit < value))


def grow(rows: DataFrame, names: list[str], limits: dict[str, list[float]], met) -> list[Condition]:
    """Add the condition with most information gain until only bad rows are left."""
    conditions: list[Condition] = []
    while len(conditions) < MAX_CONDITIONS:
        counts = (
            rows.where(met(conditions))
            .select("bad", F.posexplode("bins").alias("feature", "bin"))
            .groupBy("feature", "bin")
            .agg(F.sum("bad").alias("bad"), F.count("*").alias("all"))
            .collect()
        )
        bad, total = (sum(r[k] for r in counts if r["feature"] == 0) for k in ("bad", "all"))
        if bad < MIN_COVER or bad == total:
            break
        best, choice = 0.0, None
        for f, name in enumerate(names):
            by_bin = {r["bin"]: (r["bad"], r["all"]) for r in counts if r["feature"] == f}
            low_bad = low_all = 0
            for b, limit in enumerate(limits[name]):
                low_bad += by_bin.get(b, (0, 0))[0]
                low_all += by_bin.get(b, (0, 0))[1]
                for above, p, n in ((False, low_bad, low_all), (True, bad - low_bad, total - low_all)):
                    if p >= MIN_COVER:
                        gain = p * (math.log2(p / n) - math.log2(bad / total))
                        if gain > best + 1e-9:
                            best, choice = gain, Condition(name, above, limit, b)
        if choice is None:
            break
        conditions.append(choice)
    return conditions


def prune(rows: DataFrame, conditions: list[Condition], met) -> tuple[list[Condition], float]:
    """Drop last conditions that held-out rows do not support; also the precision left."""
    sums = []
    for k in range(1, len(conditions) + 1):
        first = met(conditions[:k]).cast("int")
        sums += [F.sum(first * F.col("bad")).alias(f"bad{k}"), F.sum(first).alias(f"all{k}")]
    row = rows.agg(*sums).first()

    def worth(k: int) -> tuple[float, int]:
        bad, total = row[f"bad{k}"] or 0, row[f"all{k}"] or 0
        return ((2 * bad - total) / total if total else -1.0, -k)

    k = max(range(1, len(conditions) + 1), key=worth)
    return conditions[:k], (row[f"bad{k}"] or 0) / max(1, row[f"all{k}"] or 0)


def base_failed() -> Column:
    """Too few words, or over a fifth of them in repeated five-word windows."""
    return (F.col("stats.n_words") < 10) | (100 * F.col("stats.n_repeat_words") > 20 * F.col("stats.n_words"))


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """``docs`` with stats, base_failed, rule (the first that rejects) and kept.

    Columns of these names in the input are replaced.  A null text is empty;
    an empty text fails the base check; repeated rows are judged alike; no
    rows give no rows.
    """
    names = ("stats", "base_failed", "rule", "kept")
    plain = docs.select(*(c for c in docs.columns if c not in names))
    judged = with_statistics(plain, text_col).withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
