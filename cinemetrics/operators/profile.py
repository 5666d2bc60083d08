"""Profiling operators: previews, distinct counts, distributions, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a total order: every column ascending, nulls last.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``n``
    and only those rows reach the final merge, so no full sort happens.
    """
    cols = order_by or df.columns
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols]).limit(n)


def distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: the number of distinct values of ``column``, null counting once.

    ``count(DISTINCT c)`` skips nulls, so a flag for "some value is null" is
    added; both run in the same two-phase aggregate.
    """
    c = F.col(column)
    return df.agg(
        (
            F.count_distinct(c)
            + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
        ).cast("long").alias(alias)
    )


def distribution(df: DataFrame, column: str = "rating") -> DataFrame:
    """Rows per value of ``column`` (null a group), ascending with null first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first(column))
    )


def frequencies(df: DataFrame, column: str = "rating") -> DataFrame:
    """Percentage of rows per value: ``count * 100 / total``, not rounded.

    The total is summed from the grouped counts, so the table is scanned once.
    The window runs over the grouped rows, one per distinct value.
    """
    grouped = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return grouped.select(
        column,
        ((F.col("n") * 100).cast("double") / total.cast("double")).alias("percentage"),
    ).orderBy(F.asc_nulls_first(column))


def histogram(df: DataFrame, column: str = "rating", bins: int = 11) -> DataFrame:
    """Equal-width histogram over the observed range, empty bins kept.

    NumPy's rules: the span is the non-null minimum to maximum, widened by
    0.5 on each side when constant and [0, 1] without data; the last bin is
    closed.  The data is scanned once and grouped by value; bounds and bin
    numbers are then computed on that result (one row per distinct value)
    plus a grid of ``bins`` rows, so no join is needed.
    """
    everything = Window.partitionBy()
    values = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col(column).cast("double").alias("v"), "n")
    )
    extent = values.select(
        "v", "n", F.min("v").over(everything).alias("a"), F.max("v").over(everything).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    ranged = extent.select(
        "v",
        "n",
        F.when(a == b, a - 0.5).otherwise(a).alias("lo"),
        F.when(a == b, b + 0.5).otherwise(b).alias("hi"),
    )
    binned = ranged.select(
        F.least(
            F.floor((F.col("v") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))),
            F.lit(bins - 1),
        ).cast("int").alias("bin"),
        "n",
        "lo",
        "hi",
    )
    grid = df.sparkSession.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        F.lit(0).cast("long").alias("n"),
        F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"),
    )
    filled = binned.unionByName(grid).select(
        "bin",
        "n",
        F.coalesce(F.max("lo").over(everything), F.lit(0.0)).alias("lo"),
        F.coalesce(F.max("hi").over(everything), F.lit(1.0)).alias("hi"),
    )
    per_bin = filled.groupBy("bin").agg(
        F.sum("n").alias("count"), F.max("lo").alias("lo"), F.max("hi").alias("hi")
    )
    width = F.col("hi") - F.col("lo")
    return per_bin.select(
        "bin",
        F.round(F.col("lo") + F.col("bin") * width / bins, 6).alias("bin_lo"),
        F.round(F.col("lo") + (F.col("bin") + 1) * width / bins, 6).alias("bin_hi"),
        F.col("count").cast("long").alias("count"),
    ).orderBy("bin")
