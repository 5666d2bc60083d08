"""Approximate answers from mergeable sketches and samples.

Sketches are built per ``movie_id`` (or per year) in one scan, with
map-side partial merging, then joined to the catalogue and merged per
title.  Each sketch is small and of bounded size whatever the number of
ratings behind it, so a film holding a large share of all rows costs no
more than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions import columns as C
from cinemetrics.operators.pooling import per_movie, with_catalogue

# HyperLogLog size: 2^lg_k buckets.  lg_k = 14 has a relative standard
# error near 0.8%, lg_k = 13 near 1.15%.
HLL_LG_K_TOTAL = 14
HLL_LG_K_TITLE = 15

# KLL sketch size; k = 1000 keeps the normalised rank error near 0.3%.
KLL_K = 1000


def approx_distinct_users(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Estimated distinct users per calendar year and over the whole table.

    One HLL sketch per year; the overall figure is the union of the yearly
    sketches, so the table is scanned once.
    """
    yearly = (
        ratings.withColumn("rating_year", C.local_year("rating_timestamp", tz))
        .groupBy("rating_year")
        .agg(F.hll_sketch_agg("user_id", HLL_LG_K_TOTAL).alias("sketch"))
    )
    per_year = yearly.select(
        F.lit("year").alias("scope"),
        "rating_year",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("n_users_est"),
    )
    overall = yearly.agg(F.hll_union_agg("sketch", True).alias("sketch")).select(
        F.lit("all").alias("scope"),
        F.lit(None).cast("int").alias("rating_year"),
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("n_users_est"),
    )
    return per_year.unionByName(overall)


def approx_distinct_users_per_title(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimated distinct raters per title: HLL per film, merged per title."""
    films = per_movie(ratings, F.hll_sketch_agg("user_id", HLL_LG_K_TITLE).alias("sketch"))
    titled = with_catalogue(films, movies.where(F.col("title").isNotNull()))
    return titled.groupBy("title").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)), F.lit(0)).alias(
            "n_users_est"
        )
    )


def approx_rating_quantiles_per_title(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile per title from KLL sketches.

    A KLL quantile is one of the sketched values, so it is a rating that
    occurs in the title.  The rated count is exact.
    """
    films = per_movie(
        ratings.where(F.col("rating").isNotNull()),
        F.count(F.lit(1)).alias("n_rated"),
        F.kll_sketch_agg_bigint(F.col("rating").cast("long"), KLL_K).alias("sketch"),
    )
    titled = with_catalogue(films, movies.where(F.col("title").isNotNull()))
    merged = titled.groupBy("title").agg(
        F.sum("n_rated").cast("long").alias("n_rated"),
        F.kll_merge_agg_bigint("sketch", KLL_K).alias("sketch"),
    )
    return merged.select(
        "title",
        "n_rated",
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).cast("int").alias("p50"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.9)).cast("int").alias("p90"),
    )


def approx_heavy_titles(
    movies: DataFrame, ratings: DataFrame, share: float = 0.01, tracked: int = 65_536
) -> DataFrame:
    """Titles taking at least ``share`` of all (rating, catalogue row) pairs.

    One frequent-items sketch runs over the pairs at every size; it follows
    ``tracked`` titles at most, which keeps its error far under a tenth of
    ``share``.  Titles whose estimate reaches 0.95 ``share`` are reported, so
    none at ``share`` is missed and none under 0.9 ``share`` is listed.  Pairs
    with a null title count in the total and are not listed.
    """
    pairs = ratings.select("movie_id").join(movies.select("movie_id", "title"), "movie_id")
    most = int(1 / (0.95 * share)) + 1
    found = pairs.agg(
        F.expr(f"approx_top_k(title, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return (
        found.select("total", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= 0.95 * share * F.col("total")))
        .select(
            F.col("item").alias("title"),
            F.col("count").cast("long").alias("n_est"),
            (F.col("count") / F.col("total")).alias("share_est"),
        )
    )


def sample_ratings(
    ratings: DataFrame, fraction: float = 0.01, seed: int = 42, place: list[Column] | None = None
) -> DataFrame:
    """Reproducible sample: each row is kept with probability ``fraction``.

    The choice depends on a hash of the seed and the row's ``place`` (for a
    stored table its file name and row index), never on how Spark splits the
    input.  Without a place the row's values decide, and equal rows stay or go
    together.
    """
    if not 0.0 <= fraction <= 1.0 or math.isnan(fraction):
        raise ValueError("fraction must lie in [0, 1]")
    steps = 1 << 40
    drawn = F.pmod(F.xxhash64(F.lit(seed), *(place or map(F.col, ratings.columns))), F.lit(steps))
    return ratings.where(drawn < int(fraction * steps))
