"""Aggregate-first building blocks for film-level questions.

A film is identified by its title: ids sharing a title pool their ratings,
and a movie id listed twice in the catalogue counts its ratings twice (an
inner join).  Rather than joining every rating to the catalogue and then
aggregating, ratings are first aggregated per ``movie_id`` (partial
aggregation runs in each task, so even a film holding a large share of all
rows costs one small record per task), and only those per-film rows are
joined to the catalogue and added up per title.  Counts and sums compose
exactly across the two levels; means are total sum over total count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions import columns as C


def rating_measures(threshold: int = C.DEFAULT_LIKE_THRESHOLD) -> list[Column]:
    """Additive per-group measures of the ratings rows."""
    r = F.col("rating")
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(r).alias("n_rated"),
        F.sum(r.cast("long")).alias("sum_rating"),
        F.count_if(r >= threshold).alias("n_liked"),
    ]


def per_movie(ratings: DataFrame, *measures: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per ``movie_id`` (and extra ``keys``) aggregates, null ids left out."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", *keys)
        .agg(*(measures or rating_measures()))
    )


def with_catalogue(per_movie_rows: DataFrame, movies: DataFrame, *cols: str) -> DataFrame:
    """Inner join of per-film aggregates with catalogue rows (``title`` by default)."""
    return per_movie_rows.join(movies.select("movie_id", *(cols or ("title",))), "movie_id")


def mean_of(sum_col: str = "sum_rating", count_col: str = "n_rated") -> Column:
    """Sum over count as a double; null when nothing was counted."""
    return F.when(
        F.col(count_col) > 0, F.col(sum_col).cast("double") / F.col(count_col)
    )


def pooled(frame: DataFrame, keys: list[str], additive: list[str]) -> DataFrame:
    """Add up additive measures per ``keys``."""
    return frame.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in additive])
