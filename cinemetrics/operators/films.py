"""One clean row per film, from the catalogue and all ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.functions import columns as C
from cinemetrics.operators import layout


def clean_genres(genre: str = "genre") -> Column:
    """Tokens of a genre list: trimmed, in lower case, none empty; null gives none."""
    tokens = F.transform(C.genre_tokens(genre), lambda t: F.lower(F.trim(t)))
    return F.coalesce(F.filter(tokens, lambda t: t != ""), F.array().cast("array<string>"))


def known_titles(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, title) without null titles."""
    return movies.select("movie_id", "title").where("title is not null").distinct()


def numbered_titles(movies: DataFrame) -> DataFrame:
    """``known_titles`` with two numbers that stand for the title in larger tables.

    These are the lowest film id of the title, and its place among the titles that
    share this lowest id.
    """
    lowest = F.min("movie_id").over(Window.partitionBy("title"))
    place = F.dense_rank().over(Window.partitionBy("first_id").orderBy("title"))
    return known_titles(movies).withColumn("first_id", lowest).withColumn("place", place)


def film_table(movies: DataFrame, valid: DataFrame, threshold: int = C.DEFAULT_LIKE_THRESHOLD) -> DataFrame:
    """One row per title: release_year, genres, n_raters, n_liked, mean_rating.

    ``valid`` are ratings that break no validation rule.  A rating counts for
    every title of its film id, and each user once per title, with the latest
    rating (the higher of two given at the same second).  Genres are the distinct
    tokens of all rows of a title, sorted.  Repeated rows change nothing.
    """
    titles = numbered_titles(movies)
    rated = valid.join(titles.drop("title"), "movie_id").drop("movie_id")
    counted = (
        # Dealt first, as users seldom rate a film twice: so ratings are sorted once, not also before the shuffle.
        layout.dealt(rated, valid, "user_id", "first_id", "place")
        .groupBy("user_id", "first_id", "place").agg(F.max(F.struct("rating_timestamp", "rating")).alias("latest"))
        .select("first_id", "place", F.col("latest.rating").alias("rating"))
        .groupBy("first_id", "place")
        .agg(
            F.count("*").alias("n_raters"), F.count_if(F.col("rating") >= threshold).alias("n_liked"),
            F.avg("rating").alias("mean_rating"),
        )
        .join(titles.where("movie_id = first_id").drop("movie_id"), ["first_id", "place"])
    )
    described = (
        movies.where("title is not null").select("title", F.explode_outer(clean_genres()).alias("token")).distinct()
        .groupBy("title").agg(F.array_sort(F.collect_set("token")).alias("genres"))
    )
    return described.join(counted, "title", "left").select(
        "title", C.release_year("title").alias("release_year"), "genres",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_raters", "n_liked")), "mean_rating",
    )


def without_film(ratings: DataFrame, movies: DataFrame, also: Column | None = None) -> DataFrame:
    """Ratings of film ids that the catalogue does not list, and all for which ``also`` holds."""
    listed = movies.select(F.col("movie_id").alias("listed_id"))
    known = F.col("movie_id") == F.col("listed_id")
    return ratings.join(listed, known if also is None else known & ~also, "left_anti")
