"""Row-level enrichment: like flag, calendar fields, genre rows, film join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions import columns as C
from cinemetrics.schema import RATING_COLUMNS


def with_liked(
    ratings: DataFrame, threshold: int = C.DEFAULT_LIKE_THRESHOLD, name: str = "liked"
) -> DataFrame:
    """Every ratings row plus ``liked`` (1 at or above ``threshold``, 0 below, null for null)."""
    return ratings.withColumn(name, C.liked("rating", threshold))


def with_rating_year(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every ratings row plus ``rating_year``, the calendar year in ``tz``."""
    return ratings.withColumn("rating_year", C.local_year("rating_timestamp", tz))


def with_rating_dates(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every ratings row plus the local wall-clock time and date in ``tz``."""
    local = C.local_time("rating_timestamp", tz)
    return ratings.select(
        *RATING_COLUMNS,
        local.alias("rating_time"),
        F.to_date(local).alias("rating_date"),
    )


def genre_rows(movies: DataFrame, keep: tuple[str, ...] = ("movie_id",)) -> DataFrame:
    """One row per genre token of each movies row (null genre gives none)."""
    return movies.select(*keep, F.explode(C.genre_tokens("genre")).alias("genre"))


def rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of ratings with catalogue rows on ``movie_id``.

    The catalogue is the small side: Spark broadcasts it when its size
    estimate is under the broadcast threshold and otherwise plans a
    sort-merge join, where adaptive execution splits the partition of a hot
    film.  Nothing is hinted, so the size check is Spark's own.
    """
    return ratings.join(movies, "movie_id", "inner").select(
        "movie_id", "user_id", "rating", "rating_timestamp", "title", "genre"
    )


def enriched_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    threshold: int = C.DEFAULT_LIKE_THRESHOLD,
    tz: str = "UTC",
) -> DataFrame:
    """The enriched fact table: rating, film title and genre, liked, rating year."""
    return rated_movies(ratings, movies).select(
        "user_id",
        "movie_id",
        "rating",
        "rating_timestamp",
        "title",
        "genre",
        C.liked("rating", threshold).alias("liked"),
        C.local_year("rating_timestamp", tz).alias("rating_year"),
    )
