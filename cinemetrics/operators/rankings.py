"""Rankings: top genres by likes, top titles by mean, most rated titles.

All rankings follow the same plan: aggregate ratings per ``movie_id``,
join those rows to the catalogue, pool per label (title or genre token),
then take the top rows.  A global top-k is ``TakeOrderedAndProject`` (each
task keeps k rows); a top-k per group is ``row_number`` over a window with a
``rank <= k`` filter, which Spark turns into a group limit applied before
the window's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.functions import columns as C
from cinemetrics.operators.enrich import genre_rows
from cinemetrics.operators.pooling import mean_of, per_movie, pooled, with_catalogue


def top_liked_genres(
    movies: DataFrame,
    ratings: DataFrame,
    k: int = 10,
    threshold: int = C.DEFAULT_LIKE_THRESHOLD,
) -> DataFrame:
    """The ``k`` genre tokens whose films received the most likes.

    A like counts in full for each token of the film's genre list.  A token
    whose pairs all have null ratings sums to null and sorts last.
    """
    likes = per_movie(ratings, F.sum(C.liked("rating", threshold)).alias("likes"))
    per_token = (
        genre_rows(movies)
        .join(likes, "movie_id")
        .groupBy("genre")
        .agg(F.sum("likes").cast("long").alias("sum_liked"))
    )
    return per_token.orderBy(F.desc_nulls_last("sum_liked"), F.asc("genre")).limit(k)


def title_support(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per non-null title: ``support`` (paired rows, null ratings included),
    ``n_rated``, ``sum_rating`` and ``mean_rating``."""
    films = per_movie(ratings)
    titled = with_catalogue(films, movies.where(F.col("title").isNotNull()))
    per_title = pooled(titled, ["title"], ["n_rows", "n_rated", "sum_rating"])
    return per_title.select(
        "title",
        F.col("n_rows").alias("support"),
        "n_rated",
        "sum_rating",
        mean_of().alias("mean_rating"),
    )


def top_rated_titles(
    movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """The ``k`` titles with the best mean rating among titles with at least
    ``min_ratings`` rated rows (null ratings count towards the minimum)."""
    return (
        title_support(movies, ratings)
        .where(F.col("support") >= min_ratings)
        .select("title", "mean_rating")
        .orderBy(F.desc_nulls_last("mean_rating"), F.asc("title"))
        .limit(k)
    )


def most_rated_in_year(
    movies: DataFrame, ratings: DataFrame, year: int = 2020, tz: str = "UTC", k: int = 1
) -> DataFrame:
    """The title with the most ratings given during ``year`` in ``tz``.

    The year becomes a half-open range on the raw seconds, which reaches
    the Parquet scan as pushed filters.  A null title is a group of its own.
    """
    start, end = C.year_bounds(year, tz)
    in_year = ratings.where(
        (F.col("rating_timestamp") >= start) & (F.col("rating_timestamp") < end)
    )
    counts = per_movie(in_year, F.count(F.lit(1)).alias("rating_count"))
    per_title = pooled(with_catalogue(counts, movies), ["title"], ["rating_count"])
    return (
        per_title.select("title", F.col("rating_count").cast("long"))
        .orderBy(F.desc("rating_count"), F.asc_nulls_last("title"))
        .limit(k)
    )


def most_rated_per_year(movies: DataFrame, ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """For every calendar year, the most rated title (ties: title, null last)."""
    dated = ratings.where(F.col("rating_timestamp").isNotNull()).withColumn(
        "rating_year", C.local_year("rating_timestamp", tz)
    )
    counts = per_movie(dated, F.count(F.lit(1)).alias("rating_count"), keys=("rating_year",))
    per_title = pooled(with_catalogue(counts, movies), ["rating_year", "title"], ["rating_count"])
    order = Window.partitionBy("rating_year").orderBy(
        F.desc("rating_count"), F.asc_nulls_last("title")
    )
    return (
        per_title.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") == 1)
        .select("rating_year", "title", F.col("rating_count").cast("long"))
    )


def top_liked_genres_per_year(
    movies: DataFrame,
    ratings: DataFrame,
    k: int = 10,
    threshold: int = C.DEFAULT_LIKE_THRESHOLD,
    tz: str = "UTC",
) -> DataFrame:
    """Per calendar year, the ``k`` genre tokens with the most likes."""
    dated = ratings.where(F.col("rating_timestamp").isNotNull()).withColumn(
        "rating_year", C.local_year("rating_timestamp", tz)
    )
    likes = per_movie(
        dated, F.sum(C.liked("rating", threshold)).alias("likes"), keys=("rating_year",)
    )
    per_token = (
        genre_rows(movies)
        .join(likes, "movie_id")
        .groupBy("rating_year", "genre")
        .agg(F.sum("likes").cast("long").alias("sum_liked"))
        .where(F.col("sum_liked").isNotNull())
    )
    order = Window.partitionBy("rating_year").orderBy(F.desc("sum_liked"), F.asc("genre"))
    return (
        per_token.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("rating_year", F.col("rank").cast("int"), "genre", "sum_liked")
    )


def top_rated_titles_per_genre(
    movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Per genre token, the ``k`` best-rated titles with enough support.

    A title carries a token if any catalogue row with that title lists it.
    """
    stats = title_support(movies, ratings).where(F.col("support") >= min_ratings)
    carried = (
        genre_rows(movies.where(F.col("title").isNotNull()), keep=("title",))
        .distinct()
    )
    order = Window.partitionBy("genre").orderBy(
        F.desc_nulls_last("mean_rating"), F.asc("title")
    )
    return (
        carried.join(stats, "title")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            "genre",
            F.col("rank").cast("int"),
            "title",
            "mean_rating",
            F.col("support").cast("long"),
        )
    )


def top_liked_share_titles(
    movies: DataFrame,
    ratings: DataFrame,
    k: int = 10,
    min_rated: int = 5,
    threshold: int = C.DEFAULT_LIKE_THRESHOLD,
) -> DataFrame:
    """The ``k`` titles with the highest share of likes among rated rows."""
    films = per_movie(
        ratings,
        F.count("rating").alias("n_rated"),
        F.count_if(F.col("rating") >= threshold).alias("n_liked"),
    )
    titled = with_catalogue(films, movies.where(F.col("title").isNotNull()))
    per_title = pooled(titled, ["title"], ["n_rated", "n_liked"])
    return (
        per_title.where(F.col("n_rated") >= min_rated)
        .select(
            "title",
            F.col("n_rated").cast("long"),
            (F.col("n_liked").cast("double") / F.col("n_rated")).alias("like_share"),
        )
        .orderBy(F.desc("like_share"), F.desc("n_rated"), F.asc("title"))
        .limit(k)
    )
