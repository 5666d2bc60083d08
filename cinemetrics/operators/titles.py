"""Film-level statistics: per title, per genre token, per release decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.functions import columns as C
from cinemetrics.operators.enrich import genre_rows
from cinemetrics.operators.layout import dealt
from cinemetrics.operators.pooling import mean_of, per_movie, pooled, rating_measures, with_catalogue


def title_stats(
    movies: DataFrame, ratings: DataFrame, threshold: int = C.DEFAULT_LIKE_THRESHOLD
) -> DataFrame:
    """Per title: ratings, distinct raters, likes, mean, first and last time.

    Ratings are first reduced to one row per (film, user); the distinct
    raters of a title are then counted over those rows, so a film with many
    repeat ratings does not inflate the join.
    """
    per_pair = per_movie(
        ratings,
        *rating_measures(threshold),
        F.min("rating_timestamp").alias("first_rated"),
        F.max("rating_timestamp").alias("last_rated"),
        keys=("user_id",),
    )
    titled = with_catalogue(per_pair, movies)
    return titled.groupBy("title").agg(
        F.sum("n_rows").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("n_liked").alias("n_liked"),
        F.try_divide(F.sum("sum_rating").cast("double"), F.sum("n_rated")).alias("mean_rating"),
        F.min("first_rated").alias("first_rated"),
        F.max("last_rated").alias("last_rated"),
    )


def title_median_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Exact median rating per title (mean of the two middle values when even).

    Ratings are counted per (film, value); the median is then an exact
    weighted percentile over those counts, whose buffer holds one entry per
    distinct value rather than every rating.
    """
    counts = per_movie(
        ratings.where(F.col("rating").isNotNull()),
        F.count(F.lit(1)).alias("n"),
        keys=("rating",),
    )
    per_value = pooled(with_catalogue(counts, movies), ["title", "rating"], ["n"])
    return per_value.groupBy("title").agg(
        F.sum("n").cast("long").alias("n_rated"),
        F.percentile(F.col("rating"), F.lit(0.5), F.col("n")).cast("double").alias(
            "median_rating"
        ),
    )


def release_decade_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings by release decade, the year read from the end of the title."""
    films = per_movie(ratings)
    dated = with_catalogue(films, movies).withColumn("release_year", C.release_year("title"))
    return dated.groupBy(
        (F.col("release_year") - F.col("release_year") % 10).cast("int").alias("decade")
    ).agg(
        F.count_distinct("title").alias("n_titles"),
        F.sum("n_rows").alias("n_ratings"),
        F.try_divide(F.sum("sum_rating").cast("double"), F.sum("n_rated")).alias("mean_rating"),
    )


def title_daily_cumulative(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title and UTC day: ratings that day and the running total.

    The running total is a window per title over at most one row per day,
    so its size is bounded by the time span, not by the number of ratings.
    Few ratings share a film and a day, so rows are dealt out before they are
    counted, to tasks whose number grows with the table.
    """
    dated = ratings.where("rating_timestamp is not null and movie_id is not null").select(
        "movie_id", C.day_start("rating_timestamp").alias("day")
    )
    counts = per_movie(dealt(dated, ratings, "movie_id", "day"), F.count(F.lit(1)).alias("n_day"), keys=("day",))
    paired = with_catalogue(dealt(counts, ratings, "movie_id"), movies).select("title", "day", "n_day")
    per_day = pooled(dealt(paired, ratings, "title"), ["title", "day"], ["n_day"])
    running = Window.partitionBy("title").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.select(
        "title",
        "day",
        F.col("n_day").cast("long"),
        F.sum("n_day").over(running).cast("long").alias("n_cumulative"),
    )


def genre_rating_summary(
    movies: DataFrame, ratings: DataFrame, threshold: int = C.DEFAULT_LIKE_THRESHOLD
) -> DataFrame:
    """Per genre token: rated pairs, likes, like share and mean rating."""
    films = per_movie(ratings, *rating_measures(threshold))
    per_token = pooled(
        genre_rows(movies).join(films, "movie_id"), ["genre"], ["n_rated", "n_liked", "sum_rating"]
    )
    return per_token.select(
        "genre",
        F.col("n_rated").cast("long").alias("n_ratings"),
        F.col("n_liked").cast("long"),
        F.when(F.col("n_rated") > 0, F.col("n_liked") / F.col("n_rated")).alias("like_share"),
        mean_of().alias("mean_rating"),
    )


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Per genre token: distinct movie ids and distinct titles carrying it."""
    return (
        genre_rows(movies, keep=("movie_id", "title"))
        .groupBy("genre")
        .agg(
            F.count_distinct("movie_id").alias("n_ids"),
            F.count_distinct("title").alias("n_titles"),
        )
    )


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """How many films list two genre tokens together.

    Pairs are formed inside one catalogue row's genre list (a handful of
    tokens) with array functions, never by joining rows to each other.
    """
    tokens = movies.where(F.col("movie_id").isNotNull() & F.col("genre").isNotNull()).select(
        "movie_id", F.array_distinct(C.genre_tokens("genre")).alias("t")
    )
    pairs = tokens.select(
        "movie_id",
        F.explode(
            F.flatten(
                F.transform(
                    "t",
                    lambda a: F.transform(
                        F.filter("t", lambda b: b > a),
                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
                    ),
                )
            )
        ).alias("p"),
    ).select("movie_id", "p.genre_a", "p.genre_b")
    return pairs.groupBy("genre_a", "genre_b").agg(F.count_distinct("movie_id").alias("n_movies"))


def genre_popularity_trend(movies: DataFrame, ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per calendar year and genre token: rated pairs and their share of the year.

    The share is the token's pairs over all ratings of the year that pair
    with a catalogue row (a film with two tokens counts in both, so shares
    of one year can add up to more than 1).  Ratings are counted per (film,
    year) before the join; the year totals come from the same counts.
    """
    dated = ratings.where(F.col("rating_timestamp").isNotNull()).withColumn(
        "rating_year", C.local_year("rating_timestamp", tz)
    )
    counts = per_movie(dated, F.count(F.lit(1)).alias("n"), keys=("rating_year",))
    catalogue_rows = movies.select("movie_id", "genre")
    paired = counts.join(catalogue_rows, "movie_id")
    per_year = paired.groupBy("rating_year").agg(F.sum("n").alias("year_pairs"))
    per_token = (
        paired.select("rating_year", "n", F.explode(C.genre_tokens("genre")).alias("genre"))
        .groupBy("rating_year", "genre")
        .agg(F.sum("n").alias("n_ratings"))
    )
    return per_token.join(per_year, "rating_year").select(
        "rating_year",
        "genre",
        F.col("n_ratings").cast("long"),
        (F.col("n_ratings") / F.col("year_pairs")).alias("share"),
    )
