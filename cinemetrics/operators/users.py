"""User-level statistics: activity, genre profile, cohorts and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.functions import columns as C
from cinemetrics.operators.enrich import genre_rows
from cinemetrics.operators.pooling import mean_of, rating_measures


def user_stats(ratings: DataFrame, threshold: int = C.DEFAULT_LIKE_THRESHOLD) -> DataFrame:
    """Per user: ratings, distinct films, likes, mean, first and last time.

    The distinct count is planned by Spark as a second aggregation level
    keyed by (user, film), so a very active user is spread over many tasks.
    """
    r = F.col("rating")
    return (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.count_if(r >= threshold).alias("n_liked"),
            F.avg(r).alias("mean_rating"),
            F.min("rating_timestamp").alias("first_rated"),
            F.max("rating_timestamp").alias("last_rated"),
        )
    )


def user_activity_distribution(ratings: DataFrame) -> DataFrame:
    """For each number of ratings a user gave, how many users gave that many."""
    per_user = (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    return per_user.groupBy("n_ratings").agg(F.count(F.lit(1)).alias("n_users"))


def user_genre_profile(
    movies: DataFrame, ratings: DataFrame, threshold: int = C.DEFAULT_LIKE_THRESHOLD
) -> DataFrame:
    """Per user and genre token: ratings, likes and mean rating."""
    per_pair = (
        ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(*rating_measures(threshold))
    )
    joined = per_pair.join(genre_rows(movies), "movie_id")
    return (
        joined.groupBy("user_id", "genre")
        .agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_liked", "sum_rating", "n_rated")])
        .select(
            "user_id",
            "genre",
            F.col("n_rows").cast("long").alias("n_ratings"),
            F.col("n_liked").cast("long"),
            mean_of().alias("mean_rating"),
        )
    )


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Monthly cohorts by first rating month and their activity in later months.

    Ratings are reduced to distinct (user, month) rows first; the cohort of
    each user is the minimum of those, joined back on the user.
    """
    active = (
        ratings.where(F.col("user_id").isNotNull() & F.col("rating_timestamp").isNotNull())
        .select("user_id", C.month_start("rating_timestamp").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    return (
        active.join(cohorts, "user_id")
        .select(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_after"),
            "user_id",
        )
        .groupBy("cohort", "months_after")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def user_sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Rating sessions: per user, bursts separated by more than ``gap`` seconds.

    Ratings are dealt by user once, and everything after that is worked out where
    they lie.  A user's ratings are run through in order of time, never held at once.
    """
    timed = ratings.select("user_id", "movie_id", "rating_timestamp").where("user_id is not null and rating_timestamp is not null")
    by_time = Window.partitionBy("user_id").orderBy("rating_timestamp")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seconds = F.col("rating_timestamp")
    starts = F.col("before").isNull() | (seconds - F.col("before") > gap)
    return (
        timed.withColumn("before", F.lag(seconds).over(by_time))
        # Starts only grow with time, so the latest one is the largest so far.
        .withColumn("session_start", F.max(F.when(starts, seconds)).over(so_far))
        .groupBy("user_id", "session_start")
        .agg(
            F.max(seconds).alias("session_end"),
            F.count("*").alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
        )
    )
