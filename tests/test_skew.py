"""Exact answers when one user holds a third of the rows and one row is copied 40,000 times."""

import pytest
from pyspark.sql import functions as F

from cinemetrics.operators import quality, titles, users
from cinemetrics.plans import activity
from cinemetrics.plans import quality as quality_jobs
from cinemetrics.plans import titles as title_jobs
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def skewed(spark, data_root):
    ratings = spark.read.parquet(f"{data_root}/odd/ratings.parquet")
    movies = spark.read.parquet(f"{data_root}/odd/movies.parquet")
    hot = ratings.withColumn(
        "user_id", F.when(F.rand(11) < 0.33, F.lit(255).cast("long")).otherwise(F.col("user_id"))
    )
    one = ratings.where(F.col("rating_timestamp").isNotNull()).limit(1)
    copies = one.select("*", F.explode(F.sequence(F.lit(1), F.lit(40000))).alias("k")).drop("k")
    table = hot.unionByName(copies).repartition(8)
    frames = {"ratings": table.toPandas(), "movies": movies.toPandas()}
    return table, movies, frames


def test_sessions(skewed):
    ratings, _, frames = skewed
    assert_matches(users.user_sessions(ratings), activity.USER_SESSIONS_SQL, frames=frames)


def test_user_stats(skewed):
    ratings, _, frames = skewed
    assert_matches(users.user_stats(ratings), activity.USER_STATS_SQL, frames=frames)


def test_title_stats(skewed):
    ratings, movies, frames = skewed
    assert_matches(titles.title_stats(movies, ratings), title_jobs.TITLE_STATS_SQL, frames=frames)


def test_quality_report(skewed):
    ratings, movies, frames = skewed
    assert_matches(
        quality.quality_report(ratings, movies), quality_jobs.RATINGS_QUALITY_REPORT_SQL, frames=frames
    )


def test_latest(skewed):
    ratings, _, frames = skewed
    assert_matches(quality.latest_ratings(ratings), quality_jobs.LATEST_RATINGS_SQL, frames=frames)
