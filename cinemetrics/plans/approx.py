"""Jobs that answer with sketches or samples, within stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.operators import approx
from cinemetrics.sources.tables import read_movies, read_ratings

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
HEAVY_SHARE = 0.01


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users, per UTC year and overall."""
    return approx.approx_distinct_users(read_ratings(spark, data_dir))


def approx_distinct_users_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters of each title."""
    return approx.approx_distinct_users_per_title(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def approx_rating_quantiles_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating of each title."""
    return approx.approx_rating_quantiles_per_title(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles taking at least 1% of all ratings, with estimated counts."""
    return approx.approx_heavy_titles(
        read_movies(spark, data_dir), read_ratings(spark, data_dir), HEAVY_SHARE
    )


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of ratings rows, the same however the file is split."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return approx.sample_ratings(read_ratings(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED, place)


# Exact answers the estimates are checked against.
EXACT_DISTINCT_USERS_SQL = """
SELECT 'year' AS scope, CAST(year(make_timestamp(rating_timestamp * 1000000)) AS INTEGER) AS rating_year,
       count(DISTINCT user_id) AS n_users
FROM ratings GROUP BY 2
UNION ALL
SELECT 'all', NULL, count(DISTINCT user_id) FROM ratings
"""

EXACT_DISTINCT_USERS_PER_TITLE_SQL = """
SELECT m.title, count(DISTINCT r.user_id) AS n_users
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE m.title IS NOT NULL GROUP BY m.title
"""

EXACT_TITLE_PAIRS_SQL = """
SELECT m.title, count(*) AS n, sum(count(*)) OVER () AS total
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
GROUP BY m.title
"""
