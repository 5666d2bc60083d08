"""The exercise's questions about the film catalogue and its ratings.

Counts of distinct films and users, the distribution of scores, the like
flag, the best genres and titles, the most rated film of 2020 and one
user's ratings, each as a job over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.operators import enrich, profile, rankings
from cinemetrics.sources.tables import read_movies, read_ratings

PREVIEW_ROWS = 20
LIKE_THRESHOLD = 7
TOP_K = 10
MIN_RATINGS = 5
YEAR = 2020
LOOKUP_USER = 255


def preview_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 catalogue rows in a fixed total order."""
    return profile.preview(read_movies(spark, data_dir), PREVIEW_ROWS)


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 ratings rows in a fixed total order."""
    return profile.preview(read_ratings(spark, data_dir), PREVIEW_ROWS)


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of films, counted as distinct titles (null counts once)."""
    return profile.distinct_count(read_movies(spark, data_dir), "title", "n_movies")


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct users in ratings (null counts once)."""
    return profile.distinct_count(read_ratings(spark, data_dir), "user_id", "n_users")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value, ascending, null first."""
    return profile.distribution(read_ratings(spark, data_dir), "rating")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven equal-width bins over the observed rating range."""
    return profile.histogram(read_ratings(spark, data_dir), "rating", 11)


def rating_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of rows per rating value."""
    return profile.frequencies(read_ratings(spark, data_dir), "rating")


def liked_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with the liked flag."""
    return enrich.with_liked(read_ratings(spark, data_dir), LIKE_THRESHOLD)


def top_liked_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 genre tokens with the most likes."""
    return rankings.top_liked_genres(
        read_movies(spark, data_dir), read_ratings(spark, data_dir), TOP_K, LIKE_THRESHOLD
    )


def top_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best-rated titles among titles with at least 5 ratings."""
    return rankings.top_rated_titles(
        read_movies(spark, data_dir), read_ratings(spark, data_dir), TOP_K, MIN_RATINGS
    )


def most_rated_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title rated most often during 2020 (UTC)."""
    return rankings.most_rated_in_year(
        read_movies(spark, data_dir), read_ratings(spark, data_dir), YEAR, "UTC"
    )


def user_ratings(spark: SparkSession, data_dir: str, user_id: int = LOOKUP_USER) -> DataFrame:
    """All ratings of one user with the liked flag, straight from ratings.

    The equality filter is pushed into the Parquet scan, where row-group
    statistics skip groups that cannot hold the user.
    """
    ratings = read_ratings(spark, data_dir)
    return enrich.with_liked(
        ratings.where(F.col("user_id") == F.lit(user_id).cast("long")), LIKE_THRESHOLD
    )


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings joined with their film's title and genre."""
    return enrich.rated_movies(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre token of each catalogue row."""
    return enrich.genre_rows(read_movies(spark, data_dir))


def rating_years(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Every rating with the calendar year it was given in ``tz``."""
    return enrich.with_rating_year(read_ratings(spark, data_dir), tz)


def rating_dates(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Every rating with its local wall-clock time and date in ``tz``."""
    return enrich.with_rating_dates(read_ratings(spark, data_dir), tz)


PREVIEW_MOVIES_SQL = """
SELECT * FROM movies
ORDER BY movie_id NULLS LAST, title NULLS LAST, genre NULLS LAST LIMIT 20
"""

PREVIEW_RATINGS_SQL = """
SELECT * FROM ratings
ORDER BY user_id NULLS LAST, movie_id NULLS LAST, rating NULLS LAST,
         rating_timestamp NULLS LAST
LIMIT 20
"""

DISTINCT_TITLES_SQL = "SELECT count(*) AS n_movies FROM (SELECT DISTINCT title FROM movies)"

DISTINCT_USERS_SQL = "SELECT count(*) AS n_users FROM (SELECT DISTINCT user_id FROM ratings)"

RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS count FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""

RATING_HISTOGRAM_SQL = """
WITH extent AS (
  SELECT CAST(min(rating) AS DOUBLE) AS a, CAST(max(rating) AS DOUBLE) AS b FROM ratings
),
bounds AS (
  SELECT coalesce(CASE WHEN a = b THEN a - 0.5 ELSE a END, 0) AS lo,
         coalesce(CASE WHEN a = b THEN b + 0.5 ELSE b END, 1) AS hi
  FROM extent
),
hits AS (
  SELECT least(CAST(floor((rating - lo) * 11 / (hi - lo)) AS BIGINT), 10) AS bin,
         count(*) AS n
  FROM ratings, bounds WHERE rating IS NOT NULL GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin,
       round(lo + g.bin * (hi - lo) / 11, 6) AS bin_lo,
       round(lo + (g.bin + 1) * (hi - lo) / 11, 6) AS bin_hi,
       coalesce(n, 0) AS count
FROM range(11) g(bin) CROSS JOIN bounds LEFT JOIN hits ON hits.bin = g.bin
ORDER BY g.bin
"""

RATING_FREQUENCIES_SQL = """
SELECT rating, CAST(n * 100 AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) AS percentage
FROM (SELECT rating, count(*) AS n FROM ratings GROUP BY rating)
ORDER BY rating NULLS FIRST
"""

LIKED_FLAG_SQL = "SELECT *, CAST(rating >= 7 AS INTEGER) AS liked FROM ratings"

TOP_LIKED_GENRES_SQL = """
SELECT token AS genre, CAST(sum(CAST(rating >= 7 AS INTEGER)) AS BIGINT) AS sum_liked
FROM (SELECT movie_id, unnest(string_split(genre, '|')) AS token FROM movies)
JOIN ratings USING (movie_id)
GROUP BY token
ORDER BY sum_liked DESC NULLS LAST, token
LIMIT 10
"""

TOP_RATED_TITLES_SQL = """
SELECT title, avg(rating) AS mean_rating
FROM movies JOIN ratings USING (movie_id)
WHERE title IS NOT NULL
GROUP BY title HAVING count(*) >= 5
ORDER BY mean_rating DESC NULLS LAST, title
LIMIT 10
"""

MOST_RATED_IN_YEAR_SQL = """
SELECT title, count(*) AS rating_count
FROM movies JOIN ratings USING (movie_id)
WHERE rating_timestamp >= 1577836800 AND rating_timestamp < 1609459200
GROUP BY title
ORDER BY rating_count DESC, title NULLS LAST
LIMIT 1
"""

USER_RATINGS_SQL = """
SELECT *, CAST(rating >= 7 AS INTEGER) AS liked FROM ratings WHERE user_id = 255
"""

RATED_MOVIES_SQL = """
SELECT movie_id, user_id, rating, rating_timestamp, title, genre
FROM ratings JOIN movies USING (movie_id)
"""

GENRE_ROWS_SQL = """
SELECT movie_id, unnest(string_split(genre, '|')) AS genre FROM movies WHERE genre IS NOT NULL
"""

RATING_YEARS_SQL = """
SELECT *, CAST(year(make_timestamp(rating_timestamp * 1000000)) AS INTEGER) AS rating_year
FROM ratings
"""

RATING_DATES_SQL = """
SELECT *, CAST(make_timestamp(rating_timestamp * 1000000) AS TIMESTAMP) AS rating_time,
       CAST(make_timestamp(rating_timestamp * 1000000) AS DATE) AS rating_date
FROM ratings
"""
