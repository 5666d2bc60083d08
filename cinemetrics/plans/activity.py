"""Jobs about when and how users rate: time series, user profiles, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.operators import timeline, users
from cinemetrics.sources.tables import read_movies, read_ratings

SESSION_GAP_SECONDS = 1800


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC calendar year: ratings, users, likes, mean rating."""
    return timeline.ratings_per_year(read_ratings(spark, data_dir))


def ratings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ratings count and mean rating, gaps filled."""
    return timeline.ratings_per_month(read_ratings(spark, data_dir))


def rating_distribution_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by UTC year and rating value 0 to 10, plus other values."""
    return timeline.rating_distribution_per_year(read_ratings(spark, data_dir))


def ratings_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and like share by UTC weekday and hour."""
    return timeline.ratings_by_weekday_hour(read_ratings(spark, data_dir))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, films, likes, mean, first and last time."""
    return users.user_stats(read_ratings(spark, data_dir))


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users gave each number of ratings."""
    return users.user_activity_distribution(read_ratings(spark, data_dir))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre token: ratings, likes, mean rating."""
    return users.user_genre_profile(read_movies(spark, data_dir), read_ratings(spark, data_dir))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts and their users active in each later month."""
    return users.user_cohort_retention(read_ratings(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating sessions per user, split by more than 30 minutes of silence."""
    return users.user_sessions(read_ratings(spark, data_dir), SESSION_GAP_SECONDS)


_UTC = "make_timestamp(rating_timestamp * 1000000)"

RATINGS_PER_YEAR_SQL = f"""
SELECT CAST(year({_UTC}) AS INTEGER) AS rating_year, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(*) FILTER (WHERE rating >= 7) AS n_liked,
       avg(rating) AS mean_rating
FROM ratings GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

RATINGS_PER_MONTH_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', {_UTC}) AS DATE) AS month, count(*) AS n_ratings,
         avg(rating) AS mean_rating
  FROM ratings WHERE rating_timestamp IS NOT NULL GROUP BY 1
),
cal AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM m
)
SELECT cal.month, coalesce(m.n_ratings, 0) AS n_ratings, m.mean_rating
FROM cal LEFT JOIN m ON cal.month = m.month
"""

RATING_DISTRIBUTION_PER_YEAR_SQL = f"""
SELECT CAST(year({_UTC}) AS INTEGER) AS rating_year,
       {", ".join(f"count(*) FILTER (WHERE rating = {v}) AS r{v}" for v in range(11))},
       count(*) FILTER (WHERE rating IS NULL OR rating < 0 OR rating > 10) AS other
FROM ratings GROUP BY 1
"""

RATINGS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(isodow({_UTC}) AS INTEGER) AS weekday, CAST(hour({_UTC}) AS INTEGER) AS hour,
       count(*) AS n_ratings, count(*) FILTER (WHERE rating >= 7) AS n_liked,
       CASE WHEN count(rating) > 0 THEN count(*) FILTER (WHERE rating >= 7) / count(rating) END AS like_share
FROM ratings WHERE rating_timestamp IS NOT NULL GROUP BY 1, 2
"""

USER_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER (WHERE rating >= 7) AS n_liked, avg(rating) AS mean_rating,
       min(rating_timestamp) AS first_rated, max(rating_timestamp) AS last_rated
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_ACTIVITY_DISTRIBUTION_SQL = """
SELECT n_ratings, count(*) AS n_users
FROM (SELECT user_id, count(*) AS n_ratings FROM ratings
      WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY n_ratings
"""

USER_GENRE_PROFILE_SQL = """
SELECT r.user_id, t.genre, count(*) AS n_ratings, count(*) FILTER (WHERE r.rating >= 7) AS n_liked,
       avg(r.rating) AS mean_rating
FROM ratings r
JOIN (SELECT movie_id, unnest(string_split(genre, '|')) AS genre FROM movies) t
  ON r.movie_id = t.movie_id
WHERE r.user_id IS NOT NULL
GROUP BY 1, 2
"""

USER_COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', {_UTC}) AS DATE) AS month
  FROM ratings WHERE user_id IS NOT NULL AND rating_timestamp IS NOT NULL
),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id)
SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS months_after,
       count(*) AS n_users
FROM a JOIN c USING (user_id) GROUP BY 1, 2
"""

USER_SESSIONS_SQL = """
WITH r AS (
  SELECT user_id, movie_id, rating_timestamp AS ts FROM ratings
  WHERE user_id IS NOT NULL AND rating_timestamp IS NOT NULL
),
t AS (SELECT DISTINCT user_id, ts FROM r),
o AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM t),
s AS (
  SELECT user_id, ts,
         sum(CASE WHEN prev IS NULL OR ts - prev > 1800 THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT r.user_id, min(r.ts) AS session_start, max(r.ts) AS session_end, count(*) AS n_ratings,
       count(DISTINCT r.movie_id) AS n_movies
FROM r JOIN s ON r.user_id = s.user_id AND r.ts = s.ts
GROUP BY r.user_id, s.sid
"""
