"""Jobs that check a ratings delivery: validation, defects, referential gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.operators import quality
from cinemetrics.session import work_path
from cinemetrics.sources.tables import read_movies, read_raters, read_ratings


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows fit for analysis; rows breaking a rule go to a quarantine table.

    The quarantine (four columns and the first failed rule) is written under
    the shared work folder, replacing an earlier one; the valid rows are
    returned.
    """
    valid, quarantine = quality.split_valid(read_ratings(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(quarantine_path(spark, data_dir))
    return valid


def quarantine_path(spark: SparkSession, data_dir: str) -> str:
    from cinemetrics.plans.storage import source_tag

    return work_path(spark, "quarantine", source_tag(data_dir))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of defect in ratings."""
    return quality.quality_report(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of films missing from the catalogue, per unknown id."""
    return quality.orphan_ratings(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows that no rating refers to."""
    return quality.unrated_movies(read_movies(spark, data_dir), read_ratings(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles carried by more than one movie id."""
    return quality.duplicate_titles(read_movies(spark, data_dir))


def conflicting_movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids listed more than once, and whether their rows disagree."""
    return quality.conflicting_movie_rows(read_movies(spark, data_dir))


def repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who rated the same film more than once."""
    return quality.repeat_ratings(read_ratings(spark, data_dir))


def ratings_without_rater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with ratings who are missing from the rater list."""
    return quality.ratings_without_rater(read_ratings(spark, data_dir), read_raters(spark, data_dir))


def rater_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed rater with accounts, ratings and last rating time."""
    return quality.rater_activity(read_raters(spark, data_dir), read_ratings(spark, data_dir))


VALIDATE_RATINGS_SQL = """
SELECT * FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND rating BETWEEN 0 AND 10 AND rating_timestamp IS NOT NULL AND rating_timestamp > 0
"""

QUARANTINE_SQL = """
SELECT *, CASE WHEN user_id IS NULL THEN 'null_user_id'
               WHEN movie_id IS NULL THEN 'null_movie_id'
               WHEN rating IS NULL THEN 'null_rating'
               WHEN rating < 0 OR rating > 10 THEN 'rating_out_of_range'
               WHEN rating_timestamp IS NULL THEN 'null_timestamp'
               WHEN rating_timestamp <= 0 THEN 'nonpositive_timestamp' END AS reason
FROM ratings
WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rating < 0 OR rating > 10
   OR rating_timestamp IS NULL OR rating_timestamp <= 0
"""

RATINGS_QUALITY_REPORT_SQL = """
SELECT 'rows' AS "check", count(*) AS n_rows FROM ratings
UNION ALL SELECT 'null_user_id', count(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_movie_id', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'rating_out_of_range', count(*) FROM ratings WHERE rating < 0 OR rating > 10
UNION ALL SELECT 'null_timestamp', count(*) FROM ratings WHERE rating_timestamp IS NULL
UNION ALL SELECT 'nonpositive_timestamp', count(*) FROM ratings WHERE rating_timestamp <= 0
UNION ALL SELECT 'orphan_movie_id', count(*) FROM ratings
          WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM ratings)
          - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'repeated_pair',
          (SELECT count(*) FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
          - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings
                                   WHERE user_id IS NOT NULL AND movie_id IS NOT NULL))
"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       min(rating_timestamp) AS first_rated, max(rating_timestamp) AS last_rated
FROM ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
GROUP BY movie_id
"""

UNRATED_MOVIES_SQL = """
SELECT DISTINCT movie_id, title, genre FROM movies
WHERE movie_id IS NOT NULL
  AND movie_id NOT IN (SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL)
"""

DUPLICATE_TITLES_SQL = """
SELECT title, count(DISTINCT movie_id) AS n_ids, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM movies WHERE title IS NOT NULL AND movie_id IS NOT NULL
GROUP BY title HAVING count(DISTINCT movie_id) >= 2
"""

CONFLICTING_MOVIE_ROWS_SQL = """
SELECT movie_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT title, genre FROM movies m2
                              WHERE m2.movie_id = m.movie_id)) AS n_variants
FROM movies m WHERE movie_id IS NOT NULL
GROUP BY movie_id HAVING count(*) >= 2
"""

REPEAT_RATINGS_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(rating_timestamp) AS first_rated, max(rating_timestamp) AS last_rated
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id, movie_id HAVING count(*) >= 2
"""

LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rating_timestamp FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rating_timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS rk
  FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
) WHERE rk = 1
"""

RATINGS_WITHOUT_RATER_SQL = """
SELECT user_id, count(*) AS n_ratings FROM ratings
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM raters WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

RATER_ACTIVITY_SQL = """
WITH l AS (
  SELECT user_id, count(DISTINCT twitter_id) AS n_accounts FROM raters
  WHERE user_id IS NOT NULL GROUP BY user_id
),
a AS (
  SELECT user_id, count(*) AS n_ratings, max(rating_timestamp) AS last_rated
  FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT l.user_id, l.n_accounts, coalesce(a.n_ratings, 0) AS n_ratings, a.last_rated
FROM l LEFT JOIN a USING (user_id)
"""


def ratings_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with ratings dated before the release year in their title."""
    return quality.ratings_before_release(read_ratings(spark, data_dir), read_movies(spark, data_dir))


RATINGS_BEFORE_RELEASE_SQL = """
WITH m AS (
  SELECT movie_id, title,
         CAST(nullif(regexp_extract(title, '\\((\\d{4})\\)\\s*$', 1), '') AS INTEGER) AS release_year
  FROM movies
),
p AS (
  SELECT m.movie_id, m.title, m.release_year, r.rating_timestamp,
         year(make_timestamp(r.rating_timestamp * 1000000)) AS rating_year
  FROM ratings r JOIN m ON r.movie_id = m.movie_id
  WHERE m.release_year IS NOT NULL AND r.rating_timestamp IS NOT NULL
)
SELECT movie_id, title, release_year, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating_year < release_year) AS n_before_release,
       min(rating_timestamp) FILTER (WHERE rating_year < release_year) AS first_rated_before_release
FROM p GROUP BY movie_id, title, release_year
HAVING count(*) FILTER (WHERE rating_year < release_year) > 0
"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late ratings arrive behind the newest earlier rating, by class."""
    from cinemetrics.operators import arrival

    return arrival.arrival_lateness(read_ratings(spark, data_dir))
