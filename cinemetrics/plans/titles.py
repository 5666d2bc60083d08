"""Jobs about films and genres: statistics, rankings per year and per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.operators import rankings, titles
from cinemetrics.sources.tables import read_movies, read_ratings


def _tables(spark: SparkSession, data_dir: str):
    return read_movies(spark, data_dir), read_ratings(spark, data_dir)


def title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: ratings, raters, likes, mean, first and last rating time."""
    return titles.title_stats(*_tables(spark, data_dir))


def title_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median rating per title."""
    return titles.title_median_rating(*_tables(spark, data_dir))


def release_decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by the decade in which films were released."""
    return titles.release_decade_stats(*_tables(spark, data_dir))


def title_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, ratings per UTC day with the running total."""
    return titles.title_daily_cumulative(*_tables(spark, data_dir))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token: rated pairs, likes, like share, mean rating."""
    return titles.genre_rating_summary(*_tables(spark, data_dir))


def movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids and titles carrying each genre token."""
    return titles.movies_per_genre(read_movies(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films listing two genre tokens together, per pair of tokens."""
    return titles.genre_cooccurrence(read_movies(spark, data_dir))


def most_rated_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every calendar year, the most rated title."""
    return rankings.most_rated_per_year(*_tables(spark, data_dir))


def top_liked_genres_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year, the 10 genre tokens with the most likes."""
    return rankings.top_liked_genres_per_year(*_tables(spark, data_dir))


def top_rated_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token, the 10 best-rated titles with at least 5 ratings."""
    return rankings.top_rated_titles_per_genre(*_tables(spark, data_dir))


def top_liked_share_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 titles with the highest share of likes (at least 5 rated rows)."""
    return rankings.top_liked_share_titles(*_tables(spark, data_dir))


_PAIRS = "FROM ratings r JOIN movies m ON r.movie_id = m.movie_id"

TITLE_STATS_SQL = f"""
SELECT m.title, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users,
       count(*) FILTER (WHERE r.rating >= 7) AS n_liked, avg(r.rating) AS mean_rating,
       min(r.rating_timestamp) AS first_rated, max(r.rating_timestamp) AS last_rated
{_PAIRS}
GROUP BY m.title
"""

TITLE_MEDIAN_RATING_SQL = f"""
SELECT m.title, count(r.rating) AS n_rated, CAST(median(r.rating) AS DOUBLE) AS median_rating
{_PAIRS}
WHERE r.rating IS NOT NULL
GROUP BY m.title
"""

RELEASE_DECADE_STATS_SQL = f"""
WITH p AS (
  SELECT m.title, r.rating,
         CAST(nullif(regexp_extract(m.title, '\\((\\d{{4}})\\)\\s*$', 1), '') AS INTEGER) AS y
  {_PAIRS}
)
SELECT CAST(y - y % 10 AS INTEGER) AS decade, count(DISTINCT title) AS n_titles,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM p GROUP BY 1
"""

TITLE_DAILY_CUMULATIVE_SQL = f"""
WITH d AS (
  SELECT m.title, CAST(make_timestamp(r.rating_timestamp * 1000000) AS DATE) AS day,
         count(*) AS n_day
  {_PAIRS}
  WHERE r.rating_timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT title, day, n_day,
       CAST(sum(n_day) OVER (PARTITION BY title ORDER BY day) AS BIGINT) AS n_cumulative
FROM d
"""

_TOKENS = "(SELECT movie_id, title, unnest(string_split(genre, '|')) AS genre FROM movies)"

GENRE_RATING_SUMMARY_SQL = f"""
SELECT t.genre, count(r.rating) AS n_ratings, count(*) FILTER (WHERE r.rating >= 7) AS n_liked,
       CASE WHEN count(r.rating) > 0
            THEN count(*) FILTER (WHERE r.rating >= 7) / count(r.rating) END AS like_share,
       avg(r.rating) AS mean_rating
FROM {_TOKENS} t JOIN ratings r ON r.movie_id = t.movie_id
GROUP BY t.genre
"""

MOVIES_PER_GENRE_SQL = f"""
SELECT genre, count(DISTINCT movie_id) AS n_ids, count(DISTINCT title) AS n_titles
FROM {_TOKENS} GROUP BY genre
"""

GENRE_COOCCURRENCE_SQL = """
WITH rows AS (
  SELECT movie_id, genre, row_number() OVER () AS row_key
  FROM (SELECT DISTINCT movie_id, title, genre FROM movies
        WHERE movie_id IS NOT NULL AND genre IS NOT NULL)
),
t AS (SELECT DISTINCT row_key, movie_id, unnest(string_split(genre, '|')) AS g FROM rows)
SELECT a.g AS genre_a, b.g AS genre_b, count(DISTINCT a.movie_id) AS n_movies
FROM t a JOIN t b ON a.row_key = b.row_key AND a.g < b.g
GROUP BY 1, 2
"""

_YEARLY_PAIRS = f"""
  SELECT m.title, m.genre, r.rating,
         CAST(year(make_timestamp(r.rating_timestamp * 1000000)) AS INTEGER) AS rating_year
  {_PAIRS}
  WHERE r.rating_timestamp IS NOT NULL
"""

MOST_RATED_PER_YEAR_SQL = f"""
WITH c AS (
  SELECT rating_year, title, count(*) AS rating_count FROM ({_YEARLY_PAIRS}) GROUP BY 1, 2
)
SELECT rating_year, title, rating_count FROM (
  SELECT *, row_number() OVER (PARTITION BY rating_year
                               ORDER BY rating_count DESC, title NULLS LAST) AS rk
  FROM c
) WHERE rk = 1
"""

TOP_LIKED_GENRES_PER_YEAR_SQL = f"""
WITH c AS (
  SELECT p.rating_year, t.genre, CAST(sum(CAST(p.rating >= 7 AS INTEGER)) AS BIGINT) AS sum_liked
  FROM (SELECT r.movie_id, r.rating,
               CAST(year(make_timestamp(r.rating_timestamp * 1000000)) AS INTEGER) AS rating_year
        FROM ratings r WHERE r.rating_timestamp IS NOT NULL) p
  JOIN {_TOKENS} t ON p.movie_id = t.movie_id
  GROUP BY 1, 2
  HAVING sum_liked IS NOT NULL
)
SELECT rating_year, CAST(rk AS INTEGER) AS rank, genre, sum_liked FROM (
  SELECT *, row_number() OVER (PARTITION BY rating_year ORDER BY sum_liked DESC, genre) AS rk
  FROM c
) WHERE rk <= 10
"""

TOP_RATED_TITLES_PER_GENRE_SQL = f"""
WITH s AS (
  SELECT m.title, avg(r.rating) AS mean_rating, count(*) AS support
  {_PAIRS}
  WHERE m.title IS NOT NULL
  GROUP BY m.title HAVING count(*) >= 5
),
g AS (SELECT DISTINCT title, genre FROM {_TOKENS} WHERE title IS NOT NULL)
SELECT genre, CAST(rk AS INTEGER) AS rank, title, mean_rating, support FROM (
  SELECT g.genre, s.*, row_number() OVER (PARTITION BY g.genre
                                          ORDER BY s.mean_rating DESC NULLS LAST, s.title) AS rk
  FROM g JOIN s ON g.title = s.title
) WHERE rk <= 10
"""

TOP_LIKED_SHARE_TITLES_SQL = f"""
SELECT m.title, count(r.rating) AS n_rated,
       count(*) FILTER (WHERE r.rating >= 7) / count(r.rating) AS like_share
{_PAIRS}
WHERE m.title IS NOT NULL
GROUP BY m.title HAVING count(r.rating) >= 5
ORDER BY like_share DESC, n_rated DESC, m.title
LIMIT 10
"""


def genre_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC year, each genre token's share of the year's rated pairs."""
    return titles.genre_popularity_trend(*_tables(spark, data_dir))


GENRE_POPULARITY_TREND_SQL = """
WITH p AS (
  SELECT CAST(year(make_timestamp(r.rating_timestamp * 1000000)) AS INTEGER) AS rating_year,
         m.genre
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating_timestamp IS NOT NULL
),
y AS (SELECT rating_year, count(*) AS year_pairs FROM p GROUP BY 1),
t AS (
  SELECT rating_year, unnest(string_split(genre, '|')) AS genre FROM p WHERE genre IS NOT NULL
)
SELECT t.rating_year, t.genre, count(*) AS n_ratings, count(*) / any_value(y.year_pairs) AS share
FROM t JOIN y USING (rating_year) GROUP BY t.rating_year, t.genre
"""
