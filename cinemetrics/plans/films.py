"""Jobs on whole films, and on what is stored and released about users."""

from __future__ import annotations

import posixpath
import secrets
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.operators import enrich, films, layout, quality
from cinemetrics.operators.erasure import StoredTable, erase
from cinemetrics.operators.fair_scores import fair_scores
from cinemetrics.operators.missing_genres import film_genres, likely_genres
from cinemetrics.operators.research_extract import research_extract
from cinemetrics.operators.turning_points import turning_points
from cinemetrics.plans.exercise import LIKE_THRESHOLD, LOOKUP_USER
from cinemetrics.plans.storage import CLUSTER_BUCKETS, source_tag
from cinemetrics.session import work_path
from cinemetrics.sources.tables import (
    read_all_ratings,
    read_live_ratings,
    read_movies,
    read_raters,
    read_ratings,
)
from cinemetrics.sources.versions import complete_versions, replace_table, version_path


def fair_title_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every film after allowing for how strict its raters are."""
    return fair_scores(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def film_tables_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "film_table", source_tag(data_dir))


def build_film_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly build of one row per film from the catalogue and all ratings.

    Stores three tables and returns the first: ``films``; ``quarantine``, the
    ratings that break a validation rule, with the first one; and ``unknown``,
    valid ratings of films that the catalogue does not list.  Each replaces its
    earlier version once it is complete.
    """
    movies, ratings = read_movies(spark, data_dir), read_all_ratings(spark, data_dir)
    path = film_tables_path(spark, data_dir)
    # The few rows of both side tables are found in one pass over the ratings.  Rebalancing
    # them before they are kept lets Spark size the tasks that find them; doing so after
    # spares one small file per task.
    broken = quality.first_failed_rule().isNotNull()
    apart = films.without_film(ratings, movies, also=broken).hint("rebalance").persist(StorageLevel.DISK_ONLY)
    try:
        unknown, quarantine = quality.split_valid(apart.hint("rebalance"))
        replace_table(quarantine, posixpath.join(path, "quarantine"))
        replace_table(unknown, posixpath.join(path, "unknown"))
    finally:
        apart.unpersist()
    valid, _ = quality.split_valid(ratings)
    return replace_table(films.film_table(movies, valid), posixpath.join(path, "films"))


def rating_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moment at which each film's ratings changed most, with the means around it."""
    valid, _ = quality.split_valid(read_all_ratings(spark, data_dir))
    return turning_points(read_movies(spark, data_dir), valid)


def filled_catalogue_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "filled_catalogue", source_tag(data_dir))


def fill_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every film without a genre its most likely one.

    Stores the catalogue with these genres filled in and all others as they were.
    Returns (movie_id, is_test, genre): films without a genre, and the films with an
    id divisible by 5, whose own genres are kept out so that the guesses can be judged.
    """
    movies = read_movies(spark, data_dir)
    films_genres = film_genres(movies).withColumn("is_test", (F.size("genres") > 0) & (F.col("movie_id") % 5 == 0))
    known = films_genres.where("not is_test").select("movie_id", F.explode("genres").alias("genre"))
    wanted = films_genres.where("is_test or size(genres) = 0")
    # Raters of the live feed keep to their favourite genres more than earlier ones do.
    guesses = likely_genres(wanted, known, read_live_ratings(spark, data_dir), read_ratings(spark, data_dir))
    path = filled_catalogue_path(spark, data_dir)
    result = replace_table(
        guesses.join(wanted, "movie_id").select("movie_id", "is_test", "genre"), posixpath.join(path, "guesses")
    )
    missing = result.where("not is_test").select("movie_id", F.col("genre").alias("guess"))
    filled = movies.join(missing, "movie_id", "left").select("movie_id", "title", F.coalesce("guess", "genre").alias("genre"))
    replace_table(filled, posixpath.join(path, "movies"))
    return result


def release_secret(spark: SparkSession, path: str) -> DataFrame:
    """The one-row table at ``path`` with the secret of the pseudonyms, made at first use."""
    if not complete_versions(spark, path):
        replace_table(spark.createDataFrame([(secrets.token_hex(32),)], "secret string"), path)
    return spark.read.schema("secret string").parquet(version_path(path, complete_versions(spark, path)[0]))


def publish_research_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return all ratings as they may be given to outside researchers.

    The secret lies in a folder of its own, which must not be given away; later
    extracts of the same tables use it again, so that pseudonyms stay the same.
    """
    valid, _ = quality.split_valid(read_all_ratings(spark, data_dir))
    # Read inside the query, so that the secret stands in no plan or event log.
    secret = release_secret(spark, work_path(spark, "release_secrets", source_tag(data_dir))).scalar()
    return replace_table(research_extract(valid, secret), work_path(spark, "research_extract", source_tag(data_dir)))


def erase_users(spark: SparkSession, data_dir: str, users: list[int | None] | None = None) -> DataFrame:
    """Remove users who asked to be forgotten from all stored user data.

    Copies of the three tables that hold user data, and the layout clustered by
    user, are stored afresh; then every row of the listed users (by default one)
    goes from them.  Returns (table_name, n_removed, n_left).
    """
    return erase_from_copies(spark, data_dir, work_path(spark, "erasure", uuid.uuid4().hex), users)


def erase_from_copies(spark: SparkSession, data_dir: str, folder: str, users: list[int | None] | None = None) -> DataFrame:
    """``erase_users`` with its copies in the given new folder."""
    listed = spark.createDataFrame([(u,) for u in (users if users is not None else [LOOKUP_USER])], "user_id long")
    ratings = read_ratings(spark, data_dir)
    sources = {"ratings": ratings, "raters": read_raters(spark, data_dir), "live_ratings": read_live_ratings(spark, data_dir)}
    copies = {}
    for name, rows in sources.items():
        copies[name] = StoredTable(posixpath.join(folder, name), rows.schema)
        rows.write.parquet(copies[name].path)
    clustered = posixpath.join(folder, "clustered_ratings")
    layout.write_clustered(enrich.with_liked(ratings, LIKE_THRESHOLD), clustered, "user_id", CLUSTER_BUCKETS, spread="rating_timestamp")
    copies["clustered_ratings"] = StoredTable(clustered, layout.description(spark, clustered)[2], layout.BUCKET)
    return spark.createDataFrame(
        [(name, *erase(spark, table, listed)) for name, table in copies.items()], "table_name string, n_removed long, n_left long"
    )


ERASE_USERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (user_id = 255) AS n_removed,"
    f" count(*) FILTER (user_id IS DISTINCT FROM 255) AS n_left FROM {table}"
    for name, table in (
        ("ratings", "ratings"), ("raters", "raters"), ("live_ratings", "live_ratings"), ("clustered_ratings", "ratings")
    )
)

BUILD_FILM_TABLE_SQL = r"""
WITH valid AS (
  SELECT user_id, movie_id, rating, rating_timestamp FROM ratings
  UNION ALL SELECT user_id, movie_id, rating, rating_timestamp FROM live_ratings
), latest AS (
  SELECT title, user_id, arg_max(rating, (rating_timestamp, rating)) AS rating
  FROM valid JOIN (SELECT DISTINCT movie_id, title FROM movies WHERE title IS NOT NULL) USING (movie_id)
  WHERE user_id IS NOT NULL AND rating BETWEEN 0 AND 10 AND rating_timestamp > 0
  GROUP BY title, user_id
), counted AS (
  SELECT title, count(*) AS n_raters, count(*) FILTER (rating >= 7) AS n_liked, avg(rating) AS mean_rating
  FROM latest GROUP BY title
), tokens AS (
  SELECT title, lower(trim(unnest(string_split(genre, '|')), ' ')) AS token FROM movies
), genres AS (
  SELECT title, list_sort(list(DISTINCT token)) AS genres FROM tokens WHERE token <> '' GROUP BY title
)
SELECT title, TRY_CAST(nullif(regexp_extract(title, '\((\d{4})\)\s*$', 1), '') AS INTEGER) AS release_year,
       coalesce(genres, []) AS genres, coalesce(n_raters, 0) AS n_raters, coalesce(n_liked, 0) AS n_liked, mean_rating
FROM (SELECT DISTINCT title FROM movies WHERE title IS NOT NULL)
LEFT JOIN genres USING (title) LEFT JOIN counted USING (title)
"""

# Exact for titles of up to some hundred thousand ratings.
RATING_TURNING_POINTS_SQL = """
WITH counted AS (
  SELECT title, rating_timestamp AS turned_at, count(*) AS n, sum(rating) AS points
  FROM (SELECT movie_id, user_id, rating, rating_timestamp FROM ratings
        UNION ALL SELECT movie_id, user_id, rating, rating_timestamp FROM live_ratings)
  JOIN (SELECT DISTINCT movie_id, title FROM movies WHERE title IS NOT NULL) USING (movie_id)
  WHERE user_id IS NOT NULL AND rating BETWEEN 0 AND 10 AND rating_timestamp > 0
  GROUP BY ALL
), splits AS (
  SELECT title, turned_at, sum(n) OVER (PARTITION BY title) AS n_all, sum(points) OVER (PARTITION BY title) AS points_all,
         sum(n) OVER earlier AS n_before, sum(points) OVER earlier AS points_before
  FROM counted
  WINDOW earlier AS (PARTITION BY title ORDER BY turned_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), gains AS (
  SELECT *, n_all - n_before AS n_after, (points_all * n_before - n_all * points_before)::HUGEINT * (points_all * n_before - n_all * points_before)::HUGEINT AS top,
         n_before * (n_all - n_before) AS bottom
  FROM splits WHERE n_before >= 5 AND n_all - n_before >= 5
)
SELECT title, turned_at, n_before::BIGINT AS n_before, n_after::BIGINT AS n_after,
       points_before / n_before AS mean_before, (points_all - points_before) / n_after AS mean_after
FROM gains
QUALIFY row_number() OVER (
  PARTITION BY title ORDER BY top // bottom DESC, (top % bottom) * 100000000000000000000::HUGEINT // bottom DESC, turned_at
) = 1
"""

PUBLISHED_PERIODS_SQL = """
WITH valid AS (
  SELECT *, strftime(make_timestamp(rating_timestamp * 1000000), '%Y-%m') AS month
  FROM (SELECT movie_id, user_id, rating, rating_timestamp FROM ratings
        UNION ALL SELECT movie_id, user_id, rating, rating_timestamp FROM live_ratings)
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 10 AND rating_timestamp > 0
), by_month AS (
  SELECT *, count(DISTINCT user_id) OVER (PARTITION BY movie_id, month) >= 11 AS in_month FROM valid
), by_year AS (
  SELECT *, count(DISTINCT user_id) FILTER (NOT in_month) OVER (PARTITION BY movie_id, month[:4]) >= 11 AS in_year FROM by_month
), by_film AS (
  SELECT *, count(DISTINCT user_id) FILTER (NOT in_month AND NOT in_year) OVER (PARTITION BY movie_id) >= 11 AS in_all FROM by_year
)
SELECT movie_id, rating, CASE WHEN in_month THEN month WHEN in_year THEN month[:4] ELSE 'all' END AS period
FROM by_film WHERE in_month OR in_year OR in_all
"""
