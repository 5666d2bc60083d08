"""Streaming jobs run over the ratings file of a data folder.

The ratings table is read as a file stream: the folder's ``ratings.parquet``
file, or the part files inside a ``ratings.parquet`` folder; files added
later are picked up on the next run.
Checkpoints and sinks live under the shared work folder; running a job
again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.plans.storage import source_tag
from cinemetrics.schema import RATINGS
from cinemetrics.session import work_path
from cinemetrics.sources.tables import read_movies, table_path
from cinemetrics.streaming import jobs

STATE_VERSION = "v4"


def _base(spark: SparkSession, name: str, data_dir: str) -> str:
    return work_path(spark, "streams", STATE_VERSION, name, source_tag(data_dir))


def ratings_source(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """(folder, file glob) of the ratings stream of a data folder.

    ``ratings.parquet`` is either one file in the folder or a folder of part
    files (the usual shape of a large table); the file listing Spark makes
    for a batch read tells which, on any file system.
    """
    table = table_path(data_dir, "ratings")
    files = spark.read.schema(RATINGS).parquet(table).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/ratings.parquet"):
        return data_dir, "ratings.parquet"
    return table, "*.parquet"


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append arriving ratings rows to a stored table, exactly once."""
    folder, glob = ratings_source(spark, data_dir)
    return jobs.ingest_ratings(spark, folder, _base(spark, "ingest", data_dir), glob)


def stream_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of ratings per rating value."""
    folder, glob = ratings_source(spark, data_dir)
    return jobs.rating_distribution(spark, folder, _base(spark, "distribution", data_dir), glob)


def stream_hourly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and likes per UTC hour, late rows included."""
    folder, glob = ratings_source(spark, data_dir)
    return jobs.hourly_ratings(spark, folder, _base(spark, "hourly", data_dir), glob)


def stream_daily_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the three most rated titles."""
    folder, glob = ratings_source(spark, data_dir)
    return jobs.daily_top_titles(
        spark, folder, read_movies(spark, data_dir), _base(spark, "daily_top", data_dir), 3, glob
    )


def stream_title_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table of ratings count and mean per title, upserted per batch."""
    folder, glob = ratings_source(spark, data_dir)
    return jobs.title_counts_upsert(
        spark, folder, read_movies(spark, data_dir), _base(spark, "title_counts", data_dir), glob
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating sessions per user (30 minutes of silence close one)."""
    folder, glob = ratings_source(spark, data_dir)
    return jobs.user_sessions(spark, folder, _base(spark, "sessions", data_dir), 1800, glob)


def stream_late_ratings_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts with a one-hour lateness bound (rows past it set apart)."""
    folder, glob = ratings_source(spark, data_dir)
    hourly, _ = jobs.late_ratings_dropped(
        spark, folder, _base(spark, "late_by_row", data_dir), 3600, glob
    )
    return hourly


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the lateness-bounded hourly counts set apart."""
    folder, glob = ratings_source(spark, data_dir)
    _, dropped = jobs.late_ratings_dropped(
        spark, folder, _base(spark, "late_by_row", data_dir), 3600, glob
    )
    return dropped


STREAM_RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS count FROM ratings GROUP BY rating"

STREAM_HOURLY_RATINGS_SQL = """
SELECT rating_timestamp - (rating_timestamp % 3600 + 3600) % 3600 AS window_start,
       count(*) AS n_ratings, count(*) FILTER (WHERE rating >= 7) AS n_liked
FROM ratings WHERE rating_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_DAILY_TOP_TITLES_SQL = """
WITH c AS (
  SELECT CAST(make_timestamp(r.rating_timestamp * 1000000) AS DATE) AS day, m.title,
         count(*) AS rating_count
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT day, CAST(rk AS INTEGER) AS rank, title, rating_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY rating_count DESC, title NULLS LAST) AS rk
  FROM c
) WHERE rk <= 3
"""

STREAM_TITLE_COUNTS_UPSERT_SQL = """
SELECT m.title, count(*) AS n_ratings, CAST(sum(r.rating) AS BIGINT) AS sum_rating,
       avg(r.rating) AS mean_rating
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE m.title IS NOT NULL GROUP BY m.title
"""

STREAM_INGEST_RATINGS_SQL = "SELECT * FROM ratings"
