"""Jobs that store tables: ingest, clustered layout, keyed and partitioned
tables, and the report that saves every answer of the exercise.

Stored tables live under the shared work folder named by
``spark.checkpoint.dir`` (see :mod:`cinemetrics.session`), in a sub-folder
tagged by the source folder so that different sources never share a table.
Every write replaces the earlier copy, so re-running a job leaves the same
tables.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.functions import year_bounds
from cinemetrics.operators import enrich, layout, quality
from cinemetrics.plans import exercise
from cinemetrics.schema import MOVIES, RATINGS, conform
from cinemetrics.session import work_path
from cinemetrics.sources.tables import read_movies, read_ratings, read_table, table_path
from cinemetrics.sources.versions import complete_versions, version_path

CLUSTER_BUCKETS = 64
LIKE_THRESHOLD = exercise.LIKE_THRESHOLD

# Part of every stored-table path; raised whenever a stored layout changes,
# so that tables written by an older layout are never read as current.
LAYOUT_VERSION = "v2"


def source_tag(data_dir: str) -> str:
    """Short stable tag of a source folder and layout version, naming its stored tables."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{LAYOUT_VERSION}-{digest}"


# -- ingest -----------------------------------------------------------------


def ingest(sources: dict[str, tuple[DataFrame, object]], target_dir: str) -> DataFrame:
    """Store each source table as Parquet with its declared schema.

    ``sources`` maps a table name to (DataFrame, declared schema).  Values
    are cast strictly (ANSI), so one that does not fit fails the job.  Each
    table replaces its earlier copy.  Returns (table_name, n_rows) counted
    from the stored tables.
    """
    counts = []
    for name, (frame, schema) in sources.items():
        path = posixpath.join(target_dir, name)
        conform(frame, schema).write.mode("overwrite").parquet(path)
        stored = frame.sparkSession.read.schema(schema).parquet(path)
        counts.append(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        ))
    manifest = counts[0]
    for part in counts[1:]:
        manifest = manifest.unionByName(part)
    return manifest


def ingest_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load movies and ratings with declared types and store them as Parquet."""
    sources = {
        "movies": (read_table(spark, table_path(data_dir, "movies"), MOVIES), MOVIES),
        "ratings": (read_table(spark, table_path(data_dir, "ratings"), RATINGS), RATINGS),
    }
    return ingest(sources, work_path(spark, "ingest", source_tag(data_dir)))


# -- user-clustered layout ----------------------------------------------------


def delivery_tag(spark: SparkSession, path: str) -> str:
    """Tag of the files of a table: it changes when any is added, removed or rewritten."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)
    seen = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)
    return hashlib.sha1(repr(seen).encode()).hexdigest()[:12]


def clustered_path(spark: SparkSession, data_dir: str) -> str:
    """Each delivery of ratings has a layout of its own, so none is out of date."""
    delivery = delivery_tag(spark, table_path(data_dir, "ratings"))
    return work_path(spark, "ratings_by_user", source_tag(data_dir), delivery)


def write_ratings_by_user(
    spark: SparkSession, data_dir: str, n: int = CLUSTER_BUCKETS
) -> str:
    """Write ratings with the liked flag, clustered by a hash of user_id."""
    path = clustered_path(spark, data_dir)
    liked = enrich.with_liked(read_ratings(spark, data_dir), LIKE_THRESHOLD)
    layout.write_clustered(liked, path, "user_id", n, spread="rating_timestamp")
    return path


def _ensure_clustered(spark: SparkSession, data_dir: str) -> str:
    path = clustered_path(spark, data_dir)
    try:
        layout.layout_of(spark, path)
    except ValueError:
        write_ratings_by_user(spark, data_dir)
    return path


_LIKED_COLUMNS = ["user_id", "movie_id", "rating", "rating_timestamp", "liked"]


def cluster_ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the user-clustered layout (overwriting) and read it back."""
    path = write_ratings_by_user(spark, data_dir)
    return layout.read_clustered(spark, path).select(*_LIKED_COLUMNS, layout.BUCKET)


def user_ratings_indexed(
    spark: SparkSession, data_dir: str, user_id: int = exercise.LOOKUP_USER
) -> DataFrame:
    """One user's ratings read from the clustered layout: one bucket scanned."""
    path = _ensure_clustered(spark, data_dir)
    return layout.lookup(spark, path, user_id).select(*_LIKED_COLUMNS)


def user_ratings_batch_lookup(
    spark: SparkSession, data_dir: str, users: DataFrame | None = None
) -> DataFrame:
    """Ratings of every listed user (default: all raters) from the layout."""
    path = _ensure_clustered(spark, data_dir)
    if users is None:
        from cinemetrics.sources.tables import read_raters

        users = read_raters(spark, data_dir).select("user_id")
    return layout.lookup_many(spark, path, users).select(*_LIKED_COLUMNS)


# -- keyed table of the latest rating per (user, film) ------------------------


def latest_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "latest_ratings", source_tag(data_dir))


def _latest_versions(spark: SparkSession, path: str) -> list[int]:
    return complete_versions(spark, path, layout.LAYOUT_DIR)


def store_latest(ratings: DataFrame, path: str, n: int = CLUSTER_BUCKETS) -> None:
    """Store the latest rating per (user, film), bucketed by user, as a new version of the table."""
    number = max(_latest_versions(ratings.sparkSession, path), default=0) + 1
    layout.write_clustered(quality.latest_ratings(ratings), version_path(path, number), "user_id", n, spread="movie_id")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the stored latest-ratings table."""
    newest = version_path(path, _latest_versions(spark, path)[-1])
    return layout.read_clustered(spark, newest).select("user_id", "movie_id", "rating", "rating_timestamp")


def merge_latest(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert a batch of ratings into the stored latest-ratings table.

    The merged table is written beside the stored one and replaces it once it is
    complete, so a crash at any moment loses no row.  All buckets are written: a
    batch of more than a few hundred users has rows for each of them anyway.
    """
    _, n = layout.layout_of(spark, version_path(path, _latest_versions(spark, path)[-1]))
    store_latest(read_latest(spark, path).unionByName(batch.select(*RATINGS.names)), path, n)


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of ratings, stored keyed by (user_id, movie_id)."""
    path = latest_path(spark, data_dir)
    store_latest(read_ratings(spark, data_dir), path)
    return read_latest(spark, path)


# -- enriched fact table, partitioned by year -------------------------------


def write_enriched(
    ratings: DataFrame, movies: DataFrame, path: str, years: list[int] | None = None
) -> None:
    """Write the enriched fact table partitioned by ``rating_year``.

    Without ``years`` the whole table is replaced.  With a list of years
    only those years' partitions are replaced, also where a year has no rows
    any more; the others are left untouched.  The whole table is written by tasks
    whose number grows with it, so that each can sort its rows by year in memory.
    """
    if years is None:
        table = enrich.enriched_ratings(layout.dealt(ratings, ratings, "movie_id"), movies, LIKE_THRESHOLD, "UTC")
        table.write.mode("overwrite").partitionBy("rating_year").parquet(path)
        return
    seconds = F.col("rating_timestamp")
    for year in years:
        start, end = year_bounds(year)
        of_year = ratings.where((seconds >= start) & (seconds < end))
        table = enrich.enriched_ratings(of_year, movies, LIKE_THRESHOLD, "UTC").drop("rating_year")
        table.write.mode("overwrite").parquet(posixpath.join(path, f"rating_year={year}"))


ENRICHED = (
    "user_id long, movie_id long, rating int, rating_timestamp long, title string, genre string, liked int, rating_year int"
)


def enriched_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "enriched_ratings", source_tag(data_dir))


def enriched_ratings_table(
    spark: SparkSession, data_dir: str, years: list[int] | None = None
) -> DataFrame:
    """Write and return the enriched fact table, partitioned by rating year."""
    path = enriched_path(spark, data_dir)
    write_enriched(read_ratings(spark, data_dir), read_movies(spark, data_dir), path, years)
    # A declared schema, so that a table without rows can be read as well.
    return spark.read.schema(ENRICHED).parquet(path)


# -- the report: every answer stored as its own table -------------------------

REPORT_SECTIONS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "preview_movies": exercise.preview_movies,
    "preview_ratings": exercise.preview_ratings,
    "distinct_titles": exercise.distinct_titles,
    "distinct_users": exercise.distinct_users,
    "rating_distribution": exercise.rating_distribution,
    "rating_histogram": exercise.rating_histogram,
    "rating_frequencies": exercise.rating_frequencies,
    "liked_flag": exercise.liked_flag,
    "top_liked_genres": exercise.top_liked_genres,
    "top_rated_titles": exercise.top_rated_titles,
    "most_rated_in_year": exercise.most_rated_in_year,
    "user_ratings": exercise.user_ratings,
}


def write_report(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    fmt: str = "parquet",
    parallel: int = 4,
) -> DataFrame:
    """Compute every section, store each as a table, return the manifest.

    Sections are independent jobs, so up to ``parallel`` of them are
    submitted at once from separate threads and Spark's scheduler runs
    their tasks side by side.  The manifest (section, n_rows) is counted
    from the stored tables.
    """
    from concurrent.futures import ThreadPoolExecutor

    def store(item):
        section, job = item
        path = posixpath.join(target_dir, section)
        job(spark, data_dir).write.mode("overwrite").format(fmt).save(path)
        return section, path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        stored_paths = list(pool.map(store, REPORT_SECTIONS.items()))
    parts = []
    for section, path in stored_paths:
        stored = spark.read.format(fmt).load(path)
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(section).alias("section"), "n_rows"
            )
        )
    manifest = parts[0]
    for part in parts[1:]:
        manifest = manifest.unionByName(part)
    return manifest


def results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the twelve answers of the exercise and return the manifest."""
    return write_report(spark, data_dir, work_path(spark, "report", source_tag(data_dir)))


RESULTS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS section, count(*) AS n_rows FROM ({getattr(exercise, name.upper() + '_SQL')})"
    for name in REPORT_SECTIONS
)

CLUSTER_LOOKUP_SQL = exercise.USER_RATINGS_SQL

BATCH_LOOKUP_SQL = """
SELECT *, CAST(rating >= 7 AS INTEGER) AS liked FROM ratings
WHERE user_id IN (SELECT user_id FROM raters WHERE user_id IS NOT NULL)
"""

ENRICHED_RATINGS_TABLE_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rating_timestamp, m.title, m.genre,
       CAST(r.rating >= 7 AS INTEGER) AS liked,
       CAST(year(make_timestamp(r.rating_timestamp * 1000000)) AS INTEGER) AS rating_year
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
"""

INGEST_SOURCE_TABLES_SQL = """
SELECT 'movies' AS table_name, count(*) AS n_rows FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
"""
