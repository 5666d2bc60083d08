import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinemetrics.plans import activity, streams
from cinemetrics.streaming import jobs
from tests.oracle import assert_matches, spark_rows


@pytest.fixture(scope="module")
def stream_source(spark, data_root, tmp_path_factory):
    """The odd ratings table cut into five files, written one after another.

    The last file holds rows from years back, so they arrive late.
    """
    ratings = spark.read.parquet(f"{data_root}/odd/ratings.parquet")
    old = ratings.where(F.col("rating_timestamp") < 1420070400)
    rest = ratings.exceptAll(old)
    parts = rest.randomSplit([0.3, 0.3, 0.2, 0.2], seed=3) + [old]
    folder = str(tmp_path_factory.mktemp("arrivals"))
    paths = []
    for i, part in enumerate(parts):
        staging = os.path.join(folder, f"_staging{i}")
        part.coalesce(1).write.parquet(staging)
        [name] = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        target = os.path.join(folder, f"part{i}.parquet")
        paths.append((os.path.join(staging, name), target))
    return folder, paths


def _arrive(paths, upto):
    for src, dst in paths[:upto]:
        if not os.path.exists(dst):
            os.link(src, dst)
            time.sleep(0.05)


def _run_in_two_goes(run, stream_source, tmp_path):
    folder, paths = stream_source
    live = str(tmp_path / "live")
    os.makedirs(live, exist_ok=True)
    linked = [(src, os.path.join(live, os.path.basename(dst))) for src, dst in paths]
    base = str(tmp_path / "state")
    _arrive(linked, 2)
    run(live, base)
    _arrive(linked, 5)
    return run(live, base)


def test_ingest_resumes_without_loss(spark, data_root, stream_source, tmp_path):
    out = _run_in_two_goes(
        lambda src, base: jobs.ingest_ratings(spark, src, base, "*.parquet", 1),
        stream_source,
        tmp_path,
    )
    assert_matches(out, streams.STREAM_INGEST_RATINGS_SQL, f"{data_root}/odd")


def test_running_distribution(spark, data_root, stream_source, tmp_path):
    seen = []

    def run(src, base):
        out = jobs.rating_distribution(spark, src, base, "*.parquet", 1)
        seen.append(spark_rows(out))
        return out

    out = _run_in_two_goes(run, stream_source, tmp_path)
    assert_matches(out, streams.STREAM_RATING_DISTRIBUTION_SQL, f"{data_root}/odd")
    # After the first two files the published counts cover exactly those rows.
    _, paths = stream_source
    first_two = spark.read.parquet(paths[0][0]).unionByName(spark.read.parquet(paths[1][0]))
    expected = spark_rows(first_two.groupBy("rating").count())
    assert seen[0] == expected


def test_hourly_counts_late_rows_included(spark, data_root, stream_source, tmp_path):
    out = _run_in_two_goes(
        lambda src, base: jobs.hourly_ratings(spark, src, base, "*.parquet", 2),
        stream_source,
        tmp_path,
    )
    assert_matches(out, streams.STREAM_HOURLY_RATINGS_SQL, f"{data_root}/odd")


def test_daily_top_titles(spark, data_root, stream_source, tmp_path):
    movies = spark.read.parquet(f"{data_root}/odd/movies.parquet")
    out = _run_in_two_goes(
        lambda src, base: jobs.daily_top_titles(spark, src, movies, base, 3, "*.parquet", 1),
        stream_source,
        tmp_path,
    )
    assert_matches(out, streams.STREAM_DAILY_TOP_TITLES_SQL, f"{data_root}/odd")
    # Counts of earlier batches are stored, not carried along in memory.
    assert not list(tmp_path.glob("**/checkpoint/state"))


def test_title_counts_upsert(spark, data_root, stream_source, tmp_path):
    movies = spark.read.parquet(f"{data_root}/odd/movies.parquet")
    out = _run_in_two_goes(
        lambda src, base: jobs.title_counts_upsert(spark, src, movies, base, "*.parquet", 1),
        stream_source,
        tmp_path,
    )
    assert_matches(out, streams.STREAM_TITLE_COUNTS_UPSERT_SQL, f"{data_root}/odd")


def test_user_sessions_equal_batch_result(spark, data_root, stream_source, tmp_path):
    out = _run_in_two_goes(
        lambda src, base: jobs.user_sessions(spark, src, base, 1800, "*.parquet", 1),
        stream_source,
        tmp_path,
    )
    assert_matches(out, activity.USER_SESSIONS_SQL, f"{data_root}/odd")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange") == 1


@pytest.mark.parametrize("max_files", [1, None])
def test_late_rows_set_apart(spark, data_root, stream_source, tmp_path, max_files):
    result = _run_in_two_goes(
        lambda src, base: jobs.late_ratings_dropped(spark, src, base, 3600, "*.parquet", max_files),
        stream_source,
        tmp_path,
    )
    hourly, dropped = result
    ratings = spark.read.parquet(f"{data_root}/odd/ratings.parquet")
    with_ts = ratings.where(F.col("rating_timestamp").isNotNull()).count()
    counted = hourly.agg(F.sum("n_ratings")).first()[0]
    # Row by row in arrival order, whatever the batches were.
    _, paths = stream_source
    expected = []
    newest = None
    for src, _dst in paths:
        for row in pq.read_table(src).to_pylist():
            t = row["rating_timestamp"]
            if t is None:
                continue
            if newest is not None and t - t % 3600 + 3600 <= newest - 3600:
                expected.append(tuple(row[c] for c in ratings.columns))
            newest = t if newest is None else max(newest, t)
    got = spark_rows(dropped.select("user_id", "movie_id", "rating", "rating_timestamp"))
    assert got == spark_rows(spark.createDataFrame(expected, ratings.schema)) if expected else not got
    assert counted + len(got) == with_ts
    assert len(got) > 0


def test_table_as_a_folder_of_part_files(spark, data_root, scratch):
    from cinemetrics.plans import streams as stream_jobs

    # A data folder whose ratings table is a folder of several part files.
    folder = os.path.join(scratch, "warehouse")
    ratings = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    ratings.repartition(3).write.parquet(os.path.join(folder, "ratings.parquet"))
    spark.read.parquet(f"{data_root}/sf0.001/movies.parquet").write.parquet(
        os.path.join(folder, "movies.parquet")
    )
    assert stream_jobs.ratings_source(spark, folder)[1] == "*.parquet"
    assert stream_jobs.ratings_source(spark, f"{data_root}/sf0.001") == (
        f"{data_root}/sf0.001",
        "ratings.parquet",
    )
    out = stream_jobs.stream_rating_distribution(spark, folder)
    assert_matches(out, streams.STREAM_RATING_DISTRIBUTION_SQL, f"{data_root}/sf0.001")


def test_streams_over_no_files(spark, data_root, scratch):
    empty = os.path.join(scratch, "no_files")
    os.makedirs(empty)
    movies = spark.read.parquet(f"{data_root}/sf0.001/movies.parquet")
    base = os.path.join(scratch, "state")
    assert jobs.ingest_ratings(spark, empty, f"{base}/i").count() == 0
    assert jobs.rating_distribution(spark, empty, f"{base}/d").count() == 0
    assert jobs.hourly_ratings(spark, empty, f"{base}/h").count() == 0
    assert jobs.daily_top_titles(spark, empty, movies, f"{base}/t").count() == 0
    assert jobs.title_counts_upsert(spark, empty, movies, f"{base}/u").count() == 0
    assert jobs.user_sessions(spark, empty, f"{base}/s").count() == 0
    hourly, dropped = jobs.late_ratings_dropped(spark, empty, f"{base}/l")
    assert hourly.count() == 0 and dropped.count() == 0
