"""Idempotent sinks and partial rewrites."""

import glob
import os

from pyspark.sql import functions as F

from cinemetrics.plans import storage
from cinemetrics.streaming.common import append_changes, read_newest
from tests.oracle import spark_rows


def test_upsert_replay_and_order(spark, scratch):
    path = os.path.join(scratch, "keyed")
    first = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    second = spark.createDataFrame([(2, 21), (3, 30)], "k int, v int")
    append_changes(first, 0, path)
    append_changes(second, 1, path)
    after = spark_rows(read_newest(spark, path, ["k"], "k int, v int"))
    assert after == [(1, 10), (2, 21), (3, 30)]
    # A batch replayed after a failure writes the same rows again.
    append_changes(second, 1, path)
    assert spark_rows(read_newest(spark, path, ["k"], "k int, v int")) == after
    # An older batch never overrides what a newer one wrote.
    append_changes(spark.createDataFrame([(1, 10), (2, 99)], "k int, v int"), 0, path)
    assert spark_rows(read_newest(spark, path, ["k"], "k int, v int")) == after


def test_year_rewrite_leaves_other_years(spark, data_root):
    data_dir = f"{data_root}/odd"
    storage.enriched_ratings_table(spark, data_dir)
    root = storage.enriched_path(spark, data_dir)
    others = sorted(
        (f, os.path.getmtime(f)) for f in glob.glob(f"{root}/rating_year=*/*.parquet")
        if "rating_year=2020" not in f
    )
    before_2020 = set(glob.glob(f"{root}/rating_year=2020/*.parquet"))
    storage.enriched_ratings_table(spark, data_dir, years=[2020])
    assert sorted(
        (f, os.path.getmtime(f)) for f in glob.glob(f"{root}/rating_year=*/*.parquet")
        if "rating_year=2020" not in f
    ) == others
    assert set(glob.glob(f"{root}/rating_year=2020/*.parquet")) != before_2020


def test_half_written_batch_loses_no_row(spark, scratch):
    path = os.path.join(scratch, "half")
    batches = [[(k, b) for k in range(b, 50 + b)] for b in range(2)]
    for b, rows in enumerate(batches):
        append_changes(spark.createDataFrame(rows, "k int, v int").repartition(4), b, path)
    whole = spark_rows(read_newest(spark, path, ["k"], "k int, v int"))
    for part in glob.glob(f"{path}/batch_id=1/part-*")[:2]:
        os.remove(part)
    append_changes(spark.createDataFrame(batches[1], "k int, v int"), 1, path)
    assert spark_rows(read_newest(spark, path, ["k"], "k int, v int")) == whole
    assert len(whole) == 51


def test_rewritten_year_without_rows_becomes_empty(spark, scratch):
    path = os.path.join(scratch, "years")
    movies = spark.createDataFrame([(1, "A (1999)", "Drama")], "movie_id long, title string, genre string")
    ratings = spark.createDataFrame(
        [(1, 1, 8, 1577836800), (2, 1, 5, 1609459200), (3, 1, 5, None)],
        "user_id long, movie_id long, rating int, rating_timestamp long",
    )
    storage.write_enriched(ratings, movies, path)
    storage.write_enriched(ratings.where("user_id != 1"), movies, path, years=[2020])
    assert [r[0] for r in spark.read.parquet(path).select("user_id").orderBy("user_id").collect()] == [2, 3]


def test_clustering_twice_replaces(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    n = spark.read.parquet(f"{data_dir}/ratings.parquet").count()
    assert storage.cluster_ratings_by_user(spark, data_dir).count() == n
    again = storage.cluster_ratings_by_user(spark, data_dir)
    assert again.count() == n
    assert again.where(F.col("bucket").isNull()).count() == 0
