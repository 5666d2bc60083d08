"""Lookups in the user-clustered layout when data is missing or changes."""

import os
import time

from cinemetrics.operators import layout
from cinemetrics.plans import exercise, storage
from cinemetrics.schema import RATINGS
from cinemetrics.streaming.common import ratings_stream, run_until_caught_up


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, RATINGS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/ratings.parquet")


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_absent_user_has_no_rows(spark, scratch):
    deliver(spark, scratch, [(1, 10, 8, 100)])
    assert rows_of(storage.user_ratings_indexed(spark, scratch, 999)) == []


def test_new_delivery_is_looked_up(spark, scratch):
    deliver(spark, scratch, [(255, 10, 8, 100)])
    assert len(rows_of(storage.user_ratings_indexed(spark, scratch))) == 1
    deliver(spark, scratch, [(255, 10, 8, 100), (255, 11, 3, 200)])
    got = rows_of(storage.user_ratings_indexed(spark, scratch))
    assert got == rows_of(exercise.user_ratings(spark, scratch)) and len(got) == 2


def test_empty_ratings_give_empty_tables(spark, scratch):
    deliver(spark, scratch, [])
    assert rows_of(storage.cluster_ratings_by_user(spark, scratch)) == []
    assert rows_of(storage.user_ratings_indexed(spark, scratch)) == []
    assert rows_of(storage.latest_ratings(spark, scratch)) == []


def test_layout_rewritten_with_another_bucket_count(spark, scratch):
    rows = spark.createDataFrame([(u, 1, 5, u) for u in range(50)], RATINGS)
    path = f"{scratch}/table"
    for n in (4, 9):
        layout.write_clustered(rows, path, "user_id", n)
        assert all(layout.lookup(spark, path, u).count() == 1 for u in (0, 7, 49))


def test_stream_reads_files_with_old_dates(spark, scratch):
    source, target = f"{scratch}/in", f"{scratch}/out"
    spark.createDataFrame([(1, 1, 5, 1)], RATINGS).coalesce(1).write.parquet(source)

    def run():
        run_until_caught_up(
            ratings_stream(spark, source).writeStream.format("parquet").option("path", target), f"{scratch}/state"
        )

    run()
    had = set(os.listdir(source))
    spark.createDataFrame([(2, 2, 6, 2)], RATINGS).coalesce(1).write.mode("append").parquet(source)
    month_ago = time.time() - 30 * 86400
    for name in set(os.listdir(source)) - had:
        os.utime(f"{source}/{name}", (month_ago, month_ago))
    run()
    assert spark.read.parquet(target).count() == 2


def test_single_lookup_finds_every_key(spark, scratch):
    """The bucket worked out on the driver is the one the writer used."""
    from cinemetrics.operators import layout

    keys = [0, 1, -1, 255, 2**62, -(2**63), 99_999_999_999]
    layout.write_clustered(spark.createDataFrame([(k, "x") for k in keys], "user_id long, v string"), f"{scratch}/t", n=7)
    for key in keys:
        assert [r.user_id for r in layout.lookup(spark, f"{scratch}/t", key).collect()] == [key]
    assert layout.lookup(spark, f"{scratch}/t", 12345).collect() == []


def test_enriched_table_without_ratings(spark, scratch):
    from cinemetrics.plans import storage

    spark.createDataFrame([], "user_id long, movie_id long, rating int, rating_timestamp long").write.parquet(f"{scratch}/ratings.parquet")
    spark.createDataFrame([(1, "a", "b")], "movie_id long, title string, genre string").write.parquet(f"{scratch}/movies.parquet")
    assert storage.enriched_ratings_table(spark, scratch).collect() == []


def test_larger_tables_are_written_by_more_tasks(spark, scratch, monkeypatch):
    deliver(spark, scratch, [(u, 1, 8, 100) for u in range(4000)])
    monkeypatch.setattr(layout, "TASK_BYTES", 500)
    ratings = spark.read.schema(RATINGS).parquet(f"{scratch}/ratings.parquet")
    layout.write_clustered(ratings, f"{scratch}/clustered", "user_id", 1)
    files = [f for f in os.listdir(f"{scratch}/clustered/bucket=0") if f.endswith(".parquet")]
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert layout.read_clustered(spark, f"{scratch}/clustered").count() == 4000
