import os

import pytest
from pyspark.sql import functions as F

from cinemetrics.operators import layout
from cinemetrics.plans import exercise, quality, storage
from tests.oracle import assert_matches, duck_rows, spark_rows

QUALITY_JOBS = [
    "validate_ratings",
    "ratings_quality_report",
    "orphan_ratings",
    "unrated_movies",
    "duplicate_titles",
    "conflicting_movie_rows",
    "repeat_ratings",
    "ratings_without_rater",
    "rater_activity",
    "ratings_before_release",
]


@pytest.mark.parametrize("name", QUALITY_JOBS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    sql = getattr(quality, name.upper() + "_SQL")
    assert_matches(getattr(quality, name)(spark, data_dir), sql, data_dir)


def test_quarantine_holds_the_rest(spark, data_root):
    data_dir = f"{data_root}/odd"
    valid = quality.validate_ratings(spark, data_dir)
    stored = spark.read.parquet(quality.quarantine_path(spark, data_dir))
    assert_matches(stored, quality.QUARANTINE_SQL, data_dir)
    total = spark.read.parquet(f"{data_dir}/ratings.parquet").count()
    assert valid.count() + stored.count() == total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_ratings(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(storage.latest_ratings(spark, data_dir), quality.LATEST_RATINGS_SQL, data_dir)


def test_latest_merge_in_batches(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    ratings = spark.read.parquet(f"{data_dir}/ratings.parquet")
    parts = ratings.randomSplit([0.5, 0.3, 0.2], seed=7)
    path = os.path.join(scratch, "latest")
    storage.store_latest(parts[0], path, n=8)
    storage.merge_latest(spark, path, parts[2])
    storage.merge_latest(spark, path, parts[1])
    merged = storage.read_latest(spark, path)
    assert_matches(merged, quality.LATEST_RATINGS_SQL, data_dir)
    before = spark_rows(merged)
    # Merging the table into itself changes nothing.
    storage.merge_latest(spark, path, merged.limit(500))
    again = storage.read_latest(spark, path)
    assert spark_rows(again) == before
    # A merge that fails on the way leaves the stored rows as they were.
    broken = merged.withColumn("rating", F.expr("if(assert_true(user_id < 0) is null, rating, 0)"))
    with pytest.raises(Exception):
        storage.merge_latest(spark, path, broken)
    assert spark_rows(storage.read_latest(spark, path)) == before


def test_clustered_layout_and_lookups(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    table = storage.cluster_ratings_by_user(spark, data_dir)
    assert table.columns == ["user_id", "movie_id", "rating", "rating_timestamp", "liked", "bucket"]
    assert table.count() == spark.read.parquet(f"{data_dir}/ratings.parquet").count()
    per_user = table.groupBy("user_id").agg(F.count_distinct("bucket").alias("b"))
    assert per_user.where("b > 1").count() == 0
    key, n = layout.layout_of(spark, storage.clustered_path(spark, data_dir))
    assert (key, n) == ("user_id", storage.CLUSTER_BUCKETS)

    indexed = storage.user_ratings_indexed(spark, data_dir)
    assert spark_rows(indexed) == spark_rows(exercise.user_ratings(spark, data_dir))
    assert_matches(indexed, storage.CLUSTER_LOOKUP_SQL, data_dir)
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        indexed.explain()
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "(bucket#" in plan

    batch = storage.user_ratings_batch_lookup(spark, data_dir)
    assert_matches(batch, storage.BATCH_LOOKUP_SQL, data_dir)


def test_enriched_table_and_partial_rewrite(spark, data_root):
    data_dir = f"{data_root}/odd"
    table = storage.enriched_ratings_table(spark, data_dir)
    assert_matches(table, storage.ENRICHED_RATINGS_TABLE_SQL, data_dir)
    before = table.groupBy("rating_year").count().collect()
    again = storage.enriched_ratings_table(spark, data_dir, years=[2020])
    assert sorted(map(tuple, again.groupBy("rating_year").count().collect()), key=str) == sorted(
        map(tuple, before), key=str
    )


def test_ingest_and_report(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert_matches(
        storage.ingest_source_tables(spark, data_dir), storage.INGEST_SOURCE_TABLES_SQL, data_dir
    )
    first = spark_rows(storage.results_report(spark, data_dir))
    assert first == duck_rows(storage.RESULTS_REPORT_SQL, data_dir)
    assert spark_rows(storage.results_report(spark, data_dir)) == first


def test_ingest_fails_on_value_that_does_not_cast(spark, scratch):
    from cinemetrics.schema import MOVIES

    bad = spark.createDataFrame(
        [("1", "A (2000)", "Drama"), ("x1", "B (2001)", None)],
        "movie_id string, title string, genre string",
    )
    with pytest.raises(Exception):
        storage.ingest({"movies": (bad, MOVIES)}, os.path.join(scratch, "ingest")).collect()


def test_ingest_keeps_rows_as_they_are(spark, scratch):
    from cinemetrics.schema import MOVIES

    # Made-up rows: repeats, nulls, spaces and scripts must come back unchanged.
    rows = [(1, "Été (1913) ", None), (1, "Été (1913) ", None), (2, None, " Drama|"), (3, "東京 (2001)", "")]
    src = spark.createDataFrame(rows, MOVIES)
    target = os.path.join(scratch, "ingest2")
    manifest = storage.ingest({"movies": (src, MOVIES)}, target)
    assert [tuple(r) for r in manifest.collect()] == [("movies", 4)]
    stored = spark.read.parquet(os.path.join(target, "movies"))
    assert spark_rows(stored) == spark_rows(src)


def test_typed_parquet_source_rejects_wrong_types(spark, scratch):
    from cinemetrics.schema import MOVIES
    from cinemetrics.sources.tables import read_table

    path = os.path.join(scratch, "typed")
    spark.createDataFrame([("x", "A", None)], "movie_id string, title string, genre string").write.parquet(path)
    with pytest.raises(Exception):
        read_table(spark, path, MOVIES).collect()


def test_report_as_csv(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    manifest = storage.write_report(spark, data_dir, os.path.join(scratch, "csv"), fmt="csv")
    assert spark_rows(manifest) == duck_rows(storage.RESULTS_REPORT_SQL, data_dir)


def test_ingest_rerun_is_identical(spark, data_root):
    from cinemetrics.session import work_path

    data_dir = f"{data_root}/sf0.001"
    storage.ingest_source_tables(spark, data_dir).collect()
    target = work_path(spark, "ingest", storage.source_tag(data_dir))
    first = {t: spark_rows(spark.read.parquet(f"{target}/{t}")) for t in ("movies", "ratings")}
    storage.ingest_source_tables(spark, data_dir).collect()
    spark.catalog.refreshByPath(target)
    second = {t: spark_rows(spark.read.parquet(f"{target}/{t}")) for t in ("movies", "ratings")}
    assert first == second
