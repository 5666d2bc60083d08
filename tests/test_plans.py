"""Physical-plan properties: scans, pushed filters, pruned partitions."""

import contextlib
import io

from cinemetrics.plans import exercise, storage


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans(plan: str, table: str) -> int:
    return sum(
        1 for block in plan.split("\n\n") if "Scan parquet" in block and f"/{table}.parquet" in block
    )


def test_frequencies_scan_ratings_once(spark, small_dir):
    plan = plan_of(exercise.rating_frequencies(spark, small_dir))
    assert scans(plan, "ratings") == 1


def test_top_rated_scans_each_table_once(spark, small_dir):
    plan = plan_of(exercise.top_rated_titles(spark, small_dir))
    assert scans(plan, "ratings") == 1 and scans(plan, "movies") == 1


def test_histogram_scans_ratings_once(spark, small_dir):
    plan = plan_of(exercise.rating_histogram(spark, small_dir))
    assert scans(plan, "ratings") == 1


def test_year_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(exercise.most_rated_in_year(spark, small_dir))
    assert "GreaterThanOrEqual(rating_timestamp,1577836800)" in plan
    assert "LessThan(rating_timestamp,1609459200)" in plan


def test_user_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(exercise.user_ratings(spark, small_dir))
    assert "EqualTo(user_id,255)" in plan


def test_projection_is_pruned(spark, small_dir):
    plan = plan_of(exercise.distinct_users(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint>" in plan


def test_indexed_lookup_reads_one_bucket(spark, small_dir):
    df = storage.user_ratings_indexed(spark, small_dir, 255)
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(bucket" in plan
    [line] = [x for x in plan.splitlines() if "PartitionFilters" in x]
    assert "(bucket#" in line and " = " in line
    files = {r[0] for r in df.selectExpr("input_file_name()").distinct().collect()}
    assert len({f.split("bucket=")[1].split("/")[0] for f in files}) <= 1


def test_per_group_top_k_limits_before_the_shuffle(spark, small_dir):
    from cinemetrics.plans import titles

    for job in (
        titles.most_rated_per_year,
        titles.top_liked_genres_per_year,
        titles.top_rated_titles_per_genre,
    ):
        plan = plan_of(job(spark, small_dir))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_film_rankings_aggregate_before_the_join(spark, small_dir):
    import re

    plan = plan_of(exercise.top_liked_genres(spark, small_dir))
    blocks = plan.split("\n\n")
    # Formatted plans number nodes from the leaves up.
    joins = [int(re.match(r"\((\d+)\)", b).group(1)) for b in blocks if re.match(r"\(\d+\) \w*Join", b)]
    per_film = [
        int(re.match(r"\((\d+)\)", b).group(1))
        for b in blocks
        if re.match(r"\(\d+\) HashAggregate", b) and "Keys [1]: [movie_id" in b and "partial_sum" in b
    ]
    assert joins and per_film and max(per_film) < min(joins)


def test_batch_lookup_reads_only_listed_buckets(spark, small_dir):
    from cinemetrics.operators import layout

    listed = spark.createDataFrame([(255,), (255,), (294,), (None,)], "user_id long")
    df = storage.user_ratings_batch_lookup(spark, small_dir, listed)
    path = storage.clustered_path(spark, small_dir)
    _, n = layout.layout_of(spark, path)
    known = listed.where("user_id is not null")
    wanted = {r.b for r in known.select(layout.bucket_of("user_id", n).alias("b")).collect()}
    import re

    [line] = [x for x in plan_of(df).splitlines() if "PartitionFilters" in x]
    listed_buckets = re.search(r"bucket#\d+ IN \(([^)]*)\)", line) or re.search(
        r"\(bucket#\d+ = (\d+)\)", line
    )
    read = {int(x) for x in listed_buckets.group(1).split(",")}
    assert read == wanted
    users = {r.user_id for r in df.select("user_id").distinct().collect()}
    assert users <= {255, 294} and 255 in users
