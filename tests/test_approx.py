import pytest

from cinemetrics.plans import approx
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_within_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r.scope, r.rating_year): r.n_users_est for r in approx.approx_distinct_users(spark, data_dir).collect()}
    want = {(s, y): n for s, y, n in duck(data_dir).execute(approx.EXACT_DISTINCT_USERS_SQL).fetchall()}
    assert set(got) == set(want)
    for key, exact in want.items():
        bound = 2 if exact < 100 else 0.03 * exact
        assert abs(got[key] - exact) <= bound, (key, got[key], exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_per_title_within_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = dict(approx.approx_distinct_users_per_title(spark, data_dir).collect())
    want = dict(duck(data_dir).execute(approx.EXACT_DISTINCT_USERS_PER_TITLE_SQL).fetchall())
    assert set(got) == set(want)
    for title, exact in want.items():
        bound = 2 if exact < 100 else 0.05 * exact
        assert abs(got[title] - exact) <= bound, (title, got[title], exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.title: r for r in approx.approx_rating_quantiles_per_title(spark, data_dir).collect()}
    con = duck(data_dir)
    values = con.execute(
        """SELECT m.title, r.rating, count(*) FROM ratings r JOIN movies m USING (movie_id)
           WHERE m.title IS NOT NULL AND r.rating IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    hist: dict = {}
    for title, rating, n in values:
        hist.setdefault(title, {})[rating] = n
    assert set(got) == set(hist)
    for title, counts in hist.items():
        row = got[title]
        n = sum(counts.values())
        assert row.n_rated == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in counts
            below = sum(c for x, c in counts.items() if x < v)
            above = sum(c for x, c in counts.items() if x > v)
            assert below <= q * n + 0.01 * n and above <= (1 - q) * n + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_titles(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.title: r for r in approx.approx_heavy_titles(spark, data_dir).collect()}
    rows = duck(data_dir).execute(approx.EXACT_TITLE_PAIRS_SQL).fetchall()
    total = rows[0][2]
    for title, n, _ in rows:
        if title is None:
            continue
        if n >= 0.01 * total:
            assert title in got
            assert abs(got[title].n_est - n) <= 0.001 * total
        if n < 0.009 * total:
            assert title not in got


def test_heavy_titles_where_the_sketch_must_approximate(spark):
    """Far more titles than the sketch follows; two of them are heavy."""
    from pyspark.sql import functions as F

    from cinemetrics.operators import approx as ops

    ids = spark.range(200_000).select(
        F.when(F.col("id") % 50 == 0, -1).when(F.col("id") % 80 == 1, -2).otherwise(F.col("id")).alias("movie_id")
    )
    movies = ids.distinct().withColumn("title", F.concat(F.lit("t"), "movie_id"))
    exact = {r.title: r["count"] for r in ids.join(movies, "movie_id").groupBy("title").count().where("count > 1").collect()}
    got = {r.title: r.n_est for r in ops.approx_heavy_titles(movies, ids, tracked=8_192).collect()}
    assert set(got) == {"t-1", "t-2"}
    assert all(abs(n - exact[title]) <= 0.001 * 200_000 for title, n in got.items())


def test_sample_does_not_depend_on_the_split_size(spark, data_root):
    key, rows = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    for size in ("128m", "300k"):
        spark.conf.set(key, size)
        rows.append(sorted(map(str, approx.sample_ratings(spark, f"{data_root}/sf0.01").collect())))
    spark.conf.set(key, before)
    assert rows[0] and rows[0] == rows[1]


def test_sample_is_reproducible_and_sized(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    a = approx.sample_ratings(spark, data_dir)
    b = approx.sample_ratings(spark, data_dir)
    n = spark.read.parquet(f"{data_dir}/ratings.parquet").count()
    ca = a.count()
    assert abs(ca - n * 0.01) <= 5 * (n * 0.01 * 0.99) ** 0.5
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ratings = spark.read.parquet(f"{data_dir}/ratings.parquet")
    assert a.exceptAll(ratings).count() == 0


def test_empty_ratings(spark):
    from cinemetrics.operators import approx as ops
    from cinemetrics.schema import MOVIES, RATINGS

    ratings = spark.createDataFrame([], RATINGS)
    movies = spark.createDataFrame([(1, "A (2000)", "Drama")], MOVIES)
    assert [tuple(r) for r in ops.approx_distinct_users(ratings).collect()] == [("all", None, 0)]
    assert ops.approx_distinct_users_per_title(movies, ratings).count() == 0
    assert ops.approx_rating_quantiles_per_title(movies, ratings).count() == 0
    assert ops.approx_heavy_titles(movies, ratings).count() == 0
    assert ops.sample_ratings(ratings).count() == 0
