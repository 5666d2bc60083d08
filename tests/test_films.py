"""The film table, fair scores and erased users, on given tables and hand-made rows."""

import glob
import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinemetrics.operators.fair_scores import fair_scores
from cinemetrics.operators.quality import split_valid
from cinemetrics.operators.films import film_table, without_film
from cinemetrics.plans import films
from cinemetrics.sources.versions import complete_versions, replace_table
from tests.oracle import assert_matches

RATINGS = "user_id long, movie_id long, rating int, rating_timestamp long"
MOVIES = "movie_id long, title string, genre string"


def exact_scores(movies: pd.DataFrame, ratings: pd.DataFrame, weight: float) -> dict[str, tuple]:
    """(n_ratings, mean_rating, score) of each title by one dense solution."""
    valid = ratings[ratings["user_id"].notna() & ratings["rating"].between(0, 10)]
    pairs = valid.merge(movies[["movie_id", "title"]].dropna().drop_duplicates(), on="movie_id")
    film, titles = pd.factorize(pairs["title"])
    user, users = pd.factorize(pairs["user_id"])
    size = len(titles) + len(users)
    matrix, right = weight * np.eye(size), np.zeros(size)
    off = pairs["rating"].to_numpy() - pairs["rating"].mean()
    for i, j, r in zip(film, len(titles) + user, off):
        matrix[[i, j, i, j], [i, j, j, i]] += 1
        right[[i, j]] += r
    effects = np.linalg.solve(matrix, right)
    plain = pairs.groupby("title")["rating"].agg(["size", "mean"])
    return {t: (*plain.loc[t], pairs["rating"].mean() + effects[i]) for i, t in enumerate(titles)}


@pytest.mark.parametrize("weight", [5.0, 0.5])
def test_scores_match_a_dense_solution(spark, weight):
    r = np.random.default_rng(3)
    # User 0 rates every film, film 1 gets a third of all ratings, and some rows must not count.
    rows = [(int(u), int(m), int(r.integers(0, 11)), 1) for u, m in zip(r.integers(0, 60, 900), r.integers(0, 50, 900))]
    rows += [(0, m, 10, 1) for m in range(50)] + [(u, 1, 3, 1) for u in range(60)] * 5
    rows += [(None, 1, 5, 1), (1, 1, 11, 1), (1, None, 5, 1), (1, 1, None, 1), (1, 999, 5, None)]
    movies = [(m, f"film {m // 2}", None) for m in range(50)] * 2 + [(3, "also", None), (4, None, None)]
    got = fair_scores(spark.createDataFrame(rows, RATINGS), spark.createDataFrame(movies, MOVIES), weight).collect()
    want = exact_scores(pd.DataFrame(movies, columns=["movie_id", "title", "g"]), pd.DataFrame(rows, columns=["user_id", "movie_id", "rating", "t"]), weight)
    assert len(got) == len(want)
    for row in got:
        n, mean, score = want[row.title]
        assert row.n_ratings == n and math.isclose(row.mean_rating, mean) and math.isclose(row.score, score, abs_tol=1e-4)


def test_scores_allow_for_a_strict_rater(spark):
    # Both films have a mean of 5, but only "a" was rated by someone who gives low scores.
    rows = [(1, 1, 5, 1), (2, 2, 5, 1)] + [(1, m, 1, 1) for m in range(10, 40)] + [(2, m, 9, 1) for m in range(10, 40)]
    movies = [(1, "a", None), (2, "b", None)] + [(m, f"other {m}", None) for m in range(10, 40)]
    got = {r.title: r.score for r in fair_scores(spark.createDataFrame(rows, RATINGS), spark.createDataFrame(movies, MOVIES)).collect()}
    assert got["a"] > got["b"] + 0.5


def test_rounds_leave_ratings_where_they_lie(spark, monkeypatch):
    plans, frame = [], type(spark.range(1))
    store = frame.checkpoint

    def checkpoint(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df)

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    rows = [(u, m, (u * m) % 11, 1) for u in range(9) for m in range(1 + u)]
    fair_scores(spark.createDataFrame(rows, RATINGS), spark.createDataFrame([(m, f"film {m}", None) for m in range(9)], MOVIES))
    assert len(plans) > 2 and not [p for p in plans if "Join Inner, (user_id" in p]


def test_no_ratings_give_no_scores(spark):
    assert fair_scores(spark.createDataFrame([], RATINGS), spark.createDataFrame([(1, "a", None)], MOVIES)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_film_table_and_its_side_tables(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    columns = ["title", "release_year", "genres", "n_raters", "n_liked", "mean_rating"]
    for _ in range(2):  # a second night replaces the first
        assert_matches(films.build_film_table(spark, data_dir), films.BUILD_FILM_TABLE_SQL, data_dir, columns=columns)
    path = films.film_tables_path(spark, data_dir)
    stored = {}
    for name in ("quarantine", "unknown"):
        stored[name] = spark.read.parquet(f"{path}/{name}/version={complete_versions(spark, f'{path}/{name}')[-1]}")
    everything = "(SELECT user_id, movie_id, rating, rating_timestamp FROM ratings UNION ALL SELECT user_id, movie_id, rating, rating_timestamp FROM live_ratings)"
    valid = "coalesce(user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 10 AND rating_timestamp > 0, false)"
    assert_matches(stored["quarantine"].drop("reason"), f"SELECT * FROM {everything} WHERE NOT {valid}", data_dir)
    assert_matches(stored["unknown"], f"SELECT * FROM {everything} WHERE {valid} AND movie_id NOT IN (SELECT movie_id FROM movies)", data_dir)


def test_film_build_reads_ratings_twice(spark, small_dir, monkeypatch):
    ratings = films.read_all_ratings(spark, small_dir)
    n_read = spark.sparkContext.accumulator(0)

    def noted(user):
        n_read.add(1)
        return user

    counted = ratings.withColumn("user_id", F.udf(noted, "long").asNondeterministic()("user_id"))
    monkeypatch.setattr(films, "read_all_ratings", lambda *_: counted)
    films.build_film_table(spark, small_dir)
    # Once for both side tables, once for the films.
    assert n_read.value == 2 * ratings.count()


def test_ratings_set_apart_keep_nulls_and_repeats(spark):
    rows = [(7, 1, 3, 10), (None, 1, 3, 10), (7, None, 3, 10), (7, 5, None, 10), (7, 5, 3, 10)] * 2
    ratings, movies = spark.createDataFrame(rows, RATINGS), spark.createDataFrame([(1, "A", None), (1, "B", None)], MOVIES)
    assert Counter(map(tuple, without_film(ratings, movies).collect())) == Counter(r for r in rows if r[1] != 1)
    apart = without_film(ratings, movies, also=F.col("user_id").isNull())
    assert Counter(map(tuple, apart.collect())) == Counter(r for r in rows if r[1] != 1 or r[0] is None)


def test_film_rows_by_hand(spark):
    movies = [(1, "A (1999) ", " Drama|war| |WAR"), (2, "A (1999) ", "Comedy"), (1, "B", None), (3, None, "x"), (4, "C (12345)", "")]
    rows = [(7, 1, 3, 10), (7, 2, 8, 10), (7, 1, 9, 9), (8, 1, 7, 1), (8, 1, 2, 5), (9, 4, 11, 1)]
    for times in (1, 2):
        valid, _ = split_valid(spark.createDataFrame(rows * times, RATINGS))
        got = {r.title: tuple(r)[1:] for r in film_table(spark.createDataFrame(movies * times, MOVIES), valid).collect()}
        assert got == {
            "A (1999) ": (1999, ["comedy", "drama", "war"], 2, 1, 5.0), "B": (None, [], 2, 0, 2.5), "C (12345)": (None, [], 0, 0, None),
        }


@pytest.mark.parametrize("users", [None, [255, 255, None, -5], []])
def test_no_file_holds_an_erased_user(spark, small_dir, scratch, users):
    got = films.erase_from_copies(spark, small_dir, f"{scratch}/copies", users)
    if users is None:
        assert_matches(got, films.ERASE_USERS_SQL, small_dir, columns=["table_name", "n_removed", "n_left"])
    counts = {r.table_name: (r.n_removed, r.n_left) for r in got.collect()}
    gone = set(users if users is not None else [255]) - {None}
    for name, (removed, left) in counts.items():
        ids = [i for f in glob.glob(f"{scratch}/copies/{name}/**/*.parquet", recursive=True) for i in pq.ParquetFile(f).read(["user_id"])["user_id"].to_pylist()]
        assert len(ids) == left and not gone & set(ids)
        assert (removed > 0) == (255 in gone and name != "live_ratings")
    assert counts["clustered_ratings"] == counts["ratings"]


def test_a_crash_keeps_the_last_complete_version(spark, scratch):
    path = f"{scratch}/table"
    replace_table(spark.range(3), path)
    with pytest.raises(Exception):
        replace_table(spark.range(5).selectExpr("assert_true(id < 4) AS id"), path)
    assert complete_versions(spark, path) == [1]
    assert replace_table(spark.range(7), path).count() == 7 and complete_versions(spark, path) == [1, 2]
