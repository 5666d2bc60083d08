"""Hand-made rows that pin down the counting rules of the exercise."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinemetrics.operators import enrich, profile, rankings
from cinemetrics.schema import MOVIES, RATINGS

# Catalogue rows made up for the test.
EDGE_MOVIES = [
    (1, "Alpha (2019)", "Drama|War"),
    (2, "Twin (2000)", "Comedy"),  # two ids share a title: 3 + 2 ratings
    (3, "Twin (2000)", "Comedy|Drama"),
    (4, "Été (1913)", None),  # null genre, non-ASCII title
    (5, None, "Horror"),  # null title with 5 ratings
    (6, "Four (2004)", "War|War"),  # repeated token, one rating short of the minimum
    (7, "Blank (2010)", ""),  # empty genre whose only rating is null
    (8, "Unrated (2021)", "Western"),  # no ratings
]

EDGE_RATINGS = [
    (255, 1, 10, 1577836799),
    (255, 1, 7, 1577836800),  # either side of 2020-01-01 00:00 UTC
    (1, 1, 6, 1609459199),
    (2, 1, 9, 1609459200),  # either side of 2021-01-01 00:00 UTC
    (3, 1, None, 1590000000),  # a null rating is Alpha's fifth row
    (1, 2, 8, 1500000000),
    (2, 2, 8, 1500000000),
    (3, 2, 8, 1500000000),
    (4, 3, 8, 1500000000),
    (5, 3, 8, 1500000000),
    (1, 4, 0, 1590000000),
    (1, 5, 9, 1590000000),
    (2, 5, 9, 1590000000),
    (3, 5, 9, 1590000000),
    (4, 5, 9, 1590000000),
    (5, 5, 9, 1590000000),
    (1, 6, 10, 1500000000),
    (2, 6, 10, 1500000000),
    (3, 6, 10, 1500000000),
    (4, 6, 10, 1500000000),
    (None, 7, None, None),
    (255, 99, 3, 1590000000),  # no such movie
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_MOVIES, MOVIES), spark.createDataFrame(EDGE_RATINGS, RATINGS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_previews(edge):
    m, r = edge
    assert profile.preview(m).count() == 8
    assert profile.preview(r).count() == 20
    first = rows(profile.preview(r, 3))
    assert first == [(1, 1, 6, 1609459199), (1, 2, 8, 1500000000), (1, 4, 0, 1590000000)]


def test_distinct_counts_include_null(edge):
    m, r = edge
    assert rows(profile.distinct_count(m, "title", "n")) == [(7,)]
    assert rows(profile.distinct_count(r, "user_id", "n")) == [(7,)]


def test_distribution_and_frequencies(edge):
    _, r = edge
    want = [(None, 2), (0, 1), (3, 1), (6, 1), (7, 1), (8, 5), (9, 6), (10, 5)]
    assert rows(profile.distribution(r)) == want
    got = rows(profile.frequencies(r))
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, p), (_, n) in zip(got, want):
        assert p == n * 100 / 22


def test_histogram_matches_numpy(edge, spark):
    _, r = edge
    got = rows(profile.histogram(r))
    assert [g[3] for g in got] == [1, 0, 0, 1, 0, 0, 1, 1, 5, 6, 5]
    values = [x[2] for x in EDGE_RATINGS if x[2] is not None]
    counts, edges = np.histogram(values, bins=11)
    assert [g[3] for g in got] == list(counts)
    assert [g[1] for g in got] == [round(e, 6) for e in edges[:-1]]
    assert [g[2] for g in got] == [round(e, 6) for e in edges[1:]]


def test_histogram_empty_and_constant(spark):
    empty = spark.createDataFrame([], RATINGS)
    got = rows(profile.histogram(empty))
    assert [g[3] for g in got] == [0] * 11 and got[0][1] == 0.0 and got[-1][2] == 1.0
    const = spark.createDataFrame([(1, 1, 4, 1)] * 3, RATINGS)
    got = rows(profile.histogram(const))
    assert [g[3] for g in got] == [0] * 5 + [3] + [0] * 5
    assert got[0][1] == 3.5 and got[-1][2] == 4.5


def test_liked_flag(edge):
    _, r = edge
    flags = [x[-1] for x in rows(enrich.with_liked(r))]
    assert flags.count(1) == 17 and flags.count(0) == 3 and flags.count(None) == 2


def test_top_liked_genres(edge):
    m, r = edge
    got = rows(rankings.top_liked_genres(m, r))
    assert got == [("War", 11), ("Comedy", 5), ("Drama", 5), ("Horror", 5), ("", None)]


def test_top_liked_genres_duplicate_catalogue_row(edge, spark):
    m, r = edge
    doubled = m.unionByName(m.where("movie_id = 2"))
    got = dict(rows(rankings.top_liked_genres(doubled, r)))
    assert got["Comedy"] == 8


def test_top_rated_titles(edge):
    m, r = edge
    assert rows(rankings.top_rated_titles(m, r)) == [("Alpha (2019)", 8.0), ("Twin (2000)", 8.0)]


def test_most_rated_in_year_null_title_wins(edge):
    m, r = edge
    assert rows(rankings.most_rated_in_year(m, r, 2020)) == [(None, 5)]


def test_rating_year_time_zones(edge):
    _, r = edge
    first4 = r.limit(4)
    utc = [x[-1] for x in rows(enrich.with_rating_year(first4, "UTC"))]
    paris = [x[-1] for x in rows(enrich.with_rating_year(first4, "Europe/Paris"))]
    assert utc == [2019, 2020, 2020, 2021]
    assert paris == [2020, 2020, 2021, 2021]


def test_year_ignores_session_zone(edge, spark):
    _, r = edge
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        years = [x[-1] for x in rows(enrich.with_rating_year(r.limit(4), "UTC"))]
        m, _ = edge
        top = rows(rankings.most_rated_in_year(m, r, 2020))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert years == [2019, 2020, 2020, 2021]
    assert top == [(None, 5)]


def test_most_rated_in_year_other_zone(edge):
    m, r = edge
    # In Paris, 1577836799 is already 2020 and 1609459199 already 2021.
    got = rows(rankings.most_rated_in_year(m, r, 2020, "Europe/Paris"))
    assert got == [(None, 5)]
    alpha = rows(
        rankings.most_rated_in_year(m.where("movie_id = 1"), r, 2020, "Europe/Paris")
    )
    assert alpha == [("Alpha (2019)", 3)]


def test_empty_ratings(spark, edge):
    m, _ = edge
    empty = spark.createDataFrame([], RATINGS)
    assert rows(profile.distinct_count(empty, "user_id", "n")) == [(0,)]
    assert rows(profile.distribution(empty)) == []
    assert rows(profile.frequencies(empty)) == []
    assert rows(rankings.top_liked_genres(m, empty)) == []
    assert rows(rankings.top_rated_titles(m, empty)) == []
    assert rows(rankings.most_rated_in_year(m, empty)) == []


def test_genre_tokens_kept_raw(spark):
    m = spark.createDataFrame(
        [(1, "A", "Drama | War"), (2, "B", "Crime|Drama "), (3, "C", ""), (4, "D", "a|"), (5, "E", None)],
        MOVIES,
    )
    got = sorted(rows(enrich.genre_rows(m)))
    assert got == [(1, " War"), (1, "Drama "), (2, "Crime"), (2, "Drama "), (3, ""), (4, ""), (4, "a")]
    assert m.select(F.size(F.split("genre", "[|]")).alias("n")).where("n = 1").count() >= 1
