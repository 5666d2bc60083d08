"""Properties that hold for any input, checked on random small tables."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinemetrics.operators import profile, rankings
from cinemetrics.schema import MOVIES, RATINGS

SETTINGS = dict(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

scores = st.one_of(st.integers(-1, 11), st.sampled_from([99]), st.none())
rating_rows = st.lists(
    st.tuples(
        st.one_of(st.integers(1, 5), st.none()),
        st.one_of(st.integers(1, 6), st.none()),
        scores,
        st.one_of(st.integers(1_500_000_000, 1_700_000_000), st.none()),
    ),
    max_size=40,
)
genres = st.one_of(
    st.none(), st.sampled_from(["", "Drama", "War|War", "Drama | War", "Comedy|Drama", "a|"])
)
movie_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.one_of(st.none(), st.sampled_from(["A (2000)", "B (2001)", "A (2000) ", "Été (1913)"])),
        genres,
    ),
    max_size=10,
)


@settings(**SETTINGS)
@given(rating_rows)
def test_histogram_equals_numpy(spark, rows):
    df = spark.createDataFrame(rows, RATINGS)
    got = [tuple(r) for r in profile.histogram(df).collect()]
    values = [r[2] for r in rows if r[2] is not None]
    counts, edges = np.histogram(values, bins=11) if values else np.histogram([], bins=11, range=(0, 1))
    assert [g[3] for g in got] == list(counts)
    assert [g[1] for g in got] == [round(float(e), 6) for e in edges[:-1]]
    assert [g[2] for g in got] == [round(float(e), 6) for e in edges[1:]]


@settings(**SETTINGS)
@given(rating_rows)
def test_counts_and_percentages_add_up(spark, rows):
    df = spark.createDataFrame(rows, RATINGS)
    dist = profile.distribution(df).collect()
    assert sum(r["count"] for r in dist) == len(rows)
    freq = profile.frequencies(df).collect()
    if rows:
        assert math.isclose(sum(r.percentage for r in freq), 100.0, rel_tol=1e-9)
    assert [r.rating for r in freq] == [r.rating for r in dist]


@settings(**SETTINGS)
@given(movie_rows, rating_rows)
def test_rankings_ignore_partitioning(spark, movies, rows):
    m = spark.createDataFrame(movies, MOVIES)
    r = spark.createDataFrame(rows, RATINGS)
    for job in (rankings.top_liked_genres, rankings.top_rated_titles, rankings.most_rated_in_year):
        a = [tuple(x) for x in job(m, r).collect()]
        b = [tuple(x) for x in job(m.repartition(3), r.repartition(5, "user_id")).collect()]
        assert a == b


pair_rows = st.lists(
    st.tuples(
        st.one_of(st.integers(1, 3), st.none()),
        st.one_of(st.integers(1, 3), st.none()),
        st.one_of(st.integers(0, 10), st.none()),
        st.one_of(st.sampled_from([100, 200, 300]), st.none()),
    ),
    max_size=30,
)


@settings(**SETTINGS)
@given(pair_rows, st.integers(0, 30))
def test_latest_is_batch_independent(spark, rows, cut):
    from cinemetrics.operators.quality import latest_ratings

    def latest(data):
        return sorted(
            (tuple(r) for r in latest_ratings(spark.createDataFrame(data, RATINGS)).collect()),
            key=str,
        )

    whole = latest(rows)
    first, second = rows[:cut], rows[cut:]
    merged = latest([tuple(r) for r in latest(first)] + second) if first else latest(second)
    reversed_order = latest(second[::-1] + first[::-1])
    assert merged == whole == reversed_order
    assert latest(whole) == whole
