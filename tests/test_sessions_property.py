"""The slot-based sessionizer equals a plain sort-and-scan per user."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinemetrics.operators.users import user_sessions
from cinemetrics.schema import RATINGS

GAP = 1800


def brute_force(rows, gap=GAP):
    per_user = {}
    for user, movie, _rating, ts in rows:
        if user is None or ts is None:
            continue
        per_user.setdefault(user, []).append((ts, movie))
    out = []
    for user, items in per_user.items():
        items.sort(key=lambda x: x[0])
        start = prev = None
        movies = set()
        count = 0
        for ts, movie in items:
            if prev is not None and ts - prev > gap:
                out.append((user, start, prev, count, len(movies)))
                start, movies, count = None, set(), 0
            if start is None:
                start = ts
            count += 1
            if movie is not None:
                movies.add(movie)
            prev = ts
        out.append((user, start, prev, count, len(movies)))
    return sorted(out)


# Times near slot edges and exactly one gap apart are the interesting cases.
times = st.one_of(
    st.integers(0, 20000),
    st.sampled_from([0, 1799, 1800, 1801, 3599, 3600, 3601, 5400, 7200, 9000]),
    st.none(),
)
row = st.tuples(
    st.one_of(st.integers(1, 4), st.none()),
    st.one_of(st.integers(1, 6), st.none()),
    st.integers(0, 10),
    times,
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=40))
def test_sessions_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, RATINGS)
    got = sorted(tuple(r) for r in user_sessions(df, GAP).collect())
    assert got == brute_force(rows)


def test_ties_at_a_session_start(spark):
    # Many films rated in the same second that opens a session.
    rows = [(3, m, 8, 5000) for m in range(1, 30)] + [(3, 99, 7, 100), (3, 98, 7, 5000)]
    df = spark.createDataFrame(rows, RATINGS).repartition(7)
    got = sorted(tuple(r) for r in user_sessions(df, GAP).collect())
    assert got == brute_force(rows)


def test_long_session_over_many_slots(spark):
    # One user rating every 20 minutes for two days: a single session.
    rows = [(7, i % 5, 8, i * 1200) for i in range(150)] + [(7, 1, 8, 150 * 1200 + 1801)]
    df = spark.createDataFrame(rows, RATINGS)
    got = sorted(tuple(r) for r in user_sessions(df, GAP).collect())
    assert got == brute_force(rows)
    assert len(got) == 2


def test_ratings_are_shuffled_once(spark):
    sessions = user_sessions(spark.createDataFrame([(1, 1, 8, 5000)], RATINGS), GAP)
    assert sessions._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
