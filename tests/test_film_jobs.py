"""Turning points, missing genres and the research extract."""

import random
from collections import defaultdict
from datetime import datetime, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cinemetrics.operators import missing_genres
from cinemetrics.operators.missing_genres import likely_genres, voted_genres
from cinemetrics.operators.research_extract import research_extract
from cinemetrics.operators.turning_points import turning_points
from cinemetrics.plans import films
from cinemetrics.sources.versions import complete_versions, version_path
from tests.oracle import assert_matches, duck, spark_rows

RATINGS = "user_id long, movie_id long, rating int, rating_timestamp long"
MOVIES = "movie_id long, title string, genre string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_turning_points_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(films.rating_turning_points(spark, data_dir), films.RATING_TURNING_POINTS_SQL, data_dir)


def test_turning_points_compare_exact_fractions(spark):
    r = random.Random(5)
    rows = []
    for film in range(40):
        values = [7] if film % 10 == 0 else [r.randrange(11), r.randrange(11)]  # equal ratings: every gain is 0
        rows += [(1, film, r.choice(values), r.randrange(1, 40) * 30_000) for _ in range(r.randrange(8, 60))]
    movies = [(m, f"film {m // 2}", None) for m in range(40)] * 2
    want = {}
    pooled = defaultdict(list)
    for _, film, rating, second in rows:
        pooled[f"film {film // 2}"].append((second, rating))
    for title, given in pooled.items():
        splits = []
        for s in {second for second, _ in given}:
            before, after = [x for t, x in given if t < s], [x for t, x in given if t >= s]
            if min(len(before), len(after)) >= 5:
                change = Fraction(sum(after), len(after)) - Fraction(sum(before), len(before))
                splits.append((len(before) * len(after) * change**2, -s, len(before), len(after)))
        if splits:
            _, s, n_before, n_after = max(splits)
            want[title] = (-s, n_before, n_after)
    got = turning_points(spark.createDataFrame(movies, MOVIES), spark.createDataFrame(rows, RATINGS)).collect()
    assert {x.title: (x.turned_at, x.n_before, x.n_after) for x in got} == want


def test_turning_points_of_titles_dealt_by_day(spark, monkeypatch):
    monkeypatch.setattr("cinemetrics.operators.turning_points.MANY", 10)
    test_turning_points_compare_exact_fractions(spark)


def test_raters_decide_a_missing_genre(spark):
    known = [(m, "war" if m < 10 else "comedy") for m in range(30)]
    # User 1 keeps to war films, user 2 to comedies; film 103 was rated in the second table only.
    rows = [(1, m, 5, 1) for m in range(10)] + [(2, m, 5, 1) for m in range(10, 30)] + [(1, 101, 5, 1), (2, 102, 5, 1), (None, 104, 5, 1)]
    later = rows[:30] + [(1, 103, 5, 1), (2, 101, 5, 1)]
    wanted = spark.createDataFrame([(m,) for m in (101, 102, 103, 104)], "movie_id long")
    tables = [spark.createDataFrame(t, RATINGS) for t in (rows, later)]
    got = likely_genres(wanted, spark.createDataFrame(known, "movie_id long, genre string"), *tables)
    assert dict(got.collect()) == {101: "war", 102: "comedy", 103: "war", 104: "comedy"}
    nothing = likely_genres(wanted, spark.createDataFrame([], "movie_id long, genre string"), *tables)
    assert dict(nothing.collect()) == dict.fromkeys((101, 102, 103, 104))


def test_later_ratings_are_asked_only_about_open_films(spark, monkeypatch):
    asked = []

    def noted(wanted, known, ratings):
        asked.append({r.movie_id for r in wanted.select("movie_id").collect()})
        return voted_genres(wanted, known, ratings)

    monkeypatch.setattr(missing_genres, "voted_genres", noted)
    known = spark.createDataFrame([(1, "war")], "movie_id long, genre string")
    tables = [spark.createDataFrame([(7, 1, 5, 1), (7, m, 5, 1)], RATINGS) for m in (101, 102)]
    wanted = spark.createDataFrame([(m,) for m in (101, 102, 103)], "movie_id long")
    assert dict(likely_genres(wanted, known, *tables).collect()) == dict.fromkeys((101, 102, 103), "war")
    assert asked == [{101, 102, 103}, {102, 103}]


TOKENS = "(SELECT movie_id, lower(trim(unnest(string_split(genre, '|')), ' ')) AS token FROM movies)"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_genres_are_filled_and_others_kept(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    guesses = films.fill_missing_genres(spark, data_dir)
    wanted = f"""SELECT movie_id, coalesce(bool_or(token <> ''), false) AS is_test FROM movies LEFT JOIN {TOKENS} USING (movie_id)
                 GROUP BY movie_id HAVING NOT is_test OR movie_id % 5 = 0"""
    assert_matches(guesses.select("movie_id", "is_test"), wanted, data_dir)
    con = duck(data_dir, {"guesses": guesses.toPandas()})
    assert con.execute("SELECT count(*) FROM guesses WHERE genre IS NULL").fetchone() == (0,)
    [(right,)] = con.execute(f"""SELECT avg(CAST((movie_id, genre) IN (SELECT (movie_id, token) FROM {TOKENS}) AS INT)) FROM guesses
        WHERE is_test AND movie_id IN (SELECT movie_id FROM live_ratings WHERE user_id IS NOT NULL)""").fetchall()
    assert folder == "odd" or right > 0.75
    path = films.filled_catalogue_path(spark, data_dir) + "/movies"
    filled = spark.read.parquet(version_path(path, complete_versions(spark, path)[-1]))
    assert_matches(filled, "SELECT movie_id, title, coalesce(g.genre, m.genre) FROM movies m LEFT JOIN (FROM guesses WHERE NOT is_test) g USING (movie_id)",
                   data_dir, {"guesses": guesses.toPandas()})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extract_releases_the_right_periods(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    first = films.publish_research_extract(spark, data_dir)
    assert first.columns == ["pseudonym", "movie_id", "rating", "period"]
    assert_matches(first.drop("pseudonym"), films.PUBLISHED_PERIODS_SQL, data_dir)
    few = first.groupBy("movie_id", "period").agg(F.count_distinct("pseudonym").alias("n")).where("n < 11")
    assert few.count() == 0
    assert spark_rows(films.publish_research_extract(spark, data_dir)) == spark_rows(first)


def test_extract_by_hand(spark):
    may, june, later = 1588291200, 1590969600, 1640995200
    rows = [(u, 1, 5, may) for u in (1, 2, 3, 3)] + [(u, 1, 6, june) for u in (1, 2)] + [(4, 1, 7, later)]
    rows += [(u, 2, 5, t) for u, t in ((1, may), (2, june), (3, june), (3, later))] + [(u, 3, 5, may) for u in (1, 1, 2)]
    rows += [(1, 4, 1, may), (2, 4, 1, may + 40_000_000), (3, 4, 1, later)]
    got = research_extract(spark.createDataFrame(rows, RATINGS), F.lit("made up for this test"), k=3).collect()
    periods = defaultdict(list)
    for row in got:
        periods[row.movie_id].append((row.period, row.rating))
    # Film 1: June and 2022 fall short alone, but not together.  Film 2: 2022 falls short, as does film 3.
    assert {m: sorted(p) for m, p in periods.items()} == {
        1: [("2020-05", 5)] * 4 + [("all", 6)] * 2 + [("all", 7)], 2: [("2020", 5)] * 3, 4: [("all", 1)] * 3,
    }
    assert len({row.pseudonym for row in got}) == 4
    other = research_extract(spark.createDataFrame(rows, RATINGS), F.lit("another"), k=3).collect()
    assert not {row.pseudonym for row in got} & {row.pseudonym for row in other}


def test_extract_counts_users_left_over_by_months_and_years(spark):
    r, k, month = random.Random(3), 4, 2_678_400
    # Films with more ratings reach k users in shorter periods; some users rate a film again and again.
    rows = [(r.randrange(9), film, r.randrange(11), r.randrange(1, 40) * month) for film in range(40) for _ in range(film + 1)] * 2
    left = [(*row, datetime.fromtimestamp(row[3], timezone.utc).strftime("%Y-%m")) for row in rows]
    want = []
    for size in (7, 4, 0):
        users = defaultdict(set)
        for user, film, _, _, day in left:
            users[film, day[:size]].add(user)
        want += [(row[1], row[2], row[4][:size] or "all") for row in left if len(users[row[1], row[4][:size]]) >= k]
        left = [row for row in left if len(users[row[1], row[4][:size]]) < k]
    assert left and {len(period) for _, _, period in want} == {7, 4, 3}
    got = research_extract(spark.createDataFrame(rows, RATINGS), F.lit("made up for this test"), k)
    assert sorted(map(tuple, got.drop("pseudonym").collect())) == sorted(want)


def test_rows_of_a_pseudonym_lie_together(spark):
    rows = [(u, m, 5, 1588291200) for m in range(20) for u in range(30)]
    got = research_extract(spark.createDataFrame(rows, RATINGS), F.lit("made up for this test"))
    seen = [r.pseudonym for r in got.collect()]
    assert len(seen) == 600 and sum(a != b for a, b in zip(seen, seen[1:])) == 29
