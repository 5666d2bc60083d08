import os
import sqlite3

import pytest
from pyspark.sql import functions as F

from cinemetrics.schema import MOVIES
from cinemetrics.sources.sqlite import read_sqlite
from tests.oracle import spark_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}

# Rows made up for the test: null keys, keys far outside any bounds, repeats.
ODD_RATINGS = [
    (1, 10, 7, 1500000000),
    (1, 10, 7, 1500000000),
    (None, 11, 3, 1500000001),
    (5, None, None, None),
    (-(10**12), 12, 11, 0),
    (10**11, 13, -1, 1600000000),
    (40, 14, 99, 1700000000),
]

ODD_MOVIES = [
    (1, "Été (1913)", None),
    (2, "Twin (2000) ", "Drama | War"),
    (2, "Twin (2000) ", "Drama | War"),
    (3, "Ωmega: 東京 & 서울! (2001)", ""),
    (4, None, "War|War"),
]


def _sqlite(path, rows, ddl="movie_id INTEGER, title TEXT, genre TEXT"):
    con = sqlite3.connect(path)
    con.execute(f"CREATE TABLE movies ({ddl})")
    con.executemany("INSERT INTO movies VALUES (?, ?, ?)", rows)
    con.commit()
    con.close()


@pytest.mark.parametrize("parts", [1, 2, 3, 8])
def test_sqlite_read_returns_rows_unchanged(spark, scratch, parts):
    path = os.path.join(scratch, "c.db")
    _sqlite(path, ODD_MOVIES)
    got = read_sqlite(spark, path, "movies", MOVIES, parts)
    assert got.schema.simpleString() == MOVIES.simpleString()
    assert got.rdd.getNumPartitions() == min(parts, len(ODD_MOVIES))
    assert spark_rows(got) == spark_rows(spark.createDataFrame(ODD_MOVIES, MOVIES))


def test_sqlite_without_rowid_is_one_partition(spark, scratch):
    path = os.path.join(scratch, "w.db")
    con = sqlite3.connect(path)
    con.execute(
        "CREATE TABLE movies (movie_id INTEGER PRIMARY KEY, title TEXT, genre TEXT) WITHOUT ROWID"
    )
    con.executemany("INSERT INTO movies VALUES (?, ?, ?)", [(1, "A (1990)", "Drama"), (2, "B", None)])
    con.commit()
    con.close()
    got = read_sqlite(spark, path, "movies", MOVIES, 4)
    assert got.count() == 2


def test_sqlite_bad_value_fails(spark, scratch):
    path = os.path.join(scratch, "bad.db")
    _sqlite(path, [(1, "A (1990)", "Drama"), ("not a number", "B (1991)", None)])
    with pytest.raises(Exception):
        read_sqlite(spark, path, "movies", MOVIES, 2).collect()


def test_sqlite_empty_table(spark, scratch):
    path = os.path.join(scratch, "e.db")
    _sqlite(path, [])
    assert read_sqlite(spark, path, "movies", MOVIES, 3).count() == 0


def test_conform_fails_on_bad_cast(spark):
    from cinemetrics.schema import conform

    df = spark.createDataFrame([("1", "x", None), ("oops", "y", None)], "movie_id string, title string, genre string")
    with pytest.raises(Exception):
        conform(df, MOVIES).collect()
    ok = conform(df.where(F.col("movie_id") == "1"), MOVIES)
    assert ok.schema == MOVIES and ok.count() == 1


def test_conform_fails_without_ansi_too(spark):
    from cinemetrics.schema import conform

    df = spark.createDataFrame([("1", "x", None), ("oops", "y", None)], "movie_id string, title string, genre string")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        with pytest.raises(Exception, match="cannot cast column movie_id"):
            conform(df, MOVIES).collect()
        good = spark.createDataFrame([("7", None, "")], "movie_id string, title string, genre string")
        assert [tuple(r) for r in conform(good, MOVIES).collect()] == [(7, None, "")]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
