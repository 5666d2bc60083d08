"""Reproduce the figures the original analysis published for its full data."""

from pyspark.sql import functions as F

from cinemetrics.operators import enrich, profile
from cinemetrics.schema import RATINGS

# Rows per score 0 to 10 in the original ratings table (921,398 rows).
PUBLISHED_COUNTS = [281, 10814, 9223, 15487, 28193, 69747, 120370, 206680, 222146, 130106, 108351]

# The percentage per score 0 to 10 that the original run printed.
PUBLISHED_PERCENTAGES = [
    0.03049713587396543,
    1.1736513428507551,
    1.0009789472084811,
    1.6808154565128208,
    3.0598069455327663,
    7.569693009969633,
    13.063844288787255,
    22.431131823598488,
    24.10966813472571,
    14.120499501843938,
    11.759413413096187,
]

# The first 20 ratings rows the original run printed, with the liked flag it printed.
PUBLISHED_ROWS = [
    (1, 114508, 8, 1381006850, 1),
    (2, 499549, 9, 1376753198, 1),
    (2, 1305591, 8, 1376742507, 1),
    (2, 1428538, 1, 1371307089, 0),
    (3, 75314, 1, 1595468524, 0),
    (3, 102926, 9, 1590148016, 1),
    (3, 114369, 10, 1597555347, 1),
    (3, 118715, 8, 1596006798, 1),
    (3, 120737, 8, 1599306720, 1),
    (3, 208092, 5, 1586466072, 0),
    (3, 358273, 9, 1579057827, 1),
    (3, 477348, 6, 1597289003, 0),
    (3, 10039344, 5, 1578603053, 0),
    (3, 1051906, 6, 1589924916, 0),
    (3, 1568346, 6, 1597388722, 0),
    (3, 2278388, 8, 1597297732, 1),
    (3, 6199572, 3, 1589482483, 0),
    (3, 6723592, 8, 1599578941, 1),
    (3, 6751668, 9, 1578955697, 1),
    (3, 7131622, 8, 1579559244, 1),
]


def test_frequencies_reproduce_published_doubles(spark):
    counts = spark.createDataFrame(list(enumerate(PUBLISHED_COUNTS)), "rating int, n int")
    ratings = counts.select(
        F.lit(1).cast("long").alias("user_id"),
        F.lit(1).cast("long").alias("movie_id"),
        "rating",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("n").cast("long"))).alias(
            "rating_timestamp"
        ),
    )
    assert ratings.count() == 921398
    got = [tuple(r) for r in profile.frequencies(ratings).collect()]
    assert got == list(enumerate(PUBLISHED_PERCENTAGES))
    dist = [tuple(r) for r in profile.distribution(ratings).collect()]
    assert dist == list(enumerate(PUBLISHED_COUNTS))


def test_liked_flag_reproduces_published_rows(spark):
    ratings = spark.createDataFrame([r[:4] for r in PUBLISHED_ROWS], RATINGS)
    got = [tuple(r) for r in enrich.with_liked(ratings).collect()]
    assert got == PUBLISHED_ROWS
