"""Ratings fit for release: pseudonyms for users, coarse periods for times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.functions import columns as C
from cinemetrics.operators import layout


def pseudonym(secret: Column, user: str = "user_id") -> Column:
    """A keyed hash of a user id; without the secret it cannot be worked out."""
    inner = F.sha2(F.concat(secret, F.lit(":"), F.col(user).cast("string")), 256)
    return F.sha2(F.concat(secret, F.lit(":"), inner), 256)


def with_period(rows: DataFrame, k: int = 11) -> DataFrame:
    """``rows`` (movie_id, user_id, month, ...) that may be released, with ``period``.

    ``month`` counts months since the year 0.  The period is the month if at least
    ``k`` users rated the film in it.  Else it is the year, if the rows of it that fell
    short have ``k`` users together; else 'all', if all that still fell short have.
    """

    in_month = Window.partitionBy("movie_id", "month")
    place = F.dense_rank().over(in_month.orderBy("user_id"))
    by_month = (
        layout.dealt(rows, rows, "movie_id", "month").withColumn("place", place)
        .withColumn("done", F.when(F.max("place").over(in_month) >= k, F.col("month")).otherwise(-1)).drop("place")
    )

    def users(short: Column, *keys: str) -> Column:
        return F.size(F.collect_set(F.when(short, F.col("user_id"))).over(Window.partitionBy("movie_id", "done", *keys)))

    # Months that are done keep to themselves, so a film with many ratings is spread over tasks.
    rest = layout.dealt(by_month, rows, "movie_id", "done").withColumn("year", F.floor(F.col("month") / 12).cast("int"))
    # Months and years that fell short have fewer than k users each, so sets of these stay
    # small, and rows need no further sorting by user.
    by_year = rest.withColumn("of_year", F.when(users(F.col("done") < 0, "year") >= k, F.col("year")).otherwise(-1))
    by_film = by_year.withColumn("in_all", users((F.col("done") < 0) & (F.col("of_year") < 0)) >= k)
    first_day = F.make_date("year", F.col("month") % 12 + 1, F.lit(1)).cast("timestamp_ntz")
    period = (
        F.when(F.col("done") >= 0, F.date_format(first_day, "yyyy-MM"))
        .when(F.col("of_year") >= 0, F.date_format(first_day, "yyyy"))
        .when(F.col("in_all"), F.lit("all"))
    )
    return by_film.withColumn("period", period).where("period is not null").select(*rows.columns, "period")


def research_extract(valid: DataFrame, secret: Column, k: int = 11) -> DataFrame:
    """(pseudonym, movie_id, rating, period), one row per rating that may be released.

    ``valid`` are ratings that break no validation rule; repeated rows are kept.
    Every film and period in the result comes with at least ``k`` pseudonyms.  Rows
    are dealt and sorted by what is released, so that their order tells nothing about
    times; the rows of one pseudonym lie together, so that files stay small.
    """
    given = C.utc_time()
    dated = valid.select("user_id", "movie_id", "rating", (F.year(given) * 12 + F.month(given) - 1).alias("month"))
    # Short user ids are shuffled; the long pseudonyms are only made afterwards.
    return (
        layout.dealt(with_period(dated, k).drop("month"), dated, pseudonym(secret))
        .select(pseudonym(secret).alias("pseudonym"), "movie_id", "rating", "period")
        .sortWithinPartitions("pseudonym", "movie_id", "period", "rating")
    )
