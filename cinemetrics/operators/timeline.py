"""Time series over the ratings: per year, per month, per weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions import columns as C

RATING_VALUES = range(0, 11)


def ratings_per_year(
    ratings: DataFrame, tz: str = "UTC", threshold: int = C.DEFAULT_LIKE_THRESHOLD
) -> DataFrame:
    """Per calendar year (null year a group): ratings, users, likes, mean."""
    r = F.col("rating")
    return (
        ratings.withColumn("rating_year", C.local_year("rating_timestamp", tz))
        .groupBy("rating_year")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if(r >= threshold).alias("n_liked"),
            F.avg(r).alias("mean_rating"),
        )
        .orderBy(F.asc_nulls_first("rating_year"))
    )


def ratings_per_month(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Monthly ratings count and mean, months without ratings filled in.

    The calendar of months is generated from the first and last month of
    the monthly result (one row per month), not from the ratings.
    """
    monthly = (
        ratings.where(F.col("rating_timestamp").isNotNull())
        .groupBy(C.month_start("rating_timestamp", tz).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.sum(F.col("rating").cast("long")).alias("sum_rating"),
            F.count("rating").alias("n_rated"),
        )
    )
    calendar = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return calendar.join(monthly, "month", "left").select(
        "month",
        F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
        F.when(F.col("n_rated") > 0, F.col("sum_rating") / F.col("n_rated")).alias("mean_rating"),
    )


def rating_distribution_per_year(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Cross table of counts by year and rating value 0 to 10, plus ``other``.

    Written as conditional counts in one aggregate (no pivot, so absent
    values are 0 and no extra pass collects the distinct values).
    """
    r = F.col("rating")
    cells = [F.count_if(r == v).alias(f"r{v}") for v in RATING_VALUES]
    other = F.count_if(r.isNull() | (r < 0) | (r > 10)).alias("other")
    return (
        ratings.withColumn("rating_year", C.local_year("rating_timestamp", tz))
        .groupBy("rating_year")
        .agg(*cells, other)
    )


def ratings_by_weekday_hour(
    ratings: DataFrame, tz: str = "UTC", threshold: int = C.DEFAULT_LIKE_THRESHOLD
) -> DataFrame:
    """Ratings and like share by local weekday (1 = Monday) and hour."""
    local = C.local_time("rating_timestamp", tz)
    r = F.col("rating")
    return (
        ratings.where(F.col("rating_timestamp").isNotNull())
        .groupBy(
            (F.weekday(local) + 1).cast("int").alias("weekday"),
            F.hour(local).cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_if(r >= threshold).alias("n_liked"),
            F.count(r).alias("n_rated"),
        )
        .select(
            "weekday",
            "hour",
            "n_ratings",
            "n_liked",
            F.when(F.col("n_rated") > 0, F.col("n_liked") / F.col("n_rated")).alias("like_share"),
        )
    )
