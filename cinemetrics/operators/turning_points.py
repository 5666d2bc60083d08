"""The moment at which a film's ratings changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetrics.operators.films import known_titles

DAY = 86400
# Titles with more ratings than this are worked on day by day, in several tasks.
MANY = 1_000_000
# A mean of scores from 0 to 10 is off by less than this in double precision.
MEAN_ERROR = 1e-13


@F.udf(T.BinaryType(), useArrow=True)
def exact_gain(n_before: int, sum_before: int, n: int, total: int) -> bytes:
    """The gain of a split as bytes that order the splits of one film exactly.

    The gain is a fraction whose denominator is below n squared, so two different
    gains of a film differ by more than one over the fourth power of n.
    """
    difference = total * n_before - n * sum_before
    return ((difference**2 << 4 * n.bit_length()) // (n_before * (n - n_before))).to_bytes(64, "big")


def turning_points(movies: DataFrame, valid: DataFrame, minimum: int = 5) -> DataFrame:
    """One row per title: turned_at, n_before, n_after, mean_before, mean_after.

    ``valid`` are ratings that break no validation rule.  A split at second s parts a
    title's ratings into those before s and the others, with ``minimum`` or more on
    either side.  The one with the largest n_before * n_after * (difference of
    means)^2 is returned, the earliest of equal ones; titles without an allowed split
    give no row.  Each rating counts once for every title of its film id.

    All ratings of a title are dealt to one task.  Those of the few titles with more
    than ``MANY`` are dealt by day, and start from the sums of the days before.
    """
    titles = known_titles(movies)
    rated = valid.select("movie_id", "rating", F.col("rating_timestamp").alias("turned_at"))
    day = F.expr(f"turned_at div {DAY}")
    large = (
        rated.groupBy("movie_id").agg(F.count("*").alias("n")).join(titles, "movie_id")
        .groupBy("title").agg(F.sum("n").alias("n")).where(F.col("n") > MANY).select("title", F.lit(True).alias("large"))
    )
    title = Window.partitionBy("title")
    earlier_days = title.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        rated.join(F.broadcast(titles.join(F.broadcast(large), "title")), "movie_id")
        .groupBy("title", day.alias("part")).agg(F.count("*").alias("n"), F.sum("rating").alias("points"))
        .select(
            "title", "part",
            *(F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_earlier") for c in ("n", "points")),
            *(F.sum(c).over(title).alias(f"{c}_total") for c in ("n", "points")),
        )
    )
    seconds = (
        rated.join(titles, "movie_id").join(F.broadcast(large), "title", "left")
        .select("title", F.when(F.col("large"), day).otherwise(-1).alias("part"), "turned_at", "rating")
        .repartition("title", "part")
        .groupBy("title", "part", "turned_at").agg(F.count("*").alias("n"), F.sum("rating").alias("points"))
    )
    part = Window.partitionBy("title", "part")
    earlier = part.orderBy("turned_at").rowsBetween(Window.unboundedPreceding, -1)
    summed = (
        seconds.select(
            "title", "part", "turned_at",
            *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_inside") for c in ("n", "points")),
            *(F.sum(c).over(part).alias(f"{c}_part") for c in ("n", "points")),
        )
        .join(days, ["title", "part"], "left")
    )
    splits = (
        summed.select(
            "title", "part", "turned_at",
            *(F.coalesce(f"{c}_total", f"{c}_part").alias(f"{c}_all") for c in ("n", "points")),
            *((F.coalesce(f"{c}_earlier", F.lit(0)) + F.col(f"{c}_inside")).alias(f"{c}_before") for c in ("n", "points")),
        )
        .withColumn("n_after", F.col("n_all") - F.col("n_before"))
        .where((F.col("n_before") >= minimum) & (F.col("n_after") >= minimum))
        .withColumn("mean_before", F.col("points_before") / F.col("n_before"))
        .withColumn("mean_after", (F.col("points_all") - F.col("points_before")) / F.col("n_after"))
    )
    # Only splits that may be the best of their part are compared exactly.
    change = F.abs(F.col("mean_after") - F.col("mean_before"))
    weight = F.col("n_before").cast("double") * F.col("n_after")
    at_least = weight * F.pow(F.greatest(change - MEAN_ERROR, F.lit(0.0)), F.lit(2))
    at_most = weight * F.pow(change + MEAN_ERROR, F.lit(2))
    best = F.max(F.struct(
        exact_gain("n_before", "points_before", "n_all", "points_all").alias("gain"), (-F.col("turned_at")).alias("earliest"),
        "n_before", "n_after", "mean_before", "mean_after",
    )).alias("best")
    return (
        splits.withColumn("at_most", at_most).withColumn("part_best", F.max(at_least).over(part))
        .where("at_most >= part_best").groupBy("title").agg(best)
        .select("title", (-F.col("best.earliest")).alias("turned_at"), *(f"best.{c}" for c in ("n_before", "n_after", "mean_before", "mean_after")))
    )
