"""Film scores that allow for how strict or generous each rater is.

Every title and every user has an effect on a rating.  The effects minimise the
squared error over all ratings plus a penalty on large effects.  With the users'
effects written in terms of the titles', one linear system with an unknown per
title is left; its matrix is never built.  Conjugate gradients solve it: a round
sends the current direction from titles to users and back.  The ratings are dealt
and sorted by user once, so a round runs through them where they lie and shuffles
nothing but sums per title.  What is known of a title is sent to every task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.operators.layout import dealt
from cinemetrics.session import ensure_checkpoint_dir

MAX_ROUNDS = 500


def fair_scores(ratings: DataFrame, movies: DataFrame, weight: float = 5.0, tolerance: float = 1e-4) -> DataFrame:
    """(title, n_ratings, mean_rating, score) for every title with a rating.

    A rating counts once for each distinct title of its film id.  Scores are the
    overall mean plus the title's effect; none is further than ``tolerance`` from
    the exact solution.  Ratings without a user, or outside 0 to 10, are left out,
    as are null titles.  No such rating gives no rows.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    titles = movies.select("movie_id", "title").dropna().distinct()
    # Numbers stand for titles in the rounds; they are fixed once stored.
    numbers = titles.select("title").distinct().withColumn("film", F.monotonically_increasing_id()).checkpoint()
    valid = ratings.where("user_id is not null and movie_id is not null and rating between 0 and 10")
    films = F.broadcast(titles.join(numbers, "title").select("movie_id", "film"))
    given = valid.join(films, "movie_id").select("user_id", "film", "rating")
    pairs = (
        dealt(given, ratings, "user_id")
        .groupBy("user_id", "film").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .withColumn("given", F.sum("n").over(Window.partitionBy("user_id")))
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        return _scores(pairs, numbers, weight, tolerance)
    finally:
        pairs.unpersist()


def _scores(pairs: DataFrame, numbers: DataFrame, weight: float, tolerance: float) -> DataFrame:
    held, mean = pairs.agg(F.sum("n"), F.sum("total") / F.sum("n")).first()
    if not held:
        return numbers.join(pairs, "film").select(
            "title", "n", F.col("total").cast("double").alias("mean_rating"), F.col("total").cast("double").alias("score")
        ).withColumnRenamed("n", "n_ratings")
    effects = _title_effects(pairs, mean, weight, tolerance)
    return numbers.join(effects, "film").select(
        "title", "n_ratings", "mean_rating", (F.lit(mean) + F.col("effect")).alias("score")
    )


def _title_effects(pairs: DataFrame, mean: float, weight: float, tolerance: float) -> DataFrame:
    """(film, n_ratings, mean_rating, effect), solved by conjugate gradients.

    The matrix is at least ``weight`` times the identity, so no effect is off by
    more than the length of the residual divided by ``weight``.
    """
    of_user = Window.partitionBy("user_id")
    off = F.col("total") - mean * F.col("n")
    state = (
        pairs.withColumn("alone", F.sum(off).over(of_user) / (F.col("given") + weight))
        .groupBy("film")
        .agg(
            F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"),
            F.sum(off - F.col("n") * F.col("alone")).alias("rest"),
        )
        .withColumn("effect", F.lit(0.0))
        .withColumn("step", F.col("rest") / (F.col("n_ratings") + weight))
        .checkpoint()
    )
    for _ in range(MAX_ROUNDS):
        length, fit = state.agg(F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / (F.col("n_ratings") + weight))).first()
        if length**0.5 <= tolerance * weight:
            return state.select("film", "n_ratings", "mean_rating", "effect")
        sent = pairs.join(F.broadcast(state.select("film", "step")), "film")
        answer = F.sum(F.col("n") * F.col("step")).over(of_user) / (F.col("given") + weight)
        returned = sent.withColumn("answer", answer).groupBy("film").agg(F.sum(F.col("n") * F.col("answer")).alias("returned"))
        moved = (
            state.join(returned, "film")
            .withColumn("image", (F.col("n_ratings") + weight) * F.col("step") - F.col("returned"))
            .checkpoint()
        )
        along = fit / moved.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        rest = F.col("rest") - along * F.col("image")
        new_fit = moved.agg(F.sum(rest**2 / (F.col("n_ratings") + weight))).first()[0]
        state = moved.select(
            "film", "n_ratings", "mean_rating", rest.alias("rest"), (F.col("effect") + along * F.col("step")).alias("effect"),
            (rest / (F.col("n_ratings") + weight) + new_fit / fit * F.col("step")).alias("step"),
        )
    raise RuntimeError("effects did not settle")
