"""Likely genres of films without one, judged by who rated them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.operators.films import clean_genres
from cinemetrics.operators.layout import dealt
from cinemetrics.session import ensure_checkpoint_dir


def film_genres(movies: DataFrame) -> DataFrame:
    """One row per film id: ``genres``, the distinct clean tokens of all its rows."""
    tokens = movies.select("movie_id", F.explode_outer(clean_genres()).alias("genre")).distinct()
    return tokens.groupBy("movie_id").agg(F.collect_set("genre").alias("genres"))


def voted_genres(wanted: DataFrame, known: DataFrame, ratings: DataFrame, doubt: float = 20.0) -> DataFrame:
    """(movie_id, genre): the most likely genre of the films in ``wanted``, by their raters.

    ``known`` holds (movie_id, genre) pairs of other films.  Raters vote as in naive
    Bayes: each one's count of a genre, among the films of ``known`` that they rated,
    is set against its share among all raters.  ``doubt`` is how many films of common
    taste are added to each rater's own.  Equal scores go to the first genre by name.
    Films without a rater who rated a film of ``known`` are left out.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    ensure_checkpoint_dir(ratings.sparkSession)
    films = known.groupBy("movie_id").agg(F.collect_list("genre").alias("genres")).join(
        wanted.select("movie_id", F.lit(True).alias("asked")), "movie_id", "full"
    )
    # Dealt out by user once: all that follows up to the votes stays in the same task.
    rated = ratings.select("user_id", "movie_id").dropna().join(films, "movie_id")
    seen = dealt(rated, ratings, "user_id").distinct().checkpoint()
    # One row per genre, so the window over all of them is small.
    share = seen.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count("*").alias("n")).select(
        "genre", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share")
    ).checkpoint()
    taste = seen.select("user_id", F.explode("genres").alias("genre")).groupBy("user_id", "genre").agg(F.count("*").alias("n"))
    votes = taste.join(F.broadcast(share), "genre").select(
        "user_id", "genre", F.log1p(F.col("n") / (doubt * F.col("share"))).alias("vote")
    )
    score = F.round(F.col("votes") + F.log("share"), 9)
    return (
        seen.where("asked").select("user_id", "movie_id").join(votes, "user_id")
        .groupBy("movie_id", "genre").agg(F.sum("vote").alias("votes"))
        .join(F.broadcast(share), "genre").groupBy("movie_id").agg(F.min_by("genre", F.struct(-score, "genre")).alias("genre"))
    )


def likely_genres(wanted: DataFrame, known: DataFrame, *ratings: DataFrame) -> DataFrame:
    """(movie_id, genre): the most likely genre of every film in ``wanted``.

    The first of the ``ratings`` tables whose raters have a vote on the film decides.
    Other films get the commonest genre of ``known``; null if ``known`` is empty.
    """
    counts = known.groupBy("genre").agg(F.count("*").alias("films"))
    commonest = counts.agg(F.min_by("genre", F.struct(-F.col("films"), "genre"))).scalar()
    left, guesses = wanted.select("movie_id"), []
    for table in ratings:
        # Later tables are only asked about films that the earlier ones leave open.
        guesses.append(voted_genres(left, known, table).checkpoint())
        left = left.join(guesses[-1], "movie_id", "left_anti").checkpoint()
    result = left.select("movie_id", commonest.alias("genre"))
    for guess in guesses:
        result = result.unionByName(guess)
    return result
