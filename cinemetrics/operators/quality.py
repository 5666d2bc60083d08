"""Data-quality operators: validation, defect counts and referential checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.schema import RATING_COLUMNS

def _rules() -> list[tuple[str, Column]]:
    """Validation rules for a ratings row, in the order they are checked;
    a row is quarantined with the name of the first rule it breaks."""
    u, m, r, t = (F.col(c) for c in RATING_COLUMNS)
    return [
        ("null_user_id", u.isNull()),
        ("null_movie_id", m.isNull()),
        ("null_rating", r.isNull()),
        ("rating_out_of_range", (r < 0) | (r > 10)),
        ("null_timestamp", t.isNull()),
        ("nonpositive_timestamp", t <= 0),
    ]


def first_failed_rule() -> Column:
    """Name of the first validation rule a ratings row breaks, else null."""
    expr = None
    for name, failed in reversed(_rules()):
        rule = F.when(failed, F.lit(name))
        expr = rule if expr is None else rule.otherwise(expr)
    return expr


def split_valid(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``).

    Both are lazy projections of one tagged scan; the two outputs together
    hold every input row exactly once.
    """
    tagged = ratings.withColumn("reason", first_failed_rule())
    valid = tagged.where(F.col("reason").isNull()).select(*RATING_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per defect check with the number of rows failing it.

    Ratings are first grouped by the whole row (map-side, so exact repeats
    collapse early); every check is then computed from those groups: row
    checks as weighted counts, repeated rows as rows minus groups, repeated
    pairs from a second grouping, orphans from per-film counts checked
    against the catalogue's ids with an anti join.
    """
    rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    u, m, r, t = (F.col(c) for c in RATING_COLUMNS)
    n = F.col("n")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    row_checks = rows.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
        weighted(u.isNull()).alias("null_user_id"),
        weighted(m.isNull()).alias("null_movie_id"),
        weighted(r.isNull()).alias("null_rating"),
        weighted((r < 0) | (r > 10)).alias("rating_out_of_range"),
        weighted(t.isNull()).alias("null_timestamp"),
        weighted(t <= 0).alias("nonpositive_timestamp"),
        (F.coalesce(F.sum(n), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_row"),
    )
    # The conditions below sit inside the aggregates rather than in filters:
    # a filter on a grouping column would be pushed under the grouping of
    # ``rows``, and the three branches would then each scan and group the
    # ratings instead of sharing one shuffle.
    keyed = u.isNotNull() & m.isNotNull()
    pairs = (
        rows.groupBy("user_id", "movie_id")
        .agg(F.sum("n").alias("n"))
        .agg(
            (
                F.coalesce(F.sum(F.when(keyed, F.col("n"))), F.lit(0))
                - F.count_if(keyed)
            ).cast("long").alias("repeated_pair")
        )
    )
    per_film = rows.groupBy("movie_id").agg(F.sum("n").alias("n"))
    orphans = per_film.join(movies.select("movie_id"), "movie_id", "left_anti").agg(
        F.coalesce(F.sum(F.when(m.isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias(
            "orphan_movie_id"
        )
    )
    checks = [
        "rows",
        "null_user_id",
        "null_movie_id",
        "null_rating",
        "rating_out_of_range",
        "null_timestamp",
        "nonpositive_timestamp",
        "repeated_row",
    ]
    # One aggregate row, unpivoted into one row per check.
    long_form = row_checks.unpivot([], checks, "check", "n_rows")
    return (
        long_form.unionByName(
            orphans.select(
                F.lit("orphan_movie_id").alias("check"), F.col("orphan_movie_id").alias("n_rows")
            )
        ).unionByName(
            pairs.select(
                F.lit("repeated_pair").alias("check"), F.col("repeated_pair").alias("n_rows")
            )
        )
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id missing from the catalogue: its ratings and raters."""
    orphans = ratings.where(F.col("movie_id").isNotNull()).join(
        movies.select("movie_id"), "movie_id", "left_anti"
    )
    return orphans.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("rating_timestamp").alias("first_rated"),
        F.max("rating_timestamp").alias("last_rated"),
    )


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct catalogue rows whose id no rating refers to."""
    rated_ids = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return (
        movies.where(F.col("movie_id").isNotNull())
        .join(rated_ids, "movie_id", "left_anti")
        .select("movie_id", "title", "genre")
        .distinct()
    )


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Titles carried by at least two distinct movie ids, with those ids."""
    ids = (
        movies.where(F.col("title").isNotNull() & F.col("movie_id").isNotNull())
        .select("title", "movie_id")
        .distinct()
    )
    return (
        ids.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
        )
        .where(F.col("n_ids") >= 2)
    )


def conflicting_movie_rows(movies: DataFrame) -> DataFrame:
    """Movie ids listed more than once, with the number of distinct variants."""
    return (
        movies.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("title", "genre")).alias("n_variants"),
        )
        .where(F.col("n_rows") >= 2)
    )


def repeat_ratings(ratings: DataFrame) -> DataFrame:
    """(user, film) pairs rated more than once, with the spread of ratings."""
    return (
        ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("rating").alias("n_distinct_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("rating_timestamp").alias("first_rated"),
            F.max("rating_timestamp").alias("last_rated"),
        )
        .where(F.col("n_rows") >= 2)
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, film): the most recent rating.

    The newest row wins; a null time is older than any other, and among rows
    with the same time the larger rating wins, null lowest.  That is the
    ordering of ``struct(rating_timestamp, rating)``, whose ``max`` is an
    ordinary aggregate with map-side partial merging, so the rule is also
    associative: merging batches in any order or split gives the same table.
    """
    return (
        ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("rating_timestamp", "rating")).alias("latest"))
        .select("user_id", "movie_id", "latest.rating", "latest.rating_timestamp")
    )


def ratings_without_rater(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Users with ratings who are missing from the rater list."""
    per_user = (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    return per_user.join(raters.select("user_id"), "user_id", "left_anti")


def rater_activity(raters: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every listed rater with accounts, ratings count and last rating time."""
    listed = (
        raters.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("twitter_id").alias("n_accounts"))
    )
    activity = (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.max("rating_timestamp").alias("last_rated"),
        )
    )
    return listed.join(activity, "user_id", "left").select(
        "user_id",
        "n_accounts",
        F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
        "last_rated",
    )


def ratings_before_release(ratings: DataFrame, movies: DataFrame, tz: str = "UTC") -> DataFrame:
    """Films rated before the year in their title: a sign of a wrong id or year.

    Per catalogue row whose title ends in '(YYYY)': its ratings with a
    timestamp, and how many of them fall in a calendar year (in ``tz``)
    before that release year.  Ratings are counted per (film, rating year)
    first, so the join carries one row per film and year.
    """
    from cinemetrics.functions import columns as C

    per_year = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating_timestamp").isNotNull())
        .groupBy("movie_id", C.local_year("rating_timestamp", tz).alias("rating_year"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("rating_timestamp").alias("first_rated"),
        )
    )
    titled = movies.select("movie_id", "title", C.release_year("title").alias("release_year")).where(
        F.col("release_year").isNotNull()
    )
    early = F.col("rating_year") < F.col("release_year")
    return (
        per_year.join(titled, "movie_id")
        .groupBy("movie_id", "title", "release_year")
        .agg(
            F.sum("n").cast("long").alias("n_ratings"),
            F.coalesce(F.sum(F.when(early, F.col("n"))), F.lit(0)).cast("long").alias(
                "n_before_release"
            ),
            F.min(F.when(early, F.col("first_rated"))).alias("first_rated_before_release"),
        )
        .where(F.col("n_before_release") > 0)
    )
