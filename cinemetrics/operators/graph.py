"""Connected components of the user-film rating graph.

Nodes are users and films (two kinds); a rating links its user and its
film.  Every node is labelled with the smallest film id of its component.

Only the first step reads the ratings: each film is linked to the smallest
film of each of its users, which joins the same films as the ratings do.
That graph of films is then contracted in rounds of joins and group-bys:

1. each film takes the smallest film that it is linked to, if smaller;
2. then what that film took, and so on to the end, in doubling steps;
3. links are carried over to the films taken; equal ones, and links of a
   film to itself, fall away.

Rounds repeat until no link is left, each over fewer links than the last.
What a round takes is checkpointed to the shared checkpoint folder, so
lineage stays short and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.session import ensure_checkpoint_dir

MAX_ROUNDS = 1000


def film_links(ratings: DataFrame, firsts: DataFrame) -> DataFrame:
    """Distinct (a, b): a rated film and the smallest film of one of its users."""
    return (
        ratings.select("user_id", F.col("movie_id").alias("a"))
        .join(firsts.select("user_id", F.col("first").alias("b")), "user_id")
        .select("a", "b").distinct()
    )


def connected_components(ratings: DataFrame) -> DataFrame:
    """(node_type, node_id, component) for every user and film with a link."""
    ensure_checkpoint_dir(ratings.sparkSession)
    linked = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    firsts = linked.groupBy("user_id").agg(F.min("movie_id").alias("first")).checkpoint()
    links = film_links(linked, firsts).checkpoint()
    films = links.select(F.col("a").alias("movie_id")).distinct().withColumn("label", F.col("movie_id"))
    links = links.where("a != b")
    rounds = 0
    while not links.isEmpty():
        rounds += 1
        if rounds > MAX_ROUNDS:
            raise RuntimeError("the graph of films did not contract")
        taken = _taken(links)
        films = _relabelled(films, "label", taken).checkpoint()
        links = _relabelled(_relabelled(links, "a", taken), "b", taken).where("a != b").distinct().checkpoint()
    users = firsts.join(films, firsts["first"] == films["movie_id"])
    return users.select(
        F.lit("user").alias("node_type"),
        F.col("user_id").alias("node_id"),
        F.col("label").alias("component"),
    ).unionByName(
        films.select(
            F.lit("movie").alias("node_type"),
            F.col("movie_id").alias("node_id"),
            F.col("label").alias("component"),
        )
    )


def _taken(links: DataFrame) -> DataFrame:
    """(film, target) for the films that have a smaller neighbour.

    The target is where the way from smallest neighbour to smallest neighbour ends;
    each step doubles how far it is followed.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    taken = both.groupBy(F.col("a").alias("film")).agg(F.min("b").alias("target")).where("target < film").checkpoint()
    while True:
        beyond = taken.select(F.col("film").alias("target"), F.col("target").alias("beyond"))
        further = taken.join(beyond, "target", "left").select(
            "film", F.coalesce("beyond", "target").alias("target"), F.col("beyond").isNotNull().alias("moved")
        ).checkpoint()
        taken = further.select("film", "target")
        if further.where("moved").isEmpty():
            return taken


def _relabelled(rows: DataFrame, column: str, taken: DataFrame) -> DataFrame:
    """``rows`` with the films in ``column`` replaced by those they took."""
    return (
        rows.join(taken.withColumnRenamed("film", column), column, "left")
        .withColumn(column, F.coalesce("target", column))
        .select(*rows.columns)
    )
