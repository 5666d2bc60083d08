from pyspark.sql import functions as F

from cinemetrics.operators.graph import connected_components, film_links
from cinemetrics.schema import RATINGS


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        a, b = find(("user", u)), find(("movie", m))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        root = min(n[1] for n in members if n[0] == "movie")
        for n in members:
            out[n] = root
    return out


def test_components_match_union_find(spark, data_root):
    ratings = spark.read.parquet(f"{data_root}/odd/ratings.parquet")
    got = {(r.node_type, r.node_id): r.component for r in connected_components(ratings).collect()}
    edges = {
        (r.user_id, r.movie_id)
        for r in ratings.select("user_id", "movie_id").collect()
        if r.user_id is not None and r.movie_id is not None
    }
    assert got == _union_find(edges)


def test_long_chain_converges(spark):
    # A path user0 - film1 - user1 - film2 - ... made up for the test.
    rows = []
    for i in range(60):
        rows.append((i, 1000 - i, 5, 1))
        rows.append((i, 1000 - i - 1, 5, 1))
    rows += [(500, 7, 1, 1), (501, 7, None, None), (None, 8, 1, 1), (502, None, 1, 1)]
    ratings = spark.createDataFrame(rows, RATINGS)
    got = {(r.node_type, r.node_id): r.component for r in connected_components(ratings).collect()}
    edges = {(u, m) for u, m, _, _ in rows if u is not None and m is not None}
    assert got == _union_find(edges)
    assert got[("user", 0)] == 1000 - 60


def test_ratings_shrink_to_few_film_links(spark):
    # Made-up ratings: 50 users who all rated the same three films.
    ratings = spark.createDataFrame([(u, m, 5, 1) for u in range(50) for m in (3, 4, 9)], RATINGS)
    firsts = ratings.groupBy("user_id").agg(F.min("movie_id").alias("first"))
    assert sorted(map(tuple, film_links(ratings, firsts).collect())) == [(3, 3), (4, 3), (9, 3)]
