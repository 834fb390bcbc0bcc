import random

from helpers import rank
from linkweave.operators.graph import Graph
from linkweave.operators.rank_refresh import refresh_ranks


def graph_of(spark, vertices, edges):
    return Graph(
        spark.createDataFrame([(v,) for v in vertices], "id STRING"),
        spark.createDataFrame(sorted(edges), "src STRING, dst STRING"),
    )


def exact_ranks(vertices, edges):
    return {v: float(r) for v, r in rank(set(vertices), edges, stop="fixed", steps=150)[0].items()}


def total_error(found, vertices, edges):
    exact = exact_ranks(vertices, edges)
    got = {r.id: r.rank for r in found.ranks.collect()}
    assert got.keys() == exact.keys()
    return sum(abs(got[v] - exact[v]) for v in exact)


def test_refresh_equals_a_full_ranking_within_its_bound(spark):
    rnd = random.Random(31)
    # Made-up links: one page links to many, one is linked to by many.
    old = [f"p{i}" for i in range(60)]
    edges = {(rnd.choice(old), rnd.choice(old)) for _ in range(150)} | {("p0", v) for v in old[20:]} | {(v, "p1") for v in old[30:]}
    edges = {(a, b) for a, b in edges if a != b}
    before = spark.createDataFrame(list(exact_ranks(old, edges).items()), "id STRING, rank DOUBLE")

    # A page and its links go, another one comes, and one page changes its links.
    new = [*old[:-1], "q"]
    changed = {(a, b) for a, b in edges if old[-1] not in (a, b) and a != "p5"} | {("p5", "q"), ("q", "p7")}
    for previous in (before, None):
        found = refresh_ranks(graph_of(spark, new, changed), previous, max_error=0.01, edges_per_part=3)
        assert total_error(found, new, changed) <= found.error + 1e-12 and found.error <= 0.01


def test_only_changed_rank_moves(spark):
    # Two made-up circles of pages; a link is added in one of them only.
    rings = [[f"{name}{i}" for i in range(20)] for name in "ab"]
    pages = rings[0] + rings[1]
    edges = {(ring[i], ring[i - 1]) for ring in rings for i in range(20)}
    before = spark.createDataFrame(list(exact_ranks(pages, edges).items()), "id STRING, rank DOUBLE")
    assert refresh_ranks(graph_of(spark, pages, edges), before, max_error=1e-6).moved == []
    more = edges | {("a3", "a9")}
    found = refresh_ranks(graph_of(spark, pages, more), before, max_error=0.01)
    assert found.moved[0] == 2 and max(found.moved) <= 20
    assert total_error(found, pages, more) <= 0.01


def test_refresh_of_an_empty_graph(spark):
    empty = Graph(spark.createDataFrame([], "id STRING"), spark.createDataFrame([], "src STRING, dst STRING"))
    assert refresh_ranks(empty).ranks.collect() == []
