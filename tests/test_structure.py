"""Components, regions and hub scores of small random graphs against plain Python."""

import random
import re
from pathlib import Path

import numpy as np
import pytest

from linkweave.operators import structure
from linkweave.operators.graph import Graph
from linkweave.operators.hubs import hubs_and_authorities
from linkweave.operators.structure import bow_tie, strong_components


def table(spark, pages, edges):
    return Graph(spark.createDataFrame([(p,) for p in pages], "id STRING"), spark.createDataFrame(sorted(edges), "src STRING, dst STRING"))


def reached(edges, start):
    seen, todo = {start}, [start]
    while todo:
        new = {b for a, b in edges if a == todo[-1]} - seen
        todo.pop()
        seen |= new
        todo += new
    return seen


def expected_regions(pages, edges):
    after = {p: reached(edges, p) for p in pages}
    component = {p: min(q for q in after[p] if p in after[q]) for p in pages}
    size = {c: list(component.values()).count(c) for c in component.values()}
    core = min(size, key=lambda c: (-size[c], c))
    region = {
        p: "core" if component[p] == core else "in" if core in after[p] else "out" if p in after[core] else "other" for p in pages
    }
    return {(p, component[p], size[component[p]], region[p]) for p in pages}


@pytest.mark.parametrize("seed, links", [(1, 24), (2, 36)])
def test_regions_match_plain_python(spark, seed, links):
    rnd = random.Random(seed)
    pages = [f"p{i}" for i in range(24)]
    edges = {(a, b) for a, b in ((rnd.choice(pages), rnd.choice(pages)) for _ in range(links)) if a != b}
    assert {tuple(r) for r in bow_tie(table(spark, pages, edges)).collect()} == expected_regions(pages, edges)


def test_groups_that_lead_to_each_other_are_found_in_one_round(spark, monkeypatch):
    groups = [[f"{name}{i}" for i in range(size)] for name, size in (("a", 2), ("b", 4), ("c", 6))]
    edges = {(p, q) for group in groups for p in group for q in group if p != q} | {("a0", "b0"), ("b0", "c0")}
    spread = []
    monkeypatch.setattr(structure, "spread_labels", lambda *args, by=structure.spread_labels: spread.append(args) or by(*args))
    found = {tuple(r) for r in strong_components(table(spark, sum(groups, []), edges)).collect()}
    assert found == {(p, group[0]) for group in groups for p in group}
    assert len(spread) == 2  # once along the links and once back


def test_graphs_without_links(spark):
    assert [tuple(r) for r in bow_tie(table(spark, ["a"], [])).collect()] == [("a", "a", 1, "core")]
    assert bow_tie(table(spark, [], [])).collect() == []
    assert [tuple(r) for r in hubs_and_authorities(table(spark, ["a"], [])).collect()] == [("a", 0.0, 0.0)]


def test_hub_scores_match_matrix_products(spark):
    rnd = random.Random(3)
    pages = [f"p{i}" for i in range(12)]
    edges = {(a, b) for a, b in ((rnd.choice(pages[:9]), rnd.choice(pages[2:])) for _ in range(50)) if a != b}
    links = np.array([[(a, b) in edges for b in pages] for a in pages], float)
    hub, last = np.ones(12), None
    while True:
        authority = links.T @ hub
        authority /= np.linalg.norm(authority)
        new = links @ authority
        new /= np.linalg.norm(new)
        if last is not None and max(abs(authority - last).max(), abs(new - hub).max()) <= 1e-8:
            break
        hub, last = new, authority
    found = {r.id: (r.authority, r.hub) for r in hubs_and_authorities(table(spark, pages, edges)).collect()}
    assert [found[p][0] for p in pages] == pytest.approx(authority.tolist(), abs=1e-9)
    assert [found[p][1] for p in pages] == pytest.approx(new.tolist(), abs=1e-9)


def test_hub_scores_do_not_depend_on_how_edges_are_spread(spark):
    rnd = random.Random(4)
    pages = [f"p{i}" for i in range(12)]
    edges = {(a, b) for a, b in ((rnd.choice(pages), rnd.choice(pages[:4])) for _ in range(60)) if a != b}
    whole, spread = (hubs_and_authorities(table(spark, pages, edges), max_steps=4, edges_per_part=n).collect() for n in (1000, 2))
    found = {r.id: (r.authority, r.hub) for r in spread}
    assert found == {r.id: pytest.approx((r.authority, r.hub), abs=1e-12) for r in whole}
