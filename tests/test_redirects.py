"""Redirects followed and merged, against walking them one by one. All pages are made up."""

import random

from linkweave.functions.markup import redirect_title
from linkweave.operators.graph import Graph
from linkweave.operators.redirects import follow_redirects, merge_redirects, page_redirects


def walk(redirects, page):
    seen = set()
    while page in redirects:
        if page in seen:
            return None
        seen.add(page)
        page = redirects[page]
    return page


def test_chains_and_circles_of_any_length(spark):
    redirects = {f"c{i}": f"c{i + 1}" for i in range(37)} | {f"r{i}": f"r{(i + 1) % 13}" for i in range(13)}
    redirects |= {"self": "self", "into": "r4", "a": "b", "b": "a", "x": "end"} | {f"s{i}": "x" for i in range(20)}
    df = spark.createDataFrame(list(redirects.items()), "src STRING, target STRING")
    expected = {p: walk(redirects, p) for p in redirects}
    assert {r.src: r.end for r in follow_redirects(df).collect()} == {p: e for p, e in expected.items() if e}
    assert follow_redirects(df.where("src = 'self'")).collect() == []
    assert follow_redirects(df.limit(0)).collect() == []


def test_merged_graph_matches_plain_python(spark):
    rnd = random.Random(2)
    pages = [f"p{i}" for i in range(60)]
    edges = {(a, b) for a, b in ((rnd.choice(pages), rnd.choice(pages)) for _ in range(300)) if a != b}
    redirects = {p: rnd.choice([*pages, "missing"]) for p in rnd.sample(pages, 30)}
    merged = {p: walk(redirects, p) for p in redirects if walk(redirects, p) in pages}
    expected = {(a, merged.get(b, b)) for a, b in edges if a not in merged}
    graph = Graph(spark.createDataFrame([(p,) for p in pages], "id STRING"), spark.createDataFrame(list(edges), "src STRING, dst STRING"))
    out, found = merge_redirects(graph, spark.createDataFrame(list(redirects.items()), "src STRING, target STRING"))
    assert {tuple(r) for r in found.collect()} == set(merged.items())
    assert {r.id for r in out.vertices.collect()} == set(pages) - merged.keys()
    assert sorted(map(tuple, out.edges.collect())) == sorted((a, b) for a, b in expected if a != b)


def test_a_page_is_a_redirect_only_if_all_its_records_are(spark):
    rows = [("a", "z"), ("a", "y"), ("b", "z"), ("b", None), ("c", None)]
    found = page_redirects(spark.createDataFrame(rows, "src STRING, redirect STRING"))
    assert [tuple(r) for r in found.collect()] == [("a", "y")]


def test_redirect_title(spark):
    cases = {'<redirect title="A &amp; B" /><redirect title="C"': "A &amp; B", "<redirect />": None, '<redirect title="': None, "": None}
    df = spark.createDataFrame([(x,) for x in cases], "xml STRING")
    assert {r.xml: r.found for r in df.select("xml", redirect_title(df.xml).alias("found")).collect()} == cases
