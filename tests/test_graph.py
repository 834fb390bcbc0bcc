from conftest import lines_of
from helpers import frame, graph_of
from linkweave.operators import graph as G
from linkweave.operators.pages import page_targets
from linkweave.operators.profile import dump_summary
from linkweave.operators.report import category_ranking, update_impact
from linkweave.sources.dump import scan_records

# A small made-up dump with repeated, labelled, self and red links, merged titles,
# entities and a last page cut off in mid-page.
SMALL_DUMP = """<mediawiki>
<siteinfo><title>Not a page</title></siteinfo>
<page><title>Alpha</title><text xml:space="preserve">[[Beta Page]] [[Beta_Page|again]] [[Alpha]] [[Nowhere]] [[R&amp;D]]</text></page>
<page><title>Beta Page</title><comment>[[Lonely]]</comment><text>[[File:x.png|see [[Alpha]]]] [[alpha]] [[Alpha#History]]</text></page>
<page><title>R&amp;D</title><text>[[&quot;Q&quot;]] [[ Alpha]] [[]]</text><text>[[Lonely]]</text></page>
<page><title>&quot;Q&quot;</title><text>[[Nowhere]]</text></page>
<page><title>Lonely</title><text xml:space="preserve" /></page>
<page><title>Old Name</title><text>#REDIRECT [[Alpha]]</text></page>
<page><title>Old_Name</title><text>[[Beta Page]]</text></page>
<page><title>Cut Off</title><text>[[Alpha]]"""


def dump_graph(spark, text, chunk_lines=3):
    records = scan_records(lines_of(spark, {"f.xml": text}), chunk_lines)
    pages = page_targets(records)
    return records, pages, G.graph_from_pages(pages)


def test_small_dump_graph(spark):
    records, pages, graph = dump_graph(spark, SMALL_DUMP)
    assert records.count() == 7
    edges = {(r.src, r.dst) for r in graph.edges.collect()}
    assert edges == {
        ("Alpha", "Beta_Page"), ("Alpha", "R&D"), ("Beta_Page", "Alpha"),
        ("Old_Name", "Alpha"), ("Old_Name", "Beta_Page"), ('R&D', '"Q"'),
    }
    adjacency = {r.id: r.outlinks for r in graph.adjacency().collect()}
    assert adjacency == {
        '"Q"': [], "Alpha": ["Beta_Page", "R&D"], "Beta_Page": ["Alpha"], "Lonely": [],
        "Old_Name": ["Alpha", "Beta_Page"], "R&D": ['"Q"'],
    }
    summary = dump_summary(records, pages, graph).first().asDict()
    assert summary["pages"] == 6 and summary["link_occurrences"] == 15
    assert summary["red_links"] == 7 and summary["self_links"] == 1 and summary["edges"] == 6


def test_graph_matches_brute_force(spark):
    _, _, graph = dump_graph(spark, SMALL_DUMP, 1)
    vertices, edges = graph_of([x for _, _, x in frame(SMALL_DUMP)])
    assert {r.id for r in graph.vertices.collect()} == vertices
    assert {(r.src, r.dst) for r in graph.edges.collect()} == edges


def test_record_without_title_and_hash_title(spark):
    text = "<page><text>[[A]]</text></page>\n<page><title>#</title><text>[[A]] [[Zed]]</text></page>\n<page><title>A</title></page>"
    _, _, graph = dump_graph(spark, text)
    assert {r.id for r in graph.vertices.collect()} == {"#", "A"}
    assert {(r.src, r.dst) for r in graph.edges.collect()} == {("#", "A")}


def test_edge_list_cleaning_keeps_declared_pages(spark):
    # Made-up edge rows with repeats, self links, padded, cased and empty targets.
    rows = [("A", None), ("A", "B"), ("A", "B"), ("A", "A"), ("A", " B"), ("A", "b"), ("A", ""),
            ("B", None), ("B", "C"), ("C", "A"), ("D", None)]
    edges = spark.createDataFrame(rows, "src STRING, dst STRING")
    graph = G.graph_from_edge_list(edges)
    assert sorted((r.id, r.dst) for r in graph.rows().collect()) == [
        ("A", "B"), ("B", "C"), ("C", "A"), ("D", None)
    ]
    assert G.drop_self_links(edges).count() == 7
    assert G.drop_red_links(edges.where("dst IS NOT NULL"), graph.vertices).count() == 5
    assert sorted(r.a + r.b for r in G.reciprocal_pairs(graph).collect()) == []
    adj = {r.id: r.outlinks for r in G.edges_to_adjacency(edges).collect()}
    assert adj["A"] == [" B", "A", "B", "B", "b"] and adj["D"] == []


def test_adjacency_graph_merges_repeated_ids(spark):
    rows = [("A", ["B", "B", "A", "", "X"]), ("A", ["C"]), ("B", None), ("C", [])]
    graph = G.graph_from_adjacency(spark.createDataFrame(rows, "id STRING, outlinks ARRAY<STRING>"))
    assert graph.vertices.count() == 3
    assert sorted((r.src, r.dst) for r in graph.edges.collect()) == [("A", "B"), ("A", "C")]


def test_incremental_refresh_replaces_links_of_refreshed_pages(spark):
    from linkweave.plans.dump_jobs import incremental_dump_refresh

    schema = "src STRING, targets ARRAY<STRING>"
    base = spark.createDataFrame([("A", ["B", "C"]), ("B", ["A"]), ("C", ["A", "D"])], schema)
    newer = spark.createDataFrame([("1", "A", ["D"]), ("1", "D", ["B"]), ("1", "A", ["C"])], f"file STRING, {schema}")
    graph = incremental_dump_refresh(base, newer)
    assert sorted((r.src, r.dst) for r in graph.edges.collect()) == [
        ("A", "C"), ("A", "D"), ("B", "A"), ("C", "A"), ("C", "D"), ("D", "B"),
    ]
    assert graph.vertices.count() == 4


def test_newer_exports_replace_the_links_of_their_pages(spark):
    from linkweave.plans.dump_jobs import incremental_dump_refresh

    base = spark.createDataFrame([("A", ["B", "N"]), ("B", ["A"]), ("C", ["A"])], "src STRING, targets ARRAY<STRING>")
    newer = spark.createDataFrame(
        [("1", "B", ["A"]), ("2", "B", ["C"]), ("2", "B", ["N", "X"]), ("1", "N", [])],
        "file STRING, src STRING, targets ARRAY<STRING>",
    )
    graph = incremental_dump_refresh(base, newer)
    assert {r.id for r in graph.vertices.collect()} == {"A", "B", "C", "N"}
    edges = {(r.src, r.dst) for r in graph.edges.collect()}
    assert edges == {("A", "B"), ("A", "N"), ("B", "C"), ("B", "N"), ("C", "A")}


def test_update_impact_counts_new_and_lost_links(spark):
    old = G.graph_from_edge_list(spark.createDataFrame([("A", "B"), ("B", "C"), ("C", None)], "src STRING, dst STRING"))
    new = G.graph_from_edge_list(
        spark.createDataFrame([("A", "C"), ("B", "C"), ("C", "D"), ("D", None)], "src STRING, dst STRING")
    )
    ranks = "id STRING, rank DOUBLE"
    before = spark.createDataFrame([("A", 0.1), ("B", 0.2), ("C", 0.3)], ranks)
    after = spark.createDataFrame([("A", 0.1), ("B", 0.1), ("C", 0.4), ("D", 0.2)], ranks)
    rows = {tuple(r) for r in update_impact(old, new, before, after).collect()}
    assert rows == {("A", 0.1, 0.1, 0, 0), ("B", 0.2, 0.1, 0, 1), ("C", 0.3, 0.4, 1, 0), ("D", None, 0.2, 1, 0)}


def test_category_members_stand_by_rank_then_id(spark):
    pages = spark.createDataFrame(
        [("A", ["Category:X", "Category:X", "category:X"]), ("B", ["Category:X", "Category:Y"]), ("B", ["Category:X"]),
         ("C", [":Category:X"]), ("Category:X", ["Category:X"])],
        "src STRING, targets ARRAY<STRING>",
    )
    ranks = spark.createDataFrame([("A", 0.2), ("B", 0.2), ("C", 0.9), ("Category:X", 0.5)], "id STRING, rank DOUBLE")
    assert {tuple(r) for r in category_ranking(pages, ranks).collect()} == {
        ("Category:X", "Category:X", 0.5, 3, 1), ("Category:X", "A", 0.2, 3, 2), ("Category:X", "B", 0.2, 3, 3),
        ("Category:Y", "B", 0.2, 1, 1),
    }
