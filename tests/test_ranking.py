import random

import pytest
from pyspark.sql import functions as F

from helpers import rank
from linkweave.operators.graph import Graph, graph_from_edge_list
from linkweave.operators.ranking import (
    STATE_SCHEMA,
    RankStore,
    edge_tasks,
    index_graph,
    iterate_ranks,
    next_state,
    resume_run,
)
from linkweave.plans.pipeline import materialize_graph
from linkweave.workdir import new_run_dir


def graph_from(spark, vertices, edges):
    rows = [(v, None) for v in vertices] + list(edges)
    return graph_from_edge_list(spark.createDataFrame(rows, "src STRING, dst STRING"))


STAR = [f"L{i}" for i in range(9)]
TWO_WAY = [f"L{i:02d}" for i in range(11)]

# Small graphs checked by hand: stop rule, expected step count and expected ranks.
CASES = [
    ("cycle", ["A", "B", "C"], [("A", "B"), ("B", "C"), ("C", "A")], "plateau", 2, {"A": 1 / 3, "B": 1 / 3}),
    ("cycle", ["A", "B", "C"], [("A", "B"), ("B", "C"), ("C", "A")], "tolerance", 1, {"C": 1 / 3}),
    ("chain", ["A", "B", "C"], [("A", "B"), ("B", "C")], "plateau", 2, {"A": 0.05, "B": 0.0925, "C": 0.333333333}),
    ("chain", ["A", "B", "C"], [("A", "B"), ("B", "C")], "tolerance", 4, {"C": 0.128625}),
    ("tri", ["A", "B", "C"], [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A")], "plateau", 2,
     {"A": 0.45375, "B": 0.191666667, "C": 0.354583333}),
    ("tri", ["A", "B", "C"], [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A")], "tolerance", 35,
     {"A": 0.387789709, "B": 0.214810630, "C": 0.397399662}),
    ("pair", ["A", "B"], [], "plateau", 1, {"A": 0.075, "B": 0.075}),
    ("pair", ["A", "B"], [], "tolerance", 2, {"A": 0.075}),
    ("star", STAR + ["H"], [(x, "H") for x in STAR], "plateau", 1, {"H": 0.78, "L0": 0.015}),
    ("star", STAR + ["H"], [(x, "H") for x in STAR], "tolerance", 3, {"H": 0.12975, "L0": 0.015}),
    ("twoway", TWO_WAY + ["H"], [(x, "H") for x in TWO_WAY] + [("H", x) for x in TWO_WAY], "plateau", 1,
     {"H": 0.791666667, "L00": 0.018939394}),
    ("twoway", TWO_WAY + ["H"], [(x, "H") for x in TWO_WAY] + [("H", x) for x in TWO_WAY], "tolerance", 113,
     {"H": 0.466216220, "L00": 0.048525798}),
]


@pytest.mark.parametrize("name, vertices, edges, stop, steps, expected", CASES, ids=[f"{c[0]}-{c[3]}" for c in CASES])
def test_hand_checked_graphs(spark, name, vertices, edges, stop, steps, expected):
    run = iterate_ranks(graph_from(spark, vertices, edges), stop=stop)
    ranks = {r.id: r.rank for r in run.ranks.collect()}
    assert run.steps == steps and not run.capped
    for page, value in expected.items():
        assert ranks[page] == pytest.approx(value, abs=1e-9)


def test_plateau_counts_match_brute_force_on_random_graphs(spark):
    rnd = random.Random(7)
    for trial in range(3):
        vertices = [f"p{i}" for i in range(rnd.randint(5, 40))]
        edges = {(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(rnd.randint(0, 120))}
        edges = {(a, b) for a, b in edges if a != b}
        run = iterate_ranks(graph_from(spark, vertices, edges), stop="plateau")
        expected, k, counts = rank(set(vertices), edges)
        assert run.steps == k
        assert [s.converged for s in run.trace] == counts[1:]
        got = {r.id: r.rank for r in run.ranks.collect()}
        assert all(got[v] == pytest.approx(expected[v], abs=1e-12) for v in vertices)
        # Total rank follows (1 - d) + d * (previous total - dangling rank).
        totals = [1.0] + [s.total_rank for s in run.trace]
        dangling = [sum(1 / len(vertices) for v in vertices if not any(a == v for a, _ in edges))] + [
            s.dangling_rank for s in run.trace
        ]
        for i in range(1, len(totals)):
            assert totals[i] == pytest.approx(0.15 + 0.85 * (totals[i - 1] - dangling[i - 1]), abs=1e-12)


def test_cap_is_reported(spark):
    graph = graph_from(spark, TWO_WAY + ["H"], [(x, "H") for x in TWO_WAY] + [("H", x) for x in TWO_WAY])
    run = iterate_ranks(graph, stop="tolerance", max_steps=10)
    assert run.steps == 10 and run.capped


def test_fixed_steps_and_commit_log(spark):
    graph = graph_from(spark, ["A", "B", "C"], [("A", "B"), ("B", "C")])
    run = iterate_ranks(graph, stop="fixed", steps=5)
    assert run.steps == 5 and not run.capped
    log = RankStore(spark, run.run_dir).committed()
    assert sorted(r.step for r in log.collect()) == [0, 1, 2, 3, 4, 5]


def test_resume_equals_uninterrupted_run(spark):
    vertices = [f"p{i}" for i in range(30)]
    rnd = random.Random(3)
    edges = {(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(90)}
    edges = {(a, b) for a, b in edges if a != b}
    graph = graph_from(spark, vertices, edges)
    full = iterate_ranks(graph, stop="fixed", steps=12)
    part = iterate_ranks(graph, stop="fixed", steps=5)
    rest = iterate_ranks(graph, stop="fixed", steps=7, start=part.ranks, start_step=5)
    a = {r.id: r.rank for r in full.ranks.collect()}
    b = {r.id: r.rank for r in rest.ranks.collect()}
    assert rest.steps == 12
    assert all(a[v] == pytest.approx(b[v], abs=1e-15) for v in vertices)


def test_result_does_not_depend_on_partitioning(spark):
    vertices = [f"p{i}" for i in range(50)]
    rnd = random.Random(11)
    edges = [(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(300)]
    rows = [(v, None) for v in vertices] + edges
    df = spark.createDataFrame(rows, "src STRING, dst STRING")
    one = iterate_ranks(graph_from_edge_list(df.coalesce(1)), stop="fixed", steps=6).ranks.collect()
    many = iterate_ranks(graph_from_edge_list(df.repartition(7)), stop="fixed", steps=6).ranks.collect()
    a = {r.id: r.rank for r in one}
    b = {r.id: r.rank for r in many}
    assert all(abs(a[v] - b[v]) <= 1e-12 for v in vertices)


def test_empty_graph(spark):
    empty = spark.createDataFrame([], "id STRING")
    run = iterate_ranks(Graph(empty, spark.createDataFrame([], "src STRING, dst STRING")))
    assert run.n == 0 and run.ranks.count() == 0


def test_hot_sources_give_the_same_ranks(spark):
    vertices = [f"p{i}" for i in range(60)]
    rnd = random.Random(13)
    # Made-up skew: one source links to most pages, a few others to many.
    edges = {("p0", v) for v in vertices[1:]} | {(f"p{i}", rnd.choice(vertices)) for i in range(1, 60) for _ in range(3)}
    edges = {(a, b) for a, b in edges if a != b}
    graph = graph_from(spark, vertices, edges)
    plain = iterate_ranks(graph, stop="fixed", steps=7, edges_per_part=10**9)
    spread = iterate_ranks(graph, stop="fixed", steps=7, edges_per_part=2)
    a = {r.id: r.rank for r in plain.ranks.collect()}
    b = {r.id: r.rank for r in spread.ranks.collect()}
    expected, _, _ = rank(set(vertices), edges, stop="fixed", steps=7)
    assert all(abs(a[v] - b[v]) <= 1e-15 and abs(a[v] - expected[v]) <= 1e-12 for v in vertices)
    assert [s.converged for s in plain.trace] == [s.converged for s in spread.trace]


def test_run_that_broke_off_resumes_in_its_folder(spark):
    rnd = random.Random(17)
    vertices = [f"p{i}" for i in range(40)]
    edges = {(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(160)}
    graph = graph_from(spark, vertices, {(a, b) for a, b in edges if a != b})
    whole = iterate_ranks(graph, stop="fixed", steps=6)
    broken = iterate_ranks(graph, stop="fixed", steps=3)
    # A step that was being written when the run broke off: ranks without a log entry.
    RankStore(spark, broken.run_dir).write_state(4, spark.createDataFrame([(0, 0.5, 1)], STATE_SCHEMA))
    resumed = iterate_ranks(graph, stop="fixed", steps=6, run_dir=broken.run_dir, resume=True)
    want = {r.id: r.rank for r in whole.ranks.collect()}
    got = {r.id: r.rank for r in resumed.ranks.collect()}
    assert resumed.steps == 6 and got.keys() == want.keys()
    assert all(abs(got[v] - want[v]) <= 1e-12 for v in vertices)


def test_relative_stop_stays_within_two_percent_of_converged_ranks(spark):
    rnd = random.Random(21)
    vertices = [f"p{i}" for i in range(80)]
    # Made-up skewed links: a popular page, a chain and random links.
    edges = {(v, "p0") for v in vertices[1::2]} | {(vertices[i], vertices[i + 1]) for i in range(79)}
    edges |= {(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(150)}
    edges = {(a, b) for a, b in edges if a != b}
    graph = graph_from(spark, vertices, edges)
    cheap = iterate_ranks(graph, stop="relative", relative_tolerance=1e-3)
    exact, k, _ = rank(set(vertices), edges, stop="tolerance")
    got = {r.id: r.rank for r in cheap.ranks.collect()}
    assert cheap.steps < k
    assert all(abs(got[v] - exact[v]) <= 0.02 * exact[v] for v in vertices)


def test_relative_stop_takes_no_more_steps_than_tolerance(spark):
    graph = graph_from(spark, ["A", "B", "C"], [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A")])
    # Ranks of many pages are small beside epsilon; here a large epsilon stands for that.
    exact, cheap = (iterate_ranks(graph, stop=stop, epsilon=0.01, relative_tolerance=1e-4) for stop in ("tolerance", "relative"))
    assert cheap.steps == exact.steps
    assert {r.id: r.rank for r in cheap.ranks.collect()} == pytest.approx({r.id: r.rank for r in exact.ranks.collect()})


def test_topic_ranking_starts_from_the_topic(spark):
    graph = graph_from(spark, ["A", "B", "C", "D"], [("A", "B"), ("B", "C"), ("D", "A")])
    run = iterate_ranks(graph, stop="tolerance", topic=["A", "missing"])
    got = {r.id: r.rank for r in run.ranks.collect()}
    assert got == pytest.approx({"A": 0.15, "B": 0.1275, "C": 0.108375, "D": 0.0})
    assert iterate_ranks(graph, stop="tolerance", topic=["missing"]).ranks.count() == 0


def test_run_folder_alone_finishes_a_run(spark):
    graph = graph_from(spark, ["A", "B", "C"], [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A")])
    whole = iterate_ranks(graph, stop="tolerance")
    broken = iterate_ranks(graph, stop="tolerance", max_steps=3)
    store = RankStore(spark, broken.run_dir)
    store.write_state(4, store.read(3).limit(1))  # partly saved and not logged
    want = {r.id: r.rank for r in whole.ranks.collect()}
    # The second time there is nothing left to do.
    for _ in range(2):
        resumed = resume_run(spark, broken.run_dir, stop="tolerance")
        assert resumed.steps == whole.steps and not resumed.capped
        assert {r.id: r.rank for r in resumed.ranks.collect()} == pytest.approx(want)


def test_edges_are_added_up_by_few_large_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    assert edge_tasks(spark, 10) == cores and edge_tasks(spark, 20_000_000 * cores) == 3 * cores
    changed = {"spark.sql.shuffle.partitions": "37", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        graph = graph_from(spark, TWO_WAY + ["H"], [(x, "H") for x in TWO_WAY] + [("H", x) for x in TWO_WAY])
        indexed = index_graph(graph, new_run_dir(spark, "few-tasks"), 50_000, saved=False)
        pages = indexed.out_degrees.selectExpr("src AS id", "1D AS rank", "out_degree")
        shares = indexed.shares(pages)
        assert shares.count() == 22 and shares.rdd.getNumPartitions() == cores
        indexed.wedges.unpersist()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_edges_are_numbered_without_looking_for_pages_twice(spark):
    rows = [("a", "b"), ("a", "b"), ("a", "missing"), ("a", "a"), ("b", "a"), ("b", None), ("c", None)]
    graph = graph_from_edge_list(spark.createDataFrame(rows, "src STRING, dst STRING"))
    unread = Graph(graph.vertices, graph.edges.where(F.raise_error(F.lit("read the cleaned edges")).isNull()), graph.links)
    indexed = index_graph(unread, new_run_dir(spark, "numbered"), 50_000, saved=False)
    title = {r.vid: r.id for r in indexed.ids.collect()}
    assert sorted((title[r.src], title[r.dst]) for r in indexed.wedges.collect()) == [("a", "b"), ("b", "a")]
    indexed.wedges.unpersist()


def test_repeated_links_are_dropped_after_numbering(spark):
    graph = graph_from(spark, ["a", "b"], [("a", "b")])
    links = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", "missing")], "src STRING, dst STRING")
    indexed = index_graph(Graph(graph.vertices, graph.edges, links), new_run_dir(spark, "repeats"), 50_000, saved=False)
    assert indexed.wedges.count() == 1 and [r.out_degree for r in indexed.out_degrees.collect()] == [1]
    indexed.wedges.unpersist()


def test_targets_of_a_saved_graph_are_not_looked_up_again(spark):
    rows = [("a", "b"), ("a", "b"), ("a", "missing"), ("b", "a"), ("c", None)]
    graph = graph_from_edge_list(spark.createDataFrame(rows, "src STRING, dst STRING"))
    saved = materialize_graph(graph, new_run_dir(spark, "saved-graph"))
    unread = saved.edges.withColumn("dst", F.raise_error(F.lit("read the titles of targets")).cast("string"))
    indexed = index_graph(Graph(saved.vertices, unread), new_run_dir(spark, "numbered"), 50_000, saved=False)
    title = {r.vid: r.id for r in indexed.ids.collect()}
    assert sorted((title[r.src], title[r.dst]) for r in indexed.wedges.collect()) == [("a", "b"), ("b", "a")]
    indexed.wedges.unpersist()


def test_a_step_sums_shares_only(spark):
    graph = graph_from(spark, ["a", "b", "c"], [("a", "b"), ("c", "b")])
    indexed = index_graph(graph, new_run_dir(spark, "step"), 50_000, saved=False)
    state = indexed.ids.join(indexed.out_degrees, F.col("vid") == F.col("src"), "left").select(
        F.col("vid").alias("id"), F.lit(0.25).alias("rank"), F.coalesce("out_degree", F.lit(0)).alias("out_degree")
    )
    after = next_state(state, indexed, F.lit(0.05), 0.8)
    assert sorted(r.rank for r in after.collect()) == pytest.approx([0.05, 0.05, 0.45])
    # The pages' own rows join the sums and are not summed with them.
    assert "Union" not in after._jdf.queryExecution().optimizedPlan().toString()
    indexed.wedges.unpersist()
