"""Operators on saved ranking states, with results worked out by hand."""

import pytest

from linkweave.operators.checkpoints import converged_counts
from linkweave.operators.graph import Graph
from linkweave.operators.ranking import rank_contributions, rank_step, weighted_edges
from linkweave.plans.state_jobs import export_results
from linkweave.workdir import new_run_dir

STATE = "step INT, id STRING, rank DOUBLE, outlinks ARRAY<STRING>"


def small_graph(spark):
    """A links to B and C, B to C; C and D link to nothing."""
    return Graph(
        spark.createDataFrame([(v,) for v in "ABCD"], "id STRING"),
        spark.createDataFrame([("A", "B"), ("A", "C"), ("B", "C")], "src STRING, dst STRING"),
    )


def test_shares_and_step(spark):
    ranks = spark.createDataFrame([("A", 0.4), ("B", 0.2), ("C", 0.3), ("D", 0.1)], "id STRING, rank DOUBLE")
    edges = weighted_edges(small_graph(spark))
    shares = {(r.src, r.dst): r.share for r in rank_contributions(ranks, edges).collect()}
    assert shares == {("A", "B"): 0.2, ("A", "C"): 0.2, ("B", "C"): 0.2}
    # 0.15 / 4 = 0.0375 for everyone, and 0.85 of what comes in.
    after = {r.id: r.rank for r in rank_step(ranks, edges, 4).collect()}
    assert after == pytest.approx({"A": 0.0375, "B": 0.2075, "C": 0.3775, "D": 0.0375})


def test_converged_counts(spark):
    state = [
        (0, "A", 0.5, ["B"]), (0, "B", 0.5, []), (0, "B", 0.5, []),
        (1, "A", 0.5, ["B"]), (1, "B", 0.5, []),  # A stays; B has no links, so it is compared with 0
        (2, "A", 0.5 + 1e-8, ["B", "A"]), (2, "B", 1e-9, []),
        (3, "A", 0.5, ["B"]),  # not committed
    ]
    log = spark.createDataFrame([(0,), (1,), (2,), (4,)], "step INT")
    found = converged_counts(spark.createDataFrame(state, STATE), log, epsilon=1.1e-8)
    assert sorted(map(tuple, found.collect())) == [(0, 0), (1, 1), (2, 2), (4, 0)]


@pytest.mark.parametrize("end", ["", "/"])
def test_exported_lines(spark, end):
    pages = [("Hub", 0.7, []), ("b", 0.0005, ["Hub", "a é", "b", "none", ""]), ("a é", 0.7, ["Hub", "Hub"])]
    pages += [(f"p{i}", 0.01, None) for i in range(7)]
    state = [(1, *p) for p in pages] + [(1, *pages[0]), (2, "later", 1.0, ["Hub"])]
    out = export_results(spark.createDataFrame(state, STATE), spark.createDataFrame([(0,), (1,)], "step INT"), new_run_dir(spark, "export") + end)
    found = {}
    for r in out.orderBy("file", "line_no").collect():
        found.setdefault(r.file, []).append((r.line_no, r.line))
    adjacency = ["Hub", "a é\tHub", "b\tHub\ta é", *[f"p{i}" for i in range(7)]]
    assert found == {
        "adjacency": list(enumerate(adjacency, 1)),
        "count": [(1, "N=10")],
        "ranking": [(1, "Hub\t0.7"), (2, "a é\t0.7")],
    }


def test_export_fails_on_a_newline(spark):
    state = spark.createDataFrame([(0, "a\nb", 1.0, [])], STATE)
    with pytest.raises(Exception, match="tab or newline"):
        export_results(state, spark.createDataFrame([(0,)], "step INT"), new_run_dir(spark, "export"))
