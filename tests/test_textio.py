import uuid

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from linkweave.sources import textio
from linkweave.workdir import checkpoint_root


def scratch(spark, name):
    return f"{checkpoint_root(spark)}/tests-{name}-{uuid.uuid4().hex[:8]}"


def test_edge_list_round_trip(spark):
    rows = [("A", None), ("A", "B"), ("A", ""), ("Ü x", "&amp;"), ("A", "B")]
    df = spark.createDataFrame(rows, "src STRING, dst STRING")
    path = scratch(spark, "edges")
    textio.write_edge_list(df, path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == sorted(["A", "A\tB\t", "A\t\t", "Ü x\t&amp;\t", "A\tB\t"])
    back = sorted(textio.read_edge_list(spark, path).collect(), key=lambda r: (r.src, r.dst or ""))
    assert [(r.src, r.dst) for r in back] == sorted([("A", None), ("A", "B"), ("A", None), ("Ü x", "&amp;"), ("A", "B")], key=lambda r: (r[0], r[1] or ""))


def test_carriage_returns_stay_inside_their_row(spark):
    path = scratch(spark, "returns")
    textio.write_edge_list(spark.createDataFrame([("a\rb", "c\r"), ("d", None)], "src STRING, dst STRING"), path)
    assert {tuple(r) for r in textio.read_edge_list(spark, path).collect()} == {("a\rb", "c\r"), ("d", None)}
    textio.write_adjacency(spark.createDataFrame([("a\rb", ["c\r"])], "id STRING, outlinks ARRAY<STRING>"), path)
    assert [tuple(r) for r in textio.read_adjacency(spark, path).collect()] == [("a\rb", ["c\r"])]
    state = spark.createDataFrame([(0, "a\rb", 0.5, ["c\r"])], "step INT, id STRING, rank DOUBLE, outlinks ARRAY<STRING>")
    textio.write_rank_states(state, path)
    assert [tuple(r) for r in textio.read_rank_states(spark, path).collect()] == [(0, "a\rb", 0.5, ["c\r"])]


def test_adjacency_round_trip(spark):
    rows = [("A", ["C", "B", "", "C"]), ("B", None), ("C", [])]
    df = spark.createDataFrame(rows, "id STRING, outlinks ARRAY<STRING>")
    path = scratch(spark, "adjacency")
    textio.write_adjacency(df, path)
    back = {r.id: r.outlinks for r in textio.read_adjacency(spark, path).collect()}
    assert back == {"A": ["C", "B", "", "C"], "B": [], "C": []}


def test_rank_states_round_trip_exactly(spark):
    values = [1.5e-4, 0.1 + 0.2, 1 / 3, 12345678.9, 5e-324, 0.0125]
    rows = [(i % 2, f"p{i}", v, ["x", "y"] if i % 3 else []) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "step INT, id STRING, rank DOUBLE, outlinks ARRAY<STRING>")
    path = scratch(spark, "states")
    textio.write_rank_states(df, path)
    back = sorted(tuple(r) for r in textio.read_rank_states(spark, path).collect())
    assert back == sorted((s, i, v, o) for s, i, v, o in rows)


def test_number_format(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1.5e-4,), (0.0125,), (1e7,), (0.001,)], "x DOUBLE")
    assert [r.s for r in df.select(textio.number_text(F.col("x")).alias("s")).collect()] == [
        "1.5E-4", "0.0125", "1.0E7", "0.001"
    ]


@pytest.mark.parametrize("bad", ["A\tB", "A\nB"])
def test_separator_in_value_fails_the_write(spark, bad):
    df = spark.createDataFrame([(bad, None)], "src STRING, dst STRING")
    with pytest.raises((PySparkException, Py4JJavaError)):
        textio.write_edge_list(df, scratch(spark, "bad"))


def test_count_file(spark):
    path = scratch(spark, "count")
    textio.write_count_file(spark.createDataFrame([(0,)], "n BIGINT"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["N=0"]
