from pyspark.sql import functions as F

from linkweave.operators.report import order_by_rank, rank_report, rank_threshold, top_k, with_positions


def test_inclusive_bound_and_tie_order(spark):
    ranks = spark.createDataFrame([("B", 0.5), ("A", 0.5), ("C", 0.4999)], "id STRING, rank DOUBLE")
    rows = rank_report(ranks, 10).orderBy("position").collect()
    assert [(r.id, r.position) for r in rows] == [("A", 1), ("B", 2)]
    assert rank_threshold(ranks, 5).count() == 0
    assert rank_threshold(ranks, 0).count() == 0


def test_positions_over_many_partitions(spark):
    data = [(f"id{i % 97:03d}-{i}", float(i % 13)) for i in range(2000)]
    df = spark.createDataFrame(data, "id STRING, rank DOUBLE").repartition(9)
    got = [(r.id, r.position) for r in order_by_rank(df).orderBy("position").collect()]
    expected = sorted(data, key=lambda r: (-r[1], r[0].encode()))
    assert [i for i, _ in got] == [i for i, _ in expected]
    assert [p for _, p in got] == list(range(1, 2001))


def test_top_k(spark):
    df = spark.createDataFrame([(str(i), i % 5) for i in range(50)], "id STRING, d BIGINT")
    rows = top_k(df, 7, [F.desc("d"), F.asc("id")]).orderBy("position").collect()
    assert [r.id for r in rows] == ["14", "19", "24", "29", "34", "39", "4"]
    assert [r.position for r in rows] == list(range(1, 8))


def test_with_positions_on_custom_order(spark):
    df = spark.createDataFrame([("x", 3), ("y", 1), ("z", 2)], "id STRING, o BIGINT")
    rows = with_positions(df, [F.col("o")], "line_no").orderBy("line_no").collect()
    assert [(r.id, r.line_no) for r in rows] == [("y", 1), ("z", 2), ("x", 3)]
