import random

from linkweave.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(5)
    # Made-up skewed targets: one page on a tenth of the rows, a few near 1%.
    rows = [("s", "Hot")] * 5000 + [("s", f"T{i}") for i in range(5) for _ in range(520)]
    rows += [("s", f"Mid{i}") for i in range(3) for _ in range(430)]
    rows += [("s", f"x{rnd.randint(0, 20000)}") for _ in range(40000)]
    df = spark.createDataFrame(rows, "src STRING, dst STRING").repartition(6)
    m = len(rows)
    exact = {}
    for _, d in rows:
        exact[d] = exact.get(d, 0) + 1
    got = {r.dst: r.link_rows for r in heavy_hitters(df).collect()}
    for d, c in exact.items():
        if c >= 0.01 * m:
            assert d in got
        if c < 0.009 * m:
            assert d not in got
    for d, est in got.items():
        assert abs(est - exact[d]) <= 0.001 * m


def test_quantiles_within_rank_error(spark):
    values = [i % 37 for i in range(5000)] + [1000] * 3
    df = spark.createDataFrame([(v,) for v in values], "in_degree BIGINT")
    n = len(values)
    for r in approx_quantiles(df, "in_degree").collect():
        at_most = sum(1 for v in values if v <= r.in_degree)
        below = sum(1 for v in values if v < r.in_degree)
        assert at_most >= (r.q - 0.01) * n and below <= (r.q + 0.01) * n


def test_distinct_estimate(spark):
    df = spark.createDataFrame([(f"t{i % 7000}",) for i in range(30000)], "dst STRING")
    est = approx_distinct(df, "dst").first().n_targets
    assert abs(est - 7000) <= 0.05 * 7000
