import os
import tempfile
import uuid

import pytest

from helpers import rank
from linkweave.streaming import dump_stream, edge_stream
from linkweave.workdir import checkpoint_root


def _folders(spark):
    root = f"{checkpoint_root(spark)}/tests-stream-{uuid.uuid4().hex[:8]}"
    return f"{root}/landing", f"{root}/sink", f"{root}/checkpoint"


# Made-up dump files; one page is in both.
FIRST = "<page><title>A</title><text>[[B]] [[B]] [[A]]</text></page>"
SECOND = "start</page><page>\n<title>B</title>\n<text>[[A]]</text>\n</page>\n<page></page><page><title>A</title><text>[[C]]</text></page>"


def _arrive(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/.{name}", "w") as f:
        f.write(text)
    os.rename(f"{folder}/.{name}", f"{folder}/{name}")


@pytest.mark.parametrize("split_bytes", ["128m", "9"])
def test_dump_stream_equals_batch_and_survives_restart(spark, split_bytes):
    landing, sink, ckpt = _folders(spark)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    _arrive(landing, "a.xml", FIRST)
    dump_stream.start_link_stream(spark, landing, sink, ckpt).awaitTermination()
    _arrive(landing, "b.xml", SECOND)
    # A restart from the same checkpoint processes only the new file.
    dump_stream.start_link_stream(spark, landing, sink, ckpt).awaitTermination()
    rows = sorted((r.file.rsplit("/", 1)[1], *r[1:]) for r in dump_stream.stream_links_result(spark, sink).collect())
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == [
        ("a.xml", 1, 1, "A", "B"), ("a.xml", 1, 2, "A", "B"), ("a.xml", 1, 3, "A", "A"), ("b.xml", 1, 1, "B", "A"), ("b.xml", 3, 1, "A", "C")
    ]

    _, sink2, ckpt2 = _folders(spark)
    dump_stream.start_page_count_stream(spark, landing, sink2, ckpt2).awaitTermination()
    assert dump_stream.stream_page_count_result(spark, sink2).first().n == 2


def test_in_degree_stream_counts_once(spark):
    landing, sink, ckpt = _folders(spark)
    rows = [("A", "B"), ("A", "B"), ("C", "B"), ("B", None), ("B", " B"), ("A", "")]
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, "src STRING, dst STRING").coalesce(1).write.mode("append").parquet(landing)
    edge_stream.start_in_degree_stream(spark, landing, sink, ckpt).awaitTermination()
    edge_stream.start_in_degree_stream(spark, landing, sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in edge_stream.in_degree_result(spark, sink).collect())
    assert got == [("", 1, 1), (" B", 1, 1), ("B", 3, 2)]


def test_rank_refresh_stream_ends_with_the_ranks_of_the_whole_graph(spark):
    landing, sink, ckpt = _folders(spark)
    rows = [("A", "B"), ("B", "C"), ("C", "A"), ("A", None), ("D", "A"), ("D", "B"), ("B", "D"), ("E", None)]
    for part in (rows[:4], rows[4:]):
        spark.createDataFrame(part, "src STRING, dst STRING").coalesce(1).write.mode("append").parquet(landing)
        edge_stream.start_rank_refresh_stream(spark, landing, sink, ckpt).awaitTermination()
    exact, _, _ = rank(set("ABCDE"), {r for r in rows if r[1]}, stop="fixed", steps=200)
    got = {r.id: r.rank for r in edge_stream.rank_refresh_result(spark, sink).collect()}
    assert got == pytest.approx(exact, abs=1e-3)
