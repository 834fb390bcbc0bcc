"""Raw dump files, read in parts of any size, and the whole program over them. All dumps are made up."""

import glob
import gzip
import os
import random
import tempfile

import pytest

from conftest import lines_of
from helpers import frame, graph_of, rank
from linkweave.plans.pipeline import published_pages, rank_dump, rank_dump_files
from linkweave.sources.files import scan_record_files, with_ordinals
from linkweave.sources.textio import result_paths
from linkweave.workdir import new_run_dir

ODD_FILES = {
    "a.xml": "<mediawiki>\n<page><title>Ä</title>\r\n</page> text </page>\n<page>\n<page><title>B</title></page></mediawiki>",
    "b.xml": "rest of a page</page><page><title>C</title></page><page><title>D</title></page>",
    "c.xml": "<page></page><page><title>Cut off</title>",
    "d.xml": "no page at all </page>\n",
    "e.xml": "",
    "f.xml": "<page id='1'><<page>é</page>" + "<pag" * 50 + "<page>" + "</pag" * 50 + "</page>",
}


def write_files(files):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in files.items():
        data = text.encode()
        with open(os.path.join(folder, name), "wb") as f:
            f.write(gzip.compress(data) if name.endswith(".gz") else data)
    return folder


@pytest.fixture(params=[None, 7, 64])
def split_bytes(spark, request):
    """Tasks read parts of files of this size."""
    if request.param:
        spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_do_not_depend_on_how_files_are_split(spark, split_bytes):
    files = ODD_FILES | {"g.xml.gz": ODD_FILES["a.xml"]}
    found = with_ordinals(scan_record_files(spark, write_files(files))).collect()
    expected = {(name, o, xml) for name, text in files.items() for o, _, xml in frame(text)}
    assert sorted((r.file.rsplit("/", 1)[1], r.ordinal, r.xml) for r in found) == sorted(expected)


def made_up_dump(pages=40):
    """Pages that mostly link to the first two, so that these reach five times the mean rank."""
    rnd = random.Random(5)
    names = ["Hub", "Hub 2", *[f"Page {i} &amp; é" for i in range(pages)]]
    texts = []
    for i, name in enumerate(names):
        targets = [rnd.choice(names) for _ in range(rnd.randint(0, 2))] + ["Hub", "Missing", *["Hub_2"][: i % 5]]
        texts.append(f"<page>\n<title>{name}</title>\n<text>{' '.join(f'[[{t}|x]]' for t in targets)}</text>\n</page>\n")
    half = len(texts) // 2
    return {"1.xml": "<mediawiki>\n" + "".join(texts[:half]), "2.xml": "".join(texts[half:]) + "<page><title>Cut"}


def lines(folder):
    """The lines of all part files in the order of their names."""
    parts = sorted(glob.glob(f"{folder.removeprefix('file:')}/part-*"))
    return [line for part in parts for line in open(part, newline="\n").read().splitlines()]


@pytest.mark.parametrize("end", ["", "/"])
def test_published_files_of_a_folder(spark, end):
    files = made_up_dump()
    vertices, edges = graph_of([xml for text in files.values() for _, _, xml in frame(text)])
    ranks, steps, _ = rank(vertices, edges)
    best = sorted((v for v in vertices if ranks[v] >= 5 / len(vertices)), key=lambda v: (-ranks[v], v))
    assert best == ["Hub", "Hub_2"]

    out = new_run_dir(spark, "results") + end
    result = rank_dump_files(spark, write_files(files), out)
    assert (result.run.steps, result.run.capped, result.n) == (steps, False, len(vertices))
    paths = result_paths(out)
    targets = {v: sorted(d for s, d in edges if s == v) for v in vertices}
    assert lines(paths["adjacency"]) == ["\t".join([v, *targets[v]]) for v in sorted(vertices)]
    assert lines(paths["count"]) == [f"N={len(vertices)}"]
    ranking = [line.split("\t") for line in lines(paths["ranking"])]
    assert [v for v, _ in ranking] == best
    assert [float(r) for _, r in ranking] == pytest.approx([ranks[v] for v in best])

    pages = {r.id: r for r in published_pages(spark, out).collect()}
    assert {v: r.outlinks for v, r in pages.items()} == targets and {r.n for r in pages.values()} == {len(vertices)}
    assert {v: r.position for v, r in pages.items() if r.position} == {v: i + 1 for i, v in enumerate(best)}

    from_lines = rank_dump(lines_of(spark, files), new_run_dir(spark, "results"))
    assert [r.id for r in from_lines.report.orderBy("position").collect()] == best


def test_a_tab_in_a_title_fails_the_program(spark):
    folder = write_files({"a.xml": "<page><title>A\tB</title></page>"})
    with pytest.raises(Exception, match="tab or newline"):
        rank_dump_files(spark, folder, new_run_dir(spark, "results"))


def test_a_folder_without_pages(spark):
    out = new_run_dir(spark, "results")
    assert rank_dump_files(spark, write_files({"a.xml": "<mediawiki>\n</mediawiki>"}), out).n == 0
    assert published_pages(spark, out).collect() == []
    assert lines(result_paths(out)["count"]) == ["N=0"]
