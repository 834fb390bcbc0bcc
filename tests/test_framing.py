import pytest
from pyspark.sql import functions as F

from conftest import lines_of
from helpers import frame, unclosed_starts
from linkweave.sources.dump import RecordTags, frame_dump

# A small made-up dump: header, good pages, a page tag with attributes, a
# doubled bracket, a start that is never closed and a cut-off last page.
DUMP = """<mediawiki>
<siteinfo><title>Not a page</title></siteinfo>
<page><title>A</title><text>[[B]]</text></page>
  <page>
    <title>B</title>
    <text xml:space="preserve">[[A]]
more [[C|x]]
</text>
  </page><page><title>C</title></page>
<page id="1"><title>Ignored</title></page>
<<page><title>D</title></page>
<page><title>Lost</title>
<page><title>E</title><text>[[A]]</text></page>
<page><title>Cut</title><text>[[A]]"""


def _records(spark, files, chunk_lines, tags=RecordTags()):
    framing = frame_dump(lines_of(spark, files), chunk_lines, tags)
    rows = framing.records.collect()
    return sorted((r.file, r.ordinal, r.start_line, r.xml) for r in rows), sorted(
        (r.file, r.start_line) for r in framing.unclosed.collect()
    )


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 5, 1 << 16])
def test_framing_matches_brute_force_at_any_chunk_size(spark, chunk_lines):
    other = "\n".join(["junk </page>", "<page>", "<title>X</title>", "</page>", "", "<page><page>"] * 3)
    files = {"a.xml": DUMP, "b.xml": other}
    got, unclosed = _records(spark, files, chunk_lines)
    expected = sorted((name, o, s, x) for name, text in files.items() for o, s, x in frame(text))
    assert got == expected
    assert ("a.xml", 12) in unclosed  # <page><title>Lost</title> never closed before the next start
    assert ("a.xml", 14) in unclosed  # cut off by the end of the file


def test_framing_edge_cases(spark):
    got, _ = _records(spark, {"a.xml": DUMP}, 2)
    titles = [x for _, _, _, x in got]
    assert not any("Ignored" in x for x in titles)  # <page id="1"> starts nothing
    assert any("<title>D</title>" in x for x in titles)  # the <page> inside <<page> counts
    assert not any("Lost" in x for x in titles)  # an unclosed start is dropped ...
    assert any("<title>E</title>" in x for x in titles)  # ... and the next page is kept
    multi = [x for _, _, _, x in got if "<title>B</title>" in x][0]
    assert multi.startswith("<page>\n    <title>B</title>") and multi.endswith("</text>\n  </page>")


def test_empty_dump_gives_no_records(spark):
    got, unclosed = _records(spark, {"a.xml": "<mediawiki>\n</mediawiki>"}, 3)
    assert got == [] and unclosed == []


def test_odd_table_frames_like_brute_force(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/wiki_dump_lines.parquet")
    framing = frame_dump(lines, 97)
    got = sorted((r.file, r.ordinal, r.start_line, r.xml) for r in framing.records.collect())
    texts = (
        lines.groupBy("file")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n").alias("t"))
        .collect()
    )
    expected = sorted((r.file, o, s, x) for r in texts for o, s, x in frame(r.t))
    assert got == expected


def test_random_tag_layouts_match_brute_force(spark):
    import random

    rnd = random.Random(17)
    pieces = ["<page>", "</page>", "<title>T</title>", "<text>[[A]]</text>", "x", "\n", "\n", "<<page>", "<page id=\"2\">"]
    files = {}
    for f in range(4):
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randint(20, 120)))
        files[f"r{f}.xml"] = text
    expected = sorted((name, o, s, x) for name, text in files.items() for o, s, x in frame(text))
    starts = sorted((name, s) for name, text in files.items() for s in unclosed_starts(text))
    for chunk_lines in (1, 2, 4, 9):
        got, unclosed = _records(spark, files, chunk_lines)
        assert got == expected, chunk_lines
        assert unclosed == starts, chunk_lines


def test_custom_tags_match_brute_force(spark):
    import random

    # Made-up documents with regex metacharacters in the tags.
    tags = RecordTags("<doc+>", "</doc+>")
    rnd = random.Random(5)
    pieces = ["<doc+>", "</doc+>", "<page>", "</page>", "body [[A]]", "x", "\n", "\n", "<doc>", "<<doc+>"]
    files = {f"d{f}.txt": "".join(rnd.choice(pieces) for _ in range(rnd.randint(20, 120))) for f in range(4)}
    expected = sorted(
        (name, o, s, x) for name, text in files.items() for o, s, x in frame(text, tags.start, tags.end)
    )
    starts = sorted((name, s) for name, text in files.items() for s in unclosed_starts(text, tags.start, tags.end))
    for chunk_lines in (1, 3, 1 << 16):
        got, unclosed = _records(spark, files, chunk_lines, tags)
        assert got == expected, chunk_lines
        assert unclosed == starts, chunk_lines


@pytest.mark.parametrize("start,end", [("ab", "ba"), ("<p", "<page>"), ("", "</page>"), ("a\nb", "</a>")])
def test_tags_that_could_overlap_are_refused(start, end):
    with pytest.raises(ValueError):
        RecordTags(start, end)
