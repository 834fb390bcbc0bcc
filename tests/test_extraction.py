import pytest

from linkweave.functions.markup import first_body, first_title, link_targets, page_key


@pytest.mark.parametrize(
    "body, targets",
    [
        ("[[A B]]", ["A_B"]),
        ("[[A|x]]", ["A"]),
        ("[[A#S]]", ["A#S"]),
        ("[[ A ]]", ["_A_"]),
        ("[[]] [[|x]]", ["", ""]),
        ("[[[A]]]", [""]),
        ("[[File:f|c [[B]]]]", ["File:f", "B"]),
        ("[[A\nB]]", ["A\nB"]),
        ("[[open end", ["open_end"]),
        ("[[A]", ["A"]),
        ("[A]", []),
        ("[[a&amp;quot;b]]", ['a"b']),
        ("[[a&lt;b]]", ["a&lt;b"]),
        ("[[a&amp;amp;b]]", ["a&amp;b"]),
        ("&lt;!-- [[A]] --&gt;", ["A"]),
    ],
)
def test_link_targets_and_keys(spark, body, targets):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(body,)], "b STRING").select(F.transform(link_targets(F.col("b")), page_key).alias("t")).first()
    assert row.t == targets


@pytest.mark.parametrize(
    "xml, title, body",
    [
        ("<page><title>A</title><text>x</text></page>", "A", "x"),
        ("<page><title></title><text a='1'>x</text></page>", "", "x"),
        ("<page><text>x</text></page>", None, "x"),
        ("<page><title>A</title><text xml:space=\"preserve\" /></page>", "A", None),
        ("<page><title>A</title><text/><comment>c</comment><text>y</text></page>", "A", "<comment>c</comment><text>y"),
        ("<page><title> a\nb </title><title>B</title><text>1</text><text>2</text></page>", " a\nb ", "1"),
        ("<page></title><title>A</page>", None, None),
    ],
)
def test_first_title_and_body(spark, xml, title, body):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(xml,)], "xml STRING").select(
        first_title(F.col("xml")).alias("t"), first_body(F.col("xml")).alias("b")
    ).first()
    assert (row.t, row.b) == (title, body)


def test_keys_are_exact(spark):
    from pyspark.sql import functions as F

    raw = ["Old Name", "R&amp;D", "&amp;quot;Q&amp;quot;", "a&lt;b", " Velmora", "velmora", "Ü ber"]
    got = [r.k for r in spark.createDataFrame([(x,) for x in raw], "r STRING").select(page_key(F.col("r")).alias("k")).collect()]
    assert got == ["Old_Name", "R&D", '"Q"', "a&lt;b", "_Velmora", "velmora", "Ü_ber"]
