"""The index of link texts and the table of newest pages, on made-up records with results worked out by hand."""

from linkweave.operators.pages import link_text_index, newest_pages


def record(title, body="", more=""):
    name = "" if title is None else f"<title>{title}</title>"
    return f"<page>{name}{more}<text>{body}</text></page>"


def test_link_texts(spark):
    records = [
        record("A", "[[B|the b]] [[B]] [[B|the b|x]] [[C|the b]] [[A|]] [[Missing|the b]] [[[B]]] [[B|cut"),
        record("B", "[[A page|a &amp; b]] [[B#part|B]] [[[[C]]"),
        record("C"),
        record(None, "[[B|untitled]]"),
    ]
    found = link_text_index(spark.createDataFrame([(x,) for x in records], "xml STRING")).collect()
    assert {tuple(r) for r in found} == {
        ("the_b", "B", 2, 2 / 3), ("the_b", "C", 1, 1 / 3), ("B", "B", 1, 1.0), ("", "A", 1, 1.0), ("cut", "B", 1, 1.0), ("C", "C", 1, 1.0)
    }


def test_newest_record_of_each_page(spark):
    stamp = "<timestamp>{}</timestamp>".format
    rows = [
        ("a", 2, record("A b", "old", stamp("2020") + "<ns>0</ns>")),
        ("a", 1, record("A_b", "new", stamp("2021") + '<redirect title="X y" />')),
        ("b", 1, record("A b", "none", "<ns>1</ns>")),
        ("a", 3, record("C", "one", stamp("2020"))),
        ("b", 2, record("C", "two", stamp("2020"))),
        ("b", 3, record(None, "no title", stamp("2030"))),
        ("b", 4, "<page><title>D</title><text /></page>"),
    ]
    found = newest_pages(spark.createDataFrame(rows, "file STRING, ordinal INT, xml STRING"), ("file", "ordinal")).collect()
    assert {tuple(r) for r in found} == {
        ("A_b", None, "2021", "X_y", "new"), ("C", None, "2020", None, "two"), ("D", None, None, None, None)
    }
