"""The text operators against brute-force versions, on small made-up tables with odd rows."""

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import without_benchmark
from linkweave.llm.arrow import text_function
from linkweave.llm.decontamination import find_benchmark_text
from linkweave.llm.html_text import extract_main_text, page_text
from linkweave.llm.language import identify_language, train_filters
from linkweave.llm.licenses import document_frequencies, scan_licenses
from linkweave.llm.near_duplicates import near_duplicate_groups
from linkweave.llm.quality import gram_weights, judge_quality
from linkweave.llm.repeated_passages import remove_repeated_passages
from linkweave.llm.sentencepiece_codec import encode_texts
from linkweave.llm.token_totals import commit_changes, token_totals
from linkweave.llm.toxicity import score_toxicity, train_toxicity
from linkweave.workdir import new_run_dir

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, score STRING"
ODD = [None, "", " \t\n", "a", "one two", "あ \U0001f937", "x " * 3000]


def made_up_texts(seed=1, count=40, words=120):
    """Texts of random words, with copies, near copies and shared passages."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=rnd.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(20, words))) for _ in range(count)]
    passage = " ".join(rnd.choices(vocabulary, k=70))
    for i in range(0, count, 4):
        copy = texts[i].split()
        copy[rnd.randrange(len(copy))] = "changed"
        texts += [texts[i], " ".join(copy), f"{texts[i + 1]}\n{passage} {texts[i + 2]}"]
    texts += ["k " * n for n in (49, 50, 51, 130)] + ["k l " * n for n in (24, 26, 60)]
    return texts + ODD + ODD


def table(spark, texts):
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_brute_force(spark):
    texts = made_up_texts()

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_duplicate_groups(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_repeated_passages_match_brute_force(spark):
    texts, seen, want = made_up_texts(seed=5), set(), {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + n for k, w in enumerate(windows) if w in seen for n in range(50)}
        seen |= set(windows)
        want[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    rows = remove_repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text.split()) for r in rows} == want
    assert any(w[1] for w in want.values())


def test_benchmark_passages_and_their_places(spark):
    item = "Who wrote the Book, of nine-hundred silver lamps and when was it?"
    docs = ["before. WHO wrote the book of nine hundred silver lamps and ... when", item, "lamps and when was it", *ODD]
    benchmark = spark.createDataFrame([("q1", item), ("q2", "Short one"), ("q3", None), ("q4", "")], "item_id STRING, text STRING")
    for block_bytes in (1 << 20, 20):  # the second needs several automata
        rows = {r.doc_id: r for r in find_benchmark_text(table(spark, docs), benchmark, block_bytes=block_bytes).collect()}
        assert rows[0].hit_words == list(range(1, 12)) and rows[0].item_ids == ["q1"]
        start, end = rows[0].hit_spans[0]
        assert docs[0][start:end] == "WHO wrote the book of nine hundred silver lamps and ... when"
        assert len(rows[1].hit_words) == rows[1].n_words == 13
        assert all(not rows[i].hit_words and not rows[i].item_ids for i in range(2, len(docs)))


def test_benchmark_in_several_blocks_gives_the_same_places(spark):
    rnd = random.Random(23)
    words = [f"w{i}" for i in range(12)]
    items = [(f"q{i}", " ".join(rnd.choices(words, k=rnd.choice((2, 3, 5, 9))))) for i in range(12)]
    texts = [", ".join(rnd.choices(words, k=60)) for _ in range(20)] + ODD
    benchmark = spark.createDataFrame(items, "item_id STRING, text STRING")
    found = [
        find_benchmark_text(table(spark, texts), benchmark, window_words=3, block_bytes=size).orderBy("doc_id").collect()
        for size in (1 << 20, 60)
    ]
    assert found[0] == found[1]
    for row in found[0]:
        own = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", (texts[row.doc_id] or "").lower())
        hit, ids = set(), set()
        for item_id, item in items:
            parts = item.split()
            for window in [parts[k : k + 3] for k in range(max(1, len(parts) - 2))]:
                for k in range(len(own) - len(window) + 1):
                    if own[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        ids.add(item_id)
        assert (row.n_words, row.hit_words, row.item_ids) == (len(own), sorted(hit), sorted(ids))


def test_short_benchmark_answers_do_not_drop_documents(spark, tmp_path):
    question = "Who wrote the book of nine silver lamps?"
    items = spark.createDataFrame([("q1", question), ("a1", "true"), ("a2", "Ada Lamp")], "item_id STRING, text STRING")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, ["It is true that Ada Lamp lives here.", f"Asked: {question}", None])
    assert {r.doc_id for r in without_benchmark(spark, docs, str(tmp_path)).collect()} == {0, 2}


def test_token_ids_match_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = made_up_texts(count=8) + ["  lead", "trail  ", "<s> </s> ▁ \x00", "ﬁ Å é", " " * 70 + "b"]
    for row in encode_texts(table(spark, texts), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.token_ids == ids and row.decoded_text == library.decode(ids)


def test_languages_of_held_out_texts(spark):
    # Made-up languages: each draws its words from its own syllables.
    rnd = random.Random(9)
    syllables = {"aa": ["ba", "do", "mi"], "bb": ["kre", "zul", "vit"]}
    text = lambda lang: " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(30))
    train = spark.createDataFrame([(i, text(g), g, None) for i in range(20) for g in syllables] + [(99, None, "aa", None)], SCHEMA)
    filters = train_filters(train)
    asked = [text("aa").upper(), text("bb") + " 12!", None, "", "12 + 3 !", "b"]
    rows = {r.doc_id: r for r in identify_language(table(spark, asked), filters).collect()}
    assert [rows[i].lang_pred for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in identify_language(table(spark, asked), train_filters(train.limit(0))).collect()} == {"und"}


def test_languages_without_spaces(spark):
    # Made-up languages of two-character words from 3000 Han characters each, some words much more frequent than others.
    rnd = random.Random(12)
    words = {g: ["".join(chr(first + rnd.randrange(3000)) for _ in "ab") for _ in range(8000)] for g, first in (("aa", 0x4E00), ("bb", 0x5600))}
    weights = [1 / (i + 3) for i in range(8000)]
    text = lambda lang, n: "".join(rnd.choices(words[lang], weights, k=n))
    train = spark.createDataFrame([(i, text(g, 2000), g, None) for i in range(150) for g in words], SCHEMA)
    rows = identify_language(table(spark, [text(g, 100) for g in words for _ in range(20)]), train_filters(train)).collect()
    assert all(r.lang_pred == ("aa" if r.doc_id < 20 else "bb") and r.score > 0.3 for r in rows)


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults stand for toxic text.
    rnd = random.Random(4)
    plain = lambda: " ".join(rnd.choices(["river", "stone", "lamp", "green", "walks", "under", "seven"], k=25))
    texts = [plain() + (" you grobnik" if i % 3 == 0 else "") for i in range(90)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(70, None)], "doc_id BIGINT, toxic INT")
    docs = table(spark, texts + ODD)
    rows = {r.doc_id: r.score for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert all((rows[i] >= 0.5) == (i % 3 == 0) for i in range(60, 90))
    assert all(0 <= s <= 1 for s in rows.values())
    assert {r.score for r in score_toxicity(docs, train_toxicity(docs, labels.limit(0))).collect()} == {0.5}


def test_quality_counts_and_verdict(spark):
    junk = "the%%% lamp&&& " * 2 + " ".join(f"w{i}$$$" for i in range(60))
    good = [" ".join(random.Random(i).choices(["river", "stone", "lamp", "green", "walks"], k=9) + [f"n{i}k{k}" for k in range(50)]) for i in range(12)]
    texts = [*good, junk, "same line\n\nsame line\nother", *ODD]
    docs = table(spark, texts)
    weights = gram_weights(docs, docs.where("doc_id < 12").select("doc_id"))
    rows = {r.doc_id: r for r in judge_quality(docs, weights).collect()}
    assert rows[12].n_symbols == 2 * 6 + 60 * 3 and rows[12].n_repeat_words == 0
    assert (rows[13].n_words, rows[13].n_dup_lines, rows[13].base_failed) == (5, 1, True)
    assert all(rows[i].kept for i in range(12)) and not rows[12].kept
    assert rows[len(texts) - 1].n_repeat_words == 3000 and rows[14].n_words == 0


def test_no_more_bad_documents_are_kept_in_a_larger_corpus(spark, data_root):
    shares = []
    for size in ("sf0.01", "sf0.1"):
        docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet").select("doc_id", "text")
        labels = spark.read.parquet(f"{data_root}/{size}/labels.parquet")
        judged = judge_quality(docs, gram_weights(docs, labels.where("quality = 1 AND toxic = 0"))).where("NOT base_failed")
        kept = judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
        shares.append({r.quality: r.share for r in kept.collect()})
    assert shares[1][0] <= shares[0][0] and all(s[1] > 0.95 for s in shares)


def test_licences(spark):
    texts = ["Licensed under the Apache License, Version 2.0. MIT License", "licensed under CC BY-NC 4.0.", "cc by cc by", "apache", *ODD]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in scan_licenses(docs, document_frequencies(docs)).collect()}
    assert rows[0].labels == ["apache", "apache-2.0", "mit"] and rows[0].places == [3, 8]
    assert rows[1].labels == ["cc-by", "cc-by-nc-4.0"] and rows[1].score == 1
    assert rows[2].places == [0, 2] and rows[2].labels == ["cc-by"]
    assert all(not rows[i].labels and rows[i].score == 0 for i in range(3, len(texts)))


def test_gpl_file_headers(spark):
    header = (
        "This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License"
        " as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version."
    )
    kernel = "modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."
    docs = table(spark, [header.format("", 2), header.format("", 3), kernel, header.format("Lesser ", 3), header.format("Affero ", 3)])
    rows = {r.doc_id: r.labels for r in scan_licenses(docs, document_frequencies(docs)).collect()}
    assert [rows[i] for i in range(5)] == [["gpl", "gpl-2.0"], ["gpl", "gpl-3.0"], ["gpl", "gpl-2.0"], ["lgpl"], ["agpl"]]


def test_main_text_of_pages(spark):
    html = """<html><head><title>T</title></head><body><header><a href=/>Site</a></header><div class="sidebar">Links, links</div>
    <article><header><h1>A &amp; B</h1></header><p>First   <b>part,<br>more<p>Second, part</p><ul><li>Item</ul><script>x("<p>no</p>")</script></article>
    <div id="comments"><p>A reader says, well, a very long thing, again and again, and again</p></div><footer>&copy;</footer></body></html>"""
    assert page_text(html) == "A & B\n\nFirst part, more\n\nSecond, part\n\nItem"
    pages = spark.createDataFrame([(html,), (None,), ("",), ("<nav>menu</nav>",), ("plain",)], "html STRING")
    assert [r.text for r in extract_main_text(pages).collect()] == [page_text(html), "", "", "", "plain"]


ARTICLE = ["A title", "The first part of a text, which is long enough.", "The second part of it, which is as long."]
INNER = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*ARTICLE)
SIDEBAR = '<div class="sidebar"><p>Some other text, about the site.</p></div>'


@pytest.mark.parametrize(
    "body",
    [
        f'<div class="content-sidebar-wrap"><article>{INNER}</article>{SIDEBAR}</div>',
        f'<div class="no-sidebar"><div>{INNER}</div></div>{SIDEBAR}',
        f'<article class="post category-notices">{INNER}</article>{SIDEBAR}',
        f'<form id="aspnetForm"><div class="search">Find</div><div>{INNER}</div>{SIDEBAR}</form>',
        "<div>" + "".join(f'<div class="elementor-widget"><{t}>{x}</{t}></div>' for t, x in zip(("h1", "p", "p"), ARTICLE)) + f"</div>{SIDEBAR}",
        f'<div>{INNER}</div><div id="comments"><article class="comment-body"><p>{"A reader says, well, a lot. " * 20}</p></article></div>',
    ],
)
def test_layout_words_around_the_article_do_not_drop_it(body):
    assert page_text(f"<html><body><nav><a href=/>Site</a></nav>{body}</body></html>").split("\n\n") == ARTICLE


LONG = "A long, long part, with many words, and more of them, and so on, until it ends. " * 20
MENU = "<div><a href=/a>One</a> <a href=/b>Two</a></div>"


@pytest.mark.parametrize(
    "body",
    [
        "<div><h1>{}</h1><p>{}</p><div><p>{}</p><p>{}</p></div>%s</div>" % MENU,
        "<div><h1><a href=/>{}</a></h1><div><p>{}</p></div><div><p>{}</p></div><div><p>{}</p></div>%s<h3>Menu</h3></div>" % MENU,
        "<div>%s<div><h2>{}</h2></div>" % MENU + "<div><div><p>{}</p></div></div>" * 3 + "</div>",
        "<div>{}<br><br><p>{}</p><div><p>{}</p></div><section>{}</section></div>%s" % MENU,
    ],
)
def test_text_beside_the_longest_section_is_kept(body):
    parts = ["A title", "A short lead.", LONG.strip(), "A short end."]
    assert page_text(f"<html><body>{body.format(*parts)}</body></html>").split("\n\n") == parts


def test_token_totals_follow_changes_once(spark):
    store = new_run_dir(spark, "totals")
    count = "struct<source: string, lang: string, tokenizer: string, n_tokens: bigint>"
    kind = f"doc_id BIGINT, before {count}, after {count}"
    a, b = ("s", "en", "v1", 5), (None, "en", "v1", None)
    first = spark.createDataFrame([(1, None, a), (1, None, a), (2, None, a), (3, None, b)], kind)
    second = spark.createDataFrame([(1, a, None), (2, a, ("s", "en", "v2", 7))], kind)
    for changes, batch in ((first, "one"), (second, "two"), (first, "one"), (second.limit(0), "three")):
        commit_changes(changes, store, batch)
    assert {tuple(r) for r in token_totals(spark, store).collect()} == {("s", "en", "v2", 1, 7), (None, "en", "v1", 1, 0)}


def test_a_batch_that_has_become_empty_counts_nothing(spark):
    store = new_run_dir(spark, "totals")
    schema = "doc_id INT, before STRUCT<source: STRING, lang: STRING, tokenizer: STRING, n_tokens: BIGINT>, after STRUCT<source: STRING, lang: STRING, tokenizer: STRING, n_tokens: BIGINT>"
    changes = spark.createDataFrame([(1, None, ("web", "en", "v1", 7))], schema)
    commit_changes(changes, store, "monday")
    assert [tuple(r) for r in token_totals(spark, store).collect()] == [("web", "en", "v1", 1, 7)]
    commit_changes(changes.limit(0), store, "monday")
    assert token_totals(spark, store).collect() == []


def test_deeply_nested_pages_take_no_longer_than_others():
    paragraph = "<p>A long paragraph with commas, and words, that is the article of this page.</p>"
    for depth in (10, 50_000):
        html = f"<article>{'<div>' * depth}{paragraph}<script>no</script>{'</div>' * depth}<p>The end.</p></article><nav>menu</nav>"
        start = time.process_time()
        assert page_text(html).split("\n\n") == [paragraph[3:-4], "The end."]
        assert time.process_time() - start < 5


def test_empty_tables(spark):
    docs = table(spark, ["a"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id STRING, text STRING")
    for result in (near_duplicate_groups(docs), remove_repeated_passages(docs), find_benchmark_text(docs, benchmark)):
        assert result.count() == 0
    assert judge_quality(docs, gram_weights(docs, docs.select("doc_id"))).agg(F.count("kept")).first()[0] == 0


def test_text_functions_keep_the_order_of_long_short_and_null_texts(spark):
    """Batches are cut by rows and by bytes; every value must stay with its row."""
    texts = [None, "", "é" * 700_000, "a", "b" * 1_500_000, None, *["c" * (i % 7) for i in range(1200)]]
    length = text_function(lambda: lambda part: [None if t is None else len(t) for t in part], "int")
    rows = table(spark, texts).coalesce(1).select("doc_id", "text", length(F.col("text")).alias("n"))
    assert rows.where("NOT n <=> length(text)").count() == 0 and rows.count() == len(texts)
