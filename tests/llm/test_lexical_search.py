"""Ranked texts against scoring every text for every item in plain Python. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from linkweave.llm import lexical_search
from linkweave.llm.lexical_search import rank_texts


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found)


def brute_force(texts, items, keep):
    counts = [terms(t) for t in texts]
    lengths = [c.total() for c in counts]
    n_texts, total = sum(map(bool, lengths)), sum(lengths)
    held = Counter(t for c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for i, c in enumerate(counts):
            m = 100 - 50 + 50 * lengths[i] * n_texts // total
            score = sum(
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms(text) if t in c
            )
            scores.append((-score, i))
        out += [(item_id, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:keep]) if s]
    return sorted(out)


def made_up(seed, count):
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeéß1", k=rnd.randint(1, 5))) for _ in range(300)]
    often = [1 / (i + 1) for i in range(300)]
    return [rnd.choice(" \n-_").join(rnd.choices(words, often, k=rnd.randint(1, 60))) for _ in range(count)]


def ranked(spark, texts, items, keep):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id INT, text STRING, score INT")
    found = rank_texts(docs.repartition(3), spark.createDataFrame(items, "item_id STRING, text STRING"), keep)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("block_chars", [1 << 16, 700])
def test_ranks_match_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    texts = made_up(1, 700)
    texts += texts[:20] + [texts[5]] * 150 + [None, "", " \t-", "A b É", "x " * 400_000, "nowhere-else"]
    items = [(f"item {i}", t) for i, t in enumerate([*made_up(2, 15), *texts[:4], "Nowhere", "not held", "", None, "x"])]
    assert ranked(spark, texts, items, 20) == brute_force(texts, items, 20)


def test_empty_tables_and_few_texts(spark):
    assert ranked(spark, [], [("a", "b c")], 5) == []
    assert ranked(spark, ["b c"], [], 5) == []
    assert ranked(spark, [None, ""], [("a", "b")], 5) == []
    assert ranked(spark, ["b", "c", "b"], [("a", "b")], 5) == brute_force(["b", "c", "b"], [("a", "b")], 5)


def test_rows_of_one_item_belong_together(spark):
    texts = made_up(3, 30)
    assert ranked(spark, texts, [("a", texts[0]), ("a", texts[1]), ("a", texts[1])], 9) == brute_force(
        texts, [("a", f"{texts[0]} {texts[1]}")], 9
    )
