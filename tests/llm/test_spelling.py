"""Spelling groups against comparing every pair of words. All words are made up."""

import random
from collections import Counter

import pytest

from linkweave.llm import spelling
from linkweave.llm.spelling import letter_runs, spelling_groups


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(uses):
    words = {w: n for w, n in Counter(uses).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, str(form[w]), root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def made_up(seed, letters):
    rnd = random.Random(seed)
    words = ["".join(rnd.choices(letters, k=rnd.randint(4, 9))) for _ in range(120)]
    for _ in range(500):
        word = rnd.choice(words)
        i = rnd.randrange(len(word))
        words.append(word[:i] + rnd.choice(["", rnd.choice(letters), rnd.choice(letters) + word[i]]) + word[i + 1 :])
    return [w for w in words for _ in range(rnd.choice([1, 3, 3, 4, 7, 15, 40]))]


@pytest.mark.parametrize("block_words, letters", [(2048, "abcé\U0001f937"), (5, "ab"), (7, "xyz")])
def test_groups_match_brute_force(spark, monkeypatch, block_words, letters):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    uses = made_up(block_words, letters) + [None, "", "abc"] * 4 + (["k" * 3000] * 3 + ["k" * 3001] * 6)
    found = spelling_groups(spark.createDataFrame([(w, 1) for w in uses], "word STRING, n INT"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted((r[0], str(r[1]), *r[2:]) for r in found.collect()) == brute_force(uses)


def test_letter_runs(spark):
    texts = ["Straße 12a Äpfelß, abcdefÉ_GHIJKL", None, "", "abcd", "x" * 200_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id INT, text STRING, word STRING")
    found = letter_runs(docs)
    assert sorted(map(tuple, found.collect())) == sorted(
        [(0, "straße"), (0, "Äpfelß"), (0, "abcdefÉ"), (0, "ghijkl"), (4, "x" * 200_000)]
    )


def test_no_words(spark):
    assert spelling_groups(spark.createDataFrame([], "word STRING")).collect() == []
