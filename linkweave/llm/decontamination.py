"""Find benchmark questions and answers inside training texts.

Benchmark items are cut into windows of consecutive normalised words, and all
windows go into one Aho-Corasick automaton. It reads numbers of words, not
characters, which keeps it small. Each text is normalised in the same way and
scanned once; matches are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.arrow import each, row_function, text_function

#: A window is this many consecutive words; a shorter item is one window as a whole.
WINDOW_WORDS = 10
#: Benchmark text in one automaton; a larger benchmark is scanned for in several blocks.
BLOCK_BYTES = 1 << 20

# A-Z become a-z; digits, letters and all bytes beyond ASCII belong to words, the rest parts them.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_HITS = "struct<n_words: int, hit_words: array<int>, item_ids: array<string>>"
_SPANS = "array<struct<start: int, end: int>>"


def normal_words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return (text or "").encode().translate(_NORMAL).split()


class WindowScanner:
    """The automaton over the windows of a block of items."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        items = [(item_id, normal_words(text)) for item_id, text in items]
        vocabulary = sorted({w for _, words in items for w in words})
        # Each word's number is written as a high and a low digit from separate characters, so that
        # matches begin with words and no state of the automaton has very many next ones to look through.
        base = math.isqrt(len(vocabulary)) + 1
        self.codes = {w: chr(1 + k // base) + chr(1 + base + k % base) for k, w in enumerate(vocabulary)}
        holders = defaultdict(set)
        for item_id, words in items:
            codes = [self.codes[w] for w in words]
            for i in range(max(1, len(words) - window_words + 1) if words else 0):
                holders["".join(codes[i : i + window_words])].add(item_id)
        self.automaton = ahocorasick.Automaton()
        for window, ids in holders.items():
            self.automaton.add_word(window, (len(window) // 2, ids))
        if holders:
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> dict:
        """The number of words, the places of hit words and the items that they come from."""
        words = normal_words(text)
        change = np.zeros(len(words) + 1, np.int64)
        ids = set()
        if words and len(self.automaton):
            line = "".join([self.codes.get(w, "\0\0") for w in words])
            for at, (size, holders) in self.automaton.iter(line):
                end = at // 2 + 1
                change[end - size] += 1
                change[end] -= 1
                ids |= holders
        hit = np.flatnonzero(np.cumsum(change)[:-1])
        return {"n_words": len(words), "hit_words": hit.tolist(), "item_ids": sorted(i for i in ids if i is not None)}


def stretches(text: str | None, hit_words: list[int] | None) -> list[dict]:
    """Character offsets of the stretches of consecutive hit words."""
    if not hit_words:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    hit = np.array(hit_words)
    groups = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [{"start": places[g[0]][0], "end": places[g[-1]][1]} for g in groups]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add what every text shares with the benchmark.

    New columns: ``n_words``, ``hit_words`` (indexes of the words inside any
    occurrence of a window), ``item_ids`` (items with such a window, as sorted
    strings) and ``hit_spans`` (character offsets of the hit stretches). They
    replace columns of the same names. A null or empty text has no words and no
    hits, a null or empty item no windows. An item without an id still marks
    words but isn't listed.

    The benchmark is read in blocks of about ``block_bytes``, each with an
    automaton of its own; texts are not shuffled.
    """
    items = benchmark.select(F.col(item_id_col).cast("string"), item_text_col).where(F.col(item_text_col).isNotNull())
    total = items.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    names = ["n_words", "hit_words", "item_ids", "hit_spans"]
    rest = [c for c in docs.columns if c.lower() not in names and c != "_hits"]
    found = docs.select(*rest, F.lit(None).cast(_HITS).alias("_hits"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64(item_text_col), F.lit(blocks)) == block)
        rows = [tuple(r) for r in own.collect()]
        scan = text_function(lambda rows=rows: each(WindowScanner(rows, window_words).scan), _HITS)
        found = found.withColumn("_new", scan(F.col(text_col)))
        found = found.withColumn("_hits", F.when(F.col("_hits").isNull(), F.col("_new")).otherwise(_union()))
    spans = row_function(stretches, _SPANS)(F.col(text_col), F.col("_hits.hit_words")).alias("hit_spans")
    return found.select(*rest, *[f"_hits.{n}" for n in names[:-1]], spans)


def _union():
    """The hits of earlier blocks together with those of the next one."""
    both = {n: (F.col(f"_hits.{n}"), F.col(f"_new.{n}")) for n in ("hit_words", "item_ids")}
    merged = [F.array_sort(F.array_union(*pair)).alias(n) for n, pair in both.items()]
    return F.struct(F.col("_new.n_words").alias("n_words"), *merged)
