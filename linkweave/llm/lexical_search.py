"""Rank all texts for each of a set of short items by the terms that they share.

A term counts more the fewer texts hold it, and its repeats in a text count
less and less, in long texts more slowly. All scores are whole numbers, so they
don't depend on the order of adding up.

Texts are restricted to the terms of the items. Each task puts its restricted
texts into prefix trees: terms go from frequent to rare, so that texts with the
same frequent terms share a path. Every subtree knows the most repeats of each
term and the least length factor of its texts, which give the highest score
that an item can reach there. Depth-first search skips a subtree for the items
that already have better texts, and scores the texts at the leaves for the rest.
No task returns more than the wanted number of texts for an item.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkweave.llm.arrow import each, text_function
from linkweave.llm.components import SavedSteps
from linkweave.llm.words import lower_ascii

#: Items are searched in blocks of about this many characters; every block is compared with all texts.
BLOCK_CHARS = 1 << 16
#: Texts at a leaf of a tree. Texts with equal terms stay together, whatever their number.
LEAF_TEXTS = 64
#: Texts in a tree, and its leaves times the terms of a block, which bounds a task's memory.
TREE_TEXTS = 1 << 14
TREE_CELLS = 1 << 20

_SLICE_BYTES = 1 << 20
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xFF]")


def term_counts(text: str | None) -> Counter:
    """How often each term occurs; terms are stretches of ASCII letters, digits and all non-ASCII characters."""
    data, counts, start = lower_ascii((text or "").encode()), Counter(), 0
    while start < len(data):
        gap = _GAP.search(data, start + _SLICE_BYTES)
        stop = gap.start() if gap else len(data)
        counts.update(_TERM.findall(data, start, stop))
        start = stop
    return counts


def _restrict(text: str | None, terms: dict[bytes, int]) -> dict:
    counts = term_counts(text)
    held = [(terms[t], n) for t, n in counts.items() if t in terms]
    return {"n": counts.total(), "terms": [t for t, _ in held], "counts": [n for _, n in held]}


class Weights(NamedTuple):
    """What scores depend on: texts with terms, all their terms, and for each item (row) and term its weight or 0."""

    texts: int
    total: int
    by_item: np.ndarray


def length_factor(n, weights: Weights):
    return 50 + 50 * n * weights.texts // weights.total


def term_share(count: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term's repeats are worth: more for more repeats, less for a higher length factor."""
    return (10**9 * count) // (1000 * count + 20 * factor)


class Texts(NamedTuple):
    """Restricted texts in the order of their term lists; text ``i`` has the entries from ``starts[i]`` on."""

    ids: np.ndarray
    factors: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def in_path_order(ids, factors, sizes, terms, counts) -> tuple[Texts, list[bytes]]:
    """Texts sorted by their terms from the most frequent on, with these paths, four bytes a term."""
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.lexsort((terms, owner))
    terms, counts = terms[order], counts[order]
    ends = np.cumsum(sizes)
    data = terms.astype(">u4").tobytes()
    paths = [data[4 * a : 4 * b] for a, b in zip(ends - sizes, ends)]
    places = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
    moved = sizes[places]
    starts = np.concatenate([[0], np.cumsum(moved)])
    entries = np.repeat((ends - sizes)[places] - starts[:-1], moved) + np.arange(len(terms))
    return Texts(ids[places], factors[places], starts, terms[entries], counts[entries]), [paths[i] for i in places]


class Node(NamedTuple):
    """A subtree with the texts from ``first`` up to ``last``; without children it is a leaf."""

    first: int
    last: int
    children: list[int]


def build_tree(paths: list[bytes]) -> list[Node]:
    """The nodes of the prefix tree over sorted paths, parents before children.

    A path without branches is one edge. Neighbouring small branches share a leaf.
    """
    nodes = [Node(0, len(paths), [])]
    for node in nodes:  # grows meanwhile
        if node.last - node.first <= LEAF_TEXTS:
            continue
        low, high = paths[node.first], paths[node.last - 1]
        depth = next((i for i in range(0, len(low), 4) if low[i : i + 4] != high[i : i + 4]), len(low))
        if low == high:
            continue
        first = last = node.first
        branches = []
        for _, texts in groupby(range(node.first, node.last), lambda i: paths[i][depth : depth + 4]):
            size = sum(1 for _ in texts)
            if last > first and last - first + size > LEAF_TEXTS:
                branches.append((first, last))
                first = last
            last += size
        for a, b in [*branches, (first, last)]:
            node.children.append(len(nodes))
            nodes.append(Node(a, b, []))
    return nodes


def highest_scores(nodes: list[Node], texts: Texts, weights: Weights) -> np.ndarray:
    """For each node and item a score that no text of the subtree exceeds."""
    most = np.zeros((len(nodes), weights.by_item.shape[1]), np.int64)
    least = np.empty(len(nodes), np.int64)
    for k in reversed(range(len(nodes))):
        node = nodes[k]
        if node.children:
            most[k] = most[node.children].max(axis=0)
        else:
            held = slice(texts.starts[node.first], texts.starts[node.last])
            np.maximum.at(most[k], texts.terms[held], texts.counts[held])
        least[k] = texts.factors[node.first : node.last].min()
    return term_share(most, least[:, None]).astype(float) @ weights.by_item.T


class Best:
    """The best texts of every item so far: highest score first, then smallest id."""

    def __init__(self, items: int, keep: int):
        self.keep = keep
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.least = np.ones(items)  # scores below this don't count any more

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        found = self.found[item]
        for score, text in zip(scores.tolist(), ids.tolist()):
            if len(found) < self.keep:
                heapq.heappush(found, (int(score), -text))
            else:
                heapq.heappushpop(found, (int(score), -text))
        if len(found) == self.keep:
            self.least[item] = found[0][0]


def search(texts: Texts, paths: list[bytes], weights: Weights, best: Best) -> None:
    """Put the texts of one tree that belong there into ``best``."""
    nodes = build_tree(paths)
    bounds = highest_scores(nodes, texts, weights)
    open_nodes = [(0, np.arange(len(best.found)))]
    while open_nodes:
        k, items = open_nodes.pop()
        items = items[bounds[k, items] >= best.least[items]]
        if not len(items):
            continue
        node = nodes[k]
        if node.children:
            # The most promising subtree comes first, which raises the scores that others have to reach.
            order = sorted(node.children, key=lambda child: bounds[child, items].sum())
            open_nodes += [(child, items) for child in order]
            continue
        for first in range(node.first, node.last, LEAF_TEXTS):
            last = min(first + LEAF_TEXTS, node.last)
            held = slice(texts.starts[first], texts.starts[last])
            terms, column = np.unique(texts.terms[held], return_inverse=True)
            row = np.repeat(np.arange(last - first), np.diff(texts.starts[first : last + 1]))
            shares = np.zeros((last - first, len(terms)))
            shares[row, column] = term_share(texts.counts[held], texts.factors[first:last][row])
            scores = weights.by_item[items[:, None], terms] @ shares.T
            good = scores >= best.least[items, None]
            for i in np.flatnonzero(good.any(axis=1)):
                best.add(items[i], scores[i, good[i]], texts.ids[first:last][good[i]])


def _search_batches(batches: Iterator[pa.RecordBatch], weights: Weights, order: np.ndarray, keep: int) -> Iterator[pa.RecordBatch]:
    best = Best(len(weights.by_item), keep)
    size = max(LEAF_TEXTS, min(TREE_TEXTS, LEAF_TEXTS * TREE_CELLS // max(1, len(order))))
    waiting: list[pa.RecordBatch] = []

    def search_waiting():
        table = pa.Table.from_batches(waiting).combine_chunks()
        waiting.clear()
        ids, n = (table[c].to_numpy() for c in ("id", "n"))
        sizes = np.diff(np.concatenate([[0], np.cumsum(table["terms"].combine_chunks().value_lengths().to_numpy())]))
        terms, counts = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        search(*in_path_order(ids, length_factor(n, weights), sizes, order[terms], counts), weights, best)

    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            if waiting and sum(b.num_rows for b in waiting) + part.num_rows > size:
                search_waiting()
            waiting.append(part)
    if waiting:
        search_waiting()
    rows = [(i, -text, score) for i, found in enumerate(best.found) for score, text in found]
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else ([], [], []), (pa.int32(), pa.int64(), pa.int64()))]
    yield pa.RecordBatch.from_arrays(columns, ["item", "id", "score"])


def _rank_block(docs: DataFrame, item_terms: list[set[bytes]], keep: int, steps: SavedSteps, name: str) -> DataFrame:
    """``(item, id, score, rank)`` for items given by their terms, numbered as in the list."""
    terms = {t: i for i, t in enumerate(sorted(set().union(*item_terms)))}
    restrict = text_function(
        lambda: each(partial(_restrict, terms=terms)), "struct<n: bigint, terms: array<int>, counts: array<int>>"
    )
    texts = steps.save(docs.select("id", restrict(F.col("text")).alias("r")).select("id", "r.*"), f"{name}-texts")
    size = texts.where("n > 0").agg(F.count("*").alias("texts"), F.sum("n").alias("total")).first()
    # One row for each term of the block.
    held = dict(texts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    order = np.empty(len(terms), np.int64)
    order[sorted(range(len(terms)), key=lambda t: -held.get(t, 0))] = np.arange(len(terms))
    by_item = np.zeros((len(item_terms), len(terms)))
    for i, own in enumerate(item_terms):
        for t in map(terms.__getitem__, own):
            by_item[i, order[t]] = math.floor(1000 * math.log((2 * size["texts"] + 2) / (2 * held.get(t, 0) + 1)))
    weights = Weights(size["texts"], size["total"] or 1, by_item)
    found = texts.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(
        lambda batches: _search_batches(batches, weights, order, keep), "item int, id long, score long"
    )
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= keep)


def rank_texts(
    docs: DataFrame,
    items: DataFrame,
    keep: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """The ``keep`` texts with the highest scores above 0 for every item: ``(item_col, rank, id_col, score)``.

    ``items`` has its texts in ``text_col`` too. Ranks count from 1; of equal
    scores the smaller id goes first. Ids of texts are whole numbers; texts
    without an id count in the statistics and can't be returned. Null and empty
    texts have no terms, and items without terms get no rows. Rows of ``items``
    with equal ids are one item with the terms of all. Scores are exact for items
    of up to 300,000 different terms.
    """
    spark = docs.sparkSession
    steps = SavedSteps(spark, "lexical-search")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    kind = items.schema["item_id"].dataType.simpleString()
    results = []
    for k in range(blocks):
        own: dict = {}
        for item_id, text in items.where(block == k).collect():
            own.setdefault(item_id, set()).update(term_counts(text))
        own = {item_id: terms for item_id, terms in own.items() if terms}
        ranked = _rank_block(docs, list(own.values()), keep, steps, f"block-{k}")
        ids = spark.createDataFrame(list(enumerate(own)), f"item int, item_id {kind}")
        named = ranked.join(ids, "item").select(
            F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score"
        )
        results.append(named if blocks == 1 else steps.save(named, f"block-{k}"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
