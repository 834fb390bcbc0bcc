"""Group words that differ by one inserted, deleted or replaced character with their most common spelling.

Two words are one edit apart if their common prefix and common suffix together
reach the length of the longer one less one. Then one of the two covers half of
the longer word, so words meet in groups by length and first half, or by length
and last half, and all others are never compared. A group is cut into blocks of
bounded size. A task gets two blocks at a time as matrices of code points and
compares all words of one with all of the other, a column at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.components import SavedSteps

#: Words in a block, and their characters together, unless a single word has more.
BLOCK_WORDS = 2048
BLOCK_CHARS = 1 << 20

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TILE = ("longer", "side", "half", "first", "second")


def letter_runs(docs: DataFrame, text_col: str = "text", min_length: int = 5) -> DataFrame:
    """Every run of ``min_length`` or more Latin letters of every text as ``word``, A-Z in lower case, with the other columns."""
    text = F.translate(text_col, _CAPITALS, _CAPITALS.lower())
    runs = F.regexp_extract_all(text, F.lit(rf"[a-zÀ-ÿ]{{{min_length},}}"), 0)
    return docs.select(*[c for c in docs.columns if c not in (text_col, "word")], F.explode(runs).alias("word"))


def _near(left: np.ndarray, right: np.ndarray, longer: int, known: int) -> np.ndarray:
    """Which rows of two matrices are one edit apart; pairs with ``known`` or more equal first characters don't count if it isn't 0.

    Each side is a pair of matrices of ``longer`` columns: words flush left and words flush right.
    """
    shape = len(left[0]), len(right[0])
    common = []
    for k, columns in ((0, range(longer)), (1, reversed(range(longer)))):
        equal, length = np.ones(shape, bool), np.zeros(shape, np.min_scalar_type(2 * longer))
        for i in columns:
            equal &= left[k][:, i, None] == right[k][None, :, i]
            if not equal.any():
                break
            length += equal
        common.append(length)
    near = common[0] + common[1] >= longer - 1
    return near & (common[0] < known) if known else near


def _tile_pairs(words: np.ndarray, lengths: np.ndarray, blocks: np.ndarray, tile: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs one edit apart in one tile."""
    longer, side, _, first, second = tile
    flush_left = words.astype(f"U{longer}").view(np.uint32).reshape(len(words), longer)
    short = lengths < longer
    flush_right = np.where(short[:, None], np.roll(flush_left, 1, axis=1), flush_left)
    one, two = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
    near = _near(
        (flush_left[one], flush_right[one]), (flush_left[two], flush_right[two]), longer, longer // 2 if side else 0
    )
    near &= ~(short[one][:, None] & short[two][None, :])  # two shorter words meet in their own group
    if first == second:
        near = np.triu(near, 1)
    a, b = np.nonzero(near)
    return one[a], two[b]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of every tile; the rows of a tile follow each other, perhaps over several batches."""

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        words = np.array(table["word"].to_pylist(), object)
        lengths, blocks, n = (table[c].to_numpy() for c in ("length", "block", "n"))
        columns = [table[c].to_pylist() for c in _TILE]
        tiles = list(zip(*columns))
        edges = [0, *[i for i in range(1, len(tiles)) if tiles[i] != tiles[i - 1]], len(tiles)]
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                one, two = _tile_pairs(words[a:b], lengths[a:b], blocks[a:b], tiles[a])
                if len(one):
                    one, two = one + a, two + a
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words[one], pa.string()), pa.array(n[one]), pa.array(words[two], pa.string()), pa.array(n[two])],
                        ["one", "one_n", "two", "two_n"],
                    )

    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table])
        last = [table[c][-1].as_py() for c in _TILE]
        end = len(table)
        while end and all(table[c][end - 1].as_py() == v for c, v in zip(_TILE, last)):
            end -= 1
        yield from pairs(table.slice(0, end))
        waiting = table.slice(end)
    if waiting is not None:
        yield from pairs(waiting)


def near_words(words: DataFrame) -> DataFrame:
    """``(one, one_n, two, two_n)``: every pair of the distinct words ``(word, n)`` that are one edit apart, once."""
    length = F.length("word")
    half = F.floor(F.col("longer") / 2).cast("int")
    members = words.select("word", "n", length.alias("length"), F.explode(F.array(length, length + 1)).alias("longer"))
    halves = F.array(F.substring("word", F.lit(1), half), F.substring("word", F.col("length") - half + 1, half))
    members = members.select("*", F.posexplode(halves).alias("side", "half"))
    group = ["longer", "side", "half"]
    size = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_CHARS) / F.col("longer"))))
    blocks = members.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
    blocks = blocks.select(*group, F.ceil(F.col("members") / size).cast("int").alias("blocks"))
    placed = members.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "word", "n", "length", "block", *group, F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    # Comparing takes long for few bytes, so the number of tasks is fixed and not left to their size.
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = tiles.repartition(parts, *_TILE).sortWithinPartitions(*_TILE)
    return dealt.mapInArrow(_compare, "one string, one_n long, two string, two_n long")


def _last_forms(forms: DataFrame, steps: SavedSteps) -> DataFrame:
    """``(word, root)``: where following ``(word, form)`` ends. Each round doubles the steps that a row has taken."""
    roots = steps.save(forms.select("word", F.col("form").alias("root")), "roots-0")
    for k in range(1, 100):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root", "left")
        moved = steps.save(moved.select("word", F.coalesce("further", "root").alias("root"), "further"), f"roots-{k}")
        roots = moved.select("word", "root")
        if moved.where("further IS NOT NULL").isEmpty():
            return roots
    raise RuntimeError("the forms run in a circle")


def spelling_groups(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """The more common spelling that each word belongs to.

    ``occurrences`` has a row for each use of a ``word``. Words shorter than
    ``min_length`` characters or used less than ``min_count`` times are left out,
    and so are nulls. Returns ``(word, form, root, n, n_near, form_n)``: ``n`` uses
    of the word, ``n_near`` words one edit away, and as ``form`` the most used of
    these (of equal ones the first in code-point order), if it is used at least
    ``times`` as often as the word, which must be 2 or more; else null. ``root`` is
    where following the forms ends, the word itself if it has none.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    steps = SavedSteps(occurrences.sparkSession, "spelling")
    used = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = steps.save(used.where(F.col("n") >= min_count), "words")

    def end(word: str, other: str) -> Column:
        return F.struct(F.col(word).alias("word"), (-F.col(f"{other}_n")).alias("order"), F.col(other).alias("near"))

    ends = near_words(words).select(F.explode(F.array(end("one", "two"), end("two", "one"))).alias("e")).select("e.*")
    best = ends.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("order", "near")).alias("best"))
    joined = words.join(best, "word", "left")
    fits = -F.col("best.order") >= times * F.col("n")
    found = steps.save(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(fits, F.col("best.near")).alias("form"),
            F.when(fits, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    roots = _last_forms(found.where("form IS NOT NULL"), steps)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
