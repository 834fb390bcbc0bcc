"""Remove long passages that an earlier document already holds.

Texts are recompressed as in grammar compression: each round names short runs
of one symbol and then pairs of neighbours, a pair being chosen by a bit of
either symbol's name. A name is the hash of what it stands for, so equal
passages get equal names in every task, but for a few symbols at their ends.
Symbols start at the same words in all copies of a passage; the passages that
begin at the least names of their surroundings are the index. Two texts with
``window`` equal words in a row always share one of them.

Spark rounds then find the indexed passages that several documents hold,
compare all windows around these word by word (by 128-bit hashes), and remove
the words of every window that a document with a smaller id has too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.arrow import each, row_function, text_function
from linkweave.llm.components import SavedSteps
from linkweave.llm.words import long_sequence_hashes, mix, word_hashes, word_spans

WINDOW = 50
ROUNDS = 2
#: A symbol of round r stands for 2**r words at most. Symbols this far from the ends of equal passages are the same.
MARGIN = sum(2 * 2**r - 1 for r in range(1, ROUNDS + 1))
#: Bits of the table that tells documents with shared passages from most others, whatever the number of documents.
FILTER_BITS = 1 << 22


def recompress(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Names and start words of the symbols after the given rounds."""
    starts, lengths = np.arange(len(names)), np.ones(len(names), np.int64)
    for r in range(1, rounds + 1):
        most = 2**r
        # Runs of one symbol, unless they are longer than a symbol may be.
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        count = np.diff(np.append(first, len(names)))
        total = count * lengths[first]
        short = (count > 1) & (total <= most)
        keep = np.ones(len(names), bool)
        keep[_after(first[short], count[short])] = False
        names, lengths = names.copy(), lengths.copy()
        names[first[short]] = mix(names[first[short]] * np.uint64(31) + count[short].astype(np.uint64))
        lengths[first[short]] = total[short]
        names, starts, lengths = names[keep], starts[keep], lengths[keep]
        # Pairs of a left and a right symbol; no symbol can be in two of them.
        left = (mix(names + np.uint64(r)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(left[:-1] & ~left[1:] & (lengths[:-1] + lengths[1:] <= most))
        names[pair] = mix(names[pair] * np.uint64(0x9E3779B97F4A7C15) + names[pair + 1])
        lengths[pair] += lengths[pair + 1]
        keep = np.ones(len(names), bool)
        keep[pair + 1] = False
        names, starts, lengths = names[keep], starts[keep], lengths[keep]
    return names, starts


def _after(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places after the first one of each run."""
    rest = count - 1
    if not len(rest):
        return np.zeros(0, np.int64)
    return np.repeat(first + 1 - (np.cumsum(rest) - rest), rest) + np.arange(rest.sum())


def _least_in_ranges(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, by ranges of doubled width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _widths(window: int) -> tuple[int, int]:
    """Words over which one indexed passage starts, and words of such a passage."""
    free = window - MARGIN
    if free < 12:
        raise ValueError(f"the window must have at least {MARGIN + 12} words")
    return free // 2, free - free // 2


def index_passages(text: str | None, window: int = WINDOW) -> dict:
    """Digest of a text's words, and the names and start words of its indexed passages."""
    hashes, _, _ = word_hashes((text or "").encode())
    n = len(hashes)
    out = {"n": n, "a": 0, "b": 0, "names": [], "starts": []}
    if n < window:
        return out
    out["a"], out["b"] = (int(long_sequence_hashes(hashes, n, seed=k)[0].view(np.int64)) for k in (1, 2))
    spread, size = _widths(window)
    names, starts = recompress(hashes)
    # Half a hash and the place in one number: the least of a range is its first least name.
    order = np.full(n, 2**32 - 1, np.uint64)
    order[starts] = mix(names) >> np.uint64(32)
    chosen = _least_in_ranges(order << np.uint64(32) | np.arange(n, dtype=np.uint64), spread) & np.uint64(2**32 - 1)
    chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])].astype(np.int64)
    chosen = chosen[chosen <= n - size]
    out["names"] = long_sequence_hashes(hashes, size)[chosen].view(np.int64).tolist()
    out["starts"] = chosen.tolist()
    return out


def windows_around(text: str, starts: list[int], window: int) -> dict:
    """128-bit hashes and start words of all windows that hold an indexed passage of ``starts``."""
    hashes, _, _ = word_hashes(text.encode())
    _, size = _widths(window)
    change = np.zeros(len(hashes) + 2, np.int64)
    at = np.array(starts)
    np.add.at(change, np.maximum(at + size - window, 0), 1)
    np.add.at(change, at + 1, -1)
    near = np.flatnonzero(np.cumsum(change)[: len(hashes) - window + 1])
    a, b = (long_sequence_hashes(hashes, window, seed=k)[near].view(np.int64) for k in (1, 2))
    return {"a": a.tolist(), "b": b.tolist(), "start": near.tolist()}


def without_windows(text: str | None, starts: list[int] | None, window: int, whole: bool) -> dict:
    """``text`` without the words of the windows at ``starts`` (all words if ``whole``) and the white space after them."""
    data = (text or "").encode()
    begins, _ = word_spans(data)
    n = len(begins)
    gone = np.full(n, whole)
    if starts:
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, np.array(starts), 1)
        np.add.at(change, np.array(starts) + window, -1)
        gone |= np.cumsum(change)[:-1] > 0
    if gone.any():
        edges = np.append(begins, len(data))
        stretch = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        parts, at = [], 0
        for first, after in stretch.reshape(-1, 2):
            parts.append(data[at : edges[first]])
            at = edges[after]
        text = b"".join([*parts, data[at:]]).decode()
    return {"n_words": n, "n_removed": int(gone.sum()), "kept_text": text or ""}


def _maybe_in(ids: DataFrame) -> Column:
    """A condition on column ``id``: true for every id in ``ids``, false for most others.

    The table behind it has a fixed size; with very many ids it lets more
    others through, which costs time but changes no result.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    slots = ids.select(slot.alias("slot")).selectExpr("slot div 64 AS word", "shiftleft(1L, int(slot % 64)) AS bit")
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in slots.groupBy("word").agg(F.bit_or("bit")).collect():
        table[word] = bits

    def test(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False)
        return pa.array((table[at // 64] >> (at % 64) & 1).astype(bool))

    return F.arrow_udf(test, "boolean")(slot)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also stand in a document with a smaller id.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, which replace columns of
    the same names; kept words keep the white space after them. Windows are
    judged on the input, not on what is left. Ids are whole numbers; rows with
    equal ids count as one document. Rows without an id are kept whole and
    aren't compared. A null text gives an empty one.
    """
    steps = SavedSteps(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    draw = text_function(
        lambda: each(lambda text: index_passages(text, window)),
        "struct<n: int, a: bigint, b: bigint, names: array<bigint>, starts: array<int>>",
    )
    index = steps.save(texts.select("id", draw(F.col("text")).alias("s")).select("id", "s.*").where(f"n >= {window}"), "index")

    # Whole copies of an earlier document lose all words and hold nothing new for others.
    digests = index.select("id", "a", "b")
    firsts = digests.groupBy("a", "b").agg(F.min("id").alias("first_id"))
    copies = steps.save(digests.join(firsts, ["a", "b"]).where("id > first_id").select("id").distinct(), "copies")
    passages = index.join(copies, "id", "left_anti").select("id", F.explode(F.arrays_zip("names", "starts")).alias("p"))
    passages = passages.select("id", F.col("p.names").alias("name"), F.col("p.starts").alias("start"))
    shared = passages.groupBy("name").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    around = passages.join(shared.select("name"), "name").groupBy("id").agg(F.collect_set("start").alias("starts"))
    around = steps.save(around, "shared")

    cut = row_function(
        lambda text, starts: windows_around(text, starts, window),
        "struct<a: array<bigint>, b: array<bigint>, start: array<int>>",
    )
    candidates = texts.where(_maybe_in(around)).join(around, "id").where("text IS NOT NULL")
    windows = candidates.select("id", cut("text", "starts").alias("w")).select(
        "id", F.explode(F.arrays_zip("w.a", "w.b", "w.start")).alias("w")
    )
    windows = steps.save(windows.select("id", "w.*"), "windows")
    repeated = windows.groupBy("a", "b").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    gone = windows.join(repeated, ["a", "b"]).where("id > least").groupBy("id").agg(F.collect_set("start").alias("starts"))
    gone = gone.withColumn("whole", F.lit(False)).unionByName(
        copies.select("id", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("whole"))
    )
    gone = steps.save(gone, "gone")

    finish = row_function(
        lambda text, starts, whole: without_windows(text, starts, window, bool(whole)),
        "struct<n_words: int, n_removed: int, kept_text: string>",
    )
    names = ("n_words", "n_removed", "kept_text")
    rest = [c for c in docs.columns if c.lower() not in names]
    packed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*rest).alias("row"))
    touched = F.coalesce(F.col("id").isNotNull() & _maybe_in(gone), F.lit(False))
    packed = packed.withColumn("touched", touched)
    none = [F.lit(None).cast("array<int>").alias("starts"), F.lit(False).alias("whole")]
    both = (
        packed.where("touched").join(gone, "id", "left").select("text", "row", "starts", "whole")
        .unionByName(packed.where("NOT touched").select("text", "row", *none))
    )
    done = both.select("row", finish("text", "starts", "whole").alias("f"))
    return done.select("row.*", *[f"f.{n}" for n in names])
