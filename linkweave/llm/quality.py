"""Judge text quality by the n-grams a text uses.

Two multinomials over hashed n-grams are counted: one over trusted documents,
one over the whole corpus. A document's score is the mean logarithm of how much
likelier its words and word pairs are under the first. How far these scores lie
from 0 depends on the size of the corpus, so the score that a document needs is
read off the trusted documents: all but the lowest of them reach it. Nothing is
drawn at random. Everything runs in Spark's own functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.components import SavedSteps

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BUCKETS = 10_000
#: Documents with fewer words are rejected.
MIN_WORDS = 50
#: Share of the trusted documents that may score below the least ratio for keeping a document.
TRUSTED_BELOW = 0.01
#: Parts of the trusted documents; to find the least ratio, each part is scored by what the others hold.
FOLDS = 10


@dataclass(frozen=True)
class GramWeights:
    """The log ratio of every bucket, and the least mean of them with which a document is kept."""

    buckets: list[float]
    min_ratio: float


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    """Words of a text: runs of characters other than white space. A null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def _repeated(windows: Column) -> Column:
    """Words that lie in windows of three words whose hash occurs twice or more in the array."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(all_: Column) -> Column:
        twice = lambda w, k: F.when((F.get(all_, k - 1)["h"] == w["h"]) | (F.get(all_, k + 1)["h"] == w["h"]), w["i"])
        return F.array_sort(F.filter(F.transform(all_, twice), lambda i: i.isNotNull()))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    several = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(several, let(placed, lambda p: let(starts(p), covered))).otherwise(0)


def _with_pairs(words: Column) -> Column:
    """Word hashes followed by the hashes of each two neighbours."""
    most = F.greatest(F.size(words) - 1, F.lit(0))
    return F.concat(words, F.transform(F.slice(words, 1, most), lambda h, i: F.xxhash64(h, F.get(words, i + 1))))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts, and ``grams``: buckets of the text's words and word pairs."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform(text_words(text), lambda w: F.xxhash64(w))

    def counts(words: Column) -> Column:
        windows = F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(words, i + 1), F.get(words, i + 2)),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            let(windows, _repeated).cast("long").alias("n_repeat_words"),
            F.transform(_with_pairs(words), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")).alias("grams"),
        )

    plain = F.length(F.translate(text, " \t\n\x0b\x0c\r", ""))
    return docs.select(
        "*",
        plain.cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(hashes, counts).alias("_counts"),
    ).select("*", "_counts.*").drop("_counts")


def _log_ratio(grams: Column, buckets: list[float], start: Column | int = 0) -> Column:
    """Mean weight of a text's grams, 0 if it has none; the weight of gram 0 stands at ``start``."""
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in buckets)), ",").cast("array<double>")
    total = F.aggregate(grams, F.lit(0.0), lambda s, g: s + F.get(table, g + start))
    return F.when(F.size(grams) > 0, total / F.size(grams)).otherwise(0.0)


def _log_ratios(trusted: list[int], everywhere: list[int]) -> list[float]:
    """The log ratio of each bucket's probabilities, 0 where the corpus has nothing."""
    good, total = sum(trusted) + BUCKETS, sum(everywhere) + BUCKETS
    pairs = zip(trusted, everywhere, strict=True)
    return [math.log((t + 1) / good * total / (n + 1)) if n else 0.0 for t, n in pairs]


def gram_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> GramWeights:
    """For each bucket, the log ratio of its probability in trusted documents to that in all documents.

    ``trusted`` lists the ids of trusted documents; all of them count, and all
    of ``docs`` count for the corpus side. The least ratio for keeping a
    document is the ``TRUSTED_BELOW`` quantile of the trusted documents that
    are long enough to be kept, or of all of them if none is. For it, no
    trusted document is scored by weights that it took part in, as these would
    favour it over equally good documents that nobody labelled. Without trusted
    text every weight is 0, and so is the least ratio.
    """
    chosen = trusted.select(id_col).distinct().withColumn("fold", F.pmod(F.xxhash64(id_col), F.lit(FOLDS)).cast("int"))

    def numbered(words: Column) -> Column:
        numbers = F.transform(_with_pairs(words), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
        return F.struct(F.size(words).alias("n_words"), numbers.alias("grams"))

    def counted(texts: DataFrame, *group: str) -> DataFrame:
        return texts.select(*group, F.explode("grams").alias("bucket")).groupBy(*group, "bucket").agg(F.count("*").alias("n"))

    found = let(F.transform(text_words(F.col(text_col)), lambda w: F.xxhash64(w)), numbered)
    # The only join that moves texts. It takes the same way at every size, and both steps below read its result.
    steps = SavedSteps(docs.sparkSession, "quality")
    known = docs.select(id_col, text_col).join(chosen.hint("merge"), id_col).select("fold", found.alias("f")).select("fold", "f.*")
    known = steps.save(known, "trusted")
    everywhere, in_trusted = [0] * BUCKETS, [0] * BUCKETS
    in_fold = [[0] * BUCKETS for _ in range(FOLDS)]
    for bucket, n in counted(docs.select(found.alias("f")).select("f.grams")).collect():
        everywhere[bucket] = n
    for fold, bucket, n in counted(known, "fold").collect():
        in_trusted[bucket] += n
        in_fold[fold][bucket] = n
    if not any(in_trusted):
        return GramWeights([0.0] * BUCKETS, 0.0)
    others = [[a - b for a, b in zip(in_trusted, own, strict=True)] for own in in_fold]
    by_others = [w for rest in others for w in _log_ratios(rest, everywhere)]

    ratio = _log_ratio(F.col("grams"), by_others, F.col("fold") * BUCKETS)
    scores = known.select("n_words", ratio.alias("ratio"))
    quantile = lambda ratio: F.percentile_approx(ratio, TRUSTED_BELOW, 10_000)
    long_enough = F.when(F.col("n_words") >= MIN_WORDS, F.col("ratio"))
    least = scores.where("n_words > 0").agg(F.coalesce(quantile(long_enough), quantile(F.col("ratio")))).first()[0]
    return GramWeights(_log_ratios(in_trusted, everywhere), least)


def judge_quality(docs: DataFrame, weights: GramWeights, text_col: str = "text") -> DataFrame:
    """Add the base counts, ``base_failed``, ``log_ratio`` and ``kept`` to every row.

    A text fails the base rules with fewer than 50 words, or if more than half
    of its words lie in repeated windows of three words. A null or empty text
    has no words, a ratio of 0, and fails. Clashing columns are replaced.
    """
    new = ("word_chars", "n_symbols", "n_dup_lines", "n_words", "n_repeat_words", "grams", "_counts", "base_failed", "log_ratio", "kept")
    rest = docs.select(*[c for c in docs.columns if c.lower() not in new])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = text_statistics(rest, text_col)
    ratio = _log_ratio(F.col("grams"), weights.buckets)
    judged = counted.withColumn("base_failed", failed).withColumn("log_ratio", ratio).drop("grams")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= weights.min_ratio))
