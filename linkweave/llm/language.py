"""Identify languages with one Bloom filter of frequent n-grams per language.

The filters are bit-sliced: row ``i`` of the table holds bit ``i`` of every
language's filter as one bit mask. An n-gram's rows, combined with AND, give
all languages that contain it at once. A text counts these hits for each
language, subtracts the hits that the filter's false positives alone would
give, and takes the language with most of what is left.

An n-gram has four characters, but two where a character stands for a syllable
or a word: longer ones hardly ever repeat in such scripts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.arrow import each, release_memory, text_function, text_slices
from linkweave.llm.words import mix

GRAM = 4
#: N-grams that a language's filter holds at most.
MAX_GRAMS = 20_000
#: It holds those that make up at least 1 / MAX_GRAMS of the language's text, and rarer ones until all cover this share.
MIN_COVER = 0.5
# Code points of scripts with a character for each syllable or word: Ethiopic, kana and bopomofo, Han, Yi, Hangul.
SYLLABIC = [(0x1200, 0x139F), (0x3040, 0x312F), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xAC00, 0xD7A3), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
FILTER_ROWS = 1 << 18
FILTER_HASHES = 2
#: Training texts per language; every one of them counts where there are fewer.
DOCS_PER_LANGUAGE = 2_000
UNKNOWN = "und"
#: Characters of a text looked at together, which bounds the memory for very long texts.
SLICE_CHARS = 1 << 20
#: Bytes of training texts whose n-grams are counted together.
COUNTED_BYTES = 4 << 20

_FACTORS = np.random.default_rng(11).integers(1, 2**63, GRAM, dtype=np.uint64) | np.uint64(1)
_letters: np.ndarray | None = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters[codes]


def text_grams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the character n-grams of a text, in slices.

    Letters are lower-cased; every stretch of other characters, and either end
    of the text, counts as one space.
    """
    for i in range(0, len(text or ""), SLICE_CHARS):
        piece = f" {text[i : i + SLICE_CHARS].lower()} "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _is_letter(codes)
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[0] = True
        codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
        n = len(codes) - GRAM + 1
        if letter.any():
            if n < 1:  # a single letter with its spaces
                codes, n = np.pad(codes, (0, 1 - n), constant_values=32), 1
            grams = sum(codes[k : k + n] * _FACTORS[k] for k in range(GRAM))
            if codes.max() >= SYLLABIC[0][0]:
                syllabic = np.logical_or.reduce([(codes >= a) & (codes <= b) for a, b in SYLLABIC])
                short = syllabic[:-1] | syllabic[1:]
                pairs = codes[:-1] * _FACTORS[0] + codes[1:] * _FACTORS[1]
                grams = np.concatenate([grams[~short[:n]], pairs[short]])
            yield mix(grams)


def _rows_of(grams: np.ndarray) -> list[np.ndarray]:
    step = grams >> np.uint64(32) | np.uint64(1)
    return [((grams + step * np.uint64(k)) % np.uint64(FILTER_ROWS)).astype(np.int64) for k in range(FILTER_HASHES)]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced filters: bit ``l`` of ``slices[w][i]`` is bit ``i`` of the filter of language ``64 * w + l``."""

    languages: list[str]
    slices: np.ndarray
    false_rates: list[float]

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters of the given n-gram hashes per language; earlier languages win ties."""
        slices = np.zeros((-(-len(grams) // 64) or 1, FILTER_ROWS), np.uint64)
        rates = []
        for k, own in enumerate(grams.values()):
            word, bit = slices[k // 64], np.uint64(1 << k % 64)
            for rows in _rows_of(own):
                word[rows] |= bit
            rates.append(float(np.count_nonzero(word & bit) / FILTER_ROWS) ** FILTER_HASHES)
        return cls(list(grams), slices, rates)

    def identify(self, text: str | None) -> dict:
        """The language with most n-grams beyond its false positives, and their share of all n-grams."""
        hits, total = np.zeros(len(self.languages)), 0
        for grams in text_grams(text):
            total += len(grams)
            for w, word in enumerate(self.slices):
                masks = word[(rows := _rows_of(grams))[0]]
                for more in rows[1:]:
                    masks &= word[more]
                for k in range(64 * w, min(64 * w + 64, len(self.languages))):
                    hits[k] += np.count_nonzero(masks & np.uint64(1 << k % 64))
        if not total or not self.languages:
            return {"lang_pred": UNKNOWN, "score": 0.0}
        rates = np.array(self.false_rates)
        shares = np.clip((hits / total - rates) / (1 - rates), 0, 1)
        best = int(np.argmax(shares))
        return {"lang_pred": self.languages[best], "score": float(shares[best])}


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every n-gram for each language, for some MB of texts at a time."""
    for batch in batches:
        start = 0
        for part in text_slices(batch.column(1), 10_000, COUNTED_BYTES):
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).slice(start, len(part)).to_pylist(), part.to_pylist(), strict=True):
                texts.setdefault(lang, []).extend(text_grams(text))
            start += len(part)
            for lang, grams in texts.items():
                if grams:
                    found, counts = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": pa.array([lang] * len(found)), "gram": found.view(np.int64), "n": counts}
                    )
    release_memory()


def _least_counts(counts: DataFrame) -> dict[str, float]:
    """For each language, how often an n-gram must occur to enter the filter.

    A fraction is the share of the n-grams of the next lower count that doesn't fit in.
    """
    sizes = counts.groupBy("lang", "n").agg(F.count("*").alias("grams")).toPandas()
    least = {}
    for lang, own in sizes.sort_values("n", ascending=False).groupby("lang"):
        total, held, covered = int((own["n"] * own["grams"]).sum()), 0, 0
        for n, grams in zip(own["n"].tolist(), own["grams"].tolist(), strict=True):
            if n * MAX_GRAMS < total and (covered >= MIN_COVER * total or held >= MAX_GRAMS):
                break
            least[lang] = n + 1 - min(1.0, (MAX_GRAMS - held) / grams)
            held, covered = held + grams, covered + n * grams
    return least


def train_filters(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = DOCS_PER_LANGUAGE,
) -> LanguageFilters:
    """Learn the filters from texts with known languages; rows without either are ignored.

    About ``docs_per_language`` whole texts of each language count, chosen by
    a hash of their id; all of them if there are fewer.
    """
    known = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("h")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageFilters.build({})
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))])
    chosen = known.where(F.pmod("h", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).select("lang", "text")
    counts = chosen.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    least = _least_counts(counts)
    if not least:
        return LanguageFilters.build({})
    enough = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    drawn = F.shiftrightunsigned("gram", 50) / (1 << 14)  # from 0 to 1, the same for an n-gram in every run
    rows = counts.where(F.col("n") + drawn >= enough[F.col("lang")]).select("lang", "gram").toPandas()
    grams = {k: g["gram"].to_numpy(np.int64).view(np.uint64) for k, g in rows.groupby("lang")}
    return LanguageFilters.build({k: grams[k] for k in sorted(grams, key=lambda k: (-sizes[k], k))})


def identify_language(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1); they replace columns of the same names.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned. Ties go to the language with more
    training texts.
    """
    identify = text_function(lambda: each(filters.identify), "struct<lang_pred: string, score: double>")
    rest = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "_found")]
    found = docs.select(*rest, identify(docs[text_col]).alias("_found"))
    return found.select(*rest, "_found.lang_pred", "_found.score")
