"""Find licences in texts by the places of their rare words.

Licence templates are indexed by their words that few documents hold. A text's
own occurrences of these words look up where the words stand in each template;
occurrences at the same distance from their place in the template support one
position of it. A template with enough support is reported if its key phrase
stands in the text where the template has it. Plain licence names are found as
well, as phrases. Everything runs in Spark's own functions.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.quality import let

#: Licence names as phrases of whole words, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_GPL, _BY_FSF = "gnu general public license", "as published by the free software foundation"
#: Wordings of the GPL's file headers. They name the licence in full, as those of the LGPL and AGPL differ only there.
_GPL_HEADERS = [
    (f"gpl-{v}.0", wording, f"under the terms of the {wording}")
    for v in (2, 3)
    for wording in (
        f"{_GPL} {_BY_FSF} either version {v} of the license",
        f"{_GPL} {_BY_FSF} version {v} of the license",
        f"{_GPL} version {v} {_BY_FSF}",
    )
]
#: Label, key phrase and wording of notices; the key phrase is part of the wording.
TEMPLATES = [
    *_GPL_HEADERS,
    ("gpl-2.0", "public license version 2", "licensed under the gnu general public license version 2"),
    ("gpl-3.0", "public license version 3", "licensed under the gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-4.0", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    ("cc-by-nd-4.0", "cc by nd 4 0", "licensed under cc by nd 4 0"),
    ("mit", "released under the mit license", "released under the mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software",
        "permission to use copy modify and or distribute this software for any purpose with or without fee"
        " is hereby granted",
    ),
]
#: Words of each template in the index, the rarest first.
INDEXED_WORDS = 6
#: Share of a template's indexed words that must stand in place.
MIN_SUPPORT = 0.6

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters (lower-cased), digits and characters beyond ASCII."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN), lambda w: w != "")


def document_frequencies(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """The number of texts that hold each word of the templates; all texts count."""
    vocabulary = sorted({w for _, _, wording in TEMPLATES for w in wording.split()})
    held = F.array_distinct(F.filter(plain_words(F.col(text_col)), lambda w: w.isin(vocabulary)))
    rows = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    return {w: 0 for w in vocabulary} | {r["word"]: r["n"] for r in rows}


def _index(frequencies: dict[str, int]) -> tuple[dict[str, list[tuple[int, int]]], list[int]]:
    """Places of each rare word as (template, position), and the number of indexed places of each template."""
    places, sizes = defaultdict(list), []
    for t, (_, _, wording) in enumerate(TEMPLATES):
        words = wording.split()
        rarest = sorted(range(len(words)), key=lambda i: (frequencies.get(words[i], 0), i))[:INDEXED_WORDS]
        for i in rarest:
            places[words[i]].append((t, i))
        sizes.append(len(rarest))
    return dict(places), sizes


def _list(values: list, kind: str) -> Column:
    return F.expr(f"array({', '.join(map(repr, values))})").cast(f"array<{kind}>")


def _phrase_places(words: Column, phrase: str) -> Column:
    """Start words of a phrase's occurrences."""
    first, *rest = phrase.split()

    def start(word: Column, i: Column) -> Column:
        here = word == first
        for k, other in enumerate(rest, 1):
            here = here & (F.get(words, i + k) == other)
        return F.when(here, i)

    found = F.filter(F.transform(words, start), lambda i: i.isNotNull())
    return F.when(F.array_contains(words, phrase.split()[-1]), found).otherwise(F.array().cast("array<int>"))


def _templates_found(words: Column, places: dict[str, list[tuple[int, int]]], sizes: list[int]) -> Column:
    """Template numbers with support and key phrase in place, each with its share of supporting words."""
    posting = lambda t, i: f"named_struct('t', {t}, 'i', {i})"
    entries = [f"'{w}', array({', '.join(posting(t, i) for t, i in at)})" for w, at in sorted(places.items())]
    postings = F.expr(f"map({', '.join(entries)})")
    need = _list([max(1, math.ceil(MIN_SUPPORT * n)) for n in sizes], "int")
    size = _list(sizes, "int")
    phrases = _list([phrase for _, phrase, _ in TEMPLATES], "string")
    lengths = _list([len(phrase.split()) for _, phrase, _ in TEMPLATES], "int")
    offsets = _list([wording[: re.search(rf"\b{phrase}\b", wording).start()].count(" ") for _, phrase, wording in TEMPLATES], "int")

    rare = F.filter(
        F.transform(words, lambda w, i: F.when(w.isin(sorted(places)), F.struct(w.alias("w"), i.alias("i")))),
        lambda hit: hit.isNotNull(),
    )
    positions = F.flatten(
        F.transform(
            rare,
            lambda hit: F.transform(
                F.try_element_at(postings, hit["w"]), lambda p: F.struct(p["t"].alias("t"), (hit["i"] - p["i"]).alias("at"))
            ),
        )
    )

    def supported(all_: Column) -> Column:
        # Equal positions lie side by side: the run that starts here must be long enough.
        def support(p: Column, k: Column) -> Column:
            run = F.size(F.filter(F.slice(all_, k + 1, INDEXED_WORDS), lambda other: other == p))
            start = p["at"] + F.get(offsets, p["t"])
            phrase = F.array_join(F.slice(words, F.greatest(start, F.lit(0)) + 1, F.get(lengths, p["t"])), " ")
            good = (F.get(all_, k + F.get(need, p["t"]) - 1) == p) & (start >= 0)
            return F.when(good & (phrase == F.get(phrases, p["t"])), F.struct(p["t"].alias("t"), (run / F.get(size, p["t"])).alias("share")))

        return F.filter(F.transform(all_, support), lambda found: found.isNotNull())

    return let(F.array_sort(positions), supported)


def scan_licenses(docs: DataFrame, frequencies: dict[str, int], text_col: str = "text") -> DataFrame:
    """Add the licences of every text; new columns replace those of the same names.

    ``n_words``; ``places``, the start words of all licence names; ``base_labels``
    for these names; ``labels`` with those of the templates too, both sorted;
    ``score``, the largest share of a template's rare words found in place (0
    without any). A null or empty text has no words, places or labels.
    """
    places, sizes = _index(frequencies)
    names = _list([label for label, _, _ in TEMPLATES], "string")
    none = F.array().cast("array<string>")

    def scan(words: Column) -> Column:
        by_phrase = F.struct(*[_phrase_places(words, p).alias(f"p{k}") for k, p in enumerate(PHRASES)])
        return F.struct(
            F.size(words).alias("n_words"), by_phrase.alias("found"), _templates_found(words, places, sizes).alias("templates")
        )

    new = ("n_words", "places", "base_labels", "labels", "score", "_scan")
    rest = [c for c in docs.columns if c.lower() not in new]
    scanned = docs.select(*rest, let(plain_words(F.col(text_col)), scan).alias("_scan"))
    found = [F.col(f"_scan.found.p{k}") for k in range(len(PHRASES))]
    base = F.concat(*[F.when(F.size(at) > 0, F.array(F.lit(label))).otherwise(none) for at, label in zip(found, PHRASES.values(), strict=True)])
    more = F.transform("_scan.templates", lambda t: F.get(names, t["t"]))
    return scanned.select(
        *rest,
        F.col("_scan.n_words").alias("n_words"),
        F.array_sort(F.concat(*found)).alias("places"),
        F.array_sort(F.array_distinct(base)).alias("base_labels"),
        F.array_sort(F.array_distinct(F.concat(base, more))).alias("labels"),
        F.coalesce(F.array_max(F.transform("_scan.templates", lambda t: t["share"])), F.lit(0.0)).alias("score"),
    )
