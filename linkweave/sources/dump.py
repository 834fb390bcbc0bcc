"""Frame a wiki XML dump, stored as a table of text lines, into page records.

A dump file is its lines in ``line_no`` order joined by newlines.  A record
runs from a literal ``<page>`` to the first following ``</page>``; when
another ``<page>`` comes first, the earlier start is dropped.  A start that is
never closed gives no record, and text outside records is skipped.

The framing is parallel and does not depend on how the input is split.  Each
file is cut into chunks of ``chunk_lines`` consecutive lines.  Only lines that
contain a page tag matter for the framing, and there are about two of them per
page, so a small per-chunk summary built from them carries the state that
crosses chunk boundaries: whether a record is still open when the chunk starts
and how many records ended in earlier chunks.  The line table itself is then
shuffled once, by ``(file, chunk)``, where a window assigns every line to the
record it belongs to.  Records that stay inside one chunk are assembled
without a further shuffle; only records that cross a chunk boundary are
regrouped.  No file, however large, is ever processed by a single task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkweave.functions.markup import PAGE_END, PAGE_START

# Default number of lines per framing chunk: large enough that the per-chunk
# summary stays small (one row per chunk), small enough that one chunk of lines
# sorts comfortably inside a task.
DEFAULT_CHUNK_LINES = 1 << 16


@dataclass(frozen=True)
class RecordTags:
    """The literal start and end tags that delimit a record, matched byte for byte.

    The tags must be non-empty, hold no newline, and no match of one may
    overlap a match of the other (neither contains the other, and no end of
    one is the beginning of the other), so that scanning a line for both at
    once finds exactly the occurrences a scan for each alone would.
    """

    start: str = PAGE_START
    end: str = PAGE_END

    def __post_init__(self) -> None:
        a, b = self.start, self.end
        if not a or not b or "\n" in a or "\n" in b:
            raise ValueError("record tags must be non-empty and hold no newline")
        overlap = a in b or b in a or any(
            a[-k:] == b[:k] or b[-k:] == a[:k] for k in range(1, min(len(a), len(b)))
        )
        if overlap:
            raise ValueError(f"record tags {a!r} and {b!r} can overlap")

    @property
    def any_tag(self) -> str:
        return f"{re.escape(self.start)}|{re.escape(self.end)}"

    @property
    def inline_record(self) -> str:
        # One record completely inside one line.  (?s) lets "." cross any line
        # terminator character that may sit inside a line's text.
        s, e = re.escape(self.start), re.escape(self.end)
        return f"(?s){s}(?:(?!{s}).)*?{e}"


PAGE_TAGS = RecordTags()

_UNBOUNDED = Window.unboundedPreceding

_PIECES = "array<struct<rec:bigint,sub:int,text:string,is_head:boolean,ordinal:bigint>>"


@dataclass(frozen=True)
class Framing:
    """Result of framing a dump.

    ``records``: one row per complete record, ``(file, ordinal, start_line,
    xml)``.  ``unclosed``: one row per ``<page>`` that is never closed,
    ``(file, start_line)``.
    """

    records: DataFrame
    unclosed: DataFrame


def _has_tag(line: Column, tags: RecordTags) -> Column:
    """Cheap test that a line may hold a tag."""
    return line.contains(tags.start) | line.contains(tags.end)


def _tag_kinds(line: Column, tags: RecordTags) -> Column:
    """The line's page tags in order, ``S`` for a start and ``E`` for an end.

    NULL for lines without a page tag; the regular expression only runs on
    lines that pass the cheap containment test.
    """
    found = F.regexp_extract_all(line, F.lit(tags.any_tag), 0)
    kinds = F.array_join(F.transform(found, lambda t: F.when(t == tags.start, "S").otherwise("E")), "")
    return F.when(_has_tag(line, tags), F.nullif(kinds, F.lit("")))


def _kind_summary(df: DataFrame) -> DataFrame:
    """Add first/last tag kind, in-line record count and in-line unclosed starts."""
    kinds = F.col("kinds")
    n = F.length(kinds)
    return df.select(
        "*",
        F.substr(kinds, F.lit(1), F.lit(1)).alias("first_kind"),
        F.substr(kinds, n, F.lit(1)).alias("last_kind"),
        # A start directly followed by an end closes a record inside the line.
        ((n - F.length(F.replace(kinds, F.lit("SE"), F.lit("")))) / 2).cast("int").alias("n_inline"),
        # A start directly followed by another start is dropped.
        (n - F.length(F.regexp_replace(kinds, "S(?=S)", ""))).cast("int").alias("n_restarted"),
    )


def _chunk_tags(base: DataFrame, tags: RecordTags) -> DataFrame:
    """One row per chunk of every file: its tagged lines ``tl`` and what they amount to.

    A single aggregation per ``(file, chunk)`` collects the chunk's tagged
    lines in order (about two per page, at most ``chunk_lines``), and array
    functions read the chunk's first and last tag and the records closed
    inside it.
    """
    tag = F.struct(
        F.col("line_no"), F.col("first_kind"), F.col("last_kind"), F.col("n_inline"), F.col("n_restarted")
    )
    summary = _kind_summary(base.select("file", "chunk", "line_no", _tag_kinds(F.col("line"), tags).alias("kinds")))
    per_chunk = summary.groupBy("file", "chunk").agg(
        F.array_sort(F.collect_list(F.when(F.col("kinds").isNotNull(), tag))).alias("tl")
    )
    tl = F.col("tl")
    k = F.size(tl)
    pairs = F.arrays_zip(
        F.slice(tl, 1, F.greatest(k - 1, F.lit(0))).alias("a"), F.slice(tl, 2, F.greatest(k - 1, F.lit(0))).alias("b")
    )
    inner_closes = F.size(F.filter(pairs, lambda p: (p["a"]["last_kind"] == "S") & (p["b"]["first_kind"] == "E")))
    return per_chunk.select(
        "file",
        "chunk",
        "tl",
        F.get(tl, 0)["first_kind"].alias("c_first_kind"),
        F.get(tl, k - 1)["last_kind"].alias("c_last_kind"),
        F.get(tl, k - 1)["line_no"].alias("c_last_line"),
        (F.aggregate(tl, F.lit(0), lambda acc, x: acc + x["n_inline"]) + inner_closes).alias("c_inner_ends"),
    )


def _chunks(chunk_tags: DataFrame) -> DataFrame:
    """The state that crosses chunk boundaries, one row per chunk.

    One window per file over a few numbers per chunk adds the neighbouring
    chunks' tags, ``carry`` (the start line of a record still open when the chunk
    begins, else -1) and ``end_offset`` (records ended in earlier chunks of the file).
    """
    by_file = Window.partitionBy("file").orderBy("chunk")
    before = by_file.rowsBetween(_UNBOUNDED, -1)
    after = Window.partitionBy("file").orderBy(F.desc("chunk")).rowsBetween(_UNBOUNDED, -1)
    chunks = chunk_tags.drop("tl").select(
        "*",
        F.last("c_last_kind", ignorenulls=True).over(before).alias("prev_kind_c"),
        F.last("c_last_line", ignorenulls=True).over(before).alias("prev_line_c"),
        F.last("c_first_kind", ignorenulls=True).over(after).alias("next_kind_c"),
    )
    boundary_close = F.coalesce(
        ((F.col("c_first_kind") == "E") & (F.col("prev_kind_c") == "S")).cast("long"), F.lit(0)
    )
    return chunks.select(
        "*",
        F.when(F.col("prev_kind_c") == "S", F.col("prev_line_c")).otherwise(F.lit(-1)).alias("carry"),
        F.coalesce(F.sum(F.col("c_inner_ends") + boundary_close).over(before), F.lit(0)).alias("end_offset"),
    )


def _unclosed(chunks: DataFrame) -> DataFrame:
    """``(file, start_line)``, one row per ``<page>`` that is never closed."""
    tl = F.col("tl")
    lines = chunks.select(
        "file", "next_kind_c", "tl", F.posexplode(tl).alias("i", "t")
    ).select(
        "file",
        F.col("t")["line_no"].alias("line_no"),
        F.col("t")["n_restarted"].alias("n_restarted"),
        F.col("t")["last_kind"].alias("last_kind"),
        F.coalesce(F.get(tl, F.col("i") + 1)["first_kind"], F.col("next_kind_c")).alias("next_kind"),
    )
    n = F.col("n_restarted") + (
        (F.col("last_kind") == "S") & (F.coalesce(F.col("next_kind"), F.lit("")) != "E")
    ).cast("int")
    return (
        lines.select("file", "line_no", n.alias("n"))
        .where(F.col("n") > 0)
        .select("file", F.col("line_no").alias("start_line"), F.explode(F.sequence(F.lit(1), "n")).alias("_k"))
        .drop("_k")
    )


def frame_dump(
    lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, tags: RecordTags = PAGE_TAGS
) -> Framing:
    """Frame ``lines(file, line_no, line)`` into records delimited by ``tags``.

    The result does not depend on ``chunk_lines``; it only sets how many lines
    one framing task sorts.
    """
    if chunk_lines < 1:
        raise ValueError("chunk_lines must be positive")
    base = lines.select(
        "file",
        F.col("line_no").cast("long").alias("line_no"),
        "line",
        F.floor(F.col("line_no") / chunk_lines).cast("long").alias("chunk"),
    ).where(F.col("chunk").isNotNull())  # as the joins below ask, so that they share one exchange
    chunk_tags = _chunk_tags(base, tags)
    chunks = _chunks(chunk_tags)
    chunk_state = chunks.select("file", "chunk", "carry", "end_offset")
    next_kinds = chunks.select("file", "chunk", "next_kind_c")
    unclosed = _unclosed(chunk_tags.select("file", "chunk", "tl").join(next_kinds, ["file", "chunk"]))

    # The one shuffle of the line text: by (file, chunk), for the window.
    w = Window.partitionBy("file", "chunk").orderBy("line_no")
    earlier = w.rowsBetween(_UNBOUNDED, -1)
    lined = _kind_summary(
        base.select("*", _tag_kinds(F.col("line"), tags).alias("kinds")).join(chunk_state, ["file", "chunk"], "left")
    )
    tagged_line = F.col("kinds").isNotNull()
    marker = F.when(tagged_line, F.when(F.col("last_kind") == "S", F.col("line_no")).otherwise(F.lit(-1)))
    lined = lined.withColumn(
        "open_rec", F.coalesce(F.last(marker, ignorenulls=True).over(earlier), F.col("carry"), F.lit(-1))
    )
    closes = tagged_line & (F.col("first_kind") == "E") & (F.col("open_rec") >= 0)
    lined = lined.withColumn("closes", closes).withColumn(
        "ends", F.when(tagged_line, F.col("n_inline") + F.col("closes").cast("int")).otherwise(F.lit(0))
    )
    lined = lined.withColumn(
        "ord_base", F.col("end_offset") + F.coalesce(F.sum("ends").over(earlier), F.lit(0))
    )

    # Every line yields pieces: whole records that open and close inside it,
    # the tail of a record starting on it, the head of the record it closes,
    # or the whole line when it lies inside a record.  A record is keyed by
    # its start line and, for records inside one line, its place there.
    def piece(rec, sub, text, is_head, ordinal):
        return F.struct(
            rec.cast("long").alias("rec"),
            sub.cast("int").alias("sub"),
            text.alias("text"),
            is_head.alias("is_head"),
            ordinal.cast("long").alias("ordinal"),
        )

    no_ordinal = F.lit(None)
    head = F.when(
        F.col("closes"),
        piece(
            F.col("open_rec"),
            F.lit(0),
            F.concat(F.substring_index("line", tags.end, 1), F.lit(tags.end)),
            F.lit(True),
            F.col("ord_base") + 1,
        ),
    )
    tail = F.when(
        tagged_line & (F.col("last_kind") == "S"),
        piece(
            F.col("line_no"),
            F.lit(0),
            F.concat(F.lit(tags.start), F.substring_index("line", tags.start, -1)),
            F.lit(False),
            no_ordinal,
        ),
    )
    middle = F.when(
        ~tagged_line & (F.col("open_rec") >= 0),
        piece(F.col("open_rec"), F.lit(0), F.col("line"), F.lit(False), no_ordinal),
    )
    first_inline = F.col("ord_base") + F.col("closes").cast("long") + 1
    inline = F.when(
        tagged_line & (F.col("n_inline") > 0),
        F.transform(
            F.regexp_extract_all("line", F.lit(tags.inline_record), 0),
            lambda text, i: piece(F.col("line_no"), i + 1, text, F.lit(True), first_inline + i),
        ),
    ).otherwise(F.array().cast(_PIECES))
    spanning_pieces = F.filter(F.array(head, tail, middle), lambda p: p.isNotNull())
    pieces = lined.select(
        "file", "chunk", "line_no", F.explode(F.concat(spanning_pieces, inline)).alias("p")
    ).select("file", "chunk", "line_no", "p.*")

    def assemble(df: DataFrame, keys: list[str]) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(
                F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("o"), F.col("text").alias("t")))).alias("ps"),
                F.bool_or("is_head").alias("is_head"),
                F.max("ordinal").alias("ordinal"),
                F.min("line_no").alias("line_no"),
            )
            .withColumn("text", F.array_join(F.transform("ps", lambda p: p["t"]), "\n"))
            .drop("ps")
        )

    # Grouping by (file, chunk, rec, sub) keeps the (file, chunk) partitioning
    # of the window, so records inside one chunk need no further shuffle; only
    # pieces of records that cross a chunk boundary are regrouped.
    parts = assemble(pieces, ["file", "chunk", "rec", "sub"])
    in_chunk = (F.floor(F.col("rec") / chunk_lines) == F.col("chunk")) & F.col("is_head")
    whole = parts.where(in_chunk).drop("chunk")
    crossing = assemble(parts.where(~in_chunk), ["file", "rec", "sub"]).where(F.col("is_head"))
    records = whole.unionByName(crossing).select(
        "file", "ordinal", F.col("rec").alias("start_line"), F.col("text").alias("xml")
    )
    return Framing(records=records, unclosed=unclosed)


def scan_records(
    lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, tags: RecordTags = PAGE_TAGS
) -> DataFrame:
    """Records of a dump: ``(file, ordinal, start_line, xml)``; page records by default."""
    return frame_dump(lines, chunk_lines, tags).records
