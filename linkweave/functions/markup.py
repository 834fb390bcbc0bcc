"""Column expressions that read wiki markup out of a page record.

Everything here is a plain Spark expression, so extraction runs inside
whole-stage code generation on the executors that hold the records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that delimit one page record in a dump.
PAGE_START = "<page>"
PAGE_END = "</page>"

# A link occurrence: every "[[" starts one, and its target runs up to the first
# "|", "[" or "]" (or the end of the body).  Matches do not overlap, so scanning
# resumes right after the target.
LINK_PATTERN = r"\[\[([^|\[\]]*)"

# The label that may follow a link's target.
LABEL_PATTERN = r"(?:\|[^|\[\]]*)?"

# The three fixed replacements that turn a raw title or link target into a page
# key, applied in this order.
KEY_REPLACEMENTS = ((" ", "_"), ("&amp;", "&"), ("&quot;", '"'))


def _between(text: Column, open_at: Column, open_len: Column | int, close: str) -> Column:
    """Text after an opening tag found at ``open_at`` up to the next ``close``.

    NULL when the opening tag is missing (``open_at`` = 0) or no ``close``
    follows it.
    """
    start = open_at + open_len
    stop = F.call_function("locate", F.lit(close), text, start)
    return F.when((open_at > 0) & (stop > 0), F.substr(text, start, stop - start))


def first_between(xml: Column, tag: str, end: str) -> Column:
    """Text from the first ``tag`` up to the next ``end``, NULL without both."""
    return _between(xml, F.instr(xml, tag), len(tag), end)


def first_title(xml: Column) -> Column:
    """Raw text of the first ``<title>`` up to the next ``</title>``.

    The empty string when the tags enclose nothing, NULL when the record has
    no such pair.  Entities stay encoded and white space is kept.
    """
    return _between(xml, F.instr(xml, "<title>"), 7, "</title>")


def first_body(xml: Column) -> Column:
    """Raw wikitext of the first ``<text ...>`` element.

    The body starts after the first tag beginning with ``<text`` (up to its
    ``>``, attributes allowed) and runs to the next ``</text>``.  A
    self-closing ``<text ... />`` counts as such a tag, so it yields a body
    only when a later ``</text>`` follows.
    """
    open_at = F.instr(xml, "<text")
    tag_end = F.when(open_at > 0, F.call_function("locate", F.lit(">"), xml, open_at))
    body = _between(xml, tag_end, 1, "</text>")
    return F.when(tag_end > 0, body)


def redirect_title(xml: Column) -> Column:
    """Raw title that the first ``<redirect title="...`` of a record names, NULL if it has none."""
    return _between(xml, F.instr(xml, '<redirect title="'), 17, '"')


def link_targets(body: Column) -> Column:
    """Array of raw link targets in the body, in text order; empty for NULL."""
    return F.coalesce(F.regexp_extract_all(body, F.lit(LINK_PATTERN), 1), F.array().cast("array<string>"))


def link_labels(body: Column) -> Column:
    """Array of the text that each link shows, in step with :func:`link_targets`.

    This is what follows a ``|`` right after the target, up to the next ``|``,
    ``[``, ``]`` or the end of the body, or else the target itself.
    """
    found = F.regexp_extract_all(body, F.lit(LINK_PATTERN + LABEL_PATTERN), 0)
    link = lambda x: F.substring_index(x, "[[", -1)
    labels = F.transform(found, lambda x: F.when(x.contains("|"), F.substring_index(x, "|", -1)).otherwise(link(x)))
    return F.coalesce(labels, F.array().cast("array<string>"))


def page_key(raw: Column) -> Column:
    """Normalise a raw title or link target into a page key.

    Spaces become underscores, then ``&amp;`` becomes ``&``, then ``&quot;``
    becomes a double quote; each pass is one left-to-right scan.  Nothing
    else changes: no trimming, case folding or other entity decoding.
    """
    key = F.translate(raw, " ", "_")
    for old, new in KEY_REPLACEMENTS[1:]:
        key = F.replace(key, F.lit(old), F.lit(new))
    return key
