"""Brute-force models used as the expected side of tests."""

from __future__ import annotations

import re

import numpy as np

TITLE = re.compile(r"<title>(.*?)</title>", re.S)
BODY = re.compile(r"<text[^>]*>(.*?)</text>", re.S)
LINK = re.compile(r"\[\[([^|\[\]]*)")


def frame(text: str, start: str = "<page>", end: str = "</page>") -> list[tuple[int, int, str]]:
    """(ordinal, start_line, xml) of every complete record of one file's text."""
    parts = text.split(start)
    out = []
    line = 1 + parts[0].count("\n")
    for part in parts[1:]:
        if end in part:
            out.append((len(out) + 1, line, start + part.split(end, 1)[0] + end))
        line += part.count("\n")
    return out


def unclosed_starts(text: str, start: str = "<page>", end: str = "</page>") -> list[int]:
    """Start lines of every start tag that no end tag closes before the next start."""
    parts = text.split(start)
    out = []
    line = 1 + parts[0].count("\n")
    for part in parts[1:]:
        if end not in part:
            out.append(line)
        line += part.count("\n")
    return out


def key(raw: str) -> str:
    return raw.replace(" ", "_").replace("&amp;", "&").replace("&quot;", '"')


def graph_of(records: list[str]) -> tuple[set[str], set[tuple[str, str]]]:
    pages = []
    for xml in records:
        t = TITLE.search(xml)
        if t is None:
            continue
        b = BODY.search(xml)
        targets = LINK.findall(b.group(1)) if b else []
        pages.append((key(t.group(1)), [key(x) for x in targets]))
    vertices = {p for p, _ in pages}
    edges = {(p, d) for p, ts in pages for d in ts if d in vertices and d != p}
    return vertices, edges


def rank(vertices, edges, stop="plateau", steps=None, cap=200, d=0.85, eps=1e-8):
    """(ranks by id, stop step, converged counts) of the damped update."""
    ids = sorted(vertices)
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for s, _ in edges:
        out[ix[s]] += 1
    r = np.full(n, 1.0 / n)
    counts = [0]
    k = 0
    while True:
        k += 1
        flow = np.zeros(n)
        for s, t in edges:
            flow[ix[t]] += r[ix[s]] / out[ix[s]]
        new = (1 - d) / n + d * flow
        prev = np.where(out > 0, r, 0.0)
        counts.append(int(np.sum(np.abs(new - prev) <= eps)))
        change = np.max(np.abs(new - r))
        r = new
        if stop == "fixed" and k == steps:
            break
        if stop == "plateau" and counts[-1] == counts[-2]:
            break
        if stop == "tolerance" and change <= eps:
            break
        if k == cap:
            break
    return {v: r[ix[v]] for v in ids}, k, counts


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple("" if isinstance(x, float) else repr(tuple(x) if isinstance(x, list) else x) for x in row)


def same_bag(spark_rows, columns, duck_rows, duck_columns) -> str | None:
    """None when both row bags agree (doubles within 1e-9 relative), else a message."""
    idx = [duck_columns.index(c) for c in columns]
    duck = sorted((tuple(r[i] for i in idx) for r in duck_rows), key=_sort_key)
    mine = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    if len(duck) != len(mine):
        return f"{len(mine)} rows against {len(duck)}"
    for a, b in zip(mine, duck):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return f"first difference: {a} against {b}"
    return None
