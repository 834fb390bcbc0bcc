"""Reference statements in plain SQL (DuckDB dialect) for the jobs of this package.

They restate what each job returns in the most direct way a single-machine SQL
engine allows, with the project's tables registered as views under their own
names, and serve as independent checks of the Spark jobs:

* a dump is framed by splitting each file's text on ``<page>`` and cutting
  every later piece at its first ``</page>``;
* titles, bodies and links come from regular expressions rather than the
  position arithmetic the Spark jobs use;
* iterative ranking is a recursive query that unrolls every step up to the
  cap, followed by the stop rule.

Each constant is named for the query it checks.
"""

from __future__ import annotations

# -- dump framing and extraction --------------------------------------------

_KEY = "replace(replace(replace({x}, ' ', '_'), '&amp;', '&'), '&quot;', '\"')"

DUMP_RECORDS_CTE = r"""
files AS (
  SELECT file, string_split(string_agg(line, chr(10) ORDER BY line_no), '<page>') AS parts
  FROM wiki_dump_lines GROUP BY file),
pieces AS (
  SELECT file, unnest(parts) AS piece, unnest(range(1, len(parts) + 1)) AS i FROM files),
placed AS (
  SELECT file, i, piece,
         1 + coalesce(sum(length(piece) - length(replace(piece, chr(10), ''))) OVER (
               PARTITION BY file ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_line
  FROM pieces),
records AS (
  SELECT file, row_number() OVER (PARTITION BY file ORDER BY i) AS ordinal, start_line,
         '<page>' || split_part(piece, '</page>', 1) || '</page>' AS xml
  FROM placed WHERE i > 1 AND strpos(piece, '</page>') > 0),
unclosed AS (
  SELECT file, start_line FROM placed WHERE i > 1 AND strpos(piece, '</page>') = 0),
fields AS (
  SELECT file, ordinal, start_line, xml,
         CASE WHEN regexp_matches(xml, '(?s)<title>(.*?)</title>')
              THEN regexp_extract(xml, '(?s)<title>(.*?)</title>', 1) END AS title,
         CASE WHEN regexp_matches(xml, '(?s)<text[^>]*>(.*?)</text>')
              THEN regexp_extract(xml, '(?s)<text[^>]*>(.*?)</text>', 1) END AS body
  FROM records),
links AS (
  SELECT file, ordinal, unnest(t) AS target, unnest(range(1, len(t) + 1)) AS n
  FROM (SELECT file, ordinal, coalesce(regexp_extract_all(body, '\[\[([^|\[\]]*)', 1), []) AS t FROM fields)),
pages AS (
  SELECT f.file, f.ordinal, f.title, """ + _KEY.format(x="f.title") + r""" AS src
  FROM fields f WHERE f.title IS NOT NULL),
occ AS (
  SELECT p.src, """ + _KEY.format(x="l.target") + r""" AS dst
  FROM pages p JOIN links l ON l.file = p.file AND l.ordinal = p.ordinal),
v AS (SELECT DISTINCT src AS id FROM pages),
e AS (SELECT DISTINCT o.src, o.dst FROM occ o JOIN v ON o.dst = v.id WHERE o.src <> o.dst)
"""

SCAN_RECORDS_SQL = "WITH " + DUMP_RECORDS_CTE + "SELECT file, ordinal, start_line, xml FROM records"
EXTRACT_TITLES_SQL = "WITH " + DUMP_RECORDS_CTE + "SELECT file, ordinal, title FROM fields"
EXTRACT_BODIES_SQL = "WITH " + DUMP_RECORDS_CTE + "SELECT file, ordinal, body FROM fields"
EXTRACT_LINKS_SQL = "WITH " + DUMP_RECORDS_CTE + "SELECT file, ordinal, n, target FROM links"
NORMALIZE_KEYS_SQL = (
    "WITH " + DUMP_RECORDS_CTE
    + "SELECT file, ordinal, 0 AS n, title AS raw, " + _KEY.format(x="title") + " AS norm FROM fields "
    + "WHERE title IS NOT NULL UNION ALL SELECT file, ordinal, n, target AS raw, "
    + _KEY.format(x="target") + " AS norm FROM links"
)
LINK_GRAPH_SQL = "WITH " + DUMP_RECORDS_CTE + "SELECT v.id, e.dst FROM v LEFT JOIN e ON e.src = v.id"
DISTINCT_PAGES_SQL = "WITH " + DUMP_RECORDS_CTE + "SELECT id FROM v"
BUILD_ADJACENCY_SQL = (
    "WITH " + DUMP_RECORDS_CTE
    + "SELECT v.id, coalesce(list_sort(list(e.dst) FILTER (WHERE e.dst IS NOT NULL)), []) AS outlinks "
    + "FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id"
)
COUNT_PAGES_SQL = "WITH " + DUMP_RECORDS_CTE + "SELECT count(*) AS n FROM v"
PARSE_DUMP_GRAPH_SQL = (
    "WITH " + DUMP_RECORDS_CTE + "SELECT id AS src, NULL AS dst FROM v UNION ALL SELECT src, dst FROM e"
)
DUMP_SUMMARY_SQL = "WITH " + DUMP_RECORDS_CTE + """,
deg AS (
  SELECT v.id, (SELECT count(*) FROM e WHERE e.src = v.id) AS o, (SELECT count(*) FROM e WHERE e.dst = v.id) AS i
  FROM v)
SELECT (SELECT count(*) FROM records) AS records,
       (SELECT count(*) FROM v) AS pages,
       (SELECT count(*) FROM occ) AS link_occurrences,
       (SELECT count(*) FROM occ WHERE dst NOT IN (SELECT id FROM v)) AS red_links,
       (SELECT count(*) FROM occ WHERE dst = src) AS self_links,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM deg WHERE o = 0) AS no_outlinks,
       (SELECT count(*) FROM deg WHERE i = 0) AS no_inlinks,
       (SELECT coalesce(max(i), 0) FROM deg) AS max_in_degree
"""
PAGE_LINK_SUMMARY_SQL = "WITH " + DUMP_RECORDS_CTE + """
SELECT v.id,
       (SELECT count(*) FROM occ WHERE occ.src = v.id) AS occurrences,
       (SELECT count(*) FROM occ WHERE occ.src = v.id AND occ.dst NOT IN (SELECT id FROM v)) AS red_links,
       (SELECT count(*) FROM occ WHERE occ.src = v.id AND occ.dst = v.id) AS self_links,
       (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree,
       (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree
FROM v
"""
WANTED_PAGES_SQL = "WITH " + DUMP_RECORDS_CTE + """
SELECT dst AS target, count(DISTINCT src) AS linking_pages, count(*) AS occurrences
FROM occ WHERE dst NOT IN (SELECT id FROM v) GROUP BY dst
"""
SELF_LINKING_PAGES_SQL = "WITH " + DUMP_RECORDS_CTE + """
SELECT src AS id, count(*) AS self_links FROM occ WHERE src = dst GROUP BY src
"""
MERGED_TITLES_SQL = "WITH " + DUMP_RECORDS_CTE + """
SELECT src AS id, count(*) AS records, count(DISTINCT title) AS spellings
FROM pages GROUP BY src HAVING count(*) > 1
"""
QUARANTINE_DUMP_RECORDS_SQL = "WITH " + DUMP_RECORDS_CTE + """
SELECT file, start_line, 'unclosed' AS reason FROM unclosed
UNION ALL
SELECT file, start_line, CASE WHEN title IS NULL THEN 'no_title' ELSE 'no_body' END AS reason
FROM fields WHERE title IS NULL OR body IS NULL
"""

# -- edge list --------------------------------------------------------------

EDGE_GRAPH_CTE = """
v AS (SELECT DISTINCT src AS id FROM wiki_edges),
e AS (SELECT DISTINCT w.src, w.dst FROM wiki_edges w JOIN v ON w.dst = v.id WHERE w.dst <> w.src)
"""

_DEGREES = """,
deg AS (
  SELECT v.id,
         coalesce((SELECT count(*) FROM e WHERE e.src = v.id), 0) AS out_degree,
         coalesce((SELECT count(*) FROM e WHERE e.dst = v.id), 0) AS in_degree
  FROM v)
"""

CLEAN_EDGE_GRAPH_SQL = "WITH " + EDGE_GRAPH_CTE + "SELECT v.id, e.dst FROM v LEFT JOIN e ON e.src = v.id"
DROP_SELF_LINKS_SQL = "SELECT src, dst FROM wiki_edges WHERE dst IS NOT NULL AND dst <> src"
DROP_RED_LINKS_SQL = (
    "SELECT src, dst FROM wiki_edges WHERE dst IS NOT NULL AND dst IN (SELECT src FROM wiki_edges)"
)
DISTINCT_LINKS_SQL = "SELECT DISTINCT src, dst FROM wiki_edges WHERE dst IS NOT NULL"
IN_DEGREE_SQL = "WITH " + EDGE_GRAPH_CTE + _DEGREES + "SELECT id, in_degree FROM deg"
OUT_DEGREE_SQL = "WITH " + EDGE_GRAPH_CTE + _DEGREES + "SELECT id, out_degree FROM deg"
DEGREE_HISTOGRAM_SQL = "WITH " + EDGE_GRAPH_CTE + _DEGREES + """
SELECT 'in' AS direction, in_degree AS degree, count(*) AS pages FROM deg GROUP BY in_degree
UNION ALL
SELECT 'out' AS direction, out_degree AS degree, count(*) AS pages FROM deg GROUP BY out_degree
"""
TOP_IN_DEGREE_SQL = "WITH " + EDGE_GRAPH_CTE + _DEGREES + """
SELECT id, in_degree, row_number() OVER (ORDER BY in_degree DESC, id) AS position
FROM deg ORDER BY in_degree DESC, id LIMIT 100
"""
TOP_OUT_DEGREE_SQL = "WITH " + EDGE_GRAPH_CTE + _DEGREES + """
SELECT id, out_degree, row_number() OVER (ORDER BY out_degree DESC, id) AS position
FROM deg ORDER BY out_degree DESC, id LIMIT 100
"""
RECIPROCAL_LINKS_SQL = "WITH " + EDGE_GRAPH_CTE + """
SELECT a.src AS a, a.dst AS b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""
DANGLING_PAGES_SQL = "WITH " + EDGE_GRAPH_CTE + "SELECT id FROM v WHERE id NOT IN (SELECT src FROM e)"
ORPHAN_PAGES_SQL = "WITH " + EDGE_GRAPH_CTE + "SELECT id FROM v WHERE id NOT IN (SELECT dst FROM e)"
ISOLATED_PAGES_SQL = (
    "WITH " + EDGE_GRAPH_CTE
    + "SELECT id FROM v WHERE id NOT IN (SELECT src FROM e) AND id NOT IN (SELECT dst FROM e)"
)
EDGE_LIST_IO_SQL = "SELECT src, nullif(dst, '') AS dst FROM wiki_edges"
VALIDATE_EDGE_LIST_SQL = """
WITH pairs AS (SELECT src, dst, count(*) AS rows FROM wiki_edges WHERE dst IS NOT NULL GROUP BY src, dst),
flagged AS (
  SELECT src, dst, rows,
         CASE WHEN dst = '' THEN 'empty_target'
              WHEN regexp_matches(dst, '^\\s|\\s$') THEN 'padded_target'
              WHEN dst = src THEN 'self_link'
              WHEN dst NOT IN (SELECT src FROM wiki_edges) THEN 'red_link'
              WHEN rows > 1 THEN 'repeated' END AS problem
  FROM pairs)
SELECT src, dst, problem, rows FROM flagged WHERE problem IS NOT NULL
UNION ALL
SELECT src, NULL AS dst, 'undeclared' AS problem, count(dst) AS rows
FROM wiki_edges GROUP BY src HAVING count(*) FILTER (WHERE dst IS NULL) = 0
"""
EDGES_TO_ADJACENCY_SQL = """
SELECT src AS id, coalesce(list_sort(list(dst) FILTER (WHERE dst IS NOT NULL AND dst <> '')), []) AS outlinks
FROM wiki_edges GROUP BY src
"""

# -- adjacency lists ---------------------------------------------------------

ADJACENCY_GRAPH_CTE = """
v AS (SELECT DISTINCT id FROM wiki_adjacency),
e AS (SELECT DISTINCT a.id AS src, t.dst FROM wiki_adjacency a,
        unnest(coalesce(a.outlinks, [])) AS t(dst)
      WHERE t.dst IN (SELECT id FROM v) AND t.dst <> a.id)
"""

ADJACENCY_IO_SQL = "SELECT id, coalesce(outlinks, []) AS outlinks FROM wiki_adjacency"
PAGE_COUNT_FILE_SQL = "SELECT count(DISTINCT id) AS n FROM wiki_adjacency"
INIT_RANKS_SQL = """
SELECT id, 1.0::DOUBLE / (SELECT count(DISTINCT id) FROM wiki_adjacency) AS rank
FROM (SELECT DISTINCT id FROM wiki_adjacency)
"""
VALIDATE_ADJACENCY_SQL = """
WITH per_id AS (SELECT id, count(*) AS rows FROM wiki_adjacency GROUP BY id),
d AS (SELECT DISTINCT id, outlinks FROM wiki_adjacency),
ids AS (SELECT DISTINCT id FROM wiki_adjacency),
el AS (SELECT d.id, t.x FROM d, unnest(coalesce(d.outlinks, [])) AS t(x)),
stats AS (
  SELECT d.id, count(*) AS versions,
         count(*) FILTER (WHERE d.outlinks IS NULL) AS null_lists,
         coalesce(sum(len(list_filter(coalesce(d.outlinks, []), lambda x: x = ''))), 0) AS empty_targets,
         coalesce(sum(len(list_filter(coalesce(d.outlinks, []), lambda x: x = d.id))), 0) AS self_targets,
         coalesce(sum(len(coalesce(d.outlinks, [])) - len(list_distinct(coalesce(d.outlinks, [])))), 0)
           AS repeated_targets
  FROM d GROUP BY d.id),
unknown AS (
  SELECT id, count(*) AS unknown_targets FROM el WHERE x <> '' AND x NOT IN (SELECT id FROM ids) GROUP BY id)
SELECT p.id, p.rows, s.versions > 1 AS conflicting, s.null_lists, s.empty_targets, s.self_targets,
       coalesce(u.unknown_targets, 0) AS unknown_targets, s.repeated_targets
FROM per_id p JOIN stats s USING (id) LEFT JOIN unknown u USING (id)
WHERE p.rows > 1 OR s.null_lists > 0 OR s.empty_targets > 0 OR s.self_targets > 0
   OR coalesce(u.unknown_targets, 0) > 0 OR s.repeated_targets > 0
"""

# -- iterative ranking -------------------------------------------------------


def ranking_sql(graph_cte: str, stop: str, *, start: str | None = None, start_step: str = "0",
                start_count: str = "0", cap: int = 200, epsilon: float = 1e-8, damping: float = 0.85) -> str:
    """Ranks at the stop step over the graph ``v(id)``, ``e(src, dst)`` of ``graph_cte``.

    Unrolls every update up to ``start_step + cap`` with a recursive query,
    then applies the stop rule: ``plateau`` (first converged count equal to
    the one before), ``tolerance`` (first step where no page moved by more
    than epsilon) or ``fixed`` (exactly ``cap`` steps).  ``start`` is a query
    of ``(id, rank)`` to resume from; the default starts at 1/N.
    Yields ``ranked(id, rank, steps)``.
    """
    first = start or "SELECT id, 1.0::DOUBLE / (SELECT n FROM nn) AS rank FROM v"
    if stop == "plateau":
        rule = f"""
stop_at AS (
  SELECT coalesce(min(a.step), {start_step} + {cap}) AS k
  FROM counts a JOIN counts b ON b.step = a.step - 1
  WHERE a.step > {start_step} AND a.c = b.c)"""
    elif stop == "tolerance":
        rule = f"""
stop_at AS (
  SELECT coalesce(min(step), {start_step} + {cap}) AS k FROM moves WHERE step > {start_step} AND m <= {epsilon})"""
    elif stop == "fixed":
        rule = f"""
stop_at AS (SELECT {start_step} + {cap} AS k)"""
    else:
        raise ValueError(stop)
    return f"""WITH RECURSIVE {graph_cte},
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src),
x AS (SELECT id AS src, id AS dst, 0 AS d FROM v UNION ALL SELECT e.src, e.dst, deg.d FROM e JOIN deg USING (src)),
nn AS (SELECT count(*)::DOUBLE AS n FROM v),
r(step, id, rank) AS (
  SELECT {start_step}, id, rank FROM ({first})
  UNION ALL
  SELECT r.step + 1, x.dst,
         (1 - {damping}::DOUBLE) / (SELECT n FROM nn)
           + {damping}::DOUBLE * sum(CASE WHEN x.d > 0 THEN r.rank / x.d ELSE 0.0 END)
  FROM r JOIN x ON x.src = r.id
  WHERE r.step < {start_step} + {cap}
  GROUP BY r.step, x.dst),
paired AS (
  SELECT cur.step, cur.id, cur.rank, prev.rank AS prev, coalesce(deg.d, 0) AS d
  FROM r cur JOIN r prev ON prev.id = cur.id AND prev.step = cur.step - 1 LEFT JOIN deg ON deg.src = cur.id),
counts AS (
  SELECT {start_step} AS step, {start_count} AS c
  UNION ALL
  SELECT step, count_if(abs(rank - CASE WHEN d > 0 THEN prev ELSE 0.0 END) <= {epsilon}) FROM paired GROUP BY step),
moves AS (SELECT step, max(abs(rank - prev)) AS m FROM paired GROUP BY step),{rule},
ranked AS (SELECT r.id, r.rank, s.k AS steps FROM r JOIN stop_at s ON r.step = s.k)
"""


def _report(ranking: str, n_from: str) -> str:
    return ranking + f"""
SELECT id, rank, row_number() OVER (ORDER BY rank DESC, id) AS position
FROM ranked WHERE rank >= 5.0::DOUBLE / ({n_from})
"""


LINK_RANK_PLATEAU_SQL = ranking_sql(EDGE_GRAPH_CTE, "plateau") + "SELECT id, rank, steps FROM ranked"
LINK_RANK_TOLERANCE_SQL = ranking_sql(EDGE_GRAPH_CTE, "tolerance") + (
    "SELECT id, rank, steps, steps = 200 AND (SELECT m FROM moves WHERE step = 200) > 1e-8 AS capped FROM ranked"
)
LINK_RANK_FIXED_STEPS_SQL = ranking_sql(EDGE_GRAPH_CTE, "fixed", cap=8) + "SELECT id, rank FROM ranked"
TOP_RANKED_PAGES_SQL = ranking_sql(EDGE_GRAPH_CTE, "plateau") + """
SELECT id, rank, row_number() OVER (ORDER BY rank DESC, id) AS position FROM ranked
ORDER BY rank DESC, id LIMIT 20
"""
RANKING_TRACE_SQL = ranking_sql(EDGE_GRAPH_CTE, "plateau") + """
SELECT r.step, c.c AS converged, sum(r.rank) AS total_rank,
       coalesce(sum(r.rank) FILTER (WHERE r.id NOT IN (SELECT src FROM deg)), 0.0) AS dangling_rank
FROM r JOIN counts c ON c.step = r.step, stop_at s WHERE r.step <= s.k GROUP BY r.step, c.c
"""
EDGE_LIST_RANK_REPORT_SQL = _report(ranking_sql(EDGE_GRAPH_CTE, "plateau"), "SELECT n FROM nn")
RANK_ADJACENCY_SQL = ranking_sql(ADJACENCY_GRAPH_CTE, "plateau") + "SELECT id, rank, steps FROM ranked"
ADJACENCY_RANK_REPORT_SQL = _report(ranking_sql(ADJACENCY_GRAPH_CTE, "plateau"), "SELECT n FROM nn")
RANK_DUMP_SQL = _report(ranking_sql(DUMP_RECORDS_CTE, "plateau"), "SELECT n FROM nn")
RANK_DUMP_TOLERANCE_SQL = _report(ranking_sql(DUMP_RECORDS_CTE, "tolerance"), "SELECT n FROM nn")

# -- saved ranking iterations ------------------------------------------------

COMMITTED_CTE = """
k AS (SELECT max(step) AS k FROM wiki_rank_log),
sk AS (SELECT DISTINCT id, rank, outlinks FROM wiki_rank_state WHERE step = (SELECT k FROM k)),
nk AS (SELECT count(DISTINCT id) AS n FROM sk)
"""
_STATE_GRAPH = """,
v AS (SELECT DISTINCT id FROM sk),
e AS (SELECT DISTINCT s.id AS src, t.dst FROM sk s, unnest(s.outlinks) AS t(dst)
      WHERE t.dst IN (SELECT id FROM v) AND t.dst <> s.id),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)
"""

RANK_THRESHOLD_SQL = "WITH " + COMMITTED_CTE + """
SELECT id, rank FROM sk WHERE rank >= 5.0::DOUBLE / (SELECT n FROM nk)
"""
ORDER_BY_RANK_SQL = "WITH " + COMMITTED_CTE + """
SELECT id, rank, row_number() OVER (ORDER BY rank DESC, id) AS position FROM sk
"""
RANK_REPORT_SQL = "WITH " + COMMITTED_CTE + """
SELECT id, rank, row_number() OVER (ORDER BY rank DESC, id) AS position
FROM sk WHERE rank >= 5.0::DOUBLE / (SELECT n FROM nk)
"""
RANK_CONTRIBUTIONS_SQL = "WITH " + COMMITTED_CTE + _STATE_GRAPH + """
SELECT e.src, e.dst, s.rank / deg.d AS share FROM e JOIN deg USING (src) JOIN sk s ON s.id = e.src
"""
RANK_STEP_SQL = "WITH " + COMMITTED_CTE + _STATE_GRAPH + """,
flow AS (SELECT e.dst, sum(s.rank / deg.d) AS inflow FROM e JOIN deg USING (src) JOIN sk s ON s.id = e.src
         GROUP BY e.dst)
SELECT v.id, (1 - 0.85::DOUBLE) / (SELECT n FROM nk) + 0.85::DOUBLE * coalesce(flow.inflow, 0.0) AS rank
FROM v LEFT JOIN flow ON flow.dst = v.id
"""
COUNT_CONVERGED_SQL = """
WITH s AS (SELECT DISTINCT step, id, rank, outlinks FROM wiki_rank_state
           WHERE step IN (SELECT step FROM wiki_rank_log)),
has_edge AS (
  SELECT DISTINCT s.step, s.id FROM s, unnest(s.outlinks) AS t(dst)
  WHERE t.dst <> s.id AND EXISTS (SELECT 1 FROM s s2 WHERE s2.step = s.step AND s2.id = t.dst)),
prev AS (
  SELECT s.step + 1 AS step, s.id, CASE WHEN h.id IS NOT NULL THEN s.rank END AS p
  FROM s LEFT JOIN has_edge h ON h.step = s.step AND h.id = s.id)
SELECT l.step, CASE WHEN l.step = 0 THEN 0 ELSE coalesce(c.n, 0) END AS n_converged
FROM (SELECT DISTINCT step FROM wiki_rank_log) l
LEFT JOIN (SELECT s.step, count_if(abs(s.rank - coalesce(prev.p, 0.0)) <= 1e-8) AS n
           FROM s LEFT JOIN prev ON prev.step = s.step AND prev.id = s.id GROUP BY s.step) c ON c.step = l.step
"""
RANK_MOVERS_SQL = """
WITH k AS (SELECT max(step) AS k FROM wiki_rank_log),
now AS (SELECT DISTINCT id, rank FROM wiki_rank_state WHERE step = (SELECT k FROM k)),
before AS (SELECT DISTINCT id, rank FROM wiki_rank_state WHERE step = (SELECT k FROM k) - 1),
moves AS (SELECT now.id, before.rank AS prev_rank, now.rank, now.rank - before.rank AS change
          FROM now JOIN before USING (id) WHERE (SELECT k FROM k) >= 1)
SELECT id, prev_rank, rank, change, row_number() OVER (ORDER BY abs(change) DESC, id) AS position
FROM moves ORDER BY abs(change) DESC, id LIMIT 50
"""
VALIDATE_RANK_STATE_SQL = """
WITH steps AS (SELECT step FROM wiki_rank_state UNION SELECT step FROM wiki_rank_log),
d AS (SELECT DISTINCT step, id, rank, outlinks FROM wiki_rank_state),
first AS (SELECT DISTINCT id, outlinks FROM d WHERE step = 0),
n0 AS (SELECT count(DISTINCT id) AS n FROM first),
sizes AS (SELECT step, count(*) AS rows, count(DISTINCT id) AS pages FROM wiki_rank_state GROUP BY step),
uniq AS (SELECT step, count(*) AS distinct_rows FROM d GROUP BY step),
common AS (
  SELECT d.step, count(DISTINCT d.id) AS common,
         count(DISTINCT d.id) FILTER (WHERE d.outlinks <> f.outlinks) AS changed
  FROM d JOIN first f USING (id) GROUP BY d.step)
SELECT s.step, s.step IN (SELECT step FROM wiki_rank_log) AS committed,
       coalesce(z.rows, 0) AS rows, coalesce(z.pages, 0) AS pages,
       coalesce(z.rows, 0) - coalesce(u.distinct_rows, 0) AS repeated_rows,
       CASE WHEN z.rows IS NULL THEN 0 ELSE (SELECT n FROM n0) - coalesce(c.common, 0) END AS missing_pages,
       coalesce(c.changed, 0) AS changed_outlinks
FROM steps s LEFT JOIN sizes z USING (step) LEFT JOIN uniq u USING (step) LEFT JOIN common c USING (step)
"""
RANK_STATE_IO_SQL = "SELECT step, id, rank, outlinks FROM wiki_rank_state"
RESUME_RANKING_SQL = ranking_sql(
    COMMITTED_CTE + """,
v AS (SELECT DISTINCT id FROM sk),
e AS (SELECT DISTINCT s.id AS src, t.dst FROM sk s, unnest(s.outlinks) AS t(dst)
      WHERE t.dst IN (SELECT id FROM v) AND t.dst <> s.id),
prev_state AS (
  SELECT DISTINCT id, rank, outlinks FROM wiki_rank_state WHERE step = (SELECT k FROM k) - 1),
prev_edge AS (
  SELECT DISTINCT p.id FROM prev_state p, unnest(p.outlinks) AS t(dst)
  WHERE t.dst <> p.id AND t.dst IN (SELECT id FROM prev_state)),
ck AS (
  SELECT CASE WHEN (SELECT k FROM k) = 0 THEN 0 ELSE
    (SELECT count_if(abs(s.rank - CASE WHEN pe.id IS NOT NULL THEN p.rank ELSE 0.0 END) <= 1e-8)
     FROM sk s LEFT JOIN prev_state p ON p.id = s.id LEFT JOIN prev_edge pe ON pe.id = s.id) END AS c)""",
    "plateau",
    start="SELECT id, rank FROM sk",
    start_step="(SELECT k FROM k)",
    start_count="(SELECT c FROM ck)",
) + "SELECT id, rank, steps FROM ranked"
