"""Reference SQL (DuckDB dialect) for the graph jobs.

The views ``link_lines``, ``label_lines`` and ``score_lines`` hold the raw
lines. ``GRAPH_INPUTS`` parses them into ``edges(src, dst)``,
``nodes(id, label)`` and ``vec(id, score)`` plus the three quarantines; every
query below starts with it.
"""

GRAPH_INPUTS = r"""
WITH link_tok AS (
  SELECT file_name, line_no, line, trim(line, ' ' || chr(9)) AS s,
         list_transform(string_split_regex(trim(line, ' ' || chr(9)), '[ \t]+'),
                        lambda t: CASE WHEN regexp_full_match(t, '[0-9]+')
                                       THEN TRY_CAST(t AS BIGINT) END) AS ids
  FROM link_lines),
link_ok AS (
  SELECT *, s <> '' AND len(list_filter(ids, lambda x: x IS NULL)) = 0 AS valid FROM link_tok),
link_rows AS (SELECT ids[1] AS src, ids[2:] AS targets FROM link_ok WHERE valid),
bad_links AS (SELECT file_name, line_no, line FROM link_ok WHERE NOT valid AND s <> ''),
edges AS (SELECT src, unnest(targets) AS dst FROM link_rows),
label_split AS (
  SELECT file_name, line_no, line,
         CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS idt,
         CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) END AS label
  FROM label_lines),
label_parsed AS (
  SELECT *, CASE WHEN regexp_full_match(idt, '[0-9]+') THEN TRY_CAST(idt AS BIGINT) END AS id
  FROM label_split),
label_rows AS (SELECT id, label FROM label_parsed WHERE id IS NOT NULL),
bad_labels AS (SELECT file_name, line_no, line FROM label_parsed WHERE id IS NULL),
nodes AS (SELECT id, min(label) AS label FROM label_rows GROUP BY id),
score_parsed AS (
  SELECT file_name, line_no, line,
         regexp_full_match(line, '[ \t]*([0-9]+)[ \t]+([+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?)[ \t]*') AS ok,
         TRY_CAST(regexp_extract(line, '^[ \t]*([0-9]+)[ \t]', 1) AS BIGINT) AS id_v,
         TRY_CAST(regexp_extract(line, '[ \t]([+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) AS score_v
  FROM score_lines),
score_valid AS (
  SELECT *, ok AND id_v IS NOT NULL AND score_v IS NOT NULL AND isfinite(score_v) AS valid
  FROM score_parsed),
bad_scores AS (SELECT file_name, line_no, line FROM score_valid WHERE NOT valid),
vec AS (SELECT id_v AS id, max(score_v) AS score FROM score_valid WHERE valid GROUP BY id_v),
n_nodes AS (SELECT count(*) AS n FROM nodes)
"""

LINK_EDGES_SQL = GRAPH_INPUTS + "SELECT src, dst FROM edges"

INVALID_LINK_LINES_SQL = GRAPH_INPUTS + "SELECT * FROM bad_links"

ADJACENCY_SQL = GRAPH_INPUTS + """
SELECT src, list_sort(flatten(list(targets))) AS neighbors,
       len(flatten(list(targets)))::BIGINT AS out_degree
FROM link_rows GROUP BY src"""

NODES_SQL = GRAPH_INPUTS + "SELECT id, label FROM nodes"

INVALID_LABEL_LINES_SQL = GRAPH_INPUTS + "SELECT * FROM bad_labels"

SCORE_VECTOR_SQL = GRAPH_INPUTS + "SELECT id, score FROM vec"

LABEL_CONFLICTS_SQL = GRAPH_INPUTS + """
SELECT id, count(*) AS lines, list_sort(list_distinct(list(label))) AS labels
FROM label_rows GROUP BY id HAVING count(*) >= 2"""

REVERSED_EDGES_SQL = GRAPH_INPUTS + "SELECT dst AS src, src AS dst FROM edges"

IN_LINKS_SQL = GRAPH_INPUTS + """
SELECT dst AS id, list_sort(list(src)) AS sources, count(*) AS in_degree FROM edges GROUP BY dst"""

IN_LINKS_WITH_SCORE_SQL = GRAPH_INPUTS + """
SELECT id, coalesce(sources, []::BIGINT[]) AS sources, score
FROM (SELECT dst AS id, list_sort(list(src)) AS sources FROM edges GROUP BY dst) i
FULL JOIN vec USING (id)"""

DEGREES_SQL = GRAPH_INPUTS + """
SELECT id, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree, nodes.id IS NOT NULL AS labelled
FROM (SELECT src AS id, count(*) AS n FROM edges GROUP BY src) o
FULL JOIN (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst) i USING (id)
FULL JOIN nodes USING (id)"""

DANGLING_TARGETS_SQL = GRAPH_INPUTS + """
SELECT dst AS id, count(*) AS links, count(DISTINCT src) AS linking_pages
FROM edges WHERE dst NOT IN (SELECT id FROM nodes) GROUP BY dst"""

GRAPH_PROFILE_SQL = GRAPH_INPUTS + """
SELECT (SELECT n FROM n_nodes) AS nodes,
       (SELECT count(*) FROM edges) AS links,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS distinct_links,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
       (SELECT count(DISTINCT src) FROM edges) AS linking_pages,
       (SELECT count(*) FROM nodes WHERE id NOT IN (SELECT src FROM edges)) AS dead_end_nodes,
       (SELECT count(*) FROM edges WHERE dst NOT IN (SELECT id FROM nodes)) AS links_to_unknown,
       (SELECT count(*) FROM bad_links) AS invalid_lines"""

UNIFORM_START_SQL = GRAPH_INPUTS + "SELECT id, 1.0 / (SELECT n FROM n_nodes) AS score FROM nodes"

SCORE_NORM_SQL = GRAPH_INPUTS + "SELECT sqrt(sum(score * score)) AS norm FROM vec"

SCORE_NORMALIZED_SQL = GRAPH_INPUTS + """
SELECT id, CASE WHEN nrm = 0 THEN score ELSE score / nrm END AS score
FROM vec, (SELECT sqrt(sum(score * score)) AS nrm FROM vec)"""

TOP_START_SCORES_LABELED_SQL = GRAPH_INPUTS + """
SELECT row_number() OVER (ORDER BY score DESC, id) AS rank, id, label, score
FROM vec LEFT JOIN nodes USING (id) ORDER BY score DESC, id LIMIT 10"""

EDGE_TARGET_SCORES_SQL = GRAPH_INPUTS + """
SELECT src, dst, score FROM edges JOIN vec ON edges.dst = vec.id"""

# (A x)[i] for pages with a link to a scored id.
PRODUCT_OVER_SOURCES_SQL = GRAPH_INPUTS + """
SELECT src AS id, sum(score) AS score FROM edges JOIN vec ON edges.dst = vec.id GROUP BY src"""

# (A x)[i], plus 0.0 for every link target.
PRODUCT_OVER_ENDPOINTS_SQL = GRAPH_INPUTS + """
SELECT id, sum(score) AS score FROM (
  SELECT src AS id, score FROM edges JOIN vec ON edges.dst = vec.id
  UNION ALL SELECT dst AS id, 0.0 AS score FROM edges) GROUP BY id"""

UNIFORM_PRODUCT_SQL = GRAPH_INPUTS + """
SELECT src AS id, count(*) / (SELECT n FROM n_nodes) AS score
FROM edges WHERE dst IN (SELECT id FROM nodes) GROUP BY src"""

UNIFORM_PRODUCT_TOP_SQL = GRAPH_INPUTS + """
SELECT src AS id, count(*) / (SELECT n FROM n_nodes) AS score
FROM edges WHERE dst IN (SELECT id FROM nodes) GROUP BY src ORDER BY count(*) DESC, src LIMIT 1"""

POSITIVE_PRODUCT_TOP_SQL = GRAPH_INPUTS + """
SELECT src AS id, sum(score) AS score FROM edges JOIN vec ON edges.dst = vec.id
GROUP BY src HAVING sum(score) > 0 ORDER BY sum(score) DESC, src LIMIT 1"""


def _endpoint_steps(steps: int) -> str:
    parts = ["x0 AS (SELECT id, score FROM vec)"]
    for r in range(1, steps + 1):
        parts.append(f"""x{r} AS MATERIALIZED (SELECT id, sum(score) AS score FROM (
  SELECT src AS id, score FROM edges JOIN x{r - 1} ON edges.dst = x{r - 1}.id
  UNION ALL SELECT dst AS id, 0.0 AS score FROM edges) GROUP BY id)""")
    return GRAPH_INPUTS + ", " + ",\n".join(parts) + f"\nSELECT id, score FROM x{steps}"


# A^3 x without normalising, keeping every link endpoint.
THREE_STEP_WALK_SQL = _endpoint_steps(3)

UNRETURNED_LINKS_SQL = GRAPH_INPUTS + """,
c AS (SELECT src, dst, count(*) AS n FROM edges WHERE src <> dst GROUP BY ALL)
SELECT a.src, a.dst, a.n - coalesce(b.n, 0) AS links FROM c a LEFT JOIN c b ON a.src = b.dst AND a.dst = b.src
WHERE a.n > coalesce(b.n, 0)"""
