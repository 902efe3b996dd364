"""Reference SQL (DuckDB dialect) for the centrality jobs: rounds written out.

Round ``r`` is ``y_r = A x_(r-1)`` (plus ``x_(r-1)`` when pages count
themselves) and ``x_r = y_r / |y_r|``, from ``x_0 = 1/N`` on the nodes.
"""

from flowrank.plans.graph_sql import GRAPH_INPUTS


def _rounds(rounds: int, shift: bool = False, reverse: bool = False) -> str:
    if shift:
        links = ("(SELECT src, dst FROM edges WHERE src IN (SELECT id FROM nodes) "
                 "AND dst IN (SELECT id FROM nodes))")
    elif reverse:
        links = "(SELECT dst AS src, src AS dst FROM edges)"
    else:
        links = "(SELECT src, dst FROM edges)"
    parts = [f"lk AS MATERIALIZED {links}",
             "x0 AS MATERIALIZED (SELECT id, 1.0 / (SELECT n FROM n_nodes) AS score FROM nodes)"]
    for r in range(1, rounds + 1):
        p = f"x{r - 1}"
        terms = f"SELECT lk.src AS id, {p}.score FROM lk JOIN {p} ON lk.dst = {p}.id"
        if shift:
            terms += f" UNION ALL SELECT id, score FROM {p}"
        parts.append(f"y{r} AS MATERIALIZED (SELECT id, sum(score) AS score FROM ({terms}) GROUP BY id)")
        parts.append(f"n{r} AS MATERIALIZED (SELECT sqrt(sum(score * score)) AS nrm, count(*) AS cnt FROM y{r})")
        parts.append(f"x{r} AS MATERIALIZED (SELECT id, CASE WHEN nrm = 0 THEN score ELSE score / nrm END "
                     f"AS score FROM y{r}, n{r})")
        parts.append(f"c{r} AS MATERIALIZED (SELECT sum(abs(coalesce(a.score, 0) - coalesce(b.score, 0))) "
                     f"AS chg FROM x{r} a FULL JOIN {p} b USING (id))")
    return GRAPH_INPUTS + ", " + ",\n".join(parts) + "\n"


def _labeled_top(rounds: int, k: int, reverse: bool = False) -> str:
    return _rounds(rounds, reverse=reverse) + f"""
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, id) AS rank, id, label, score
FROM x{rounds} LEFT JOIN nodes USING (id) ORDER BY round(score, 9) DESC, id LIMIT {k}"""


NINE_ROUND_CENTRALITY_SQL = _rounds(9) + "SELECT id, score FROM x9"

NINE_ROUND_TOP10_LABELED_SQL = _labeled_top(9, 10)

NINE_ROUND_TOP_PAGE_SQL = _rounds(9) + """
SELECT id, label, score FROM x9 LEFT JOIN nodes USING (id)
ORDER BY round(score, 9) DESC, id LIMIT 1"""

NINE_ROUND_FULL_RANKING_SQL = _rounds(9) + """
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, id) AS rank, id, label, score
FROM x9 LEFT JOIN nodes USING (id)"""

IN_LINK_CENTRALITY_SQL = _rounds(9, reverse=True) + "SELECT id, score FROM x9"

IN_LINK_TOP10_LABELED_SQL = _labeled_top(9, 10, reverse=True)

SHIFTED_CENTRALITY_SQL = _rounds(10, shift=True) + "SELECT id, score FROM x10"

SHIFTED_TOP_PAGE_SQL = _rounds(10, shift=True) + """
SELECT id, score FROM x10 ORDER BY round(score, 9) DESC, id LIMIT 1"""

ROUND_TRACE_SQL = _rounds(9) + "\nUNION ALL ".join(
    f"SELECT {r}::BIGINT AS round, cnt AS rows, CASE WHEN cnt > 0 THEN nrm END AS norm, "
    f"CASE WHEN cnt > 0 THEN chg END AS change FROM n{r}, c{r}" for r in range(1, 10))


def _to_tolerance(max_rounds: int, tolerance: float) -> str:
    # The first round whose change is below the tolerance (or the last round).
    stops = " UNION ALL ".join(
        f"SELECT {r} AS r, (SELECT chg FROM c{r}) AS chg" for r in range(1, max_rounds + 1))
    picks = " UNION ALL ".join(
        f"SELECT id, score, {r}::BIGINT AS rounds FROM x{r} WHERE {r} = (SELECT r FROM stop)"
        for r in range(1, max_rounds + 1))
    return (_rounds(max_rounds) + f""", stop AS (
  SELECT coalesce(min(r) FILTER (WHERE chg < {tolerance}), {max_rounds}) AS r FROM ({stops}))
{picks}""")


CENTRALITY_TO_TOLERANCE_SQL = _to_tolerance(100, 1e-6)
