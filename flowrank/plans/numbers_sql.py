"""Reference SQL (DuckDB dialect) for the number-file jobs.

Each constant states, over a view ``number_lines``, what the job of the same
purpose returns; the tests run both and compare. ``VALID_INTEGER`` and
``VALID_DECIMAL`` are the line rules written as SQL expressions.
"""

# A line trimmed of spaces and tabs that is an optional sign and ASCII digits
# fitting 64 bits, as BIGINT; NULL otherwise.
VALID_INTEGER = (r"CASE WHEN regexp_full_match(line, '[ \t]*[+-]?[0-9]+[ \t]*') "
                 r"THEN TRY_CAST(trim(line, ' ' || chr(9)) AS BIGINT) END")

# A line that is a finite decimal number (sign, fraction and exponent allowed).
VALID_DECIMAL = (r"CASE WHEN regexp_full_match(line, "
                 r"'[ \t]*[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?[ \t]*') "
                 r"AND isfinite(TRY_CAST(trim(line, ' ' || chr(9)) AS DOUBLE)) "
                 r"THEN TRY_CAST(trim(line, ' ' || chr(9)) AS DOUBLE) END")

_PARSED = f"(SELECT file_name, line_no, line, {VALID_INTEGER} AS v FROM number_lines)"

VALID_INTEGER_LINES_SQL = f"SELECT file_name, line_no, v AS value FROM {_PARSED} WHERE v IS NOT NULL"

INVALID_INTEGER_LINES_SQL = f"SELECT file_name, line_no, line FROM {_PARSED} WHERE v IS NULL"

MAX_OF_VALID_INTEGERS_SQL = f"SELECT max(v) AS max_value FROM {_PARSED}"

MEAN_OF_VALID_DECIMALS_SQL = f"SELECT avg({VALID_DECIMAL}) AS mean_value FROM number_lines"

DISTINCT_VALID_INTEGERS_SQL = f"SELECT DISTINCT v AS value FROM {_PARSED} WHERE v IS NOT NULL"

DISTINCT_VALID_INTEGER_COUNT_SQL = f"SELECT count(DISTINCT v) AS distinct_count FROM {_PARSED}"

VALID_INTEGER_FREQUENCIES_SQL = (
    f"SELECT v AS value, count(*) AS occurrences FROM {_PARSED} WHERE v IS NOT NULL GROUP BY v")

NUMBER_SUMMARY_SQL = f"""
SELECT count(v) AS valid_lines, count(*) - count(v) AS invalid_lines, max(v) AS max_value,
       avg(v) AS mean_value, count(DISTINCT v) AS distinct_count
FROM {_PARSED}"""

PER_FILE_NUMBER_STATS_SQL = f"""
SELECT file_name, count(v) AS valid_lines, count(*) - count(v) AS invalid_lines,
       max(v) AS max_value, avg(v) AS mean_value, count(DISTINCT v) AS distinct_count
FROM {_PARSED} GROUP BY file_name"""


def _replay(value_expr: str, stat: str) -> str:
    return f"""
WITH v AS (SELECT file_name, floor(line_no / 10)::BIGINT AS b, {value_expr} AS v FROM number_lines),
w AS (SELECT file_name, (b + k + 1) * 60 AS window_end, v FROM v, range(0, 3) t(k) WHERE v IS NOT NULL)
SELECT file_name, window_end::BIGINT AS window_end, count(*) AS rows, {stat}
FROM w GROUP BY file_name, window_end"""


# Windows of three ten-line batches per file: max of valid integers.
REPLAY_WINDOW_MAX_SQL = _replay(VALID_INTEGER, "max(v) AS max_value")

# Windows of three ten-line batches per file: mean of valid decimals.
REPLAY_WINDOW_MEAN_SQL = _replay(VALID_DECIMAL, "avg(v) AS mean_value")
