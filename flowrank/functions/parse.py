"""Parsing of text lines as JVM-side column expressions.

Every rule here is a regular expression plus a checked cast, so parsing runs
inside whole-stage code generation and never calls Python per row. Java regular
expressions match ``[0-9]`` against ASCII digits only, so digits of other
scripts are rejected, and ``try_cast`` turns 64-bit overflow into NULL. Patterns
end with ``\\z``: ``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole line holding one integer: optional sign, ASCII digits, with
# surrounding spaces or tabs allowed.
INTEGER_LINE = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"

# A whole line holding one decimal number: optional sign, digits, an optional
# fraction and an optional exponent, with surrounding spaces or tabs allowed.
DECIMAL_LINE = r"^[ \t]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t]*\z"

# A start-vector line: a page id, a run of spaces or tabs, a decimal number.
SCORE_LINE = r"^[ \t]*([0-9]+)[ \t]+([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t]*\z"

_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (and nothing else)."""
    return F.trim(_col(c), F.lit(" \t"))


def strict_bigint(c: Column | str) -> Column:
    """The line as a signed 64-bit integer, or NULL if it is not exactly one.

    '7', ' 7', '+7' and '007' give 7; '-0' gives 0; decimals, exponents,
    junk, blanks, non-ASCII digits and values outside 64 bits give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_LINE), trim_blanks(c).try_cast("bigint"))


def finite_double(c: Column | str) -> Column:
    """The line as a finite double, or NULL if it is not a plain decimal number."""
    c = _col(c)
    value = trim_blanks(c).try_cast("double")
    return F.when(c.rlike(DECIMAL_LINE) & (F.abs(value) < F.lit(float("inf"))), value)


def link_tokens(c: Column | str) -> tuple[Column, Column]:
    """Split an adjacency line into page ids.

    Returns ``(ids, valid)``: the tokens of the trimmed line as BIGINTs, and
    whether the line is non-blank, holds only ASCII digits, spaces and tabs,
    and every token fits 64 bits. A line is judged as a whole; the caller
    drops invalid ones. Only tokens of 19 or more digits can overflow, so only
    lines holding one pay for the exact check (a NULL sorts first). No
    per-element lambdas are used, so the check stays in generated code.
    """
    c = _col(c)
    ids = F.split(trim_blanks(c), r"[ \t]+").try_cast("array<bigint>")
    digits_only = c.rlike(r"^[ \t]*[0-9][0-9 \t]*\z")
    fits = ~c.rlike(r"[0-9]{19}") | F.sort_array(ids)[0].isNotNull()
    return ids, digits_only & fits


def label_id_text(c: Column | str) -> Column:
    """The text before the first space of a label line (the whole line if none)."""
    return F.substring_index(_col(c), " ", 1)


def label_text(c: Column | str) -> Column:
    """Everything after the first space of a label line, unchanged; NULL if no space."""
    c = _col(c)
    pos = F.instr(c, " ")
    return F.when(pos > 0, F.substring(c, pos + 1, F.length(c)))


def digits_bigint(c: Column) -> Column:
    """A non-empty run of ASCII digits as BIGINT, or NULL (also on overflow)."""
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))
