"""Start vectors: ``id value`` per line, separated by spaces or tabs.

A valid trimmed line is a 64-bit id, a run of spaces or tabs and a finite
decimal number. An id listed on several valid lines takes its largest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.functions.parse import SCORE_LINE


def _id_and_score() -> tuple[F.Column, F.Column]:
    id_text = F.regexp_extract("line", SCORE_LINE, 1)
    score = F.regexp_extract("line", SCORE_LINE, 2).try_cast("double")
    ok = F.col("line").rlike(SCORE_LINE)
    return (F.when(ok, id_text.try_cast("bigint")).alias("id"),
            F.when(ok & (F.abs(score) < F.lit(float("inf"))), score).alias("score"))


def is_score_line() -> F.Column:
    """Whether ``line`` is a valid line of a vector."""
    node, score = _id_and_score()
    return node.isNotNull() & score.isNotNull()


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", "line", *_id_and_score())


def score_rows(lines: DataFrame) -> DataFrame:
    """Valid lines as (id, score), one row per line."""
    return (_parsed(lines)
            .where(F.col("id").isNotNull() & F.col("score").isNotNull())
            .select("id", "score"))


def read_vector(lines: DataFrame) -> DataFrame:
    """The vector: one (id, score) per id, its largest valid value."""
    return score_rows(lines).groupBy("id").agg(F.max("score").alias("score"))


def invalid_score_lines(lines: DataFrame) -> DataFrame:
    """The quarantine of the vector reader."""
    return (_parsed(lines)
            .where(F.col("id").isNull() | F.col("score").isNull())
            .select("file_name", "line_no", "line"))
