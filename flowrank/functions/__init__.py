"""Column expressions that turn raw text lines into typed values."""

from flowrank.functions.parse import (
    DECIMAL_LINE,
    INTEGER_LINE,
    SCORE_LINE,
    finite_double,
    label_id_text,
    label_text,
    link_tokens,
    strict_bigint,
)

__all__ = [
    "DECIMAL_LINE",
    "INTEGER_LINE",
    "SCORE_LINE",
    "finite_double",
    "label_id_text",
    "label_text",
    "link_tokens",
    "strict_bigint",
]
