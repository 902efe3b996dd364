"""Adjacency lists: ``src dst1 dst2 ...`` per line, split over shard files.

A trimmed non-blank line is valid when every token is ASCII digits fitting a
signed 64-bit integer; otherwise the whole line is quarantined. Blank lines are
skipped. A page's links may be split over several lines and shard files; all
valid lines count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.functions.parse import link_tokens


def _tokenised(lines: DataFrame) -> DataFrame:
    ids, valid = link_tokens("line")
    return lines.select("file_name", "line_no", "line",
                        ids.alias("ids"), valid.alias("valid"),
                        F.col("line").rlike(r"^[ \t]*\z").alias("blank"))


def link_rows(lines: DataFrame) -> DataFrame:
    """Valid lines as (src, targets ARRAY<BIGINT>), one row per line."""
    ids, valid = link_tokens("line")
    return (lines.where(valid)
            .select(ids.alias("ids"))
            .select(F.col("ids")[0].alias("src"),
                    F.slice("ids", 2, F.size("ids")).alias("targets")))


def to_edges(rows: DataFrame) -> DataFrame:
    """Flatten (src, targets) rows to one (src, dst) row per link.

    Repeated targets and self-links stay; a row with no targets gives nothing.
    The outer form plus a NULL filter keeps the optimizer from re-deriving the
    target array in an extra filter before the explode.
    """
    return (rows.select("src", F.explode_outer("targets").alias("dst"))
            .where(F.col("dst").isNotNull()))


def read_edges(lines: DataFrame) -> DataFrame:
    """All links of the graph as (src, dst) rows."""
    return to_edges(link_rows(lines))


def invalid_link_lines(lines: DataFrame) -> DataFrame:
    """The quarantine of the adjacency reader: non-blank invalid lines as read."""
    return (_tokenised(lines)
            .where(~F.col("valid") & ~F.col("blank"))
            .select("file_name", "line_no", "line"))


def read_adjacency(spark, paths) -> DataFrame:
    """Read adjacency text files (one or many shards) as (src, neighbors, out_degree)."""
    from flowrank.operators.graph import adjacency
    from flowrank.sources.lines import read_text_lines

    return adjacency(link_rows(read_text_lines(spark, paths)))
