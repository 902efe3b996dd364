"""Page labels: ``id label with spaces`` per line.

The id is the text before the first space (the whole line if there is none);
it must be non-empty ASCII digits fitting 64 bits. The label is everything
after the first space, unchanged; a line without a space has no label. When an
id has several lines, its label is the smallest in code-point order (UTF-8 byte
order, which Spark's binary string comparison uses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.functions.parse import digits_bigint, label_id_text, label_text


def label_rows(lines: DataFrame) -> DataFrame:
    """Valid lines as (id, label), one row per line, repeats kept."""
    return (lines.select(digits_bigint(label_id_text("line")).alias("id"), label_text("line").alias("label"))
            .where(F.col("id").isNotNull()))


def read_nodes(lines: DataFrame) -> DataFrame:
    """The node set: one (id, label) row per distinct valid id."""
    return label_rows(lines).groupBy("id").agg(F.min("label").alias("label"))


def node_ids(lines: DataFrame) -> DataFrame:
    """The node set as distinct ids only (no labels read)."""
    return label_rows(lines).select("id").distinct()


def invalid_label_lines(lines: DataFrame) -> DataFrame:
    """The quarantine of the label reader, blank lines included."""
    return lines.where(digits_bigint(label_id_text("line")).isNull()).select("file_name", "line_no", "line")


def read_labels(spark, paths) -> DataFrame:
    """Read label text files as the node set (id, label)."""
    from flowrank.sources.lines import read_text_lines

    return read_nodes(read_text_lines(spark, paths))
