"""Text outputs of the jobs and their readers.

Results are written as plain text part files, the format the jobs exchange:
one value per line, ``id<TAB>value`` vectors, or ``id value`` lines. Doubles
are written with Spark's shortest round-trip form, so reading a file back gives
exactly the double that was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.sources.lines import LINE_SCHEMA
from flowrank.sources.scores import read_vector


def write_values(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one value per line into a folder of text part files."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def write_vector(vector: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists",
                 id_col: str = "id", score_col: str = "score") -> None:
    """Write a vector as ``id<sep>score`` text lines (tab by default)."""
    line = F.concat_ws(sep, F.col(id_col).cast("string"), F.col(score_col).cast("string"))
    vector.select(line.alias("value")).write.mode(mode).text(path)


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a quarantine (file_name, line_no, line) as Parquet, text kept exactly."""
    lines.select(*[f.name for f in LINE_SCHEMA.fields]).write.mode(mode).parquet(path)


def read_values(spark: SparkSession, path: str, dtype: str = "bigint",
                column: str = "value") -> DataFrame:
    """Read a folder written by :func:`write_values` back as typed values."""
    return spark.read.text(path).select(F.col("value").try_cast(dtype).alias(column))


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id value`` text lines (space or tab) with the start-vector reader.

    The files are read splittably (no line numbers are needed), so part files
    of any size are spread over many tasks.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"))
    return read_vector(lines)
