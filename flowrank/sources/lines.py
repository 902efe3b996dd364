"""Line tables: raw text files as (file_name, line_no, line) rows.

All text readers in this package work on this one schema, whether the lines
come from plain-text files or from a Parquet copy of them, so the parsers,
quarantines and jobs are the same for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flowrank.session import cut_lineage

LINE_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
])


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of text lines with the declared line schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def text_line() -> F.Column:
    """A line as read from a text file, without the carriage return of a Windows line end."""
    return F.regexp_replace("value", r"\r\z", "").alias("line")


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain-text files into (file_name, line) rows, for readers that need no line numbers."""
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("_metadata.file_path").alias("file_name"), text_line()))


def read_line_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain-text files into (file_name, line_no, line) rows.

    Large files are read in splits by many tasks. A line's number is its place
    in its split plus the lines of the splits before it, so the lines are
    written once to the checkpoint folder and counted there: another scan of
    the files might cut them elsewhere. A final newline does not add an empty
    line, and a carriage return before a newline is dropped.
    """
    split = ["file_name", "split"]
    lines = cut_lineage(spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), text_line()))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (lines.groupBy(*split).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
              .select(*split, (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return lines.join(shifts, split).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")
