"""Number files: one value per line.

A line is a valid integer if, trimmed of spaces and tabs, it is an optional
sign and ASCII digits fitting 64 bits. The decimal reading also accepts a
fraction and an exponent. Everything else goes to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.functions.parse import finite_double, strict_bigint
from flowrank.sources.lines import read_line_files, text_line


def with_integer_value(lines: DataFrame) -> DataFrame:
    """Lines plus ``value`` (BIGINT, NULL for an invalid line)."""
    return lines.withColumn("value", strict_bigint("line"))


def with_decimal_value(lines: DataFrame) -> DataFrame:
    """Lines plus ``value`` (DOUBLE, NULL for an invalid line)."""
    return lines.withColumn("value", finite_double("line"))


def integer_values(lines: DataFrame) -> DataFrame:
    """Valid integer lines as (file_name, line_no, value)."""
    return (with_integer_value(lines)
            .where(F.col("value").isNotNull())
            .select("file_name", "line_no", "value"))


def invalid_integer_lines(lines: DataFrame) -> DataFrame:
    """The quarantine of the integer reader: (file_name, line_no, line) as read."""
    return (with_integer_value(lines)
            .where(F.col("value").isNull())
            .select("file_name", "line_no", "line"))


def decimal_values(lines: DataFrame) -> DataFrame:
    """Valid decimal lines as (file_name, line_no, value DOUBLE)."""
    return (with_decimal_value(lines)
            .where(F.col("value").isNotNull())
            .select("file_name", "line_no", "value"))


def invalid_decimal_lines(lines: DataFrame) -> DataFrame:
    """The quarantine of the decimal reader."""
    return (with_decimal_value(lines)
            .where(F.col("value").isNull())
            .select("file_name", "line_no", "line"))


def read_number_stream(spark, path, max_files_per_trigger: int | None = None) -> DataFrame:
    """Number text files arriving in ``path``, as a stream of (file_name, line, arrival_ts, value).

    A line arrives when its micro-batch starts; invalid lines have no value.
    Folders called ``file_name=<name>`` name the files in them.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(path)
    name = "_metadata.file_path"
    if "file_name" in lines.columns:  # declared as a string, or a file called 0001 would become number 1
        name = "file_name"
        lines = reader.schema("value string, file_name string").text(path)
    name = F.col(name).alias("file_name")
    return with_integer_value(lines.select(name, text_line(), F.current_timestamp().alias("arrival_ts")))


def read_numbers(spark, paths, dtype: str = "bigint") -> DataFrame:
    """Read number text files: valid lines as (file_name, line_no, value).

    ``dtype`` "bigint" applies the integer rule, "double" the decimal rule.
    """
    lines = read_line_files(spark, paths)
    return decimal_values(lines) if dtype == "double" else integer_values(lines)
