"""Jobs over number files (table ``number_lines``).

Integer jobs accept a line that, trimmed of spaces and tabs, is an optional
sign and ASCII digits fitting 64 bits; the mean job accepts any finite decimal.
Copied files and repeated values all count. The ``*_files_*`` jobs behave like
the classic batch programs: they write their invalid lines to a quarantine and
their result as text, one value per line, and return the result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.operators import stats
from flowrank.session import new_job_dir
from flowrank.sources import numbers as nums
from flowrank.sources.lines import read_line_table, table_path
from flowrank.sources.sinks import read_values, write_lines, write_values

TABLE = "number_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, TABLE))


def number_lines_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Valid integer lines: file_name, line_no, value."""
    return nums.integer_values(_lines(spark, folder))


def number_lines_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid integer lines, text exactly as read: file_name, line_no, line."""
    return nums.invalid_integer_lines(_lines(spark, folder))


def _text_job(spark: SparkSession, folder: str, job: str, decimal: bool,
              compute, column: str, dtype: str) -> DataFrame:
    lines = _lines(spark, folder)
    out = new_job_dir(spark, job)
    bad = nums.invalid_decimal_lines(lines) if decimal else nums.invalid_integer_lines(lines)
    write_lines(bad, f"{out}/quarantine")
    values = nums.decimal_values(lines) if decimal else nums.integer_values(lines)
    write_values(compute(values), column, f"{out}/result")
    return read_values(spark, f"{out}/result", dtype, column)


def number_files_max(spark: SparkSession, folder: str) -> DataFrame:
    """The largest valid integer, written as one line of text: max_value."""
    return _text_job(spark, folder, "number_files_max", False,
                     stats.max_value, "max_value", "bigint")


def number_files_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The mean of all valid decimal lines, written as one line of text: mean_value."""
    return _text_job(spark, folder, "number_files_mean", True,
                     stats.mean_value, "mean_value", "double")


def number_files_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid integer, written once per line: value."""
    return _text_job(spark, folder, "number_files_distinct", False,
                     stats.distinct_values, "value", "bigint")


def number_files_distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of distinct valid integers, written as one line: distinct_count."""
    return _text_job(spark, folder, "number_files_distinct_count", False,
                     stats.distinct_count, "distinct_count", "bigint")


def number_value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid integer with its number of lines: value, occurrences."""
    return stats.value_frequencies(nums.integer_values(_lines(spark, folder)))


def number_approx_distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct valid integers (HyperLogLog++, 1% rsd)."""
    return stats.approx_distinct_count(nums.integer_values(_lines(spark, folder)))


def number_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid line counts, maximum, mean and distinct count, in one pass."""
    parsed = nums.with_integer_value(_lines(spark, folder))
    return parsed.agg(F.count("value").alias("valid_lines"),
                      F.count_if(F.col("value").isNull()).alias("invalid_lines"),
                      *stats.value_stats("value"))


def number_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: valid and invalid lines, maximum, mean and distinct count."""
    parsed = nums.with_integer_value(_lines(spark, folder))
    return parsed.groupBy("file_name").agg(
        F.count("value").alias("valid_lines"),
        F.count_if(F.col("value").isNull()).alias("invalid_lines"),
        *stats.value_stats("value"))


def number_copied_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose content another file already has: file_name, copy_of, lines.

    Files are compared by two 64-bit checksums over all numbered lines, which do
    not depend on row order. The file with the shortest name is the original.
    """
    contents = _lines(spark, folder).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor(F.xxhash64("line_no", "line")).alias("sum_1"),
        F.bit_xor(F.xxhash64("line", "line_no")).alias("sum_2"))
    content = ["lines", "sum_1", "sum_2"]
    originals = contents.groupBy(*content).agg(
        F.min(F.struct(F.length("file_name").alias("size"), F.col("file_name").alias("name"))).alias("first"))
    return (contents.join(originals, content).filter(F.col("file_name") != F.col("first.name"))
            .select("file_name", F.col("first.name").alias("copy_of"), "lines"))
