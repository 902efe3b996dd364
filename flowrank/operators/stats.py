"""Batch statistics over a numeric column.

Each statistic is one declarative aggregate, so Spark plans a partial
aggregate before the shuffle and a final one after it; exact distinct counts
shuffle on the value, which spreads even a value that holds most rows. An
empty input gives one row of NULL (maximum, mean) or 0 (counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_value(df: DataFrame, column: str = "value") -> DataFrame:
    """One row: the largest non-null value (``max_value``)."""
    return df.agg(F.max(column).alias("max_value"))


def mean_value(df: DataFrame, column: str = "value") -> DataFrame:
    """One row: the arithmetic mean of the non-null values (``mean_value`` DOUBLE)."""
    return df.agg(F.avg(column).cast("double").alias("mean_value"))


def distinct_values(df: DataFrame, column: str = "value") -> DataFrame:
    """Each distinct non-null value once, in no particular order."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def distinct_count(df: DataFrame, column: str = "value") -> DataFrame:
    """One row: the exact number of distinct non-null values."""
    return df.agg(F.count_distinct(column).alias("distinct_count"))


def approx_distinct_count(df: DataFrame, column: str = "value", rsd: float = 0.01,
                          keys: list[str] | None = None) -> DataFrame:
    """Estimated distinct count (HyperLogLog++), optionally per key.

    Sketches are merged map-side, so memory per task is fixed however large the
    input; ``rsd`` is the relative standard deviation (1% by default, which
    keeps the error far inside 5%). An empty group estimates 0.
    """
    estimate = F.approx_count_distinct(column, rsd).cast("bigint").alias("approx_distinct_count")
    return df.groupBy(*(keys or [])).agg(estimate)


def value_frequencies(df: DataFrame, column: str = "value") -> DataFrame:
    """Each distinct non-null value with the number of rows holding it."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def sum_by_key(df: DataFrame, key: str | list[str], column: str = "value",
               alias: str | None = None) -> DataFrame:
    """Sum of the non-null values per key; NULL where a key has none."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.sum(column).alias(alias or column))


def value_stats(column: str = "value") -> list[Column]:
    """Maximum, mean and distinct count of a column, as aggregate expressions."""
    return [F.max(column).alias("max_value"),
            F.avg(column).cast("double").alias("mean_value"),
            F.count_distinct(column).alias("distinct_count")]
