"""Quantiles per key: exact ones, found digit by digit, and stored summaries that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowrank.session import cut_lineage

#: Values are told apart by so many bits at a time.
DIGIT_BITS = 16
#: Size of a stored summary; its rank error is near 0.3 percentage points.
SUMMARY_SIZE = 1000


def exact_quantiles(values: DataFrame, key: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Per key, the smallest value that at least so many percent of its values are less than or equal to.

    ``percents`` names the result columns. ``value`` is a bigint; null keys are a
    key, and keys with null values only have null quantiles.

    Equal values are counted first, map-side. Then the quantile's leading digits
    are found, then the next ones among the values that begin with them. So a
    task never orders more than ``2 ** DIGIT_BITS`` numbers of a key, however
    many different values it has.
    """
    counts = cut_lineage(values.groupBy(F.col(key).alias("key"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    shares = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.lit(percent).alias("percent"))
                                 for name, percent in percents.items()))).alias("share")
    totals = counts.groupBy("key").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("all"))
    # ``left`` counts the values up to the quantile among those that begin with ``head``; percents keep it whole.
    wanted = totals.select("key", "all", shares).select(
        "key", "share.name", F.lit(None).cast("bigint").alias("head"), (F.col("all") * F.col("share.percent")).alias("left"))
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        heads = counts.where(F.col("value").isNotNull()).groupBy(
            F.col("key").alias("k"), F.shiftright("value", shift).alias("next")).agg((F.sum("n") * 100).alias("n"))
        same = F.col("key").eqNullSafe(F.col("k"))
        if shift < 64 - DIGIT_BITS:
            same &= F.shiftright("next", DIGIT_BITS) == F.col("head")
        order = Window.partitionBy("key", "name").orderBy("next")
        wanted = (wanted.join(heads, same, "left").withColumn("upto", F.sum("n").over(order))
                  .where((F.col("upto") >= F.col("left")) & (F.col("upto") - F.col("n") < F.col("left")) | F.col("upto").isNull())
                  .select("key", "name", F.col("next").alias("head"), (F.col("left") - F.col("upto") + F.col("n")).alias("left")))
    return wanted.groupBy(F.col("key").alias(key)).agg(
        *(F.max(F.when(F.col("name") == name, F.col("head"))).alias(name) for name in percents))


def summarise(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows (keys..., rows, summary): a few kilobytes per key that quantiles can be read from."""
    return values.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint(value, SUMMARY_SIZE).alias("summary"))


def merged_quantiles(summaries: DataFrame, keys: list[str], percents: dict[str, int]) -> DataFrame:
    """Rows (keys..., rows, and one column for each of ``percents``) over all summaries of a key."""
    merged = summaries.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.kll_merge_agg_bigint("summary", SUMMARY_SIZE).alias("summary"))
    return merged.select(*keys, "rows", *(F.kll_sketch_get_quantile_bigint("summary", F.lit(percent / 100)).alias(name)
                                          for name, percent in percents.items()))
