"""Batch jobs over the reading feed (table ``number_feed``).

Arrival-time jobs count every delivered row, repeats included, because the
deliveries are what they measure. Event-time and sequence jobs count each
reading ``(feed_id, seq)`` once, however often it was delivered. Per-feed
aggregates combine map-side, so the hot feed that sends a large share of all
rows adds one partial row per task, not its rows, to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowrank.operators import stats
from flowrank.operators.quantiles import exact_quantiles
from flowrank.operators.windows import (sequence_window_stats, sliding_window_stats,
                                        tumbling_window_stats)
from flowrank.sources.feed import distinct_readings, first_deliveries, read_feed, valid_readings
from flowrank.sources.lines import table_path

TABLE = "number_feed"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_path(folder, TABLE))


def feed_sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the non-null values of each feed over all delivered rows."""
    return stats.sum_by_key(_feed(spark, folder), "feed_id", "value", "value_sum")


def feed_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, null values, maximum, mean and distinct count over all delivered rows."""
    feed = _feed(spark, folder)
    return feed.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("value").isNull()).alias("null_values"),
                    *stats.value_stats("value"))


def feed_stats_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: delivered rows, distinct readings and statistics of those readings.

    Rows are first reduced per (feed_id, seq) to the earliest copy with a value,
    which both removes repeats and spreads the hot feed over all tasks; the
    per-feed aggregate then sees one row per reading.
    """
    return first_deliveries(_feed(spark, folder)).groupBy("feed_id").agg(
        F.sum("copies").alias("delivered_rows"),
        F.count("value").alias("readings"),
        F.max("value").alias("max_value"),
        F.avg("value").cast("double").alias("mean_value"),
        F.count_distinct("value").alias("distinct_values"))


def feed_approx_distinct_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-null values per feed (mergeable HyperLogLog++ sketches)."""
    return stats.approx_distinct_count(_feed(spark, folder), "value", keys=["feed_id"])


def feed_late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows with an event time, rows delayed over 180 s, and the worst delay."""
    feed = _feed(spark, folder).where(F.col("event_ts").isNotNull())
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    return feed.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("timed_rows"),
        F.count_if(delay > 180).alias("late_rows"),
        F.max(delay).cast("double").alias("max_delay_seconds"))


def feed_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading delivered more than once, with copies and first and last arrival."""
    return (_feed(spark, folder).groupBy("feed_id", "seq")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("arrival_ts").alias("first_arrival_ts"),
                 F.max("arrival_ts").alias("last_arrival_ts"))
            .where(F.col("copies") >= 2))


def feed_arrival_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, maximum and mean per 180 s arrival window sliding by 60 s, all feeds."""
    return sliding_window_stats(_feed(spark, folder), "arrival_ts", "value")


def feed_event_window_stats_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, readings, maximum and mean per 180 s event window sliding by 60 s."""
    readings = distinct_readings(valid_readings(_feed(spark, folder)))
    return (sliding_window_stats(readings, "event_ts", "value", ["feed_id"])
            .withColumnRenamed("rows", "readings"))


def feed_tumbling_event_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and event minute: readings, maximum and mean."""
    readings = distinct_readings(valid_readings(_feed(spark, folder)))
    return (tumbling_window_stats(readings, "event_ts", "value", ["feed_id"], 60)
            .select("feed_id", F.col("window_start").alias("minute_start"),
                    F.col("rows").alias("readings"), "max_value", "mean_value"))


def feed_sequence_sliding_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, mean of readings over three ten-sequence-number buckets."""
    readings = distinct_readings(_feed(spark, folder))
    return (sequence_window_stats(readings, "seq", "value", ["feed_id"])
            .select("feed_id", "window_end", F.col("rows").alias("readings"), "mean_value"))


SEQUENCE_BLOCK = 10_000


def feed_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken ranges of sequence numbers that never arrived: feed_id, first_missing, last_missing.

    A feed's numbers are looked at in blocks, so that a hot feed is spread over
    tasks; gaps between blocks come from one row per block.
    """
    seen = (_feed(spark, folder).select("feed_id", "seq").distinct()
            .withColumn("block", F.floor(F.col("seq") / SEQUENCE_BLOCK)))
    blocks = seen.groupBy("feed_id", "block").agg(F.min("seq").alias("first"), F.max("seq").alias("seq"))
    within = seen.withColumn("next", F.lead("seq").over(Window.partitionBy("feed_id", "block").orderBy("seq")))
    between = blocks.withColumn("next", F.lead("first").over(Window.partitionBy("feed_id").orderBy("block")))
    steps = within.select("feed_id", "seq", "next").union(between.select("feed_id", "seq", "next"))
    return (steps.filter(F.col("next") > F.col("seq") + 1)
            .select("feed_id", (F.col("seq") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing")))


def feed_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the exact median and 95th percentile of all delivered values, both values it sent."""
    return exact_quantiles(_feed(spark, folder), "feed_id", "value", {"median_value": 50, "p95_value": 95})
