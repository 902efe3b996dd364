"""Batch jobs over readings: how feeds behave over time, and what their usual values are.

Every job starts from the distinct valid readings of table ``number_feed``, the
first delivered copy of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowrank.operators import quantiles, timeline
from flowrank.session import cut_lineage, new_job_dir
from flowrank.sources.feed import distinct_readings, read_feed, valid_readings
from flowrank.sources.lines import table_path

READINGS_PER_SAMPLE = 100
#: 2 ** 14 registers: a standard error of 0.8%, and small counts are exact.
DISTINCT_BITS = 14
LARGEST = 2**63 - 1


def readings_of(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_readings(valid_readings(read_feed(spark, table_path(folder, "number_feed"))))


def feed_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """When each feed was sending, and how much: bursts ended by five silent minutes."""
    return (timeline.bursts(readings_of(spark, folder), "event_ts", "value", ["feed_id"], gap_seconds=300)
            .withColumnRenamed("rows", "readings"))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of half an hour or more, with what other feeds sent meanwhile: 0 hints at a general outage."""
    readings = cut_lineage(readings_of(spark, folder).select("feed_id", "event_ts"))
    silences = timeline.silences(readings, "event_ts", ["feed_id"], least_seconds=1800)
    # The feed itself sent nothing in its silence, so all readings in it are other feeds'.
    return timeline.count_within(silences, "silence_start", "silence_end", readings, "event_ts", "other_readings")


def feed_readings_beside_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading beside the last known value of the reference feed, the one with the most readings."""
    readings = cut_lineage(readings_of(spark, folder))
    largest = readings.groupBy("feed_id").count().orderBy(F.desc("count"), "feed_id").select("feed_id").first()
    reference = F.col("feed_id") == F.lit(largest and largest[0])
    known = readings.where(reference).groupBy("event_ts").agg(F.max_by("value", "seq").alias("value"))
    others = readings.where(~reference).select("feed_id", "seq", "event_ts", "value")
    return (timeline.with_last_known(others, known, "event_ts", "value")
            .withColumnsRenamed({"known_ts": "reference_ts", "known_value": "reference_value"}))


def feed_totals_by_feed_and_day(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and distinct values by feed and day, by feed, by day and in total; null stands for all.

    The readings are read once, for the finest groups. Their counts and distinct
    sketches are merged into the totals.
    """
    finest = readings_of(spark, folder).groupBy("feed_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("value", DISTINCT_BITS).alias("values"))
    return finest.cube("feed_id", "day").agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("approx_distinct_values"))


def write_daily_summaries(readings: DataFrame, path: str) -> None:
    """Write one summary of the values per feed and day to the table at ``path``."""
    days = readings.select("feed_id", F.to_date("event_ts").alias("day"), "value")
    quantiles.summarise(days, ["feed_id", "day"], "value").write.mode("append").parquet(path)


def quantiles_over_days(summaries: DataFrame, days: int) -> DataFrame:
    """Median and 95th percentile over the ``days`` days up to each day with a reading, from summaries alone."""
    ends = summaries.select("feed_id", F.col("day").alias("end")).distinct()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = summaries.select("feed_id", "rows", "summary", F.col("day"), ahead.alias("ahead"))
    spread = spread.select("feed_id", "rows", "summary", F.date_add("day", F.col("ahead")).alias("end"))
    return (quantiles.merged_quantiles(spread.join(ends, ["feed_id", "end"]), ["feed_id", "end"],
                                       {"median_value": 50, "p95_value": 95})
            .withColumnsRenamed({"end": "day", "rows": "readings"}))


def feed_weekly_quantiles_from_days(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles over the last seven days, answered from stored daily summaries."""
    path = f"{new_job_dir(spark, 'feed_weekly_quantiles_from_days')}/summaries"
    write_daily_summaries(readings_of(spark, folder), path)
    return quantiles_over_days(spark.read.parquet(path), 7)


def feed_reading_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The same random hundred readings of each feed on every run.

    Readings are drawn by a hash of their identity. Every task keeps its hundred
    smallest hashes of a feed before the shuffle, so no task sees a whole feed.
    """
    drawn = F.row_number().over(Window.partitionBy("feed_id").orderBy(F.xxhash64("feed_id", "seq"), "seq"))
    return (readings_of(spark, folder).select("feed_id", "seq", "event_ts", "value", drawn.alias("drawn"))
            .where(F.col("drawn") <= READINGS_PER_SAMPLE).drop("drawn"))


def feed_outlier_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than ten times as far from their feed's median as its readings usually are."""
    readings = cut_lineage(readings_of(spark, folder).select("feed_id", "seq", "event_ts", "value"))
    usual = quantiles.exact_quantiles(readings, "feed_id", "value", {"usual_value": 50})
    # Whole numbers of any size, as two values may lie further apart than a bigint holds.
    apart = F.abs(F.col("value").cast("decimal(38,0)") - F.col("usual_value"))
    far = cut_lineage(readings.join(usual, "feed_id").withColumn("distance", apart))
    distances = far.select("feed_id", F.least("distance", F.lit(LARGEST)).cast("bigint").alias("distance"))
    usual_distance = quantiles.exact_quantiles(distances, "feed_id", "distance", {"usual_distance": 50})
    return (far.join(usual_distance, "feed_id").where(F.col("distance") > 10 * F.col("usual_distance").cast("decimal(38,0)"))
            .drop("distance"))
