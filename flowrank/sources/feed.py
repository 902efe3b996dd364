"""The reading feed: (feed_id, seq, event_ts, arrival_ts, value) rows.

Rows come in arrival order. A reading is identified by (feed_id, seq); copies
of a reading carry the same event time and value, and may be delivered again
later. Batch jobs read the table directly; stream jobs read its folder as a
file stream with the same declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from flowrank.sources.lines import LINE_SCHEMA

FEED_SCHEMA = StructType([
    StructField("feed_id", StringType(), False),
    StructField("seq", LongType(), False),
    StructField("event_ts", TimestampType(), True),
    StructField("arrival_ts", TimestampType(), False),
    StructField("value", LongType(), True),
])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed as a batch with the declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_table_stream(spark: SparkSession, folder: str, table: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of one table in ``folder`` as a file stream.

    The table may be one file or a folder of part files. A file stream needs a
    folder or a pattern, so the path is a pattern that only this name matches.
    Each new file is read once, and the source offsets are kept in the query's
    checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")


def read_feed_stream(spark: SparkSession, folder: str, table: str = "number_feed",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the feed files of ``folder`` as a stream with the declared schema."""
    return read_table_stream(spark, folder, table, FEED_SCHEMA, max_files_per_trigger)


def read_line_stream(spark: SparkSession, folder: str, table: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the line-table files of ``folder`` as a stream with the line schema."""
    return read_table_stream(spark, folder, table, LINE_SCHEMA, max_files_per_trigger)


def valid_readings(feed: DataFrame) -> DataFrame:
    """Rows with both an event time and a value."""
    return feed.where(F.col("event_ts").isNotNull() & F.col("value").isNotNull())


def first_copy() -> F.Column:
    """Aggregate of a reading's valid rows in a stream: its first delivered copy as (arrival_ts, event_ts, value).

    Copies are ordered by arrival, then by event time, then by value, and one
    whole copy is taken, so the choice never depends on row order.
    """
    return F.min(F.struct("arrival_ts", "event_ts", "value")).alias("copy")


# Shift that puts the microseconds of any timestamp of years 1 to 9999 above 0, and a number above all of them.
_SHIFT_US = 300_000_000_000_000_000
_NO_EVENT = 10**18 - 1


def _digits(number: F.Column) -> F.Column:
    return number.cast("decimal(38,0)")


#: Rows that a task holds while it looks for first copies: some 200 MB.
ROWS_PER_TASK = 250_000


def dealt_by_reading(feed: DataFrame) -> DataFrame:
    """The same rows with all copies of a reading in one partition, and so many partitions that each stays small."""
    tasks = feed.select(F.ceil(F.count(F.lit(1)) / ROWS_PER_TASK)).first()[0]
    return feed.repartition(max(tasks, feed.sparkSession.sparkContext.defaultParallelism), "feed_id", "seq")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per (feed_id, seq): its rows (``copies``), and ``event_ts``, ``value`` and ``arrival_ts`` of its first copy.

    The same rule as :func:`first_copy` in two steps, both hash-based: rows of
    one arrival and event time become one, with the smallest value, and of these
    the first is taken. The three columns are null if the reading has no value.
    Few readings come twice, so rows are dealt out before they are grouped:
    a task's memory then does not grow with the feed.
    """
    each = dealt_by_reading(feed).groupBy("feed_id", "seq", "arrival_ts", "event_ts").agg(
        F.count(F.lit(1)).alias("copies"), F.min("value").alias("value"))
    arrival = _digits(F.unix_micros("arrival_ts") + _SHIFT_US) * _digits(F.lit(10**18))
    event = F.coalesce(F.unix_micros("event_ts") + _SHIFT_US, F.lit(_NO_EVENT))
    order = F.when(F.col("value").isNotNull(), arrival + _digits(event))
    return each.withColumn("order", order).groupBy("feed_id", "seq").agg(
        F.sum("copies").alias("copies"), *(F.min_by(c, "order").alias(c) for c in ("event_ts", "value", "arrival_ts")))


def distinct_readings(feed: DataFrame) -> DataFrame:
    """One row per (feed_id, seq) having a non-null value: its first delivered copy.

    The aggregate shuffles on (feed_id, seq), which spreads a hot feed over all tasks.
    """
    return first_deliveries(feed.where(F.col("value").isNotNull())).drop("copies")
