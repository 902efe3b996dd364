"""Structured Streaming jobs over the number files and the reading feed.

Each ``start_*`` function declares a streaming query and starts it with a
checkpoint folder, so a stopped query restarts where it left off: the source
offsets, the state store and the sink together make every row count once.
The default trigger fires every 60 seconds; ``{"availableNow": True}``
processes everything present and stops, which is how the batch-style entry
points and the tests run them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from flowrank.operators.windows import sliding_window_stats, window_stats_stream, with_sequence_time
from flowrank.sources.numbers import with_decimal_value, with_integer_value
from flowrank.sources.feed import first_copy
from flowrank.streaming.sinks import ChangelogSink, VersionedTable, read_or_empty

EVERY_MINUTE = {"processingTime": "60 seconds"}
WINDOW_US, SLIDE_US = 180_000_000, 60_000_000
#: A time in microseconds before that of any reading.
NOTHING_CLOSED = -(2**62)

ARRIVAL_WINDOW_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
    StructField("rows", LongType()), StructField("max_value", LongType()),
    StructField("mean_value", DoubleType())])

REPLAY_WINDOW_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("window_end", LongType()),
    StructField("rows", LongType()), StructField("max_value", LongType()),
    StructField("mean_value", DoubleType())])

DISTINCT_COUNT_SCHEMA = StructType([
    StructField("feed_id", StringType()), StructField("distinct_count", LongType())])

LATEST_READING_SCHEMA = StructType([
    StructField("feed_id", StringType()), StructField("seq", LongType()),
    StructField("event_ts", TimestampType()), StructField("value", LongType()),
    StructField("readings", LongType())])


def start_stream(df: DataFrame, name: str, checkpoint: str, mode: str, trigger: dict = EVERY_MINUTE,
                 sink=None, path: str | None = None) -> StreamingQuery:
    """Start ``df`` with a checkpoint: into ``sink`` (``foreachBatch``) or as Parquet at ``path``."""
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def arrival_window_stats(feed: DataFrame, keys: list[str] | None = None,
                         watermark: str | None = None) -> DataFrame:
    """Rows, max and mean per 180 s arrival window sliding by 60 s, every delivery counted.

    Part files of a table have no time order, so by default there is no watermark
    and rows count whenever they are read. Where files do come in arrival order,
    a ``watermark`` such as "10 minutes" lets the state of finished windows go.
    """
    timed = feed.withWatermark("arrival_ts", watermark) if watermark else feed
    return window_stats_stream(timed, "arrival_ts", "value", keys)


class BatchWindows(ChangelogSink):
    """Keeps the arrival windows of each micro-batch on their own; the current table adds them up.

    So no window waits in the state store, however long the stream runs.
    """

    #: Rows that a task adds up at a time.
    ROWS_PER_TASK = 500_000

    def __init__(self, path: str, keys: list[str] | None = None):
        super().__init__(path)
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(sliding_window_stats(batch, "arrival_ts", "value", self.keys), batch_id)

    def current(self, spark: SparkSession, keys: list[str], schema: StructType) -> DataFrame:
        parts = read_or_empty(spark, self.path, schema)
        tasks = parts.count() // self.ROWS_PER_TASK + 1
        # A window of one batch keeps its mean to the last digit.
        mean = F.when(F.count(F.lit(1)) == 1, F.max("mean_value")).otherwise(
            F.sum(F.col("mean_value") * F.col("rows")) / F.sum("rows"))
        return parts.repartition(tasks, *keys).groupBy(*keys).agg(
            F.max("window_end").alias("window_end"), F.sum("rows").alias("rows"), F.max("max_value").alias("max_value"),
            mean.alias("mean_value")).select(*schema.names)


def start_arrival_windows(feed: DataFrame, out: str, checkpoint: str,
                          keys: list[str] | None = None, trigger: dict = EVERY_MINUTE,
                          watermark: str | None = None) -> tuple[StreamingQuery, ChangelogSink]:
    """Start the sliding arrival-window query; ``current`` of the returned sink reads its results.

    With a ``watermark``, late rows are dropped as in :func:`arrival_window_stats`.
    """
    if watermark:
        sink = ChangelogSink(out)
        return start_stream(arrival_window_stats(feed, keys, watermark), "arrival_windows", checkpoint, "update", trigger, sink), sink
    sink = BatchWindows(out, keys)
    return start_stream(feed, "arrival_windows", checkpoint, "append", trigger, sink), sink


def replay_windows(lines: DataFrame, decimal: bool = False) -> DataFrame:
    """Per number file, windows of three ten-line batches sliding by one batch.

    Line ``n`` is placed at ``floor(n / 10) * 60`` seconds, so each file
    replays as ten-line batches a minute apart; invalid lines keep their place
    but add nothing. Returns ``file_name, window_end (seconds), rows,
    max_value, mean_value``.
    """
    parsed = with_decimal_value(lines) if decimal else with_integer_value(lines)
    timed = with_sequence_time(parsed, "line_no")
    stats = window_stats_stream(timed, "ts", "value", ["file_name"])
    return stats.select("file_name", F.unix_seconds("window_end").alias("window_end"),
                        "rows", "max_value", "mean_value")


def start_replay_windows(lines: DataFrame, out: str, checkpoint: str, decimal: bool = False,
                         trigger: dict = EVERY_MINUTE) -> tuple[StreamingQuery, ChangelogSink]:
    """Start the number-file replay windows; results go to a changelog sink."""
    sink = ChangelogSink(out)
    return start_stream(replay_windows(lines, decimal), "replay_windows", checkpoint, "update",
                  trigger, sink), sink


def start_number_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                        trigger: dict = EVERY_MINUTE) -> list[StreamingQuery]:
    """Append the valid lines of a number stream to ``table`` and the others to ``quarantine``, each exactly once."""
    valid = lines.where(F.col("value").isNotNull()).select("file_name", "value", "arrival_ts")
    invalid = lines.where(F.col("value").isNull()).select("file_name", "line", "arrival_ts")
    ckpt = checkpoint.rstrip("/")
    return [start_stream(valid, "numbers", f"{ckpt}/numbers", "append", trigger, path=table),
            start_stream(invalid, "invalid_numbers", f"{ckpt}/invalid", "append", trigger, path=quarantine)]


def start_distinct_count(feed: DataFrame, out: str, checkpoint: str,
                         trigger: dict = EVERY_MINUTE) -> tuple[StreamingQuery, ChangelogSink]:
    """Running count of distinct non-null values per feed.

    The state keeps each (feed, value) pair once, so a value seen again in any
    later micro-batch does not count again; a feed with only NULL values
    keeps one NULL pair and counts 0.
    """
    distinct = feed.select("feed_id", "value").dropDuplicates(["feed_id", "value"])
    counts = distinct.groupBy("feed_id").agg(F.count("value").alias("distinct_count"))
    sink = ChangelogSink(out)
    return start_stream(counts, "distinct_count", checkpoint, "update", trigger, sink), sink


READING_COLUMNS = ["feed_id", "seq", "event_ts", "value", "arrival_ts"]

READING_SCHEMA = StructType([
    StructField("feed_id", StringType()), StructField("seq", LongType()),
    StructField("event_ts", TimestampType()), StructField("value", LongType()),
    StructField("arrival_ts", TimestampType())])


def _is_valid() -> F.Column:
    return F.col("event_ts").isNotNull() & F.col("value").isNotNull()


def first_copies(feed: DataFrame) -> DataFrame:
    """Per (feed_id, seq): the first delivered valid copy, and when the key was first and last seen.

    ``current_timestamp()`` is the micro-batch time (recorded in the offset
    log, so a rerun of a batch sees the same value); its minimum and maximum
    over a key's rows tell in which batch the key first appeared.
    """
    seen = feed.where(_is_valid()).withColumn("seen", F.current_timestamp())
    return (seen.groupBy("feed_id", "seq")
            .agg(first_copy(), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
            .select("feed_id", "seq", "copy.event_ts", "copy.value", "copy.arrival_ts", "first_seen", "last_seen"))


def start_quarantine(feed: DataFrame, path: str, checkpoint: str,
                     trigger: dict = EVERY_MINUTE) -> StreamingQuery:
    """Append feed rows without event time or value to a Parquet quarantine (exactly once)."""
    return start_stream(feed.where(~_is_valid()), "quarantine", checkpoint, "append", trigger, path=path)


def start_ingest(feed: DataFrame, table: str, quarantine: str, checkpoint: str,
                 trigger: dict = EVERY_MINUTE) -> list[StreamingQuery]:
    """Start the ingest: clean readings table plus quarantine, each with its checkpoint.

    The readings query keeps one state row per (feed_id, seq). Repeats add nothing;
    an earlier copy that is read later corrects the reading. The table is a
    changelog: :func:`ingested_readings` reads its one current row per reading.
    """
    ckpt = checkpoint.rstrip("/")
    readings = start_stream(first_copies(feed).select(*READING_COLUMNS), "readings", f"{ckpt}/readings", "update", trigger,
                      ChangelogSink(table))
    bad = start_quarantine(feed, quarantine, f"{ckpt}/quarantine", trigger)
    return [readings, bad]


def ingested_readings(spark: SparkSession, table: str) -> DataFrame:
    """The clean readings written by :func:`start_ingest`, one row per (feed_id, seq)."""
    return ChangelogSink(table).current(spark, ["feed_id", "seq"], READING_SCHEMA).select(*READING_COLUMNS)


def _keep_latest(old: DataFrame, new: DataFrame) -> DataFrame:
    o = old.select("feed_id", *[F.col(c).alias(f"o_{c}") for c in
                                ("seq", "event_ts", "value", "readings")])
    j = new.join(o, "feed_id", "left")
    newer = F.col("o_seq").isNull() | (F.col("seq") >= F.col("o_seq"))
    return j.select(
        "feed_id",
        *[F.when(newer, F.col(c)).otherwise(F.col(f"o_{c}")).alias(c)
          for c in ("seq", "event_ts", "value")],
        (F.coalesce("o_readings", F.lit(0)) + F.col("readings")).alias("readings"))


class LatestReadingUpsert:
    """The ``foreachBatch`` body that merges a batch's new readings per feed.

    A feed's stored reading is replaced by one with a larger seq, and by an
    earlier copy of itself that is read later; ``readings`` grows by the batch's
    new seqs.
    """

    def __init__(self, table: VersionedTable):
        self.table = table

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        per_feed = (updates.groupBy("feed_id")
                    .agg(F.max(F.struct("seq", "event_ts", "value")).alias("top"),
                         F.count_if(F.col("first_seen") == F.col("last_seen")).alias("readings"))
                    .select("feed_id", "top.seq", "top.event_ts", "top.value", "readings"))
        self.table.merge(per_feed, batch_id, _keep_latest)


def start_latest_reading(feed: DataFrame, table: str, checkpoint: str,
                         trigger: dict = EVERY_MINUTE) -> tuple[StreamingQuery, VersionedTable]:
    """Keep, per feed, the reading with the largest seq and the number of readings.

    New readings come from the same first-seen state as the ingest; each batch
    merges them into a versioned table keyed by feed_id (upsert), so the table
    is complete after every batch and a rerun merges no batch twice.
    """
    versioned = VersionedTable(table, ["feed_id"], LATEST_READING_SCHEMA)
    query = start_stream(first_copies(feed), "latest_reading", checkpoint, "update", trigger,
                   LatestReadingUpsert(versioned))
    return query, versioned


class ClosedWindows:
    """The ``foreachBatch`` body that writes each feed's event windows once the watermark has passed their end.

    A micro-batch is aggregated as a whole, like a table. Between micro-batches
    only the readings of windows still open are kept, so a first run over a long
    history holds no window in the state store. As in Spark's own windows, the
    watermark comes from the micro-batches before, and a window is written once.
    """

    OPEN = (StructType().add("feed_id", StringType()).add("event_ts", TimestampType()).add("value", LongType())
            .add("written_until", LongType()))

    def __init__(self, path: str, state: str, delay: str):
        self.path = path.rstrip("/")
        self.open = VersionedTable(state, ["feed_id"], self.OPEN)
        self.delay = delay

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.open.read(batch.sparkSession, below=batch_id)
        watermark, written = before.agg(F.unix_micros(F.max("event_ts") - F.expr(f"INTERVAL {self.delay}")),
                                        F.max("written_until")).first()
        # Nothing is closed before the first readings have come.
        closed = NOTHING_CLOSED if watermark is None else watermark
        written = NOTHING_CLOSED if written is None else written
        columns = ["feed_id", "event_ts", "value"]
        readings = before.select(columns).unionByName(batch.select(columns)).persist(StorageLevel.DISK_ONLY)
        end = F.unix_micros("window_end")
        (sliding_window_stats(readings.where(F.unix_micros("event_ts") < closed), "event_ts", "value", ["feed_id"])
         .where((end > written) & (end <= closed)).withColumnRenamed("rows", "readings")
         .write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}"))
        event = F.unix_micros("event_ts")
        last_end = event - F.pmod(event, F.lit(SLIDE_US)) + WINDOW_US
        self.open.replace(readings.where(last_end > closed).withColumn("written_until", F.lit(closed)), batch_id)
        readings.unpersist()


def start_event_windows(feed: DataFrame, path: str, checkpoint: str, delay: str = "10 minutes",
                        trigger: dict = EVERY_MINUTE) -> StreamingQuery:
    """Per feed, readings, max and mean per 180 s event window sliding by 60 s; closed windows append to Parquet.

    Readings are deduplicated on (feed_id, seq, event_ts) while they are
    within the watermark; a window is final once the watermark (largest event
    time seen minus ``delay``) passes its end, and rows arriving for a closed
    window are dropped.
    """
    readings = (feed.where(_is_valid()).withWatermark("event_ts", delay)
                .dropDuplicates(["feed_id", "seq", "event_ts"]))
    sink = ClosedWindows(path, f"{checkpoint.rstrip('/')}/open_readings", delay)
    return start_stream(readings, "event_windows", checkpoint, "append", trigger, sink)


def run_until_idle(start: Callable[[], StreamingQuery]) -> None:
    """Start a query on a timed trigger again and again until it finds no new files.

    A query looks for files as soon as it starts, so nothing waits for the next
    trigger. One run may not do: after a stop in mid-batch the first micro-batch
    only repeats the one broken off, without the files that came since.
    """
    found = True
    while found:
        query = start()
        while query.isActive and query.lastProgress is None and query.status["message"] != "Waiting for data to arrive":
            time.sleep(0.1)
        last, error = query.lastProgress, query.exception()
        found = last is not None and "addBatch" in last["durationMs"]  # a look without new files is reported as well
        query.stop()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name} failed: {error}")


def run_to_end(*queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` and raise the first error, if any."""
    flat = [q for item in queries for q in (item if isinstance(item, list) else [item])]
    for query in flat:
        query.awaitTermination()
    for query in flat:
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name} failed: {error}")
