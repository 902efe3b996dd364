"""Streams that watch deliveries: feeds that fell silent, and readings delivered again."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructType, TimestampType

from flowrank.operators.timeline import silences
from flowrank.sources.feed import dealt_by_reading
from flowrank.streaming.jobs import EVERY_MINUTE, start_stream
from flowrank.streaming.sinks import VersionedTable, read_or_empty

ALARMS = (StructType().add("feed_id", StringType()).add("last_arrival_ts", TimestampType())
          .add("alarm_ts", TimestampType()))


class SilenceAlarms:
    """The ``foreachBatch`` body that raises one alarm for every feed silent for ``quiet_seconds``.

    Between micro-batches it keeps one row per feed: when it last sent, and
    whether its silence was reported. The time is the latest arrival of any feed,
    so an alarm is raised as soon as the stream has passed its moment, though
    its feed sends nothing. A batch that is run again starts from the same rows
    and overwrites its own alarms.
    """

    STATE = (StructType().add("feed_id", StringType()).add("last_arrival_ts", TimestampType())
             .add("reported", BooleanType()))

    def __init__(self, folder: str, quiet_seconds: int = 1800):
        self.alarms = f"{folder.rstrip('/')}/alarms"
        self.feeds = VersionedTable(f"{folder.rstrip('/')}/feeds", ["feed_id"], self.STATE)
        self.quiet = F.make_dt_interval(secs=F.lit(quiet_seconds))
        self.quiet_seconds = quiet_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.feeds.read(batch.sparkSession, below=batch_id)
        sent = batch.select("feed_id", "arrival_ts").unionByName(
            before.select("feed_id", F.col("last_arrival_ts").alias("arrival_ts"))).persist()
        now = sent.agg(F.max("arrival_ts").alias("now"))
        last = (sent.groupBy("feed_id").agg(F.max("arrival_ts").alias("last_arrival_ts")).join(F.broadcast(now))
                .select("feed_id", "last_arrival_ts", (F.col("last_arrival_ts") + self.quiet <= F.col("now")).alias("reported")))
        ended = (silences(sent, "arrival_ts", ["feed_id"], self.quiet_seconds)
                 .where(F.col("silence_end") > F.col("silence_start") + self.quiet)
                 .select("feed_id", F.col("silence_start").alias("last_arrival_ts")))
        due = ended.unionByName(last.where("reported").drop("reported")).join(
            before.where("reported"), ["feed_id", "last_arrival_ts"], "left_anti")
        due.withColumn("alarm_ts", F.col("last_arrival_ts") + self.quiet).write.mode("overwrite").parquet(
            f"{self.alarms}/batch_id={batch_id}")
        self.feeds.merge(last, batch_id)
        sent.unpersist()

    def raised(self, spark: SparkSession) -> DataFrame:
        """All alarms so far: (feed_id, last_arrival_ts, alarm_ts)."""
        return read_or_empty(spark, self.alarms, ALARMS).select("feed_id", "last_arrival_ts", "alarm_ts")


def start_silence_alarms(feed: DataFrame, folder: str, checkpoint: str, quiet_seconds: int = 1800,
                         trigger: dict = EVERY_MINUTE) -> tuple[StreamingQuery, SilenceAlarms]:
    """Watch a feed stream in order of arrival; every delivered row is a sign of life."""
    alarms = SilenceAlarms(folder, quiet_seconds)
    return start_stream(feed, "silence_alarms", checkpoint, "append", trigger, alarms), alarms


def repeated_deliveries(feed: DataFrame, again: DataFrame, within_seconds: int = 900, delay: str = "1 minute") -> DataFrame:
    """Each delivered row beside the earlier rows of the same reading, up to ``within_seconds`` before it.

    ``feed`` and ``again`` are two streams of the same rows. The state holds what
    may still be matched: rows older than the watermark by more than
    ``within_seconds`` are forgotten. Nulls do not matter for a match.
    """
    later = feed.select("feed_id", "seq", "arrival_ts", "event_ts", "value").withWatermark("arrival_ts", delay)
    earlier = again.select(F.col("feed_id").alias("f"), F.col("seq").alias("s"), F.col("arrival_ts").alias("earlier_arrival_ts"),
                           F.col("event_ts").alias("earlier_event_ts"), F.col("value").alias("earlier_value")
                           ).withWatermark("earlier_arrival_ts", delay)
    reach = F.make_dt_interval(secs=F.lit(within_seconds))
    return later.join(earlier, (F.col("feed_id") == F.col("f")) & (F.col("seq") == F.col("s"))
                      & (F.col("arrival_ts") > F.col("earlier_arrival_ts"))
                      & (F.col("arrival_ts") <= F.col("earlier_arrival_ts") + reach)).drop("f", "s")


def redeliveries(pairs: DataFrame) -> DataFrame:
    """Rows (feed_id, seq, arrival_ts, earlier_arrival_ts, changed), one per repeated delivery.

    ``pairs`` are the rows of :func:`repeated_deliveries`. A delivery is held
    against the earliest one within reach, and is changed if one of its rows has
    an event time and value that no row of the earlier delivery has.
    """
    same = F.col("event_ts").eqNullSafe(F.col("earlier_event_ts")) & F.col("value").eqNullSafe(F.col("earlier_value"))
    delivery = ["feed_id", "seq", "arrival_ts"]
    # One shuffle serves all three steps.
    rows = pairs.repartition(*delivery).groupBy(*delivery, "earlier_arrival_ts", "event_ts", "value").agg(F.max(same).alias("same"))
    compared = rows.groupBy(*delivery, "earlier_arrival_ts").agg((~F.min("same")).alias("changed"))
    return compared.groupBy(*delivery).agg(F.min("earlier_arrival_ts").alias("earlier_arrival_ts"),
                                           F.min_by("changed", "earlier_arrival_ts").alias("changed"))


class RepeatedDeliveries:
    """The ``foreachBatch`` body that appends the rows of :func:`repeated_deliveries` to a Parquet table, each match once.

    A micro-batch is matched as a whole, like a table. Between micro-batches only
    the deliveries that may still be matched are kept, so a first run over a long
    history puts none of it into the state store. A batch that is run again starts
    from the same deliveries and overwrites its own matches.
    """

    COLUMNS = ["feed_id", "seq", "arrival_ts", "event_ts", "value"]
    RECENT = (StructType().add("feed_id", StringType()).add("seq", LongType()).add("arrival_ts", TimestampType())
              .add("event_ts", TimestampType()).add("value", LongType()))

    def __init__(self, path: str, state: str, within_seconds: int = 900, delay_seconds: int = 60):
        self.path = path.rstrip("/")
        self.recent = VersionedTable(state, ["feed_id", "seq"], self.RECENT)
        self.within_seconds = within_seconds
        self.kept = F.make_dt_interval(secs=F.lit(within_seconds + delay_seconds))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.recent.read(batch.sparkSession, below=batch_id).select(*self.COLUMNS, F.lit(False).alias("new"))
        rows = before.unionByName(batch.select(*self.COLUMNS, F.lit(True).alias("new")))
        # Few readings come more than once, and only these are compared.
        copies = Window.partitionBy("feed_id", "seq")
        several = (dealt_by_reading(rows)
                   .withColumn("several", F.min("arrival_ts").over(copies) < F.max("arrival_ts").over(copies))
                   .where("several").drop("several").distinct().persist(StorageLevel.DISK_ONLY))
        new, old = several.where("new"), several.where("NOT new")
        (repeated_deliveries(new, several, self.within_seconds)
         .unionByName(repeated_deliveries(old, new, self.within_seconds))
         .write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}"))
        several.unpersist()
        newest = rows.select(F.max("arrival_ts")).scalar()
        self.recent.replace(rows.where(F.col("arrival_ts") >= newest - self.kept).drop("new"), batch_id)


def start_repeated_deliveries(feed: DataFrame, path: str, checkpoint: str, within_seconds: int = 900,
                              trigger: dict = EVERY_MINUTE) -> tuple[StreamingQuery, RepeatedDeliveries]:
    """Append the matched rows of a feed stream to a Parquet table, each match once."""
    matches = RepeatedDeliveries(path, f"{checkpoint.rstrip('/')}/recent_deliveries", within_seconds)
    return start_stream(feed, "repeated_deliveries", checkpoint, "append", trigger, matches), matches
