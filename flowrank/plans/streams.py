"""Streaming jobs run to the end of the available input.

Each job reads its table's files as a stream with a declared schema, processes
everything present (``availableNow``) and returns the final table read back from
the sink. Checkpoint and output go to ``state_folder``; called again with the same
one, a job goes on where it stopped and reads only new files. Without one it takes
a fresh folder under the shared checkpoint folder. The sliding maximum and mean run on the 60-second
trigger and stop once caught up. Deployed, the same ``start_*`` functions keep running
on their default 60-second processing-time trigger; both triggers give the same
final table, because results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from flowrank.session import new_job_dir
from flowrank.sources.feed import read_feed_stream, read_line_stream
from flowrank.streaming import alerts, jobs

TO_END = {"availableNow": True}


def _dirs(spark: SparkSession, job: str, state_folder: str | None) -> tuple[str, str]:
    base = state_folder or new_job_dir(spark, job)
    return f"{base}/output", f"{base}/checkpoint"


def _arrival(spark: SparkSession, folder: str, job: str, keys: list[str] | None,
             stats: list[str], state_folder: str | None, trigger: dict = TO_END) -> DataFrame:
    out, ckpt = _dirs(spark, job, state_folder)

    def start() -> tuple:
        return jobs.start_arrival_windows(read_feed_stream(spark, folder), out, ckpt, keys, trigger)

    if trigger == TO_END:
        jobs.run_to_end(start()[0])
    else:
        jobs.run_until_idle(lambda: start()[0])
    schema = jobs.ARRIVAL_WINDOW_SCHEMA
    if keys:
        schema = StructType([StructField(k, StringType()) for k in keys] + schema.fields)
    table = jobs.BatchWindows(out, keys).current(spark, [*(keys or []), "window_start"], schema)
    return table.select(*(keys or []), "window_start", "window_end", "rows", *stats)


def feed_sliding_max_stream(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Stream the feed; max per 180 s arrival window sliding by 60 s."""
    return _arrival(spark, folder, "feed_sliding_max_stream", None, ["max_value"], state_folder, jobs.EVERY_MINUTE)


def feed_sliding_mean_stream(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Stream the feed; mean per 180 s arrival window sliding by 60 s."""
    return _arrival(spark, folder, "feed_sliding_mean_stream", None, ["mean_value"], state_folder, jobs.EVERY_MINUTE)


def feed_sliding_stats_by_feed_stream(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Stream the feed; per feed rows, max and mean per sliding arrival window."""
    return _arrival(spark, folder, "feed_sliding_stats_by_feed_stream", ["feed_id"],
                    ["max_value", "mean_value"], state_folder)


def _replay(spark: SparkSession, folder: str, job: str, decimal: bool, stat: str,
            state_folder: str | None) -> DataFrame:
    out, ckpt = _dirs(spark, job, state_folder)
    lines = read_line_stream(spark, folder, "number_lines")
    query, sink = jobs.start_replay_windows(lines, out, ckpt, decimal, TO_END)
    jobs.run_to_end(query)
    table = sink.current(spark, ["file_name", "window_end"], jobs.REPLAY_WINDOW_SCHEMA)
    return table.select("file_name", "window_end", "rows", stat)


def number_replay_sliding_max(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Replay each number file as ten-line batches; max over three-batch windows."""
    return _replay(spark, folder, "number_replay_sliding_max", False, "max_value", state_folder)


def number_replay_sliding_mean(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Replay each number file as ten-line batches; mean over three-batch windows."""
    return _replay(spark, folder, "number_replay_sliding_mean", True, "mean_value", state_folder)


def feed_stream_distinct_count(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Running distinct count of values per feed over the feed stream."""
    out, ckpt = _dirs(spark, "feed_stream_distinct_count", state_folder)
    query, sink = jobs.start_distinct_count(read_feed_stream(spark, folder), out, ckpt, TO_END)
    jobs.run_to_end(query)
    return sink.current(spark, ["feed_id"], jobs.DISTINCT_COUNT_SCHEMA)


def feed_ingest_stream(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Ingest the feed stream into a clean readings table, one row per reading."""
    base = state_folder or new_job_dir(spark, "feed_ingest_stream")
    queries = jobs.start_ingest(read_feed_stream(spark, folder), f"{base}/readings",
                                f"{base}/quarantine", f"{base}/checkpoint", TO_END)
    jobs.run_to_end(queries)
    return jobs.ingested_readings(spark, f"{base}/readings")


def feed_latest_reading_upsert(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Upsert each feed's latest reading into a table keyed by feed_id, batch by batch."""
    base = state_folder or new_job_dir(spark, "feed_latest_reading_upsert")
    query, table = jobs.start_latest_reading(read_feed_stream(spark, folder),
                                             f"{base}/table", f"{base}/checkpoint", TO_END)
    jobs.run_to_end(query)
    return table.read(spark)


def feed_event_window_stream_watermark(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Per feed event windows with a 10-minute watermark: windows closed so far."""
    base = state_folder or new_job_dir(spark, "feed_event_window_stream_watermark")
    query = jobs.start_event_windows(read_feed_stream(spark, folder), f"{base}/windows",
                                     f"{base}/checkpoint", "10 minutes", TO_END)
    jobs.run_to_end(query)
    return spark.read.parquet(f"{base}/windows").select(
        "feed_id", "window_start", "window_end", "readings", "max_value", "mean_value")


def feed_silence_alarms_stream(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """One alarm for every half hour or more in which a feed sent nothing."""
    out, ckpt = _dirs(spark, "feed_silence_alarms_stream", state_folder)
    query, alarms = alerts.start_silence_alarms(read_feed_stream(spark, folder), out, ckpt, trigger=TO_END)
    jobs.run_to_end(query)
    return alarms.raised(spark)


def feed_redeliveries_stream(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Readings delivered again within 15 minutes, and whether they were changed on the way."""
    out, ckpt = _dirs(spark, "feed_redeliveries_stream", state_folder)
    jobs.run_to_end(alerts.start_repeated_deliveries(read_feed_stream(spark, folder), out, ckpt, trigger=TO_END)[0])
    return alerts.redeliveries(spark.read.parquet(out))
