"""Sliding and tumbling windows over time, or over a sequence column.

Batch windows are computed from panes: rows are first aggregated per key and
slide-long pane (count, sum, maximum), which Spark does map-side; only the
small pane table is then spread over the ``size / slide`` windows that contain
each pane. A window ``[s, s + size)`` has ``s`` a multiple of ``slide`` since
the epoch, and every row falls in ``size / slide`` windows, as with Spark's
``window()``. The same functions accept streaming frames through
:func:`window_stats_stream`, which uses Spark's ``window()`` and state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _pane_table(df: DataFrame, keys: list[str], pane: F.Column, value: str) -> DataFrame:
    present = df.where(F.col(value).isNotNull())
    return (present.groupBy(*keys, pane.alias("pane"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col(value).cast("double")).alias("total"),
                 F.max(value).alias("top")))


def _windows_from_panes(panes: DataFrame, keys: list[str], panes_per_window: int) -> DataFrame:
    if panes_per_window == 1:
        return panes.select(*keys, F.col("pane").alias("last_pane"), F.col("n").alias("rows"),
                            F.col("top").alias("max_value"), (F.col("total") / F.col("n")).alias("mean_value"))
    # A pane p lies in the windows whose last pane is p, p + 1, ..., p + k - 1.
    last = F.explode(F.sequence(F.col("pane"), F.col("pane") + (panes_per_window - 1)))
    # Panes of sparse keys hardly combine, so they are dealt out first: one task never holds both panes and windows.
    tasks = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (panes.select(*keys, last.alias("last_pane"), "n", "total", "top")
            .repartition(tasks, *keys, "last_pane")
            .groupBy(*keys, "last_pane")
            .agg(F.sum("n").alias("rows"),
                 F.max("top").alias("max_value"),
                 (F.sum("total") / F.sum("n")).alias("mean_value")))


def _check(size_seconds: int, slide_seconds: int) -> int:
    if size_seconds <= 0 or slide_seconds <= 0 or size_seconds % slide_seconds:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_seconds // slide_seconds


def sliding_window_stats(df: DataFrame, time_col: str, value: str = "value",
                         keys: list[str] | None = None, size_seconds: int = 180,
                         slide_seconds: int = 60) -> DataFrame:
    """Rows, maximum and mean of ``value`` per key and time window (batch).

    Returns ``keys..., window_start, window_end, rows, max_value, mean_value``
    for every window holding at least one non-null value; rows with a NULL
    time or value are ignored.
    """
    keys = list(keys or [])
    k = _check(size_seconds, slide_seconds)
    slide_us = slide_seconds * _MICROS
    timed = df.where(F.col(time_col).isNotNull())
    pane = F.floor(F.unix_micros(F.col(time_col)) / F.lit(slide_us)).cast("bigint")
    windows = _windows_from_panes(_pane_table(timed, keys, pane, value), keys, k)
    start = (F.col("last_pane") - (k - 1)) * slide_seconds
    end = (F.col("last_pane") + 1) * slide_seconds
    return windows.select(*keys,
                          F.timestamp_seconds(start).alias("window_start"),
                          F.timestamp_seconds(end).alias("window_end"),
                          "rows", "max_value", "mean_value")


def tumbling_window_stats(df: DataFrame, time_col: str, value: str = "value",
                          keys: list[str] | None = None, size_seconds: int = 60) -> DataFrame:
    """The tumbling case (size == slide) of :func:`sliding_window_stats`."""
    return sliding_window_stats(df, time_col, value, keys, size_seconds, size_seconds)


def sequence_window_stats(df: DataFrame, seq_col: str, value: str = "value",
                          keys: list[str] | None = None, rows_per_bucket: int = 10,
                          buckets_per_window: int = 3, step_seconds: int = 60) -> DataFrame:
    """Windows over a sequence number instead of time, so results are repeatable.

    Row ``n`` falls in bucket ``floor(n / rows_per_bucket)``; bucket ``b`` stands
    for time ``b * step_seconds``, and the window ending at ``(k + 1) * step``
    holds buckets ``k - buckets_per_window + 1 .. k``. Returns
    ``keys..., window_end (seconds), rows, max_value, mean_value``.
    """
    keys = list(keys or [])
    bucket = F.floor(F.col(seq_col) / F.lit(rows_per_bucket)).cast("bigint")
    panes = _pane_table(df.where(F.col(seq_col).isNotNull()), keys, bucket, value)
    windows = _windows_from_panes(panes, keys, buckets_per_window)
    end = ((F.col("last_pane") + 1) * step_seconds).cast("bigint")
    return windows.select(*keys, end.alias("window_end"), "rows", "max_value", "mean_value")


def with_sequence_time(df: DataFrame, seq_col: str, rows_per_bucket: int = 10,
                       step_seconds: int = 60, alias: str = "ts") -> DataFrame:
    """Add a timestamp that places row ``n`` at ``floor(n / rows) * step`` seconds.

    It lets time windows slide over a row count: ten-row batches one minute
    apart. It is a column expression, so it works on streams as well.
    """
    seconds = F.floor(F.col(seq_col) / F.lit(rows_per_bucket)) * step_seconds
    return df.withColumn(alias, F.timestamp_seconds(seconds.cast("bigint")))


def window_stats_stream(df: DataFrame, time_col: str, value: str = "value",
                        keys: list[str] | None = None, size_seconds: int = 180,
                        slide_seconds: int = 60) -> DataFrame:
    """Rows, maximum and mean per key and sliding window, for streaming frames.

    Uses Spark's ``window()`` so the state store keeps one running buffer per
    open window. Rows with a NULL value are ignored.
    """
    keys = list(keys or [])
    _check(size_seconds, slide_seconds)
    w = F.window(time_col, f"{size_seconds} seconds", f"{slide_seconds} seconds")
    return (df.where(F.col(value).isNotNull() & F.col(time_col).isNotNull())
            .groupBy(*keys, w.alias("window"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max(value).alias("max_value"),
                 F.avg(value).cast("double").alias("mean_value"))
            .select(*keys, F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "rows", "max_value", "mean_value"))


def sliding_max(df: DataFrame, time_col: str, value: str = "value", size_seconds: int = 180,
                slide_seconds: int = 60, keys: list[str] | None = None) -> DataFrame:
    """Maximum per sliding window (``window_start, window_end, rows, max_value``).

    Works on batch frames (pane-based) and on streaming frames (state store).
    """
    if df.isStreaming:
        stats = window_stats_stream(df, time_col, value, keys, size_seconds, slide_seconds)
    else:
        stats = sliding_window_stats(df, time_col, value, keys, size_seconds, slide_seconds)
    return stats.drop("mean_value")


def sliding_mean(df: DataFrame, time_col: str, value: str = "value", size_seconds: int = 180,
                 slide_seconds: int = 60, keys: list[str] | None = None) -> DataFrame:
    """Mean over the rows of each sliding window, not a mean of batch means."""
    if df.isStreaming:
        stats = window_stats_stream(df, time_col, value, keys, size_seconds, slide_seconds)
    else:
        stats = sliding_window_stats(df, time_col, value, keys, size_seconds, slide_seconds)
    return stats.drop("max_value")
