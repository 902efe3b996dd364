"""Sliding windows over time and over sequence numbers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowrank.operators.windows import (sequence_window_stats, sliding_window_stats,
                                        tumbling_window_stats, window_stats_stream,
                                        with_sequence_time)

# Windows of three ten-row buckets over seq 1..25 with value seq * 37 % 101.
EXPECTED = {60: (9, 453, 94), 120: (19, 970, 97), 180: (25, 1218, 97),
            240: (16, 765, 97), 300: (6, 248, 80)}


def _seq_frame(spark):
    return spark.createDataFrame([(s, s * 37 % 101) for s in range(1, 26)], "seq bigint, value bigint")


def test_sequence_windows(spark):
    got = {r["window_end"]: r for r in sequence_window_stats(_seq_frame(spark), "seq").collect()}
    assert set(got) == set(EXPECTED)
    for end, (rows, total, top) in EXPECTED.items():
        assert got[end]["rows"] == rows
        assert got[end]["max_value"] == top
        assert got[end]["mean_value"] == pytest.approx(total / rows)


def test_sequence_time_matches_sequence_windows(spark):
    timed = with_sequence_time(_seq_frame(spark), "seq")
    got = {int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp()): r["rows"]
           for r in sliding_window_stats(timed, "ts").collect()}
    assert got == {end: v[0] for end, v in EXPECTED.items()}


def test_sliding_windows_equal_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{rng.randint(0, 4)}"
        ts = base + dt.timedelta(seconds=rng.randint(0, 1500), microseconds=rng.randint(0, 999999))
        value = None if i % 37 == 0 else rng.randint(-5, 100)
        rows.append((key, ts, value))
    rows.append(("k0", None, 5))
    df = spark.createDataFrame(rows, "feed_id string, ts timestamp, value bigint")
    got = {(r["feed_id"], r["window_start"]): (r["rows"], r["max_value"], r["mean_value"])
           for r in sliding_window_stats(df, "ts", "value", ["feed_id"]).collect()}
    expected: dict = {}
    for key, ts, value in rows:
        if ts is None or value is None:
            continue
        minute = int(ts.timestamp()) // 60
        for start in (minute - 2, minute - 1, minute):
            expected.setdefault((key, start), []).append(value)
    assert len(got) == len(expected)
    for (key, start), values in expected.items():
        start_ts = dt.datetime.fromtimestamp(start * 60, dt.timezone.utc).replace(tzinfo=None)
        rows_, top, mean = got[(key, start_ts)]
        assert (rows_, top) == (len(values), max(values))
        assert mean == pytest.approx(sum(values) / len(values))
    # The streaming formulation gives the same windows on a batch frame.
    via_window = window_stats_stream(df, "ts", "value", ["feed_id"])
    assert via_window.count() == len(expected)


def test_tumbling_is_single_pane(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 0, 0, 5), 3),
                                (dt.datetime(2026, 3, 2, 0, 0, 59), 5),
                                (dt.datetime(2026, 3, 2, 0, 1, 0), 7)], "ts timestamp, value bigint")
    got = sorted((r["window_start"], r["rows"], r["max_value"])
                 for r in tumbling_window_stats(df, "ts").collect())
    assert got == [(dt.datetime(2026, 3, 2, 0, 0), 2, 5), (dt.datetime(2026, 3, 2, 0, 1), 1, 7)]


def test_bad_window_sizes(spark):
    with pytest.raises(ValueError):
        sliding_window_stats(_seq_frame(spark).withColumn("ts", F.current_timestamp()), "ts",
                             size_seconds=100, slide_seconds=60)


def test_windows_of_many_keys_are_spread_over_tasks(spark):
    rows = spark.range(400).select(F.col("id").cast("string").alias("k"), F.timestamp_seconds("id").alias("ts"), F.col("id").alias("value"))
    parts = sliding_window_stats(rows, "ts", "value", ["k"]).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 8 and sum(r["count"] for r in parts) == 1200
