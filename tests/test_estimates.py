"""Jobs whose result is an estimate, checked against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowrank.plans import feed, numbers
from flowrank.sources.feed import read_feed
from flowrank.sources.lines import read_line_table, table_path
from flowrank.sources.numbers import integer_values


def test_number_approx_distinct_count(spark, small_tables):
    estimate = numbers.number_approx_distinct_count(spark, small_tables).first()[0]
    exact = integer_values(read_line_table(spark, table_path(small_tables, "number_lines"))) \
        .select("value").distinct().count()
    assert abs(estimate - exact) <= 0.05 * exact


def test_feed_approx_distinct_by_feed(spark, small_tables):
    got = {r["feed_id"]: r["approx_distinct_count"]
           for r in feed.feed_approx_distinct_by_feed(spark, small_tables).collect()}
    exact = {r["feed_id"]: r["n"] for r in read_feed(spark, table_path(small_tables, "number_feed"))
             .groupBy("feed_id").agg(F.count_distinct("value").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(0.05 * n, 1)
        assert (got[key] == 0) == (n == 0)


def test_watermarked_event_windows_are_a_subset_of_batch(spark, small_tables):
    from flowrank.plans import streams

    streamed = streams.feed_event_window_stream_watermark(spark, small_tables)
    batch = feed.feed_event_window_stats_by_feed(spark, small_tables)
    cols = ["feed_id", "window_start", "readings", "max_value"]
    missing = streamed.select(*cols).subtract(batch.select(*cols)).count()
    assert missing == 0
    assert streamed.count() > 0.9 * batch.count()
