"""The first-copy rule for repeated readings, against a brute-force version."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowrank.sources import feed
from flowrank.sources.feed import FEED_SCHEMA, distinct_readings

UTC = dt.timezone.utc
TIMES = st.sampled_from([
    dt.datetime(1900, 1, 1, tzinfo=UTC), dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    dt.datetime(1970, 1, 1, tzinfo=UTC), dt.datetime(2026, 3, 2, 0, 0, 0, 1, tzinfo=UTC),
    dt.datetime(2026, 3, 2, 0, 0, 0, 2, tzinfo=UTC), dt.datetime(9000, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)])
VALUES = st.one_of(st.sampled_from([-2**63, 2**63 - 1, 0, -1, 1, None]),
                   st.integers(-2**63, 2**63 - 1))


def _brute_force(rows):
    copies: dict = {}
    for feed_id, seq, event, arrival, value in rows:
        if value is not None:
            copies.setdefault((feed_id, seq), []).append((arrival, event, value))
    result = {}
    for key, group in copies.items():
        arrival, event, value = min(group, key=lambda c: (c[0], c[1] is None, c[1] or 0, c[2]))
        result[key] = (event, value, arrival)
    return result


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 3),
                          st.one_of(TIMES, st.none()), TIMES, VALUES), max_size=25))
def test_first_copy_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    got = {(r["feed_id"], r["seq"]): (r["event_ts"], r["value"], r["arrival_ts"])
           for r in distinct_readings(df).collect()}

    def naive(t):
        return None if t is None else t.astimezone(UTC).replace(tzinfo=None)

    expected = {k: (naive(e), v, naive(a)) for k, (e, v, a) in _brute_force(rows).items()}
    assert got == expected


def test_tasks_stay_small_however_long_the_feed(spark, monkeypatch):
    monkeypatch.setattr(feed, "ROWS_PER_TASK", 20)
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    readings = distinct_readings(spark.createDataFrame([("a", i, at, at, i) for i in range(1000)], FEED_SCHEMA))
    sizes = readings.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 1000 and max(r["count"] for r in sizes) < 60
