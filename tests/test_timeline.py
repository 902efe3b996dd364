"""Bursts, silences, counts within intervals and last known values. All events are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from flowrank.operators.timeline import bursts, count_within, silences, with_last_known

START = dt.datetime(2026, 3, 2, 23, 50)
EVENTS = "feed string, at timestamp, value bigint"


def _at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_a_late_event_joins_two_bursts(spark):
    events = [("a", _at(0), 3), ("a", _at(299.999), 5), ("a", _at(900), 1), ("b", _at(10), None), (None, _at(1), 2), ("a", None, 9)]
    found = bursts(spark.createDataFrame(events, EVENTS), "at", "value", ["feed"]).collect()
    assert {tuple(r) for r in found} == {
        ("a", _at(0), _at(299.999), 2, 5, 4.0), ("a", _at(900), _at(900), 1, 1, 1.0), ("b", _at(10), _at(10), 1, None, None),
        (None, _at(1), _at(1), 1, 2, 2.0)}
    late = [*events, ("a", _at(599.999), 7)]  # 300 s after one burst and 300.001 s before the other
    found = bursts(spark.createDataFrame(late, EVENTS), "at", "value", ["feed"]).where("feed = 'a'").collect()
    assert sorted(r.rows for r in found) == [1, 3]
    late.append(("a", _at(700), 7))
    found = bursts(spark.createDataFrame(late, EVENTS), "at", "value", ["feed"]).where("feed = 'a'").collect()
    assert [(r.burst_start, r.burst_end, r.rows) for r in found] == [(_at(0), _at(900), 5)]


def test_a_silence_of_days_counts_each_event_once(spark):
    day = 86400
    rows = [("a", _at(0), 1), ("a", _at(3 * day), 1), ("a", _at(3 * day + 1799.999999), 1), ("a", _at(3 * day + 3600), 1),
            ("b", _at(0), 1), ("b", _at(0.000001), 1), ("b", _at(day), 1), ("b", _at(day), 1), ("b", _at(3 * day), 1)]
    events = spark.createDataFrame(rows, EVENTS)
    quiet = silences(events, "at", ["feed"])
    found = count_within(quiet, "silence_start", "silence_end", events, "at", "others").collect()
    assert {tuple(r) for r in found} == {
        ("a", _at(0), _at(3 * day), 3), ("a", _at(3 * day + 1799.999999), _at(3 * day + 3600), 0),
        ("b", _at(0.000001), _at(day), 0), ("b", _at(day), _at(3 * day), 0)}


def test_counts_and_last_values_equal_plain_versions(spark):
    rng = random.Random(5)
    times = [_at(rng.choice([60, 1, 3600, 86400]) * rng.randrange(20)) for _ in range(120)]
    events = spark.createDataFrame([(t,) for t in times], "at timestamp")
    intervals = {(i, *sorted(rng.choices(times, k=2))) for i in range(60)} | {(-1, _at(-1e6), _at(1e7)), (-2, _at(3.5), _at(3.5))}
    intervals = {(i, a, b) for i, a, b in intervals if a < b}
    frame = spark.createDataFrame(list(intervals), "id int, a timestamp, b timestamp")
    found = {tuple(r) for r in count_within(frame, "a", "b", events, "at", "n").collect()}
    assert found == {(i, a, b, sum(a < t < b for t in times)) for i, a, b in intervals}

    known = {t: rng.choice([None, 1, 2, 3]) for t in rng.sample(sorted(set(times)), 8)}
    asked = [(i, t) for i, t in enumerate([*times, None, _at(-1e6), _at(1e7)])]
    found = with_last_known(spark.createDataFrame(asked, "id int, at timestamp"),
                            spark.createDataFrame(list(known.items()), "at timestamp, value int"), "at", "value").collect()

    def last(t):
        before = [k for k in known if t is not None and k <= t]
        return (max(before), known[max(before)]) if before else (None, None)

    assert {tuple(r) for r in found} == {(i, t, *last(t)) for i, t in asked}


def test_no_events(spark):
    none = spark.createDataFrame([], EVENTS)
    assert bursts(none, "at", "value", ["feed"]).collect() == []
    assert count_within(silences(none, "at", ["feed"]), "silence_start", "silence_end", none, "at", "n").collect() == []
    assert with_last_known(none, none.select("at", "value"), "at", "value").collect() == []
