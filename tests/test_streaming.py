"""Streaming jobs: results independent of micro-batches, and safe restarts.

The feed rows here are made up for the test: a hot feed, late and repeated
deliveries, and NULL values, split over several files so that each file is
one micro-batch.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowrank.operators.windows import sliding_window_stats
from flowrank.plans import streams
from flowrank.sources.feed import FEED_SCHEMA, read_feed_stream, read_line_stream
from flowrank.sources.lines import LINE_SCHEMA
from flowrank.streaming import alerts, jobs

ONCE = {"availableNow": True}
BASE = dt.datetime(2026, 3, 2, 0, 0)


def _feed_rows():
    rows = []
    for i in range(300):
        feed = "hot" if i % 2 else f"f{i % 5}"
        event = BASE + dt.timedelta(seconds=7 * i)
        arrival = event + dt.timedelta(seconds=1 + (3600 if i % 50 == 0 else 0))
        value = None if i % 41 == 0 else (i * 13) % 97
        rows.append((feed, i, event if i % 67 else None, arrival, value))
    rows += [rows[10], rows[11]]                                    # identical repeats
    rows.append(rows[20][:3] + (rows[20][3] + dt.timedelta(seconds=300),) + rows[20][4:])
    rows.append(("only-null", 1, BASE, BASE + dt.timedelta(seconds=5), None))
    # Two copies that arrive together but differ: the one with the earlier event time counts, whole.
    rows += [("odd", 1, BASE, BASE + dt.timedelta(hours=1), 9), ("odd", 1, BASE + dt.timedelta(minutes=5), BASE + dt.timedelta(hours=1), 3)]
    return sorted(rows, key=lambda r: r[3])


def _stage(spark, tmp_path, rows, schema, table, parts=4):
    """Write ``rows`` as ``parts`` single-file chunks, ready to be delivered."""
    size = -(-len(rows) // parts)
    tmp_path.mkdir(parents=True, exist_ok=True)
    staged = []
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(str(tmp_path / f"stage{p}"))
        staged.append(next(f for f in (tmp_path / f"stage{p}").iterdir() if f.suffix == ".parquet"))
    folder = tmp_path / "in" / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    return [(f, folder / f"part-{p:03d}.parquet") for p, f in enumerate(staged)]


def _deliver(files):
    """Move staged chunks into the watched folder, as new files arriving."""
    for src, dst in files:
        src.rename(dst)


def _stream_folder(spark, tmp_path, rows, schema, table, parts=4):
    _deliver(_stage(spark, tmp_path, rows, schema, table, parts))
    return str(tmp_path / "in")


def test_arrival_windows_match_batch_over_micro_batches(spark, tmp_path):
    rows = _feed_rows()
    folder = _stream_folder(spark, tmp_path, rows, FEED_SCHEMA, "number_feed")
    stream = read_feed_stream(spark, folder, max_files_per_trigger=1)
    query, sink = jobs.start_arrival_windows(stream, str(tmp_path / "out"), str(tmp_path / "ck"),
                                             ["feed_id"], ONCE)
    jobs.run_to_end(query)
    assert query.lastProgress["batchId"] >= 3
    schema = jobs.ARRIVAL_WINDOW_SCHEMA
    from pyspark.sql.types import StringType, StructField, StructType
    got = sink.current(spark, ["feed_id", "window_start"],
                       StructType([StructField("feed_id", StringType()), *schema.fields]))
    batch = sliding_window_stats(spark.createDataFrame(rows, FEED_SCHEMA), "arrival_ts",
                                 "value", ["feed_id"])
    cols = ["feed_id", "window_start", "window_end", "rows", "max_value"]
    assert sorted(got.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_arrival_windows_do_not_wait_in_the_state_store(spark, tmp_path):
    rows = [("f", i, BASE, BASE + dt.timedelta(seconds=i), i) for i in range(100)]
    folder = _stream_folder(spark, tmp_path, rows, FEED_SCHEMA, "number_feed", parts=2)
    query, sink = jobs.start_arrival_windows(read_feed_stream(spark, folder, max_files_per_trigger=1), str(tmp_path / "out"),
                                             str(tmp_path / "ck"), None, ONCE)
    jobs.run_to_end(query)
    assert sum(op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"]) == 0
    got = sink.current(spark, ["window_start"], jobs.ARRIVAL_WINDOW_SCHEMA).orderBy("window_start")
    # Seconds 0 to 59 lie in three windows, seconds 60 to 99 in the last of these two and one more.
    assert [(r["rows"], r["max_value"], r["mean_value"]) for r in got.collect()] == [
        (60, 59, 29.5), (100, 99, 49.5), (100, 99, 49.5), (40, 99, 79.5)]


def test_distinct_count_survives_restart(spark, tmp_path):
    rows = _feed_rows()
    files = _stage(spark, tmp_path, rows, FEED_SCHEMA, "number_feed")
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(files[:2])
    first, _ = jobs.start_distinct_count(read_feed_stream(spark, folder, max_files_per_trigger=1),
                                         out, ck, ONCE)
    jobs.run_to_end(first)
    _deliver(files[2:])
    second, sink = jobs.start_distinct_count(read_feed_stream(spark, folder, max_files_per_trigger=1),
                                             out, ck, ONCE)
    jobs.run_to_end(second)
    assert second.lastProgress["batchId"] >= 3
    got = {r["feed_id"]: r["distinct_count"]
           for r in sink.current(spark, ["feed_id"], jobs.DISTINCT_COUNT_SCHEMA).collect()}
    expected: dict = {}
    for feed, _, _, _, value in rows:
        expected.setdefault(feed, set())
        if value is not None:
            expected[feed].add(value)
    assert got == {k: len(v) for k, v in expected.items()}


def test_ingest_deduplicates_across_batches_and_restarts(spark, tmp_path):
    rows = _feed_rows()
    # The latest rows come first: earlier copies that follow must correct them.
    files = _stage(spark, tmp_path, rows, FEED_SCHEMA, "number_feed")[::-1]
    folder = str(tmp_path / "in")
    table, quarantine, ck = (str(tmp_path / n) for n in ("readings", "quarantine", "ck"))
    _deliver(files[:1])
    first = jobs.start_ingest(read_feed_stream(spark, folder, max_files_per_trigger=1),
                              table, quarantine, ck, ONCE)
    jobs.run_to_end(first)
    # Forget that batch 0 was committed, as if the job died just before the
    # commit: the restart runs batch 0 again before the new files.
    commits = tmp_path / "ck" / "readings" / "commits"
    for name in ("0", ".0.crc"):
        (commits / name).unlink(missing_ok=True)
    _deliver(files[1:])
    second = jobs.start_ingest(read_feed_stream(spark, folder, max_files_per_trigger=1),
                               table, quarantine, ck, ONCE)
    jobs.run_to_end(second)
    assert min(p["batchId"] for p in second[0].recentProgress) == 0
    got = jobs.ingested_readings(spark, table).collect()
    keys = [(r["feed_id"], r["seq"]) for r in got]
    assert len(keys) == len(set(keys))
    valid = [r for r in rows if r[2] is not None and r[4] is not None]
    first_copy: dict = {}  # the earliest arrival, then the earliest event time, then the smallest value
    for feed, seq, *copy in valid:
        copy = (copy[1], copy[0], copy[2])
        first_copy[feed, seq] = min(first_copy.get((feed, seq), copy), copy)
    assert {(r["feed_id"], r["seq"]): (r["arrival_ts"], r["event_ts"], r["value"])
            for r in got} == first_copy
    bad = spark.read.parquet(quarantine).count()
    assert bad == sum(1 for r in rows if r[2] is None or r[4] is None)


def test_latest_reading_upsert(spark, tmp_path):
    rows = _feed_rows()
    folder = _stream_folder(spark, tmp_path, rows, FEED_SCHEMA, "number_feed")
    query, table = jobs.start_latest_reading(read_feed_stream(spark, folder, max_files_per_trigger=1),
                                             str(tmp_path / "t"), str(tmp_path / "ck"), ONCE)
    jobs.run_to_end(query)
    got = {r["feed_id"]: (r["seq"], r["value"], r["readings"]) for r in table.read(spark).collect()}
    expected: dict = {}
    for feed, seq, event, _, value in rows:
        if event is None or value is None:
            continue
        seqs, best = expected.get(feed, (set(), None))
        seqs.add(seq)
        if best is None or seq > best[0]:
            best = (seq, value)
        expected[feed] = (seqs, best)
    assert got == {f: (b[0], b[1], len(s)) for f, (s, b) in expected.items()}


def test_replay_windows_stream(spark, tmp_path):
    lines = [("a.txt", n, str(n * 37 % 101)) for n in range(1, 26)] + [("a.txt", 26, "x")]
    folder = _stream_folder(spark, tmp_path, lines, LINE_SCHEMA, "number_lines", parts=3)
    query, sink = jobs.start_replay_windows(
        read_line_stream(spark, folder, "number_lines", max_files_per_trigger=1),
        str(tmp_path / "out"), str(tmp_path / "ck"), False, ONCE)
    jobs.run_to_end(query)
    got = {r["window_end"]: (r["rows"], r["max_value"])
           for r in sink.current(spark, ["file_name", "window_end"],
                                 jobs.REPLAY_WINDOW_SCHEMA).collect()}
    assert got == {60: (9, 94), 120: (19, 97), 180: (25, 97), 240: (16, 97), 300: (6, 80)}


def test_event_windows_drop_late_rows(spark, tmp_path):
    early = [("f", i, BASE + dt.timedelta(minutes=i), BASE + dt.timedelta(minutes=i), 1)
             for i in range(30)]
    late = ("f", 100, BASE + dt.timedelta(minutes=1), BASE + dt.timedelta(minutes=40), 50)
    # Two files of in-order rows advance the watermark; a third brings a row
    # whose windows closed long before (rows are judged by the previous
    # batch's watermark).
    _stream_folder(spark, tmp_path, early, FEED_SCHEMA, "number_feed", parts=2)
    extra = _stage(spark, tmp_path / "late", [late], FEED_SCHEMA, "number_feed", parts=1)
    _deliver([(src, tmp_path / "in" / "number_feed.parquet" / "part-900.parquet") for src, _ in extra])
    out = str(tmp_path / "w")
    query = jobs.start_event_windows(
        read_feed_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1),
        out, str(tmp_path / "ck"), "10 minutes", ONCE)
    jobs.run_to_end(query)
    dropped = sum(op.get("numRowsDroppedByWatermark", 0)
                  for p in query.recentProgress for op in p["stateOperators"])
    assert dropped >= 1
    windows = spark.read.parquet(out)
    assert windows.where(F.col("max_value") == 50).count() == 0
    assert windows.count() > 0
    assert windows.agg(F.max("window_end")).first()[0] <= BASE + dt.timedelta(minutes=29 - 10 + 1)


def test_event_windows_keep_no_windows_in_the_state_store(spark, tmp_path):
    rows = [(f"f{i % 3}", i, BASE + dt.timedelta(seconds=50 * i), BASE + dt.timedelta(seconds=50 * i), i) for i in range(120)]
    folder = _stream_folder(spark, tmp_path, rows, FEED_SCHEMA, "number_feed", parts=3)
    query = jobs.start_event_windows(read_feed_stream(spark, folder, max_files_per_trigger=1), str(tmp_path / "w"),
                                     str(tmp_path / "ck"), "10 minutes", ONCE)
    jobs.run_to_end(query)
    # 40 readings a batch, and at most 13 left from the one before.
    assert max(sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress) <= 53
    closed = BASE + dt.timedelta(seconds=50 * 119 - 600)
    batch = sliding_window_stats(spark.createDataFrame(rows, FEED_SCHEMA), "event_ts", "value", ["feed_id"])
    columns = ["feed_id", "window_start", "window_end", "max_value", "mean_value"]
    expected = batch.where(F.col("window_end") <= F.lit(closed)).select("rows", *columns)
    assert sorted(spark.read.parquet(str(tmp_path / "w")).select("readings", *columns).collect()) == sorted(expected.collect())


@pytest.mark.parametrize("decimal", [False, True])
def test_replay_accepts_decimal_rule(spark, tmp_path, decimal):
    lines = [("a.txt", 1, "1.5"), ("a.txt", 2, "3")]
    folder = _stream_folder(spark, tmp_path, lines, LINE_SCHEMA, "number_lines", parts=1)
    query, sink = jobs.start_replay_windows(read_line_stream(spark, folder, "number_lines"),
                                            str(tmp_path / "o"), str(tmp_path / "c"), decimal, ONCE)
    jobs.run_to_end(query)
    rows = sink.current(spark, ["file_name", "window_end"], jobs.REPLAY_WINDOW_SCHEMA).collect()
    assert {r["rows"] for r in rows} == ({2} if decimal else {1})


def test_latest_reading_upsert_replays_a_batch_once(spark, tmp_path):
    rows = _feed_rows()
    files = _stage(spark, tmp_path, rows, FEED_SCHEMA, "number_feed")
    folder, table, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    _deliver(files[:2])
    first, _ = jobs.start_latest_reading(read_feed_stream(spark, folder, max_files_per_trigger=1),
                                         table, ck, ONCE)
    jobs.run_to_end(first)
    # Forget the last commit, as if the job died after merging batch 1: the
    # restart merges batch 1 again, from the table version before it.
    last = max(p["batchId"] for p in first.recentProgress)
    for name in (str(last), f".{last}.crc"):
        (tmp_path / "ck" / "commits" / name).unlink(missing_ok=True)
    _deliver(files[2:])
    second, versioned = jobs.start_latest_reading(
        read_feed_stream(spark, folder, max_files_per_trigger=1), table, ck, ONCE)
    jobs.run_to_end(second)
    assert min(p["batchId"] for p in second.recentProgress) == last
    got = {r["feed_id"]: (r["seq"], r["readings"]) for r in versioned.read(spark).collect()}
    expected: dict = {}
    for feed, seq, event, _, value in rows:
        if event is not None and value is not None:
            expected.setdefault(feed, set()).add(seq)
    assert got == {f: (max(s), len(s)) for f, s in expected.items()}


@pytest.mark.parametrize("job", [streams.feed_sliding_max_stream, streams.feed_ingest_stream])
def test_registered_job_goes_on_from_its_state_folder(spark, tmp_path, job):
    files = _stage(spark, tmp_path, _feed_rows(), FEED_SCHEMA, "number_feed")
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    _deliver(files[:2])
    assert job(spark, folder, state).count() > 0
    _deliver(files[2:])
    resumed = sorted(job(spark, folder, state).collect(), key=str)
    assert resumed == sorted(job(spark, folder).collect(), key=str)
    assert sorted(job(spark, folder, state).collect(), key=str) == resumed  # nothing new to read


def _in_three_runs(spark, tmp_path, job, rows):
    """Run ``job`` again and again while files arrive, once as if it had died just before a commit."""
    files = _stage(spark, tmp_path, rows, FEED_SCHEMA, "number_feed", parts=5)
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    for start, stop in ((0, 2), (2, 3), (3, 5)):
        _deliver(files[start:stop])
        result = job(spark, folder, state).collect()
        commits = tmp_path / "state" / "checkpoint" / "commits"
        if stop == 3:
            last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
            for name in (str(last), f".{last}.crc"):
                (commits / name).unlink(missing_ok=True)
    return sorted(map(tuple, result)), sorted(map(tuple, job(spark, folder).collect()))


def test_one_alarm_per_silence_over_restarts(spark, tmp_path):
    def at(minutes):
        return BASE + dt.timedelta(minutes=minutes)

    sent = {"steady": range(0, 200, 10), "gone": [3, 5], "back": [0, 30, 75, 80, 199], "ends": [169], "late": [170]}
    rows = sorted((("f-" + feed, i, None, at(m), None) for feed, ms in sent.items() for i, m in enumerate(ms)), key=lambda r: r[3])
    expected = [("f-back", at(30), at(60)), ("f-back", at(80), at(110)), ("f-ends", at(169), at(199)), ("f-gone", at(5), at(35))]
    resumed, at_once = _in_three_runs(spark, tmp_path, streams.feed_silence_alarms_stream, rows)
    assert resumed == at_once == expected


def test_redeliveries_are_matched_once_over_restarts(spark, tmp_path):
    def at(seconds):
        return BASE + dt.timedelta(seconds=seconds)

    rows = [("f", 1, at(0), at(10), 5), ("f", 1, at(0), at(10), 5),                 # a repeat, not a redelivery
            ("f", 1, at(0), at(910), 5), ("f", 1, at(0), at(1000), 6),              # the first is 990 s before the last
            ("f", 2, None, at(20), None), ("f", 2, None, at(30), None), ("f", 2, at(1), at(40), None),
            ("g", 2, None, at(35), None), ("f", 3, at(0), at(50), 1), ("f", 3, at(0), at(951), 1)]
    rows += [("h", i, at(i), at(60 * i), 1) for i in range(60)]                     # an hour passes
    resumed, at_once = _in_three_runs(spark, tmp_path, streams.feed_redeliveries_stream, sorted(rows, key=lambda r: r[3]))
    assert resumed == at_once == [("f", 1, at(910), at(10), False), ("f", 1, at(1000), at(910), True),
                                  ("f", 2, at(30), at(20), False), ("f", 2, at(40), at(20), True)]


def test_deliveries_out_of_reach_are_forgotten(spark, tmp_path):
    rows = [("f", i, BASE, BASE + dt.timedelta(minutes=i), 1) for i in range(400)]
    folder = _stream_folder(spark, tmp_path, rows, FEED_SCHEMA, "number_feed", parts=4)
    feed = read_feed_stream(spark, folder, max_files_per_trigger=1)
    query, matches = alerts.start_repeated_deliveries(feed, str(tmp_path / "out"), str(tmp_path / "ck"), trigger=ONCE)
    jobs.run_to_end(query)
    kept = [matches.recent.read(spark, below=batch + 1).count() for batch in range(query.lastProgress["batchId"] + 1)]
    assert len(kept) >= 4 and max(kept) < 30  # the last quarter of an hour, not 400 minutes
    assert sum(op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"]) == 0
