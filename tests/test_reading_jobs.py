"""Jobs over readings whose results are estimates or drawn."""

from __future__ import annotations

import duckdb
import pytest

from flowrank.plans.readings import feed_reading_sample, feed_totals_by_feed_and_day
from flowrank.plans.readings_sql import TOTALS_BY_FEED_AND_DAY_SQL


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_totals_are_exact_and_distinct_values_close(spark, data_root, table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW number_feed AS FROM '{data_root}/{table}/number_feed.parquet'")
    expected = {row[:2]: row[2:] for row in con.sql(TOTALS_BY_FEED_AND_DAY_SQL).fetchall()}
    totals = feed_totals_by_feed_and_day(spark, f"{data_root}/{table}")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in totals.collect()}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
    assert all(abs(found[k][1] - exact) <= max(1, 0.05 * exact) for k, (_, exact) in expected.items())
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1  # all four groupings come from one scan


def _rows(feed):
    return [(feed, i, f"2026-03-02 00:{i // 60 % 60:02}:{i % 60:02}", i % 7) for i in range({"big": 3000, "small": 40}[feed])]


def _sample(spark, path, rows, files):
    frame = spark.createDataFrame(rows, "feed_id string, seq bigint, t string, value bigint")
    frame = frame.selectExpr("feed_id", "seq", "timestamp(t) event_ts", "timestamp(t) arrival_ts", "value")
    frame.repartition(files).write.parquet(f"{path}/number_feed.parquet")
    return {tuple(r) for r in feed_reading_sample(spark, str(path)).collect()}


def test_the_sample_is_the_same_on_every_run(spark, tmp_path):
    rows = _rows("big") + _rows("small")
    first = _sample(spark, tmp_path / "a", rows, 1)
    assert _sample(spark, tmp_path / "b", rows[::-1] + rows[:500], 9) == first
    alone = _sample(spark, tmp_path / "c", _rows("big"), 3)
    assert alone == {r for r in first if r[0] == "big"} and len(alone) == 100
    assert len(first) == 140
    assert 1000 < sum(r[1] for r in alone) / 100 < 2000  # spread over all sequence numbers
