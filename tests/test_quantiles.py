"""Exact and stored quantiles against sorted lists."""

from __future__ import annotations

import datetime as dt
import random

from flowrank.operators.quantiles import exact_quantiles
from flowrank.plans.readings import quantiles_over_days, write_daily_summaries

PERCENTS = {"low": 1, "median": 50, "most": 95, "all": 100}


def test_exact_quantiles(spark):
    rng = random.Random(2)
    values = {"few": [7, 7, 9], "one": [-2**63], "wide": [rng.randrange(-2**63, 2**63) for _ in range(500)],
              "edge": [2**63 - 1, -2**63, 0, -1, 65535, 65536, -65536], None: [1, 2, 3, 4], "none": [None, None],
              "skewed": [1] * 900 + list(range(2**40, 2**40 + 100)) + [None]}
    frame = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "key string, value bigint")
    found = {r.key: tuple(r)[1:] for r in exact_quantiles(frame, "key", "value", PERCENTS).collect()}

    def plain(held, percent):
        held = sorted(v for v in held if v is not None)
        return held[-(-len(held) * percent // 100) - 1] if held else None

    assert found == {k: tuple(plain(vs, p) for p in PERCENTS.values()) for k, vs in values.items()}


def test_quantiles_of_merged_days_are_within_one_percent_of_rank(spark, tmp_path):
    rng = random.Random(3)
    first = dt.datetime(2026, 3, 1, 12)
    rows = [(f"f{d % 2}", first + dt.timedelta(days=d), int(rng.lognormvariate(10, 2)))
            for d in (0, 1, 2, 3, 5, 9, 12) for _ in range(4000)]
    path = str(tmp_path / "summaries")
    readings = spark.createDataFrame(rows, "feed_id string, event_ts timestamp, value bigint")
    write_daily_summaries(readings.where("event_ts < '2026-03-04'"), path)
    write_daily_summaries(readings.where("event_ts >= '2026-03-04'"), path)  # later days are added to the table
    found = quantiles_over_days(spark.read.parquet(path), 7).collect()
    assert len(found) == 7
    for r in found:
        held = sorted(v for f, t, v in rows if f == r.feed_id and 0 <= (r.day - t.date()).days < 7)
        assert r.readings == len(held)
        for value, share in ((r.median_value, 0.50), (r.p95_value, 0.95)):
            assert value in held
            assert sum(v < value for v in held) <= (share + 0.01) * len(held)
            assert sum(v <= value for v in held) >= (share - 0.01) * len(held)
