"""Top-k and the distributed full ranking."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from flowrank.operators.ranking import rank_rows, score_order, top_k


def test_rank_rows_across_partitions(spark):
    rng = random.Random(3)
    rows = [(i, float(rng.choice([0.5, 0.25, 1.0, rng.random()]))) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, score double").repartition(7)
    ranked = rank_rows(df, score_order(digits=None)).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 2001))
    assert [(r["id"], r["score"]) for r in got] == expected


def test_rank_rows_empty(spark):
    df = spark.createDataFrame([], "id bigint, score double")
    assert rank_rows(df, score_order()).count() == 0


def test_top_k_ties_and_rounding(spark):
    df = spark.createDataFrame([(5, 0.3), (2, 0.1 + 0.2), (9, 0.9), (1, 0.30000000001)],
                               "id bigint, score double")
    best = top_k(df, 3, score_order()).orderBy("rank").collect()
    assert [(r["rank"], r["id"]) for r in best] == [(1, 9), (2, 1), (3, 2)]
    assert top_k(df.where(F.lit(False)), 3, score_order()).count() == 0
