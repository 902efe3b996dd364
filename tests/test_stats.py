"""Batch statistics, including empty, NULL and extreme inputs."""

from __future__ import annotations

from flowrank.operators import stats


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value bigint")


def test_statistics(spark):
    df = _values(spark, [7, -3, 7, 0, 12, -3, 1])
    assert stats.max_value(df).first()["max_value"] == 12
    assert stats.mean_value(df).first()["mean_value"] == 3.0
    assert sorted(r["value"] for r in stats.distinct_values(df).collect()) == [-3, 0, 1, 7, 12]
    assert stats.distinct_count(df).first()["distinct_count"] == 5
    freq = {r["value"]: r["occurrences"] for r in stats.value_frequencies(df).collect()}
    assert freq == {7: 2, -3: 2, 0: 1, 12: 1, 1: 1}


def test_empty_and_null(spark):
    empty = _values(spark, [])
    assert stats.max_value(empty).first()["max_value"] is None
    assert stats.mean_value(empty).first()["mean_value"] is None
    assert stats.distinct_count(empty).first()["distinct_count"] == 0
    assert stats.distinct_values(empty).count() == 0
    with_null = _values(spark, [None, 4, None])
    assert stats.max_value(with_null).first()["max_value"] == 4
    assert stats.mean_value(with_null).first()["mean_value"] == 4.0
    assert stats.distinct_count(with_null).first()["distinct_count"] == 1


def test_negative_and_wide_values(spark):
    df = _values(spark, [-5, -9, -5])
    assert stats.max_value(df).first()["max_value"] == -5
    big = _values(spark, [2**31 + 5, 1])
    assert stats.max_value(big).first()["max_value"] == 2**31 + 5


def test_approx_distinct_within_bound(spark):
    df = spark.range(0, 50_000).selectExpr("id % 20000 AS value")
    estimate = stats.approx_distinct_count(df).first()["approx_distinct_count"]
    assert abs(estimate - 20000) <= 0.05 * 20000
    assert stats.approx_distinct_count(_values(spark, [])).first()[0] == 0


def test_sum_by_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), ("A", 5)],
                               "feed_id string, value bigint")
    got = {r["feed_id"]: r["value_sum"] for r in stats.sum_by_key(df, "feed_id", "value",
                                                                   "value_sum").collect()}
    assert got == {"a": 1, "b": None, "A": 5}
