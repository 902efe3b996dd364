"""Gaps, quantiles, copied files, page groups, table layouts and line endings, on tables written by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowrank.functions.parse import finite_double, link_tokens, strict_bigint
from flowrank.plans import feed, graph, numbers, streams
from flowrank.sources.feed import FEED_SCHEMA
from tests.conftest import line_table

START = dt.datetime(2026, 3, 2)


def _write_feed(spark, folder, rows, parts=None):
    """rows: (feed, seq, value, arrival minute). With ``parts`` the table is a folder of so many files."""
    frame = spark.createDataFrame([(f, s, START, START + dt.timedelta(minutes=m), v) for f, s, v, m in rows], FEED_SCHEMA)
    frame.coalesce(1).write.parquet(f"{folder}/number_feed.parquet") if parts is None else \
        frame.repartition(parts, "seq").write.parquet(f"{folder}/number_feed.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_gaps_within_and_between_blocks(spark, tmp_path):
    seqs = [1, 2, 5, 9_999, 10_000, 10_001, 30_000]
    _write_feed(spark, tmp_path, [("a", s, None, 0) for s in [*seqs, 5]] + [("b", 7, 1, 0), ("b", 8, 1, 0)])
    assert _rows(feed.feed_sequence_gaps(spark, str(tmp_path))) == [
        ("a", 3, 4), ("a", 6, 9_998), ("a", 10_002, 29_999)]


def test_quantiles_are_values_that_were_sent(spark, tmp_path):
    _write_feed(spark, tmp_path, [("a", i, v, 0) for i, v in enumerate([1, 2, 3, 1000, None])] + [("b", 1, None, 0)])
    assert _rows(feed.feed_value_quantiles(spark, str(tmp_path))) == [("a", 2, 1000), ("b", None, None)]


def test_copied_files(spark, tmp_path):
    files = {"x (copy).txt": ["1", "2"], "x.txt": ["1", "2"], "y.txt": ["2", "1"], "z.txt": ["1"]}
    line_table(spark, files).write.parquet(f"{tmp_path}/number_lines.parquet")
    assert _rows(numbers.number_copied_files(spark, str(tmp_path))) == [("x (copy).txt", "x.txt", 2)]


def test_page_groups(spark, tmp_path):
    chain = [f"{i} {i + 1}" for i in range(20, 60)]
    line_table(spark, {"l": ["9 3", "3 5 5", "7 7", "8", *chain]}).write.parquet(f"{tmp_path}/link_lines.parquet")
    line_table(spark, {"n": ["4 four", "5 five"]}).write.parquet(f"{tmp_path}/label_lines.parquet")
    got = dict(_rows(graph.page_components(spark, str(tmp_path))))
    assert got == {3: 3, 5: 3, 9: 3, 7: 7, 4: 4, **{i: 20 for i in range(20, 61)}}


@pytest.mark.parametrize("job,batch", [(streams.feed_sliding_stats_by_feed_stream, None),
                                       (streams.feed_sliding_max_stream, None)])
def test_streams_read_folder_tables_in_any_order(spark, tmp_path, job, batch):
    rows = [("a", i, i, 600 - i) for i in range(40)]  # later files hold earlier rows
    _write_feed(spark, tmp_path / "one", rows)
    _write_feed(spark, tmp_path / "many", rows, parts=4)
    spark.range(1).write.parquet(f"{tmp_path}/many/number_feed_old.parquet")
    one, many = (_rows(job(spark, f"{tmp_path}/{x}")) for x in ("one", "many"))
    assert one == many and len(one) == 42


@pytest.mark.parametrize("end", ["\r", "\n", "\r\n"])
def test_line_endings_are_not_part_of_a_number(spark, end):
    row = spark.createDataFrame([(f"7{end}",)], "line string").select(
        strict_bigint("line"), finite_double("line"), link_tokens("line")[1]).first()
    assert tuple(row) == (None, None, False)


def test_tied_walk_scores_go_to_the_lower_id(spark, tmp_path):
    line_table(spark, {"l": ["1 12 11 10", "2 10 11 12"]}).write.parquet(f"{tmp_path}/link_lines.parquet")
    line_table(spark, {"s": ["10 0.1", "11 0.2", "12 0.3"]}).write.parquet(f"{tmp_path}/score_lines.parquet")
    assert graph.walk_score_top_page(spark, str(tmp_path)).select(F.col("id")).first()[0] == 1
