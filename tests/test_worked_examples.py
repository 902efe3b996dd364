"""Jobs on small tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flowrank.operators.centrality import LinkMatrix
from flowrank.operators.pagerank import clicks_to_top_page
from flowrank.plans import centrality, feed, files, graph, numbers
from flowrank.sources.feed import FEED_SCHEMA
from flowrank.sources.lines import read_line_files
from flowrank.sources.numbers import read_number_stream
from flowrank.streaming import jobs
from tests.conftest import edge_frame, line_table, vector_frame

START = dt.datetime(2026, 3, 2)


def _at(minute):
    return START + dt.timedelta(minutes=minute)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "number_lines": {"f1": ["7", " 7 ", "x", "12.5", ""], "f2": ["-3"]},
        "link_lines": {"l": ["1 2 3 3", "2 3", "3 1", "x 1", "4 4 9", " "]},
        "label_lines": {"n": ["1 one", "2 two", "3 three", "3 drei", "4", "5 five", " bad"]},
        "score_lines": {"s": ["1 1", "2 2.0", "3 4", "3 nan"]},
    }
    for name, lines in tables.items():
        line_table(spark, lines).write.parquet(f"{base}/{name}.parquet")
    spark.createDataFrame([
        ("a", 1, START, _at(1), 5), ("a", 1, START, _at(9), 5), ("a", 2, START, _at(2), None),
        ("a", 3, None, _at(3), 7), ("b", 1, START, _at(4), 5)], FEED_SCHEMA).write.parquet(f"{base}/number_feed.parquet")
    return base


@pytest.mark.parametrize("job,expected", [
    (numbers.number_summary, [(3, 3, 7, 11 / 3, 2)]),
    (numbers.number_file_stats, [("f1", 2, 3, 7, 7.0, 1), ("f2", 1, 0, -3, -3.0, 1)]),
    (feed.feed_value_summary, [(5, 1, 7, 5.5, 2)]),
    (feed.feed_stats_by_feed, [("a", 4, 2, 7, 6.0, 2), ("b", 1, 1, 5, 5.0, 1)]),
    (feed.feed_late_rows_report, [("a", 3, 1, 540.0), ("b", 1, 1, 240.0)]),
    (feed.feed_duplicate_deliveries, [("a", 1, 2, _at(1), _at(9))]),
    (graph.label_conflicts, [(3, 2, ["drei", "three"])]),
    (graph.graph_profile, [(5, 7, 6, 1, 4, 1, 1, 1)]),
    (graph.uniform_matvec_job, [(1, 0.6), (2, 0.2), (3, 0.2), (4, 0.2)]),
    (graph.uniform_walk_top_page, [(1, 0.6)]),
    (graph.walk_score_top_page, [(1, 10.0)]),
    (graph.walk_scores_k_steps, [(1, 21.0), (2, 10.0), (3, 6.0), (4, 0.0), (9, 0.0)]),
    (files.text_files_load, [("label_lines", "n", 0, 6, 1), ("link_lines", "l", 1, 4, 1),
                             ("number_lines", "f1", 1, 2, 2), ("number_lines", "f2", 0, 1, 0),
                             ("score_lines", "s", 0, 3, 1)]),
    (centrality.click_distance_to_top_page, [(1, 1), (2, 1), (3, 0)]),
])
def test_worked_example(spark, folder, job, expected):
    assert _rows(job(spark, folder)) == expected


def test_quarantined_lines_are_kept_as_read(spark, folder):
    out = graph.quarantine(spark, folder, "test", graph.LINKS, graph.LABELS)
    assert _rows(spark.read.parquet(f"{out}/quarantine/link_lines")) == [("l", 4, "x 1")]
    assert _rows(spark.read.parquet(f"{out}/quarantine/label_lines")) == [("n", 7, " bad")]


@pytest.mark.parametrize("job", [centrality.centrality_to_tolerance, centrality.in_link_centrality_to_tolerance])
def test_a_settled_vector_takes_one_round(spark, tmp_path, job):
    line_table(spark, {"l": ["1 1"]}).write.parquet(f"{tmp_path}/link_lines.parquet")
    line_table(spark, {"n": ["1 one"]}).write.parquet(f"{tmp_path}/label_lines.parquet")
    assert _rows(job(spark, str(tmp_path))) == [(1, 1.0, 1)]


def test_page_rank_matches_plain_rounds(spark, folder):
    links = [(1, 2), (1, 3), (1, 3), (2, 3), (3, 1), (4, 4)]
    out = {i: sum(s == i for s, _ in links) for i in range(1, 6)}
    x = dict.fromkeys(out, 0.2)
    for _ in range(100):
        stuck = sum(x[i] for i in x if not out[i])
        x = {i: 0.03 + 0.85 * (stuck / 5 + sum(x[s] / out[s] for s, d in links if d == i)) for i in x}
    got = dict(_rows(centrality.page_rank_job(spark, folder)))
    assert got == pytest.approx(x, abs=1e-5) and sum(got.values()) == pytest.approx(1)


def test_clicks_follow_links_forwards_only(spark):
    edges = edge_frame(spark, [(1, 5), (2, 5), (3, 5), (4, 3), (6, 4), (6, 2), (5, 9)])
    assert _rows(clicks_to_top_page(edges)) == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 0), (6, 2)]
    assert _rows(clicks_to_top_page(edge_frame(spark, []))) == []


def test_rounds_do_not_sort_the_cached_links(spark):
    matrix = LinkMatrix.prepare(edge_frame(spark, [(i, i % 7) for i in range(50)]), 1.0)
    plan = matrix.product_terms(vector_frame(spark, [(1, 1.0)]))._jdf.queryExecution().executedPlan().toString()
    matrix.release()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_line_numbers_over_splits(spark, tmp_path):
    text = [f"line {i}" * (i % 5) for i in range(1, 2001)] + ["", ""]
    (tmp_path / "a.txt").write_text("".join(f"{t}\n" for t in text))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = read_line_files(spark, str(tmp_path))
        assert lines.count() == len(text)
        assert [r["line"] for r in lines.orderBy("line_no").collect()] == text
        assert lines.agg({"line_no": "max"}).first()[0] == len(text)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_number_text_stream_restarts_without_loss(spark, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()

    def ingest():
        jobs.run_to_end(jobs.start_number_ingest(read_number_stream(spark, str(inbox)), f"{tmp_path}/numbers",
                                                 f"{tmp_path}/bad", f"{tmp_path}/state", {"availableNow": True}))

    (inbox / "a.txt").write_text("7\n+8\r\nx\n")
    ingest()
    (inbox / "b.txt").write_text("7\n\n")
    ingest()
    stored = spark.read.parquet(f"{tmp_path}/numbers")
    assert _rows(stored.select("value")) == [(7,), (7,), (8,)] and stored.where("arrival_ts is null").isEmpty()
    assert _rows(spark.read.parquet(f"{tmp_path}/bad").select("line")) == [("",), ("x",)]
