"""Readers of plain-text files and the named convenience operators."""

from __future__ import annotations

import datetime as dt

import pytest

from flowrank.operators.centrality import most_central, top_walk_score
from flowrank.operators.windows import sliding_max, sliding_mean
from flowrank.sources.labels import read_labels
from flowrank.sources.links import read_adjacency
from flowrank.sources.numbers import read_numbers
from tests.conftest import edge_frame, vector_frame


def test_text_readers(spark, tmp_path):
    (tmp_path / "n.txt").write_text("7\n 8 \n1.5\nx\n")
    (tmp_path / "a0.txt").write_text("0 1 2 3\n1 0 2\n")
    (tmp_path / "a1.txt").write_text("2 0\n3 4\n0 5\n")
    (tmp_path / "l.txt").write_text("0 Zero page\n1\n2 two  spaces \n")
    assert sorted(r["value"] for r in read_numbers(spark, str(tmp_path / "n.txt")).collect()) == [7, 8]
    assert sorted(r["value"] for r in
                  read_numbers(spark, str(tmp_path / "n.txt"), "double").collect()) == [1.5, 7.0, 8.0]
    adj = {r["src"]: r["neighbors"] for r in
           read_adjacency(spark, [str(tmp_path / "a0.txt"), str(tmp_path / "a1.txt")]).collect()}
    assert adj == {0: [1, 2, 3, 5], 1: [0, 2], 2: [0], 3: [4]}
    labels = {r["id"]: r["label"] for r in read_labels(spark, str(tmp_path / "l.txt")).collect()}
    assert labels == {0: "Zero page", 1: None, 2: "two  spaces "}


def test_named_operators(spark):
    edges = edge_frame(spark, [(0, 1), (0, 2), (0, 3), (1, 0), (1, 2), (2, 0), (3, 4)])
    nodes = spark.createDataFrame([(i, f"p{i}") for i in range(6)], "id bigint, label string")
    best = most_central(edges, nodes, 2).orderBy("rank").collect()
    assert [(r["rank"], r["id"], r["label"]) for r in best] == [(1, 0, "p0"), (2, 1, "p1")]
    assert best[0]["score"] == pytest.approx(0.647961011)
    walk = top_walk_score(edges, vector_frame(spark, [(i, 1.0) for i in range(6)])).collect()
    assert [(r["id"], r["score"]) for r in walk] == [(0, 3.0)]
    times = [(dt.datetime(2026, 3, 2, 0, 0, s), v) for s, v in [(1, 4), (2, 8)]]
    df = spark.createDataFrame(times, "ts timestamp, value bigint")
    assert {r["max_value"] for r in sliding_max(df, "ts").collect()} == {8}
    assert {r["mean_value"] for r in sliding_mean(df, "ts").collect()} == {6.0}
