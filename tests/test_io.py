"""Text sources and sinks: line numbering, exact round trips of vectors."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from flowrank.sources.lines import read_line_files
from flowrank.sources.sinks import read_values, read_vector_text, write_values, write_vector
from tests.conftest import vector_frame


def test_read_line_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1 2 3\n\n4  5\r\nlast")
    (tmp_path / "b.txt").write_text("only\n")
    (tmp_path / "c.txt").write_text("")
    rows = {(os.path.basename(r["file_name"]), r["line_no"]): r["line"]
            for r in read_line_files(spark, str(tmp_path)).collect()}
    assert rows == {("a.txt", 1): "1 2 3", ("a.txt", 2): "", ("a.txt", 3): "4  5",
                    ("a.txt", 4): "last", ("b.txt", 1): "only"}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1,
                max_size=30))
def test_vector_round_trip_is_exact(spark, tmp_path_factory, values):
    path = str(tmp_path_factory.mktemp("vec") / "out")
    x = vector_frame(spark, list(enumerate(values)))
    write_vector(x, path, sep="\t")
    back = {r["id"]: r["score"] for r in read_vector_text(spark, path).collect()}
    assert back == dict(enumerate(values))


def test_values_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(7,), (None,), (-2,)], "value bigint")
    write_values(df, "value", str(tmp_path / "v"))
    back = sorted((r["value"] for r in read_values(spark, str(tmp_path / "v")).collect()),
                  key=lambda v: (v is None, v))
    assert back == [-2, 7, None]
