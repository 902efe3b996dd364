"""The command-line runner writes a job's result."""

from __future__ import annotations

from flowrank.__main__ import main


def test_cli_writes_result(spark, small_tables, tmp_path):
    out = str(tmp_path / "summary")
    main(["numbers.number_summary", small_tables, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["valid_lines"] + rows[0]["invalid_lines"] > 0
