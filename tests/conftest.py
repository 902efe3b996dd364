"""Shared fixtures: one local Spark session and small line tables built in tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from flowrank.session import build_session, shared_dir
from flowrank.sources.lines import LINE_SCHEMA


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[8]", "flowrank-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def line_table(spark: SparkSession, files: dict[str, list[str]]):
    """A line table from {file_name: [line, ...]}, numbered from 1."""
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def edge_frame(spark: SparkSession, pairs: list[tuple[int, int]]):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def vector_frame(spark: SparkSession, pairs: list[tuple[int, float]]):
    return spark.createDataFrame(pairs, "id bigint, score double")


def as_dict(df, key: str = "id", value: str = "score") -> dict:
    return {r[key]: r[value] for r in df.collect()}
