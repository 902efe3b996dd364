"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables
``labels`` and ``benchmark``, and returns the documents it keeps with their
columns; the last returns the pieces of packed sequences. Every stage's result
is written as a table before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.arrow import read_table, unused_name
from flowrank.llm.decontamination import find_benchmark_passages
from flowrank.llm.line_dedup import drop_frequent_lines
from flowrank.llm.packing import pack_documents, word_tokenizer_path
from flowrank.llm.simhash import simhash_groups
from flowrank.llm.toxicity import score_toxicity, train_toxicity
from flowrank.session import new_job_dir

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model, trained on all labels, takes for toxic."""
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    score = unused_name(docs, "toxicity")
    return score_toxicity(docs, model, score_col=score).filter(F.col(score) < TOXIC_FROM).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that ten documents or more share; ``n_chars`` follows the text."""
    cleaned = drop_frequent_lines(docs, 10)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each SimHash group, the one with the smallest id.

    Documents with a null id are in no group and stay; of repeated rows with one id, all stay.
    """
    others = simhash_groups(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    matches = unused_name(docs, "matches")
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"), matches_col=matches)
    return found.filter(F.size(matches) == 0).drop(matches)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens."""
    return pack_documents(docs, word_tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = new_job_dir(spark, f"corpus-{i}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
