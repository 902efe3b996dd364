"""Every stage from raw documents to packed sequences, on a small corpus made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from flowrank.llm.arrow import read_table

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = ("doc_id bigint, text string, n_chars int, toxicity double, matches string, cleaned string, line_row bigint, "
           "line_drop int, component_id bigint")


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abdefgiklmnoprstuvz", k=rng.randint(3, 9))) for _ in range(n)]


VOCABULARY = _words(0, 1500)
ITEM = " ".join(_words(1, 30))


def _text(seed: int, n: int = 80) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=n)


def _corpus() -> tuple[list[tuple], list[tuple]]:
    texts = {i: " ".join(_text(i)) for i in range(200)}
    for i in range(100, 150):
        texts[i] += " you grobnixwuffel " + " ".join(_text(1000 + i, 10))  # an invented insult
    for i in range(15):
        texts[i] += "\nShare this page! "
    texts |= {300: texts[20], 301: texts[21] + " again", 302: f"{texts[22]} {ITEM} {texts[23]}", 303: None, 304: ""}
    labels = [(i, int(100 <= i < 150)) for i in range(0, 200) if i % 5] + [(None, 1), (9999, None)]
    return [(i, t, len(t or ""), 0.5, "m", "c", i, 7, -1) for i, t in texts.items()], labels


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs, labels = _corpus()
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages_drop_what_they_should_and_nothing_else(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    everyone = _ids(docs)
    assert everyone - _ids(STAGES["toxicity"](spark, docs, corpus)) == set(range(100, 150))
    lines = STAGES["line dedup"](spark, docs, corpus)
    assert lines.filter("text like '%Share this page%'").count() == 0 and _ids(lines) == everyone
    assert lines.filter("n_chars <> length(text)").count() == 0
    # Null and empty texts are copies of each other.
    assert everyone - _ids(STAGES["near-duplicate removal"](spark, lines, corpus)) == {300, 301, 304}
    assert everyone - _ids(STAGES["benchmark decontamination"](spark, docs, corpus)) == {302}
    for name in list(STAGES)[:-1]:
        assert STAGES[name](spark, docs, corpus).columns == docs.columns
        assert STAGES[name](spark, docs.limit(0), corpus).count() == 0


def test_the_whole_way(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus)
    assert _ids(pieces) == set(range(200)) - set(range(100, 150)) | {303}
    per_document = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert all(r["sum(length)"] == r["max(doc_tokens)"] for r in per_document)
