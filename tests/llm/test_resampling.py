"""Importance resampling against a plain version. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from flowrank.llm.resampling import rank_by_regular_sampling, resample_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text: str | None) -> tuple[int, Counter]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000
                               for n in (1, 2, 3) for i in range(len(words) - n + 1))


def _brute_force(docs, target, percent):
    runs = [(i, *_runs(t)) for i, t in docs]
    every = sum((r for _, _, r in runs), Counter())
    wanted = sum((_runs(t)[1] for t in target), Counter())
    s_all, t_all = every.total(), wanted.total()
    rows = []
    for i, words, held in runs:
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((every[b] + 1) * (t_all + 10000))))
                     for b, n in held.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, words, held.total(), weight, score))
    best = sorted((-r[4], r[0]) for r in rows if r[1] >= 20)
    rank = {i: k + 1 for k, (_, i) in enumerate(best[:len(best) * percent // 100])}
    return {(i, features, weight, score, rank.get(i)) for i, _, features, weight, score in rows}


def _texts():
    rng = random.Random(3)
    words = [*(f"w{i}" for i in range(300)), "Éa", "éa", "日本", "don't", "a-b", "X9", "\x7f", "[]", "A" * 300]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 19, 20, 21, 60, 400]))) for _ in range(300)]
    return [(i, t) for i, t in enumerate([None, "", "  ", "...", "one", *texts, texts[0], texts[0]])]


def test_draw_equals_plain_version(spark):
    docs, target = _texts(), [None, "", *(t for _, t in _texts()[10:30]), "w1 w2 w3 " * 50]
    frame = spark.createDataFrame([(i, t, "x", 5) for i, t in docs], "doc_id bigint, text string, weight string, rank int")
    found = resample_documents(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in found.collect()} == _brute_force(docs, target, 20)


@pytest.mark.parametrize("kinds", [1, 7, 10 ** 6])
def test_ranks_are_exact_with_ties_and_repeated_rows(spark, kinds):
    rng = random.Random(kinds)
    rows = [(rng.randrange(kinds) - kinds // 2, rng.choice([None, rng.randrange(500)])) for _ in range(3000)]
    ranked = rank_by_regular_sampling(spark.createDataFrame(rows, "score bigint, id bigint"), "score", "id").collect()
    last = 10 ** 9
    assert [(r.score, r.id) for r in sorted(ranked, key=lambda r: r["rank"])] == sorted(
        rows, key=lambda r: (-r[0], last if r[1] is None else r[1]))
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(rows) + 1))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample_documents(none, none).count() == 0
    some = spark.createDataFrame([(1, "word " * 30), (None, None)], none.schema)
    assert {r.doc_id: r["rank"] for r in resample_documents(some, none, percent=100).collect()} == {1: 1, None: None}
