"""Groups of documents that share most n-grams, against brute force. All texts are made up."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from flowrank.llm import ngram_join
from flowrank.llm.ngram_join import ngram_groups


def _grams(text: str | None) -> frozenset:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\n", " ").replace("\t", " ").split(" ") if w]
    return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def _brute_force(texts: dict[int, str | None], least: Fraction) -> dict[int, tuple[int, int]]:
    sets = {i: _grams(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def _edited(rng: random.Random, words: list[str]) -> list[str]:
    words = list(words)
    for _ in range(rng.randint(0, 3)):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [f"new{rng.randrange(10 ** 6)}"] * rng.randint(0, 1)
    return words


def _texts() -> dict[int, str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "two one", "é É", "É é", "one two three"]
    for size in (8, 12, 20, 21, 60, 150, 400):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        for _ in range(12):
            texts.append(" ".join(_edited(rng, base)))
            base = _edited(rng, base) if rng.random() < 0.3 else base
    passage = [f"p{i}" for i in range(40)]
    texts += [" ".join([*(f"own{rng.randrange(10 ** 6)}" for _ in range(15)), *passage]) for _ in range(20)]
    texts += [texts[-1]] * 5
    return dict(enumerate(texts))


@pytest.mark.parametrize(("least", "block"), [(Fraction(9, 10), 1024), (Fraction(9, 10), 6), (Fraction(8, 10), 1024)])
def test_groups_equal_brute_force(spark, monkeypatch, least, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()],
                                 "doc_id bigint, text string, part bigint, component string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_groups(docs, least=least).collect()}
    assert found == _brute_force(texts, least)


def test_odd_tables(spark):
    rows = [(None, "no id"), (1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, ngram_groups(docs).collect())) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert ngram_groups(docs.limit(0)).count() == 0
