"""Text operators against brute force, on small tables built here. All texts and personal data are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowrank.llm import (chat, decontamination, fingerprints, language_model, line_dedup, packing, personal_data,
                          repeated_passages, simhash, toxicity)
from flowrank.llm.arrow import word_lists

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ter", "von") for b in ("dan", "fel", "gir", "hos", "nim", "pral", "sut")]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


SHARED = _text(99, 60)
ODD = [(0, None), (1, ""), (2, " \n\t "), (3, _text(1, 80) + "\n" + SHARED), (4, SHARED + ". " + _text(2, 70)),
       (5, _text(3, 90)), (6, _text(3, 90)), (7, "É" + "x" * 5000), (8, _text(4, 6000)), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, i, "x", 7) for i, t in ODD],
                                 "doc_id bigint, text string, row bigint, key string, score int")


def _all(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("operator", [
    lambda d: packing.pack_documents(d, packing.word_tokenizer_path()), personal_data.find_personal_data,
    simhash.simhash_groups, repeated_passages.repeated_passages, line_dedup.drop_frequent_lines,
    fingerprints.imatch_fingerprints, lambda d: language_model.score_documents(d, F.lit(True))])
def test_empty_tables_give_no_rows(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_packing_keeps_every_token_once(docs):
    pieces = _all(packing.pack_documents(docs, packing.word_tokenizer_path(), 256))
    full = packing.tokenizer(packing.word_tokenizer_path()).full
    for doc_id, text in ODD:
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = full.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(b"".join(bytes(p["token_ids"]) for p in own), "<u4").tolist() == ids
    by_sequence: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == by_sequence.get(p["sequence_id"], 0)
        by_sequence[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(by_sequence.values()) <= 256


def test_cuts_cost_least():
    positions, penalties = np.array([0, 3, 5, 8, 9, 12, 14]), np.array([0, 4, 0, 1, 6, 0, 2.0])

    def cost(cuts):
        return sum(10 - (positions[b] - positions[a]) + penalties[b] for a, b in zip(cuts, cuts[1:]))

    got = packing.choose_cuts(positions, penalties, 10)
    inner = range(1, len(positions))
    options = [[0, *(i for i in inner if mask >> i & 1)] for mask in range(0, 1 << len(positions), 2)]
    options = [c for c in options if positions[-1] - positions[c[-1]] <= 10
               and all(positions[b] - positions[a] <= 10 for a, b in zip(c, c[1:]))]
    assert cost(got) == min(map(cost, options))


def test_personal_data_equals_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+",
                "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    valid = {"email": lambda t, d: True, "ip": lambda t, d: all(int(p) <= 255 for p in t.split(".")),
             "card": lambda t, d: 16 <= len(d) <= 19 and personal_data.luhn(d), "phone": lambda t, d: 8 <= len(d) <= 15}
    rng = random.Random(5)
    for letters in ("a.@-1é", "0123456789. -", "+12 ().-9", "4 -"):
        for _ in range(3000):
            text = "".join(rng.choices(letters, k=rng.randint(0, 44)))
            expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text)
                        if valid[k](m[0], re.sub("[^0-9]", "", m[0]))]
            assert [s for s in personal_data.personal_spans(text) if s[0] in personal_data.BASE_KINDS] == expected


def test_account_numbers_and_web_addresses():
    text = "see https://example.org/a?b, IBAN DE89 3704 0044 0532 0130 00, account no: 12345678"
    assert {k: text[a:b] for k, a, b in personal_data.personal_spans(text) if k not in personal_data.BASE_KINDS} == {
        "url": "https://example.org/a?b", "iban": "DE89 3704 0044 0532 0130 00", "account": "12345678"}


@pytest.mark.parametrize("text, expected", [  # made-up texts around the standard's sample numbers
    ("IBAN: GB82 WEST 1234 5698 7654 32 BIC: X", ["GB82 WEST 1234 5698 7654 32"]),
    ("IBAN FR14 2004 1010 0505 0001 3M02 606 BIC PSSTFRPP", ["FR14 2004 1010 0505 0001 3M02 606"]),
    ("IBAN DE89370400440532013000 12 2024", ["DE89370400440532013000"]),
    ("IBAN of the association's main office: GB82 WEST 1234 5698 7654 32.", ["GB82 WEST 1234 5698 7654 32"]),
    ("account 12345678, IBAN GB82 WEST 1234 5698 7654 32", ["GB82 WEST 1234 5698 7654 32", "12345678"]),
    ("IBAN GB83 WEST 1234 5698 7654 32 BIC", [])])
def test_account_numbers_before_other_capitals_and_digits(text, expected):
    assert [text[a:b] for k, a, b in personal_data.personal_spans(text) if k in ("iban", "account")] == expected


def _components(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_trie_join_connects_all_near_fingerprints():
    rng = np.random.default_rng(2)
    some = rng.integers(0, 2**63, 60, dtype=np.uint64)
    values = np.unique(np.concatenate([some] + [some ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)) for _ in range(3)]))
    distance = np.bitwise_count(values[:, None] ^ values[None, :])
    links = np.argwhere(distance <= 3)
    assert _components(len(values), zip(*simhash.trie_links(values, np.zeros(len(values), np.int64), 3), strict=True)) == \
        _components(len(values), links)


def test_simhash_groups(spark, docs, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 2)  # crowded blocks are cut into parts
    groups = {r["doc_id"]: r for r in _all(simhash.simhash_groups(docs))}
    assert len(groups) == len(ODD) - 1
    assert {groups[i]["component_id"] for i in (0, 1, 2)} == {0} and groups[0]["fingerprint"] == 0
    assert groups[5]["component_id"] == groups[6]["component_id"] == 5 and groups[8]["component_id"] == 8


def test_benchmark_passages_with_small_edits(spark, docs):
    item = _text(4, 6000)[3001:3201].strip()
    changed = item[:50] + "q" + item[52:120] + item[121:]
    benchmark = spark.createDataFrame([(1, item.upper()), (2, changed), (3, _text(77, 40)), (4, None), (5, "--")],
                                      "item_id bigint, text string")
    found = _all(decontamination.find_benchmark_passages(docs, benchmark))
    assert len(found) == len(ODD)
    assert {r["doc_id"]: {m["item_id"] for m in r["matches"]} for r in found if r["matches"]} == {8: {1, 2}}


def test_frequent_lines_go_and_come_back(spark, tmp_path):
    texts = [f"Common line \nown {i}\n\nRare" if i < 4 else f"own {i}" for i in range(6)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    index = line_dedup.LineIndex(spark, str(tmp_path / "index"), min_documents=3, shards=2)
    index.insert(docs)
    clean = {r["doc_id"]: r["text"] for r in _all(index.clean(docs))}
    assert clean == {i: f"own {i}\n" if i < 4 else f"own {i}" for i in range(6)} | {6: ""}
    index = line_dedup.LineIndex(spark, str(tmp_path / "index"), min_documents=3)  # as another program does, days later
    index.delete(docs.filter("doc_id in (0, 1)"))
    rest = docs.filter("doc_id > 1")
    assert {r["doc_id"]: r["text"] for r in _all(index.clean(rest))} == {i: texts[i] or "" for i in range(2, 7)}
    index.insert(docs.filter("doc_id in (0, 1)"))
    assert {r["doc_id"]: r["text"] for r in _all(index.clean(docs))} == clean


def test_passages_are_shared_with_one_document(spark):
    """All passages of 50 words against a search of every text in every other, on texts cut from the same few pieces."""
    rng = random.Random(8)
    source = [f"w{i}" for i in range(300)]
    texts = [" ".join([f"own{i}"] + source[a:a + rng.choice([30, 38, 45, 49, 50, 51, 70])] + [f"end{i}"])
             for i in range(60) for a in [rng.randrange(240)]]
    runs = [{tuple(t.split()[k:k + 50]) for k in range(len(t.split()) - 49)} for t in texts]
    expected = {i for i, own in enumerate(runs) if any(own & other for j, other in enumerate(runs) if j != i)}
    found = _all(repeated_passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert {r["doc_id"] for r in found} == expected
    # 38 words of one text and 45 of another overlap, but nobody has all 55.
    parts = [source[:55], source[:38] + ["x"] * 30, ["y"] * 30 + source[10:55]]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(parts)], "doc_id bigint, text string")
    assert repeated_passages.repeated_passages(frame).collect() == []


def test_very_many_frequent_lines_are_joined_with_the_same_result(spark, docs, monkeypatch):
    more = docs.union(spark.createDataFrame([(i, f"Same {i % 3}\n\n own {i}\nsame {i % 3} ", 0, "", 0) for i in range(20, 50)],
                                            docs.schema))
    copied = _all(line_dedup.drop_frequent_lines(more, count_cols=("lines", "dropped")))
    monkeypatch.setattr(line_dedup, "MOST_COPIED_BYTES", 0)
    joined = _all(line_dedup.drop_frequent_lines(more, count_cols=("lines", "dropped")))
    assert sorted(copied, key=str) == sorted(joined, key=str)
    assert sum(r["dropped"] for r in joined) == 60


def test_toxicity_sample_is_bounded_whatever_ids_repeat(spark, monkeypatch):
    read = []
    monkeypatch.setattr(toxicity, "fit_machine", lambda texts, toxic, *_: read.append((texts, toxic.tolist())))
    docs = spark.createDataFrame([(1, f"copy {i}") for i in range(50)] + [(2, None), (3, "three"), (None, "none")],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (1, 0), (1, 1), (2, 0), (3, 0), (None, 1), (3, None)], "doc_id bigint, toxic int")
    toxicity.train_toxicity(docs, labels)
    assert read == [([["0", "copy"], [], ["three"]], [True, False, False])]


def test_cuckoo_filter_forgets():
    numbers = np.random.default_rng(0).integers(0, 2**64, 5000, dtype=np.uint64)
    table = line_dedup.CuckooFilter.of(numbers[:4000])
    assert table.contains(numbers[:4000]).all() and table.contains(numbers[4000:]).sum() < 3
    for x in numbers[:2000]:
        table.remove(int(x))
    assert table.contains(numbers[2000:4000]).all() and table.contains(numbers[:2000]).sum() < 3


def test_repeated_passages_equal_brute_force(docs):
    found = {r["doc_id"]: set() for r in _all(repeated_passages.repeated_passages(docs))}
    for r in _all(repeated_passages.repeated_passages(docs)):
        found[r["doc_id"]].update(range(r["first_word"], r["first_word"] + r["words"]))
    assert {i: (min(s), max(s) + 1) for i, s in found.items()} == {3: (80, 139), 5: (0, 90), 6: (0, 90)} | {4: (0, 59)}


def test_equal_texts_have_equal_fingerprints(docs):
    prints = {r["doc_id"]: r["fingerprint"] for r in _all(fingerprints.imatch_fingerprints(docs))}
    assert len(prints) == len(ODD) and prints[5] == prints[6] and prints[0] == prints[1] and prints[3] != prints[5]


def test_texts_with_one_lexicon_term_differ_by_it(spark):
    words = [a + b for a in WORDS[:20] for b in WORDS[:15]]
    docs = spark.createDataFrame([(i, w) for i, w in enumerate(words)] + [(1000 + i, f"{w} own{i}") for i, w in enumerate(words)],
                                 "doc_id bigint, text string")
    prints = {r["doc_id"]: r["fingerprint"] for r in _all(fingerprints.imatch_fingerprints(docs))}
    assert len({prints[i] for i in range(len(words))}) == len(words)
    assert all(prints[i] == prints[1000 + i] for i in range(len(words)))


def test_language_model_prefers_its_own_language(docs):
    scored = _all(language_model.score_documents(docs, F.col("doc_id") != 5))
    by_id = {r["doc_id"]: r for r in scored}
    assert len(scored) == len(ODD) and by_id[0]["n_tokens"] == 1
    assert by_id[5]["score"] / len(ODD[5][1]) > by_id[7]["score"] / 5000 - 1 and by_id[5]["n_known"] == 91


def _ppm(counts, context, byte):
    """The probability of a byte by the definition: escape to shorter contexts, without the bytes already seen."""
    left, gone = 1.0, set()
    for k in range(len(context) + 1):
        seen = {x: n for x, n in counts.get(context[k:], {}).items() if x not in gone}
        if byte in seen:
            return left * seen[byte] / (sum(seen.values()) + len(seen))
        if seen:
            left *= len(seen) / (sum(seen.values()) + len(seen))
        gone |= set(seen)
    return left / (256 - len(gone))


@pytest.mark.parametrize("most_copied", [0, 40, 2 ** 21])
def test_byte_scores_equal_the_definition_in_any_script(spark, monkeypatch, most_copied):
    monkeypatch.setattr(language_model, "MOST_COPIED", most_copied)
    monkeypatch.setattr(language_model, "SCORED_ROWS", 50)
    texts = [_text(1, 60), _text(2, 30), "", "мама мыла раму, мама мыла", "漢字漢字", _text(3, 20), "мама мыла окно", "new 漢字"]
    counts: dict[bytes, dict[int, int]] = {}
    coded = [bytes(6) + t.encode() + b"\0" for t in texts]
    for data in coded[:5]:
        for i in range(6, len(data)):
            for k in range(7):
                follow = counts.setdefault(data[i - k:i], {})
                follow[data[i]] = follow.get(data[i], 0) + 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["score"] for r in _all(language_model.score_documents(docs, F.col("doc_id") < 5))}
    for i, data in enumerate(coded):
        assert got[i] == pytest.approx(sum(np.log10(_ppm(counts, data[j - 6:j], data[j])) for j in range(6, len(data))), abs=1e-3)


def test_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    learnt = [bytes(rng.integers(97, 101, language_model.ORDER + 1).tolist()) for _ in range(3000)]
    every = [c + bytes([x]) for c in (learnt[0][:-1], b"zzaabb") for x in range(256)]
    number = lambda strings: np.array([int.from_bytes(s) for s in strings], np.int64)
    strings, times = np.unique(number(learnt), return_counts=True)
    added = np.setdiff1d(number(every), strings)
    scores = language_model.string_scores(np.append(strings, added), np.append(times, 0 * added),
                                          *language_model._ends_of(strings, times, language_model.NEAR))
    by_string = dict(zip(np.append(strings, added).tolist(), scores, strict=True))
    for half in (every[:256], every[256:]):
        assert sum(10 ** by_string[x] for x in number(half).tolist()) == pytest.approx(1)


def test_toxicity_on_held_out_texts():
    insults = ["grobnix", "wufflepate", "snarkel"]
    texts = [_text(i, 40).split() + ([insults[i % 3]] if i % 2 else []) for i in range(240)]
    model = toxicity.fit_machine(texts[:160], np.arange(160) % 2 == 1)
    scores = np.array([model.probability(model.term_scores(t).max()) for t in texts[160:]])
    assert ((scores >= 0.3) == (np.arange(160, 240) % 2 == 1)).mean() > 0.95
    assert model.term_scores(["grob-nix"])[0] > model.term_scores(WORDS).max()


def test_a_threat_of_ordinary_words_is_learnt_as_a_phrase():
    rng = random.Random(11)
    ordinary = ["".join(rng.choices("abdefgiklmnoprstuvz", k=rng.randint(3, 8))) for _ in range(2000)]
    threats = [ordinary[:3], ordinary[3:6]]  # made up, of words that all texts use
    texts = [rng.choices(ordinary, k=60) for _ in range(400)]
    texts = pa.array([" ".join(t[:20] + threats[i // 2 % 2] * (i % 2) + t[20:]) for i, t in enumerate(texts)])
    joined, doc = toxicity.phrases(*word_lists(texts[:300]))
    pairs = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(301)).astype(np.int32)), joined)
    model = toxicity.fit_machine([t.split() for t in texts.to_pylist()[:300]], np.arange(300) % 2 == 1, pairs)
    assert model.phrases
    found = model.text_scores(texts)[300:] >= 0.3
    assert found[1::2].mean() > 0.9 and found[::2].mean() < 0.1


def test_labels_that_teach_nothing_reject_nothing():
    texts = [_text(i, 30).split() for i in range(80)]
    for toxic in (np.ones(80, bool), np.zeros(80, bool), np.arange(80) % 2 == 1):
        scores = toxicity.fit_machine(texts, toxic).text_scores(pa.array([" ".join(t) for t in texts] + ["", " "]))
        assert (scores < 0.3).all()


def test_chat_perspectives(spark):
    turns = spark.createDataFrame([(1, 0, "ann", "Hi"), (1, 1, "bob", None), (1, 2, None, "<|end|>"), (None, 0, "ann", "alone"),
                                   (1, 3, "system", "note")], "conv_id bigint, turn int, role string, text string")
    rows = _all(chat.rotate_perspectives(turns))
    assert len(rows) == 4 * 3 + 1
    for r in rows:
        learnt = r["rendered"][r["mask_start"]:r["mask_start"] + r["mask_length"]]
        assert (r["mask_length"] > 0) == r["rendered"].startswith("<|turn|>assistant\n")
        assert r["rendered"].count("<|end|>") == 1 and (not learnt or learnt.endswith("<|end|>"))
