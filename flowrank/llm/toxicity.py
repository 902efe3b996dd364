"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two terms are alike if they share letters in the same order, gaps allowed: the
kernel counts common subsequences of three letters, each gap lowering their
weight. Insults therefore keep their likeness when letters are inserted, spaced
out or followed by an ending. The machine is trained on Nystrom features, the
kernel values against a few landmark terms.

A sentence is as toxic as its worst term, and a text as its worst sentence. The
labels mark whole texts, so training first finds the terms that tell toxic texts
from others, and then fits the machine on them and on terms of clean texts.

A threat may consist of ordinary words. So where single words do not explain why
texts are toxic, neighbouring words of a sentence are joined to phrases, and the
machine learns and scores these as well.

The trained machine is linear in the subsequences. Its weights fit one table of
64**3 numbers, which is all that the tasks need to score any text.
"""

from __future__ import annotations

import heapq
import sys
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.arrow import read_table, slices, word_lists

WINDOW = 12               # letters of a term that are compared at once; longer terms are several windows
STEP = 4
SPAN = 6                  # a subsequence spreads over so many letters at most
DECAY = 0.6               # weight of each letter skipped
SPELLED = 4               # so many single letters in a row are one spaced-out term

#: Documents of either label that training reads at most.
MOST_PER_LABEL = 1500
LANDMARKS = 400
SHORTEST, LONGEST = 4, 10  # letters of the strings that tell toxic texts
LOWEST = -10.0             # score of a text without words
UNKNOWN = 0.2              # the highest probability of a text about which nothing could be learnt

_LETTERS = {c: i + 1 for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")}
_LETTERS |= {"0": 15, "1": 9, "3": 5, "4": 1, "5": 19, "7": 20, "@": 1, "$": 19, "!": 9}  # look-alikes
_GAPS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]


def _code(char: str) -> int:
    if char in _LETTERS:
        return _LETTERS[char]
    return 27 + ord(char) % 36 if char.isalpha() else 63


_CODES = np.array([_code(chr(i).lower()[0]) for i in range(0x250)], np.uint8)


def term_windows(terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of every window of every term (0: no letter), and each window's term."""
    joined = "".join(terms)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(points < len(_CODES), _CODES[np.minimum(points, len(_CODES) - 1)], 27 + points % 36).astype(np.uint8)
    sizes = np.fromiter(map(len, terms), np.int64, len(terms))
    starts = np.cumsum(sizes) - sizes
    windows = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
    term = np.repeat(np.arange(len(terms)), windows)
    first = (np.arange(len(term)) - np.repeat(np.cumsum(windows) - windows, windows)) * STEP
    at = (starts[term] + first)[:, None] + np.arange(WINDOW)
    inside = first[:, None] + np.arange(WINDOW) < sizes[term][:, None]
    padded = np.append(codes, np.zeros(WINDOW + STEP, np.uint8))
    return np.where(inside, padded[np.minimum(at, len(padded) - 1)], 0).astype(np.uint8), term


def _subsequences(windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every choice of gaps, each window's subsequence numbers and weights (0 where it has none)."""
    wide = np.pad(windows, ((0, 0), (0, SPAN))).astype(np.int32)
    size = np.sqrt(np.maximum((windows > 0).sum(axis=1), 3)).astype(np.float32)[:, None]
    for a, b, weight in _GAPS:
        x, y, z = wide[:, :WINDOW], wide[:, a:a + WINDOW], wide[:, b:b + WINDOW]
        yield (x * 64 + y) * 64 + z, np.where(z > 0, np.float32(weight) / size, np.float32(0))


def feature_rows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The subsequence numbers and weights of each window, one row each."""
    parts = list(_subsequences(windows))
    return np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts], axis=1)


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The subsequence kernel between all windows of ``a`` and of ``b``."""
    keys, weights = feature_rows(a)
    out = np.empty((len(a), len(b)), np.float32)
    table = np.zeros(64 ** 3, np.float32)
    for j, (k, w) in enumerate(zip(*feature_rows(b), strict=True)):
        np.add.at(table, k, w)
        out[:, j] = (table[keys] * weights).sum(axis=1)
        table[k] = 0
    return out


@dataclass
class ToxicityModel:
    """Weights of all subsequences, and the line that turns a score into a probability."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    phrases: bool = False     # whether it knows phrases that are toxic though their words are not

    def term_scores(self, terms: list[str]) -> np.ndarray:
        """The machine's score of each term, that of its worst window."""
        if not terms:
            return np.zeros(0, np.float32)
        if len(terms) > 10_000:
            return np.concatenate([self.term_scores(terms[i:i + 10_000]) for i in range(0, len(terms), 10_000)])
        windows, term = term_windows(terms)
        return np.maximum.reduceat(_window_scores(self, windows), np.flatnonzero(np.diff(term, prepend=-1)))

    def probability(self, score):
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30)))

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; that of the lowest score where it has no words."""
        words, firsts = word_lists(texts)
        names = [w.lower() for w in words.dictionary.to_pylist()]
        index = words.indices.to_numpy()
        values = np.append(self.term_scores(names)[index], np.float32(LOWEST))
        worst = np.where(np.diff(firsts) > 0, np.maximum.reduceat(values, firsts[:-1]), LOWEST)
        single = np.fromiter((len(n) == 1 for n in names), bool, len(names))[index]
        doc = np.repeat(np.arange(len(texts)), np.diff(firsts))
        if self.phrases:
            joined, pair_doc = phrases(words, firsts)
            if len(joined):
                pairs = joined.dictionary_encode()
                scores = self.term_scores(pairs.dictionary.to_pylist())[pairs.indices.to_numpy()]
                np.maximum.at(worst, pair_doc, scores)
        for text, term in _spelled_out(single, doc, names, index):
            worst[text] = max(worst[text], self.term_scores([term])[0])
        return self.probability(worst)


def phrases(words: pa.DictionaryArray, firsts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Every two neighbouring words of a sentence as one lower-case term, and the text of each."""
    names = pc.utf8_lower(words.dictionary.cast(pa.string()))
    last = pc.match_substring_regex(names, "[.!?]$").to_numpy(zero_copy_only=False)
    index = words.indices.to_numpy()
    doc = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.flatnonzero((doc[1:] == doc[:-1]) & ~last[index[:-1]]) if len(index) else index
    return pc.binary_join_element_wise(names.take(pa.array(index[at])), names.take(pa.array(index[at + 1])), ""), doc[at]


def _spelled_out(single: np.ndarray, doc: np.ndarray, names: list[str], index: np.ndarray) -> Iterator[tuple[int, str]]:
    """(text, term) for each run of single letters, as in spaced-out words."""
    change = np.flatnonzero(np.diff(single, prepend=False) | (np.diff(doc, prepend=-1) > 0))
    for start, end in zip(change, np.append(change[1:], len(single)), strict=True):
        if single[start] and end - start >= SPELLED:
            yield doc[start], "".join(names[i] for i in index[start:end])


def _fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, both labels weighing the same."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    cost = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    ridge = penalty * np.eye(x.shape[1]) / 100
    ridge[-1, -1] = 1e-9
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the rows within the margin
        active = y * (x @ w) < 1
        xa = x[active] * cost[active, None]
        new = np.linalg.solve(xa.T @ x[active] + ridge, xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], w[-1]


def _fit_line(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (score, label)."""
    x = np.column_stack([score, np.ones(len(score))])
    target = np.where(y > 0, 1 - 1 / ((y > 0).sum() + 2), 1 / ((y < 0).sum() + 2))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def fit_machine(texts: list[list[str]], toxic: np.ndarray, pairs: pa.Array | None = None,
                toxic_share: float | None = None, landmarks: int = LANDMARKS, rounds: int = 3) -> ToxicityModel:
    """Train on the distinct terms of labelled texts, and on their phrases if words do not tell them apart.

    ``toxic_share`` is that of all texts, if those given are a chosen part. With
    labels of one kind, or nothing that tells the two apart, every text gets the
    same probability: the share of toxic texts, but never enough to reject it.
    """
    share = float(toxic.mean()) if toxic_share is None and len(toxic) else toxic_share or 0.0
    model = ToxicityModel(np.zeros(64 ** 3, np.float32), 0.0, -float(np.log(1 / np.clip(share, 1e-3, UNKNOWN) - 1)))
    if not toxic.any() or toxic.all():
        return model
    bad = np.flatnonzero(toxic)
    insults, unexplained = telling_terms([texts[i] for i in bad], [t for t, x in zip(texts, toxic, strict=True) if not x])
    if pairs is not None and len(unexplained) > max(2, len(bad) / 50):
        pairs = [sorted(set(row.as_py())) for row in pairs]
        found, _ = telling_terms([pairs[bad[i]] for i in unexplained], [t for t, x in zip(pairs, toxic, strict=True) if not x])
        if found:
            model.phrases = True
            insults = sorted({*insults, *found})
            texts = [t + p for t, p in zip(texts, pairs, strict=True)]
    if not insults:
        return model
    clean = sorted({term for t, x in zip(texts, toxic, strict=True) if not x for term in t})
    rng = np.random.default_rng(0)
    for turn in range(rounds):
        picked = [clean[i] for i in rng.choice(len(clean), min(len(clean), 8000), replace=False)]
        if turn:  # the clean terms that the last machine found worst
            picked += [clean[i] for i in np.argsort(-model.term_scores(clean), kind="stable")[:4000]]
        positive, negative = (_worst_windows(model, x) for x in (insults, picked))
        hardest = np.argsort(-_window_scores(model, negative), kind="stable")[:landmarks // 4]
        marks = np.unique(np.concatenate([rng.permutation(positive)[:landmarks // 2], negative[hardest],
                                          rng.permutation(negative)[:landmarks // 4]]), axis=0)
        values, vectors = np.linalg.eigh(kernel(marks, marks).astype(np.float64))
        root = vectors / np.sqrt(np.maximum(values, 1e-4)) @ vectors.T
        windows = np.concatenate([positive, negative])
        w, _ = _fit_machine(kernel(windows, marks) @ root, np.repeat([1.0, -1.0], [len(positive), len(negative)]))
        keys, weights = feature_rows(marks)
        table = np.zeros(64 ** 3)
        np.add.at(table, keys, weights * (root @ w)[:, None])
        model.weights = table.astype(np.float32)
    sizes = [len(t) for t in texts]
    scores = np.append(model.term_scores([term for t in texts for term in t]), LOWEST)
    tops = np.maximum.reduceat(scores, np.cumsum([0, *sizes[:-1]]))
    model.slope, model.offset = _fit_line(np.where(np.array(sizes) > 0, tops, LOWEST), np.where(toxic, 1.0, -1.0))
    # The curve is that of the texts read; toxic ones may be rarer among all.
    read = float(toxic.mean())
    model.offset += float(np.log(share / (1 - share)) - np.log(read / (1 - read))) if 0 < share < 1 else 0.0
    return model


def telling_terms(toxic: list[list[str]], clean: list[list[str]]) -> tuple[list[str], list[int]]:
    """The terms that make the toxic texts toxic, and the numbers of those texts that hold none.

    Labels mark whole texts, so look for strings of letters that occur in toxic
    texts far more often than chance allows. Texts that hold none are then
    covered by the fewest strings that several of them share and clean texts
    hardly have. Strings grow letter by letter for as long as they stay as frequent.
    """
    every, ordinary = toxic, Counter(term for text in clean for term in text)
    usual = 50 * len(toxic) / max(len(clean), 1)  # terms of clean texts, copies included, do not count
    toxic, clean = _without_copies(toxic), _without_copies(clean)
    share = len(toxic) / (len(toxic) + len(clean))
    weight = 5 * len(toxic) / max(len(clean), 1)
    found: dict[str, tuple[int, int]] = {}  # the toxic texts as a bit mask, and the number of clean ones
    shorter: dict[str, tuple[int, int]] | None = None
    for size in range(SHORTEST, LONGEST + 1):
        pieces = _places(toxic, clean, size, shorter)
        if shorter:
            for piece, (places, _) in pieces.items():
                for part in (piece[:-1], piece[1:]):
                    if part in found and places.bit_count() >= 0.5 * found[part][0].bit_count():
                        del found[part]
        found |= pieces
        shorter = pieces
    enough = np.log(len(found) + 1) + 1

    def chance(k: int, n: int) -> float:
        return k * np.log(k / (k + n) / share) + (n * np.log(n / (k + n) / (1 - share)) if n else 0)

    chosen = {p for p, (s, n) in found.items() if n * 50 < s.bit_count() and chance(s.bit_count(), n) > enough}
    pure = _union(found[p][0] for p in chosen if not found[p][1])
    chosen = {p for p in chosen if not found[p][1] or (found[p][0] & ~pure).bit_count() > 0.1 * found[p][0].bit_count()}
    left = (1 << len(toxic)) - 1 & ~_union(found[p][0] for p in chosen)

    def worth(piece: str) -> float:
        return (found[piece][0] & left).bit_count() - weight * found[piece][1]

    least = max(2, len(toxic) / 100)  # fewer texts may share a string by chance
    heap = [(-worth(p), -len(p), p) for p in found]
    heapq.heapify(heap)
    while heap and left:
        _, size, piece = heapq.heappop(heap)
        now = worth(piece)
        if now < least:
            continue
        if heap and now < -heap[0][0]:  # others cover more by now
            heapq.heappush(heap, (-now, size, piece))
            continue
        chosen.add(piece)
        left &= ~found[piece][0]
    times = Counter(term for text in every for term in text)
    terms = {t for t in times if usual * ordinary[t] <= times[t] and any(p in t for p in chosen)}
    return sorted(terms), [i for i, text in enumerate(every) if terms.isdisjoint(text)]


def _places(toxic: list[list[str]], clean: list[list[str]], size: int,
            shorter: dict[str, tuple[int, int]] | None) -> dict[str, tuple[int, int]]:
    """Strings of ``size`` letters in several toxic texts: those texts, and how many clean texts have it."""
    def pieces(text: list[str]) -> set[str]:
        own = {t[i:i + size] for t in text for i in range(len(t) - size + 1)}
        return own if shorter is None else {p for p in own if p[:-1] in shorter and p[1:] in shorter}

    places: dict[str, int] = {}
    for i, text in enumerate(toxic):
        for piece in pieces(text):
            places[piece] = places.get(piece, 0) | 1 << i
    places = {p: s for p, s in places.items() if s & s - 1}
    elsewhere = Counter(p for text in clean for p in pieces(text) if p in places)
    return {p: (s, elsewhere[p]) for p, s in places.items() if 10 * elsewhere[p] < s.bit_count()}


def _union(masks: Iterable[int]) -> int:
    whole = 0
    for mask in masks:
        whole |= mask
    return whole


def _without_copies(texts: list[list[str]]) -> list[list[str]]:
    """One of each group of near copies: texts that agree in a quarter of a small sample of their long terms."""
    seen: dict[int, list[int]] = {}
    kept = []
    for text in texts:
        sample = sorted(zlib.crc32(t.encode("utf-8", "surrogatepass")) for t in text if len(t) > 7)[:12]
        near = Counter(i for x in sample for i in seen.get(x, ()))
        if near and 4 * near.most_common(1)[0][1] >= len(sample):
            continue
        for x in sample:
            seen.setdefault(x, []).append(len(kept))
        kept.append(text)
    return kept


def _window_scores(model: ToxicityModel, windows: np.ndarray) -> np.ndarray:
    return sum((model.weights[k] * w).sum(axis=1) for k, w in _subsequences(windows))


def _worst_windows(model: ToxicityModel, terms: list[str]) -> np.ndarray:
    """The highest-scoring window of each term, without repeats."""
    windows, term = term_windows(terms)
    order = np.lexsort((-_window_scores(model, windows), term))
    return np.unique(windows[order[np.flatnonzero(np.diff(term[order], prepend=-1))]], axis=0)


def train_toxicity(docs: DataFrame, labels: DataFrame, most_per_label: int = MOST_PER_LABEL,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the machine on labelled documents.

    At most ``most_per_label`` documents of either label are read, picked by a
    hash of their id; more labels do not change the model's size. Rows with a
    null id or label are left out. An id labelled both ways counts as toxic, and
    of several documents with one id the smallest text is read.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).filter(
        "_id is not null and _toxic is not null").groupBy("_id").agg(F.max("_toxic").alias("_toxic"))
    picked = [known.filter(F.col("_toxic") == x).orderBy(F.xxhash64("_id"), "_id").limit(most_per_label) for x in (0, 1)]
    chosen = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(
        F.broadcast(picked[0].union(picked[1])), "_id").groupBy("_id", "_toxic").agg(F.min("text").alias("text"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [sorted({w.lower() for w in t.split()}) for t in batch["text"].to_pylist()]
            joined, text = phrases(*word_lists(batch["text"]))
            starts = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([batch["_id"], batch["_toxic"], pa.array(rows, pa.list_(pa.string())),
                                   pa.ListArray.from_arrays(pa.array(starts), joined)], names=["id", "toxic", "terms", "pairs"])

    rows = chosen.select(F.col("_id").cast("bigint"), "_toxic", "text").mapInArrow(
        terms, "id bigint, toxic int, terms array<string>, pairs array<string>").toArrow().sort_by("id")
    texts = [[sys.intern(t) for t in row.as_py()] for row in rows["terms"]]
    share = known.agg(F.avg("_toxic")).first()[0]
    return fit_machine(texts, rows["toxic"].to_numpy() == 1, rows["pairs"], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic in ``score_col``.

    Null and empty texts get the lowest score. All rows and all other columns
    stay as they are; a column named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            pieces = [shared.value.text_scores(b["text"]) for b in slices([pa.record_batch([part], names=["text"])])]
            yield pa.array(np.concatenate(pieces) if pieces else np.zeros(0), pa.float64())

    return docs.withColumn(score_col, score(F.coalesce(F.col(text_col), F.lit(""))))


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a quarter of the ids is kept from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    kept = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~kept)))
    return scored.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
