"""Documents that share most of their word n-grams, found by joining prefix trees.

A document is the set of its distinct n-grams, each a 64-bit number; the order
of these numbers is the global order of all sets. Two documents are linked if
the Jaccard similarity of their sets reaches a threshold.

The join has three steps:

1. Equal sets become one. The range of n-grams is cut into more parts than two
   similar sets can have differences, so such sets agree in some whole part.
   Sets that agree in a part become candidates of one another.
2. Candidates meet in blocks of bounded size. A block's sorted sets are a prefix
   tree. Pairs of its nodes are traversed together from the root: they carry the
   overlap found so far, which all sets below them share, and are dropped once
   the n-grams that remain cannot bring it up to the threshold, or once all sets
   below them are linked already.
3. The links found give the groups of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowrank.llm.arrow import id_and_text, read_table, slices, word_lists
from flowrank.operators.components import connected_components
from flowrank.session import cut_lineage

_ODD = np.uint64(0x9E3779B97F4A7C15)
WEAK = 2                  # parts with so few n-grams say little about a set
BLOCK_SETS = 1024         # sets and n-grams that one tree holds, except that any two sets fit
BLOCK_GRAMS = 1 << 19
MOST_SENT = 1 << 21       # ids that are copied to all workers


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, sorted, and where each text's set starts.

    Words lie between ASCII white space, with A-Z lower-cased. A text of fewer
    words than ``size`` is one n-gram; one without words has none. The second
    array has one entry more than there are texts.
    """
    words, firsts = word_lists(pc.ascii_lower(texts))
    digest = xxhash.xxh64_intdigest
    keys = np.array([digest(w) for w in words.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    word = keys[words.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    counts = np.diff(firsts)
    grams = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), grams)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(grams) - grams, grams) + firsts[doc]
    value = np.zeros(len(doc), np.uint64)
    for k in range(size):
        inside = at + k < firsts[doc + 1]
        following = word[np.minimum(at + k, len(word) - 1)] if len(word) else value
        value = np.where(inside, _mixed(value * _ODD + following), value)
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    return value[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``least``, a fraction, and what follows from it for set sizes."""

    least: Fraction

    def differences(self, sizes: int) -> int:
        """N-grams in one set only that two similar sets with ``sizes`` n-grams together have at most."""
        return int(sizes * (1 - self.least) / (1 + self.least))

    def classes(self, largest: int) -> np.ndarray:
        """The smallest size of each size class; similar sets are in one class or in neighbouring ones."""
        starts = [1]
        while starts[-1] <= largest:
            starts.append(int(starts[-1] / self.least) + 1)
        return np.array([*starts, int(starts[-1] / self.least) + 1], np.int64)


def part_keys(grams: np.ndarray, firsts: np.ndarray, similar: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the parts of each set, and where each set's numbers start.

    Two different sets that are similar have a number in common. Parts with very
    few n-grams are left out where enough others remain to promise that.
    """
    sizes = np.diff(firsts)
    classes = similar.classes(int(sizes.max(initial=0)))
    own = np.searchsorted(classes, sizes, side="right") - 1
    keys, sets = [], []
    for up in (0, 1):  # as a set among those of its own class, and among those of the next
        scheme = own + up
        differ = np.array([similar.differences(2 * (end - 1)) for end in classes[1:].tolist()], np.int64)
        differ = differ[np.minimum(scheme, len(differ) - 1)]
        spare = np.where(sizes > 0, 1 + differ // 10, 0)
        parts = np.where((sizes > 0) & (differ > 0), differ + 1 + spare, 0)
        base = np.cumsum(parts) - parts
        gram_set = np.repeat(np.arange(len(sizes)), sizes)
        part = ((grams >> np.uint64(32)) * parts[gram_set].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        used = parts[gram_set] > 0
        slot = (base[gram_set] + part)[used]
        held = np.bincount(slot, minlength=int(parts.sum()))
        total = np.zeros(len(held), np.uint64)
        starts = np.flatnonzero(np.diff(slot, prepend=-1))
        if len(starts):
            total[slot[starts]] = np.add.reduceat(_mixed(grams[used] + _ODD), starts)
        owner = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(len(held)) - base[owner]
        weak = held <= WEAK
        keep = ~weak | (np.bincount(owner, weights=weak, minlength=len(sizes)) > spare)[owner]
        salt = (scheme[owner] << 32 | number).astype(np.uint64)
        keys.append(_mixed(total + _mixed(salt + _ODD))[keep])
        sets.append(owner[keep])
    key, owner = np.concatenate(keys), np.concatenate(sets)
    order = np.argsort(owner, kind="stable")
    return key[order].view(np.int64), np.searchsorted(owner[order], np.arange(len(sizes) + 1))


class _Block:
    """A prefix tree over the sorted sets of one block, traversed against the sets themselves."""

    STEP = 64  # n-grams of a tree path between two looks at what remains

    def __init__(self, sets: list[np.ndarray], similar: Similarity):
        order = sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes())
        self.order = np.array(order)
        self.sets = [sets[i] for i in order]
        self.similar = similar
        self.sizes = np.array([len(s) for s in self.sets], np.int64)
        grams, flat = np.unique(np.concatenate(self.sets), return_inverse=True)
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.gram = flat.astype(np.int64)
        self.flat = self.owner * len(grams) + self.gram   # rises, as every set does
        self.kinds = len(grams)
        shared = np.bincount(flat, minlength=len(grams)) > 1
        self.row = np.where(shared, np.cumsum(shared), 0)  # n-grams of one set only share row 0, which is empty
        self.held = np.zeros((int(shared.sum()) + 1, len(sets)), bool)
        row = self.row[flat]
        self.held[row[row > 0], self.owner[row > 0]] = True
        self.same = np.array([0, *map(self._shared_start, range(1, len(sets)))], np.int64)
        self.root = np.arange(len(sets))

    def _shared_start(self, i: int) -> int:
        a, b = self.sets[i - 1], self.sets[i]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        return int(differ[0]) if len(differ) else n

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions in the block that connect all similar sets, fewer than there are sets."""
        everyone = np.arange(len(self.sets))
        stack = [(0, len(self.sets), 0, everyone, np.zeros(len(self.sets), np.int64))]
        while stack:
            start, stop, depth, others, overlap = stack.pop()
            leaf = stop - start == 1
            end = int(self.sizes[start] if leaf else self.same[start + 1:stop].min())
            others, overlap = self._follow(start, stop, depth, end, others, overlap)
            if not len(others):
                continue
            if leaf:
                self._join(start, others, overlap)
                continue
            cuts = [start, *(np.flatnonzero(self.same[start + 1:stop] == end) + start + 1).tolist(), stop]
            stack += [(a, b, end, others, overlap) for a, b in zip(cuts, cuts[1:], strict=False)]
        linked = np.flatnonzero(self.root != np.arange(len(self.root)))
        return self.order[linked], self.order[self.root[linked]]

    def _follow(self, start: int, stop: int, depth: int, end: int, others: np.ndarray,
                overlap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add what ``others`` share with the path from ``depth`` to ``end``; drop those too different from all below."""
        p, q = self.similar.least.numerator, self.similar.least.denominator
        shortest, longest = int(self.sizes[start:stop].min()), int(self.sizes[start:stop].max())
        keep = others > start  # each pair once
        if (self.root[start:stop] == self.root[start]).all():
            keep &= self.root[others] != self.root[start]
        others, overlap = others[keep], overlap[keep]
        for at in range(depth, end, self.STEP):
            if not len(others):
                break
            upto = min(at + self.STEP, end)
            path = self.gram[self.first[start] + at:self.first[start] + upto]
            rows = self.row[path]
            overlap = overlap + self.held[np.ix_(rows[rows > 0], others)].sum(axis=0)
            size = self.sizes[others]
            passed = np.searchsorted(self.flat, others * self.kinds + path[-1], side="right") - self.first[others]
            most = overlap + np.minimum(longest - upto, size - passed)
            keep = ((p + q) * most >= p * (shortest + size)) & (
                (p + q) * (upto + passed - 2 * overlap) <= (q - p) * (longest + size))
            others, overlap = others[keep], overlap[keep]
        return others, overlap

    def _join(self, leaf: int, others: np.ndarray, overlap: np.ndarray) -> None:
        least = self.similar.least
        union = self.sizes[leaf] + self.sizes[others] - overlap
        near = others[overlap * least.denominator >= least.numerator * union]
        if len(near):
            roots = np.unique(self.root[np.append(near, leaf)])
            self.root[np.isin(self.root, roots)] = roots[0]


def _fingerprints(docs: DataFrame, size: int, similar: Similarity) -> DataFrame:
    """Rows (doc_id, n_shingles, set_a, set_b, parts): sizes, two numbers that tell sets apart, and part numbers."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, firsts = ngram_sets(batch["text"], size)
            keys, starts = part_keys(grams, firsts, similar)
            sizes = np.diff(firsts)
            sums = []
            for salt in (_ODD, _ODD << np.uint64(1)):
                upto = np.append(np.uint64(0), np.cumsum(_mixed(grams ^ salt)))
                sums.append(pa.array((upto[firsts[1:]] - upto[firsts[:-1]]).view(np.int64)))
            parts = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(keys))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes), *sums, parts],
                                  names=["doc_id", "n_shingles", "set_a", "set_b", "parts"])

    return id_and_text(docs).mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, parts array<bigint>")


def _near(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets with a part in common; a set is named by ``set_a``.

    Every part goes through one shuffle. Sets that meet in a batch are linked
    there, and only one of them goes on, so that a part of very many sets
    becomes a few rows.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch["parts"].flatten().to_numpy()
            name = np.repeat(batch["set_a"].to_numpy(), pc.list_value_length(batch["parts"]).to_numpy())
            order = np.lexsort((name, part))
            part, name = part[order], name[order]
            again = np.zeros(len(part), bool)
            again[1:] = part[1:] == part[:-1]
            met = np.flatnonzero(again)
            met = met[name[met] != name[met - 1]]
            yield pa.record_batch(
                [pa.array(np.concatenate([part[~again], name[met]])), pa.array(np.concatenate([name[~again], name[met]])),
                 pa.concat_arrays([pa.nulls(int((~again).sum()), pa.int64()), pa.array(name[met - 1])])],
                names=["part", "a", "met"])

    held = prints.select("set_a", "parts").mapInArrow(meet, "part bigint, a bigint, met bigint")
    before = F.lag("a").over(Window.partitionBy("part", F.col("met").isNull()).orderBy("a"))
    return held.select("a", F.when(F.col("met").isNull(), before).otherwise(F.col("met")).alias("b")).filter("a <> b")


def _dealt(candidates: DataFrame) -> DataFrame:
    """Rows (id, block): every two ids of one component meet in some block, and no block is too large.

    ``candidates`` has rows (id, component, n_shingles). The ids of a large
    component are cut into parts, and every two parts form a block.
    """
    whole = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("grams"))
    shares = F.greatest(F.col("sets") / BLOCK_SETS, F.col("grams") / BLOCK_GRAMS)
    whole = whole.select("component", F.when(shares > 1, F.ceil(2 * shares)).otherwise(1).cast("int").alias("shares"))
    own = F.pmod(F.xxhash64("id"), F.col("shares")).cast("int")
    return (candidates.join(whole, "component").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
            .filter((F.col("shares") == 1) | (F.col("own") != F.col("other")))
            .select("id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("block")))


def similar_links(docs: DataFrame, candidates: DataFrame, size: int, similar: Similarity) -> DataFrame:
    """Links (a, b) that connect all similar documents among the ``candidates`` of one component."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, firsts = ngram_sets(batch["text"], size)
            data, ends = values.tobytes(), (8 * firsts).tolist()
            rows = [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, pa.binary())], names=["id", "grams"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets = None, [], []
        for batch in batches:
            for number, doc, data in zip(batch["block"].to_pylist(), batch["id"].to_pylist(), batch["grams"], strict=True):
                if number != block:
                    yield links(ids, sets)
                    block, ids, sets = number, [], []
                ids.append(doc)
                sets.append(np.frombuffer(data.as_buffer(), np.uint64).copy())
        yield links(ids, sets)

    def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        a, b = _Block(sets, similar).links() if len(sets) > 1 else ([], [])
        ids = np.array(ids, np.int64)
        return pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"]) if len(a) else pa.record_batch(
            [pa.array([], pa.int64())] * 2, names=["a", "b"])

    ids = candidates.select(F.col("id").alias("doc_id")).distinct()
    if ids.count() <= MOST_SENT:  # then the texts stay where they are; otherwise all of them are shuffled
        ids = F.broadcast(ids)
    wanted = id_and_text(docs).join(ids, "doc_id", "left_semi")
    return (wanted.mapInArrow(grams, "id bigint, grams binary").join(_dealt(candidates), "id")
            .repartition("block").sortWithinPartitions("block").mapInArrow(join, "a bigint, b bigint"))


def ngram_groups(docs: DataFrame, size: int = 3, least: Fraction = Fraction(9, 10)) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one per document.

    ``n_shingles`` counts the distinct runs of ``size`` words. Two documents are
    linked if the Jaccard similarity of these sets is ``least`` or more, and
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Words lie between ASCII white space, and only A-Z
    are lower-cased; a text of fewer words is one run, and null texts and those
    without words have none and are linked with nothing.

    Rows with a null id are left out; repeated rows stay; other columns are ignored.
    """
    similar = Similarity(Fraction(least))
    docs = docs.filter(F.col("doc_id").isNotNull())
    prints = cut_lineage(_fingerprints(docs, size, similar))
    same = ["n_shingles", "set_a", "set_b"]
    sets = cut_lineage(prints.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")))
    candidates = cut_lineage(
        connected_components(_near(prints)).join(sets, F.col("node") == F.col("set_a"))
        .groupBy("id", "component").agg(F.max("n_shingles").alias("n_shingles")))
    groups = connected_components(similar_links(docs, candidates, size, similar))
    classes = sets.join(groups, sets["id"] == groups["node"], "left").select(
        *same, F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def ngram_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word runs."""
    return ngram_groups(read_table(spark, folder, "documents"))
