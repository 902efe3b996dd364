"""Finding benchmark passages in documents, small changes included.

By the q-gram lemma a passage of ``m`` characters with at most ``k`` edits still
shares ``m - q + 1 - k * q`` q-grams with its original, and all of them lie near
one diagonal. Shared q-grams are counted in overlapping diagonal bands; bands
that reach the bound are verified by an alignment within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.arrow import read_table, slices

Q = 12
EDIT_SHARE = 0.05            # edits allowed per character of the passage
BLOCK_BYTES = 4 << 20        # benchmark text that is searched for at once
_BITS = 22
_MATCHES = "array<struct<item_id:bigint,edits:int>>"

_PLAIN = np.full(256, 32, np.uint8)     # letters, digits and non-ASCII bytes stay; the rest are blanks
_PLAIN[128:] = np.arange(128, 256)
for _c in b"abcdefghijklmnopqrstuvwxyz0123456789":
    _PLAIN[_c] = _c


def plain_bytes(text: str) -> np.ndarray:
    """The text in lower case, with one blank for all that lies between words, and one at either end."""
    data = np.append(_PLAIN[np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass"), np.uint8)], np.uint8(32))
    blank = data == 32
    return data[~(blank & np.append(False, blank[:-1]))]


def _grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit number for the ``Q`` bytes from each position on."""
    one = data.astype(np.uint64)
    two = one[:-1] << np.uint64(8) | one[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    eight = four[:-4] << np.uint64(32) | four[4:]
    return (eight[:-4] ^ four[8:] * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)


def banded_distance(passage: np.ndarray, region: np.ndarray, most: int) -> int:
    """The fewest edits that turn ``passage`` into a part of ``region``, or ``most`` + 1.

    The part may start and end anywhere, so every row of the table spans the
    short region that the band has left.
    """
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, byte in enumerate(passage, 1):
        new = np.concatenate([[i], np.minimum(row[:-1] + (region != byte), row[1:] + 1)])
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > most:
            return most + 1
    return int(row.min())


class PassageIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.items = [(i, p) for i, text in items if len(p := plain_bytes(text)) > 2]
        self.most = [int((len(p) - 2) * edit_share) for _, p in self.items]
        # Passages too short for the lemma are looked up as they are.
        bound = [len(p) - Q + 1 - k * Q for (_, p), k in zip(self.items, self.most, strict=True)]
        self.short = [n for n, b in enumerate(bound) if b < 4]
        self.bound = np.array(bound, np.int64)
        self.band = np.array(self.most, np.int64) + 1
        long = [n for n, b in enumerate(bound) if b >= 4]
        grams = [_grams(self.items[n][1]) for n in long]
        sizes = [len(g) for g in grams]
        gram = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.item = np.repeat(np.array(long, np.int64), sizes)[order]
        self.at = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])[order]
        self.maybe = np.zeros(1 << _BITS, bool)
        self.maybe[self.gram >> np.uint64(64 - _BITS)] = True

    def search(self, texts: list[str]) -> list[list[dict]]:
        """For each text, the items it holds and their edits."""
        found: list[dict[int, int]] = [{} for _ in texts]
        plain = [plain_bytes(t) for t in texts]
        data = np.concatenate([*plain, np.zeros(Q, np.uint8)])
        ends = np.cumsum([len(p) for p in plain])
        grams = _grams(data)
        place = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _BITS)])
        low, high = (np.searchsorted(self.gram, grams[place], side=s) for s in ("left", "right"))
        hits = high - low
        place, low, hits = place[hits > 0], low[hits > 0], hits[hits > 0]
        entry = np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
        item, diagonal = self.item[entry], np.repeat(place, hits) - self.at[entry]
        band = diagonal // self.band[item] + 1      # a band spans two steps, so each diagonal lies in two bands
        key = item * (len(data) + 2) + np.maximum(band, 0)
        keys, times = np.unique(np.concatenate([key, key - (band > 0)]), return_counts=True)
        which, bands = keys // (len(data) + 2), keys % (len(data) + 2)
        for n, b in zip(*(x[times >= self.bound[which]].tolist() for x in (which, bands)), strict=True):
            name, passage = self.items[n]
            most = self.most[n]
            start = (b - 1) * (most + 1)
            middle = min(max(start + most + len(passage) // 2, 0), len(data) - Q - 1)
            doc = int(np.searchsorted(ends, middle, side="right"))
            first = max(start - most, ends[doc] - len(plain[doc]))
            region = data[first:min(start + len(passage) + 3 * most + 2, ends[doc])]
            edits = 0 if passage.tobytes() in region.tobytes() else banded_distance(passage, region, most)
            if edits <= most:
                found[doc][name] = min(edits, found[doc].get(name, edits))
        for n in self.short:
            name, passage = self.items[n]
            for doc, own in enumerate(plain):
                if passage.tobytes() in own.tobytes():
                    found[doc][name] = 0
        return [[{"item_id": i, "edits": e} for i, e in sorted(f.items())] for f in found]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    rows = benchmark.select(F.col(id_col).cast("bigint"), text_col).dropna()
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            matches_col: str = "matches", item_col: str = "item_id",
                            edit_share: float = EDIT_SHARE) -> DataFrame:
    """``docs`` with the benchmark items that each whole text holds.

    ``matches_col`` is an array of (item_id, edits), empty where there are none.
    Case, punctuation and white space do not count; up to ``edit_share`` edits
    per character are allowed. The benchmark is searched for in blocks of bounded
    size. Null texts hold nothing; items with a null id or text, or without a
    letter or digit, match nothing; all rows and other columns of ``docs`` stay.
    """
    found = F.array().cast(_MATCHES)
    for block in _blocks(benchmark, item_col, "text"):
        shared = docs.sparkSession.sparkContext.broadcast(PassageIndex(block, edit_share))
        found = F.concat(found, _search(shared)(F.coalesce(F.col(text_col), F.lit(""))))
    return docs.withColumn(matches_col, found)


def _search(shared: Broadcast):
    """A function of a text column that searches for the passages of a shared index."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))

    @F.arrow_udf(_MATCHES)
    def search(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            rows = []
            for b in slices([pa.record_batch([part], names=["text"])], limit=2 << 20):
                rows += shared.value.search(b["text"].to_pylist())
            yield pa.array(rows, kind)

    return search


def benchmark_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its number of edits."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("matches"))
