"""Passages that several documents share, found with a sparse suffix array.

Only suffixes at minimisers are kept: of every ``window`` neighbouring positions
the one with the smallest hash, so that equal passages keep equal positions. The
suffixes are ordered by their first words (by a hash of them, which brings equal
ones together), and those shared by two documents form runs. The suffixes at the
ends of runs are then sorted, together with all that share their first words, by
the words before or after these, and compared with their neighbours. That
extends the runs word by word to the left and right. The left and the right end
may come from different documents, so a passage counts only if another document
has one of its runs of the least length in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowrank.llm.arrow import id_and_text, read_table, slices, word_lists
from flowrank.session import cut_lineage

MIN_WORDS = 50
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = 1 << max(n, 1 << 16).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on."""
    up, down = _power_tables(len(words) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)])
    hashes = (total[size:] - total[:-size]) * down[:len(total) - size]
    return (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)


def suffixes(words: np.ndarray, prefix: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the minimisers of one text, and the hash of ``prefix`` words from each."""
    if len(words) < prefix + window - 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _run_hashes(words, prefix)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    at = np.unique(views.argmin(axis=1) + np.arange(len(views)))
    return at, hashes[at]


def _word_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words, firsts = word_lists(pc.ascii_lower(batch["text"]))
    digest = xxhash.xxh64_intdigest
    own = np.array([digest(w) for w in words.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    return own[words.indices.to_numpy()], firsts


def _common_words(a: str, b: str) -> int:
    """How many words two texts share at their start."""
    n = 0
    for x, y in zip(a.split(" "), b.split(" "), strict=False):
        if x != y or not x:
            break
        n += 1
    return n


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (doc_id, first_word, words): passages that also occur in another document.

    Passages of at least ``min_words`` words are found, wherever they stand and
    however often. Words lie between ASCII white space, A-Z count as lower case,
    and ``first_word`` counts from 0. A document without such a passage has no
    row. Equal texts under different rows are repeats of each other. Overlapping
    passages shared with different documents are given as one. Null and
    short texts have no passages; null ids stay; other columns are ignored.
    """
    window = min_words // 2
    prefix = min_words - window + 1

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, firsts = _word_hashes(batch)
            rows = batch["row"].to_pylist()
            found = [suffixes(words[a:b], prefix, window) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            yield pa.record_batch([
                pa.array(np.concatenate([k for _, k in found]).view(np.int64)),
                pa.array(np.repeat(np.array(rows, np.int64), [len(a) for a, _ in found])),
                pa.array(np.concatenate([a for a, _ in found]).astype(np.int32))], names=["key", "row", "at"])

    numbered = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    kept = numbered.select("row", "text").mapInArrow(keep, "key bigint, row bigint, at int")
    shared = kept.groupBy("key").agg(F.min("row").alias("low"), F.max("row").alias("high")).filter("low < high")
    places = cut_lineage(kept.join(shared, "key", "left_semi").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("at", "key"))).alias("places")))
    # Suffixes that end a run somewhere are compared with all suffixes of the same first words.
    around = F.expr(f"""transform(places, (p, i) -> struct(p.at, p.key,
        i = 0 or p.at - places[greatest(i, 1) - 1].at > {window} as opens,
        i = size(places) - 1 or places[least(i + 1, size(places) - 1)].at - p.at > {window} as closes))""")
    marked = places.select("row", F.inline(around))
    ending = (marked.filter("opens or closes").groupBy("key")
              .agg(F.bool_or("opens").alias("left"), F.bool_or("closes").alias("right")))
    compared = marked.join(ending, "key").groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("at", "key", "left", "right"))).alias("compared"))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words before and after each compared suffix, with the run that it opens or closes."""
        for batch in slices(batches):
            out = []
            for row, doc_id, text, places, compared in zip(
                    *(batch[c].to_pylist() for c in ("row", "doc_id", "text", "places", "compared")), strict=True):
                words = text.encode("utf-8", "surrogatepass").lower().split()
                hashes = _run_hashes(np.array([digest(w) for w in words], np.uint64), min_words) if len(words) >= min_words else none
                words = [w.decode("utf-8", "replace") for w in words]
                at = np.array([p["at"] for p in places])
                runs = [(int(r[0]), int(r[-1])) for r in np.split(at, np.flatnonzero(np.diff(at) > window) + 1)]
                opened, closed = {a: b for a, b in runs}, {b: a for a, b in runs}
                for p in compared:
                    start, end = p["at"], p["at"] + prefix
                    if p["left"]:
                        last = opened.get(start, -1)
                        whole = hashes[max(0, start - window):max(0, last + prefix + 2 * window - min_words + 1)]
                        out.append((0, p["key"], " ".join(words[max(0, start - window):start][::-1]), row, doc_id,
                                    start if last >= 0 else -1, last + prefix, whole.tobytes() if last >= 0 else None))
                    if p["right"]:
                        out.append((1, p["key"], " ".join(words[end:end + window]), row, doc_id,
                                    closed.get(start, -1), end, None))
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(
                zip(*out, strict=True) if out else [()] * 8, types, strict=True)], names=names)

    digest, none = xxhash.xxh64_intdigest, np.zeros(0, np.uint64)
    names = ["side", "key", "around", "row", "doc_id", "start", "end", "hashes"]
    types = [pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    ddl = "side int, key bigint, around string, row bigint, doc_id bigint, start int, end int, hashes binary"
    runs = numbered.join(places.join(compared, "row"), "row").select("row", "doc_id", "text", "places", "compared").mapInArrow(ends, ddl)
    order = ["side", "key", "around", "row", "start"]
    count = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = cut_lineage(runs.repartitionByRange(count, *order).sortWithinPartitions(*order))
    # The first and last suffix of each partition, for its neighbours: two rows a partition.
    edge = F.struct("side", "key", "around")
    edges = sorted(tuple(r) for r in ordered.groupBy(F.spark_partition_id().alias("part")).agg(
        F.min(edge).alias("first"), F.max(edge).alias("last")).collect())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before = next((tuple(last) for p, _, last in reversed(edges) if p < part), None)
        after = next((tuple(first) for p, first, _ in edges if p > part), None)
        waiting = None
        for batch in batches:
            out = []
            for row in zip(*(batch[n].to_pylist() for n in names), strict=True):
                if waiting:
                    out.append(extended(waiting, before, row))
                    before = waiting
                waiting = row
            yield result(out)
        if waiting:
            yield result([extended(waiting, before, after)])

    def extended(row: tuple, *neighbours: tuple | None) -> tuple:
        near = [_common_words(row[2], n[2]) for n in neighbours if n and n[:2] == row[:2]]
        return *row[3:], max(near, default=0) if row[0] == 0 else 0, max(near, default=0) if row[0] == 1 else 0

    def result(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [*types[3:], pa.int32(), pa.int32()]
        return pa.record_batch([pa.array(list(c), t) for c, t in zip(
            zip(*rows, strict=True) if rows else [()] * 7, kinds, strict=True)],
            names=[*names[3:], "left", "right"])

    passages = cut_lineage(
        ordered.mapInArrow(compare, "row bigint, doc_id bigint, start int, end int, hashes binary, left int, right int")
        .filter("start >= 0").groupBy("row", "doc_id", "start", "end")
        .agg(F.max("left").alias("left"), F.max("right").alias("right"), F.max("hashes").alias("hashes"))
        .select("row", "doc_id", "start", (F.col("start") - F.col("left")).alias("first_word"),
                (F.col("end") + F.col("right") - F.col("start") + F.col("left")).alias("words"), "hashes")
        .filter(F.col("words") >= min_words))

    def least_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hash of every run of ``min_words`` words in each passage."""
        for batch in batches:
            rows, starts, hashes = [], [], []
            for row, start, first, size, data in zip(
                    *(batch[c].to_pylist() for c in ("row", "start", "first_word", "words", "hashes")), strict=True):
                at = first - max(0, start - window)
                own = np.frombuffer(data, np.int64)[at:at + size - min_words + 1]
                hashes.append(own)
                rows.append(np.full(len(own), row))
                starts.append(np.full(len(own), start, np.int32))
            if rows:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in (rows, starts, hashes)], names=["row", "start", "hash"])

    held = passages.mapInArrow(least_runs, "row bigint, start int, hash bigint")
    same = Window.partitionBy("hash")  # one shuffle of all runs, where a join with the shared ones would take two
    real = held.select("row", "start", (F.min("row").over(same) < F.max("row").over(same)).alias("shared")).filter(
        "shared").select("row", "start").distinct()
    return passages.join(real, ["row", "start"], "left_semi").select("doc_id", "first_word", "words")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that two or more documents share."""
    return repeated_passages(read_table(spark, folder, "documents"))
