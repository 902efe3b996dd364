"""Drawing documents that resemble a target collection, by importance resampling.

Runs of words are counted in a fixed number of buckets, for all documents and
for the target texts. A bucket's gain tells how much more often the target has
it; the gains are one array, and a document's weight is the sum over its runs.
Weights plus Gumbel noise from the document's id rank all documents, and the
highest ones are a sample without repeats in proportion to the weights.

Ranking is a parallel sort by regular sampling: tasks sort runs of rows, evenly
spaced rows of every run give the splitters, the rows between two splitters meet
in one task that merges them, and the counts of the segments before give ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.arrow import id_and_text, read_table, slices, word_lists
from flowrank.session import cut_lineage

BUCKETS = 10_000
LONGEST_RUN = 3
SEED = 42
#: Rows that all runs together offer as splitters at most.
MOST_SAMPLES = 1 << 20

# Letters and digits stay, with A-Z in lower case; every other ASCII character separates words.
_WORD_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_WORD_BYTES[65:91] += 32


def _plain_words(texts: pa.StringArray) -> pa.StringArray:
    """The texts with separators as spaces and A-Z lower-cased, byte by byte."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(_WORD_BYTES[data]), offset=texts.offset)


@lru_cache(4096)
def _shift_table(length: int) -> np.ndarray:
    """What ``length`` more bytes do to a checksum, for each value of each of its four bytes."""
    zeros = bytes(length)
    base = zlib.crc32(zeros)
    bits = np.array([zlib.crc32(zeros, 1 << i) ^ base for i in range(32)], np.uint32).reshape(4, 8)
    table = np.zeros((4, 256), np.uint32)
    for i in range(8):
        table[:, np.arange(256) >> i & 1 == 1] ^= bits[:, i:i + 1]
    return table


def run_buckets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every run of one to three words, and each text's number of words.

    A run's bucket is the CRC-32 of its words, joined by spaces, modulo the
    number of buckets. The checksum of a run follows from that of the run
    without its last word, so no run is ever written out.
    """
    words, firsts = word_lists(_plain_words(texts))
    counts = np.diff(firsts)
    names = words.dictionary.cast(pa.large_binary()).to_pylist()
    if not names:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), counts
    index = words.indices.to_numpy()
    alone = np.array([zlib.crc32(w) for w in names], np.uint32)[index]
    spaced = np.array([zlib.crc32(b" " + w) for w in names], np.uint32)[index]
    lengths, length = np.unique([len(w) + 1 for w in names], return_inverse=True)
    tables = np.stack([_shift_table(n) for n in lengths.tolist()])
    length = length[index]
    text = np.repeat(np.arange(len(counts)), counts)
    sums, owners, run = [alone], [text], alone
    for size in range(1, LONGEST_RUN):  # append the word ``size`` places on
        run, follows = run[:len(index) - size], length[size:]
        longer = spaced[size:].copy()
        for part in range(4):
            longer ^= tables[follows, part, run >> np.uint32(8 * part) & np.uint32(255)]
        run = longer
        inside = text[:len(run)] == text[size:]
        sums.append(run[inside])
        owners.append(text[:len(run)][inside])
    return np.concatenate(sums).astype(np.int64) % BUCKETS, np.concatenate(owners), counts


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            held += np.bincount(run_buckets(batch["text"])[0], minlength=BUCKETS)
        used = np.flatnonzero(held)
        yield pa.record_batch([pa.array(used), pa.array(held[used])], names=["bucket", "n"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    sums = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # one row per bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(all_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in all documents, rounded down."""
    every, target = float(all_counts.sum()), float(target_counts.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (every + BUCKETS) / ((s + 1.0) * (target + BUCKETS))))
                     for s, t in zip(all_counts.tolist(), target_counts.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight), one per document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, owner, words = run_buckets(batch["text"])
            features = np.bincount(owner, minlength=batch.num_rows)
            # Sums of whole numbers far below 2**53 are exact in doubles.
            weight = np.bincount(owner, weights=shared.value[buckets], minlength=batch.num_rows).astype(np.int64)
            yield pa.record_batch([batch["doc_id"], *map(pa.array, (words, features, weight))],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    return id_and_text(docs).mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _place(splitters: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many splitters lie before each row; both are pairs of columns, splitters sorted."""
    both = np.concatenate([splitters, rows], axis=1)
    last = np.arange(both.shape[1]) >= splitters.shape[1]
    order = np.lexsort((last, both[1], both[0]))
    before = np.empty(len(order), np.int64)
    before[order] = np.cumsum(~last[order])
    return before[splitters.shape[1]:]


def rank_by_regular_sampling(rows: DataFrame, score_col: str, id_col: str, rank_col: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3, ... from the highest score down, equal scores by ascending id, null ids last.

    Both columns are bigint, and no score is null or the least bigint. Rows that
    are equal in both get ranks next to each other.
    """
    spark = rows.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = rows.columns
    order = [F.col(score_col).desc(), F.col(id_col).asc_nulls_last()]
    # The rows are written once in sorted runs, so that a lost task does not deal them out anew.
    sorted_runs = cut_lineage(rows.repartition(runs).sortWithinPartitions(*order))
    each = max(1, min(runs, MOST_SAMPLES // runs))

    def keys(batch: pa.RecordBatch) -> np.ndarray:
        ids = batch[id_col].fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        return np.stack([-batch[score_col].to_numpy(), ids])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [keys(b) for b in batches if b.num_rows]
        if held:
            run = np.concatenate(held, axis=1)
            at = np.unique(np.arange(each) * run.shape[1] // each)
            yield pa.record_batch([pa.array(run[0, at]), pa.array(run[1, at])], names=["a", "b"])

    found = sorted_runs.select(score_col, id_col).mapInArrow(sample, "a bigint, b bigint").toArrow()
    offered = np.stack([found["a"].to_numpy(), found["b"].to_numpy()])
    offered = offered[:, np.lexsort((offered[1], offered[0]))]
    splitters = offered[:, np.arange(1, runs) * offered.shape[1] // runs] if offered.shape[1] else offered
    shared = spark.sparkContext.broadcast(splitters)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("_segment", pa.array(_place(shared.value, keys(batch))))

    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    dealt = sorted_runs.mapInArrow(deal, f"{ddl}, _segment bigint")
    sizes = np.zeros(runs + 1, np.int64)
    for row in dealt.groupBy("_segment").count().collect():  # one row per segment
        sizes[row["_segment"] + 1] = row["count"]
    before = spark.sparkContext.broadcast(np.cumsum(sizes))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_segment, seen = -1, 0
        for batch in batches:
            segment = batch["_segment"].to_numpy()
            if not len(segment):
                continue
            start = np.searchsorted(segment, segment)  # where the row's segment starts in this batch
            at = np.arange(len(segment)) - start + np.where(segment == open_segment, seen, 0)
            open_segment, seen = segment[-1], at[-1] + 1
            yield pa.record_batch([*(batch[c] for c in names), pa.array(before.value[segment] + at + 1)],
                                  names=[*names, rank_col])

    return (dealt.repartition("_segment").sortWithinPartitions("_segment", *order)
            .mapInArrow(number, f"{ddl}, `{rank_col}` bigint"))


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20) -> DataFrame:
    """Rows (doc_id, n_features, weight, score, rank), one per document; ``rank`` is null for those not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred (rounded down) are drawn, those most like the texts of ``target``
    more often. The draw depends on ids and texts alone, so it is the same on
    every run.

    Null texts are empty and have weight 0. Rows with a null id share their
    noise and come last among equal scores; repeated rows are documents of their
    own; an empty target prefers rare runs; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                                      256), 1, 8), 16, 10).cast("double")
    scored = cut_lineage(weigh_documents(docs, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))))
    wanted = ["doc_id", "n_features", "weight", "score"]
    enough = scored.filter(F.col("n_words") >= least_words)
    drawn = enough.count() * percent // 100
    ranked = rank_by_regular_sampling(enough.select(*wanted), "score", "doc_id")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.filter(F.col("n_words") < least_words).select(*wanted), allowMissingColumns=True))


def resampled_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their likeness to the benchmark texts; one in twenty is drawn."""
    return resample_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
