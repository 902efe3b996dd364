"""Scoring texts with a byte-level PPM model and with word frequencies.

Prediction by partial matching keeps a trie of byte contexts. A byte is coded in
the longest context that has seen it; every step to a shorter context costs an
escape, estimated from the number of different bytes the context has seen, and
the bytes of the longer contexts are excluded from the shorter ones.

A context has up to six bytes. A byte and the six before it form a string of
seven, and the trie is a table of all such strings, which grows with the corpus.
The probability of each string's last byte is computed once, next to the
strings that share the three bytes before it. Tasks hold the most frequent
strings; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.arrow import id_and_text, read_table, slices, word_lists
from flowrank.session import cut_lineage, new_job_dir

END = 0                       # the byte that ends each text and pads the contexts at its start
ORDER = 6                     # bytes of the longest context; with the next byte they fit a 64-bit number
NEAR = 3                      # strings that agree in so many bytes before the last are scored together
#: So many of the most frequent strings are copied to every task at most.
MOST_COPIED = 2 ** 21
SLICE_BYTES = 2 << 20         # text whose strings a task looks up at once
SCORED_ROWS = 1 << 20         # strings that a task scores at once, besides those of its last context
END_KEY = 1                   # stands for the end token among word hashes
#: Words with at least this share of all tokens are copied to every task: at most 2**22 of them.
COMMON_SHARE = 2.0 ** -22


def _word_keys(words: pa.Array) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in words.cast(pa.binary()).to_pylist()], np.uint64).view(np.int64)


def _bytes_with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes, each followed by ``ORDER`` end bytes, and where each text starts."""
    texts = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(bytes(ORDER) + b"".join(t + bytes(ORDER) for t in texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + ORDER
    return data, np.cumsum(sizes) - sizes


def _strings(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Each byte and end with the ``ORDER`` bytes before it, as a number, and each text's first one.

    The second array has one entry more than there are texts.
    """
    data, starts = _bytes_with_ends(texts)
    size = len(data) - ORDER
    strings = np.zeros(size, np.int64)
    for k in range(ORDER + 1):
        strings <<= 8
        strings |= data[k:k + size]
    ends = np.append(starts[1:], size)
    coded = np.ones(size, bool)
    for k in range(1, ORDER):  # of the end bytes after a text, only the first is coded
        coded[ends - k] = False
    return pa.array(strings[coded]).dictionary_encode(), np.append(0, np.cumsum(ends - starts - ORDER + 1))


def count_tokens(docs: DataFrame) -> DataFrame:
    """Rows (key, n): how often each word, by its hash, and the end token occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = pc.ascii_lower(batch["text"])
            words, _ = word_lists(text)
            keys = np.append(_word_keys(words.dictionary), END_KEY)
            times = np.append(np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)), batch.num_rows)
            yield pa.record_batch([pa.array(keys), pa.array(times)], names=["key", "n"])

    return id_and_text(docs).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def count_strings(docs: DataFrame, training: Column) -> DataFrame:
    """Rows (string, n, seen): how often each string occurs in rows where ``training`` holds, and in all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 * SLICE_BYTES):
            for learnt in (True, False):
                text = batch["text"].filter(pc.equal(batch["learnt"], learnt))
                if len(text):
                    strings, _ = _strings(pc.ascii_lower(text))
                    seen = np.bincount(strings.indices.to_numpy())
                    yield pa.record_batch([strings.dictionary, pa.array(seen * learnt), pa.array(seen)],
                                          names=["string", "n", "seen"])

    texts = docs.select(F.coalesce(training, F.lit(False)).alias("learnt"), F.coalesce("text", F.lit("")).alias("text"))
    return (texts.mapInArrow(count, "string bigint, n bigint, seen bigint")
            .groupBy("string").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key in the sorted ``keys``, 0 where it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _ends_of(strings: np.ndarray, times: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct last ``size`` bytes of the strings that occur, sorted, and how often each occurs."""
    ends = strings[times > 0] & ((1 << 8 * size) - 1)
    order = np.argsort(ends)
    ends = ends[order]
    first = np.flatnonzero(np.diff(ends, prepend=-1))
    return ends[first], np.add.reduceat(times[times > 0][order], first) if len(first) else np.zeros(0, np.int64)


def string_scores(strings: np.ndarray, times: np.ndarray, short: np.ndarray, short_times: np.ndarray) -> np.ndarray:
    """The log10 probability of each string's last byte after the bytes before it.

    For each string, all that agree with it in the ``NEAR`` bytes before the last
    must be given too. ``short`` are all strings of ``NEAR`` bytes that occur.
    """
    out = np.zeros(len(strings))
    left = np.ones(len(strings))   # probability of having escaped so far
    open_ = np.arange(len(strings))  # strings whose last byte no context has seen so far
    longer = None
    for k in range(ORDER, -1, -1):
        keys, n = _ends_of(strings, times, k + 1) if k >= NEAR else _ends_of(short, short_times, k + 1)
        first = np.flatnonzero(np.diff(keys >> 8, prepend=-1))
        contexts = keys[first] >> 8
        total = np.add.reduceat(n, first) if len(first) else n
        kinds = np.diff(np.append(first, len(keys)))
        wanted = strings[open_] & ((1 << 8 * (k + 1)) - 1)
        all_, different = _look_up(contexts, total, wanted >> 8), _look_up(contexts, kinds, wanted >> 8)
        if longer:  # bytes that the longer context has seen are not coded here
            long_keys, long_first, long_contexts, long_kinds = longer
            again = _look_up(keys, n, long_keys & ((1 << 8 * (k + 1)) - 1))
            again = np.add.reduceat(again, long_first) if len(long_first) else again
            context = (strings[open_] & ((1 << 8 * (k + 2)) - 1)) >> 8
            all_ = all_ - _look_up(long_contexts, again, context)
            different = different - _look_up(long_contexts, long_kinds, context)
        whole = np.maximum(all_ + different, 1)
        own = _look_up(keys, n, wanted)
        hit = own > 0
        out[open_[hit]] = np.log10(left[hit] * own[hit] / whole[hit])
        left = (left * np.where(different > 0, different / whole, 1))[~hit]
        open_ = open_[~hit]
        longer = keys, first, contexts, kinds
    out[open_] = np.log10(left / max(256 - len(keys), 1))
    return out


def score_strings(counts: DataFrame) -> DataFrame:
    """Rows (string, seen, score) from those of ``count_strings``."""
    # At most 256**NEAR rows, however large the corpus is.
    short = counts.filter("n > 0").groupBy(F.col("string").bitwiseAND((1 << 8 * NEAR) - 1).alias("short")).agg(
        F.sum("n").alias("n")).toArrow()
    shared = counts.sparkSession.sparkContext.broadcast((short["short"].to_numpy(), short["n"].to_numpy()))

    def scored(rows: pa.Table) -> pa.RecordBatch:
        strings, times = rows["string"].to_numpy(), rows["n"].to_numpy()
        return pa.record_batch([pa.array(strings), pa.array(rows["seen"].to_numpy()),
                                pa.array(string_scores(strings, times, *shared.value))], names=["string", "seen", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= SCORED_ROWS:
                rows = pa.Table.from_batches(held)
                near = rows["near"].to_numpy()
                cut = int(np.searchsorted(near, near[-1]))  # more strings of the last context may follow
                if cut:
                    yield scored(rows.slice(0, cut))
                held = rows.slice(cut).combine_chunks().to_batches()
                size = 0 if not cut else len(near) - cut
        if held:
            yield scored(pa.Table.from_batches(held))

    near = F.shiftright("string", 8).bitwiseAND((1 << 8 * NEAR) - 1)
    return (counts.withColumn("near", near).repartition("near").sortWithinPartitions("near")
            .mapInArrow(score, "string bigint, seen bigint, score double"))


def _most_frequent(strings: DataFrame) -> Column:
    """Whether a string is among the most frequent ones, of which there are at most ``MOST_COPIED``."""
    level = F.floor(8 * F.log2("seen"))
    least, number = None, 0
    for row in strings.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        number += row["count"]
        if number > MOST_COPIED:
            break
        least = row.level
    return F.lit(False) if least is None else level >= least


def _find(own: np.ndarray, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``own`` keys are among the sorted ``keys``, and their values (0 for the others)."""
    known, found = np.zeros(len(own), bool), np.zeros(len(own), values.dtype)
    if len(keys):
        order = np.argsort(own)  # neighbours in ``keys`` are then looked up one after the other
        wanted = own[order]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        hit = keys[at] == wanted
        known[order], found[order] = hit, np.where(hit, values[at], 0)
    return known, found


def _missing(own: np.ndarray, known: np.ndarray, index: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """For each text, its keys that are not known and how often it has them."""
    rare = np.flatnonzero(~known[index])
    doc = np.searchsorted(firsts, rare, side="right") - 1
    pairs, many = np.unique(doc * len(own) + index[rare], return_counts=True)
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(pairs, np.arange(len(firsts)) * len(own)).astype(np.int32)),
        pa.StructArray.from_arrays([pa.array(own[pairs % max(len(own), 1)]), pa.array(many.astype(np.int32))],
                                   names=["key", "times"]))


def materialised(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back."""
    path = new_job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text with models learnt from the rows where ``training`` holds.

    Rows (doc_id, n_tokens, n_known, train_tokens, base_score, score). Tokens are
    the words between ASCII white space with A-Z lower-cased, and one end per
    text. ``base_score`` is the log10 probability of the tokens from smoothed word
    counts, ``score`` that of the text's bytes and end from the PPM model.

    Null texts count as empty, which hold the end alone. Without training rows
    all bytes and words are equally likely. Repeated rows are scored and learnt
    as often as they occur, null ids stay, and other columns are ignored.
    """
    spark = docs.sparkSession
    words = cut_lineage(count_tokens(docs.filter(training)))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = max(2, total * COMMON_SHARE)
    common = words.filter(F.col("n") >= least).toPandas().sort_values("key")
    strings = materialised(score_strings(materialised(count_strings(docs, training), "string-counts")), "string-scores")
    frequent = _most_frequent(strings)
    copied = strings.filter(frequent).select("string", F.col("score").cast("float")).toArrow()
    order = np.argsort(copied["string"].to_numpy())
    shared = spark.sparkContext.broadcast((common.key.to_numpy(np.int64), common.n.to_numpy(np.int64),
                                           copied["string"].to_numpy()[order], copied["score"].to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, strings, scores = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, limit=SLICE_BYTES):
            text = pc.ascii_lower(batch["text"])
            words, firsts = word_lists(text)
            own, index = _word_keys(words.dictionary), words.indices.to_numpy()
            known, n = _find(own, keys, times)
            add_up = lambda x, index, firsts: np.diff(np.concatenate([[0.0], np.cumsum(x[index], dtype=np.float64)])[firsts])
            parts, starts = _strings(text)
            own_parts, part = parts.dictionary.to_numpy(), parts.indices.to_numpy()
            held, value = _find(own_parts, strings, scores)
            yield pa.record_batch([
                pa.array(row + np.arange(batch.num_rows)), batch["doc_id"], pa.array(np.diff(firsts) + 1),
                pa.array(add_up(known, index, firsts).astype(np.int64)), pa.array(add_up(np.log10(n + 0.5), index, firsts)),
                pa.array(add_up(value, part, starts)), _missing(own, known, index, firsts),
                _missing(own_parts, held, part, starts)],
                names=["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare", "rare_strings"])
            row += batch.num_rows

    pairs = "array<struct<key:bigint,times:int>>"
    scored = materialised(id_and_text(docs).mapInArrow(
        score, "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, "
               f"rare {pairs}, rare_strings {pairs}"), "word-scores")
    # Words that are not common meet their counts in a join; those without a count stay at log10(0.5).
    found = scored.select("row", F.inline("rare")).join(words.filter(F.col("n") < least), "key").select(
        "row", F.col("times").alias("more"), (F.col("times") * F.log10(2 * F.col("n") + 1)).alias("gain"),
        F.lit(0.0).alias("bytes"))
    # Every string of every text has a score, so none is left out.
    others = scored.select("row", F.inline("rare_strings")).join(
        strings.filter(~frequent).select(F.col("string").alias("key"), F.col("score").alias("each")), "key").select(
        "row", F.lit(0).alias("more"), F.lit(0.0).alias("gain"), (F.col("times") * F.col("each")).alias("bytes"))
    found = found.union(others).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("more", "gain", "bytes")])
    ends = words.filter(F.col("key") == END_KEY).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    whole = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.drop("rare", "rare_strings").join(found, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("gain", F.lit(0.0)) + float(np.log10(ends + 0.5)) - F.col("n_tokens") * whole)
        .alias("base_score"), (F.col("score") + F.coalesce("bytes", F.lit(0.0))).alias("score"))


def held_out(modulus: int, remainder: int, id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the part kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % modulus == remainder, F.lit(False))


def language_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word and byte model scores of all documents, four fifths of which train the models."""
    scores = score_documents(read_table(spark, folder, "documents"), ~held_out(5, 1))
    return scores.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
