"""Removing lines that many documents repeat, with a reversible index.

The index has two parts, both dealt into shards by the line's hash: an exact
table of how many documents hold each line, and one cuckoo filter per shard of
the lines at or above the limit. Adding documents raises counts, removing them
lowers counts again, and lines that cross the limit enter or leave the filter,
which cuckoo filters support. Cleaning a text asks the filters; the few lines
they mistake for frequent ones are looked up in the exact table beforehand and
spared, so results are exact.
"""

from __future__ import annotations

import struct
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.arrow import id_and_text, read_table, slices, unused_name
from flowrank.session import cut_lineage, new_job_dir

SLOTS = 4
#: Filters and spared lines beyond this size are not copied to every task; the texts are joined instead.
MOST_COPIED_BYTES = 64 << 20

_CLEANED = "text string, n_lines bigint, n_dropped bigint"
_CLEANED_TYPE = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def line_digests(text: str) -> list[bytes]:
    """16 bytes for each line of a text, trimmed and with A-Z in lower case; none for a blank line."""
    digest = xxhash.xxh3_128_digest
    # bytes.strip() and bytes.lower() know ASCII white space and letters only.
    return [digest(line) if (line := raw.strip()) else b""
            for raw in text.encode("utf-8", "surrogatepass").lower().split(b"\n")]


def _keys(digests: list[bytes]) -> np.ndarray:
    """Two signed 64-bit numbers for each digest."""
    return np.frombuffer(b"".join(digests), ">i8").reshape(-1, 2).astype(np.int64)


class CuckooFilter:
    """A set of 64-bit numbers that may report a few others as members and can forget members.

    Each number has a 32-bit mark that lies in one of two buckets; either bucket
    follows from the other and the mark.
    """

    def __init__(self, buckets: int, table: np.ndarray | None = None):
        self.mask = buckets - 1
        self.table = np.zeros((buckets, SLOTS), np.uint32) if table is None else table

    @classmethod
    def of(cls, numbers: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(1, int(len(numbers) / (SLOTS * 0.8))).bit_length()
        while True:
            found = cls(buckets)
            if all(found.insert(int(x)) for x in numbers):
                return found
            buckets *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        table = np.frombuffer(data, np.uint32).reshape(-1, SLOTS).copy()
        return cls(len(table), table)

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _other(self, bucket, mark):
        return (bucket ^ (mark * 0x5BD1E995 & 0xFFFFFFFF)) & self.mask

    def _place(self, number: int) -> tuple[int, int]:
        return (number >> 32) & self.mask, (number & 0xFFFFFFFF) or 1

    def insert(self, number: int) -> bool:
        """Add a member; False if the filter is too full, which leaves it unusable."""
        bucket, mark = self._place(number)
        for turn in range(500):
            for b in (bucket, self._other(bucket, mark)):
                free = np.flatnonzero(self.table[b] == 0)
                if len(free):
                    self.table[b, free[0]] = mark
                    return True
            slot = turn % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self._other(bucket, mark)
        return False

    def remove(self, number: int) -> None:
        """Forget a number that was inserted."""
        bucket, mark = self._place(number)
        for b in (bucket, self._other(bucket, mark)):
            held = np.flatnonzero(self.table[b] == mark)
            if len(held):
                self.table[b, held[0]] = 0
                return

    def contains(self, numbers: np.ndarray) -> np.ndarray:
        numbers = numbers.astype(np.uint64)
        bucket = ((numbers >> np.uint64(32)) & np.uint64(self.mask)).astype(np.int64)
        mark = np.maximum(numbers & np.uint64(0xFFFFFFFF), np.uint64(1)).astype(np.int64)
        other = self._other(bucket, mark)
        mark = mark.astype(np.uint32)[:, None]
        return (self.table[bucket] == mark).any(axis=1) | (self.table[other] == mark).any(axis=1)


def _unsigned(numbers) -> np.ndarray:
    return np.asarray(numbers, np.int64).view(np.uint64)


def document_lines(docs: DataFrame) -> DataFrame:
    """Rows (k1, k2, n): the lines of each slice of documents and how many of its documents hold them."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = Counter()
            for text in batch["text"].to_pylist():
                counts.update(set(line_digests(text)))
            del counts[b""]
            rows = _keys(list(counts))
            yield pa.record_batch([pa.array(rows[:, 0]), pa.array(rows[:, 1]),
                                   pa.array(np.fromiter(counts.values(), np.int64, len(counts)))], names=["k1", "k2", "n"])

    return id_and_text(docs).mapInArrow(keys, "k1 bigint, k2 bigint, n bigint")


class LineIndex:
    """How many documents hold each line, kept as tables in a folder that all executors share.

    Every change writes a new version beside the old one and notes it when it is
    complete, so a job that dies half-way leaves the last complete version usable.
    An index on a folder that has one goes on from there, with the number of
    shards it was made with; another ``min_documents`` than then is an error.
    """

    VERSIONS = "version bigint, name string, min_documents bigint, shards bigint"

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = 10, shards: int = 64):
        self.spark, self.folder, self.limit, self.shards = spark, folder, min_documents, shards
        self.version, self.name = 0, ""
        # Appending nothing creates the table once, so it can be read.
        spark.createDataFrame([], self.VERSIONS).write.mode("append").parquet(f"{folder}/versions")
        last = spark.read.schema(self.VERSIONS).parquet(f"{folder}/versions").orderBy(F.desc("version")).first()
        if last:
            if last.min_documents != min_documents:
                raise ValueError(f"this index is for lines of {last.min_documents} documents")
            self.version, self.name, self.shards = last.version, last.name, last.shards

    def _path(self, part: str, name: str | None = None) -> str:
        return f"{self.folder}/{part}-{name or self.name}"

    def counts(self) -> DataFrame:
        """Rows (k1, k2, docs): the exact number of documents holding each line."""
        return self.spark.read.schema("k1 bigint, k2 bigint, docs bigint").parquet(self._path("counts"))

    def filters(self) -> DataFrame:
        """Rows (shard, data): the cuckoo filters of frequent lines."""
        return self.spark.read.schema("shard int, data binary").parquet(self._path("filters"))

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of new documents."""
        self._change(document_lines(docs))

    def delete(self, docs: DataFrame) -> None:
        """Take back the lines of documents that were inserted before."""
        self._change(document_lines(docs).withColumn("n", -F.col("n")))

    def _change(self, delta: DataFrame) -> None:
        limit, name = self.limit, f"{self.version + 1}-{uuid.uuid4().hex[:12]}"
        delta = delta.select("k1", "k2", F.lit(0).cast("bigint").alias("old"), "n")
        if self.version:
            delta = delta.union(self.counts().select("k1", "k2", F.col("docs").alias("old"), F.col("docs").alias("n")))
        changed = cut_lineage(delta.groupBy("k1", "k2").agg(F.sum("old").alias("old"), F.sum("n").alias("docs")))
        changed.filter("docs > 0").select("k1", "k2", "docs").write.parquet(self._path("counts", name))
        crossing = (changed.filter((F.col("old") >= limit) != (F.col("docs") >= limit))
                    .select(F.pmod("k1", F.lit(self.shards)).cast("int").alias("shard"),
                            "k2", (F.col("docs") >= limit).alias("enters")))

        def update(key: tuple, moves: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            enters, leaves = (_unsigned(moves.k2[moves.enters == x]) for x in (True, False))
            if not len(held):
                return pd.DataFrame({"shard": [key[0]], "data": [CuckooFilter.of(enters).dump()]})
            found = CuckooFilter.load(held.data.iloc[0])
            for x in leaves:
                found.remove(int(x))
            full = not all(found.insert(int(x)) for x in enters)
            return pd.DataFrame({"shard": [key[0]], "data": [b"" if full else found.dump()]})

        held = self.filters() if self.version else self.spark.createDataFrame([], "shard int, data binary")
        filters = cut_lineage(crossing.groupBy("shard").cogroup(held.groupBy("shard"))
                              .applyInPandas(update, "shard int, data binary"))
        full = filters.filter(F.length("data") == 0).select("shard")
        rebuilt = (changed.filter(F.col("docs") >= limit)
                   .select(F.pmod("k1", F.lit(self.shards)).cast("int").alias("shard"), "k2")
                   .join(full, "shard", "left_semi").groupBy("shard")
                   .applyInPandas(lambda key, rows: pd.DataFrame(
                       {"shard": [key[0]], "data": [CuckooFilter.of(_unsigned(rows.k2)).dump()]}), "shard int, data binary"))
        filters.filter(F.length("data") > 0).union(rebuilt).write.parquet(self._path("filters", name))
        self.version, self.name = self.version + 1, name
        self.spark.createDataFrame([(self.version, name, limit, self.shards)], self.VERSIONS).write.mode("append").parquet(
            f"{self.folder}/versions")

    def _mistaken(self, tables: dict[int, bytes]) -> DataFrame:
        """Lines below the limit that the filters take for frequent ones."""
        shards, limit = self.shards, self.limit
        shared = self.spark.sparkContext.broadcast(tables)

        def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = _Filters(shared.value, shards)
            for batch in batches:
                yield batch.filter(pa.array(found.contains(batch["k1"].to_numpy(), batch["k2"].to_numpy())))

        return (self.counts().filter(F.col("docs") < limit).select("k1", "k2")
                .mapInArrow(test, "k1 bigint, k2 bigint"))

    def clean(self, docs: DataFrame, text_col: str = "text", count_cols: tuple[str, str] | None = None) -> DataFrame:
        """``docs`` with the frequent lines removed from ``text_col``.

        All documents of ``docs`` must have been inserted. ``count_cols`` names two
        further columns for the number of lines before and the number removed.
        """
        size = self.filters().agg(F.sum(F.length("data"))).first()[0] or 0
        if size > MOST_COPIED_BYTES:
            return self._clean_by_join(docs, text_col, count_cols)
        tables = {r.shard: bytes(r.data) for r in self.filters().collect()}
        mistaken = cut_lineage(self._mistaken(tables))
        if mistaken.count() * 16 > MOST_COPIED_BYTES:
            return self._clean_by_join(docs, text_col, count_cols)
        shared = self.spark.sparkContext.broadcast((tables, {struct.pack(">qq", r.k1, r.k2) for r in mistaken.collect()}))
        shards = self.shards

        @F.arrow_udf(_CLEANED)
        def keep(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables, spared = shared.value
            found = _Filters(tables, shards)
            for part in parts:
                pieces = [_without(b["text"].to_pylist(), found, spared)
                          for b in slices([pa.record_batch([part], names=["text"])])]
                yield pa.concat_arrays(pieces) if pieces else pa.array([], _CLEANED_TYPE)

        return _with_result(docs, keep(F.coalesce(F.col(text_col), F.lit(""))), text_col, count_cols)

    def _clean_by_join(self, docs: DataFrame, text_col: str, count_cols: tuple[str, str] | None) -> DataFrame:
        """The same result from a join of all lines with the exact table, for very many frequent lines."""
        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                for row, text in zip(batch["_row"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    own = line_digests(text)
                    at = np.flatnonzero([bool(d) for d in own])
                    both = _keys(own)
                    yield pa.record_batch([pa.array(np.full(len(at), row)), pa.array(at.astype(np.int32)),
                                           pa.array(both[:, 0]), pa.array(both[:, 1])], names=["_row", "_at", "k1", "k2"])

        @F.arrow_udf(_CLEANED)
        def keep(texts: pa.Array, drop: pa.Array) -> pa.Array:
            rows = []
            for text, gone in zip(texts, drop, strict=True):
                lines, gone = text.as_py().split("\n"), set(gone.as_py() or ())
                rows.append({"text": "\n".join(line for i, line in enumerate(lines) if i not in gone),
                             "n_lines": len(lines), "n_dropped": len(gone)})
            return pa.array(rows, _CLEANED_TYPE)

        whole = F.coalesce(F.col(text_col), F.lit(""))
        number, gone = unused_name(docs, "line_row"), unused_name(docs, "line_drop")
        marked = cut_lineage(docs.withColumn(number, F.monotonically_increasing_id()))
        lines = marked.select(F.col(number).alias("_row"), whole.alias("text")).mapInArrow(keys, "_row bigint, _at int, k1 bigint, k2 bigint")
        drop = (lines.join(self.counts().filter(F.col("docs") >= self.limit), ["k1", "k2"], "left_semi")
                .groupBy(F.col("_row").alias(number)).agg(F.collect_list("_at").alias(gone)))
        return _with_result(marked.join(drop, number, "left"), keep(whole, F.col(gone)), text_col, count_cols).drop(number, gone)


def _with_result(docs: DataFrame, result, text_col: str, count_cols: tuple[str, str] | None) -> DataFrame:
    cleaned = unused_name(docs, "cleaned")
    done = docs.withColumn(cleaned, result).withColumn(text_col, F.col(f"{cleaned}.text"))
    for name, field in zip(count_cols or (), ("n_lines", "n_dropped"), strict=False):
        done = done.withColumn(name, F.col(f"{cleaned}.{field}"))
    return done.drop(cleaned)


class _Filters:
    """All shards' filters, loaded once in a task."""

    def __init__(self, tables: dict[int, bytes], shards: int):
        self.shards, self.tables = shards, {k: CuckooFilter.load(v) for k, v in tables.items()}

    def contains(self, k1: np.ndarray, k2: np.ndarray) -> np.ndarray:
        out = np.zeros(len(k1), bool)
        shard = k1 % self.shards
        for s, table in self.tables.items():
            at = np.flatnonzero(shard == s)
            if len(at):
                out[at] = table.contains(_unsigned(k2[at]))
        return out


def _without(texts: list[str], filters: _Filters, spared: set[bytes]) -> pa.Array:
    """Each text without its frequent lines, and how many lines it had and lost."""
    digests = [line_digests(t) for t in texts]
    known = [d for own in digests for d in own if d]
    keys = _keys(known)
    gone = {known[i] for i in np.flatnonzero(filters.contains(keys[:, 0], keys[:, 1])).tolist()} - spared
    kept, lost = [], []
    for text, own in zip(texts, digests, strict=True):
        drop = 0 if gone.isdisjoint(own) else sum(d in gone for d in own)
        lost.append(drop)
        kept.append("\n".join(line for line, d in zip(text.split("\n"), own, strict=True) if d not in gone) if drop else text)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array([len(d) for d in digests], pa.int64()),
                                       pa.array(lost, pa.int64())], fields=list(_CLEANED_TYPE))


def drop_frequent_lines(docs: DataFrame, min_documents: int = 10, text_col: str = "text",
                        count_cols: tuple[str, str] | None = None) -> DataFrame:
    """Remove every line found in at least ``min_documents`` documents, from all of them.

    Lines are compared without ASCII white space at their ends and with A-Z in
    lower case. Blank lines always stay. A null text counts as empty and becomes
    an empty one; each row is a document of its own, repeated rows included;
    all other columns stay as they are.
    """
    index = LineIndex(docs.sparkSession, new_job_dir(docs.sparkSession, "line-index"), min_documents)
    index.insert(docs.select(F.lit(None).alias("doc_id"), F.col(text_col).alias("text")))
    return index.clean(docs, text_col, count_cols)


def frequent_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines, those dropped as frequent, and a checksum of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = drop_frequent_lines(docs, 10, count_cols=("n_lines", "n_dropped"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
