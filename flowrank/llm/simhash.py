"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

A fingerprint has 64 bits; a bit is set if it is set in over half of the
document's shingle hashes. Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.

To join on many machines, the 64 bits are cut into one block more than the
allowed differences. Two near fingerprints then agree in at least one whole
block, so each fingerprint is sent to one group per block. Within a group the
sorted fingerprints are a binary trie: node pairs are traversed together from
the root, differing bits add up, and pairs over the budget are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.arrow import id_and_text, read_table, slices
from flowrank.operators.components import connected_components
from flowrank.session import cut_lineage

SEED = 42
GROUP_ROWS = 4096     # fingerprints of one block value that one task joins at once
_FRONT = 1 << 19      # node pairs handled at once
_LEAF = 8             # node pairs of so few combinations are compared directly


def _shingle_hashes(words: list[bytes], size: int) -> list[int]:
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return [digest(b" ".join(words), SEED)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-size]]).tolist()
    return [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist(), strict=True)]


def simhash_texts(texts: list[str], size: int) -> np.ndarray:
    """The fingerprint of each text as a signed 64-bit number (0 for a text without words)."""
    out = np.zeros(len(texts), ">u8")
    for i, text in enumerate(texts):
        # Bytes are split at ASCII white space only and lower() changes A-Z only.
        hashes = _shingle_hashes(text.encode("utf-8", "surrogatepass").lower().split(), size)
        if hashes:
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
            out[i:i + 1] = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view(">u8")
    return out.astype("<u8").view(np.int64)


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint bigint), one per document."""
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch["doc_id"], pa.array(simhash_texts(batch["text"].to_pylist(), shingle_words))],
                                  names=["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(fingerprints, "doc_id bigint, fingerprint bigint")


def trie_links(values: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values of a group which differ in at most ``distance`` bits.

    ``values`` are unsigned, distinct in a group, sorted by group and value.
    The links found are reduced to one from each value to the first of its
    connected set, so there are fewer links than values.
    """
    n = len(values)
    root = np.arange(n)
    edges = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)) if n else np.zeros(0, np.int64)
    ends = np.append(edges[1:], n)
    many = ends - edges > 1
    a, b = edges[many], ends[many]
    ones = {}  # by level: how many of the values before an index have that bit set
    stack = [(0, a, b, a, b, np.zeros(len(a), np.int8))]
    while stack:
        level, a0, a1, b0, b1, errors = stack.pop()
        if len(a0) > _FRONT:
            half = len(a0) // 2
            stack += [(level, *(x[:half] for x in (a0, a1, b0, b1, errors))),
                      (level, *(x[half:] for x in (a0, a1, b0, b1, errors)))]
            continue
        small = ((a1 - a0) * (b1 - b0) <= _LEAF) | (level == 64)
        if small.any():
            root = _join_leaves(values, root, a0[small], a1[small], b0[small], b1[small], distance)
            a0, a1, b0, b1, errors = (x[~small] for x in (a0, a1, b0, b1, errors))
        if not len(a0):
            continue
        if level not in ones:
            ones[level] = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - level)) & np.uint64(1))]).astype(np.int64)
        count = ones[level]
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])  # the first value with the bit set
        same = a0 == b0
        pairs = [(a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, errors + 1)]
        pairs.append(tuple(x[~same] for x in (am, a1, b0, bm, errors + 1)))
        a0, a1, b0, b1, errors = (np.concatenate(x) for x in zip(*pairs, strict=True))
        keep = (a1 > a0) & (b1 > b0) & (errors <= distance) & ~((a0 == b0) & (a1 - a0 == 1))
        stack.append((level + 1, *(x[keep] for x in (a0, a1, b0, b1, errors))))
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def _join_leaves(values, root, a0, a1, b0, b1, distance):
    """Compare all combinations of small node pairs and merge the sets of near values."""
    width = b1 - b0
    sizes = (a1 - a0) * width
    pair = np.repeat(np.arange(len(a0)), sizes)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left, right = a0[pair] + k // width[pair], b0[pair] + k % width[pair]
    near = (left != right) & (np.bitwise_count(values[left] ^ values[right]) <= distance)
    left, right = left[near], right[near]
    while True:
        x, y = root[left], root[right]
        apart = x != y
        if not apart.any():
            return root
        left, right, x, y = left[apart], right[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def near_fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has distinct (id, fingerprint) rows. Not every near pair is
    listed, but all ids joined by near pairs are connected by the links.
    """
    blocks = distance + 1
    width = -(-64 // blocks)
    keyed = prints.select("id", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned(F.shiftleft("fingerprint", i * width), 64 - min(width, 64 - i * width)).alias("key"))
        for i in range(blocks)])).alias("at")).select("id", "fingerprint", "at.*")
    # A block value shared by very many fingerprints is cut into parts, and every two parts are joined on their own.
    crowded = (keyed.groupBy("block", "key").agg(F.count(F.lit(1)).alias("rows"))
               .filter(F.col("rows") > GROUP_ROWS)
               .select("block", "key", F.ceil(F.col("rows") / (GROUP_ROWS // 2)).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (keyed.join(crowded, ["block", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .filter((F.col("parts") == 1) | (F.col("own") != F.col("other")))
             .select("id", "fingerprint", F.xxhash64("block", "key", F.least("own", "other"),
                                                     F.greatest("own", "other")).alias("group")))
    unsigned = F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63)))  # so that signed order is the order of the bits

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] | None = None
        for batch in batches:
            rows = [batch[c].to_numpy() for c in ("id", "fingerprint", "group")]
            rows = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows, strict=True)]
            full = int(np.searchsorted(rows[2], rows[2][-1])) if len(rows[2]) else 0
            rest = [x[full:] for x in rows]
            yield links([x[:full] for x in rows])
        if rest is not None:
            yield links(rest)

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        ids, prints, groups = rows
        a, b = trie_links(prints.view(np.uint64), groups, distance)
        return pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return (dealt.repartition("group").sortWithinPartitions("group", unsigned)
            .mapInArrow(join, "a bigint, b bigint"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one per document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints of at most ``distance`` differing bits, the document's own
    included. Words are separated by ASCII white space and only A-Z are
    lower-cased. A text of fewer words than a shingle is one shingle; null and
    empty texts have fingerprint 0 and link like others. Rows with a null id
    are left out; repeated rows stay; other columns are ignored.
    """
    prints = cut_lineage(simhash_fingerprints(docs, shingle_words).filter("doc_id is not null"))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected_components(near_fingerprint_links(distinct, distance))
    classes = (distinct.join(groups, distinct["id"] == groups["node"], "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
