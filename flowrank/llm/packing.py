"""Packing documents into training sequences by order-preserving dynamic programming.

The token stream of each input partition is cut into windows of at most
``length`` tokens. Cuts may fall between documents (free), after sentences or,
where sentences are long, between words (both at a penalty); the cuts chosen
minimise padding plus penalties. With ``g[i] = cost[i] + position[i]`` the best
start of a window ending at ``j`` is the smallest ``g`` within ``length`` tokens
before it, which a monotone queue yields in constant time.

Partitions are packed on their own, so no text is shuffled and a lost task can
be repeated; the input should therefore come from a table or a checkpoint.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.arrow import id_and_text, read_table, slices, word_lists

END_ID = 1
SENTENCE_CUT = 8.0   # cost of cutting a document after a sentence, in padding tokens
WORD_CUT = 32.0      # cost of cutting it between two words
WORD_GAP = 128       # word cuts are offered where no other cut is this near

PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("token_ids", pa.binary())])
PIECE_DDL = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
             "offset bigint, token_ids binary")

_STOPS = pa.array([".", "!", "?"])
# Words of these letters are one token group whatever surrounds them.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
SLICE_BYTES = 4 << 20  # text that is tokenized at once
_KEPT_WORDS = 250_000  # when there are more, those not used since the last time go


class WordTokenizer:
    """Token ids of texts, computed once for each distinct word.

    The vocabulary ignores white space and never joins tokens across it, so a
    text's ids are those of its words. Plain words skip the text normaliser.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Lowercase()
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.full.get_vocab_size(), bool)
        for token, i in self.full.get_vocab().items():
            self.ends_word[i] = token.endswith("</w>")
        self.marks = {m: self._encode(m) for m in ".,"}
        self.marks[""] = b""
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > _KEPT_WORDS:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        stems: dict[str, bytes] = {}
        split, others = {}, []
        for w in [w for w in words if w not in known]:
            if w in older:  # words in use stay when the oldest go
                known[w] = older[w]
            elif match := _PLAIN.fullmatch(w):
                split[w] = match.groups()
                stems[match[1]] = b""
            else:
                others.append(w)
        for w, ids in zip(others, self.full.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[w] = np.array(ids.ids, "<u4").tobytes()
        if stems:
            ids = np.array(self.plain.encode(" ".join(stems), add_special_tokens=False).ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            data, start = ids.tobytes(), 0
            for stem, end in zip(stems, ends, strict=True):
                stems[stem] = data[4 * start:4 * end]
                start = end
            for w, (stem, mark) in split.items():
                known[w] = stems[stem] + self.marks[mark]
        return list(map(known.__getitem__, words))


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process for the file at ``path``."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indices into ``positions`` at which to cut, first 0 and last the start of an open window.

    ``positions`` are the allowed cuts in token order, from 0, no two more than
    ``length`` apart. The last window is left open: what follows it may fill it.
    """
    ends, costs = positions.tolist(), penalties.tolist()
    last = ends[-1]
    before = [0] * len(ends)
    best = float("inf")
    open_at = 0
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, 0)])
    if last <= length:
        best = 0.0
    for j in range(1, len(ends)):
        end = ends[j]
        while queue[0][1] < end - length:
            queue.popleft()
        start = queue[0]
        before[j] = start[2]
        cost = start[0] + length - end + costs[j]  # padding of the window that ends here, and of those before
        if last - end <= length and cost < best:
            best, open_at = cost, j
        key = cost + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, end, j))
    cuts = [open_at]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


def _powers(n: int) -> list[int]:
    """Powers of two that sum to ``n``, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


class _Packer:
    """Cuts one partition's token stream into sequences, slice by slice."""

    def __init__(self, path: str, length: int, first_sequence: int):
        self.tokenizer, self.length, self.sequence = tokenizer(path), length, first_sequence
        self.ids = np.zeros(0, "<u4")       # tokens that are not in a sequence yet
        self.docs: list[tuple] = []         # (doc_id, all its tokens, where it starts in self.ids)
        self.cuts = (np.zeros(0, np.int64), np.zeros(0))

    def add(self, batch: pa.RecordBatch) -> pa.RecordBatch | None:
        words, firsts = word_lists(batch["text"])
        names = words.dictionary.to_pylist()
        encoded = self.tokenizer.words(names)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        stops = pc.is_in(pc.utf8_slice_codeunits(words.dictionary, -1), _STOPS).to_numpy(zero_copy_only=False)
        table, starts = np.frombuffer(b"".join(encoded), "<u4"), np.cumsum(sizes) - sizes
        at = words.indices.to_numpy()

        # One end token follows each document: insert it as a word of its own.
        n_docs = batch.num_rows
        ends = firsts[1:]
        table, starts = np.append(table, np.uint32(END_ID)), np.append(starts, len(table))
        sizes, stops = np.append(sizes, 1), np.append(stops, False)
        at = np.insert(at, ends, len(names))
        doc_last = ends + np.arange(n_docs)
        size = sizes[at]
        word_end = np.cumsum(size)
        ids = table[np.repeat(starts[at] - (word_end - size), size) + np.arange(word_end[-1])]
        doc_end = word_end[doc_last]

        base = len(self.ids)
        total = np.diff(doc_end, prepend=0)
        self.docs += zip(batch["doc_id"].to_pylist(), total.tolist(), (doc_end - total + base).tolist(), strict=True)
        penalty = np.where(stops[at], SENTENCE_CUT, np.inf)
        penalty[doc_last] = 0.0
        wide = np.flatnonzero(np.diff(word_end // WORD_GAP, prepend=0))
        penalty[wide] = np.minimum(penalty[wide], WORD_CUT)
        keep = np.isfinite(penalty) & (size > 0)
        self.ids = np.concatenate([self.ids, ids])
        self.cuts = (np.concatenate([self.cuts[0], word_end[keep] + base]),
                     np.concatenate([self.cuts[1], penalty[keep]]))
        return self._flush(False) if len(self.ids) > 8 * self.length else None

    def finish(self) -> pa.RecordBatch | None:
        return self._flush(True) if len(self.ids) else None

    def _flush(self, last: bool) -> pa.RecordBatch:
        positions, penalties = np.concatenate([[0], self.cuts[0]]), np.concatenate([[0.0], self.cuts[1]])
        gaps = np.diff(positions)
        if gaps.max() > self.length:  # a word of more tokens than a sequence: cut it anywhere
            extra = np.concatenate([np.arange(positions[i] + self.length, positions[i + 1], self.length)
                                    for i in np.flatnonzero(gaps > self.length)])
            positions = np.concatenate([positions, extra])
            order = np.argsort(positions, kind="stable")
            positions = positions[order]
            penalties = np.concatenate([penalties, np.full(len(extra), WORD_CUT)])[order]
        bounds = positions[choose_cuts(positions, penalties, self.length)].tolist()
        if last:  # the open window ends here: sequences of a power of two need no padding
            for n in _powers(len(self.ids) - bounds[-1]):
                bounds.append(bounds[-1] + n)
        rows = self._pieces(np.array(bounds))
        done = bounds[-1]
        self.ids = self.ids[done:].copy()
        self.docs = [(d, n, s - done) for d, n, s in self.docs if s + n > done]
        keep = self.cuts[0] > done
        self.cuts = (self.cuts[0][keep] - done, self.cuts[1][keep])
        return rows

    def _pieces(self, bounds: np.ndarray) -> pa.RecordBatch:
        """One row for each part of a document in each window between ``bounds``."""
        starts = np.array([s for _, _, s in self.docs], np.int64)
        totals = np.array([n for _, n, _ in self.docs], np.int64)
        done = bounds[-1]
        edges = np.unique(np.concatenate([bounds, np.clip(starts, 0, done)]))
        first, length = edges[:-1], np.diff(edges)
        doc = np.searchsorted(starts, first, side="right") - 1
        window = np.searchsorted(bounds, first, side="right") - 1
        data = self.ids[:done].tobytes()
        ids = [self.docs[d][0] for d in doc.tolist()]
        rows = pa.record_batch([
            pa.array(ids, pa.int64()), pa.array(first - starts[doc]), pa.array(length), pa.array(totals[doc]),
            pa.array(self.sequence + window), pa.array(first - bounds[window]),
            pa.array([data[4 * a:4 * b] for a, b in zip(first.tolist(), edges[1:].tolist(), strict=True)], pa.binary()),
        ], schema=PIECE_SCHEMA)
        self.sequence += len(bounds) - 1
        return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048) -> DataFrame:
    """Pack all documents, in their order, into sequences of at most ``length`` tokens.

    Each document is its token ids and one end id (1). The result has one row
    per piece of a document in a sequence: ``doc_id``, ``start`` (its ids before
    the piece), ``length``, ``doc_tokens`` (all its ids), ``sequence_id``,
    ``offset`` in the sequence and ``token_ids`` (little-endian unsigned 32-bit).

    Null and empty texts are a document of the end id alone; null ids stay null;
    repeated rows are packed as often as they occur; an empty table gives no
    rows; other columns are ignored. A partition's last sequences have lengths
    that are powers of two, so they need no padding.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(tokenizer_path, length, TaskContext.get().partitionId() << 40)
        for batch in slices(batches, limit=SLICE_BYTES):
            if (rows := packer.add(batch)) is not None:
                yield rows
        if (rows := packer.finish()) is not None:
            yield rows

    return id_and_text(docs).mapInArrow(pack, PIECE_DDL)


def word_tokenizer_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in 2,048-token sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), word_tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
