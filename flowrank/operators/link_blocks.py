"""Centrality over many rounds, with little sent between tasks in each.

Pages are dealt into blocks, each with the links its pages make. What two
blocks must tell each other in a round never changes, so it is worked out once:
for every link either the score of the page it points to is sent, once for all
its readers in the other block, or the sum over all pages there that one reader
needs, whichever takes fewer numbers. A round then shuffles bare numbers in a
fixed order, without ids. Blocks and scores stay where they are. A page with very
many links, made or received, has them spread over all pairs of blocks.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.session import new_job_dir, shared_dir

#: Links of one block, some 300 MB in a task; smaller graphs have a block for each core, but not for fewer links than these.
LINKS_PER_BLOCK = 16_000_000
LEAST_LINKS_PER_BLOCK = 50_000
#: Rounds between two checkpoints of the scores.
ROUNDS_PER_CHECKPOINT = 10
ROWS_PER_BATCH = 100_000
#: A page that has a score keeps one, however small it gets beside the others.
SMALLEST = 5e-324

PIECE = "block int, other int, role string, pages binary, slots binary"


def _own(block: int) -> int:
    return block


def _piece(block: int, other: int, role: str, pages: np.ndarray, slots: np.ndarray) -> dict:
    return {"block": block, "other": other, "role": role,
            "pages": pages.astype(np.int64).tobytes(), "slots": slots.astype(np.int32).tobytes()}


def _as_table(pieces: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(pieces, pa.schema([("block", pa.int32()), ("other", pa.int32()), ("role", pa.string()),
                                                   ("pages", pa.binary()), ("slots", pa.binary())]))


def plan_exchange(src: np.ndarray, dst: np.ndarray) -> tuple[tuple, tuple]:
    """What to send for the links ``src -> dst`` between two blocks: (pages, slots) to send, and to receive.

    Number ``k`` of a message is the sum of the scores of the pages sent in slot
    ``k``. It is added to every page that receives slot ``k``.
    """
    readers, reader = np.unique(src, return_inverse=True)
    pages, page = np.unique(dst, return_inverse=True)
    summed = np.bincount(reader)[reader] > np.bincount(page)[page]
    sums, sum_slot = np.unique(reader[summed], return_inverse=True)
    singles, single_slot = np.unique(page[~summed], return_inverse=True)
    sent = (np.concatenate([dst[summed], pages[singles]]),
            np.concatenate([sum_slot, len(sums) + np.arange(len(singles))]))
    received = (np.concatenate([readers[sums], src[~summed]]),
                np.concatenate([np.arange(len(sums)), len(sums) + single_slot]))
    return sent, received


def _plan_pair(key: tuple, links: pa.Table) -> pa.Table:
    reader, read = (k.as_py() for k in key)
    sent, received = plan_exchange(links["src"].to_numpy(), links["dst"].to_numpy())
    return _as_table([_piece(read, reader, "send", *sent), _piece(reader, read, "receive", *received)])


def _nodes_of_block(key: tuple, nodes: pa.Table) -> pa.Table:
    block = key[0].as_py()
    return _as_table([_piece(block, block, "node", nodes["id"].to_numpy(), np.empty(0))])


def _build_block(block: int, pieces: Iterator[tuple]) -> Iterator[tuple]:
    """The block's pages in order of id, which of them are nodes, and its exchanges by position of the page."""
    parts = [(role, other, np.frombuffer(pages, np.int64), np.frombuffer(slots, np.int32))
             for _, (other, role, pages, slots) in pieces]
    # Only nodes and pages with links ever have a score.
    ids = [np.unique(pages) for role, _, pages, _ in parts if role != "send"]
    ids = np.unique(np.concatenate(ids)) if ids else np.empty(0, np.int64)
    built = {"ids": ids, "node": np.zeros(len(ids), bool), "send": [], "receive": {}}
    for role, other, pages, slots in parts:
        place = np.searchsorted(ids, pages)
        if role == "node":
            built["node"][place] = True
        elif role == "receive":
            built["receive"][other] = place.astype(np.int32), slots
        else:
            known = np.append(ids, -1)[place] == pages
            built["send"].append((other, place[known].astype(np.int32), slots[known], int(slots.max()) + 1))
    yield block, built


def _scaled(y: np.ndarray, norm: float) -> np.ndarray:
    return np.where(y > 0, np.maximum(y / norm, SMALLEST), 0.0)


def _send(norm: float):
    """Messages ``(block, (from, numbers))`` of a block, given the block and its scores."""
    def run(block_and_scores: Iterator[tuple]) -> Iterator[tuple]:
        (block, built), (_, (_, y)) = block_and_scores
        x = _scaled(y, norm)
        for other, pages, slots, size in built["send"]:
            yield other, (block, np.bincount(slots, x[pages], size))
    return run


def _receive(norm: float):
    """The scores before and after a round, given a block, its scores and its messages."""
    def run(parts: Iterator[tuple]) -> Iterator[tuple]:
        block, built = next(parts)
        _, (_, y) = next(parts)
        total = np.zeros(len(y))
        # Added up in the order of the blocks, so that the result never depends on which message comes first.
        for _, (other, numbers) in sorted(parts, key=lambda message: message[1][0]):
            pages, slots = built["receive"][other]
            total += np.bincount(pages, numbers[slots], len(y))
        yield block, (_scaled(y, norm), total)
    return run


def _start(n: int):
    return lambda built: (None, np.where(built["node"], 1 / n, 0.0))


def _size(state: tuple) -> tuple[int, float]:
    y = state[1][1]
    return int(np.count_nonzero(y)), float(y @ y)


def _change(norm: float):
    return lambda state: float(np.abs(_scaled(state[1][1], norm) - state[1][0]).sum())


def _rows(norm: float):
    def run(block_and_scores: Iterator[tuple]) -> Iterator[tuple]:
        (_, built), (_, (_, y)) = block_and_scores
        scored = np.flatnonzero(y)
        ids, x = built["ids"][scored], _scaled(y[scored], norm)
        for first in range(0, len(ids), ROWS_PER_BATCH):
            part = slice(first, first + ROWS_PER_BATCH)
            yield ids[part].tobytes(), x[part].tobytes()
    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, scores in zip(batch["ids"], batch["scores"]):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(ids.as_py(), np.int64)),
                                              pa.array(np.frombuffer(scores.as_py(), np.float64))], ["id", "score"])


def _blocks(edges: DataFrame, nodes: DataFrame, count: int) -> RDD:
    """One element ``(block, contents)`` in each of ``count`` partitions."""
    def block_of(column: str):
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    exchanges = (edges.select("src", "dst", block_of("src").alias("reader"), block_of("dst").alias("read"))
                 .groupBy("reader", "read").applyInArrow(_plan_pair, PIECE))
    members = nodes.select("id", block_of("id").alias("block")).groupBy("block").applyInArrow(_nodes_of_block, PIECE)
    return (exchanges.union(members).rdd.map(lambda p: (p.block, (p.other, p.role, p.pages, p.slots)))
            .partitionBy(count, _own).mapPartitionsWithIndex(_build_block, preservesPartitioning=True))


def centrality_until_stable(edges: DataFrame, nodes: DataFrame, tolerance: float,
                            max_rounds: int) -> tuple[DataFrame, int]:
    """Normalised products ``A x`` from the uniform start over ``nodes``, until they settle.

    The rounds are those of :func:`flowrank.operators.centrality.power_iteration`:
    they stop after the first whose L1 change is below ``tolerance``. Returns the
    last vector and the number of rounds.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    nodes = nodes.select("id").distinct()
    n, links = nodes.count(), edges.count()
    cores = spark.sparkContext.defaultParallelism
    count = max(1, min(cores, links // LEAST_LINKS_PER_BLOCK), math.ceil(links / LINKS_PER_BLOCK))
    blocks = _blocks(edges, nodes, count).persist(StorageLevel.MEMORY_AND_DISK)
    state = blocks.mapValues(_start(max(n, 1)))
    norm, done = 1.0, 0
    while done < max_rounds:
        done += 1
        before = state
        messages = blocks.union(before).mapPartitions(_send(norm)).partitionBy(count, _own)
        state = (blocks.union(before).union(messages).mapPartitions(_receive(norm), preservesPartitioning=True)
                 .persist(StorageLevel.MEMORY_AND_DISK))
        if done % ROUNDS_PER_CHECKPOINT == 0:
            state.checkpoint()
        sizes = state.map(_size).collect()
        before.unpersist()
        norm = math.sqrt(math.fsum(squares for _, squares in sizes)) or 1.0
        if not any(rows for rows, _ in sizes) or math.fsum(state.map(_change(norm)).collect()) < tolerance:
            break
    path = f"{new_job_dir(spark, 'centrality_until_stable')}/scores"
    packed = spark.createDataFrame(blocks.union(state).mapPartitions(_rows(norm)), "ids binary, scores binary")
    packed.mapInArrow(_unpacked, "id bigint, score double").write.parquet(path)
    state.unpersist()
    blocks.unpersist()
    return spark.read.parquet(path), done
