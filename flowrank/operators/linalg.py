"""Sparse vectors ``(id, score)`` and the link matrix ``A`` given by ``edges``.

``(A x)[i]`` is the sum of ``x[j]`` over the links ``i -> j``; a repeated link
counts again, and a link to an id without a score contributes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest vector copied to every task by the replicated strategy. An
# (id, score) row takes about 32 bytes in a broadcast hash table, so this bounds
# the copy at roughly 64 MB per executor.
MAX_BROADCAST_ROWS = 2_000_000


def uniform_vector(nodes: DataFrame) -> DataFrame:
    """Every node gets 1/N, N the number of distinct node ids.

    N is a scalar subquery, so nothing is collected to the driver.
    """
    ids = nodes.select("id")
    n = ids.select(F.count(F.lit(1))).scalar()
    return ids.select("id", (F.lit(1.0) / n).alias("score"))


def l2_norm(vector: DataFrame) -> DataFrame:
    """One row: the Euclidean length of the vector (NULL if it is empty)."""
    return vector.agg(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("norm"))


def l2_normalize(vector: DataFrame) -> DataFrame:
    """Scale the vector to unit length; a zero vector is returned unchanged."""
    norm = l2_norm(vector).scalar()
    scaled = F.when(norm == 0, F.col("score")).otherwise(F.col("score") / norm)
    return vector.select("id", scaled.alias("score"))


def fits_broadcast(vector: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether the vector is small enough to copy to every task (counted, not guessed)."""
    return vector.count() <= max_rows


def attach_scores(edges: DataFrame, vector: DataFrame, strategy: str = "auto",
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS, how: str = "inner") -> DataFrame:
    """Give every link the score of its target: ``src, dst, score``.

    Links to unscored ids are dropped, or keep a NULL score if ``how`` is
    ``"left"``. ``strategy``:

    * ``"broadcast"`` copies the vector to every task, after checking that it
      has at most ``max_broadcast_rows`` rows; a larger vector falls back to
      the shuffle join.
    * ``"shuffle"`` repartitions both sides on the target id (shuffled hash
      join built on the vector side); adaptive execution splits a hot target's
      partition over several tasks.
    * ``"auto"`` leaves the choice to adaptive execution, which broadcasts
      only when the measured size of the vector is below its threshold.
    """
    scores = vector.select(F.col("id").alias("dst"), "score")
    if strategy == "broadcast":
        if fits_broadcast(vector, max_broadcast_rows):
            scores = F.broadcast(scores)
        else:
            log.warning("vector exceeds %d rows; using the shuffle join", max_broadcast_rows)
            scores = scores.hint("shuffle_hash")
    elif strategy == "shuffle":
        scores = scores.hint("shuffle_hash")
    elif strategy != "auto":
        raise ValueError(f"unknown strategy {strategy!r}")
    return edges.select("src", "dst").join(scores, "dst", how).select("src", "dst", "score")


def matvec(edges: DataFrame, vector: DataFrame, strategy: str = "auto",
           keep: str = "sources") -> DataFrame:
    """The product ``A x`` as ``(id, score)``.

    ``keep="sources"``: one row per page with at least one link to a scored id.
    ``keep="endpoints"``: additionally a 0.0 row for every link target, whether
    or not anything links on from it. Partial sums are combined map-side before
    the shuffle on the id.
    """
    if keep == "sources":
        terms = attach_scores(edges, vector, strategy).select(F.col("src").alias("id"), "score")
    elif keep == "endpoints":
        # Every link gives its source a term, if it has one, and its target a zero.
        ends = F.inline(F.array(F.struct(F.col("src").alias("id"), "score"),
                                F.struct(F.col("dst").alias("id"), F.lit(0.0).alias("score"))))
        terms = attach_scores(edges, vector, strategy, how="left").select(ends).where(F.col("score").isNotNull())
    else:
        raise ValueError(f"unknown keep {keep!r}")
    return terms.groupBy("id").agg(F.sum("score").alias("score"))
