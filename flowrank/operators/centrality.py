"""Eigenvector centrality by power iteration.

Each round computes ``y = A x`` (plus ``shift * x`` when a page also counts its
own score) and ``x = y / |y|``. The edges are repartitioned on the target once
and persisted for all rounds, so a round shuffles only the vector and the
partial sums, never the edges. Links to hot targets (those with more links than
a task's fair share, so there are fewer of them than tasks) are kept apart and
joined with a broadcast of just those targets' scores, so one popular page
cannot overload a task. Every round's product is written as
Parquet to the shared checkpoint folder in one job that also measures its norm,
which keeps the plan from growing and survives lost executors; only the row
count, the norm and the change reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowrank.operators.linalg import uniform_vector
from flowrank.session import cut_lineage, new_job_dir


@dataclass
class RoundStats:
    """What one round did: ids in the new vector, norm of the product, L1 change."""
    round: int
    rows: int
    norm: float | None
    change: float | None


@dataclass
class LinkMatrix:
    """The edges of ``A`` prepared for repeated products.

    ``hot`` holds the links to hot targets and ``hot_ids`` those targets; both
    are None if there are none.
    """
    cold: DataFrame
    hot: DataFrame | None = None
    hot_ids: DataFrame | None = None

    @classmethod
    def prepare(cls, edges: DataFrame, hot_share: float | None = None) -> "LinkMatrix":
        """Split and cache the edges once for all rounds.

        A target is hot when it has more than ``hot_share`` of all links, by
        default one shuffle partition's fair share. At most ``1 / hot_share``
        targets can be hot, so a table of them is small enough to broadcast.
        """
        if hot_share is None:
            hot_share = 1 / int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        links = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
        least = links.select(F.count(F.lit(1)) * F.lit(hot_share)).scalar()
        hot_ids = cut_lineage(links.groupBy("dst").count()
                              .where(F.col("count") > F.greatest(least, F.lit(1))).select("dst"))
        if hot_ids.isEmpty():
            matrix = cls(links.repartition("dst").persist(StorageLevel.MEMORY_AND_DISK))
        else:
            few = F.broadcast(hot_ids)
            matrix = cls(links.join(few, "dst", "left_anti").repartition("dst").persist(StorageLevel.MEMORY_AND_DISK),
                         links.join(few, "dst", "left_semi").persist(StorageLevel.MEMORY_AND_DISK), hot_ids)
            matrix.hot.count()
        matrix.cold.count()
        # The split copies are materialised, so the full copy can go: the
        # cache holds each link once.
        links.unpersist()
        return matrix

    def product_terms(self, x: DataFrame) -> DataFrame:
        """The terms ``(id = i, score = x[j])`` of ``A x``, one per link ``i -> j``.

        The hash join is built on the vector, so the cached links are never sorted.
        """
        scores = x.select(F.col("id").alias("dst"), "score")
        terms = self.cold.join(scores.hint("shuffle_hash"), "dst").select(F.col("src").alias("id"), "score")
        if self.hot is not None:
            hot_scores = F.broadcast(scores.join(F.broadcast(self.hot_ids), "dst", "left_semi"))
            hot_terms = self.hot.join(hot_scores, "dst").select(F.col("src").alias("id"), "score")
            terms = terms.unionByName(hot_terms)
        return terms

    def release(self) -> None:
        self.cold.unpersist()
        if self.hot is not None:
            self.hot.unpersist()


def multiply(matrix: LinkMatrix, x: DataFrame, shift: float = 0.0) -> DataFrame:
    """``y = A x + shift * x``; rows only for ids that receive a term."""
    terms = matrix.product_terms(x)
    if shift:
        terms = terms.unionByName(x.select("id", (F.col("score") * F.lit(shift)).alias("score")))
    return terms.groupBy("id").agg(F.sum("score").alias("score"))


class RoundStore:
    """Each round's product written as Parquet under ``path``.

    Round ``r`` writes ``y_r = A x_(r-1)`` to ``<path>/round=r`` in one Spark
    job that also observes its row count and sum of squares, so the norm costs
    no extra pass; ``x_r`` is read back as ``y_r / |y_r|``. The written table
    cuts the lineage and survives lost executors. With ``durable=True`` a
    marker holding the round's figures is written after the round, and a new
    run resumes after the last marked round. Otherwise only the last ``KEPT``
    rounds stay: each takes the folder of an older one.
    """

    KEPT = 3
    MARKER_SCHEMA = "round bigint, rows bigint, norm double, change double"

    def __init__(self, spark: SparkSession, path: str, durable: bool = True):
        self.spark = spark
        self.path = path.rstrip("/")
        self.durable = durable
        if durable:
            # Appending nothing creates the marker folder once, so it can be read.
            spark.createDataFrame([], self.MARKER_SCHEMA).write.mode("append").parquet(self._marks)

    @property
    def _marks(self) -> str:
        return f"{self.path}/_committed"

    def write_product(self, r: int, y: DataFrame,
                      previous: DataFrame | None = None) -> tuple[int, float | None]:
        """Write ``y_r``; with ``previous`` (``x_(r-1)``) its scores go alongside.

        Carrying the previous vector in the same file (a full outer join on the
        id) lets :meth:`change` compare the rounds without another join.
        """
        seen = Observation(f"round_{r}")
        if previous is not None:
            y = y.join(previous.select("id", F.col("score").alias("previous")), "id", "full")
        else:
            y = y.withColumn("previous", F.lit(None).cast("double"))
        observed = y.select("id", "score", "previous").observe(
            seen, F.count("score").alias("rows"),
            F.sum(F.col("score") * F.col("score")).alias("sumsq"))
        observed.write.mode("overwrite").parquet(self._folder(r))
        figures = seen.get
        return int(figures.get("rows") or 0), figures.get("sumsq")

    def _folder(self, r: int) -> str:
        return f"{self.path}/round={r if self.durable else r % self.KEPT}"

    def _written(self, r: int) -> DataFrame:
        return self.spark.read.parquet(self._folder(r))

    def vector(self, r: int, norm: float | None) -> DataFrame:
        y = self._written(r).where(F.col("score").isNotNull()).select("id", "score")
        if not norm:
            return y
        return y.select("id", (F.col("score") / F.lit(norm)).alias("score"))

    def change(self, r: int, norm: float | None) -> float | None:
        """Sum over ids of ``|x_r - x_(r-1)|`` (absent as 0), from round ``r``'s file alone."""
        now = F.col("score") / F.lit(norm) if norm else F.col("score")
        diff = F.abs(F.coalesce(now, F.lit(0.0)) - F.coalesce(F.col("previous"), F.lit(0.0)))
        return self._written(r).agg(F.sum(diff)).first()[0]

    def commit(self, stats: RoundStats) -> None:
        if not self.durable:
            return
        marker = self.spark.createDataFrame(
            [(stats.round, stats.rows, stats.norm, stats.change)], self.MARKER_SCHEMA)
        # A rerun of a round appends the same marker again; readers take the largest round.
        marker.write.mode("append").parquet(self._marks)

    def last_round(self) -> RoundStats | None:
        if not self.durable:
            return None
        marks = self.spark.read.schema(self.MARKER_SCHEMA).parquet(self._marks)
        last = marks.orderBy(F.col("round").desc()).limit(1).collect()
        if not last:
            return None
        row = last[0]
        return RoundStats(int(row["round"]), int(row["rows"]), row["norm"], row["change"])


class StopAfterRound(Exception):
    """Raised to stop a run after a given round (the saved rounds remain)."""


def power_iteration(edges: DataFrame, start: DataFrame, rounds: int, shift: float = 0.0,
                    tolerance: float | None = None, store: RoundStore | None = None,
                    on_round: Callable[[RoundStats], None] | None = None,
                    track_change: bool = False, stop_after: int | None = None,
                    hot_share: float | None = None) -> tuple[DataFrame, int]:
    """Run up to ``rounds`` normalised products from ``start``.

    Returns the final vector and the number of the last round run. A vector
    that becomes empty stays empty; a zero norm leaves the product unscaled.
    With ``tolerance`` the run stops after the first round whose L1 change is
    below it. Rounds are written to ``store`` (a fresh folder under the shared
    checkpoint folder by default); a durable store lets a rerun resume after
    the last completed round.
    """
    spark = edges.sparkSession
    if store is None:
        store = RoundStore(spark, new_job_dir(spark, "power_iteration"), durable=False)
    x = start.select("id", "score")
    first = 1
    resumed = store.last_round()
    if resumed is not None:
        first = min(resumed.round, rounds) + 1
        x = store.vector(resumed.round, resumed.norm)
        converged = tolerance is not None and resumed.change is not None and resumed.change < tolerance
        if resumed.rows == 0 or converged:
            return x, resumed.round
    done = first - 1
    need_change = track_change or tolerance is not None
    matrix = LinkMatrix.prepare(edges, hot_share) if first <= rounds else None
    try:
        for r in range(first, rounds + 1):
            count, sumsq = store.write_product(r, multiply(matrix, x, shift),
                                               x if need_change else None)
            norm = math.sqrt(sumsq) if count else None
            new_x = store.vector(r, norm)
            change = store.change(r, norm) if (need_change and count) else None
            stats = RoundStats(r, count, norm, change)
            store.commit(stats)
            x, done = new_x, r
            if on_round:
                on_round(stats)
            if stop_after is not None and r >= stop_after and r < rounds:
                raise StopAfterRound(r)
            if count == 0:
                # Once empty, every later product is empty too.
                if on_round and tolerance is None:
                    for later in range(r + 1, rounds + 1):
                        on_round(RoundStats(later, 0, None, None))
                break
            if tolerance is not None and change is not None and change < tolerance:
                break
    finally:
        if matrix is not None:
            matrix.release()
    return x, done


def from_nodes(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Keep only links whose source is a node.

    When every score belongs to a node, links to other ids never find one, so
    the targets need no check of their own.
    """
    return edges.join(node_ids.select(F.col("id").alias("src")), "src", "left_semi").select("src", "dst")


def eigenvector_centrality(edges: DataFrame, nodes: DataFrame, iterations: int = 9,
                           shift: float = 0.0, **kwargs) -> DataFrame:
    """Centrality from the uniform start 1/N over ``nodes``.

    With ``shift == 0`` a page's score is the sum of the scores of the pages it
    links to, and pages without links drop out. With ``shift > 0`` a page also
    counts ``shift`` times its own score, only links between nodes are used,
    and every node keeps a row. Other keyword arguments go to
    :func:`power_iteration`.
    """
    if shift:
        edges = from_nodes(edges, nodes)
    x, _ = power_iteration(edges, uniform_vector(nodes), iterations, shift, **kwargs)
    return x


def walk_scores(edges: DataFrame, vector: DataFrame, steps: int = 1,
                keep: str = "sources") -> DataFrame:
    """Apply ``A`` ``steps`` times without normalising (``keep`` as in ``matvec``)."""
    from flowrank.operators.linalg import matvec

    x = vector.select("id", "score")
    links = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(steps):
        x = cut_lineage(matvec(links, x, "auto", keep))
    links.unpersist()
    return x


def most_central(edges: DataFrame, nodes: DataFrame, k: int = 1, iterations: int = 9) -> DataFrame:
    """The ``k`` most central pages with labels: ``rank, id, label, score``.

    Ranked by score rounded to 9 decimals, descending, then by lower id.
    """
    from flowrank.operators.graph import attach_labels
    from flowrank.operators.ranking import score_order, top_k

    x = eigenvector_centrality(edges, nodes.select("id"), iterations)
    best = top_k(x, k, score_order())
    return attach_labels(best, nodes, at_most=k).select("rank", "id", "label", "score")


def top_walk_score(edges: DataFrame, vector: DataFrame, steps: int = 1) -> DataFrame:
    """The page with the largest positive ``(A^steps x)[i]`` (ties: lower id), or no row."""
    from flowrank.operators.ranking import significant, top_k

    y = walk_scores(edges, vector, steps, keep="endpoints")
    return top_k(y.where(F.col("score") > 0), 1, [significant("score").desc(), F.col("id").asc()], rank_col=None)
