"""Centrality jobs over the link graph.

Links come from every valid adjacency line of all shard files; the nodes are
the distinct ids of the label lines, and the start vector is 1/N on them. A
round maps ``x`` to ``A x / |A x|``: a page's score is the sum of the scores of
the pages it links to. Rankings order by the score rounded to 9 decimals,
descending, then by the lower id, so rounding noise cannot reorder ties. Each
job writes the invalid link and label lines to its quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.operators import graph as g
from flowrank.operators.centrality import (RoundStats, RoundStore, StopAfterRound, eigenvector_centrality,
                                           power_iteration)
from flowrank.operators.linalg import uniform_vector
from flowrank.operators.hubs import hubs_and_authorities
from flowrank.operators.link_blocks import centrality_until_stable
from flowrank.operators.pagerank import clicks_to_top_page, page_rank
from flowrank.operators.ranking import rank_rows, score_order, top_k
from flowrank.plans.graph import LABELS, LINKS, edges_of, node_ids_of, nodes_of, quarantine
from flowrank.session import new_job_dir
from flowrank.sources.sinks import read_vector_text, write_vector

ROUNDS = 9
STOPPED_AFTER = 4
SHIFTED_ROUNDS = 10


def _centrality(spark: SparkSession, folder: str, job: str, reverse: bool = False,
                shift: float = 0.0, rounds: int = ROUNDS) -> DataFrame:
    quarantine(spark, folder, job, LINKS, LABELS)
    edges = edges_of(spark, folder)
    if reverse:
        edges = g.reverse_edges(edges)
    return eigenvector_centrality(edges, node_ids_of(spark, folder), rounds, shift)


def _top_labeled(spark: SparkSession, folder: str, x: DataFrame, k: int) -> DataFrame:
    best = top_k(x, k, score_order())
    return g.attach_labels(best, nodes_of(spark, folder), at_most=k) \
        .select("rank", "id", "label", "score")


def eigenvector_centrality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nine normalised rounds over out-links: id, score."""
    return _centrality(spark, folder, "eigenvector_centrality")


def most_central_page(spark: SparkSession, folder: str) -> DataFrame:
    """The single most central page with its label: id, label, score.

    The winner is also written as one ``id<TAB>label<TAB>score`` text line.
    """
    x = _centrality(spark, folder, "most_central_page")
    best = _top_labeled(spark, folder, x, 1).select("id", "label", "score")
    out = new_job_dir(spark, "most_central_page")
    line = F.concat_ws("\t", F.col("id").cast("string"), F.coalesce("label", F.lit("")),
                       F.col("score").cast("string"))
    best.select(line.alias("value")).write.text(f"{out}/winner")
    return best


def most_central_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most central pages with labels: rank, id, label, score."""
    return _top_labeled(spark, folder, _centrality(spark, folder, "most_central_top10"), 10)


def centrality_rank_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the nine-round vector, ranked 1, 2, ... with its label."""
    x = _centrality(spark, folder, "centrality_rank_labeled")
    ranked = rank_rows(x, score_order())
    return g.attach_labels(ranked, nodes_of(spark, folder)).select("rank", "id", "label", "score")


def in_link_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Nine normalised rounds over incoming links (the usual direction): id, score."""
    return _centrality(spark, folder, "in_link_centrality", reverse=True)


def in_link_most_central_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most central pages by incoming links, with labels."""
    x = _centrality(spark, folder, "in_link_most_central_top10", reverse=True)
    return _top_labeled(spark, folder, x, 10)


def centrality_shifted_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds of ``(A + I) x`` normalised, links between nodes only: id, score."""
    return _centrality(spark, folder, "centrality_shifted_shards", shift=1.0,
                       rounds=SHIFTED_ROUNDS)


def shifted_top_page(spark: SparkSession, folder: str) -> DataFrame:
    """The top page of the ten-round self-counting centrality: id, score."""
    x = _centrality(spark, folder, "shifted_top_page", shift=1.0, rounds=SHIFTED_ROUNDS)
    return top_k(x, 1, score_order(), rank_col=None).select("id", "score")


def centrality_round_trace(spark: SparkSession, folder: str) -> DataFrame:
    """One row per round: ids in the vector, norm of the product, L1 change."""
    quarantine(spark, folder, "centrality_round_trace", LINKS, LABELS)
    trace: list[RoundStats] = []
    ids = node_ids_of(spark, folder)
    power_iteration(edges_of(spark, folder), uniform_vector(ids), ROUNDS,
                    on_round=trace.append, track_change=True)
    rows = [(s.round, s.rows, s.norm, s.change) for s in trace]
    return spark.createDataFrame(rows, "round bigint, rows bigint, norm double, change double")


def centrality_to_tolerance(spark: SparkSession, folder: str, tolerance: float = 1e-6,
                            max_rounds: int = 100) -> DataFrame:
    """Rounds until the L1 change drops below ``tolerance`` (or ``max_rounds``)."""
    quarantine(spark, folder, "centrality_to_tolerance", LINKS, LABELS)
    return _to_tolerance(edges_of(spark, folder), node_ids_of(spark, folder), tolerance, max_rounds)


def in_link_centrality_to_tolerance(spark: SparkSession, folder: str, tolerance: float = 1e-6,
                                    max_rounds: int = 100) -> DataFrame:
    """The same over incoming links: id, score, and the rounds it took."""
    quarantine(spark, folder, "in_link_centrality_to_tolerance", LINKS, LABELS)
    return _to_tolerance(g.reverse_edges(edges_of(spark, folder)), node_ids_of(spark, folder), tolerance, max_rounds)


def _to_tolerance(edges: DataFrame, ids: DataFrame, tolerance: float, max_rounds: int) -> DataFrame:
    x, done = centrality_until_stable(edges, ids, tolerance, max_rounds)
    return x.select("id", "score", F.lit(done).cast("bigint").alias("rounds"))


def page_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every node over the links between nodes: id, score."""
    quarantine(spark, folder, "page_rank", LINKS, LABELS)
    return page_rank(edges_of(spark, folder), node_ids_of(spark, folder))


def page_hubs_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Pages scored as hubs, which link to authorities, and as authorities, which hubs link to."""
    return hubs_and_authorities(edges_of(spark, folder))


def click_distance_to_top_page(spark: SparkSession, folder: str) -> DataFrame:
    """How many links a reader must follow at least to get to the most linked page: id, clicks."""
    return clicks_to_top_page(edges_of(spark, folder))


def resumable_centrality(spark: SparkSession, folder: str, state_dir: str,
                         stop_after: int | None = None) -> DataFrame:
    """Nine rounds, each saved under ``state_dir``; a rerun resumes after the last saved.

    ``stop_after`` stops the run after that round (raising ``StopAfterRound``),
    which is how a stop is rehearsed.
    """
    ids = node_ids_of(spark, folder)
    x, _ = power_iteration(edges_of(spark, folder), uniform_vector(ids), ROUNDS,
                           store=RoundStore(spark, state_dir), stop_after=stop_after)
    return x


def centrality_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Nine-round centrality, stopped after a round and resumed from the saved ones: id, score."""
    out = quarantine(spark, folder, "centrality_resume_after_stop", LINKS, LABELS)
    try:
        resumable_centrality(spark, folder, f"{out}/rounds", stop_after=STOPPED_AFTER)
    except StopAfterRound:
        pass  # the second run goes on from the saved rounds
    return resumable_centrality(spark, folder, f"{out}/rounds")


def centrality_vector_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nine-round vector as ``id<TAB>score`` lines and read it back."""
    out = quarantine(spark, folder, "centrality_vector_export", LINKS, LABELS)
    x = eigenvector_centrality(edges_of(spark, folder), node_ids_of(spark, folder), ROUNDS)
    write_vector(x, f"{out}/vector", sep="\t")
    return read_vector_text(spark, f"{out}/vector")
