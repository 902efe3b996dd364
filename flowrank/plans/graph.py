"""Jobs over the link graph: readers, validation reports, products and profiles.

Inputs are the tables ``link_lines`` (adjacency shards read as one graph),
``label_lines`` (page labels; they define the node set) and ``score_lines``
(a start vector). Jobs that name a quarantine write the invalid lines of
their inputs, with file name, line number and text, under a fresh job folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.operators import graph as g
from flowrank.operators import linalg
from flowrank.operators.centrality import walk_scores
from flowrank.operators.components import connected_components
from flowrank.operators.ranking import score_order, significant, top_k
from flowrank.session import new_job_dir
from flowrank.sources import labels, links, scores
from flowrank.sources.lines import read_line_table, table_path
from flowrank.sources.sinks import read_vector_text, write_lines, write_vector

LINKS, LABELS, SCORES = "link_lines", "label_lines", "score_lines"


def lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, table))


def edges_of(spark: SparkSession, folder: str) -> DataFrame:
    return links.read_edges(lines(spark, folder, LINKS))


def nodes_of(spark: SparkSession, folder: str) -> DataFrame:
    return labels.read_nodes(lines(spark, folder, LABELS))


def node_ids_of(spark: SparkSession, folder: str) -> DataFrame:
    return labels.node_ids(lines(spark, folder, LABELS))


def vector_of(spark: SparkSession, folder: str) -> DataFrame:
    return scores.read_vector(lines(spark, folder, SCORES))


_INVALID = {LINKS: links.invalid_link_lines, LABELS: labels.invalid_label_lines,
            SCORES: scores.invalid_score_lines}


def quarantine(spark: SparkSession, folder: str, job: str, *tables: str) -> str:
    """Write the invalid lines of ``tables`` under a fresh job folder; return the folder."""
    out = new_job_dir(spark, job)
    for table in tables:
        write_lines(_INVALID[table](lines(spark, folder, table)), f"{out}/quarantine/{table}")
    return out


# Readers and their quarantines.

def link_lines_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One (src, dst) row per link token of every valid adjacency line."""
    quarantine(spark, folder, "link_lines_edges", LINKS)
    return edges_of(spark, folder)


def link_lines_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank adjacency lines that do not parse, as read."""
    return links.invalid_link_lines(lines(spark, folder, LINKS))


def page_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """One row per source page: sorted neighbors (repeats kept) and out_degree."""
    quarantine(spark, folder, "page_adjacency", LINKS)
    return g.adjacency(links.link_rows(lines(spark, folder, LINKS)))


def label_lines_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """One (id, label) row per page id; the smallest label wins."""
    quarantine(spark, folder, "label_lines_nodes", LABELS)
    return nodes_of(spark, folder)


def label_lines_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Label lines whose first token is not a page id, blank lines included."""
    return labels.invalid_label_lines(lines(spark, folder, LABELS))


def score_lines_vector(spark: SparkSession, folder: str) -> DataFrame:
    """One (id, score) row per id with a valid start-vector line; largest value wins."""
    quarantine(spark, folder, "score_lines_vector", SCORES)
    return vector_of(spark, folder)


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on several valid label lines, with their distinct labels."""
    return g.label_conflicts(labels.label_rows(lines(spark, folder, LABELS)))


# Graph shape.

def reversed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every link reversed: src is the target, dst the source."""
    return g.reverse_edges(edges_of(spark, folder))


def page_in_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per link target: the sorted sources of its links and its in-degree."""
    return g.in_neighbors(edges_of(spark, folder))


def page_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out-degree, in-degree and whether the id has a label line, for every id seen."""
    return g.degrees(edges_of(spark, folder), node_ids_of(spark, folder))


def dangling_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets without a label line, with links and distinct linking pages."""
    return g.dangling_targets(edges_of(spark, folder), node_ids_of(spark, folder))


def graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row of graph figures: nodes, links, repeats, self-links, dead ends, bad lines."""
    link_lines = lines(spark, folder, LINKS)
    return g.graph_profile(spark, links.read_edges(link_lines), node_ids_of(spark, folder),
                           links.invalid_link_lines(link_lines))


# Vectors.

def uniform_start_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Every node gets 1/N."""
    return linalg.uniform_vector(node_ids_of(spark, folder))


def score_vector_norm(spark: SparkSession, folder: str) -> DataFrame:
    """The Euclidean length of the start vector."""
    return linalg.l2_norm(vector_of(spark, folder))


def score_vector_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """The start vector scaled to unit length (unchanged if its norm is 0)."""
    return linalg.l2_normalize(vector_of(spark, folder))


def top_pages_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest start scores (ties by lower id) with their labels."""
    best = top_k(vector_of(spark, folder), 10, score_order(digits=None))
    return g.attach_labels(best, nodes_of(spark, folder), at_most=10) \
        .select("rank", "id", "label", "score")


def page_in_links_with_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's sorted in-link sources beside its start score, pages of either side."""
    return g.in_neighbors_with_score(edges_of(spark, folder), vector_of(spark, folder))


def edge_target_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every link whose target has a start score, with that score."""
    return linalg.attach_scores(edges_of(spark, folder), vector_of(spark, folder), "auto")


# Products with the link matrix.

def matvec_replicated(spark: SparkSession, folder: str) -> DataFrame:
    """``A x`` with the vector copied to every task (size checked first)."""
    return linalg.matvec(edges_of(spark, folder), vector_of(spark, folder), "broadcast")


def matvec_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """``A x`` by a shuffle join, keeping a 0.0 row for every link target."""
    return linalg.matvec(edges_of(spark, folder), vector_of(spark, folder), "shuffle",
                         keep="endpoints")


def two_step_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bring each target's score to its in-links, sum per page, write ``id<TAB>value``.

    The shuffle join on the target id is the grouping of each page's in-links
    with its score; the second shuffle sums per linking page. In-link lists are
    never built as arrays, so a hub's links stay spread over tasks.
    """
    out = quarantine(spark, folder, "two_step_product_job", LINKS, SCORES)
    product = linalg.matvec(edges_of(spark, folder), vector_of(spark, folder), "shuffle",
                            keep="endpoints")
    write_vector(product, f"{out}/product", sep="\t")
    return read_vector_text(spark, f"{out}/product")


def _uniform_product(spark: SparkSession, folder: str) -> DataFrame:
    """``A u`` for ``u = 1/N`` on every node, as ``id, links, score``.

    ``(A u)[i]`` is the number of links from ``i`` to nodes over N; computing it
    from the count keeps the value and its ties exact.
    """
    ids = node_ids_of(spark, folder)
    n = ids.select(F.count(F.lit(1))).scalar()
    to_nodes = edges_of(spark, folder).join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    counts = to_nodes.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("links"))
    return counts.withColumn("score", F.col("links") / n)


def uniform_matvec_job(spark: SparkSession, folder: str) -> DataFrame:
    """One product of ``A`` with 1/N on every node, written as ``id value`` lines."""
    out = quarantine(spark, folder, "uniform_matvec_job", LINKS, LABELS)
    write_vector(_uniform_product(spark, folder), f"{out}/product", sep=" ")
    return read_vector_text(spark, f"{out}/product")


def walk_score_top_page(spark: SparkSession, folder: str) -> DataFrame:
    """The page with the largest positive ``(A x)[i]``, written as one ``id<TAB>value``."""
    out = quarantine(spark, folder, "walk_score_top_page", LINKS, SCORES)
    y = linalg.matvec(edges_of(spark, folder), vector_of(spark, folder), "auto")
    best = top_k(y.where(F.col("score") > 0), 1, [significant("score").desc(), F.col("id").asc()], rank_col=None)
    write_vector(best, f"{out}/winner", sep="\t")
    return read_vector_text(spark, f"{out}/winner")


def walk_scores_k_steps(spark: SparkSession, folder: str) -> DataFrame:
    """``A^3 x`` without normalising, keeping a row for every link endpoint."""
    return walk_scores(edges_of(spark, folder), vector_of(spark, folder), 3, keep="endpoints")


def uniform_walk_top_page(spark: SparkSession, folder: str) -> DataFrame:
    """The page with the most links to nodes after one step from 1/N (ties: lower id)."""
    best = top_k(_uniform_product(spark, folder), 1,
                 [F.col("links").desc(), F.col("id").asc()], rank_col=None)
    return best.select("id", "score")


def page_components(spark: SparkSession, folder: str) -> DataFrame:
    """The connected group of every id, named by its smallest id: id, component."""
    edges = edges_of(spark, folder)
    groups = connected_components(edges, "src", "dst")
    ids = (node_ids_of(spark, folder).select("id").union(edges.select("src")).union(edges.select("dst")).distinct())
    return (ids.join(groups, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def unreturned_links(spark: SparkSession, folder: str) -> DataFrame:
    """One-sided references: links that the target page does not return, repeats counted."""
    return g.unreturned_links(edges_of(spark, folder))


def page_title_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """For each word, the ten most linked pages with that word in their title."""
    quarantine(spark, folder, "page_title_search_index", LINKS, LABELS)
    return g.title_index(edges_of(spark, folder), labels.label_rows(lines(spark, folder, LABELS)))
