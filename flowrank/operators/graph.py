"""Operators on the link graph held as ``edges(src, dst)`` rows.

Throughout, repeated links and self-links count as they are listed. Node sets
are DataFrames of distinct ``id`` values (with an optional ``label``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap source and target of every link (transpose the link matrix)."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def adjacency(rows: DataFrame) -> DataFrame:
    """One row per source page: ``src, neighbors, out_degree``.

    ``rows`` holds one ``(src, targets)`` row per adjacency line; lists split
    over several lines or files are merged, sorted ascending, repeats kept.
    Lines are merged as arrays, so the shuffle moves one row per line rather
    than one per link.
    """
    return (rows.groupBy("src")
            .agg(F.sort_array(F.flatten(F.collect_list("targets"))).alias("neighbors"))
            .withColumn("out_degree", F.size("neighbors").cast("bigint")))


def in_neighbors(edges: DataFrame) -> DataFrame:
    """One row per link target: ``id, sources`` (ascending, repeats kept), ``in_degree``.

    The list of a page is one row by definition, so a hub's list is as long as
    its in-degree; everything else about the aggregate is distributed.
    """
    return (edges.groupBy(F.col("dst").alias("id"))
            .agg(F.sort_array(F.collect_list("src")).alias("sources"),
                 F.count(F.lit(1)).alias("in_degree")))


def in_neighbors_with_score(edges: DataFrame, vector: DataFrame) -> DataFrame:
    """Each page's in-links beside its score, keeping pages from either side.

    Returns ``id, sources, score``: an empty array for a page nobody links to,
    a NULL score for a page without one.
    """
    lists = in_neighbors(edges).select("id", "sources")
    joined = lists.join(vector.select("id", "score"), "id", "full")
    return joined.select(
        "id",
        F.coalesce("sources", F.array().cast("array<bigint>")).alias("sources"),
        "score")


def attach_labels(vector: DataFrame, nodes: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add each id's label (NULL for an id that is not a labelled node).

    ``at_most`` promises that ``vector`` has at most that many rows (a top-k
    result): its ids are then broadcast to filter the node rows before they
    are aggregated or shuffled, so a top-10 lookup never moves the whole node
    table.
    """
    if at_most is not None:
        nodes = nodes.join(F.broadcast(vector.select("id")), "id", "left_semi")
    return vector.join(nodes.select("id", "label"), "id", "left")


def degrees(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Out-degree, in-degree and node membership of every id that appears anywhere.

    Each link is read once and emitted once per role (as its source's
    out-link and its target's in-link); with the node ids this is one union and
    one aggregate, combined map-side, instead of two aggregates and two full
    outer joins.
    """
    roles = F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"))))
    ends = edges.select(roles.alias("e")).select(
        "e.id", F.col("e.o").alias("out_links"), F.col("e.i").alias("in_links"),
        F.lit(False).alias("node"))
    nodes = node_ids.select("id", F.lit(0).alias("out_links"), F.lit(0).alias("in_links"),
                            F.lit(True).alias("node"))
    return (ends.unionByName(nodes).groupBy("id")
            .agg(F.sum("out_links").cast("bigint").alias("out_degree"),
                 F.sum("in_links").cast("bigint").alias("in_degree"),
                 F.max("node").alias("labelled")))


def dangling_targets(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Link targets that are not nodes: ``id, links, linking_pages``.

    Links are counted per target before the anti-join, so the join sees one
    row per target and a hub cannot skew it.
    """
    per_target = (edges.groupBy(F.col("dst").alias("id"))
                  .agg(F.count(F.lit(1)).alias("links"),
                       F.count_distinct("src").alias("linking_pages")))
    return per_target.join(node_ids.select("id"), "id", "left_anti")


def graph_profile(spark: SparkSession, edges: DataFrame, node_ids: DataFrame,
                  invalid_lines: DataFrame) -> DataFrame:
    """One row describing the graph.

    Columns: nodes, links, distinct_links, self_links, linking_pages,
    dead_end_nodes, links_to_unknown, invalid_lines. Three aggregates feed it
    as scalar subqueries: the per-id degree table, the (source, target) pair
    counts and the invalid lines.
    """
    per_id = degrees(edges, node_ids).agg(
        F.count_if("labelled").alias("nodes"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).alias("links"),
        F.count_if(F.col("out_degree") > 0).alias("linking_pages"),
        F.count_if(F.col("labelled") & (F.col("out_degree") == 0)).alias("dead_end_nodes"),
        F.coalesce(F.sum(F.when(~F.col("labelled"), F.col("in_degree"))), F.lit(0))
         .alias("links_to_unknown"))
    pairs = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count(F.lit(1)).alias("distinct_links"),
                  F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0))
                   .alias("self_links")))
    invalid = invalid_lines.select(F.count(F.lit(1))).scalar()
    # One subquery per aggregate, each returning its figures as one struct.
    ids = per_id.select(F.struct(*per_id.columns)).scalar()
    links = pairs.select(F.struct(*pairs.columns)).scalar()

    def pick(figures: F.Column, name: str) -> F.Column:
        return figures.getField(name).cast("bigint").alias(name)

    return spark.range(1).select(
        pick(ids, "nodes"), pick(ids, "links"), pick(links, "distinct_links"),
        pick(links, "self_links"), pick(ids, "linking_pages"), pick(ids, "dead_end_nodes"),
        pick(ids, "links_to_unknown"), invalid.cast("bigint").alias("invalid_lines"))


def label_conflicts(label_rows: DataFrame) -> DataFrame:
    """Ids on two or more valid label lines: ``id, lines, labels``.

    ``labels`` holds the distinct labels of those lines in code-point order;
    lines without a label add nothing.
    """
    return (label_rows.groupBy("id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sort_array(F.collect_set("label")).alias("labels"))
            .where(F.col("lines") >= 2))


def unreturned_links(edges: DataFrame) -> DataFrame:
    """Rows (src, dst, links): how many more links a page has to another than back.

    Links one way count up and those back count down, per pair of pages, so both
    directions meet in one aggregate that combines map-side. Self-links return
    themselves.
    """
    up = F.col("src") < F.col("dst")
    more = edges.where("src <> dst").groupBy(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).agg(
        F.sum(F.when(up, 1).otherwise(-1)).alias("more"))
    return more.where("more <> 0").select(F.when(F.col("more") > 0, F.col("low")).otherwise(F.col("high")).alias("src"),
                                          F.when(F.col("more") > 0, F.col("high")).otherwise(F.col("low")).alias("dst"),
                                          F.abs("more").alias("links"))


def title_index(edges: DataFrame, titles: DataFrame, most: int = 10) -> DataFrame:
    """Rows (word, rank, id, in_links): for each word the most linked pages with it in a title.

    ``titles`` has rows (id, label), several for a page if it has several titles.
    Words are runs of letters, marks and digits of any script, in lower case.
    Tasks keep only their best pages of a word before the shuffle, so a word of
    very many titles does not fill one task.
    """
    words = F.explode(F.array_distinct(F.split(F.lower("label"), r"[^\p{L}\p{M}\p{Nd}]+")))
    held = titles.select("id", words.alias("word")).where("word <> ''").distinct()
    linked = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    found = held.join(linked, "id", "left").fillna(0, ["in_links"])
    rank = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("in_links"), "id")).cast("bigint")
    return found.select("word", rank.alias("rank"), "id", "in_links").where(F.col("rank") <= most)
