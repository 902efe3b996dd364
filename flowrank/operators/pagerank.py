"""PageRank, and the distance in links to a page.

Both walk the graph in rounds over the cached links of a :class:`LinkMatrix`.
Each round is written to the shared checkpoint folder; only its figures reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flowrank.operators.centrality import LinkMatrix
from flowrank.operators.graph import reverse_edges
from flowrank.operators.ranking import top_k
from flowrank.session import cut_lineage, new_job_dir


def page_rank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
              max_rounds: int = 100) -> DataFrame:
    """The chance that a reader who follows random links is on each node: id, score.

    With probability ``1 - damping``, and on pages without links, the reader
    jumps to any node. Links that touch other ids are ignored, repeated links
    count again. Rounds stop once the scores change by less than ``tolerance``
    in total. Without nodes there are no rows.
    """
    spark = edges.sparkSession
    ids = nodes.select("id").distinct()
    links = cut_lineage(edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    out = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    ranks = cut_lineage(ids.join(out, "id", "left").select("id", F.coalesce("out", F.lit(0)).alias("out")))
    n = ranks.count()
    if not n:
        return ranks.select("id", F.lit(0.0).alias("score"))
    stuck = ranks.where("out = 0").count() / n
    ranks = ranks.withColumn("score", F.lit(1 / n))
    folder = new_job_dir(spark, "page_rank")
    matrix = LinkMatrix.prepare(reverse_edges(links))
    for r in range(max_rounds):
        shares = ranks.where("out > 0").select("id", (F.col("score") / F.col("out")).alias("score"))
        received = matrix.product_terms(shares).groupBy("id").agg(F.sum("score").alias("received"))
        score = F.lit((1 - damping + damping * stuck) / n) + damping * F.coalesce("received", F.lit(0.0))
        seen = Observation(f"page_rank_{r}")
        # The last three rounds stay: each takes the folder of an older one.
        (ranks.withColumnRenamed("score", "previous").join(received, "id", "left")
         .select("id", "out", "previous", score.alias("score"))
         .observe(seen, F.sum(F.abs(F.col("score") - F.col("previous"))).alias("change"),
                  F.sum(F.when(F.col("out") == 0, F.col("score")).otherwise(0.0)).alias("stuck"))
         .drop("previous").write.mode("overwrite").parquet(f"{folder}/round={r % 3}"))
        ranks = spark.read.parquet(f"{folder}/round={r % 3}").select("id", "out", "score")
        stuck = seen.get["stuck"]
        if seen.get["change"] < tolerance:
            break
    matrix.release()
    return ranks.select("id", "score")


def clicks_to_top_page(edges: DataFrame) -> DataFrame:
    """The fewest links that lead from each page to the most linked one: id, clicks.

    Pages that do not lead there have no row. The search goes backwards from the
    top page (ties: lower id), one round for each click.
    """
    spark = edges.sparkSession
    folder = new_job_dir(spark, "clicks_to_top_page")
    linked = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("links"))
    found = top_k(linked, 1, [F.col("links").desc(), F.col("id").asc()], rank_col=None).select("id")
    matrix = LinkMatrix.prepare(edges)
    clicks = 0
    while True:
        seen = Observation(f"clicks_{clicks}")
        found.observe(seen, F.count(F.lit(1)).alias("pages")).write.parquet(f"{folder}/clicks={clicks}")
        reached = spark.read.parquet(folder)
        if not seen.get["pages"]:
            break
        last = spark.read.parquet(f"{folder}/clicks={clicks}").withColumn("score", F.lit(1.0))
        found = matrix.product_terms(last).select("id").distinct().join(reached.select("id"), "id", "left_anti")
        clicks += 1
    matrix.release()
    return reached.select("id", F.col("clicks").cast("bigint").alias("clicks"))
