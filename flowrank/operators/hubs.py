"""Hubs and authorities: pages that link to good destinations, and the destinations that good hubs link to."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.operators.centrality import LinkMatrix, RoundStore, multiply
from flowrank.operators.graph import reverse_edges
from flowrank.session import cut_lineage, new_job_dir


def hubs_and_authorities(edges: DataFrame, tolerance: float = 1e-6, max_rounds: int = 100) -> DataFrame:
    """Rows (id, hub, authority), one per page that links or is linked to.

    A page's authority is the sum of the hub scores of the pages that link to it,
    and its hub score the sum of the authorities it links to; each vector has
    Euclidean length 1. Rounds stop once the hub scores change by less than
    ``tolerance`` in total. Repeated links count each time.

    A round is one job with both products. Scaling the authorities in between
    would not change the hubs' directions, so only the last ones are scaled.
    """
    spark = edges.sparkSession
    links = cut_lineage(edges.select("src", "dst"))
    store = RoundStore(spark, new_job_dir(spark, "hubs"), durable=False)
    onward, back = LinkMatrix.prepare(links), LinkMatrix.prepare(reverse_edges(links))
    hubs = links.select(F.col("src").alias("id")).distinct().withColumn("score", F.lit(1.0))
    try:
        for r in range(1, max_rounds + 1):
            before = hubs
            count, squares = store.write_product(r, multiply(onward, multiply(back, before)), before)
            if not count:
                break
            norm = math.sqrt(squares)
            hubs = store.vector(r, norm)
            if store.change(r, norm) < tolerance:
                break
        authorities = cut_lineage(multiply(back, before))
    finally:
        onward.release()
        back.release()
    length = math.sqrt(authorities.agg(F.sum(F.col("score") * F.col("score"))).first()[0] or 1.0)
    pages = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return (pages.join(hubs.withColumnRenamed("score", "hub"), "id", "left")
            .join(authorities.select("id", (F.col("score") / F.lit(length)).alias("authority")), "id", "left")
            .fillna(0.0, ["hub", "authority"]))
