"""Top-k and full rankings.

``top_k`` is planned as a take-ordered operator: each task keeps its best
``k`` rows and only those reach the final merge, so no full sort happens.
``rank_rows`` numbers every row of a large frame without a single-task
window: a range-partitioned sort, a per-partition count, and offsets computed
over one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowrank.session import cut_lineage

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def score_order(score: str = "score", id_col: str = "id", digits: int | None = 9) -> list[Column]:
    """Descending score (rounded to ``digits`` so float noise cannot reorder ties), then id."""
    key = F.round(score, digits) if digits is not None else F.col(score)
    return [key.desc_nulls_last(), F.col(id_col).asc()]


def significant(score: str, digits: int = 12) -> Column:
    """A score cut to ``digits`` significant digits, so that the order of a sum cannot break a tie."""
    return F.format_string(f"%.{digits - 1}e", F.col(score)).cast("double")


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, optionally numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # At most k rows remain, so numbering them in one task is bounded by k.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` (which must be a total order).

    The sort is range-partitioned across tasks; each row gets its position in
    its partition, and the partition's offset is the number of rows in earlier
    partitions (a table of one row per partition, broadcast back).
    """
    numbered = cut_lineage(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright("_row_id", _PARTITION_SHIFT)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    ranked = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return (ranked.withColumn(rank_col, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_part", "_offset", "_row_id"))
