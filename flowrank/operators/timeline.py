"""Events on a time line: bursts, silences, counts within intervals, and last known values.

Time is cut into cells of a fixed length, and rows are aggregated or numbered
within their cell first. Only one row per cell is then looked at in order, so an
event stream of one very busy key is spread over tasks, and what a single task
reads grows with the time covered, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _cell(time: Column | str, seconds: int) -> Column:
    """When the cell that a time lies in starts, in microseconds."""
    return F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(seconds * _MICROS))


def _micros_between(earlier: Column | str, later: Column | str) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def _busy_cells(events: DataFrame, time: str, keys: list[str], seconds: int, *stats: Column) -> DataFrame:
    """First and last event of every cell that has one, per key, with the last event before it."""
    cells = (events.where(F.col(time).isNotNull()).groupBy(*keys, _cell(F.col(time), seconds).alias("cell"))
             .agg(F.min(time).alias("first"), F.max(time).alias("last"), *stats))
    return cells.withColumn("before", F.lag("last").over(Window.partitionBy(*keys).orderBy("cell")))


def bursts(events: DataFrame, time: str, value: str, keys: list[str], gap_seconds: int = 300) -> DataFrame:
    """Rows (keys..., burst_start, burst_end, rows, max_value, mean_value), one per burst of events.

    Events of a key that follow each other within ``gap_seconds`` belong to one
    burst, however long it gets. Events in one cell of that length always do, so
    bursts are made of whole cells. Events without a time are left out, and null
    values count as rows only.
    """
    cells = _busy_cells(events, time, keys, gap_seconds, F.count(F.lit(1)).alias("n"), F.max(value).alias("top"),
                        F.count(value).alias("held"), F.sum(F.col(value).cast("double")).alias("total"))
    starts = F.when(_micros_between("before", "first") <= gap_seconds * _MICROS, 0).otherwise(1)
    burst = F.sum(starts).over(Window.partitionBy(*keys).orderBy("cell")).alias("burst")
    return cells.select("*", burst).groupBy(*keys, "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("rows"),
        F.max("top").alias("max_value"), (F.sum("total") / F.sum("held")).alias("mean_value")).drop("burst")


def silences(events: DataFrame, time: str, keys: list[str], least_seconds: int = 1800) -> DataFrame:
    """Rows (keys..., silence_start, silence_end): neighbouring events of a key at least so far apart.

    Two events in one cell of that length are never so far apart, so only the
    first and last event of each cell matter.
    """
    return (_busy_cells(events, time, keys, least_seconds)
            .where(_micros_between("before", "first") >= least_seconds * _MICROS)
            .select(*keys, F.col("before").alias("silence_start"), F.col("first").alias("silence_end")))


def count_within(intervals: DataFrame, start: str, end: str, events: DataFrame, time: str, alias: str,
                 cell_seconds: int = 60) -> DataFrame:
    """Add to every interval the number of events strictly between its ends.

    The number is the events before its end less those up to its start. Each is
    the sum of all earlier cells and a running count within one cell, so an
    interval of many days costs no more than a short one, and no event is
    compared with an interval. Equal intervals become one row.
    """
    names = intervals.columns
    # At equal times an interval's end comes before the events, and its start after them.
    ends = F.explode(F.array(F.struct(F.col(end).alias("at"), F.lit(-1).alias("side")),
                             F.struct(F.col(start).alias("at"), F.lit(1).alias("side"))))
    marks = intervals.select(F.struct(*names).alias("interval"), ends.alias("mark")).select(
        "interval", "mark.at", "mark.side", F.lit(0).cast("bigint").alias("n"))
    counts = events.where(F.col(time).isNotNull()).groupBy(F.col(time).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    line = (counts.select(F.lit(None).cast(marks.schema["interval"].dataType).alias("interval"), "at",
                          F.lit(0).alias("side"), "n")
            .union(marks).withColumn("cell", _cell("at", cell_seconds)))
    inside = F.sum("n").over(Window.partitionBy("cell").orderBy("at", "side").rowsBetween(Window.unboundedPreceding, 0))
    earlier = F.sum("n").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = line.groupBy("cell").agg(F.sum("n").alias("n")).select("cell", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    upto = line.withColumn("inside", inside).where(F.col("side") != 0).join(cells, "cell")
    return (upto.groupBy("interval").agg(F.sum(-F.col("side") * (F.col("earlier") + F.col("inside"))).alias("between"))
            .select("interval.*", F.col("between").alias(alias)))


def with_last_known(rows: DataFrame, known: DataFrame, time: str, value: str, cell_seconds: int = 60) -> DataFrame:
    """Add ``known_ts`` and ``known_value``: the latest row of ``known`` at or before each row's time.

    ``known`` has columns ``time`` and ``value`` and one row per time at most.
    The last value of a cell is carried to the cells after it, so rows meet only
    the known values of their own cell. Both columns are null where nothing was
    known yet, and for rows without a time.
    """
    names = rows.columns
    facts = known.select(F.lit(None).cast(rows.select(F.struct(*names)).schema[0].dataType).alias("row"),
                         F.col(time).alias("at"), F.lit(0).alias("side"), F.col(time).alias("known_ts"),
                         F.col(value).alias("known_value"))
    asked = rows.select(F.struct(*names).alias("row"), F.col(time).alias("at"), F.lit(1).alias("side"),
                        F.lit(None).cast("timestamp").alias("known_ts"),
                        F.lit(None).cast(known.schema[value].dataType).alias("known_value"))
    line = facts.union(asked).withColumn("cell", _cell("at", cell_seconds))
    own = F.last(F.when(F.col("side") == 0, F.struct("known_ts", "known_value")), ignorenulls=True)
    carried = F.last(F.when(F.col("known_ts").isNotNull(), F.struct("known_ts", "known_value")), ignorenulls=True)
    # Counting by cell combines map-side; one row per cell is carried on.
    cells = line.groupBy("cell").agg(F.max("known_ts").alias("known_ts"), F.max_by("known_value", "known_ts").alias("known_value"))
    cells = cells.select("cell", carried.over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    within = own.over(Window.partitionBy("cell").orderBy("at", "side").rowsBetween(Window.unboundedPreceding, 0))
    found = (line.withColumn("own", within).where(F.col("side") == 1).join(cells, "cell", "left")
             .select("row", F.coalesce("own", "carried").alias("found")))
    return found.select("row.*", "found.known_ts", "found.known_value")
