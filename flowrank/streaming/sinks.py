"""Restart-safe sinks for Structured Streaming jobs.

``foreachBatch`` may run a micro-batch again after a restart (the batch had
started but its commit was not recorded). Every sink here writes a batch to a
place named by its batch id, in overwrite mode, so running a batch twice gives
the same files as running it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder, or an empty frame of ``schema`` if nothing was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class ChangelogSink:
    """Keeps the rows an update-mode query emits, one folder per micro-batch.

    In update mode a micro-batch emits the current value of every key it
    changed. The sink appends those rows under ``batch_id=N``; the current table
    is, per key, the row of the largest batch id (:meth:`current`). Each batch
    costs only its own changes, never a rewrite of the table.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession, keys: list[str], schema: StructType) -> DataFrame:
        """The latest row of every key: one hash aggregate, combined map-side.

        A key appears at most once per batch, so taking each value column at
        the key's largest batch id picks every column from the same row.
        """
        with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
        rows = read_or_empty(spark, self.path, with_batch)
        values = [f.name for f in schema.fields if f.name not in keys and f.name != "batch_id"]
        latest = [F.max_by(v, F.col("batch_id")).alias(v) for v in values]
        return rows.groupBy(*keys).agg(*latest).select(*keys, *values)


class VersionedTable:
    """A small keyed table rewritten once per micro-batch as a new version.

    Version ``N`` holds the table after batch ``N``; a marker written after the
    version is complete makes it visible. A rerun of batch ``N`` starts again
    from the newest marked version below ``N`` and overwrites version ``N``, so
    no batch is merged twice.
    """

    MARKER_SCHEMA = "version bigint"

    def __init__(self, path: str, keys: list[str], schema: StructType):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self._marks_ready = False

    def _marks(self, spark: SparkSession) -> str:
        marks = f"{self.path}/_committed"
        if not self._marks_ready:
            # Appending nothing creates the marker folder once, so it can be read.
            spark.createDataFrame([], self.MARKER_SCHEMA).write.mode("append").parquet(marks)
            self._marks_ready = True
        return marks

    def _latest_version(self, spark: SparkSession, below: int | None = None) -> int | None:
        marks = spark.read.schema(self.MARKER_SCHEMA).parquet(self._marks(spark))
        if below is not None:
            marks = marks.where(F.col("version") < below)
        return marks.agg(F.max("version")).first()[0]

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame:
        version = self._latest_version(spark, below)
        if version is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.parquet(f"{self.path}/version={version}")

    def merge(self, updates: DataFrame, batch_id: int, combine=None) -> None:
        """Upsert ``updates`` into the table as version ``batch_id``.

        Without ``combine`` an updated key's row replaces the stored one.
        ``combine(old, updates)`` may instead compute the merged rows of the
        updated keys from the stored and the incoming rows (joined on the keys).
        """
        spark = updates.sparkSession
        old = self.read(spark, below=batch_id)
        cols = [f.name for f in self.schema.fields]
        updates = updates.persist()  # the batch is read twice below
        changed = combine(old, updates) if combine else updates
        merged = old.join(updates.select(*self.keys), self.keys, "left_anti") \
                    .unionByName(changed.select(*cols))
        self.replace(merged, batch_id)
        updates.unpersist()

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the whole table, as version ``batch_id``."""
        spark = rows.sparkSession
        rows.write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")
        spark.createDataFrame([(batch_id,)], self.MARKER_SCHEMA).write.mode("append") \
             .parquet(self._marks(spark))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch, batch_id)
