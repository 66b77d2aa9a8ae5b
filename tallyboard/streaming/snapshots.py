"""A log of per-batch snapshots for ``foreachBatch`` sinks.

Batch N writes its full result to ``<base>/snapshots/batch_id=N`` (overwriting any
partial attempt) and then a one-row commit marker to ``<base>/commits/batch_id=N``.
Readers only trust committed batches.  Re-running batch N with the same input (what
Structured Streaming does after a failure) produces the same snapshot, so the sink is
exactly-once end to end.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotLog:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _snapshot_path(self, batch_id: int) -> str:
        return f"{self.base}/snapshots/batch_id={batch_id}"

    def last_committed(self, before: int | None = None) -> int | None:
        """The highest committed batch id (below ``before`` when given)."""
        try:
            commits = self.spark.read.parquet(f"{self.base}/commits")
        except AnalysisException:
            return None
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        row = commits.agg(F.max("batch_id").alias("b")).first()
        return None if row is None or row["b"] is None else int(row["b"])

    def read(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self._snapshot_path(batch_id))

    def previous(self, batch_id: int) -> DataFrame | None:
        """The snapshot a batch builds on: the last one committed before it."""
        last = self.last_committed(before=batch_id)
        return None if last is None else self.read(last)

    def latest(self) -> DataFrame | None:
        last = self.last_committed()
        return None if last is None else self.read(last)

    def commit(self, batch_id: int, snapshot: DataFrame) -> None:
        snapshot.write.mode("overwrite").parquet(self._snapshot_path(batch_id))
        self.spark.range(1).select(F.lit(batch_id).alias("batch_id")).write.mode(
            "overwrite"
        ).parquet(f"{self.base}/commits/batch_id={batch_id}/")
