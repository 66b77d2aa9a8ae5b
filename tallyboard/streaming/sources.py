"""Streaming reads of the declared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyboard.sources import schemas


def stream_table(
    spark: SparkSession, location: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files of table ``name`` under ``location`` as a stream, with
    the table's declared schema.  The table is ``<name>.parquet``, a file or a folder of
    part files as batch jobs read it, or files ``<name>-<number>.parquet`` that keep
    arriving.  New files are picked up as they appear."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{location.rstrip('/')}/{name}{{,-[0-9]*}}.parquet")
