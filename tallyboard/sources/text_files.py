"""Reading source files whole, one row per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def plain_path(file_path: Column) -> Column:
    """A file's path as it was written.  Spark reports paths as URLs, where a space is '%20'."""
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))


def read_whole_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: (path, content) with the file's whole text.

    Files are read whole (``wholetext``), never split into lines, so a declaration
    that spans lines or a file without a final newline stays intact.  Spark skips
    empty files and names starting with '_' or '.'.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path, wholetext=True)
        .select(plain_path(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("content"))
    )


def read_dashboard_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file of a checked-out dashboards tree, read whole: (path, content,
    modified_at) with ``path`` relative to ``root`` (e.g. 'boards/x/manifest.json'),
    the same shape as the manifest and component file tables."""
    base = root.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(base, wholetext=True)
        .select(
            plain_path(F.col("_metadata.file_path")).alias("file_path"),
            F.col("value").alias("content"),
            F.col("_metadata.file_modification_time").alias("ts"),
        )
    )
    start = F.instr(F.col("file_path"), F.lit(base + "/")) + F.lit(len(base) + 1)
    return files.select(
        F.col("file_path").substr(start, F.lit(1 << 20)).alias("path"),
        "content",
        F.col("ts").cast("timestamp_ntz").alias("modified_at"),
    )
