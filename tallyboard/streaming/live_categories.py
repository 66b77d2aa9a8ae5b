"""Live category revenue bars as order lines arrive.

Products and categories are static lookups joined to each micro-batch; the running
sum per category name is Structured Streaming's own state (one row per name), and
each batch's complete result is committed as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import millions
from tallyboard.operators.lines import parsed_lines
from tallyboard.streaming.snapshots import SnapshotLog


def category_sums(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    named = (
        parsed_lines(lines)
        .join(products.select(F.col("product_id").alias("product_key"), "category_id"), "product_key")
        .join(categories.select("category_id", "category_name"), "category_id")
    )
    return named.groupBy("category_name").agg(F.sum("revenue").alias("revenue"))


def start_category_stream(
    spark: SparkSession, lines: DataFrame, products: DataFrame, categories: DataFrame, base: str
):
    log = SnapshotLog(spark, f"{base}/categories")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.commit(batch_id, batch)

    return (
        category_sums(lines, products, categories)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def category_bars(spark: SparkSession, base: str) -> DataFrame:
    """The current bars, ordered like the batch breakdown."""
    sums = SnapshotLog(spark, f"{base}/categories").latest()
    if sums is None:
        sums = spark.createDataFrame([], "category_name string, revenue decimal(38,5)")
    return sums.select(
        "category_name", millions(F.col("revenue"), 1).alias("revenue_m")
    ).orderBy(F.desc_nulls_last("revenue_m"), F.asc("category_name"))
