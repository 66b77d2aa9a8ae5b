"""Dense ranking without a single-partition window.

A window ordered over a whole table sends every row to one task.  Here the distinct
values are range-partitioned in rank order, each range numbers its values locally,
and each value's rank adds the number of values in all earlier ranges (a per-range
count, one row per range).  The range layout is checkpointed once so both passes see
exactly the same ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(df: DataFrame, value: str, rank: str = "rank") -> DataFrame:
    """``df`` with ``rank``: 1 for the largest ``value``, dense over distinct values,
    NULL ranked last (after every value)."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.desc_nulls_last(value)
    ranged = (
        df.select(value)
        .distinct()
        .repartitionByRange(n, order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(order))
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: a tiny ordered window.
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    ranks = local.join(F.broadcast(offsets), "_range").select(
        F.col(value).alias("_value"), (F.col("_local") + F.col("_offset")).cast("int").alias(rank)
    )
    return df.join(ranks, df[value].eqNullSafe(ranks["_value"]), "left").drop("_value")
