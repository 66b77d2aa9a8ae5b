"""The curated line-level sales fact table and the dashboard figures read from it.

Building the table does the key parsing and the header and category joins once;
the dashboard figures then read one table with no joins, and the monthly trend reads
only the partitions of its window.

Besides the published columns, the table stores ``has_header`` (a line whose order
has no header and a line whose header has a NULL date and a NULL country look the
same otherwise), the partition column ``order_month`` ('yyyy-MM', NULL for no date) and
``exact_revenue``.  The sums below read that decimal, since a DOUBLE does not hold the
revenue of a line with a very large price exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.keys import parse_key
from tallyboard.functions.money import line_revenue, millions
from tallyboard.functions.periods import (
    month_key,
    month_label,
    month_spine,
    trailing_month_bounds,
    trunc_month,
)
from tallyboard.operators.sales import kpis_from_orders, revenue_by_category_from_sums

FACT_COLUMNS = [
    "order_key",
    "product_key",
    "order_date",
    "ship_country",
    "category_name",
    "revenue",
    "loaded_at",
]
LINE_REVENUE = "decimal(29,5)"


def curated_lines(
    headers: DataFrame, details: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """One row per order line: parsed keys, its header's date and country, its
    product's category name, its revenue, load time, header flag and order month.

    Headers, products and categories are unique by key, so the left joins never
    multiply lines.  Join strategies are left to the planner: the small product and
    category tables are broadcast by size; headers are joined by shuffle (adaptive
    execution splits a skewed order key).
    """
    lines = details.select(
        parse_key(F.col("order_id"), "order_id").alias("order_key"),
        parse_key(F.col("product_id"), "product_id").alias("product_key"),
        line_revenue(F.col("unit_price"), F.col("quantity"), F.col("discount"))
        .cast(LINE_REVENUE)
        .alias("exact_revenue"),
        "loaded_at",
    ).withColumn("revenue", F.col("exact_revenue").cast("double"))
    h = headers.select(
        F.col("order_id").alias("order_key"),
        "order_date",
        "ship_country",
        F.lit(True).alias("has_header"),
    )
    p = products.select(F.col("product_id").alias("product_key"), "category_id")
    c = categories.select("category_id", "category_name")
    return (
        lines.join(h, "order_key", "left")
        .join(p, "product_key", "left")
        .join(c, "category_id", "left")
        .select(
            *FACT_COLUMNS,
            "exact_revenue",
            F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
            month_key(trunc_month(F.col("order_date"))).alias("order_month"),
        )
    )


def write_fact_table(curated: DataFrame, path: str) -> None:
    """Write the table partitioned by order month.

    The rebalance hint lets adaptive execution cut each month into files of the
    advisory size (splitting a big month, merging small ones) instead of one file
    per task and month.
    """
    curated.hint("rebalance", "order_month").write.mode("errorifexists").partitionBy(
        "order_month"
    ).parquet(path)


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def sales_kpis_from_fact(fact: DataFrame) -> DataFrame:
    """The headline figures from the fact table (same row as from the raw tables)."""
    orders = (
        fact.where("has_header")
        .groupBy("order_key", "ship_country")
        .agg(F.sum("exact_revenue").alias("revenue"))
    )
    return kpis_from_orders(orders)


def monthly_revenue_from_fact(
    spark: SparkSession, fact: DataFrame, as_of=None, months: int = 12
) -> DataFrame:
    """The twelve-month trend from the fact table; reads only the window's partitions."""
    first, last = trailing_month_bounds(as_of, months)
    window = fact.where(
        (F.col("order_month") >= month_key(first))
        & (F.col("order_month") <= month_key(last))
        & F.col("has_header")
    )
    by_month = window.groupBy(F.to_date(F.col("order_month"), "yyyy-MM").alias("month")).agg(
        F.sum("exact_revenue").alias("revenue")
    )
    return (
        month_spine(spark, first, last)
        .join(F.broadcast(by_month), "month", "left")
        .select(
            month_key(F.col("month")).alias("month"),
            month_label(F.col("month")).alias("label"),
            F.coalesce(millions(F.col("revenue"), 2), F.lit(0.0)).alias("revenue_m"),
        )
        .orderBy("month")
    )


def revenue_by_category_from_fact(fact: DataFrame) -> DataFrame:
    """The category breakdown from the fact table (lines with a known category)."""
    sums = (
        fact.where(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(F.sum("exact_revenue").alias("revenue"))
    )
    return revenue_by_category_from_sums(sums)
