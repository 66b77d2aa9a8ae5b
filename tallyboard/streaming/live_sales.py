"""Live sales figures while order headers and lines keep arriving.

Lines may arrive long before or after their header, so no pair may ever be dropped for
lateness.  Each batch lands its headers, and its lines summed per order, in tables of its own.
The orders that it touched are then looked up in what earlier batches landed, and the change
of their contribution to the figures is added to one row per month and country.  KPIs and the
monthly trend are read from these rows.

All of this is joins and sums of built-in operators.  A batch that runs again after a failure
writes its tables anew and starts from the totals of the batch before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.keys import parse_key
from tallyboard.functions.money import line_revenue, millions, ratio, round_half_up
from tallyboard.functions.periods import (
    month_key,
    month_label,
    month_spine,
    trailing_month_bounds,
    trunc_month,
)
from tallyboard.streaming.snapshots import SnapshotLog

REVENUE = "decimal(38,5)"
TOTALS = f"month string, ship_country string, revenue {REVENUE}, n_revenue bigint, orders bigint"
LANDED = (
    f"order_key bigint, is_header boolean, month string, ship_country string, revenue {REVENUE}, "
    "n_revenue bigint, n_lines bigint, batch_id bigint"
)


def order_events(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers and lines as one stream of per-order events.

    month is the header's order month as 'yyyy-MM-01' (NULL for a NULL date).
    """
    h = headers.select(
        F.col("order_id").alias("order_key"),
        F.lit(True).alias("is_header"),
        F.date_format(trunc_month(F.col("order_date")), "yyyy-MM-dd").alias("month"),
        "ship_country",
    )
    ln = lines.select(
        parse_key(F.col("order_id"), "order_id").alias("order_key"),
        F.lit(False).alias("is_header"),
        line_revenue(F.col("unit_price"), F.col("quantity"), F.col("discount")).cast(REVENUE).alias("revenue"),
    )
    return h.unionByName(ln, allowMissingColumns=True)


def summed_by_order(events: DataFrame) -> DataFrame:
    """One row per order for its header, and one for the sums of its lines."""
    return events.groupBy("order_key", "is_header").agg(
        F.max("month").alias("month"),
        F.max("ship_country").alias("ship_country"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.count("revenue").alias("n_revenue"),
        F.count_if(~F.col("is_header")).alias("n_lines"),
    )


def contribution_changes(landed: DataFrame, batch_id: int) -> DataFrame:
    """Per month and country: how the orders that a batch touched changed (revenue, n_revenue,
    orders).  An order counts from the batch on that brings the second of header and lines.

    landed: the rows of summed_by_order of all batches so far.  Order keys rise with time, so
    the range of the batch's keys lets the scan of earlier batches skip most files and row groups.
    """
    new = landed.where(F.col("batch_id") == batch_id)
    bounds = new.agg(F.min("order_key"), F.max("order_key")).head()
    earlier = landed.where((F.col("batch_id") < batch_id) & F.col("order_key").between(*bounds))
    known = earlier.join(new.select("order_key").distinct(), "order_key", "left_semi")
    before = F.col("batch_id") < batch_id
    orders = new.unionByName(known).groupBy("order_key").agg(
        F.max("month").alias("month"),
        F.max("ship_country").alias("ship_country"),
        *(
            figure
            for name, when in (("old", before), ("new", F.lit(True)))
            for figure in (
                (F.count_if(when & F.col("is_header")) * F.sum(F.when(when, F.col("n_lines"))) > 0).alias(f"{name}_paired"),
                F.sum(F.when(when, F.col("revenue"))).alias(f"{name}_revenue"),
                F.sum(F.when(when, F.col("n_revenue"))).alias(f"{name}_n_revenue"),
            )
        ),
    )

    def change(figure: str):
        part = lambda name: F.when(F.col(f"{name}_paired"), F.coalesce(f"{name}_{figure}", F.lit(0))).otherwise(0)
        return F.sum(part("new") - part("old"))

    became = F.col("new_paired").cast("int") - F.coalesce("old_paired", F.lit(False)).cast("int")
    return orders.where("new_paired").groupBy("month", "ship_country").agg(
        change("revenue").cast(REVENUE).alias("revenue"),
        change("n_revenue").alias("n_revenue"),
        F.sum(became).alias("orders"),
    )


def merge_totals(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Totals per (month, country) after adding a batch's changes (union + sum, so
    NULL month and NULL country group like any other value)."""
    both = changes if previous is None else previous.unionByName(changes)
    return both.groupBy("month", "ship_country").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("n_revenue").alias("n_revenue"),
        F.sum("orders").alias("orders"),
    )


def start_totals_stream(
    spark: SparkSession,
    headers: DataFrame,
    lines: DataFrame,
    base: str,
    publish: Callable[[DataFrame], DataFrame] | None = None,
):
    """Follow both streams until the available input is consumed; totals snapshots go to
    ``<base>/totals``.  When ``publish`` is given, each batch also commits ``publish(totals)`` -
    the figure as it stands after that batch - to ``<base>/published``.  Returns the query."""
    log = SnapshotLog(spark, f"{base}/totals")
    published = SnapshotLog(spark, f"{base}/published")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = summed_by_order(batch).sortWithinPartitions("order_key")
        rows.write.mode("overwrite").parquet(f"{base}/orders/batch_id={batch_id}")
        landed = spark.read.schema(LANDED).parquet(f"{base}/orders")
        log.commit(batch_id, merge_totals(log.previous(batch_id), contribution_changes(landed, batch_id)))
        if publish is not None:
            published.commit(batch_id, publish(log.read(batch_id)))

    return (
        order_events(headers, lines)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def latest_totals(spark: SparkSession, base: str) -> DataFrame:
    totals = SnapshotLog(spark, f"{base}/totals").latest()
    return spark.createDataFrame([], TOTALS) if totals is None else totals


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """The headline row from (month, country) totals; same result as the batch job."""
    agg = totals.agg(
        F.sum("revenue").alias("total"),
        F.sum("n_revenue").alias("n_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.count_distinct(
            F.when(F.col("orders") > 0, F.col("ship_country"))
        ).alias("countries"),
    )
    total = F.when(F.col("n_revenue") > 0, F.col("total"))
    return agg.select(
        round_half_up(total, 0).alias("total_revenue"),
        "total_orders",
        ratio(total, F.col("total_orders"), 2).alias("avg_order_value"),
        "countries",
    )


def monthly_from_totals(
    spark: SparkSession, totals: DataFrame, as_of=None, months: int = 12
) -> DataFrame:
    """The twelve-month trend from (month, country) totals."""
    first, last = trailing_month_bounds(as_of, months)
    by_month = (
        totals.where(F.col("month").isNotNull())
        .groupBy(F.to_date("month").alias("month"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("n_revenue").alias("n_revenue"))
    )
    return (
        month_spine(spark, first, last)
        .join(by_month, "month", "left")
        .select(
            month_key(F.col("month")).alias("month"),
            month_label(F.col("month")).alias("label"),
            F.coalesce(
                millions(F.when(F.col("n_revenue") > 0, F.col("revenue")), 2), F.lit(0.0)
            ).alias("revenue_m"),
        )
        .orderBy("month")
    )
