"""Display tables for the sales dashboard: tiles, chart series and the combined panel
table.  Inputs are the small results of the figure queries; all formatting is
built-in Column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tallyboard.functions.formatting import compact_currency, format_count, millions_label
from tallyboard.functions.money import null_to_zero

TILE_LABELS = ["Total Revenue", "Total Orders", "Avg Order Value", "Countries"]


def kpi_tiles(kpis: DataFrame) -> DataFrame:
    """The four headline tiles (position, label, value) from the one KPI row."""
    tiles = F.array(
        F.struct(F.lit(1).alias("position"), F.lit(TILE_LABELS[0]).alias("label"),
                 compact_currency(F.col("total_revenue")).alias("value")),
        F.struct(F.lit(2).alias("position"), F.lit(TILE_LABELS[1]).alias("label"),
                 format_count(F.col("total_orders")).alias("value")),
        F.struct(F.lit(3).alias("position"), F.lit(TILE_LABELS[2]).alias("label"),
                 compact_currency(F.col("avg_order_value")).alias("value")),
        F.struct(F.lit(4).alias("position"), F.lit(TILE_LABELS[3]).alias("label"),
                 format_count(F.col("countries"), grouped=False).alias("value")),
    )
    return kpis.select(F.inline(tiles)).select(
        F.col("position").cast("int"), "label", "value"
    )


def monthly_revenue_series(monthly: DataFrame) -> DataFrame:
    """Line-chart points from the monthly trend: label, revenue, tooltip, axis text.

    The trend has one row per month of a bounded window, so numbering its rows in a
    single ordered window is cheap.
    """
    revenue = null_to_zero(F.col("revenue_m"))
    return monthly.select(
        F.row_number().over(Window.orderBy("month")).cast("int").alias("position"),
        F.col("label"),
        revenue.alias("revenue"),
        millions_label(revenue, 2).alias("tooltip"),
        millions_label(revenue).alias("axis"),
    )


def category_revenue_series(by_category: DataFrame) -> DataFrame:
    """Bar-chart points in ranking order: name, revenue, tooltip (one category name
    per row, so the ordered window is small)."""
    revenue = null_to_zero(F.col("revenue_m"))
    order = Window.orderBy(F.desc_nulls_last("revenue_m"), F.asc("category_name"))
    return by_category.select(
        F.row_number().over(order).cast("int").alias("position"),
        F.coalesce(F.col("category_name").cast("string"), F.lit("null")).alias("name"),
        revenue.alias("revenue"),
        millions_label(revenue, 1).alias("tooltip"),
    )


def dashboard_panels(tiles: DataFrame, monthly: DataFrame, category: DataFrame) -> DataFrame:
    """The whole dashboard as one display table (panel, position, label, value)."""
    return (
        tiles.select(F.lit("kpi").alias("panel"), "position", "label", "value")
        .unionByName(
            monthly.select(
                F.lit("monthly").alias("panel"), "position", "label",
                F.col("tooltip").alias("value"),
            )
        )
        .unionByName(
            category.select(
                F.lit("category").alias("panel"), "position",
                F.col("name").alias("label"), F.col("tooltip").alias("value"),
            )
        )
    )
