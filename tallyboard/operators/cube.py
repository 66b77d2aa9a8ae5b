"""Sales figures for every combination of month, country and category, with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyboard.functions.periods import month_key, trunc_month
from tallyboard.operators.lines import parsed_lines

_SUM = "decimal(38,5)"


def sales_cells(headers: DataFrame, details: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """The finest cells of the cube, from one pass over the lines: revenue and distinct orders
    per month, country and category, and per month and country alone (by_category false).

    An order has one month and one country but can span categories.  So its orders add up over
    the first two only, and it is counted once for each of its categories and once for itself.

    Lines and headers meet sorted by order, and an order is counted at its first line.  So a task
    keeps no table of its orders in memory, only its sorts, which can go to disk.
    """
    month = month_key(trunc_month(F.col("order_date"))).alias("month")
    by_order = Window.partitionBy("order_id").orderBy("month", "ship_country")
    h = headers.select("order_id", month, "ship_country").withColumn("first_copy", _first_of_equals(by_order))
    by_key = Window.partitionBy("order_key").orderBy("category_name")
    lines = (
        parsed_lines(details)
        .join(products.select(F.col("product_id").alias("product_key"), "category_id"), "product_key", "left")
        .join(categories.select("category_id", "category_name"), "category_id", "left")
        .select("order_key", "category_name", "revenue")
        .withColumn("first_in_order", F.row_number().over(by_key) == 1)
        .withColumn("first_in_category", _first_of_equals(by_key))
    )
    by_category = F.grouping("category_name") == 0
    first = F.when(by_category, F.count_if(F.col("first_copy") & F.col("first_in_category"))).otherwise(
        F.count_if(F.col("first_copy") & F.col("first_in_order"))
    )
    cell = ["month", "ship_country", "category_name"]
    cells = lines.join(h, F.col("order_key") == F.col("order_id")).groupingSets([cell, cell[:2]], *cell)
    return cells.agg(
        by_category.alias("by_category"), F.sum("revenue").cast(_SUM).alias("revenue"), first.alias("orders")
    ).select("by_category", *cell, "revenue", "orders")


def _first_of_equals(window: WindowSpec) -> Column:
    """Whether a row is the first of those that the window's order holds equal."""
    return F.row_number().over(window) == F.rank().over(window)


def sales_cube(cells: DataFrame) -> DataFrame:
    """All 8 subsets of month, country and category from the finest cells.  by_month, by_country
    and by_category tell a subtotal from a group whose value is NULL.  The row split by nothing
    always exists."""
    revenue = F.sum("revenue").cast("double").alias("revenue")
    orders = F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders")
    countries = F.count_distinct("ship_country").alias("countries")
    # every cell knows whether it is split by category, so only the other two are summed up
    category = ["by_category", "category_name"]
    sets = [[*category, *rest] for rest in (["month", "ship_country"], ["month"], ["ship_country"], [])]
    by = [(F.grouping(c) == 0).alias(name) for name, c in (("by_month", "month"), ("by_country", "ship_country"))]
    split = cells.groupingSets(sets, *category, "month", "ship_country").agg(*by, revenue, orders, countries)
    nothing = [F.lit(False).alias(name) for name in ("by_month", "by_country", "by_category")]
    total = cells.where(~F.col("by_category")).agg(revenue, orders, countries).select("*", *nothing)
    cube = split.where("by_month OR by_country OR by_category").unionByName(total, allowMissingColumns=True)
    return cube.select(
        "by_month", "by_country", "by_category", "month", "ship_country", "category_name", "revenue", "orders", "countries"
    )
