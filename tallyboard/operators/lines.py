"""Order lines with parsed keys and exact revenue, and their pairing with headers.

Two ways to pair lines with their order header, chosen per query:

* ``order_totals`` aggregates lines per order *before* the join.  Lines of one order
  are stored next to each other, so the map-side partial aggregate shrinks the
  shuffle about threefold; the join then meets a hash-partitioned side and unique
  headers.  Used for all-time figures.
* ``paired_lines`` joins line by line.  Used when the header side is filtered (a date
  window): adaptive execution can then broadcast the small header side and the lines
  are never shuffled; otherwise the runtime Bloom filter from the filtered headers
  prunes lines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.keys import parse_key
from tallyboard.functions.money import line_revenue, revenue_sum


def parsed_lines(details: DataFrame, *extra: str) -> DataFrame:
    """order_key, product_key, revenue (exact decimal) plus any ``extra`` columns."""
    return details.select(
        parse_key(F.col("order_id"), "order_id").alias("order_key"),
        parse_key(F.col("product_id"), "product_id").alias("product_key"),
        line_revenue(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias(
            "revenue"
        ),
        *extra,
    )


def per_order(details: DataFrame) -> DataFrame:
    """Lines aggregated per order key: revenue sum (NULL if all NULL) and line count."""
    key = parse_key(F.col("order_id"), "order_id").alias("order_key")
    return details.groupBy(key).agg(
        revenue_sum(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def order_totals(headers: DataFrame, details: DataFrame, *header_cols: str) -> DataFrame:
    """One row per header that has at least one line.

    Columns: order_id, the requested header columns, n_lines, revenue (decimal sum).
    Headers are unique by order_id, so every row is a distinct paired order.
    """
    totals = per_order(details)
    h = headers.select("order_id", *header_cols)
    return h.join(totals, h["order_id"] == totals["order_key"], "inner").drop("order_key")


def paired_lines(headers: DataFrame, details: DataFrame, *header_cols: str) -> DataFrame:
    """Line-level inner join of lines with their headers (repeated lines kept)."""
    lines = parsed_lines(details)
    h = headers.select("order_id", *header_cols)
    return lines.join(h, lines["order_key"] == h["order_id"], "inner")


def selected_order_totals(headers: DataFrame, details: DataFrame, *header_cols: str) -> DataFrame:
    """The rows of ``order_totals`` without n_lines, for headers that a filter has selected: only
    their lines are summed.  The join deals the lines by order, so the sums need no shuffle."""
    names = headers.select("order_id", *header_cols).columns
    return paired_lines(headers, details, *header_cols).groupBy(*names).agg(F.sum("revenue").alias("revenue"))
