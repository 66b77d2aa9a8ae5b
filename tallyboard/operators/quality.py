"""Data-quality reports that explain the dashboard's figures: which lines and orders
each figure leaves out, repeated deliveries, key and country spelling variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.keys import parse_key, plain_key_text
from tallyboard.operators.lines import order_totals, parsed_lines, per_order


def line_revenue(details: DataFrame) -> DataFrame:
    """Every line's parsed keys and net revenue (DOUBLE); nothing joined or dropped."""
    lines = parsed_lines(details)
    return lines.select("order_key", "product_key", F.col("revenue").cast("double"))


def order_totals_report(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Per order with lines: date, country, line count and unrounded revenue."""
    t = order_totals(headers, details, "order_date", "ship_country")
    return t.select(
        "order_id",
        "order_date",
        "ship_country",
        "n_lines",
        F.col("revenue").cast("double").alias("revenue"),
    )


def orders_without_lines(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Headers no line refers to.  Line keys are de-duplicated map-side first."""
    keys = parsed_lines(details).select("order_key").distinct()
    h = headers.select("order_id", "order_date", "ship_country")
    return h.join(keys, h["order_id"] == keys["order_key"], "left_anti")


def orphan_order_lines(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Parsed order keys on lines that have no header, with their lines' totals."""
    lines = parsed_lines(details, "loaded_at")
    per = lines.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("revenue").alias("revenue"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    h = headers.select("order_id")
    return per.join(h, per["order_key"] == h["order_id"], "left_anti").select(
        "order_key",
        "n_lines",
        F.col("revenue").cast("double").alias("revenue"),
        "first_loaded_at",
    )


def _product_status(
    details: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per product key on lines: n_lines, revenue and why it has no category (or NULL)."""
    per = parsed_lines(details).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("revenue").alias("revenue")
    )
    p = products.select(
        F.col("product_id").alias("product_key"), "category_id", F.lit(True).alias("known")
    )
    c = categories.select("category_id", F.lit(True).alias("has_category"))
    joined = per.join(p, "product_key", "left").join(c, "category_id", "left")
    reason = (
        F.when(F.col("known").isNull(), "unknown_product")
        .when(F.col("category_id").isNull(), "no_category")
        .when(F.col("has_category").isNull(), "unknown_category")
    )
    return joined.select("product_key", reason.alias("reason"), "n_lines", "revenue")


def unknown_product_lines(
    details: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Product keys whose lines the category breakdown drops, and why."""
    return (
        _product_status(details, products, categories)
        .where(F.col("reason").isNotNull())
        .select(
            "product_key",
            "reason",
            "n_lines",
            F.col("revenue").cast("double").alias("revenue"),
        )
    )


def revenue_reconciliation(
    headers: DataFrame, details: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Why headline revenue and the category total differ: one row with the revenue of
    all lines, of lines with a header, of lines with a category, and the counts of
    lines without a header or without a category.

    Both checks run on per-key pre-aggregates (per order, per product), so the line
    table is scanned twice but each shuffle carries one row per key.
    """
    orders = per_order(details)
    h = headers.select("order_id", F.lit(True).alias("has_header"))
    by_order = orders.join(h, orders["order_key"] == h["order_id"], "left").agg(
        F.sum("revenue").alias("all_lines"),
        F.sum(F.when(F.col("has_header"), F.col("revenue"))).alias("with_order"),
        F.sum(F.when(F.col("has_header").isNull(), F.col("n_lines")).otherwise(0)).alias(
            "orphan_lines"
        ),
    )
    by_product = _product_status(details, products, categories).agg(
        F.sum(F.when(F.col("reason").isNull(), F.col("revenue"))).alias("with_category"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n_lines")).otherwise(0)).alias(
            "unknown_product_lines"
        ),
    )
    # Two one-row aggregates combined by a union and a global aggregate (no join).
    none = F.lit(None)
    both = by_order.select(
        "all_lines",
        "with_order",
        none.cast("decimal(38,5)").alias("with_category"),
        "orphan_lines",
        none.cast("bigint").alias("unknown_product_lines"),
    ).unionByName(
        by_product.select(
            none.cast("decimal(38,5)").alias("all_lines"),
            none.cast("decimal(38,5)").alias("with_order"),
            "with_category",
            none.cast("bigint").alias("orphan_lines"),
            "unknown_product_lines",
        )
    )
    zero = F.lit(0.0)
    return both.agg(
        F.coalesce(F.sum("all_lines").cast("double"), zero).alias("all_lines"),
        F.coalesce(F.sum("with_order").cast("double"), zero).alias("with_order"),
        F.coalesce(F.sum("with_category").cast("double"), zero).alias("with_category"),
        F.coalesce(F.sum("orphan_lines"), F.lit(0)).cast("bigint").alias("orphan_lines"),
        F.coalesce(F.sum("unknown_product_lines"), F.lit(0))
        .cast("bigint")
        .alias("unknown_product_lines"),
    )


def duplicate_order_lines(details: DataFrame) -> DataFrame:
    """Line rows delivered more than once as identical rows, with their copy count.

    Grouping on all six columns treats NULLs as equal and compares text exactly.
    """
    cols = ["order_id", "product_id", "unit_price", "quantity", "discount", "loaded_at"]
    return (
        details.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def padded_line_keys(details: DataFrame) -> DataFrame:
    """Key texts that differ from the plain decimal form of their integer.

    One scan finds those of both columns, and only the few odd texts are shuffled.
    """
    keys = F.array(
        *(
            F.struct(F.lit(c).alias("column"), F.col(c).alias("raw"), parse_key(F.col(c), c).alias("key"))
            for c in ("order_id", "product_id")
        )
    )
    odd = details.select(F.inline(F.filter(keys, lambda k: k["raw"] != plain_key_text(k["key"]))))
    return odd.groupBy("column", "raw", "key").agg(F.count(F.lit(1)).alias("lines"))


def country_spelling_variants(headers: DataFrame) -> DataFrame:
    """Stored ship_country texts that share a normal form (trimmed of white space,
    lower-cased) with another stored text.  Abbreviations are not matched."""
    per_text = (
        headers.where(F.col("ship_country").isNotNull())
        .groupBy("ship_country")
        .agg(F.count(F.lit(1)).alias("orders"))
        # (?U): Unicode white space (e.g. no-break space) is trimmed too.
        .withColumn(
            "normal", F.lower(F.regexp_replace("ship_country", r"(?U)^\s+|\s+$", ""))
        )
    )
    spellings = per_text.groupBy("normal").agg(F.collect_list(F.struct("ship_country", "orders")).alias("texts"))
    return (
        spellings.where(F.size("texts") > 1)
        .select("normal", F.inline("texts"))
        .select("ship_country", "normal", "orders")
    )
