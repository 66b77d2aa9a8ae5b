"""The sales dashboard's figures: headline KPIs, monthly trend, category breakdown
and their splits by country, category, product and month.

Every function takes the raw DataFrames (order_headers, order_details, products,
categories) and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.money import as_sum, millions, ratio, round_half_up
from tallyboard.functions.periods import (
    in_months,
    month_key,
    month_label,
    month_spine,
    month_spine_between,
    trailing_month_bounds,
    trunc_month,
)
from tallyboard.operators.lines import order_totals, paired_lines, parsed_lines, selected_order_totals
from tallyboard.operators.ranking import dense_rank_desc



def kpis_from_orders(orders: DataFrame) -> DataFrame:
    """The four headline figures from one row per paired order (order_id, revenue,
    ship_country).  Always one row; (NULL, 0, NULL, 0) on no orders."""
    agg = orders.agg(
        F.sum("revenue").alias("total"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("ship_country").alias("countries"),
    )
    return agg.select(
        round_half_up(F.col("total"), 0).alias("total_revenue"),
        F.col("total_orders"),
        ratio(F.col("total"), F.col("total_orders"), 2).alias("avg_order_value"),
        F.col("countries"),
    )


def sales_kpis(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Net revenue, orders with lines, average order value and ship countries, all time.

    Only lines whose order has a header count, and only orders that have lines.
    Countries are compared as stored text; NULL is not a country.
    """
    return kpis_from_orders(order_totals(headers, details, "ship_country"))


def sales_kpis_for_period(headers: DataFrame, details: DataFrame, start, stop) -> DataFrame:
    """Headline figures over orders with start <= order_date < stop."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(stop).cast("timestamp_ntz")
    h = headers.where((F.col("order_date") >= lo) & (F.col("order_date") < hi))
    return kpis_from_orders(selected_order_totals(h, details, "ship_country"))


def sales_kpis_as_loaded(headers: DataFrame, details: DataFrame, cutoff) -> DataFrame:
    """Headline figures as they stood at ``cutoff``: only rows loaded by then count."""
    ts = F.lit(cutoff).cast("timestamp_ntz")
    return sales_kpis(
        headers.where(F.col("loaded_at") <= ts), details.where(F.col("loaded_at") <= ts)
    )


def approx_distinct(col, lg_k: int = 16) -> Column:
    """Distinct count from a mergeable HyperLogLog sketch (Apache DataSketches).

    With 2^16 buckets the relative standard error is about 0.4%, and the sketch
    keeps exact hash lists while a group is small, so small groups are counted
    exactly instead of suffering bucket collisions.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def sales_kpis_approx(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Headline figures whose counts may be approximate.

    Revenue needs one row per order anyway, and counting these rows costs nothing.  So all
    figures are exact; a sketch would only add work.
    """
    return sales_kpis(headers, details)


def _window_pairs(headers: DataFrame, details: DataFrame, as_of, months: int, *cols: str):
    first, last = trailing_month_bounds(as_of, months)
    h = headers.where(in_months(F.col("order_date"), first, last)).select(
        "order_id", trunc_month(F.col("order_date")).alias("month"), *cols
    )
    return first, last, paired_lines(h, details, "month", *cols)


def monthly_revenue(
    spark: SparkSession, headers: DataFrame, details: DataFrame, as_of=None, months: int = 12
) -> DataFrame:
    """Revenue in millions (2 dp) for each of the last ``months`` calendar months up to
    as_of (whole months), empty months as 0, oldest first."""
    first, last, pairs = _window_pairs(headers, details, as_of, months)
    by_month = pairs.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    spine = month_spine(spark, first, last)
    # At most ``months`` rows by construction, so broadcasting it is always safe.
    return (
        spine.join(F.broadcast(by_month), "month", "left")
        .select(
            month_key(F.col("month")).alias("month"),
            month_label(F.col("month")).alias("label"),
            F.coalesce(millions(F.col("revenue"), 2), F.lit(0.0)).alias("revenue_m"),
        )
        .orderBy("month")
    )


def monthly_revenue_all_time(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Monthly revenue from the earliest to the latest order month, gap months 0."""
    bounds = headers.agg(
        trunc_month(F.min("order_date")).alias("first"),
        trunc_month(F.max("order_date")).alias("last"),
    )
    spine = month_spine_between(bounds)
    pairs = order_totals(
        headers.where(F.col("order_date").isNotNull()),
        details,
        trunc_month(F.col("order_date")).alias("month"),
    )
    by_month = pairs.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    return (
        spine.join(by_month, "month", "left")
        .select(
            month_key(F.col("month")).alias("month"),
            month_label(F.col("month")).alias("label"),
            F.coalesce(millions(F.col("revenue"), 2), F.lit(0.0)).alias("revenue_m"),
        )
        .orderBy("month")
    )


def revenue_by_category(
    details: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Revenue in millions (1 dp) per category name, largest first, ties by name.

    Lines are summed per product before meeting the dimensions, so the hot product's
    lines collapse in the map-side partial aggregate and the dimension joins see one
    row per product.  Lines of unknown products or categories drop out; headers are
    not read.
    """
    per_product = (
        parsed_lines(details)
        .groupBy("product_key")
        .agg(F.sum("revenue").alias("revenue"))
    )
    named = per_product.join(
        products.select(F.col("product_id").alias("product_key"), "category_id"),
        "product_key",
    ).join(categories.select("category_id", "category_name"), "category_id")
    return revenue_by_category_from_sums(
        named.groupBy("category_name").agg(F.sum("revenue").alias("revenue"))
    )


def revenue_by_category_from_sums(sums: DataFrame) -> DataFrame:
    """Exact revenue sums per category name -> millions (1 dp), ranked, ties by name."""
    return sums.select(
        "category_name", millions(F.col("revenue"), 1).alias("revenue_m")
    ).orderBy(F.desc_nulls_last("revenue_m"), F.asc("category_name"))


def _revenue_by_place(headers: DataFrame, details: DataFrame, *place: str) -> DataFrame:
    """Headline figures per ship place (exact text, NULL a value of its own)."""
    orders = order_totals(headers, details, *place)
    agg = orders.groupBy(*place).agg(F.sum("revenue").alias("total"), F.count(F.lit(1)).alias("orders"))
    return agg.select(
        *place,
        round_half_up(F.col("total"), 0).alias("revenue"),
        "orders",
        ratio(F.col("total"), F.col("orders"), 2).alias("avg_order_value"),
    ).orderBy(F.desc_nulls_last("revenue"), *(F.asc_nulls_last(c) for c in place))


def revenue_by_country(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Headline figures per ship country, largest revenue first."""
    return _revenue_by_place(headers, details, "ship_country")


def revenue_by_city(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Headline figures per ship country and city, largest revenue first."""
    return _revenue_by_place(headers, details, "ship_country", "ship_city")


def _by_month(figures: list[str]) -> Column:
    """Rows of one group as a map from month to a struct of figures."""
    return F.map_from_entries(F.collect_list(F.struct("month", F.struct(*figures))))


def monthly_revenue_by_country(
    headers: DataFrame, details: DataFrame, as_of=None, months: int = 12
) -> DataFrame:
    """Twelve-month trend per ship country: every month for every country that has
    pairs in the window (NULL country included), zeros where empty."""
    first, last = trailing_month_bounds(as_of, months)
    h = headers.where(in_months(F.col("order_date"), first, last))
    orders = selected_order_totals(
        h, details, trunc_month(F.col("order_date")).alias("month"), "ship_country"
    )
    cells = orders.groupBy("month", "ship_country").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    # Gaps are filled from each country's own months, so the lines are read once.
    by_country = cells.groupBy("ship_country").agg(_by_month(["revenue", "orders"]).alias("cells"))
    spine = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    cell = F.col("cells")[F.col("month")]
    return by_country.select("ship_country", "cells", spine).select(
        month_key(F.col("month")).alias("month"),
        "ship_country",
        F.coalesce(millions(cell["revenue"], 2), F.lit(0.0)).alias("revenue_m"),
        F.coalesce(cell["orders"], F.lit(0).cast("bigint")).alias("orders"),
    )


def monthly_revenue_by_category(
    headers: DataFrame,
    details: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    as_of=None,
    months: int = 12,
) -> DataFrame:
    """Twelve-month trend per category name: months x all category names, 0 if empty."""
    first, last, pairs = _window_pairs(headers, details, as_of, months)
    per_product = pairs.groupBy("month", "product_key").agg(F.sum("revenue").alias("revenue"))
    named = per_product.join(
        products.select(F.col("product_id").alias("product_key"), "category_id"),
        "product_key",
    ).join(categories.select("category_id", "category_name"), "category_id")
    cells = named.groupBy("month", "category_name").agg(F.sum("revenue").alias("revenue"))
    grid = (
        categories.select("category_name")
        .distinct()
        .select(
            "category_name",
            F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"),
        )
    )
    return grid.join(cells, ["month", "category_name"], "left").select(
        month_key(F.col("month")).alias("month"),
        "category_name",
        F.coalesce(millions(F.col("revenue"), 2), F.lit(0.0)).alias("revenue_m"),
    )


def monthly_kpis(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Headline figures per calendar month over the whole history, gap months as
    zero revenue and zero orders."""
    orders = order_totals(
        headers.where(F.col("order_date").isNotNull()),
        details,
        trunc_month(F.col("order_date")).alias("month"),
        "ship_country",
    )
    cells = orders.groupBy("month").agg(
        F.sum("revenue").alias("total"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("ship_country").alias("countries"),
    )
    # At most one row per month, so that they fit in one map and the lines are read once.
    figures = ["total", "orders", "countries"]
    history = cells.agg(F.min("month").alias("first"), F.max("month").alias("last"), _by_month(figures).alias("cells"))
    spine = F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    cell = {name: F.col("cells")[F.col("month")][name] for name in figures}
    return history.select("cells", spine).select(
        month_key(F.col("month")).alias("month"),
        F.coalesce(round_half_up(cell["total"], 0), F.lit(0.0)).alias("revenue"),
        F.coalesce(cell["orders"], F.lit(0).cast("bigint")).alias("orders"),
        ratio(cell["total"], cell["orders"], 2).alias("avg_order_value"),
        F.coalesce(cell["countries"], F.lit(0).cast("bigint")).alias("countries"),
    ).orderBy("month")


def revenue_by_product(details: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per product key on any line (known or not), with its share of
    all line revenue and a dense rank (NULL revenue last).

    Unknown product ids keep growing with the data, so the rank is computed by a
    distributed dense rank, not a single ordered window.
    """
    per_product = (
        parsed_lines(details, "quantity")
        .groupBy("product_key")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .checkpoint()  # for the total, the ranking and the rows
    )
    total = per_product.agg(F.sum("revenue")).scalar()
    named = per_product.join(
        products.select(F.col("product_id").alias("product_key"), "product_name"),
        "product_key",
        "left",
    )
    return dense_rank_desc(named, "revenue").select(
        "product_key",
        "product_name",
        "n_lines",
        F.col("units").cast("bigint").alias("units"),
        F.col("revenue").cast("double").alias("revenue"),
        F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("share"),
        "rank",
    )


def late_revenue_by_month(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Per order month: revenue, and the part (and line count) loaded on or after the
    first instant of the following month.

    Lines are pre-aggregated per (order, load month): loaded_at is on or after the
    next month's start exactly when its month is after the order's month.
    """
    lines = parsed_lines(details, trunc_month(F.col("loaded_at")).alias("load_month"))
    per = lines.groupBy("order_key", "load_month").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n_lines")
    )
    h = headers.where(F.col("order_date").isNotNull()).select(
        "order_id", trunc_month(F.col("order_date")).alias("month")
    )
    pairs = per.join(h, per["order_key"] == h["order_id"], "inner")
    late = F.col("load_month") > F.col("month")
    agg = pairs.groupBy("month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(late, F.col("revenue"))).alias("late_revenue"),
        F.sum(F.when(late, F.col("n_lines")).otherwise(0)).alias("late_lines"),
    )
    return agg.select(
        month_key(F.col("month")).alias("month"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("late_revenue").cast("double"), F.lit(0.0)).alias("late_revenue"),
        F.col("late_lines").cast("bigint").alias("late_lines"),
    ).orderBy("month")


def monthly_orders_approx(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct orders per month, and approximately how many customers placed them
    (HyperLogLog sketches, exact while a month is small).

    Lines shrink to one key per order before the shuffle.  Each header that some line refers to
    is one order, so orders are counted exactly; the per-month sketches merge map-side.
    """
    keys = parsed_lines(details).select("order_key").distinct()
    h = headers.where(F.col("order_date").isNotNull())
    paired = h.join(keys, h["order_id"] == keys["order_key"], "left_semi")
    return (
        paired.groupBy(month_key(trunc_month(F.col("order_date"))).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            approx_distinct(F.col("customer_code")).alias("customers"),
        )
        .orderBy("month")
    )


def sales_kpis_by_employee(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Headline figures per employee who took the orders (NULL employee its own row):
    revenue, orders with lines, average order value and ship countries, ranked by
    revenue."""
    orders = order_totals(headers, details, "employee_id", "ship_country")
    agg = orders.groupBy("employee_id").agg(
        F.sum("revenue").alias("total"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("ship_country").alias("countries"),
    )
    return agg.select(
        "employee_id",
        round_half_up(F.col("total"), 0).alias("revenue"),
        "orders",
        ratio(F.col("total"), F.col("orders"), 2).alias("avg_order_value"),
        "countries",
    ).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("employee_id"))


def shipping_delay_by_month(headers: DataFrame) -> DataFrame:
    """Fulfilment per order month: orders, shipped and unshipped counts, and the
    average whole calendar days from order to shipment (2 dp, half up; NULL when
    nothing shipped).  Headers without an order date are left out."""
    h = headers.where(F.col("order_date").isNotNull())
    days = F.datediff(F.to_date("shipped_date"), F.to_date("order_date"))
    agg = h.groupBy(trunc_month(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shipped_date").alias("shipped"),
        F.sum(days).alias("days"),
    )
    return agg.select(
        month_key(F.col("month")).alias("month"),
        "orders",
        "shipped",
        (F.col("orders") - F.col("shipped")).alias("unshipped"),
        ratio(F.col("days"), F.col("shipped"), 2).alias("avg_days_to_ship"),
    ).orderBy("month")


def freight_share_by_country(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Per ship country (exact text, NULL its own row), over orders with lines:
    orders, freight (each order's freight once), net revenue and freight as a
    percentage of revenue (2 dp, half up; NULL when revenue is NULL or 0)."""
    orders = order_totals(headers, details, "ship_country", "freight")
    agg = orders.groupBy("ship_country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("freight").alias("freight"),
        F.sum("revenue").alias("total"),
    )
    pct = F.try_divide(F.col("freight").cast("decimal(20,2)") * 100, as_sum(F.col("total")))
    return agg.select(
        "ship_country",
        "orders",
        F.col("freight").cast("double").alias("freight"),
        round_half_up(F.col("total"), 0).alias("revenue"),
        F.round(pct, 2).cast("double").alias("freight_pct"),
    ).orderBy(F.desc_nulls_last("freight_pct"), F.asc_nulls_last("ship_country"))


def category_mix_by_country(
    headers: DataFrame, details: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per ship country (NULL its own row) and category name: revenue of the paired
    lines with a known category (whole number, half up) and its share of the
    country's categorised revenue in percent (2 dp, half up).

    Lines are summed per (order, product) before the header join, and each
    country's total is a window over at most one row per category name.
    """
    per = parsed_lines(details).groupBy("order_key", "product_key").agg(
        F.sum("revenue").alias("revenue")
    )
    h = headers.select("order_id", "ship_country")
    named = (
        per.join(h, per["order_key"] == h["order_id"], "inner")
        .join(products.select(F.col("product_id").alias("product_key"), "category_id"), "product_key")
        .join(categories.select("category_id", "category_name"), "category_id")
    )
    cells = named.groupBy("ship_country", "category_name").agg(F.sum("revenue").alias("revenue"))
    country_total = F.sum("revenue").over(Window.partitionBy("ship_country"))
    share = F.try_divide(as_sum(F.col("revenue")) * 100, as_sum(country_total))
    return cells.select(
        "ship_country",
        "category_name",
        round_half_up(F.col("revenue"), 0).alias("revenue"),
        F.round(share, 2).cast("double").alias("share_pct"),
    )


def customer_retention_by_month(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Monthly customer cohorts: for customers first ordering (an order with lines and
    a date) in month C, how many order again in each later month.

    Rows: cohort month, activity month, months since the cohort month, customers of
    the cohort active that month, and the cohort's size.  Customer months are
    de-duplicated first, so a frequent customer adds at most one row per month to any
    shuffle.
    """
    keys = parsed_lines(details).select("order_key").distinct()
    active = (
        headers.where(F.col("order_date").isNotNull() & F.col("customer_code").isNotNull())
        .join(keys, F.col("order_id") == F.col("order_key"), "left_semi")
        .select("customer_code", trunc_month(F.col("order_date")).alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_code").agg(F.min("month").alias("cohort"))
    sized = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = (
        active.join(cohorts, "customer_code")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return cells.join(sized, "cohort").select(
        month_key(F.col("cohort")).alias("cohort"),
        month_key(F.col("month")).alias("month"),
        F.months_between(F.col("month"), F.col("cohort")).cast("int").alias("months_since"),
        "customers",
        "cohort_size",
    )


def returns_by_product(details: DataFrame, products: DataFrame) -> DataFrame:
    """Per product key on any line: returned lines (negative quantity), returned and
    sold units, revenue of the returns, and returned units per sold unit (4 dp, half
    up; NULL when nothing sold).  Headers are not read; summed per product
    map-side, so the best seller costs no more than any other product."""
    lines = parsed_lines(details, "quantity")
    q = F.col("quantity")
    per = lines.groupBy("product_key").agg(
        F.count_if(q < 0).alias("returned_lines"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("returned_units"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
        F.sum(F.when(q < 0, F.col("revenue"))).alias("returned_revenue"),
    )
    rate = F.try_divide(
        F.col("returned_units").cast("decimal(20,0)"),
        F.when(F.col("sold_units") > 0, F.col("sold_units")),
    )
    named = per.join(
        products.select(F.col("product_id").alias("product_key"), "product_name"),
        "product_key",
        "left",
    )
    return named.select(
        "product_key",
        "product_name",
        "returned_lines",
        "returned_units",
        "sold_units",
        F.col("returned_revenue").cast("double").alias("returned_revenue"),
        F.round(rate, 4).cast("double").alias("return_rate"),
    )


def discount_depth_by_category(
    details: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per category name, over lines with a known category and a price, quantity and
    discount: revenue before and after discount (whole numbers, half up) and the
    discount share of gross revenue in percent (2 dp, half up)."""
    lines = details.where(
        F.col("unit_price").isNotNull() & F.col("discount").isNotNull()
    )
    per = (
        parsed_lines(lines, (F.col("unit_price") * F.col("quantity")).alias("gross"))
        .groupBy("product_key")
        .agg(F.sum("gross").alias("gross"), F.sum("revenue").alias("net"))
    )
    named = per.join(
        products.select(F.col("product_id").alias("product_key"), "category_id"), "product_key"
    ).join(categories.select("category_id", "category_name"), "category_id")
    agg = named.groupBy("category_name").agg(F.sum("gross").alias("gross"), F.sum("net").alias("net"))
    pct = F.try_divide(
        (as_sum(F.col("gross")) - as_sum(F.col("net"))) * 100,
        F.when(F.col("gross") != 0, as_sum(F.col("gross"))),
    )
    return agg.select(
        "category_name",
        round_half_up(F.col("gross"), 0).alias("gross_revenue"),
        round_half_up(F.col("net"), 0).alias("net_revenue"),
        F.round(pct, 2).cast("double").alias("discount_pct"),
    )


def employee_monthly_kpis(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Headline figures per employee (NULL its own row) and calendar month of the
    order, over paired orders with a date; months without orders give no row."""
    orders = order_totals(
        headers.where(F.col("order_date").isNotNull()),
        details,
        "employee_id",
        trunc_month(F.col("order_date")).alias("month"),
        "ship_country",
    )
    agg = orders.groupBy("employee_id", "month").agg(
        F.sum("revenue").alias("total"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("ship_country").alias("countries"),
    )
    return agg.select(
        "employee_id",
        month_key(F.col("month")).alias("month"),
        round_half_up(F.col("total"), 0).alias("revenue"),
        "orders",
        ratio(F.col("total"), F.col("orders"), 2).alias("avg_order_value"),
        "countries",
    )
