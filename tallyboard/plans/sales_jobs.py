"""Sales dashboard jobs over one data share.

The dashboard declares its data as one resource, alias ``sales``; every job resolves
its tables through that alias (see ``sources.tables.DataAliases``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.periods import month_spine_between, trunc_month
from tallyboard.operators import cube, quality, sales
from tallyboard.session import new_output_path
from tallyboard.sources.tables import DataAliases, sales_aliases

# Reporting date of the dashboard: None means today (the session's current date).
REPORT_AS_OF = None


class SalesTables:
    """The four sales tables of one share, read with their declared schemas."""

    def __init__(self, spark: SparkSession, aliases: DataAliases, alias: str = "sales"):
        self.spark = spark
        self.headers = aliases.table(spark, alias, "order_headers")
        self.details = aliases.table(spark, alias, "order_details")
        self.products = aliases.table(spark, alias, "products")
        self.categories = aliases.table(spark, alias, "categories")

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "SalesTables":
        return cls(spark, sales_aliases(location))


def sales_kpis(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.sales_kpis(t.headers, t.details)


def monthly_revenue(spark: SparkSession, location: str, as_of=REPORT_AS_OF, months=12):
    t = SalesTables.at(spark, location)
    return sales.monthly_revenue(spark, t.headers, t.details, as_of, months)


def revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.revenue_by_category(t.details, t.products, t.categories)


def sales_kpis_for_period(
    spark: SparkSession, location: str, start="2025-01-01", stop="2026-01-01"
) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.sales_kpis_for_period(t.headers, t.details, start, stop)


def sales_kpis_as_loaded(
    spark: SparkSession, location: str, cutoff="2025-06-30 00:00:00"
) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.sales_kpis_as_loaded(t.headers, t.details, cutoff)


def sales_kpis_approx(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.sales_kpis_approx(t.headers, t.details)


def monthly_revenue_all_time(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.monthly_revenue_all_time(t.headers, t.details)


def revenue_by_country(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.revenue_by_country(t.headers, t.details)


def revenue_by_city(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.revenue_by_city(t.headers, t.details)


def monthly_revenue_by_country(
    spark: SparkSession, location: str, as_of=REPORT_AS_OF, months=12
) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.monthly_revenue_by_country(t.headers, t.details, as_of, months)


def monthly_revenue_by_category(
    spark: SparkSession, location: str, as_of=REPORT_AS_OF, months=12
) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.monthly_revenue_by_category(
        t.headers, t.details, t.products, t.categories, as_of, months
    )


def monthly_kpis(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.monthly_kpis(t.headers, t.details)


def revenue_by_product(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.revenue_by_product(t.details, t.products)


def late_revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.late_revenue_by_month(t.headers, t.details)


def monthly_orders_approx(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.monthly_orders_approx(t.headers, t.details)


def line_revenue(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return quality.line_revenue(t.details)


def order_totals(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return quality.order_totals_report(t.headers, t.details)


def orders_without_lines(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return quality.orders_without_lines(t.headers, t.details)


def orphan_order_lines(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return quality.orphan_order_lines(t.headers, t.details)


def unknown_product_lines(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return quality.unknown_product_lines(t.details, t.products, t.categories)


def duplicate_order_lines(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return quality.duplicate_order_lines(t.details)


def padded_line_keys(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return quality.padded_line_keys(t.details)


def country_spelling_variants(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return quality.country_spelling_variants(t.headers)


def revenue_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return quality.revenue_reconciliation(t.headers, t.details, t.products, t.categories)


def sales_kpis_by_employee(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.sales_kpis_by_employee(t.headers, t.details)


def shipping_delay_by_month(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.shipping_delay_by_month(t.headers)


def month_spine(spark: SparkSession, location: str) -> DataFrame:
    """Every calendar month from the earliest to the latest order month (DATE)."""
    t = SalesTables.at(spark, location)
    bounds = t.headers.agg(
        trunc_month(F.min("order_date")).alias("first"),
        trunc_month(F.max("order_date")).alias("last"),
    )
    return month_spine_between(bounds)


def freight_share_by_country(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.freight_share_by_country(t.headers, t.details)


def category_mix_by_country(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.category_mix_by_country(t.headers, t.details, t.products, t.categories)


def customer_retention_by_month(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.customer_retention_by_month(t.headers, t.details)


def returns_by_product(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.returns_by_product(t.details, t.products)


def discount_depth_by_category(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.discount_depth_by_category(t.details, t.products, t.categories)


def employee_monthly_kpis(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return sales.employee_monthly_kpis(t.headers, t.details)


def sales_cube(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Sales figures for every combination of month, country and category, with all subtotals,
    as a table that drill-downs read instead of order lines.  The finest cells are written
    beside it."""
    t = SalesTables.at(spark, location)
    out = out or new_output_path(spark, "sales-cube")
    cube.sales_cells(t.headers, t.details, t.products, t.categories).write.parquet(f"{out}/cells")
    cube.sales_cube(spark.read.parquet(f"{out}/cells")).write.parquet(f"{out}/cube")
    return spark.read.parquet(f"{out}/cube")
