"""Refreshing the sales dashboard and building the curated line-level fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tallyboard.operators import display, fact, sales
from tallyboard.plans.sales_jobs import REPORT_AS_OF, SalesTables
from tallyboard.session import new_output_path
from tallyboard.sources.tables import DataAliases, sales_aliases


def kpi_tiles(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return display.kpi_tiles(sales.sales_kpis(t.headers, t.details))


def monthly_revenue_series(
    spark: SparkSession, location: str, as_of=REPORT_AS_OF
) -> DataFrame:
    t = SalesTables.at(spark, location)
    return display.monthly_revenue_series(
        sales.monthly_revenue(spark, t.headers, t.details, as_of)
    )


def category_revenue_series(spark: SparkSession, location: str) -> DataFrame:
    t = SalesTables.at(spark, location)
    return display.category_revenue_series(
        sales.revenue_by_category(t.details, t.products, t.categories)
    )


def refresh_dashboard(
    spark: SparkSession, aliases: DataAliases, out: str, as_of=None, alias: str = "sales"
) -> DataFrame:
    """Run the three dashboard queries once, write each result and the combined
    display table under ``out``, and return the display table read back.

    Each query result is written before the display is built from the written
    copies, so the sales tables are scanned once per query and the display never
    recomputes them.
    """
    t = SalesTables(spark, aliases, alias)
    results = {
        "kpis": sales.sales_kpis(t.headers, t.details),
        "monthly_revenue": sales.monthly_revenue(spark, t.headers, t.details, as_of),
        "revenue_by_category": sales.revenue_by_category(t.details, t.products, t.categories),
    }
    return _write_dashboard(spark, results, out)


def refresh_dashboard_from_fact(
    spark: SparkSession, fact_path: str, out: str, as_of=None
) -> DataFrame:
    """The same refresh as ``refresh_dashboard``, reading the curated fact table
    (``sales_fact_table``) instead of the raw tables: no joins at refresh time, and
    the monthly trend reads only its window's partitions.  Writes the three results
    and the display table under ``out`` and returns the display table."""
    f = fact.read_fact_table(spark, fact_path)
    results = {
        "kpis": fact.sales_kpis_from_fact(f),
        "monthly_revenue": fact.monthly_revenue_from_fact(spark, f, as_of),
        "revenue_by_category": fact.revenue_by_category_from_fact(f),
    }
    return _write_dashboard(spark, results, out)


def _write_dashboard(spark: SparkSession, results: dict, out: str) -> DataFrame:
    written = {}
    for name, df in results.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
        written[name] = spark.read.parquet(f"{out}/{name}")
    panels = display.dashboard_panels(
        display.kpi_tiles(written["kpis"]),
        display.monthly_revenue_series(written["monthly_revenue"]),
        display.category_revenue_series(written["revenue_by_category"]),
    )
    panels.write.mode("errorifexists").parquet(f"{out}/display")
    return spark.read.parquet(f"{out}/display")


def render_sales_dashboard(
    spark: SparkSession, location: str, as_of=REPORT_AS_OF, out: str | None = None
) -> DataFrame:
    out = out or new_output_path(spark, "dashboard")
    return refresh_dashboard(spark, sales_aliases(location), out, as_of)


def sales_fact_table(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Build the curated fact table from the declared-schema inputs, write it, and
    return its seven published columns read back.  A key text that is not a base-10
    integer fails the build."""
    t = SalesTables.at(spark, location)
    out = out or new_output_path(spark, "sales_fact")
    fact.write_fact_table(fact.curated_lines(t.headers, t.details, t.products, t.categories), out)
    return fact.read_fact_table(spark, out).select(*fact.FACT_COLUMNS)
