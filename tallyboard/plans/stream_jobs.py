"""Streaming jobs over a share: each starts its query, runs it until the available
input is consumed (``availableNow``), and returns the resulting table.

Pass the same ``base`` folder again to resume: checkpoints and committed snapshots
live there, so a restarted job picks up where it stopped without losing or
double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyboard.plans.sales_jobs import REPORT_AS_OF
from tallyboard.session import new_output_path
from tallyboard.sources.tables import read_table
from tallyboard.streaming import live_categories, live_registry, live_sales
from tallyboard.streaming.ingest import land_order_lines
from tallyboard.streaming.sources import stream_table


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sales_kpis_stream(spark: SparkSession, location: str, base: str | None = None) -> DataFrame:
    base = base or new_output_path(spark, "live-sales")
    _run(
        live_sales.start_totals_stream(
            spark,
            stream_table(spark, location, "order_headers"),
            stream_table(spark, location, "order_details"),
            base,
            publish=live_sales.kpis_from_totals,
        )
    )
    return live_sales.kpis_from_totals(live_sales.latest_totals(spark, base))


def monthly_revenue_stream(
    spark: SparkSession, location: str, as_of=REPORT_AS_OF, base: str | None = None
) -> DataFrame:
    base = base or new_output_path(spark, "live-sales")

    def trend(totals: DataFrame) -> DataFrame:
        return live_sales.monthly_from_totals(spark, totals, as_of)

    _run(
        live_sales.start_totals_stream(
            spark,
            stream_table(spark, location, "order_headers"),
            stream_table(spark, location, "order_details"),
            base,
            publish=trend,
        )
    )
    # not the published table: a run without new rows may have another as_of
    return trend(live_sales.latest_totals(spark, base))


def revenue_by_category_stream(
    spark: SparkSession, location: str, base: str | None = None
) -> DataFrame:
    base = base or new_output_path(spark, "live-categories")
    _run(
        live_categories.start_category_stream(
            spark,
            stream_table(spark, location, "order_details"),
            read_table(spark, location, "products"),
            read_table(spark, location, "categories"),
            base,
        )
    )
    return live_categories.category_bars(spark, base)


def order_lines_ingest_stream(
    spark: SparkSession, location: str, base: str | None = None
) -> DataFrame:
    base = base or new_output_path(spark, "line-ingest")
    _run(
        land_order_lines(
            stream_table(spark, location, "order_details"),
            f"{base}/table",
            f"{base}/checkpoint",
        )
    )
    return spark.read.parquet(f"{base}/table")


def deploy_requests_stream(
    spark: SparkSession, location: str, base: str | None = None
) -> DataFrame:
    base = base or new_output_path(spark, "live-registry")
    tables = (read_table(spark, location, t) for t in ("registry", "manifest_files", "component_files"))
    publisher = live_registry.RegistryStream(spark, *tables, base)
    _run(publisher.start(stream_table(spark, location, "deploy_requests")))
    return publisher.current_registry()
