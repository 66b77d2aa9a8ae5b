"""Plan shape of every batch job: no Python in the data path, no cartesian products,
filters and projections reaching the Parquet scan."""

import inspect
import os

import pytest

from tallyboard.plans import dashboard, registry_jobs, sales_jobs

WRITES = {"load_manifests", "publish_dashboards", "cleanup_preview_records", "sink_csv",
          "registry_changes", "export_registry_csv", "render_sales_dashboard",
          "sales_fact_table"}


def batch_jobs():
    for mod in (sales_jobs, registry_jobs, dashboard):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "location"] and name not in WRITES:
                yield name, fn


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", list(batch_jobs()))
def test_no_python_or_cartesian(spark, data_dir, name, fn):
    plan = plan_text(fn(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_monthly_window_is_pushed_to_scan(spark, data_dir):
    df = sales_jobs.monthly_revenue(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = sales_jobs.sales_kpis(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<order_id:bigint,ship_country:string>" in plan
    assert "customer_code" not in plan
