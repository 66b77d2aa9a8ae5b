"""Streaming jobs: results equal the batch jobs, and a stop-and-restart in the middle
of the input neither loses nor double-counts rows."""

import os

import pyarrow.parquet as pq

from tallyboard.operators import registry as R
from tallyboard.operators import sales
from tallyboard.plans import stream_jobs
from tallyboard.sources.tables import read_table


def stage(src_dir, table, dest, parts, order=None):
    """Copy ``table`` into ``dest`` as ``parts`` files, optionally reordered."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if order is not None:
        t = t.take(order(t.num_rows))
    n = t.num_rows
    written = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(dest, f"{table}-{i:04d}.parquet")
        written.append((path, t.slice(lo, hi - lo)))
    return written


def put(files):
    for path, tbl in files:
        pq.write_table(tbl, path)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_line_ingest_resumes_exactly_once(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    land = os.path.join(scratch, "in")
    os.makedirs(land)
    files = stage(src, "order_details", land, 3)
    base = os.path.join(scratch, "job")
    put(files[:2])
    first = stream_jobs.order_lines_ingest_stream(spark, land, base=base).count()
    put(files[2:])
    final = stream_jobs.order_lines_ingest_stream(spark, land, base=base)
    stream_jobs.order_lines_ingest_stream(spark, land, base=base)  # nothing new: no-op
    final = spark.read.parquet(f"{base}/table")
    whole = read_table(spark, src, "order_details")
    assert first < final.count() == whole.count()
    assert rows(final.drop("order_key", "product_key")) == rows(whole)


def test_live_kpis_with_lines_before_headers(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    land = os.path.join(scratch, "in")
    os.makedirs(land)
    base = os.path.join(scratch, "job")
    lines = stage(src, "order_details", land, 2)
    heads = stage(src, "order_headers", land, 2)
    put(lines)  # every line arrives before any header
    stream_jobs.sales_kpis_stream(spark, land, base=base)
    put(heads[:1])
    stream_jobs.sales_kpis_stream(spark, land, base=base)
    put(heads[1:])
    live = stream_jobs.sales_kpis_stream(spark, land, base=base)
    batch = sales.sales_kpis(read_table(spark, src, "order_headers"), read_table(spark, src, "order_details"))
    assert rows(live) == rows(batch)


def test_live_category_bars_restart(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    land = os.path.join(scratch, "in")
    os.makedirs(land)
    for t in ("products", "categories"):
        put([(os.path.join(land, f"{t}.parquet"), pq.read_table(os.path.join(src, f"{t}.parquet")))])
    files = stage(src, "order_details", land, 3)
    base = os.path.join(scratch, "job")
    put(files[:1])
    stream_jobs.revenue_by_category_stream(spark, land, base=base)
    put(files[1:])
    live = stream_jobs.revenue_by_category_stream(spark, land, base=base).collect()
    batch = sales.revenue_by_category(
        read_table(spark, src, "order_details"),
        read_table(spark, src, "products"),
        read_table(spark, src, "categories"),
    ).collect()
    assert [tuple(r) for r in live] == [tuple(r) for r in batch]


def test_live_registry_out_of_order_equals_replay(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    land = os.path.join(scratch, "in")
    os.makedirs(land)
    for t in ("registry", "manifest_files", "component_files"):
        put([(os.path.join(land, f"{t}.parquet"), pq.read_table(os.path.join(src, f"{t}.parquet")))])
    # Arrival order is the reverse of request order, split over three batches.
    files = stage(src, "deploy_requests", land, 3, order=lambda n: list(reversed(range(n))))
    base = os.path.join(scratch, "job")
    put(files[:2])
    stream_jobs.deploy_requests_stream(spark, land, base=base)
    put(files[2:])
    live = stream_jobs.deploy_requests_stream(spark, land, base=base)
    replay = R.replay_deploy_log(
        read_table(spark, src, "registry"),
        read_table(spark, src, "deploy_requests"),
        read_table(spark, src, "manifest_files"),
        read_table(spark, src, "component_files"),
    )
    assert rows(live) == rows(replay)


def test_live_kpis_publish_a_row_per_batch(spark, data_dir, scratch):
    from tallyboard.streaming.snapshots import SnapshotLog

    src = os.path.join(data_dir, "sf0.001")
    land = os.path.join(scratch, "in")
    os.makedirs(land)
    base = os.path.join(scratch, "job")
    put(stage(src, "order_headers", land, 1))
    put(stage(src, "order_details", land, 1))
    stream_jobs.sales_kpis_stream(spark, land, base=base)
    published = SnapshotLog(spark, f"{base}/published")
    assert published.last_committed() is not None
    assert published.latest().count() == 1


def test_live_trend_takes_late_lines(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    land = os.path.join(scratch, "in")
    os.makedirs(land)
    base = os.path.join(scratch, "job")
    # Headers first, then lines in three batches in stored (load) order, so later
    # batches add lines to months an earlier batch already showed.
    put(stage(src, "order_headers", land, 1))
    lines = stage(src, "order_details", land, 3)
    shown = []
    for part in lines:
        put([part])
        shown.append(rows(stream_jobs.monthly_revenue_stream(spark, land, as_of="2026-09-30", base=base)))
    batch = sales.monthly_revenue(
        spark,
        read_table(spark, src, "order_headers"),
        read_table(spark, src, "order_details"),
        "2026-09-30",
    )
    assert shown[-1] == rows(batch)
    assert shown[0] != shown[-1]
    # nothing new, but another reporting date
    again = stream_jobs.monthly_revenue_stream(spark, land, as_of="2026-03-31", base=base)
    tables = [read_table(spark, src, t) for t in ("order_headers", "order_details")]
    assert rows(again) == rows(sales.monthly_revenue(spark, *tables, "2026-03-31"))


def test_live_totals_equal_the_batch_figures_after_every_batch(spark, data_dir, scratch):
    """Headers and lines in random parts; each batch's totals are those of the rows so far."""
    import random

    import pyarrow as pa

    src = os.path.join(data_dir, "odd")
    land = os.path.join(scratch, "in")
    os.makedirs(land)
    rng = random.Random(7)
    for n in range(3):
        for table in ("order_headers", "order_details"):
            t = pq.read_table(os.path.join(src, f"{table}.parquet"))
            parts = [random.Random(i).randrange(3) for i in range(t.num_rows)]
            own = [i for i, part in enumerate(parts) if part == n]
            rng.shuffle(own)
            pq.write_table(t.take(pa.array(own)), os.path.join(land, f"{table}-{n:04d}.parquet"))
        live = stream_jobs.sales_kpis_stream(spark, land, base=f"{scratch}/job")
        so_far = [spark.read.parquet(f"{land}/{t}-*.parquet") for t in ("order_headers", "order_details")]
        assert rows(live) == rows(sales.sales_kpis(*so_far))


def test_live_figures_need_no_python_workers(spark, data_dir):
    from tallyboard.streaming import live_sales

    src = os.path.join(data_dir, "sf0.001")
    events = live_sales.order_events(read_table(spark, src, "order_headers"), read_table(spark, src, "order_details"))
    landed = live_sales.summed_by_order(events).selectExpr("*", "order_key % 3 AS batch_id")
    changes = live_sales.merge_totals(None, live_sales.contribution_changes(landed, 2))
    assert "Python" not in changes._jdf.queryExecution().executedPlan().toString()


def test_live_registry_late_deletion_and_redeploy(spark, data_dir, scratch):
    """A deletion that arrives after later deploys, and a preview deleted then
    redeployed, across batches - equal to the batch replay."""
    import pyarrow as pa

    src = os.path.join(data_dir, "odd")
    land = os.path.join(scratch, "in")
    os.makedirs(land)
    for t in ("registry", "manifest_files", "component_files"):
        put([(os.path.join(land, f"{t}.parquet"), pq.read_table(os.path.join(src, f"{t}.parquet")))])
    log = pq.read_table(os.path.join(src, "deploy_requests.parquet")).sort_by("request_id")
    n = log.num_rows
    # Deletions held back to the last batch; everything else in two batches.
    kinds = log.column("kind").to_pylist()
    deletions = [i for i in range(n) if kinds[i] == "branch_deleted"]
    others = [i for i in range(n) if kinds[i] != "branch_deleted"]
    half = len(others) // 2
    parts = [others[:half], others[half:], deletions]
    base = os.path.join(scratch, "job")
    for i, idx in enumerate(parts):
        pq.write_table(log.take(pa.array(idx)), os.path.join(land, f"deploy_requests-{i:04d}.parquet"))
        live = stream_jobs.deploy_requests_stream(spark, land, base=base)
    replay = R.replay_deploy_log(
        read_table(spark, src, "registry"),
        read_table(spark, src, "deploy_requests"),
        read_table(spark, src, "manifest_files"),
        read_table(spark, src, "component_files"),
    )
    assert rows(live) == rows(replay)


def _replay(spark, location):
    tables = ("registry", "deploy_requests*", "manifest_files", "component_files")
    return R.replay_deploy_log(*(spark.read.parquet(f"{location}/{t}.parquet") for t in tables))


def test_live_registry_takes_files_that_changed_between_runs(spark, data_dir, scratch):
    """Runs with other files each: half of the folders at first, then all with edited sources,
    then the same without new events."""
    src = os.path.join(data_dir, "odd")
    land, base = os.path.join(scratch, "in"), os.path.join(scratch, "job")
    os.makedirs(land)
    put([(os.path.join(land, "registry.parquet"), pq.read_table(os.path.join(src, "registry.parquet")))])
    events = stage(src, "deploy_requests", land, 2)
    whole = {t: pq.read_table(os.path.join(src, f"{t}.parquet")) for t in ("manifest_files", "component_files")}

    def put_files(manifests, edit):
        content = [f"{text}// {edit}" for text in whole["component_files"]["content"].to_pylist()]
        at = whole["component_files"].schema.get_field_index("content")
        edited = whole["component_files"].set_column(at, "content", [content])
        put([(f"{land}/manifest_files.parquet", manifests), (f"{land}/component_files.parquet", edited)])

    seen = set()
    for part, manifests, edit in (
        (events[:1], whole["manifest_files"].slice(0, whole["manifest_files"].num_rows // 2), "one"),
        (events[1:], whole["manifest_files"], "two"),
        ([], whole["manifest_files"], "three"),
    ):
        put_files(manifests, edit)
        put(part)
        live = rows(stream_jobs.deploy_requests_stream(spark, land, base=base))
        assert live == rows(_replay(spark, land))
        seen.add(str(live))
    assert len(seen) == 3


def test_a_batch_rewrites_only_the_partitions_of_its_titles(spark, data_dir, scratch):
    from tallyboard.streaming.live_registry import PartitionedRegistry

    src = os.path.join(data_dir, "odd")
    land, base = os.path.join(scratch, "in"), os.path.join(scratch, "job")
    os.makedirs(land)
    for t in ("registry", "manifest_files", "component_files"):
        put([(os.path.join(land, f"{t}.parquet"), pq.read_table(os.path.join(src, f"{t}.parquet")))])
    log = pq.read_table(os.path.join(src, "deploy_requests.parquet"))
    folder = R.folder_payloads(*(read_table(spark, src, t) for t in ("manifest_files", "component_files"))).head().folder
    own = [i for i, f in enumerate(log["folder"].to_pylist()) if f == folder][:1] or [0]
    pq.write_table(log.slice(0, 50), os.path.join(land, "deploy_requests-0000.parquet"))
    stream_jobs.deploy_requests_stream(spark, land, base=base)
    store = PartitionedRegistry(spark, f"{base}/registry")
    before, _ = store.state()
    pq.write_table(log.take(own), os.path.join(land, "deploy_requests-0001.parquet"))
    stream_jobs.deploy_requests_stream(spark, land, base=base)
    after, _ = store.state()
    assert len(before) > 10 and len({b for b in after if after[b] != before.get(b)}) == 1
