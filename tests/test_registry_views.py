import datetime as dt
import os

from pyspark.sql import functions as F

from tallyboard.operators import registry as R
from tallyboard.operators import sales
from tallyboard.sources import schemas
from tallyboard.sources.tables import read_table

T0 = dt.datetime(2025, 1, 1)


def files(spark, rows):
    return spark.createDataFrame([(p, c, T0) for p, c in rows], schemas.TEXT_FILES)


def registry(spark, rows):
    return spark.createDataFrame(
        [(i, t, None, "c", 1, None, "o", T0, T0) for i, t in rows], schemas.REGISTRY
    )


def events(spark, rows):
    """rows: (request_id, kind, folder, branch, commit, requested_at)."""
    return spark.createDataFrame(rows, schemas.DEPLOY_REQUESTS)


def as_set(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_resolve_aliases_first_declaration_wins(spark):
    mf = files(
        spark,
        [
            (
                "boards/a/manifest.json",
                '{"requiredResources": [{"url": "u1", "alias": "x"}, {"url": "u2", "alias": "x"},'
                ' {"url": 5, "alias": "y"}, {"url": "u3", "alias": "z"}, "junk"]}',
            ),
            ("boards/b/manifest.json", '{"requiredResources": {"url": "u", "alias": "x"}}'),
            ("boards/c/manifest.json", '{"requiredResources": [{"url": "u4", "alias": "x"}'),
        ],
    )
    assert as_set(R.resolve_data_aliases(mf)) == [("a", "x", "u1", 2), ("a", "z", "u3", 1)]


def test_manifest_resources_and_shares(spark):
    mf = files(
        spark,
        [
            ("boards/a/manifest.json", '{"title": "A", "requiredResources": [{"url": "s1", "alias": "x"}, {"url": "s2", "alias": "y"}]}'),
            ("boards/b/manifest.json", '{"title": "B", "requiredResources": [{"url": "s1", "alias": "z"}, {"url": "s1", "alias": "z"}]}'),
            ("boards/c/manifest.json", '{"requiredResources": [{"url": "s3", "alias": "x"}]}'),
        ],
    )
    assert as_set(R.manifest_resources(mf)) == [
        ("a", 1, "s1", "x"), ("a", 2, "s2", "y"), ("b", 1, "s1", "z"), ("b", 2, "s1", "z"),
    ]
    assert [tuple(r) for r in R.dashboards_per_resource(mf).collect()] == [
        ("s1", 2, 2, 3), ("s2", 1, 1, 1),
    ]


def test_variant_titles_keep_branch_text(spark):
    mf = files(spark, [("boards/a/manifest.json", '{"title": "A", "requiredResources": [{"url": "u", "alias": "x"}]}')])
    log = events(
        spark,
        [
            (1, "deploy", "a", "Feat/X:y", "c1", T0),
            (2, "deploy", "a", "", "c2", T0),
            (3, "deploy", "nope", None, "c3", T0),
            (4, "branch_deleted", None, "z", None, T0),
        ],
    )
    assert as_set(R.variant_titles(log, mf)) == [(1, "A:Feat/X:y (Preview)"), (2, "A"), (3, None)]


def test_preview_inventory_and_stale(spark):
    reg = registry(
        spark,
        [("1", "A"), ("2", "A:team:x (Preview)"), ("3", "B:gone (Preview)"), ("4", "C (Preview)")],
    )
    assert as_set(R.preview_inventory(reg).select("id", "base_title", "branch")) == [
        ("2", "A", "team:x"), ("3", "B", "gone"),
    ]
    log = events(spark, [(1, "branch_deleted", None, "team:x", None, T0), (2, "deploy", "f", "", "c", T0)])
    assert as_set(R.stale_previews(reg, log)) == [("3", "B", "gone")]


def test_unmatched_and_collisions(spark):
    mf = files(spark, [("boards/a/manifest.json", '{"title": "Sales", "requiredResources": [{"url": "u", "alias": "x"}]}')])
    reg = registry(
        spark,
        [("1", "Sales"), ("2", "sales"), ("3", "Old"), ("4", "Old"), ("5", "Sales:b (Preview)")],
    )
    assert as_set(R.unmatched_registry_records(reg, mf).select("id", "title")) == [
        ("2", "sales"), ("3", "Old"), ("4", "Old"),
    ]
    assert [(r["title"], r["n_records"], list(r["ids"])) for r in R.registry_title_collisions(reg).collect()] == [
        ("Old", 2, ["3", "4"])
    ]


def test_latest_deploy_per_target(spark):
    def t(day):
        return dt.datetime(2025, 1, day)

    log = events(
        spark,
        [
            (1, "deploy", "a", None, "c1", t(5)),
            (2, "deploy", "a", "", "c2", t(3)),
            (3, "deploy", "a", "b", "c3", t(1)),
            (4, "branch_deleted", None, "b", None, t(9)),
        ],
    )
    assert as_set(R.latest_deploy_per_target(log)) == sorted(
        [("a", None, 2, "c2", t(5), 2), ("a", "b", 3, "c3", t(1), 1)], key=str
    )


def test_registry_changes_audit(spark):
    before = registry(spark, [("1", "A"), ("2", "B"), ("3", "C")])
    after = registry(spark, [("1", "A"), ("2", "B"), ("9", "D")])
    updated = spark.createDataFrame([("2",)], "id string")
    assert as_set(R.registry_changes(before, after, updated)) == [
        ("1", "A", "unchanged"), ("2", "B", "updated"), ("3", "C", "deleted"), ("9", "D", "created"),
    ]


def test_approximate_counts_within_five_percent(spark, data_dir):
    loc = os.path.join(data_dir, "sf0.01")
    h, d = read_table(spark, loc, "order_headers"), read_table(spark, loc, "order_details")
    exact = sales.sales_kpis(h, d).first()
    approx = sales.sales_kpis_approx(h, d).first()
    assert approx["total_revenue"] == exact["total_revenue"]
    assert abs(approx["total_orders"] - exact["total_orders"]) <= 0.05 * exact["total_orders"]
    assert approx["countries"] == exact["countries"]
    per_month = sales.monthly_orders_approx(h, d)
    paired = h.join(
        d.select(F.col("order_id").cast("bigint").alias("order_id")).distinct(), "order_id", "left_semi"
    ).where(F.col("order_date").isNotNull())
    truth = {
        r["month"]: r
        for r in paired.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("order_id").alias("o"), F.count_distinct("customer_code").alias("c"))
        .collect()
    }
    got = per_month.collect()
    assert sorted(r["month"] for r in got) == sorted(truth)
    for r in got:
        assert abs(r["orders"] - truth[r["month"]]["o"]) <= 0.05 * truth[r["month"]]["o"]
        assert abs(r["customers"] - truth[r["month"]]["c"]) <= 0.05 * truth[r["month"]]["c"]


def test_deploy_activity_and_owner_inventory(spark):
    log = events(
        spark,
        [
            (1, "deploy", "a", None, "c", dt.datetime(2025, 1, 2)),
            (2, "deploy", "a", "x", "c", dt.datetime(2025, 1, 3)),
            (3, "deploy", "b", "", "c", dt.datetime(2025, 1, 4)),
            (4, "branch_deleted", None, "x", None, dt.datetime(2025, 2, 1)),
        ],
    )
    assert as_set(R.deploy_activity_by_month(log)) == [
        ("2025-01", 3, 2, 1, 0, 2),
        ("2025-02", 0, 0, 0, 1, 0),
    ]
    reg = registry(spark, [("1", "A"), ("2", "A:x (Preview)"), ("3", "B (Preview)")])
    assert as_set(R.registry_owner_inventory(reg)) == [("o", 3, 2, 1, T0)]


def test_resource_drift_and_preview_age(spark):
    mf = files(
        spark,
        [
            ("boards/a/manifest.json", '{"title": "A", "requiredResources": [{"url": "u", "alias": "x"}]}'),
            ("boards/b/manifest.json", '{"title": "B", "requiredResources": [{"url": "new", "alias": "x"}]}'),
        ],
    )
    res = [{"url": "u", "alias": "x"}]
    reg = spark.createDataFrame(
        [
            ("1", "A", None, "c", 1, res, "o", T0, T0),
            ("2", "B", None, "c", 1, res, "o", T0, T0),
            ("3", "B:f (Preview)", None, "c", 1, res, "o", T0, dt.datetime(2025, 3, 1)),
            ("4", "C:f (Preview)", None, "c", 1, None, "o", T0, dt.datetime(2025, 2, 1)),
        ],
        schemas.REGISTRY,
    )
    drift = [(r["id"], r["folder"]) for r in R.resource_drift(reg, mf).collect()]
    assert drift == [("2", "b")]
    assert as_set(R.preview_age_by_branch(reg)) == [
        ("f", 2, dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1))
    ]
