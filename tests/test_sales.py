import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyboard.operators import display, quality, sales
from tests.helpers import details, headers, sales_fixture


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_kpis_edge_cases(spark):
    h, d, _, _ = sales_fixture(spark)
    assert rows(sales.sales_kpis(h, d)) == [(2255000.0, 6, 375833.33, 2)]


def test_sales_kpis_on_no_pairs(spark):
    h, d, _, _ = sales_fixture(spark)
    assert rows(sales.sales_kpis(h.limit(0), d)) == [(None, 0, None, 0)]


def test_repeated_lines_count_each_time(spark):
    h, d, _, _ = sales_fixture(spark)
    doubled = d.unionByName(d.where(F.col("order_id") == "1"))
    assert rows(sales.sales_kpis(h, doubled)) == [(3255000.0, 6, 542500.0, 2)]


def test_monthly_revenue_window_and_ties(spark):
    h, d, _, _ = sales_fixture(spark)
    got = rows(sales.monthly_revenue(spark, h, d, as_of="2024-03-15"))
    assert len(got) == 12
    assert got[0] == ("2023-04", "Apr 2023", 0.75)
    assert got[-1] == ("2024-03", "Mar 2024", 1.01)
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    assert all(r[2] == 0.0 for r in got[1:-1])


def test_monthly_revenue_needs_a_month(spark):
    h, d, _, _ = sales_fixture(spark)
    with pytest.raises(ValueError):
        sales.monthly_revenue(spark, h, d, as_of="2024-03-15", months=0)


def test_revenue_by_category_order_ties_and_nulls(spark):
    _, d, p, c = sales_fixture(spark)
    assert rows(sales.revenue_by_category(d, p, c)) == [
        ("Beverages", 1.3),
        ("Produce", 1.1),
        ("Dairy", None),
    ]


def test_period_kpis_add_up(spark):
    h, d, _, _ = sales_fixture(spark)
    a = rows(sales.sales_kpis_for_period(h, d, "2023-01-01", "2024-01-01"))[0]
    b = rows(sales.sales_kpis_for_period(h, d, "2024-01-01", "2025-01-01"))[0]
    whole = rows(sales.sales_kpis_for_period(h, d, "2023-01-01", "2025-01-01"))[0]
    assert a[0] + b[0] == whole[0]
    assert a[1] + b[1] == whole[1]


def test_as_loaded_ignores_later_rows(spark):
    late = dt.datetime(2030, 1, 1)
    h = headers(spark, [(1, dt.datetime(2024, 3, 5), "DE"), (2, dt.datetime(2024, 3, 6), "FR", late)])
    d = details(spark, [("1", "10", 10, 1, 0), ("1", "10", 5, 1, 0, late), ("2", "10", 7, 1, 0)])
    assert rows(sales.sales_kpis_as_loaded(h, d, "2025-01-01 00:00:00")) == [(10.0, 1, 10.0, 1)]
    assert rows(sales.sales_kpis_as_loaded(h, d, "2031-01-01 00:00:00")) == rows(sales.sales_kpis(h, d))


def test_kpi_tiles_text(spark):
    h, d, _, _ = sales_fixture(spark)
    tiles = rows(display.kpi_tiles(sales.sales_kpis(h, d)))
    assert tiles == [
        (1, "Total Revenue", "$2.3M"),
        (2, "Total Orders", "6"),
        (3, "Avg Order Value", "$376K"),
        (4, "Countries", "2"),
    ]


@pytest.mark.parametrize(
    "value,text",
    [
        (None, "$0"),
        (12.5, "$12.5"),
        (100.0, "$100"),
        (999.99, "$999.99"),
        (1000.0, "$1K"),
        (2500.0, "$3K"),
        (999500.0, "$1000K"),
        (1000000.0, "$1.0M"),
        (1150000.0, "$1.2M"),
        (2255000.0, "$2.3M"),
        (2500000000.0, "$2500.0M"),
        (-1500000.0, "$-1500000"),
    ],
)
def test_compact_currency(spark, value, text):
    from tallyboard.functions.formatting import compact_currency

    df = spark.createDataFrame([(value,)], "n double")
    assert df.select(compact_currency(F.col("n"))).first()[0] == text


def test_series_text(spark):
    monthly = spark.createDataFrame(
        [("2024-01", "Jan 2024", 1.5), ("2024-02", "Feb 2024", 0.0), ("2024-03", "Mar 2024", None)],
        "month string, label string, revenue_m double",
    )
    got = rows(display.monthly_revenue_series(monthly))
    assert got == [
        (1, "Jan 2024", 1.5, "$1.50M", "$1.5M"),
        (2, "Feb 2024", 0.0, "$0.00M", "$0M"),
        (3, "Mar 2024", 0.0, "$0.00M", "$0M"),
    ]
    cats = spark.createDataFrame(
        [("B", 12.0), (None, 3.0), ("A", 12.0), ("C", None)], "category_name string, revenue_m double"
    )
    assert rows(display.category_revenue_series(cats)) == [
        (1, "A", 12.0, "$12.0M"),
        (2, "B", 12.0, "$12.0M"),
        (3, "null", 3.0, "$3.0M"),
        (4, "C", 0.0, "$0.0M"),
    ]


def test_bad_key_text_fails_loudly(spark):
    h, _, _, _ = sales_fixture(spark)
    d = details(spark, [("12.5", "10", 1, 1, 0)])
    with pytest.raises(Exception, match="not a base-10 integer"):
        sales.sales_kpis(h, d).collect()


def test_quality_reports(spark):
    h, d, p, c = sales_fixture(spark)
    assert rows(quality.orders_without_lines(h, d).select("order_id")) == [(5,)]
    assert rows(quality.orphan_order_lines(h, d).select("order_key", "n_lines", "revenue")) == [
        (99, 1, 400000.0)
    ]
    unknown = sorted(rows(quality.unknown_product_lines(d, p, c).select("product_key", "reason")))
    assert unknown == [(99, "unknown_product")]
    recon = rows(quality.revenue_reconciliation(h, d, p, c))[0]
    assert recon == (2655000.0, 2255000.0, 2355000.0, 1, 1)
    padded = rows(quality.padded_line_keys(d))
    assert padded == [("order_id", "002", 2, 1)]


def test_by_employee_and_shipping_delay(spark):
    from tallyboard.sources import schemas
    from decimal import Decimal

    t = dt.datetime
    hs = spark.createDataFrame(
        [
            (1, "C", 7, t(2024, 1, 30, 23), None, t(2024, 2, 2, 1), 1, Decimal("1"), "X", "DE", t(2024, 1, 1)),
            (2, "C", 7, t(2024, 1, 2), None, None, 1, Decimal("1"), "X", "FR", t(2024, 1, 1)),
            (3, "C", None, t(2024, 2, 1), None, t(2024, 2, 1, 5), 1, Decimal("1"), "X", "FR", t(2024, 1, 1)),
            (4, "C", 8, None, None, None, 1, Decimal("1"), "X", "FR", t(2024, 1, 1)),
        ],
        schemas.ORDER_HEADERS,
    )
    d = details(spark, [("1", "1", 10, 1, 0), ("2", "1", 5, 1, 0), ("3", "1", 1, 1, 0)])
    assert rows(sales.sales_kpis_by_employee(hs, d)) == [(7, 15.0, 2, 7.5, 2), (None, 1.0, 1, 1.0, 1)]
    assert rows(sales.shipping_delay_by_month(hs)) == [("2024-01", 2, 1, 1, 3.0), ("2024-02", 1, 1, 0, 0.0)]


def test_country_spelling_variants(spark):
    # Made-up country spellings: case, surrounding white space (incl. a no-break
    # space), accents, and an abbreviation that must not match.
    nbsp = "\u00a0"
    texts = ["Germany", "germany", nbsp + " Germany\t", "ÉIRE", "éire ", "USA", "United States", None]
    h = headers(spark, [(i, None, c) for i, c in enumerate(texts)])
    got = sorted(map(tuple, quality.country_spelling_variants(h).collect()))
    assert got == sorted(
        [
            ("Germany", "germany", 1),
            ("germany", "germany", 1),
            (nbsp + " Germany\t", "germany", 1),
            ("ÉIRE", "éire", 1),
            ("éire ", "éire", 1),
        ]
    )


def test_fact_table_gives_the_same_figures(spark, data_dir, scratch):
    import os

    from tallyboard.operators import fact
    from tallyboard.sources.tables import read_table

    loc = os.path.join(data_dir, "odd")
    h, d = read_table(spark, loc, "order_headers"), read_table(spark, loc, "order_details")
    p, c = read_table(spark, loc, "products"), read_table(spark, loc, "categories")
    fact.write_fact_table(fact.curated_lines(h, d, p, c), f"{scratch}/fact")
    f = fact.read_fact_table(spark, f"{scratch}/fact")
    assert f.count() == d.count()
    assert rows(fact.sales_kpis_from_fact(f)) == rows(sales.sales_kpis(h, d))
    assert rows(fact.monthly_revenue_from_fact(spark, f, "2026-09-30")) == rows(
        sales.monthly_revenue(spark, h, d, "2026-09-30")
    )
    assert rows(fact.revenue_by_category_from_fact(f)) == rows(sales.revenue_by_category(d, p, c))
    window = fact.monthly_revenue_from_fact(spark, f, "2026-09-30")
    assert "PartitionFilters: [isnotnull(order_month" in window._jdf.queryExecution().executedPlan().toString()


def test_fact_table_keeps_headers_with_null_date_and_country(spark):
    from tallyboard.operators import fact

    h = headers(spark, [(1, None, None), (2, dt.datetime(2024, 1, 1), "DE")])
    d = details(spark, [("1", "10", 5, 1, 0), ("3", "10", 7, 1, 0), ("2", "10", 1, 1, 0)])
    _, _, p, c = sales_fixture(spark)
    f = fact.curated_lines(h, d, p, c)
    assert rows(fact.sales_kpis_from_fact(f)) == rows(sales.sales_kpis(h, d)) == [(6.0, 2, 3.0, 1)]


def test_distributed_dense_rank_matches_window(spark):
    from pyspark.sql import Window

    from tallyboard.operators.ranking import dense_rank_desc

    # Made-up values with ties, NULLs and negatives spread over several ranges.
    vals = [(i, None if i % 17 == 0 else float((i * 37) % 23 - 5)) for i in range(200)]
    df = spark.createDataFrame(vals, "k int, v double").repartition(5)
    got = sorted(map(tuple, dense_rank_desc(df, "v").select("k", "rank").collect()))
    want = sorted(
        map(
            tuple,
            df.select("k", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("v"))).alias("r")).collect(),
        )
    )
    assert got == want


def test_freight_counts_once_per_order(spark):
    from decimal import Decimal

    from tallyboard.sources import schemas

    t = dt.datetime(2024, 1, 1)
    hs = spark.createDataFrame(
        [
            (1, "C", 1, t, None, None, 1, Decimal("10.00"), "X", "DE", t),
            (2, "C", 1, t, None, None, 1, Decimal("5.00"), "X", "DE", t),
            (3, "C", 1, t, None, None, 1, Decimal("7.00"), "X", "FR", t),
        ],
        schemas.ORDER_HEADERS,
    )
    d = details(spark, [("1", "1", 100, 1, 0), ("1", "2", 200, 1, 0), ("2", "1", 300, 1, 0)])
    assert rows(sales.freight_share_by_country(hs, d)) == [("DE", 2, 15.0, 600.0, 2.5)]


def test_category_mix_and_retention(spark):
    from decimal import Decimal

    from tallyboard.sources import schemas

    def hdr(i, cust, day, country):
        t = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        return (i, cust, 1, t, None, None, 1, Decimal("1"), "X", country, t)

    hs = spark.createDataFrame(
        [hdr(1, "A", 0, "DE"), hdr(2, "A", 40, "DE"), hdr(3, "B", 40, "FR"),
         hdr(4, "B", 75, "FR"), hdr(5, "C", 75, "FR"), hdr(6, None, 0, "FR")],
        schemas.ORDER_HEADERS,
    )
    d = details(
        spark,
        [("1", "10", 30, 1, 0), ("2", "20", 10, 1, 0), ("3", "10", 1, 1, 0),
         ("4", "10", 1, 1, 0), ("5", "99", 5, 1, 0), ("6", "10", 2, 1, 0)],
    )
    _, _, p, c = sales_fixture(spark)
    mix = sorted(map(tuple, sales.category_mix_by_country(hs, d, p, c).collect()))
    assert mix == [("DE", "Beverages", 30.0, 75.0), ("DE", "Produce", 10.0, 25.0), ("FR", "Beverages", 4.0, 100.0)]
    ret = sorted(map(tuple, sales.customer_retention_by_month(hs, d).collect()))
    assert ret == [
        ("2024-01", "2024-01", 0, 1, 1),
        ("2024-01", "2024-02", 1, 1, 1),
        ("2024-02", "2024-02", 0, 1, 1),
        ("2024-02", "2024-03", 1, 1, 1),
        ("2024-03", "2024-03", 0, 1, 1),
    ]


def test_dashboard_from_fact_table_equals_raw(spark, data_dir, scratch):
    import os

    from tallyboard.operators import fact
    from tallyboard.plans import dashboard
    from tallyboard.sources.tables import read_table, sales_aliases

    loc = os.path.join(data_dir, "odd")
    h, d = read_table(spark, loc, "order_headers"), read_table(spark, loc, "order_details")
    p, c = read_table(spark, loc, "products"), read_table(spark, loc, "categories")
    fact.write_fact_table(fact.curated_lines(h, d, p, c), f"{scratch}/fact")
    raw = dashboard.refresh_dashboard(spark, sales_aliases(loc), f"{scratch}/raw", "2026-09-30")
    cur = dashboard.refresh_dashboard_from_fact(spark, f"{scratch}/fact", f"{scratch}/cur", "2026-09-30")
    assert sorted(map(tuple, raw.collect())) == sorted(map(tuple, cur.collect()))


def test_returns_and_discount_depth(spark):
    d = details(
        spark,
        [("1", "10", 10, 4, 0), ("2", "10", 10, -1, 0), ("3", "10", 10, -2, "0.5"),
         ("4", "20", 100, 1, "0.25"), ("5", "20", 100, 1, None), ("6", "99", 5, -1, 0)],
    )
    _, _, p, c = sales_fixture(spark)
    ret = {r["product_key"]: tuple(r) for r in sales.returns_by_product(d, p).collect()}
    assert ret[10] == (10, "P10", 2, 3, 4, -20.0, 0.75)
    assert ret[20] == (20, "P20", 0, 0, 2, None, 0.0)
    assert ret[99] == (99, None, 1, 1, 0, -5.0, None)
    depth = sorted(map(tuple, sales.discount_depth_by_category(d, p, c).collect()))
    assert depth == [("Beverages", 10.0, 20.0, -100.0), ("Produce", 100.0, 75.0, 25.0)]


def test_employee_monthly_kpis(spark):
    from decimal import Decimal

    from tallyboard.sources import schemas

    def hdr(i, emp, month, country):
        t = dt.datetime(2024, month, 3)
        return (i, "C", emp, t, None, None, 1, Decimal("1"), "X", country, t)

    hs = spark.createDataFrame(
        [hdr(1, 7, 1, "DE"), hdr(2, 7, 1, "FR"), hdr(3, 7, 2, "DE"), hdr(4, None, 2, "DE")],
        schemas.ORDER_HEADERS,
    )
    d = details(spark, [("1", "1", 10, 1, 0), ("2", "1", 5, 1, 0), ("3", "1", 1, 3, 0), ("4", "1", 2, 1, 0)])
    got = sorted(map(tuple, sales.employee_monthly_kpis(hs, d).collect()), key=str)
    assert got == sorted(
        [(7, "2024-01", 15.0, 2, 7.5, 2), (7, "2024-02", 3.0, 1, 3.0, 1), (None, "2024-02", 2.0, 1, 2.0, 1)],
        key=str,
    )


def test_month_spine_has_both_ends(spark):
    from tallyboard.functions.periods import month_spine, trailing_month_bounds

    spine = lambda as_of, months: [r.month.isoformat() for r in month_spine(spark, *trailing_month_bounds(as_of, months)).collect()]
    assert spine("2024-02-29", 3) == ["2023-12-01", "2024-01-01", "2024-02-01"]
    assert spine("2024-03-01", 1) == ["2024-03-01"] and len(spine("2024-12-31", 12)) == 12
