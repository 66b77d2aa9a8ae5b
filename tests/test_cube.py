"""The sales cube: hand-made lines with orders that span categories, and its totals."""

import datetime as dt
import itertools

from helpers import categories, details, headers, products, sales_fixture

from tallyboard.operators import cube, sales


def _cube(tables):
    return cube.sales_cube(cube.sales_cells(*tables)).collect()


def test_every_subset_equals_its_lines(spark):
    tables = sales_fixture(spark)
    h, d, p, c = ([r.asDict() for r in t.collect()] for t in tables)
    names = {x["category_id"]: x["category_name"] for x in c}
    names = {x["product_id"]: names.get(x["category_id"]) for x in p}
    orders = {x["order_id"]: x for x in h}
    lines = []
    for x in d:
        o = orders.get(int(x["order_id"]))
        if o:
            factors = x["unit_price"], x["quantity"], x["discount"]
            revenue = None if None in factors else factors[0] * factors[1] * (1 - factors[2])
            month = o["order_date"] and o["order_date"].strftime("%Y-%m")
            lines.append((month, o["ship_country"], names.get(int(x["product_id"])), revenue, o["order_id"]))
    want = {}
    for split in itertools.product([True, False], repeat=3):
        groups = {}
        for line in lines:
            groups.setdefault(tuple(v if s else None for v, s in zip(line, split)), []).append(line)
        for key, own in groups.items():
            revenue = [x[3] for x in own if x[3] is not None]
            figures = float(sum(revenue)) if revenue else None, len({x[4] for x in own}), len({x[1] for x in own} - {None})
            want[*split, *key] = figures
    rows = _cube(tables)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in rows} == want and len(rows) == len(want)


def test_the_total_agrees_with_the_headline_and_exists_without_sales(spark):
    h, d, p, c = sales_fixture(spark)
    total = next(r for r in _cube((h, d, p, c)) if not (r.by_month or r.by_country or r.by_category))
    kpis = sales.sales_kpis(h, d).head()
    assert (round(total.revenue), total.orders, total.countries) == (kpis.total_revenue, kpis.total_orders, kpis.countries)
    nothing = _cube((headers(spark, []), details(spark, [("1", "1", 1, 1, 0)]), products(spark, []), categories(spark, [])))
    assert [tuple(r) for r in nothing] == [(False, False, False, None, None, None, None, 0, 0)]


def test_lines_are_dealt_by_order_once(spark, data_dir):
    from tallyboard.sources.tables import read_table

    tables = [read_table(spark, f"{data_dir}/sf0.1", n) for n in ("order_headers", "order_details", "products", "categories")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "500000")  # products, but not orders
    try:
        plan = cube.sales_cells(*tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # lines and headers to their join, and the cells to their sums
    assert plan.count("Exchange hashpartitioning") == 3 and "Python" not in plan


def test_orders_are_counted_without_a_table_of_orders_in_memory(spark):
    plan = cube.sales_cells(*sales_fixture(spark))._jdf.queryExecution().executedPlan().toString()
    # only the cells are gathered, by the tasks and then over all; orders and lines are sorted
    assert plan.count("Aggregate(keys=") == 2 and "collect_" not in plan
    assert not any("order_" in line.split("functions=")[0] for line in plan.splitlines() if "Aggregate(keys=" in line)


def test_repeated_headers_repeat_revenue_but_not_orders(spark):
    day = dt.datetime(2024, 3, 5)
    h = headers(spark, [(1, day, "DE"), (1, day, "DE"), (1, day, None), (2, day, "DE")])
    d = details(spark, [("1", "10", 5, 1, 0), ("1", "10", 5, 1, 0), ("01", "99", 1, 1, 0), ("2", "10", 3, 1, 0)])
    cells = cube.sales_cells(h, d, products(spark, [(10, 1)]), categories(spark, [(1, "Dairy")])).collect()
    assert {(r.by_category, r.ship_country, r.category_name): (float(r.revenue), r.orders) for r in cells} == {
        (True, "DE", "Dairy"): (23, 2),
        (True, "DE", None): (2, 1),
        (True, None, "Dairy"): (10, 1),
        (True, None, None): (1, 1),
        (False, "DE", None): (25, 2),
        (False, None, None): (11, 1),
    }
