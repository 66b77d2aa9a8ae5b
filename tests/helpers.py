"""Small tables built by the tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyboard.sources import schemas

T0 = dt.datetime(2024, 1, 1)


def headers(spark, rows):
    """rows: (order_id, order_date, ship_country[, loaded_at])."""
    full = [
        (r[0], "C1", 1, r[1], None, None, 1, Decimal("1.00"), "City", r[2], r[3] if len(r) > 3 else T0)
        for r in rows
    ]
    return spark.createDataFrame(full, schemas.ORDER_HEADERS)


def details(spark, rows):
    """rows: (order_id, product_id, unit_price, quantity, discount[, loaded_at])."""
    full = [
        (
            r[0],
            r[1],
            None if r[2] is None else Decimal(str(r[2])),
            r[3],
            None if r[4] is None else Decimal(str(r[4])),
            r[5] if len(r) > 5 else T0,
        )
        for r in rows
    ]
    return spark.createDataFrame(full, schemas.ORDER_DETAILS)


def products(spark, rows):
    """rows: (product_id, category_id)."""
    return spark.createDataFrame(
        [(p, f"P{p}", c, "1 box", Decimal("1.00"), False) for p, c in rows], schemas.PRODUCTS
    )


def categories(spark, rows):
    return spark.createDataFrame([(i, n, None) for i, n in rows], schemas.CATEGORIES)


def sales_fixture(spark):
    """Edge cases: padded keys, a line without header, a header without lines, NULL
    date, NULL country, NULL discount, unknown product, window boundaries, rounding
    ties (March 2024 is 1.005 M, Produce is 1.05 M)."""
    h = headers(
        spark,
        [
            (1, dt.datetime(2024, 3, 5), "DE"),
            (2, dt.datetime(2024, 3, 31, 23, 59, 59), "FR"),
            (3, dt.datetime(2023, 4, 1), "DE"),
            (4, dt.datetime(2023, 3, 31, 23, 59, 59), None),
            (5, dt.datetime(2024, 1, 10), "US"),
            (6, None, "FR"),
            (7, dt.datetime(2024, 4, 1), "DE"),
        ],
    )
    d = details(
        spark,
        [
            ("1", "10", 100000, 10, "0.10"),
            ("1", "20", 50000, 2, 0),
            ("002", "10", 5000, 1, 0),
            ("3", "30", 250000, 4, "0.25"),
            ("4", "20", 200000, 1, 0),
            ("6", "40", 1000, 1, None),
            ("7", "99", 300000, 1, 0),
            ("99", "10", 400000, 1, 0),
        ],
    )
    p = products(spark, [(10, 1), (20, 2), (30, 3), (40, 4), (50, 5)])
    c = categories(spark, [(1, "Beverages"), (2, "Produce"), (3, "Produce"), (4, "Dairy"), (5, "Seafood")])
    return h, d, p, c
