"""Exact money arithmetic.

Prices and discounts are decimals; revenue is computed and summed as a decimal so that
sums are exact and independent of partitioning, and is rounded half up (ties away from
zero) only at the end.  Division is done with exact decimal scaling, never through
floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Headroom for sums: 25 integer digits and the 5 decimals of a line revenue.
SUM_TYPE = "decimal(30,5)"


def _one() -> Column:
    return F.lit(Decimal(1))


def _per_million() -> Column:
    return F.lit(Decimal("0.000001"))


def line_revenue(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """unit_price x quantity x (1 - discount), exact; NULL if any factor is NULL."""
    return unit_price * quantity * (_one() - discount)


def revenue_sum(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """The sum of line_revenue over a group, exact, as decimal(38,5).

    Sums of 64-bit integers are faster than decimal ones, and most of all in groups of a few
    lines.  Revenue in whole 0.00001 is cents x quantity x thousandths.  That product is added
    up in three parts, so that neither a line nor a sum comes near 64 bits, and the parts are
    only put together once for each group.
    """
    cents = (unit_price * 100).cast("bigint")
    factor = quantity.cast("bigint") * (F.lit(1000) - discount * 1000).cast("bigint")
    upper = F.shiftright(cents, 20) * factor  # in 2^20 units
    lower = cents.bitwiseAND((1 << 20) - 1) * factor
    parts = {
        1 << 44: F.shiftright(upper, 24),
        1 << 20: upper.bitwiseAND((1 << 24) - 1) + F.shiftright(lower, 20),
        1: lower.bitwiseAND((1 << 20) - 1),
    }
    units = [F.sum(part).cast("decimal(19,0)") * F.lit(Decimal(weight)) for weight, part in parts.items()]
    return ((units[0] + units[1] + units[2]) * F.lit(Decimal("0.00001"))).cast("decimal(38,5)")


def as_sum(total: Column) -> Column:
    """Narrow a decimal sum to the working sum type (fails loudly on overflow)."""
    return total.cast(SUM_TYPE)


def round_half_up(value: Column, digits: int) -> Column:
    """Round a decimal half up to ``digits`` places and return it as DOUBLE."""
    return F.round(value, digits).cast("double")


def millions(total: Column, digits: int) -> Column:
    """A revenue sum in millions, rounded half up to ``digits`` places, as DOUBLE."""
    return F.round(as_sum(total) * _per_million(), digits).cast("double")


def ratio(total: Column, count: Column, digits: int) -> Column:
    """total / count rounded half up; NULL when count is 0 or total is NULL."""
    return F.round(F.try_divide(as_sum(total), count), digits).cast("double")


def null_to_zero(value: Column) -> Column:
    """NULL shown as 0 (the dashboard's number coercion), as DOUBLE."""
    return F.coalesce(value.cast("double"), F.lit(0.0))
