"""Display text for dashboard tiles, tooltips and axes (en-US).

All rounding is decimal half up (ties away from zero) on the decimal value of the
number, so 1,150,000 shows as '$1.2M'.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working type for display arithmetic: 18 integer digits, 10 decimals.
_DISPLAY = "decimal(28,10)"


def _dec(n: Column) -> Column:
    return F.coalesce(n.cast(_DISPLAY), F.lit(Decimal(0)).cast(_DISPLAY))


def plain_number(n: Column) -> Column:
    """A number written without trailing zeros: 12.5 -> '12.5', 100.0 -> '100'."""
    text = _dec(n).cast("string")
    return F.regexp_replace(text, r"\.?0+$", "")


def fixed_decimals(n: Column, digits: int) -> Column:
    """A number rounded half up and written with exactly ``digits`` decimals."""
    return F.round(_dec(n), digits).cast(f"decimal(28,{digits})").cast("string")


def compact_currency(n: Column) -> Column:
    """'$7.6M', '$3K' or '$12.5'; NULL counts as 0.

    The tier is picked before rounding (999,500 -> '$1000K'), there is no billions
    tier (2.5e9 -> '$2500.0M') and negatives are never abbreviated ('$-1500000').
    """
    d = _dec(n)
    mega = F.round(d * F.lit(Decimal("0.000001")), 1).cast("decimal(28,1)").cast("string")
    kilo = F.round(d * F.lit(Decimal("0.001")), 0).cast("decimal(28,0)").cast("string")
    body = (
        F.when(d >= 1_000_000, F.concat(mega, F.lit("M")))
        .when(d >= 1_000, F.concat(kilo, F.lit("K")))
        .otherwise(plain_number(d))
    )
    return F.concat(F.lit("$"), body)


def format_count(n: Column, grouped: bool = True) -> Column:
    """A count as en-US digits, with comma thousands separators when ``grouped``."""
    value = F.coalesce(n.cast("bigint"), F.lit(0).cast("bigint"))
    return F.format_number(value, 0) if grouped else value.cast("string")


def millions_label(n: Column, digits: int | None = None) -> Column:
    """'$1.50M' with ``digits`` fixed decimals, or '$1.5M' with as many as needed."""
    body = plain_number(n) if digits is None else fixed_decimals(n, digits)
    return F.concat(F.lit("$"), body, F.lit("M"))
