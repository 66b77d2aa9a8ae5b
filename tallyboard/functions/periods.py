"""Calendar months: truncation, window bounds, month spines and month texts.

Dates are naive (TIMESTAMP_NTZ); nothing here applies a time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def trunc_month(ts: Column) -> Column:
    """First day of the calendar month of a date or naive timestamp, as DATE."""
    return F.trunc(F.to_date(ts), "month")


def month_key(month: Column) -> Column:
    """Sortable month text, e.g. '2026-09'."""
    return F.date_format(month, "yyyy-MM")


def month_label(month: Column) -> Column:
    """English month label, e.g. 'Sep 2026' (format pattern is locale-independent)."""
    return F.date_format(month, "MMM yyyy")


def as_of_date(as_of: dt.date | dt.datetime | str | None) -> Column:
    """The reporting date: a given date, or today when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        return F.to_date(F.lit(as_of))
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def trailing_month_bounds(as_of=None, months: int = 12) -> tuple[Column, Column]:
    """(first month, last month) of the ``months`` calendar months ending at as_of."""
    if months < 1:
        raise ValueError("months must be at least 1")
    last = F.trunc(as_of_date(as_of), "month")
    first = F.add_months(last, 1 - months)
    return first, last


def in_months(ts: Column, first: Column, last: Column) -> Column:
    """ts falls anywhere in the months first..last (whole months, raw-column bounds).

    Written as a range on the raw column so it reaches the Parquet scan as a pushed
    filter and prunes row groups.
    """
    lo = first.cast("timestamp_ntz")
    hi = F.add_months(last, 1).cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)


def month_spine(spark: SparkSession, first: Column, last: Column) -> DataFrame:
    """One row per month start from first to last inclusive: column ``month`` (DATE)."""
    return spark.range(1).select(
        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    )


def month_spine_between(bounds: DataFrame) -> DataFrame:
    """Month spine from a one-row DataFrame of (first, last) DATE month starts.

    Used when the range comes from the data (earliest to latest month); an empty input
    gives an empty spine.
    """
    return bounds.where(F.col("first").isNotNull()).select(
        F.explode(
            F.sequence(F.col("first"), F.col("last"), F.expr("interval 1 month"))
        ).alias("month")
    )
