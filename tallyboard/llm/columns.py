"""Names for helper columns beside whatever columns a caller brings."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_prefix(df: DataFrame) -> str:
    """As many underscores as no column of df begins with."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix
