"""Removing marked lines from source text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECLARATION_MARKER = "export const REQUIRED_DATABASES"


def literal_pattern(text: str) -> str:
    """A Java regex matching ``text`` literally (every ASCII punctuation escaped)."""
    return "".join(
        "\\" + ch if (ch.isascii() and not ch.isalnum() and not ch.isspace()) else ch
        for ch in text
    )


def marked_run_pattern(marker: str) -> str:
    """A run from ``marker`` through the next line feed, included.

    Any carriage return before the line feed belongs to the run; a marker with no
    later line feed is not a run.
    """
    return literal_pattern(marker) + r"[^\n]*\n"


def strip_marked_runs(text: Column, marker: str = DECLARATION_MARKER) -> Column:
    """Remove every marked run in one left-to-right pass.

    Text before the marker on its line stays and joins the following line.
    """
    return F.regexp_replace(text, F.lit(marked_run_pattern(marker)), F.lit(""))


def count_marked_runs(text: Column, marker: str = DECLARATION_MARKER) -> Column:
    """How many runs ``strip_marked_runs`` removes (same non-overlapping scan)."""
    return F.regexp_count(text, F.lit(marked_run_pattern(marker)))
