"""Headerless CSV export that reads back to the same values.

Fields are quoted when needed with embedded quotes doubled (RFC 4180 style), white
space is never trimmed, NULL is written as an empty unquoted field and the empty
string as "".  Reading back uses the same options plus multi-line records, so
apostrophes, commas, quotes, line breaks and non-ASCII text survive.  On read, the
NULL marker is a lone NUL character, so only an unquoted empty field is NULL and a
quoted "" stays the empty string (a value that is exactly one NUL reads as NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # else the reader takes the first line break it meets, which may lie inside a field
    "lineSep": "\n",
}


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headerless CSV part files (one per partition)."""
    df.write.options(**_OPTIONS).mode("errorifexists").csv(path)


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_headerless_csv`` with its declared schema."""
    return (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
        .csv(path)
    )
