"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix at two drawn places.  One match of a repeated
group keeps the end of every repetition, which gives the number of units and both cuts.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKS = "<P>", "<S>", "<M>"
ADDED = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
#: Characters that one match covers.  A match takes some 150 bytes for each of them, so that
#: a longer text is matched in steps of as many units.
MOST = 200_000


class Units:
    """Units of a text: repetitions of a pattern, matched left to right."""

    def __init__(self, unit: str):
        self._whole = regex.compile(rf"({unit})*")
        self._step = regex.compile(rf"({unit}){{1,{MOST}}}+")

    def ends(self, text: str) -> list[int] | np.ndarray | None:
        """Where each unit ends; None if the units do not cover the text."""
        if len(text) <= MOST:
            found = self._whole.fullmatch(text)
            return found and found.ends(1)
        steps, at = [], 0
        while at < len(text):
            found = self._step.match(text, at)
            if not found or found.end() == at:
                return None
            steps.append(np.array(found.ends(1)))
            at = found.end()
        return np.concatenate(steps)


@functools.lru_cache(maxsize=4)
def units(unit: str) -> Units:
    return Units(unit)


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32, from a hash of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(
    docs: DataFrame, seed: int = 1, percent: int = 90, spm_percent: int = 20, unit: str = r"(?s:.)"
) -> DataFrame:
    """docs (doc_id, text) plus ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``, the text to train on:

    * psm: <P>prefix<S>suffix<M>middle
    * spm: <S>suffix<P>prefix<M>middle, in spm_percent of the texts that are rearranged
    * plain: the text as it is (no lengths).  So are (100 - percent) percent of the texts, and
      all that are empty, hold a mark, or are not made of units.

    unit: what is never cut, as a pattern; a code point, unless told otherwise.  The draws
    depend on seed and doc_id alone, so that repeated rows get the same cuts.  A null text
    counts as an empty one and a null doc_id as an empty key.  Columns of docs that have the
    name of an added one are replaced.
    """

    @F.arrow_udf("n_units long, form string, prefix_chars long, middle_chars long, output string")
    def arrange(texts: pa.Array, *draws: pa.Array) -> pa.Array:
        rows = []
        for text, one, two, three, four in zip(texts, *(d.to_pylist() for d in draws), strict=True):
            text = text.as_py()
            ends = units(unit).ends(text)
            if not text or ends is None or any(mark in text for mark in MARKS) or three % 100 >= percent:
                rows.append((None if ends is None else len(ends), "plain", None, None, text))
                continue
            low, high = sorted(int(ends[k - 1]) if k else 0 for k in (one % (len(ends) + 1), two % (len(ends) + 1)))
            prefix, middle, suffix = text[:low], text[low:high], text[high:]
            spm = four % 100 < spm_percent
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
            rows.append((len(ends), "spm" if spm else "psm", low, high - low, output))
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ADDED)

    arranged = arrange(F.coalesce(F.col("text").cast("string"), F.lit("")), *_draws(F.col("doc_id"), seed))
    return docs.withColumns({name: arranged[name] for name in ADDED})


def restored(output: Column, form: Column) -> Column:
    """The text that fill_in_middle rearranged.  It held no mark, so the marks part it."""
    return (
        F.when(form == "psm", F.regexp_replace(output, "(?s)<P>(.*)<S>(.*)<M>(.*)", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, "(?s)<S>(.*)<P>(.*)<M>(.*)", "$2$3$1"))
        .otherwise(output)
    )


def infilling_digests(spark: SparkSession, location: str) -> DataFrame:
    """Every document rearranged, with digests of the output and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(docs).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
