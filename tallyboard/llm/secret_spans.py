"""Secrets in texts: spans of known shape, and strings that look as if a machine drew them.

Strings without a known shape go through a battery of randomness tests.  Their encoding is
the smallest alphabet that holds them.  A random string uses its symbols evenly (chi-squared
test), changes between kinds of characters as often as chance has it (runs test), and has
symbols that do not depend on the one before (serial correlation).  Each test gives a distance
from chance in standard deviations, and the battery's distance is the root of their squares' sum.

Names and words are far from chance, and the farther the longer they are.  That gives the
probability that an ordinary string of this length looks so random.  Over all documents, the
strings of each encoding and length are then reported up to a limit that keeps the expected
share of ordinary ones among them below a given rate (Benjamini and Hochberg's procedure).
"""

from __future__ import annotations

import math
import re
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.staging import staged

_KEYWORDS = "password", "passwd", "secret", "token", "apikey", "api_key"
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}")  # holds every match of the two above
KINDS = ["assign", "access", "hex", "random"]

#: Distance from chance of ordinary strings: about the root of their length, with this much
#: spread.  Measured on 36,000 names of 16 to 64 characters in the source of open libraries.
_SPREAD = 0.06
#: Steps of the probability that an ordinary string looks so random: powers of 10^(-1/10).
_STEPS = 60

SPAN = "struct<kind:int,start:long,end:long>"
DRAWN = "struct<start:long,end:long,encoding:int,length:int,level:int>"


class Encoding:
    """An alphabet in the order of its values, and what chance does with it."""

    def __init__(self, letters: str):
        self.size = len(letters)
        codes = np.frombuffer(letters.encode(), np.uint8)
        self.value = np.full(256, -1)
        self.value[codes] = np.arange(self.size)
        kind = np.select([np.isin(codes, np.frombuffer(k.encode(), np.uint8)) for k in (DIGITS, LOWER, UPPER)], [0, 1, 2], 3)
        self.kind = np.zeros(256, int)
        self.kind[codes] = kind
        share = np.bincount(kind) / self.size
        self.change = 1 - float((share**2).sum())  # of two neighbours, the kind differs
        self.changes = float((share * (1 - share) ** 2).sum())  # of three, both pairs differ

    def distance(self, codes: np.ndarray) -> float:
        """How far a string is from chance, in standard deviations."""
        n, k, value = len(codes), self.size, self.value[codes]
        chi_squared = k / n * float((np.bincount(value) ** 2).sum()) - n
        uneven = (chi_squared - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
        kind = self.kind[codes]
        runs = int((kind[1:] != kind[:-1]).sum()) - (n - 1) * self.change
        spread = (n - 1) * self.change * (1 - self.change) + 2 * (n - 2) * (self.changes - self.change**2)
        centred = value - (k - 1) / 2
        serial = float((centred[1:] * centred[:-1]).sum()) / ((k * k - 1) / 12) / math.sqrt(n - 1)
        return math.sqrt(max(uneven, 0) ** 2 + runs**2 / spread + serial**2)


ENCODINGS = [
    Encoding(letters)
    for letters in (
        DIGITS + LOWER[:6],
        DIGITS + UPPER[:6],
        UPPER + "234567",
        DIGITS + LOWER,
        DIGITS + UPPER,
        UPPER + LOWER + DIGITS,
        UPPER + LOWER + DIGITS + "+/",
        UPPER + LOWER + DIGITS + "-_",
        UPPER + LOWER + DIGITS + "+/-_",
    )
]


def tested(text: str) -> tuple[int, int, int] | None:
    """(encoding, class of length, level) of a string; None if it is only digits or signs, as
    numbers of all sorts are random without being secret.  An ordinary string has this level or
    a higher one with a probability of at most 10^(-level/10)."""
    if not any(map(str.isalpha, text)):
        return None
    codes = np.frombuffer(text.encode(), np.uint8)
    name = next(i for i, e in enumerate(ENCODINGS) if (e.value[codes] >= 0).all())
    n = len(codes)
    deviation = (ENCODINGS[name].distance(codes) - math.sqrt(n)) / math.sqrt(1 + _SPREAD * n)
    ordinary = max(math.erfc(-deviation / math.sqrt(2)) / 2, 1e-300)
    return name, int(4 * math.log2(n / 16)), min(int(-10 * math.log10(ordinary)), _STEPS)


def scan(text: str) -> tuple[list, list]:
    """Spans of known shape, and tested strings outside of them, by start."""
    known, drawn = [], []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        known = [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    strings = list(_STRING.finditer(text))
    if strings:
        known += [(k, *m.span()) for k, shape in ((1, _ACCESS), (2, _HEX)) for m in shape.finditer(text)]
        known.sort(key=lambda span: (span[1], span[0]))
    for m in strings:
        start, end = m.span()
        if not any(a < end and start < b for _, a, b in known) and (result := tested(m[0])):
            drawn.append((start, end, *result))
    return known, drawn


def _scanned(texts: pa.Array) -> pa.Array:
    found = [scan(text.as_py() or "") for text in texts]
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    drawn = pa.struct(
        [("start", pa.int64()), ("end", pa.int64()), ("encoding", pa.int32()), ("length", pa.int32()), ("level", pa.int32())]
    )
    columns = [
        pa.array([[dict(zip(type_.names, s)) for s in row[i]] for row in found], pa.list_(type_))
        for i, type_ in enumerate((span, drawn))
    ]
    return pa.StructArray.from_arrays(columns, ["known", "drawn"])


def level_limits(drawn: DataFrame, rate: float) -> dict[tuple[int, int], int]:
    """The least level to report for each encoding and class of length, from all tested strings
    (encoding, length, level).  Only counts per level reach the driver."""
    counts: dict[tuple[int, int], dict[int, int]] = {}
    for row in drawn.groupBy("encoding", "length", "level").count().collect():
        counts.setdefault((row.encoding, row.length), {})[row.level] = row["count"]
    limits = {}
    for stratum, by_level in counts.items():
        total, reported = sum(by_level.values()), 0
        for level in sorted(by_level, reverse=True):
            reported += by_level[level]
            if 10 ** (-level / 10) * total <= rate * reported:
                limits[stratum] = level
    return limits


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """docs without its text, plus ``secrets``: its spans (kind, start, end) in code points, end
    exclusive, by start and kind.  Kinds:

    * assign: a value of 6 characters or more that is given to a password, secret, token or key
    * access: a cloud access key
    * hex: 24 hexadecimal digits or more
    * random: another string of 16 characters or more that passes the randomness tests

    rate: expected share of ordinary strings among the random ones, at most.  Their limits come
    from all rows, repeated ones included, so that the same text can have more or fewer of them
    in another corpus.  A null or empty text has none.  A column named secrets is replaced.
    """
    found = F.arrow_udf(_scanned, f"known array<{SPAN}>, drawn array<{DRAWN}>")(F.col("text").cast("string"))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "secrets")]
    row = F.struct(*others).alias("row") if others else F.lit(None).alias("row")
    scanned = staged(docs.select(row, found["known"].alias("known"), found["drawn"].alias("drawn")), "secrets")
    limits = level_limits(scanned.select(F.inline("drawn")), rate)

    def is_reported(s: Column) -> Column:
        limit = F.lit(_STEPS + 1)
        for (encoding, length), level in limits.items():
            limit = F.when((s["encoding"] == encoding) & (s["length"] == length), level).otherwise(limit)
        return s["level"] >= limit

    random = F.transform(
        F.filter("drawn", is_reported), lambda s: F.struct(s["start"], F.lit(3).alias("kind"), s["end"])
    )
    known = F.transform("known", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(
        F.array_sort(F.concat(known, random)), lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"], s["end"])
    )
    return scanned.select(*(["row.*"] if others else []), spans.alias("secrets"))


def secret_report(spark: SparkSession, location: str) -> DataFrame:
    """Per document: spans of each known shape, a digest of them, and all spans as text."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
