"""Property checks of the Column helpers against plain-Python statements of the same
rules, over many generated values per Spark job."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyboard.functions.formatting import compact_currency, millions_label
from tallyboard.functions.money import revenue_sum
from tallyboard.functions.text import strip_marked_runs


def python_compact(value):
    d = Decimal(0) if value is None else Decimal(repr(value))
    if d >= 1_000_000:
        return "$" + str((d / 1_000_000).quantize(Decimal("0.1"), ROUND_HALF_UP)) + "M"
    if d >= 1_000:
        return "$" + str((d / 1_000).quantize(Decimal("1"), ROUND_HALF_UP)) + "K"
    return "$" + format(d.normalize(), "f")


def python_fixed(value, digits):
    d = Decimal(0) if value is None else Decimal(repr(value))
    return "$" + str(d.quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)) + "M"


amounts = st.one_of(
    st.none(),
    st.integers(min_value=-5 * 10**9, max_value=5 * 10**9).map(lambda c: round(c / 100, 2)),
    st.sampled_from([999.995, 999_499.5, 999_500.0, 1_049_999.99, 1_050_000.0, 1_150_000.0]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=300))
def test_compact_currency_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n double")
    got = [r[0] for r in df.select(compact_currency(F.col("n"))).collect()]
    assert got == [python_compact(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=300))
def test_fixed_decimal_labels_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n double")
    got = [tuple(r) for r in df.select(millions_label(F.col("n"), 2), millions_label(F.col("n"), 1)).collect()]
    assert got == [(python_fixed(v, 2), python_fixed(v, 1)) for v in values]


texts = st.lists(
    st.sampled_from(["a", "b", " ", "\n", "\r\n", "\r", "é", "MARK", "a.b*(c)", "[x]", "$1"]),
    max_size=30,
).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.sampled_from(["MARK", "a.b*(c)", "[x]", "$1", "export const REQUIRED_DATABASES"]),
       st.lists(texts, min_size=1, max_size=100))
def test_strip_marked_runs_matches_python(spark, marker, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(strip_marked_runs(F.col("t"), marker)).collect()]
    pattern = re.compile(re.escape(marker) + r"[^\n]*\n")
    assert got == [pattern.sub("", v) for v in values]


def test_revenue_sums_are_exact_for_any_size(spark):
    """Integer parts against Python decimals: totals beyond 64 bits, returns, and NULL factors."""
    rng = random.Random(9)
    top = Decimal("9999999999.99")
    lines = [(0, top, 2**31 - 1, Decimal(0)), (0, top, 2**31 - 1, Decimal("0.001")), (0, top, -(2**31), Decimal("0.25"))]
    lines += [(0, Decimal("0.01"), 1, Decimal("0.999")), (1, None, 1, Decimal(0)), (2, Decimal(1), -3, None), (2, Decimal("5.55"), -3, Decimal("0.1"))]
    lines += [(3, top, 2**31 - 1, Decimal(0))] * 50
    for _ in range(2000):
        price = Decimal(rng.randrange(10 ** rng.randint(1, 12))) / 100
        quantity = rng.randrange(-(2 ** rng.randint(1, 31)), 2 ** rng.randint(1, 31))
        lines.append((rng.randrange(4, 9), price, quantity, Decimal(rng.randrange(1001)) / 1000))
    df = spark.createDataFrame(lines, "k int, p decimal(12,2), q int, d decimal(4,3)")
    found = {r.k: r.total for r in df.groupBy("k").agg(revenue_sum(F.col("p"), F.col("q"), F.col("d")).alias("total")).collect()}
    with localcontext() as context:
        context.prec = 60
        want = {}
        for k, *factors in lines:
            want.setdefault(k, [])
            if None not in factors:
                want[k].append(factors[0] * factors[1] * (1 - factors[2]))
        assert found == {k: sum(v) if v else None for k, v in want.items()}
    assert found[3] * 10**5 > 2**63
