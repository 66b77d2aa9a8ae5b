"""Quality rules for documents, as a short-circuit cascade of column expressions.

Rules differ in what they cost and in how much they reject.  Both are measured on a small
sample, and the rules are then tried in order of rejections per second, so that most bad
documents never meet the costly rules.  The order changes the time taken, not the verdict.
"""

from __future__ import annotations

import functools
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.columns import free_prefix

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
# A value that several steps need is bound by transform(array(value), name -> ...)[0], so
# that it is computed once per text.  Window hashes are sorted with their positions, equal
# neighbours keep their positions, and each position adds the words up to the next one,
# five at most.
_REPEATED_WORDS = r"""
transform(array(transform(array_remove(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), ''), w -> xxhash64(w))), h ->
 if(size(h) < 6, 0L, transform(array(transform(sequence(0, size(h) - 5), i ->
   xxhash64(get(h, i), get(h, i + 1), get(h, i + 2), get(h, i + 3), get(h, i + 4)))), v ->
  if(size(array_distinct(v)) = size(v), 0L,
   transform(array(array_sort(transform(v, (x, i) -> struct(x AS v, i AS i)))), s ->
    transform(array(array_sort(transform(
      filter(transform(s, (x, k) -> struct(x.i AS i,
        x.v <=> get(s, k - 1).v OR x.v <=> get(s, k + 1).v AS twice)), x -> x.twice), x -> x.i))), p ->
     aggregate(transform(p, (x, k) -> least(5, coalesce(get(p, k + 1) - x, 5))), 0L, (a, x) -> a + x)
    )[0])[0]))[0]))[0]
"""


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _lines() -> Column:
    """Lines with a word."""
    return F.filter(F.split(_text(), "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)


def measures() -> dict[str, Column]:
    """Measures of a whole text; a null text counts as an empty one, for which all are 0."""
    without_spaces = functools.reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), " \t\n\x0b\x0c\r", _text())
    repeated = F.aggregate(
        F.array(_lines()), F.lit(0).cast("long"), lambda a, x: a + F.size(x) - F.size(F.array_distinct(x))
    )
    return {
        "n_words": F.regexp_count(_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        "word_chars": F.length(without_spaces).cast("long"),
        # characters of #*$%&|<>
        "n_symbols": F.regexp_count(_text(), F.lit(r"[#*$%&|<>]")).cast("long"),
        # lines with a word that equal an earlier line
        "n_dup_lines": repeated,
        # words in runs of five that occur twice or more
        "n_repeat_words": F.expr(_REPEATED_WORDS).cast("long"),
    }


def base_rule(m: dict[str, Column]) -> Column:
    """Too short to judge, or more than a fifth of the words in repeated runs."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def rules(m: dict[str, Column]) -> dict[str, Column]:
    """The cascade's rules, each true for a text to reject.  m: the measures, as columns or
    expressions."""
    return {
        "symbols": m["n_symbols"] * 10 > m["n_words"],
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
        "repeated_lines": m["n_dup_lines"] * 2 > F.size(_lines()),
        "numbers": F.regexp_count(_text(), F.lit(r"\p{Nd}+")) * 2 > m["n_words"],
        "capitals": F.regexp_count(_text(), F.lit(r"\p{Lu}{4,}")) * 2 > m["n_words"],
        "placeholder": F.lower(_text()).contains("lorem ipsum"),
    }


def order_rules(docs: DataFrame, candidates: dict[str, Column], sample_rows: int = 1000) -> list[str]:
    """Names of the rules, most rejections per second first, as measured on ``sample_rows``
    rows.  A tie keeps the given order."""
    sample = docs.limit(sample_rows).cache()

    def measure(rule: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(rule, F.lit(False)).cast("int"))).head()[0]
        return time.perf_counter() - began, share or 0.0

    measure(F.length("text") < 0)  # fills the cache
    idle = min(measure(F.length("text") < 0)[0] for _ in range(2))
    gain = {}
    for name, rule in candidates.items():
        seconds, share = min(measure(rule) for _ in range(2))
        gain[name] = share / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(gain, key=gain.get, reverse=True)


def first_rejection(order: list[str], candidates: dict[str, Column]) -> Column:
    """Name of the first rule in this order that rejects the text, or null.  A CASE stops at
    its first true branch, so later rules are not computed for that text."""
    chain = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in order:
        chain = chain.when(candidates[name], F.lit(name))
    return chain


def judge_documents(docs: DataFrame) -> DataFrame:
    """docs (with a text column) plus the measures, ``base_failed`` and ``rejected_by``: the
    first of ``rules`` that rejects a text that the cascade rejects, null for a text to keep or
    one that failed the base rule.  The name does not depend on the order that was measured.

    Every row is judged by its own text, so repeated rows get the same verdict.  A null or
    empty text fails the base rule.  Columns of docs that have the name of an added one are
    replaced.
    """
    columns = {name: F.col(name) for name in measures()}
    measured = docs.withColumn("text", F.col("text").cast("string")).withColumns(measures())
    order = order_rules(docs.select("text"), rules(measures()))
    named = rules(columns)
    rejected = ~F.col("base_failed") & first_rejection(order, named).isNotNull()
    return measured.withColumn("base_failed", base_rule(columns)).withColumn(
        "rejected_by", F.when(rejected, first_rejection(list(named), named))
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that no rule rejects, the base rule included, with their own columns.
    Repeated runs, the costliest measure, are only looked for where the cascade gets to the
    base rule.  Columns of docs that have the name of a measure are kept."""
    found = measures()
    order = order_rules(docs.select("text"), {"base": base_rule(found)} | rules(found))
    own = free_prefix(docs)
    cheap = {f"{own}{name}": measure for name, measure in found.items() if name != "n_repeat_words"}
    columns = {name.removeprefix(own): F.col(name) for name in cheap} | {"n_repeat_words": found["n_repeat_words"]}
    verdict = first_rejection(order, {"base": base_rule(columns)} | rules(columns))
    # explode keeps a row whose array has one element.  A plain filter would be moved below
    # the measures, and each rule would compute them anew.
    kept = F.explode(F.when(verdict.isNull(), F.array(F.lit(True)))).alias(f"{own}kept")
    return docs.withColumns(cheap).select("*", kept).select(*(F.col(f"`{c}`") for c in docs.columns))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    kept = ~F.col("base_failed") & F.col("rejected_by").isNull()
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")
    )
