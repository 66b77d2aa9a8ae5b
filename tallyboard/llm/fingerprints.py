"""I-Match fingerprints: documents with the same telling terms get the same hashes.

Very common terms say nothing about a document and very rare ones change with every typo,
so only terms within a band of document frequency count: the lexicon.  A fingerprint has
one short hash for each of many random parts of the lexicon, of the distinct terms that the
document has there, in sorted order.  An edit changes only the hashes of parts that hold a
changed term.  Parts differ in size, so that short and long documents have parts with few
of their terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyboard.llm.dealing import dealt, gathered
from tallyboard.llm.words import mix, slices, split_words, word_hashes

#: A part holds one in 2, 4, ... 512 terms of the lexicon; so many parts of each size.
RATES, PARTS = 9, 16


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct term of each text, in sorted order."""
    words = split_words(texts, lower=True)
    text, term = words.text_of_word(), word_hashes(words)
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    return text[new], term[new]


def lexicon(docs: DataFrame, least: float = 0.001, most: float = 0.1) -> np.ndarray:
    """Hashes of the terms that between ``least`` and ``most`` of all documents have, and two
    documents at least.

    They cannot be more than the average number of terms in a document divided by ``least``,
    however large the corpus is, so they fit the driver and every task.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for part in (s for b in batches for s in slices(b, "text")):
            new, more = np.unique(_terms(part["text"])[1], return_counts=True)
            term, back = np.unique(np.concatenate([term, new]), return_inverse=True)
            n = np.bincount(back, np.concatenate([n, more]), len(term))
            if len(term) > 2_000_000:  # else a task sends each term once
                yield dealt(buckets, term, term=term, n=n.astype(np.uint32))
                term, n = term[:0], n[:0]
        yield dealt(buckets, term, term=term, n=n.astype(np.uint32))

    total = docs.count()
    low, high = max(2, least * total), most * total

    def add(table: pa.Table) -> pa.Table:
        term, back = np.unique(gathered(table, "term", np.uint64), return_inverse=True)
        n = np.bincount(back, gathered(table, "n", np.uint32), len(term))
        return pa.table({"term": term[(n >= low) & (n <= high)].view(np.int64)})

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket int, term binary, n binary")
    found = counted.groupBy("bucket").applyInArrow(add, "term long").toArrow()
    return np.sort(found["term"].to_numpy().view(np.uint64))


def fingerprints(texts: pa.Array, terms: np.ndarray) -> list[str]:
    """Two hexadecimal digits for each part of the lexicon (``terms``), "00" where the text
    has no term in it.  All terms of a text count if the lexicon has none of them."""
    text, term = _terms(texts)
    at = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
    known = terms[at] == term if len(terms) else np.zeros(len(term), bool)
    known |= np.bincount(text[known], minlength=len(texts))[text] == 0
    text, term = text[known], term[known]
    out = np.zeros((len(texts), RATES * PARTS), np.uint8)
    for part in range(RATES * PARTS):
        own = mix(term + np.uint64((part + 1) * 0x9E3779B97F4A7C15 % 2**64))
        inside = own >> np.uint64(63 - part // PARTS) == 0
        who, value = text[inside], mix(own[inside])
        first = np.flatnonzero(np.diff(who, prepend=-1))
        if len(first):
            # Terms are distinct and sorted, so their sum stands for the list.
            total = mix(np.add.reduceat(value, first))
            out[who[first], part] = total % np.uint64(255) + np.uint64(1)
    digits = out.tobytes().hex()
    width = 2 * RATES * PARTS
    return [digits[i : i + width] for i in range(0, len(digits), width)]


def add_fingerprints(docs: DataFrame, terms: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """docs with a fingerprint column for each text column: {text column: new column}.

    Equal texts get equal fingerprints.  A null text counts as an empty one, whose
    fingerprint is all zeros.  Text columns are left out of the result, other columns stay.
    Where a further column repeats the first one of the row below, as the next document's text
    does, that row's fingerprint is taken.
    """
    others = [f for f in docs.schema if f.name not in columns and f.name not in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, next(iter(columns)))):
            first, *further = columns
            prints = fingerprints(part[first], terms)
            found = [pa.array(prints, pa.string())]
            for column in further:
                same = pc.fill_null(pc.equal(part[column].slice(0, len(part) - 1), part[first].slice(1)), False)
                below = np.append(same.to_numpy(zero_copy_only=False), False)
                own = iter(fingerprints(part[column].filter(pa.array(~below)), terms))
                values = [prints[i + 1] if known else next(own) for i, known in enumerate(below.tolist())]
                found.append(pa.array(values, pa.string()))
            yield pa.RecordBatch.from_arrays([*(part[f.name] for f in others), *found], [*(f.name for f in others), *columns.values()])

    return docs.mapInArrow(run, StructType([*others, *(StructField(c, StringType()) for c in columns.values())]))


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes of two fingerprints from 0 to 1, of parts in which either text
    has terms; 1 for equal fingerprints."""
    pair = f"transform(sequence(1, {2 * RATES * PARTS - 1}, 2), i -> struct(substr({a}, i, 2) AS a, substr({b}, i, 2) AS b))"
    counts = F.expr(f"""aggregate({pair}, struct(0D AS same, 0D AS filled), (t, x) -> struct(
        t.same + if(x.a = x.b AND x.a != '00', 1D, 0D) AS same, t.filled + if(x.a = '00' AND x.b = '00', 0D, 1D) AS filled),
        t -> t.same / greatest(t.filled, 1D))""")
    return F.when(F.col(a) == F.col(b), F.lit(1.0)).otherwise(counts)


def with_next(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text) with next_text, the text of the next smaller doc_id; the smallest
    is followed by the largest.  Rows that repeat a doc_id follow each other by text.

    Documents are dealt by doc_id into ranges, and the first one of a range also goes to the
    range before it, so that no task needs more than its own range.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), key.alias("key"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(i + 1) / n for i in range(n - 1)]
    cuts = rows.agg(F.percentile_approx("key", F.lit(shares) if shares else F.lit([0.5]), 10_000)).head()[0] or []
    cuts = sorted(set(cuts))
    part = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda c: c >= F.col("key"))) if cuts else F.lit(0)
    rows = rows.withColumn("part", part.cast("int"))
    # One document per range: its largest doc_id.
    heads = sorted(rows.groupBy("part").agg(F.max("key")).collect())
    before = {key: heads[i - 1][0] for i, (_, key) in enumerate(heads)}
    guest = F.array(*(F.struct(F.lit(k).cast("long").alias("key"), F.lit(p).cast("int").alias("part")) for k, p in before.items()))
    homes = F.concat(
        F.array(F.struct("part", F.lit(False).alias("guest"))),
        F.transform(F.filter(guest, lambda g: g["key"] == F.col("key")), lambda g: F.struct(g["part"].alias("part"), F.lit(True).alias("guest"))),
    )
    dealt_out = rows.select("doc_id", "text", "key", F.inline(homes)) if before else rows.withColumn("guest", F.lit(False))
    in_order = dealt_out.repartitionById(n, "part").sortWithinPartitions("part", "guest", F.desc("key"), "text")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for rows in (s for b in batches for s in slices(b, "text")):
            ids, texts, following = [], [], []
            for doc, text, part, guest in zip(*(rows[c].to_pylist() for c in ("doc_id", "text", "part", "guest")), strict=True):
                if held and held[2] == part:
                    ids.append(held[0])
                    texts.append(held[1])
                    following.append(text)
                    held = None
                if not guest:
                    held = (doc, text, part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(following, pa.string())], ["doc_id", "text", "next_text"]
            )

    return in_order.select("doc_id", "text", "part", "guest").mapInArrow(follow, "doc_id long, text string, next_text string")


def fingerprint_stability(spark: SparkSession, location: str) -> DataFrame:
    """How well fingerprints tell an edited document from another one: every document, the
    same with its second half replaced by the beginning of the next document, and the next
    document itself."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, cast(length(text) - floor(length(text) / 2) AS int))"), F.left("next_text", half))
    texts = with_next(docs).withColumns({"n_chars": F.length("text").cast("long"), "edited": edited})
    texts = texts.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    names = {"text": "fingerprint", "edited": "edited_fingerprint", "next_text": "next_fingerprint"}
    return add_fingerprints(texts, lexicon(docs), names).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
