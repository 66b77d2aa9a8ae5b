"""Removing passages that an earlier document has already.

All runs of ``window`` words are the edges of a De Bruijn graph whose nodes are runs one
word shorter.  An edge is known by the smallest hash of the five-word runs inside it.
Neighbouring edges mostly share that run, so they travel together as one piece of a path,
and copies of an edge meet in the bucket of that run.  Copies that a task sees together meet
there already, and only those of the first document travel on.  Edges around a very frequent
run are dealt one by one, so a line that stands in every document does not bring them all to
one task.  Every edge that an earlier document has gets a source (document and place) there.
Edges that follow each other both in a document and in its
source form an unbranched path and become one row.  A join brings the paths of a document
back to its text, where paths that touch close up to long spans, and the spans are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.columns import free_prefix
from tallyboard.llm.dealing import bucket_count, dealt, gathered
from tallyboard.llm.words import mix, ragged_take, slices, split_words, window_hashes, word_hashes

#: Words of the runs that edges meet by.
ANCHOR = 5

#: Text bytes whose edges share a bucket.
BUCKET_BYTES = 64 << 20

#: Edges that may share one run; those of more frequent runs are dealt one by one.
FREQUENT = 100_000

#: The limit grows with the text, so that no more than half as many runs are frequent.
MOST_FREQUENT = 1_000_000

_PATHS = "doc_id long, tag int, start int, n_edges int, source_id long, source_start int"
_PATH = np.dtype([("doc_id", "i8"), ("tag", "i4"), ("start", "i4"), ("n_edges", "i4"), ("source_id", "i8"), ("source_start", "i4")])


def _runs(*columns: tuple[np.ndarray, int]) -> np.ndarray:
    """Where a new run begins: a run goes on while each column grows by its own step."""
    new = np.ones(len(columns[0][0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] + step for c, step in columns])
    return np.flatnonzero(new)


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbours."""
    out, width = values, 1
    while width < span:
        step = min(width, span - width)
        out = np.minimum(out[:-step], out[step:])
        width += step
    return out


def _paths(doc, tag, at, source, source_at) -> np.ndarray:
    """Rows for edges (in order of document and place) with their sources."""
    first = _runs((doc, 0), (tag, 0), (at, 1), (source, 0), (source_at, 1))
    out = np.empty(len(first) if len(doc) else 0, _PATH)
    if len(out):
        out["doc_id"], out["tag"], out["start"] = doc[first], tag[first], at[first]
        out["n_edges"] = np.diff(np.append(first, len(doc)))
        out["source_id"], out["source_start"] = source[first], source_at[first]
    return out


def _sourced(run: np.ndarray, edge, doc, tag, at) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges that begin in a document with a smaller doc_id too, in order of document and
    place, and the first source's doc_id and place for each.  Copies of an edge agree in its
    own hash and in that of its run."""
    order = np.lexsort((at, doc, edge, run))
    first = _runs((run[order], 0), (edge[order], 0))
    head = np.repeat(order[first], np.diff(np.append(first, len(order))))
    later = doc[order] > doc[head]
    order, head = order[later], head[later]
    again = np.lexsort((at[order], tag[order], doc[order]))
    return order[again], doc[head[again]], at[head[again]]


def _repeated(key: np.ndarray) -> np.ndarray:
    """Which items have a key that another item has too, in their order."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    several = np.zeros(len(key), bool)
    several[1:] |= same
    several[:-1] |= same
    return np.sort(order[several])


def _edges(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each edge's hash, that of its run, its text and its place there."""
    words = split_words(texts)
    hashes = word_hashes(words)
    edge, at = window_hashes(hashes, words.first, window)
    everywhere = np.full(len(hashes), np.uint64(2**64 - 1))
    short, place = window_hashes(hashes, words.first, ANCHOR)
    everywhere[place] = short
    run = _smallest(everywhere, window - ANCHOR + 1)[at] if len(at) else edge
    text = words.text_of_word()[at]
    return edge, run, text, at - words.first[text]


def _frequent_runs(docs: DataFrame, window: int, least: int) -> np.ndarray:
    """Sorted hashes of the runs by which at least ``least`` edges would meet.  An occurrence
    counts where a task sees the run again close by, which those of frequent runs do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            run, edges = np.unique(_edges(part["text"], window)[1], return_counts=True)
            again = edges > window - ANCHOR + 1  # one occurrence lies in no more edges
            yield pa.RecordBatch.from_arrays([pa.array(run[again].view(np.int64)), pa.array(edges[again])], ["run", "edges"])

    counts = docs.select("text").mapInArrow(count, "run long, edges long").groupBy("run").agg(F.sum("edges").alias("edges"))
    found = counts.where(F.col("edges") >= least).select("run").toArrow()
    return np.sort(found["run"].to_numpy().astype(np.int64).view(np.uint64))


def _meet(table: pa.Table) -> pa.Table:
    """Paths of one bucket's edges, and those that tasks found before."""
    known = gathered(table, "known", _PATH)
    run, tag = gathered(table, "run", np.uint64), gathered(table, "tag", np.uint16)
    doc = (gathered(table, "doc_high", np.int64) << 16) + gathered(table, "doc_low", np.uint16)
    start = (gathered(table, "start_high", np.int16).astype(np.int32) << 16) + gathered(table, "start_low", np.uint16)
    size, edges = gathered(table, "size", np.uint8), gathered(table, "edges", np.uint64)
    own = _repeated(run)  # few of them
    if len(own):
        n = size[own].astype(np.int64)
        begin = np.cumsum(size, dtype=np.int64)[own] - n
        edge = ragged_take(edges, begin, n)
        at = np.repeat(start[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        run, doc, tag = np.repeat(run[own], n), np.repeat(doc[own], n), np.repeat(tag[own], n)
        found, source, source_at = _sourced(run, edge, doc, tag, at)
        known = np.concatenate([known, _paths(doc[found], tag[found], at[found], source, source_at)])
    return pa.table({name: np.ascontiguousarray(known[name]) for name in _PATH.names})


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """docs (doc_id, text and any other columns) without words that lie in a run of
    ``window`` words with which a document of smaller doc_id has a run in common.

    All runs are judged on the texts as given.  A null text or one of fewer words keeps all
    of them.  Rows that repeat a doc_id are never sources for each other, and a row without
    doc_id neither loses words nor is a source.  Up to 255 words make a run.

    Adds kept_text (the kept words joined by one space), n_words and n_removed; columns of
    docs with these names are replaced.
    """
    if not ANCHOR <= window <= 255:
        raise ValueError(f"window must be between {ANCHOR} and 255")
    size_of_texts = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).head()[0]
    buckets = bucket_count(docs.sparkSession, size_of_texts, BUCKET_BYTES)
    frequent = _frequent_runs(docs, window, max(FREQUENT, size_of_texts // MOST_FREQUENT))
    # Tells rows with the same doc_id apart, should there be any.
    tag = F.expr("cast(xxhash64(text) & 65535 AS int)")
    own = free_prefix(docs)

    names = ["run", "doc_high", "doc_low", "tag", "start_high", "start_low", "size", "edges", "known"]

    def columns_of(rows: pa.RecordBatch) -> pa.RecordBatch:
        """rows with all columns; those that are missing hold no items."""
        none = pa.array([b""] * len(rows), pa.binary())
        filled = [rows[c] if c in rows.schema.names else none for c in names]
        return pa.RecordBatch.from_arrays([rows["bucket"], *filled], ["bucket", *names])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            edge, run, text, start = _edges(part["text"], window)
            doc, tag = part["doc_id"].to_numpy()[text], part["tag"].to_numpy()[text]

            own = _repeated(edge)
            found, source, source_at = _sourced(*(x[own] for x in (run, edge, doc, tag, start)))
            found = own[found]
            known = _paths(doc[found], tag[found], start[found], source, source_at)
            if len(known):
                yield columns_of(dealt(buckets, mix(known["doc_id"].astype(np.uint64)), known=known))
            first_seen = np.ones(len(edge), bool)
            first_seen[found] = False
            run, edge, text, doc, tag, start = (x[first_seen] for x in (run, edge, text, doc, tag, start))
            if not len(edge):
                continue

            run = np.where(np.isin(run, frequent), edge, run)
            first = _runs((run, 0), (text, 0), (start, 1))
            size = np.diff(np.append(first, len(run)))  # a run repeated on and on makes long pieces
            parts = -(-size // 255)
            place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            first = np.repeat(first, parts) + 255 * place
            size = np.diff(np.append(first, len(run)))
            doc, tag, start = doc[first], tag[first], start[first]
            # High parts hardly change from one item to the next, so on their own they compress to
            # nearly nothing.
            yield columns_of(dealt(
                buckets, run[first], size, run=run[first], doc_high=doc >> 16, doc_low=doc.astype(np.uint16),
                tag=tag.astype(np.uint16), start_high=(start >> 16).astype(np.int16),
                start_low=start.astype(np.uint16), size=size.astype(np.uint8), edges=edge,
            ))

    columns = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            words = split_words(part["text"])
            count = np.diff(words.first)
            paths = part[f"{own}paths"]
            of = np.repeat(np.arange(len(part)), np.diff(paths.offsets.to_numpy()))
            flat = paths.flatten()
            start = words.first[of] + flat.field("start").to_numpy()
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + flat.field("n_edges").to_numpy() + window - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            text = words.text_of_word()
            removed = np.bincount(text[gone], minlength=len(part))
            # Kept words with the byte before each of them, which becomes the one space.
            start, end, of = words.start[~gone], words.end[~gone], text[~gone]
            data = np.concatenate([[32], words.data]).astype(np.uint8)
            size = end - start + 1
            flat = ragged_take(data, start, size)
            flat[np.cumsum(size) - size] = 32
            total = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(of, np.arange(len(part) + 1))]
            total = total.tolist()
            flat = flat.tobytes()
            kept = pa.array([flat[i + 1 : j] for i, j in zip(total, total[1:])], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in columns), kept, pa.array(count), pa.array(removed)],
                [*columns, "kept_text", "n_words", "n_removed"],
            )

    rows = docs.select(*(F.col(f"`{c}`") for c in columns)).withColumn(f"{own}tag", tag)
    graph = rows.where("doc_id IS NOT NULL").select("doc_id", F.col(f"{own}tag").alias("tag"), "text").mapInArrow(
        edges,
        "bucket int, " + ", ".join(f"{name} binary" for name in names),
    )
    paths = graph.groupBy("bucket").applyInArrow(_meet, _PATHS)
    paths = paths.groupBy(F.col("doc_id").alias(f"{own}doc"), F.col("tag").alias(f"{own}tag_of")).agg(
        F.collect_list(F.struct("start", "n_edges")).alias(f"{own}paths")
    )
    same = (F.col("doc_id") == F.col(f"{own}doc")) & (F.col(f"{own}tag") == F.col(f"{own}tag_of"))
    found = rows.join(paths, same, "left")
    none = F.expr("cast(array() AS array<struct<start: int, n_edges: int>>)")
    found = found.select(*(F.col(f"`{c}`") for c in columns), F.coalesce(f"{own}paths", none).alias(f"{own}paths"))
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in columns)
    return found.mapInArrow(cut, f"{out}, kept_text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Every document's word counts and a digest of what is left when runs of 13 words that
    an earlier document has are removed."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
