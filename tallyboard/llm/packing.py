"""Harmonic packing of documents into training sequences of one length.

A document longer than a sequence first gives whole sequences.  What is left of it, or a
shorter document, belongs to the class of its reciprocal share: of a length between 1/3 and
1/2 of a sequence, two go to each sequence of that class.  So every worker fills its own
sequences, a fixed number of documents each, without looking at others, and prefix sums over
(class, worker) join the numbers.

The room that stays free is filled by documents set aside for it: all short ones, those of
sequences that a worker could not complete, and as many of the shortest classes as needed.
They lie end to end on one line and the free rooms on another; pieces are cut where both
lines overlap.  What remains of the line makes the last sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.llm.staging import staged
from tallyboard.llm.tokens import tokenizer_json, word_tokenizer
from tallyboard.llm.words import slices

_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "worker int, each int, place long, before long, offset long"
)

#: Most documents that share a sequence by class; shorter ones fill free room (class 0).
_MOST = 32

#: Tokens of the two lines that are compared at once.
_BLOCK = 512

#: Rows of (class, worker) sums that are sent to every task; more of them are joined.
_FEW_ROWS = 500_000


class _Classes:
    """How far one worker has filled the sequences of each class."""

    def __init__(self):
        self._seen, self._tokens, self._began = np.zeros((3, _MOST + 1), np.int64)

    def add(self, each: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For pieces by class and length: the number in the class, the tokens of the class
        before it, and the place in its sequence."""
        place, before, offset = np.zeros((3, len(each)), np.int64)
        for k in np.unique(each).tolist():
            own = np.flatnonzero(each == k)
            place[own] = self._seen[k] + np.arange(len(own))
            total = self._tokens[k] + np.concatenate([[0], np.cumsum(size[own])])
            before[own] = total[:-1]
            new = place[own] % max(k, 1) == 0
            began = np.concatenate([[self._began[k]], total[:-1][new]])
            offset[own] = total[:-1] - began[np.cumsum(new)]
            self._seen[k] += len(own)
            self._tokens[k], self._began[k] = total[-1], began[-1]
        return place, before, offset


def _cut(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of every piece: whole sequences and what is left."""
    count = -(-lengths // capacity)
    doc = np.repeat(np.arange(len(lengths)), count)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * capacity
    return doc, start, np.minimum(lengths[doc] - start, capacity)


def _with_earlier(groups: DataFrame, **columns: str) -> DataFrame:
    """groups (each, worker, ...) with the sum of a column over all earlier groups, under a
    new name.  Only the sums of classes, a few dozen, meet in one task."""
    earlier = Window.orderBy("each").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("each").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    classes = groups.groupBy("each").agg(*(F.sum(c).alias(name) for name, c in columns.items()))
    classes = classes.select("each", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"class_{n}") for n in columns))
    sums = {n: F.col(f"class_{n}") + F.coalesce(F.sum(c).over(inside), F.lit(0)) for n, c in columns.items()}
    return groups.join(F.broadcast(classes), "each").withColumns(sums).drop(*(f"class_{n}" for n in columns))


def _in_blocks(line: DataFrame, at: str, length: str) -> DataFrame:
    """A row for each block of the line that an interval touches."""
    return line.withColumn("block", F.explode(F.expr(f"sequence({at} div {_BLOCK}, ({at} + {length} - 1) div {_BLOCK})")))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of ``capacity`` tokens.

    tokenizer: contents of a tokenizer file (see ``tokens``).  Every document is its ids and
    ``end_id``; a null or empty text is just ``end_id``.  Rows that repeat a doc_id are
    documents of their own, and other columns are left out.  An empty table gives no pieces.

    All sequences are full but for the last few, which are shorter and whose lengths are
    powers of two, so nothing needs padding.

    Returns one row per piece: doc_id, start, length, doc_tokens, ids (little-endian unsigned
    32-bit integers), sequence_id and offset, the piece's place in its sequence.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, worker, classes = word_tokenizer(tokenizer), TaskContext.get().partitionId(), _Classes()
        for part in (s for b in batches for s in slices(b, "text")):
            ids, first = encoder.ids(part["text"])
            ids = np.insert(ids, first[1:], end_id).astype("<u4")
            first = first + np.arange(len(first))
            doc, start, size = _cut(np.diff(first), capacity)
            each = capacity // size
            each[each > _MOST] = 0
            edges = np.append(first[doc] + start, len(ids)) * 4  # pieces tile the ids
            binary = pa.Array.from_buffers(
                pa.binary(), len(doc), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids)]
            )
            columns = [part["doc_id"].take(pa.array(doc)), start, size, np.diff(first)[doc], binary]
            columns += [np.full(len(doc), worker, np.int32), each.astype(np.int32), *classes.add(each, size)]
            names = ["doc_id", "start", "length", "doc_tokens", "ids", "worker", "each", "place", "before", "offset"]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    cut = staged(rows.mapInArrow(pieces, _PIECES), "pieces", compression="zstd")

    groups = cut.groupBy("each", "worker").agg(
        F.sum("length").alias("tokens"), F.expr("if(each = 0, 0, count(*) div greatest(each, 1))").alias("complete")
    )
    groups = staged(_with_earlier(groups, base="complete"), "pieces-by-class")
    n_groups, tokens = groups.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).head()
    few = F.broadcast if n_groups <= _FEW_ROWS else lambda table: table  # else the ids would be shuffled to a small table

    # As many sequences stay as all tokens can fill; the documents of the others are set aside.
    full, rest = divmod(tokens, capacity)
    groups = groups.withColumn("kept", F.greatest(F.lit(0), F.least("complete", F.lit(full) - F.col("base"))))
    inside = F.col("place") < F.col("kept") * F.col("each")
    lengths = cut.select("each", "worker", "place", "length").join(few(groups), ["each", "worker"])
    used = lengths.where(inside).groupBy("each", "worker").agg(F.sum("length").alias("used"))
    groups = groups.join(used, ["each", "worker"], "left").fillna(0, ["used"])
    groups = groups.withColumns({"free": F.col("kept") * capacity - F.col("used"), "aside": F.col("tokens") - F.col("used")})
    groups = staged(_with_earlier(groups, free_from="free", aside_from="aside"), "free-room")
    kept, free = groups.agg(F.coalesce(F.sum("kept"), F.lit(0)), F.coalesce(F.sum("free"), F.lit(0))).head()

    placed = cut.join(few(groups), ["each", "worker"])
    whole = placed.where(inside).withColumn("nth", F.expr("place div greatest(each, 1)"))
    whole = whole.withColumn("sequence_id", F.col("base") + F.col("nth"))
    room = whole.where(f"(place + 1) % greatest(each, 1) = 0 AND offset + length < {capacity}").select(
        "sequence_id",
        (F.col("offset") + F.col("length")).alias("room_offset"),
        (F.col("free_from") + F.col("nth") * capacity - F.col("before") + F.col("offset")).alias("room_at"),
        (F.lit(capacity) - F.col("offset") - F.col("length")).alias("room"),
    )
    further = spark.range(kept, full).select(
        F.col("id").alias("sequence_id"),
        F.lit(0).cast("long").alias("room_offset"),
        (free + (F.col("id") - kept) * capacity).alias("room_at"),
        F.lit(capacity).cast("long").alias("room"),
    )
    digits = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    end = free + (full - kept) * capacity
    last = spark.createDataFrame(
        [(full + i, 0, end + sum(digits[:i]), size) for i, size in enumerate(digits)], room.schema
    )
    room = room.unionByName(further).unionByName(last)

    aside = placed.where(~inside).withColumn("at", F.col("aside_from") + F.col("before") - F.col("used"))
    aside = aside.select("doc_id", "start", "length", "doc_tokens", "ids", "at")
    meeting = _in_blocks(aside, "at", "length").join(_in_blocks(room, "room_at", "room"), "block").withColumns(
        {"low": F.greatest("at", "room_at"), "high": F.least(F.expr("at + length"), F.expr("room_at + room"))}
    )
    filling = meeting.where(f"low < high AND low div {_BLOCK} = block").select(
        "doc_id",
        F.expr("start + low - at").alias("start"),
        F.expr("high - low").alias("length"),
        "doc_tokens",
        F.expr("substring(ids, int(4 * (low - at) + 1), int(4 * (high - low)))").alias("ids"),
        "sequence_id",
        F.expr("room_offset + low - room_at").alias("offset"),
    )
    return whole.select(filling.columns).unionByName(filling)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and ids, from the pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"),
    )


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, each piece with the checksum of
    its ids."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    packed = pack_documents(docs, tokenizer_json("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
