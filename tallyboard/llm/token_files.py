"""A corpus as token ids in Parquet files, in document order.

The ids are a list column with dictionary encoding (a vocabulary fits one dictionary page,
so that an id takes about as many bits as the vocabulary needs).  Row groups and pages are
small enough to read few documents: Parquet's page index finds them by doc_id, and counts
and positions can be read without touching the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.llm.tokens import tokenizer_json, word_tokenizer
from tallyboard.llm.words import slices
from tallyboard.session import new_output_path

_ROWS = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"

#: Bytes of a row group and of a page; a dictionary page holds vocabularies up to 250,000 ids.
_LAYOUT = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.enable.dictionary": "true",
}


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Write the ids of all documents (doc_id, text), each followed by ``end_id``, to a new
    folder.

    tokenizer: contents of a tokenizer file (see ``tokens``).  A null or empty text is just
    ``end_id``.  Files and their rows are in ascending doc_id order, null first; rows that
    repeat a doc_id follow each other by text.  Other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for rows in (s for b in batches for s in slices(b, "text")):
            ids, first = encoder.ids(rows["text"])
            ids = np.insert(ids, first[1:], end_id).astype(np.int32)
            first = (first + np.arange(len(first))).astype(np.int32)
            columns = [rows["doc_id"], pa.array(np.full(len(rows), part, np.int32))]
            columns += [pa.array(done + first[:-1].astype(np.int64)), pa.array(np.diff(first).astype(np.int64))]
            columns.append(pa.ListArray.from_arrays(first, ids))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
            done += len(ids)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(encode, _ROWS).write.options(**_LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document.
    Columns that are not asked for are not read."""
    files = spark.read.schema(_ROWS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written part.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")
    )
    start = (F.col("earlier") + F.col("start_in_part")).alias("start")
    return files.join(parts, "part").select("doc_id", start, "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """ids replaced by ids_crc32, the checksum of the ids as little-endian unsigned 32-bit
    integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b["ids"]
            ids = lists.values.to_numpy().astype("<u4", copy=False)
            edges = lists.offsets.to_numpy().tolist()
            crc = [zlib.crc32(ids[i:j]) for i, j in zip(edges, edges[1:])]
            columns = [b[c] for c in ("doc_id", "start", "n_tokens")] + [pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_checksums(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as token files, read the files back and sum up each document."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    path = new_output_path(spark, "tokens")
    write_token_files(docs, tokenizer_json("word_bpe_49k.json"), path)
    return with_checksum(read_token_files(spark, path))
