"""Many small items as few rows, dealt by key into buckets.

A task puts all its items of a bucket into one row of binary columns.  Spark shuffles these
rows and groups them by bucket, and numpy works on the items of a bucket at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tallyboard.llm.words import ragged_take


def bucket_count(spark: SparkSession, items: int, most: int) -> int:
    """Buckets for so many items: about ``most`` in each at any size of the input, and a few
    buckets for every shuffle partition where that gives more."""
    return max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-items // most))


def dealt(buckets: int, key: np.ndarray, counts: np.ndarray | None = None, **arrays: np.ndarray) -> pa.RecordBatch:
    """Rows (bucket, one binary column per array) that hold the arrays' items by bucket.

    counts: the last array holds so many values for each item, end to end.
    """
    bucket = (key >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    own, first = np.unique(bucket[order], return_index=True)
    edges = np.append(first, len(key))
    columns = [pa.array(own.astype(np.int32))]
    for name, values in arrays.items():
        at = edges
        if counts is not None and name == list(arrays)[-1]:
            many = counts[order].astype(np.int64)
            flat = ragged_take(values, (np.cumsum(counts) - counts)[order], many)
            at = np.concatenate([[0], np.cumsum(many)])[edges]
        else:
            flat = np.ascontiguousarray(values[order])
        offsets = pa.py_buffer((at * flat.itemsize).astype(np.int32))
        columns.append(pa.Array.from_buffers(pa.binary(), len(own), [None, offsets, pa.py_buffer(flat)]))
    return pa.RecordBatch.from_arrays(columns, ["bucket", *arrays])


def gathered(table: pa.Table, column: str, dtype) -> np.ndarray:
    """The items of a binary column, end to end."""
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype)
