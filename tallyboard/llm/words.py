"""Words of whole texts as flat numpy arrays, for tasks that hash or compare them.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  These separators are single bytes in UTF-8, so words are
found on the bytes of a whole Arrow batch at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that a task turns into words at once; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


@dataclass
class Words:
    """Words of some texts: text i holds words first[i] to first[i + 1]."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of a hash (two multiply-shift rounds)."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about SLICE_BYTES of text, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Word positions of each text; a null text has none.  lower: A-Z as a-z."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8, size, low)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(size + 1, bool)
    np.logical_not(_SPACE[data[:size]], out=inside[:size])
    edge = np.zeros(size + 1, bool)
    edge[offsets - low] = True
    before = np.empty(size + 1, bool)
    before[0], before[1:] = False, inside[:-1]
    start = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    return Words(np.searchsorted(start, offsets - low), start, end, data)


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    every_eight = np.ndarray((len(words.data) - 7,), "<u8", words.data, strides=(1,))
    length = words.end - words.start
    out = mix(length.astype(np.uint64) * _ODD + np.uint64(seed))
    left, at = length, words.start
    rows: np.ndarray | slice = slice(None)
    while len(left):
        chunk = every_eight[at] & _MASKS[np.minimum(left, 8)]
        out[rows] = mix(out[rows] ^ chunk) + _ODD
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        left, at = left[more] - 8, at[more] + 8
    return mix(out)


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of size words within one text, and the index of their first
    word.  Texts with fewer words have none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _ODD
        out += hashes[k : k + n]
    inside = np.ones(n, bool)
    for k in range(1, size):  # windows that cross the end of a text
        cut = first[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(inside)
    return mix(out[at]), at


def ragged_take(pool: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """pool[start[i] : start[i] + count[i]] for every i, end to end."""
    total = np.cumsum(count)
    shift = start - (total - count)
    return pool[np.repeat(shift, count) + np.arange(total[-1] if len(total) else 0)]


class WordMemo:
    """What a costly function gives for a word (some numbers), kept by the word's hash.

    A table of fixed size holds the latest words.  It only saves time: a word that is
    not there any more is computed again.  The pool starts afresh beyond max_entries,
    so memory stays bounded however many distinct words a task meets.
    """

    def __init__(self, dtype, bits: int = 20, max_entries: int = 1_500_000):
        self._dtype, self._mask, self._max = dtype, np.uint64((1 << bits) - 1), max_entries
        self._clear()

    def _clear(self) -> None:
        size = int(self._mask) + 1
        self._keys, self._entry = np.zeros(size, np.uint64), np.full(size, -1, np.int64)
        self._start, self._count, self._pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self._dtype)

    def values(self, hashes: np.ndarray, compute) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words end to end, and how many each word has.

        compute(rows) gets the index of one word for each unknown hash and returns
        (numbers end to end, how many each has).
        """
        if len(self._start) > self._max:
            self._clear()
        slot = (hashes & self._mask).astype(np.int64)
        entry = self._entry[slot]
        new = np.flatnonzero((entry < 0) | (self._keys[slot] != hashes))
        if len(new):
            unknown, at, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            numbers, count = compute(new[at])
            base, end = len(self._start), len(self._pool)
            self._start = np.concatenate([self._start, end + np.cumsum(count) - count])
            self._count = np.concatenate([self._count, count])
            self._pool = np.concatenate([self._pool, np.asarray(numbers, self._dtype)])
            entry[new] = base + back
            slot = (unknown & self._mask).astype(np.int64)
            self._keys[slot], self._entry[slot] = unknown, base + np.arange(len(unknown))
            # of words that share a slot the last one written stays, with its own hash
        count = self._count[entry]
        return ragged_take(self._pool, self._start[entry], count), count
