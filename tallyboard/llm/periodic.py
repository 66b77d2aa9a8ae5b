"""Maximal periodic runs of words, such as a sentence that a text repeats over and over.

All texts of a slice are sorted into one suffix array.  An LCP interval of depth d holds the
suffixes that share their first d words.  Where two of them lie d words apart and differ after
these, a square (the same d words twice) ends its run.  Each boundary of the LCP array parts
its interval in two, and only the suffixes of the smaller part look for their partner, by its
place in the suffix array.  Squares are then rotated to the left as far as their period holds,
and those of one run merge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.words import mix, ragged_take, slices, split_words, word_hashes

_ODD = np.uint64(0x9E3779B97F4A7C15)
RUN = "struct<start:long,length:long,period:long>"


class Suffixes:
    """The suffixes of a sequence of numbers in sorted order.

    names[k][i] is equal for all places i from which the next 2^k numbers are the same.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        _, first, size = np.unique(symbols, return_inverse=True, return_counts=True)
        rank = (np.cumsum(size) - size)[first].astype(np.int32)
        self.names = [rank]
        open_ = np.flatnonzero(size[first] > 1)
        width = 1
        while len(open_):
            after = open_ + width
            key = rank[open_].astype(np.int64) << 32
            inside = after < n
            key[inside] += rank[after[inside]] + 1
            order = np.argsort(key, kind="stable")
            key, open_ = key[order], open_[order]
            edge = np.flatnonzero(np.diff(key, prepend=-1))
            size = np.diff(np.append(edge, len(key)))
            old = key[edge] >> 32
            group = np.flatnonzero(np.diff(old, prepend=-1))
            shift = edge - np.repeat(edge[group], np.diff(np.append(group, len(old))))
            rank = rank.copy()
            rank[open_] = np.repeat(old + shift, size)
            self.names.append(rank)
            open_ = open_[np.repeat(size > 1, size)]
            width *= 2
        self.place = rank
        self.order = np.empty(n, np.int64)
        self.order[rank] = np.arange(n)

    def common(self) -> np.ndarray:
        """How many numbers each suffix shares with the one before it in sorted order."""
        out = np.zeros(len(self.order), np.int64)
        alive, levels = np.arange(1, len(self.order)), []
        for names in self.names:
            alive = alive[names[self.order[alive - 1]] == names[self.order[alive]]]
            levels.append(alive)
        for k in reversed(range(len(levels))):
            pair = levels[k]
            one, two = self.order[pair - 1] + out[pair], self.order[pair] + out[pair]
            out[pair] += self._same(k, one, two).astype(np.int64) << k
        return out

    def common_before(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many numbers before place one[i] and before place two[i] are the same."""
        out = np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.names))):
            out += self._same(k, one - out - (1 << k), two - out - (1 << k)).astype(np.int64) << k
        return out

    def _same(self, k: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        names, n = self.names[k], len(self.order)
        inside = (np.minimum(one, two) >= 0) & (np.maximum(one, two) < n)
        return inside & (names[np.where(inside, one, 0)] == names[np.where(inside, two, 0)])


def _parted(common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(depth, low, j, high) for each boundary j between suffixes that share something: the
    interval low to high is parted at j.  Boundaries of one depth part theirs from the left."""
    shared = np.append(common, 0) > 0
    # with the boundaries on either side, which end every interval
    at = np.flatnonzero(shared | np.append(shared[1:], False) | np.append(False, shared[:-1]))
    depth = np.append(common, 0)[at]
    low, high, open_ = [0] * len(at), [0] * len(at), []
    for k, (j, d) in enumerate(zip(at.tolist(), depth.tolist())):
        while open_ and open_[-1][1] > d:
            high[open_.pop()[2]] = j
        low[k] = open_[-1][0] if open_ else j
        open_.append((j, d, k))
    inner = depth > 0
    return depth[inner], np.array(low, np.int64)[inner], at[inner], np.array(high, np.int64)[inner]


def find_runs(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all maximal runs of at least ``least`` numbers and two
    periods, in order of start and period.  The period is a run's smallest."""
    none = np.zeros(0, np.int64)
    if not len(symbols):
        return none, none, none
    suffixes = Suffixes(symbols)
    depth, low, middle, high = _parted(suffixes.common())
    left = middle - low <= high - middle
    first, size = np.where(left, low, middle), np.where(left, middle - low, high - middle)
    other, end = np.where(left, middle, low), np.where(left, high, middle)
    part = np.repeat(np.arange(len(depth)), size)
    suffix = ragged_take(suffixes.order, first, size)
    start, period = [none], [none]
    for sign in (1, -1):
        partner = suffix + sign * depth[part]
        inside = (partner >= 0) & (partner < len(symbols))
        place = suffixes.place[np.where(inside, partner, 0)]
        square = np.flatnonzero(inside & (place >= other[part]) & (place < end[part]))
        start.append(np.minimum(suffix[square], partner[square]))
        period.append(depth[part[square]])
    start, period = np.concatenate(start), np.concatenate(period)
    stop = start + 2 * period
    start = start - suffixes.common_before(start, start + period)  # all rotations to the left
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    keep = (np.diff(start, prepend=-1) != 0) | (np.diff(stop, prepend=-1) != 0)  # the smallest period
    keep &= stop - start >= least
    start, stop, period = start[keep], stop[keep], period[keep]
    order = np.lexsort((period, start))
    return start[order], (stop - start)[order], period[order]


def _collapse(texts: pa.Array, least: int) -> pa.Array:
    words = split_words(texts)
    # words of different texts never agree, so that no run crosses the end of a text
    text = words.text_of_word()
    start, length, period = find_runs(mix(word_hashes(words) + text.astype(np.uint64) * _ODD), least)
    step = np.zeros(len(text) + 1, np.int64)  # repeats begin one period into a run
    np.add.at(step, start + period, 1)
    np.add.at(step, start + length, -1)
    size = np.where(np.cumsum(step[:-1]) == 0, words.end - words.start + 1, 0)
    end = np.cumsum(size)
    kept = ragged_take(words.data, words.start, size)
    kept[end[size > 0] - 1] = ord(" ")
    edges = np.concatenate([[0], end])[words.first].tolist()
    raw = kept.tobytes()
    collapsed = [raw[i : max(i, j - 1)] for i, j in zip(edges, edges[1:])]
    columns = start - words.first[text[start]], length, period
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
    first_run = pa.array(np.searchsorted(start, words.first), pa.int32())
    arrays = [pa.ListArray.from_arrays(first_run, runs), pa.array(collapsed, pa.binary()).cast(pa.string())]
    return pa.StructArray.from_arrays(arrays, ["runs", "collapsed_text"])


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """docs (with a text column) plus its ``runs`` and the ``collapsed_text``.

    A run is a stretch of at least ``least`` consecutive words and two periods that repeats
    itself with its smallest period and that no neighbouring word extends.  runs lists (start,
    length, period) in words, from word 0, by start and period.  collapsed_text keeps the words
    that no run repeats, so the first period of each run stays; one space joins them.

    A null or empty text has no runs and an empty collapsed_text.  Every row is judged by its
    own text, so repeated rows get the same result.  Columns of docs that have the name of an
    added one are replaced.  A task takes a few megabytes of text at a time, or one longer text
    whole, with about 40 times its size in memory.
    """

    @F.arrow_udf(f"runs array<{RUN}>, collapsed_text string")
    def collapse(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        found = [_collapse(part["text"], least) for part in parts]
        return pa.concat_arrays(found or [_collapse(texts, least)])

    found = collapse(F.col("text").cast("string"))
    return docs.withColumns({name: found[name] for name in ("runs", "collapsed_text")})


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text): how many runs it has, the longest of them (ties: the
    first start, then period; nulls if there is none), and digests of all runs and of the
    collapsed text."""
    found = collapse_runs(docs)
    first = F.expr("array_sort(transform(runs, r -> struct(-r.length AS size, r.start AS start, r.period AS period)))[0]")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    longest = found.withColumn("_longest", F.when(F.size("runs") > 0, first))
    length, period = -F.col("_longest.size"), F.col("_longest.period")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
