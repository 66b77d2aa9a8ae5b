"""Byte-level BPE encoding and decoding in batches with numpy.

Texts are split by the vocabulary's usual pattern.  The symbols of all pieces that are new
to a worker lie in one flat array.  In each round every piece merges its lowest-ranked pair
wherever it occurs; pairs are looked up by binary search over the sorted pair keys.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.tokens import byte_letters, tokenizer_json
from tallyboard.llm.words import ragged_take, slices

#: The split pattern of byte-level BPE files with "use_regex".
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_MAX_PIECES = 400_000
_NONE = np.int64(1 << 40)


class ByteBpe:
    """Encoder and decoder for one tokenizer file (its contents)."""

    def __init__(self, file: str):
        spec = json.loads(file)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        byte_of = {c: b for b, c in letters.items()}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._byte_id = np.array([vocabulary[letters[b]] for b in range(256)], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, whole = (np.array([vocabulary[t] for t in x], np.int64) for x in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self._base = np.int64(max([*vocabulary.values(), *added.values()]) + 1)
        keys = left * self._base + right
        rank = np.argsort(keys, kind="stable")
        self._keys, self._rank, self._merged = keys[rank], rank, whole
        text = {i: bytes(map(byte_of.__getitem__, t)) for t, i in vocabulary.items()}
        text |= {i: t.encode() for t, i in added.items()}
        token = [text.get(i, b"") for i in range(int(self._base))]
        self._bytes = np.frombuffer(b"".join(token), np.uint8)
        self._width = np.array([len(t) for t in token])
        self._at = np.cumsum(self._width) - self._width
        self._added = added
        self._special = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self._clear()

    def _clear(self) -> None:
        self._known = {t: k for k, t in enumerate(self._added)}
        self._pool = np.array([*self._added.values()], np.int64)
        self._start, self._count = np.arange(len(self._pool)), np.ones(len(self._pool), np.int64)

    def _pieces(self, text: str) -> list[str]:
        if not self._special or not self._special.search(text):
            return _SPLIT.findall(text)
        parts = self._special.split(text)
        return [p for k, x in enumerate(parts) for p in ([x] if k % 2 else _SPLIT.findall(x))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin, with the total."""
        if len(self._known) > _MAX_PIECES:
            self._clear()
        found = list(map(self._pieces, texts))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        pieces = list(itertools.chain.from_iterable(found))
        new = list(set(pieces).difference(self._known))
        if new:
            ids, count = self._merge([p.encode() for p in new])
            self._start = np.concatenate([self._start, len(self._pool) + np.cumsum(count) - count])
            self._count = np.concatenate([self._count, count])
            self._pool = np.concatenate([self._pool, ids])
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
        entry = np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))
        count = self._count[entry]
        edges = np.concatenate([[0], np.cumsum(count)])[np.concatenate([[0], np.cumsum(sizes)])]
        return ragged_take(self._pool, self._start[entry], count), edges

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._base + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._rank[at], _NONE)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words end to end, and how many each word has."""
        size = np.array([len(w) for w in words])
        symbol = self._byte_id[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), size)
        done_word, done_symbol = [], []
        rank = np.full(len(symbol), _NONE)  # of the pair that begins at a symbol
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._ranks(symbol[inner], symbol[inner + 1])
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            over = np.repeat(best == _NONE, length)
            if over.any():
                done_word.append(word[over])
                done_symbol.append(symbol[over])
                word, symbol, rank = word[~over], symbol[~over], rank[~over]
                length, best = length[best != _NONE], best[best != _NONE]
            hit = np.flatnonzero(rank == np.repeat(best, length))
            if not len(hit):
                break
            # Of occurrences that overlap, as in "aaa", every other one from the left merges.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            hit = hit[place % 2 == 0]
            symbol[hit] = self._merged[rank[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))  # each earlier merge took one symbol away
            word, symbol, rank = word[keep], symbol[keep], rank[keep]
            again = np.concatenate([at, at[at > 0] - 1])
            rank[again] = _NONE
            again = again[again + 1 < len(symbol)]
            again = again[word[again] == word[again + 1]]
            rank[again] = self._ranks(symbol[again], symbol[again + 1])
        word, symbol = np.concatenate([*done_word, word]), np.concatenate([*done_symbol, symbol])
        return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> list[bytes]:
        """The text of each run of ids, as UTF-8; bytes that are none become U+FFFD."""
        width = self._width[ids]
        raw = ragged_take(self._bytes, self._at[ids], width).tobytes()
        at = np.concatenate([[0], np.cumsum(width)])[edges].tolist()
        return [raw[i:j].decode("utf-8", "replace").encode() for i, j in zip(at, at[1:])]


@functools.lru_cache(maxsize=2)
def byte_bpe(file: str) -> ByteBpe:
    """One encoder for all tasks of a Python worker, with the pieces it has met so far."""
    return ByteBpe(file)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text of (doc_id, text) and decode the ids again.

    tokenizer: contents of a byte-level BPE file.  Special tokens are found in the text as
    the tokenizers library does by default, and none are added.  A null or empty text has no
    ids.  Repeated rows stay, and other columns are left out.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer)
        for part in (s for b in batches for s in slices(b, "text")):
            ids, edges = bpe.encode([t or "" for t in part["text"].to_pylist()])
            raw = pa.py_buffer(ids.astype("<u4"))
            binary = pa.Array.from_buffers(
                pa.binary(), len(part), [None, pa.py_buffer((edges * 4).astype(np.int32)), raw]
            )
            decoded = pa.array(bpe.decode(ids, edges), pa.binary()).cast(pa.string())
            columns = [part["doc_id"], pa.array(np.diff(edges)), binary, decoded]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def byte_bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Every document encoded and decoded, with digests of its ids and of the decoded text."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    coded = encode_and_decode(docs, tokenizer_json("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
