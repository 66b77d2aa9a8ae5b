"""How many tokens a unigram tokenizer makes of each text, without making them.

A unigram tokenizer takes the pieces with the best total score.  An Aho-Corasick automaton
lists all vocabulary pieces in a word in one pass, and dynamic programming over their ends
carries only the best score and its number of pieces.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyboard.llm.words import WordMemo, slices, split_words, word_hashes

#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts pieces as the tokenizers library's Unigram model does for each word with the
    mark "▁" before it.

    Of equal scores the longer last piece wins.  A character without a piece of its own is
    unknown, and neighbouring unknown characters are one piece.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self._find = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._find.add_word(piece, (len(piece), score))
        self._find.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._memo = WordMemo(np.int32)

    def count(self, word: str) -> int:
        """Pieces of one word, its mark included."""
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self._find.iter(word):
            ends[end].append(piece)  # longest first
        best, pieces, unknown = [0.0], [0], [False]
        for end, found in enumerate(ends):
            top, at = None, -1
            for length, score in found:
                total = best[end + 1 - length] + score
                if top is None or total > top:
                    top, at = total, end + 1 - length
            alone = not found or found[-1][0] != 1
            if alone and (top is None or best[end] + self._unknown > top):
                best.append(best[end] + self._unknown)
                pieces.append(pieces[end] + (not unknown[end]))
                unknown.append(True)
            else:
                best.append(top)
                pieces.append(pieces[at] + 1)
                unknown.append(False)
        return pieces[-1]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Pieces of each whole text."""
        words = split_words(texts)

        def compute(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            raw = words.data.tobytes()
            pairs = zip(words.start[rows].tolist(), words.end[rows].tolist(), strict=True)
            return np.array([self.count("▁" + raw[a:b].decode()) for a, b in pairs]), np.ones(len(rows), np.int64)

        pieces, _ = self._memo.values(word_hashes(words), compute)
        total = np.concatenate([[0], np.cumsum(pieces, dtype=np.int64)])[words.first]
        return np.diff(total)


def ranked_vocabulary(model: bytes) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model, which lists frequent pieces first, each with the
    log probability that Zipf's law gives its rank."""
    file = SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(len(file)) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(ids))))
    return [(file.id_to_piece(i), -math.log(rank + 1) - total) for rank, i in enumerate(ids)]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """doc_id and n_tokens of every whole text of docs (doc_id, text).

    vocabulary: pieces with their log probabilities; "▁" begins a word.  A null text or one
    without words has no tokens.  Repeated rows stay, and other columns are left out.
    """
    if not vocabulary:
        raise ValueError("the vocabulary has no pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for part in (s for b in batches for s in slices(b, "text")):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counter.counts(part["text"]))], ["doc_id", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of every document by the vocabulary of a public tokenizer."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocabulary = ranked_vocabulary(f.read())
    return count_tokens(spark.read.parquet(f"{location}/documents.parquet"), vocabulary)
