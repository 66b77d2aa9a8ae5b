"""Toxicity scores from subword embeddings and a linear softmax.

A word is the average of its character n-gram embeddings, a passage the average of its
words, and a softmax over two classes scores the passage.  Embeddings and softmax are
trained together.  A misspelling shares most n-grams with the word it stands for, so it
scores alike although it was never seen.  The odds of a document are the average odds of its
passages: one clearly toxic passage is enough, but it must stand out the more, the more
passages there are.  So a long document is not toxic for its length alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyboard.llm.words import WordMemo, Words, mix, ragged_take, slices, split_words, word_hashes

PASSAGE_WORDS = 16
BUCKETS = 1 << 18
SIZES = (3, 4, 5, 6)


def _ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams of the words, ends of a word included, and how many
    each word has (one at least)."""
    text = np.frombuffer(("\n" + "\n".join(words).lower() + "\n").encode("utf-32-le"), np.uint32)
    ends = text == 10
    word, ended = np.cumsum(ends) - 1, np.cumsum(ends)
    letters = mix(text.astype(np.uint64))
    buckets, owner = [], []
    rolling = letters.copy()
    for n in range(2, max(SIZES) + 1):
        rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1 :]
        if n in SIZES and len(rolling):
            inside = ended[n - 2 : len(text) - 1] == ended[: len(rolling)]  # an end may only begin or close it
            at = np.flatnonzero(inside)
            buckets.append((mix(rolling[at]) % np.uint64(BUCKETS)).astype(np.int64))
            owner.append(word[at])
    buckets, owner = np.concatenate(buckets), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return buckets[order], np.bincount(owner, minlength=len(words))


def _text_of(words: Words, rows: np.ndarray) -> list[str]:
    raw = words.data.tobytes()
    pairs = zip(words.start[rows].tolist(), words.end[rows].tolist(), strict=True)
    return [raw[a:b].decode() for a, b in pairs]


def _passages(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every passage, and the text of each."""
    count = -(-np.diff(first) // PASSAGE_WORDS)
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return first[:-1][text] + place * PASSAGE_WORDS, text


def _pooled(odds: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Log of the average odds of each text's passages, given as logs, and every passage's
    share in it.  A text without passages has no odds at all."""
    top = np.full(n_texts, -np.inf)
    np.maximum.at(top, text, odds)
    part = np.exp(odds - top[text])
    total = np.bincount(text, part, n_texts)
    count = np.bincount(text, minlength=n_texts)
    return top + np.log(np.maximum(total, 1) / np.maximum(count, 1)), part / total[text]


def _log_odds(text_word, n_words, grams, at, kept, label) -> np.ndarray:
    """Where training starts: how much likelier each n-gram is in toxic texts, drawn to 0
    where few texts have it."""
    counts = []
    for c in (0, 1):
        texts = np.bincount(text_word[label[text_word // n_words] == c] % n_words, minlength=n_words)
        counts.append(np.bincount(grams, np.repeat(texts, kept), BUCKETS))
    share = [(n + 0.5) / n_all for n, n_all in zip(counts, (np.sum(label == 0) + 1, np.sum(label == 1) + 1), strict=True)]
    total = counts[0] + counts[1]
    return np.log(share[1] / share[0]) * total / (total + 10)


def train(
    texts: list[str], toxic: list[int], dim: int = 8, epochs: int = 5, least: int = 3, rate: float = 0.3, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Learn embeddings and softmax from labelled texts.

    The softmax is linear, so each n-gram's embedding times the class weights is all that
    scoring needs: returns that number for every bucket, and the bias.  Without texts of
    both classes the score is their common label.
    """
    if len(set(toxic)) < 2:
        return np.zeros(BUCKETS, np.float32), 20.0 if toxic and toxic[0] else -20.0
    words = split_words(pa.array(texts, pa.string()))
    _, rows, word = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    grams, n_grams = _ngrams(_text_of(words, rows))
    # N-grams of fewer than `least` texts would only be learned by heart.  They keep their
    # part of a word's average, as zeros.
    text_word = np.unique(words.text_of_word() * len(rows) + word)
    spread = np.bincount(text_word % len(rows), minlength=len(rows))
    common = np.bincount(grams, np.repeat(spread, n_grams), BUCKETS)[grams] >= least
    kept = np.bincount(np.repeat(np.arange(len(rows)), n_grams)[common], minlength=len(rows))
    grams, at = grams[common], np.cumsum(kept) - kept
    rng, label = np.random.default_rng(seed), np.array(toxic)
    weight, bias = rng.normal(0, dim**-0.5, dim).astype(np.float32), -4.0
    table = np.outer(_log_odds(text_word, len(rows), grams, at, kept, label), weight / (weight @ weight)).astype(np.float32)
    table_sum, weight_sum, bias_sum = np.full(BUCKETS, 1e-6, np.float32), 1e-6, 1e-6
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // 64)):
            size = np.diff(words.first)[batch]
            own, back = np.unique(ragged_take(word, words.first[batch], size), return_inverse=True)
            gram, per = ragged_take(grams, at[own], kept[own]), kept[own]
            total = np.concatenate([np.zeros((1, dim)), np.cumsum(table[gram], axis=0, dtype=np.float64)])
            ends = np.cumsum(per)
            vector = (total[ends] - total[ends - per]) / n_grams[own][:, None]
            start, text = _passages(np.concatenate([[0], np.cumsum(size)]))
            if not len(start):
                continue
            length = np.diff(np.append(start, len(back)))
            mean = np.add.reduceat(vector[back], start, axis=0) / length[:, None]
            mean *= PASSAGE_WORDS
            odds, share = _pooled(mean @ weight + bias, text, len(batch))
            p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            slope = ((p - label[batch]) * np.where(label[batch] == 1, 1.0, 0.5))[text] * share / len(batch)
            grad_weight, grad_bias = slope @ mean, slope.sum()
            to_word = np.bincount(back, np.repeat(PASSAGE_WORDS * slope / length, length), len(own)) / n_grams[own]
            step = np.bincount(gram, np.repeat(to_word, per), BUCKETS)
            used = np.flatnonzero(step)
            table_sum[used] += (step[used] ** 2) * (weight @ weight)
            table[used] -= (rate * step[used] / np.sqrt(table_sum[used]))[:, None] * weight
            weight_sum, bias_sum = weight_sum + grad_weight @ grad_weight, bias_sum + grad_bias**2
            weight = weight - 0.02 * grad_weight / np.sqrt(weight_sum)
            bias -= 0.1 * grad_bias / np.sqrt(bias_sum)
    return (PASSAGE_WORDS * (table @ weight)).astype(np.float32), float(bias)


class Scorer:
    """Scores whole texts by the numbers that ``train`` returns."""

    def __init__(self, gram_scores: np.ndarray, bias: float):
        self._grams, self._bias, self._memo = gram_scores, bias, WordMemo(np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Toxicity of each text from 0 to 1; 0 for a text without words."""
        words = split_words(texts)

        def compute(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            grams, per = _ngrams(_text_of(words, rows))
            return np.add.reduceat(self._grams[grams], np.cumsum(per) - per) / per, np.ones(len(rows), np.int64)

        score, _ = self._memo.values(word_hashes(words), compute)
        start, text = _passages(words.first)
        if not len(start):
            return np.zeros(len(texts))
        mean = np.add.reduceat(score.astype(np.float64), start) / np.diff(np.append(start, len(score)))
        odds, _ = _pooled(mean + self._bias, text, len(texts))
        return np.exp(-np.logaddexp(0, -odds))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 2000) -> DataFrame:
    """Rows (doc_id, text, toxic) to train on: at most ``most`` documents of each class, by a hash of
    doc_id, and none over 50,000 characters.  The bound keeps training on one machine."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = F.xxhash64("doc_id")
    some = [labels.where(F.col("toxic") == c).orderBy(by_hash, "doc_id").limit(most) for c in (0, 1)]
    chosen = F.broadcast(some[0].unionByName(some[1]))
    return (
        docs.select("doc_id", "text")
        .join(chosen, "doc_id")
        .where("length(text) <= 50000")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    )


def learned(sample: DataFrame) -> tuple[np.ndarray, float]:
    """What ``train`` returns for a bounded sample.  One task trains, so that the driver only
    holds the finished numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(t or "", int(c)) for b in batches for t, c in zip(b["text"].to_pylist(), b["toxic"].to_pylist(), strict=True)]
        scores, bias = train([t for t, _ in rows], [c for _, c in rows])
        yield pa.RecordBatch.from_arrays([pa.array([scores.tobytes()], pa.binary()), pa.array([bias])], ["scores", "bias"])

    ordered = sample.repartition(1).sortWithinPartitions("doc_id")
    found = ordered.mapInArrow(run, "scores binary, bias double").head()
    return (np.frombuffer(found.scores, np.float32), found.bias) if found else train([], [])


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs (doc_id, text and any other columns) with ``toxicity``, from 0 to 1.

    labels (doc_id, toxic 0 or 1) are what the model learns from; see ``labelled_sample``.
    Only the text counts for a score.  A null text or one without words scores 0, and
    repeated rows score alike.  A column of docs named toxicity is replaced.
    """
    model = learned(labelled_sample(docs, labels))
    docs = docs.drop("toxicity")
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*model)
        for part in (s for b in batches for s in slices(b, "text")):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scorer.scores(part["text"]))], [*columns, "toxicity"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document.  Labels of a fifth of the documents, by a checksum of
    doc_id, are held out: nothing is learned from them."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5) == 0
    labels = spark.read.parquet(f"{location}/labels.parquet").where(~held_out)
    return score_documents(docs, labels).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
