"""Token ids of whole texts by a tokenizer file that drops white space."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from tallyboard.llm.words import WordMemo, split_words, word_hashes

#: Printable ASCII and Latin-1: such words are composed already, and str.lower maps each
#: of these characters by itself, as the tokenizer's normalizer does.
_PLAIN = regex.compile(r"[\x21-\x7E\xA1-\xFF]+")
_MAX_PIECES = 300_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; tasks get them with their function, so that only
    the driver needs the file.  The folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters for themselves, the other bytes for the characters from 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordTokenizer:
    """Ids as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them, for files
    that lower-case, drop white space and split by one pattern before a byte-level BPE.

    No token spans white space there, so each distinct word is encoded once and its ids
    are reused.  Words of plain characters go to the library's BPE model piece by piece,
    all other words to the whole tokenizer.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self._tokenizer = Tokenizer.from_str(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        split = json.loads(file)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._split = regex.compile(rf"{split}|\n")
        self._marks = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = byte_letters()
        self._memo, self._pieces = WordMemo(np.uint32), {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end (null: none), and where each text's ids begin,
        with the total at the end."""
        words = split_words(texts)

        def compute(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            start, end = words.start[rows].tolist(), words.end[rows].tolist()
            raw = words.data.tobytes()
            return self._encode([raw[a:b].decode() for a, b in zip(start, end, strict=True)])

        ids, count = self._memo.values(word_hashes(words), compute)
        return ids, np.concatenate([[0], np.cumsum(count)])[words.first]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pieces) > _MAX_PIECES:
            self._pieces.clear()
        plain = [bool(_PLAIN.fullmatch(w)) and not any(m in w for m in self._marks) for w in words]
        text = "\n".join(w if p else "" for w, p in zip(words, plain, strict=True)).lower()
        out, word = [], []
        for piece in self._split.findall(text + "\n"):
            if piece == "\n":
                if not plain[len(out)]:
                    ids = self._tokenizer.encode(words[len(out)], add_special_tokens=False).ids
                    word = [np.array(ids, np.uint32).tobytes()]
                out.append(b"".join(word))
                word = []
            else:
                word.append(self._pieces.get(piece) or self._piece(piece))
        return np.frombuffer(b"".join(out), np.uint32), np.array([len(x) // 4 for x in out])

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else "".join(map(self._letters.get, piece.encode()))
        ids = np.array([t.id for t in self._model.tokenize(letters)], np.uint32).tobytes()
        self._pieces[piece] = ids
        return ids


@functools.lru_cache(maxsize=2)
def word_tokenizer(file: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with what it has met so far."""
    return WordTokenizer(file)
