import numpy as np
import pyarrow as pa

from tallyboard.llm.words import WordMemo, split_words, window_hashes, word_hashes

# Made up for the tests: separators, other white space, accents and an empty text.
TEXTS = ["", None, "  a\tb\x0bc\r\n", "é x é x", "averyveryverylongword averyveryverylongwore", "x" * 50]


def words_of(text):
    for c in "\t\n\x0b\x0c\r":
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def test_words_and_hashes_match_a_plain_split():
    words = split_words(pa.array(TEXTS))
    found = [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end)]
    assert found == [w for t in TEXTS for w in words_of(t)]
    assert np.diff(words.first).tolist() == [len(words_of(t)) for t in TEXTS]
    hashes = word_hashes(words)
    assert len(set(hashes.tolist())) == len(set(found))


def test_windows_stay_within_a_text():
    words = split_words(pa.array(["a b c", "", "a b", "c a b c"]))
    found, at = window_hashes(word_hashes(words), words.first, 3)
    assert at.tolist() == [0, 5, 6]
    assert found[0] == found[2] != found[1]


def test_memo_gives_the_same_after_it_starts_afresh():
    memo = WordMemo(np.int64, bits=2, max_entries=3)
    hashes = np.array([5, 9, 5, 13, 2, 2], np.uint64)
    for _ in range(3):
        values, count = memo.values(hashes, lambda rows: (np.repeat(hashes[rows].astype(np.int64), 2), np.full(len(rows), 2)))
        assert values.tolist() == np.repeat(hashes.astype(int), 2).tolist() and set(count) == {2}
