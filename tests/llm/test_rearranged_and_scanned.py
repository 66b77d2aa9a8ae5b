"""Infilling, periodic runs and secrets against brute-force versions, on rows made up here:
nulls in every column, empty and long texts, repeated rows and columns with clashing names."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from tallyboard.llm import infilling, periodic, secret_spans

SCHEMA = "doc_id long, text string, form string, runs int, secrets int"


def _frame(spark, texts):
    rows = [(i, t, "own", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:3], (None, texts[-1], None, None, None)], SCHEMA)


# ------------------------------------------------------------------------- infilling


def _arranged(doc_id, text):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    low, high = sorted((one % (n + 1), two % (n + 1)))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if four % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_arranges_and_restores_every_text(spark, monkeypatch):
    texts = [None, "", "x", "has a <M> mark", "ends in <", "S>P>M>", "a\nb\r\né😀" * 40, "long " * 60_000]
    docs = _frame(spark, texts + [f"text number {i} <" for i in range(60)])
    found = infilling.fill_in_middle(docs)
    assert found.columns == [*docs.columns, "n_units", "prefix_chars", "middle_chars", "output"]
    rows = found.withColumn("back", infilling.restored(found.output, found.form)).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == _arranged(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_infilling_cuts_between_units_of_any_pattern(spark):
    docs = spark.createDataFrame([(i, "one two  three four ") for i in range(40)] + [(99, " no word first")], "doc_id long, text string")
    rows = infilling.fill_in_middle(docs, percent=100, unit=r"\S+\s+").collect()
    assert {r.prefix_chars for r in rows} == {0, 4, 9, 15, 20, None}
    assert [(r.n_units, r.form) for r in rows if r.doc_id == 99] == [(None, "plain")]


def test_units_of_long_texts_are_matched_in_steps(monkeypatch):
    monkeypatch.setattr(infilling, "MOST", 7)
    ends = infilling.Units(r"(?s:.)").ends("é\n" * 10)
    assert list(ends) == list(range(1, 21))
    assert infilling.Units("a").ends("a" * 9 + "b") is None


# --------------------------------------------------------------------- periodic runs


def _runs(words, least):
    """Every stretch that agrees with itself q words on, for every q; the smallest q counts."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least", [2, 4, 12])
def test_runs_equal_all_stretches_that_repeat(least):
    rng = random.Random(least)
    for _ in range(500):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        found = periodic.find_runs(np.array(words, np.uint64), least)
        assert list(zip(*(column.tolist() for column in found), strict=True)) == _runs(words, least)


def test_collapsed_texts_keep_the_first_period_of_each_run(spark):
    rng = random.Random(4)
    say = lambda n: [f"w{rng.randrange(40)}" for _ in range(n)]
    texts = [None, "", " \t\n", "one", "again " * 30_000, "x\ty\n" * 9 + "x", "no break " * 12]
    texts += [" ".join(say(50) + say(rng.randint(1, 7)) * rng.randint(2, 9) + say(20)) for _ in range(40)]
    texts += [texts[-1] + "end", "end"]
    docs = _frame(spark, texts)
    found = periodic.collapse_runs(docs)
    assert found.columns == [*docs.columns, "collapsed_text"]
    for r in found.collect():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", r.text or "") if w]
        want = [(0, len(words), 1)] if len(words) == 30_000 else _runs(words, 12)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(run) for run in r.runs] == want
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0
    summary = {r.doc_id: r for r in periodic.run_summary(docs).collect()}
    assert tuple(summary[5])[1:6] == (1, 0, 19, 2, 9500) and tuple(summary[0])[1:6] == (0, None, None, None, None)


# --------------------------------------------------------------------------- secrets


def _known(text):
    found = [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    words = "password", "passwd", "secret", "token", "apikey", "api_key"
    at = 0
    while at < len(text):  # made up the long way round: keyword, quote, blanks, sign, blanks, quote, value
        word = next((w for w in words if text[at : at + len(w)].translate(_LOWER) == w), None)
        rest = re.match("[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text[at + len(word) :]) if word else None
        if rest:
            if len(rest[1]) >= 6:
                found.append(("assign", at, at + len(word) + rest.end()))
            at += len(word) + rest.end()
        else:
            at += 1
    return sorted(found, key=lambda s: (s[1], secret_spans.KINDS.index(s[0])))


_LOWER = {c: c + 32 for c in range(65, 91)}


def test_secrets_of_known_shape(spark):
    # All of these are made up.
    key, hexes = "AKIA" + "QX7Z" * 4, "0f" * 12
    texts = [None, "", "no secrets", f"Password: 'abc.def=='; {hexes}g {hexes[:-1]} {key} {key[:-1]}", "secret=token:abcdef123"]
    texts += [f'é😀 "api_key" :  "{hexes}" API-KEY=abcdefgh ApiKey=x{key}', "paſſword=abcdefgh toKen=abcdefgh"]
    texts += ["token=12345 token=123456", "word " * 50_000 + "passwd=hunter22"]
    docs = _frame(spark, texts)
    found = secret_spans.find_secrets(docs)
    assert sorted(found.columns) == ["doc_id", "form", "runs", "secrets"]
    want = collections.Counter((i, tuple(_known(t or ""))) for i, t in enumerate(texts))
    want += collections.Counter({k: 1 for k in list(want)[:3]}) + collections.Counter([(None, tuple(_known(texts[-1])))])
    assert collections.Counter((r.doc_id, tuple(map(tuple, r.secrets))) for r in found.collect()) == want
    assert secret_spans.find_secrets(docs.limit(0)).count() == 0


def test_random_strings_stand_out_from_names(spark):
    # Made up: names joined from words, and strings drawn at random as keys are.
    rng = random.Random(6)
    words = "server client request handler message value index buffer window table format parse check update".split()
    letters = secret_spans.UPPER + secret_spans.LOWER + secret_spans.DIGITS
    names = ["".join(w.capitalize() for w in rng.choices(words, k=rng.randint(3, 6))) for _ in range(600)]
    names += ["_".join(rng.choices(words, k=4)) for _ in range(600)] + [str(rng.randrange(10**18, 10**19)) for _ in range(50)]
    keys = ["".join(rng.choices(letters, k=n)) for n in (20, 40, 64) for _ in range(40)]
    docs = spark.createDataFrame([(i, f"uses {s} here") for i, s in enumerate(names + keys)], "doc_id long, text string")
    found = [r.doc_id for r in secret_spans.find_secrets(docs).collect() if r.secrets]
    ordinary, by_length = sum(i < len(names) for i in found), [sum(len(names) + k <= i < len(names) + k + 40 for i in found) for k in (0, 40, 80)]
    assert ordinary <= 0.05 * len(found) and by_length[0] <= by_length[1] and by_length[1] >= 30 and by_length[2] >= 36
