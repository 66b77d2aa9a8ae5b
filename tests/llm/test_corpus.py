"""Corpus operators against brute-force versions and round trips, on rows made up here:
nulls in every column, empty and long texts, repeated rows and an extra column."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

import corpus_pipeline
from tallyboard.llm import byte_bpe, fingerprints, packing, quality, repeats, similar, token_counts, token_files, toxicity
from tallyboard.llm.tokens import tokenizer_json
from tallyboard.llm.words import mix, split_words, word_hashes
from tallyboard.session import new_output_path

SCHEMA = "doc_id long, text string, n_words string"


def _rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, long = say(20), say(3000)
    texts = [None, "", " \n\t", "one two", "One TWO", say(40) + " " + shared, shared + "\n" + say(30), shared, long, long]
    texts += [long.replace(vocabulary[0], "edited"), "a b c d e " * 30, "don't <|endoftext|> 日本 😀", say(200)]
    return [(i, t, "x") for i, t in enumerate(texts)] + [(3, "one two", "x"), (None, shared, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _pairs(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_packing_places_every_id_once_without_padding(docs, empty):
    file = tokenizer_json("word_bpe_49k.json")
    encode = Tokenizer.from_str(file).encode
    pieces = packing.pack_documents(docs, file, capacity=64)
    want = [np.array(encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for _, t, _ in _rows()]
    rows = pieces.collect()
    assert sum(r.length for r in rows) * 4 == sum(map(len, want))
    ninth = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == 8)
    assert b"".join(ids for _, ids in ninth) == want[8]
    for s in packing.sequences(pieces).collect():
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == s.sequence_id)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert s.length <= 64 and s.length & (s.length - 1) == 0 and len(s.ids) == 4 * s.length
    assert packing.pack_documents(empty, file).count() == 0


def test_packing_keeps_documents_in_long_pieces(spark):
    rng = random.Random(5)
    texts = ["a " * rng.choice([3, 20, 90, 150, 200, 400, 700, 1500, 5000]) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs, tokenizer_json("word_bpe_49k.json"), capacity=512).collect()
    places = {}
    for r in rows:
        places.setdefault(r.doc_id, []).append((r.start, r.length))
    for i, text in enumerate(texts):
        own = sorted(places[i])
        assert [s for s, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) == len(text) // 2 + 1
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    full = 0
    for own in map(sorted, by_sequence.values()):
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        full += sum(n for _, n in own) == 512
    tokens = sum(len(t) // 2 + 1 for t in texts)
    assert full == tokens // 512 and sorted(by_sequence) == list(range(full + (tokens % 512).bit_count()))
    # No document is cut into many pieces: its whole sequences, the rest, and a few cuts.
    needed = sum(-(-(len(t) // 2 + 1) // 512) for t in texts)
    assert len(rows) < 1.5 * needed


def test_token_files_read_back_in_document_order(spark, docs, empty):
    file = tokenizer_json("word_bpe_49k.json")
    encode = Tokenizer.from_str(file).encode
    for rows, frame in ((sorted(_rows(), key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")), docs), ([], empty)):
        path = new_output_path(spark, "test-tokens")
        token_files.write_token_files(frame, file, path)
        found = token_files.with_checksum(token_files.read_token_files(spark, path)).orderBy("start").collect()
        ids = [np.array(encode(t or "", add_special_tokens=False).ids + [2], "<u4") for _, t, _ in rows]
        assert [(r.doc_id, r.n_tokens, r.ids_crc32) for r in found] == [
            (row[0], len(i), zlib.crc32(i.tobytes())) for row, i in zip(rows, ids)
        ]
        assert [r.start for r in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]


def test_byte_bpe_equals_the_tokenizers_library(docs, empty):
    file = tokenizer_json("byte_bpe_50k.json")
    encode = Tokenizer.from_str(file).encode
    found = _pairs(byte_bpe.encode_and_decode(docs, file), "doc_id", "ids", "decoded")
    want = [(i, np.array(encode(t or "", add_special_tokens=False).ids, "<u4").tobytes(), t or "") for i, t, _ in _rows()]
    assert [(i, bytes(b), t) for i, b, t in found] == sorted(want, key=str)
    assert byte_bpe.encode_and_decode(empty, file).count() == 0


def test_token_counts_equal_the_unigram_model(docs, empty):
    # Made up: scores that tie, and no piece for some letters.
    vocabulary = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("c", -1.5), ("de", -1.0), ("abc", -3.5)]
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    split = pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed")
    model.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.Metaspace(prepend_scheme="always", split=False)])
    want = [(i, len(model.encode(t or "").ids)) for i, t, _ in _rows()]
    assert _pairs(token_counts.count_tokens(docs, vocabulary), "doc_id", "n_tokens") == sorted(want, key=str)
    assert token_counts.count_tokens(empty, vocabulary).count() == 0


def _words(text):
    return "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ")


def _split(text):
    return [w for w in _words(text) if w]


def test_repeats_are_cut_where_an_earlier_document_has_them(docs, empty):
    window, least = 13, {}
    for i, t, _ in _rows():
        w = _split(t)
        for k in range(len(w) - window + 1 if i is not None else 0):
            least[tuple(w[k : k + window])] = min(i, least.get(tuple(w[k : k + window]), i))
    want = []
    for i, t, _ in _rows():
        w, gone = _split(t), set()
        for k in range(len(w) - window + 1 if i is not None else 0):
            if least[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = _pairs(repeats.remove_repeats(docs, window), "doc_id", "n_words", "n_removed", "kept_text")
    assert found == sorted(want, key=str)
    assert repeats.remove_repeats(empty).count() == 0


def test_passages_whose_hashes_agree_in_half_their_bits_are_no_repeats(spark):
    # Made up, so that the upper 32 bits of both passages' hashes are the same.
    say = "the train to town leaves at noon from platform two with car "
    docs = spark.createDataFrame([(1, say + "202653", None), (2, say + "297212", None)], SCHEMA)
    assert _pairs(repeats.remove_repeats(docs), "doc_id", "n_removed") == [(1, 0), (2, 0)]


def test_a_line_of_every_document_meets_in_no_single_task(spark, monkeypatch):
    line = " ".join(f"licence{i}" for i in range(20))
    texts = [f"{' '.join(f'own{i}x{k}' for k in range(15))} {line}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    meet = repeats._meet

    def checked(table):
        runs = np.frombuffer(b"".join(table["run"].to_pylist()), np.uint64)
        most = np.unique(runs, return_counts=True)[1].max(initial=0)
        assert most < 100, "all copies of a run are in one group"
        return meet(table)

    monkeypatch.setattr(repeats, "_meet", checked)
    monkeypatch.setattr(repeats, "FREQUENT", 100)
    found = _pairs(repeats.remove_repeats(docs), "doc_id", "n_removed")
    assert sorted(found) == [(i, 20 if i else 0) for i in range(3000)]


def _groups(rows, percent, size):
    """(doc_id, size of its set, least doc_id of its group), from all pairs."""
    sets = []
    for _, t, _ in rows:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in _split(t)]
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for r, g in zip(rows, group):
        least[g] = min(r[0], least.get(g, r[0]))
    return sorted(((r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("region", [1000, 2])
def test_similar_documents_lose_no_link(docs, empty, region, monkeypatch):
    monkeypatch.setattr(similar, "REGION", region)
    rows = [r for r in _rows() if r[0] is not None]
    found = similar.similar_documents(docs.where("doc_id IS NOT NULL"), percent=70, size=3)
    assert _pairs(found, "doc_id", "n_shingles", "component_id") == _groups(rows, 70, 3)
    assert similar.similar_documents(empty).count() == 0


@pytest.mark.parametrize("region", [1000, 5])
def test_similar_documents_among_shared_passages(spark, region, monkeypatch):
    monkeypatch.setattr(similar, "REGION", region)
    rng = random.Random(8)
    passages = [" ".join(f"w{rng.randrange(900)}" for _ in range(12)) for _ in range(9)]
    rows = [(i, " ".join(rng.sample(passages, rng.randint(4, 7))), None) for i in range(90)]
    for i in range(90, 130):  # near copies
        words = rows[rng.randrange(5)][1].split()
        words[rng.randrange(len(words))] = f"new{i}"
        rows.append((i, " ".join(words), None))
    rows.append((7, "another text of a repeated id", None))
    want = _groups(rows, 80, 5)
    assert 20 < len({c for _, _, c in want}) < 120
    found = similar.similar_documents(spark.createDataFrame(rows, SCHEMA))
    assert _pairs(found, "doc_id", "n_shingles", "component_id") == want


def test_near_duplicates_of_a_repeated_doc_id(spark):
    first, other, third = (" ".join(f"{c}{i}" for i in range(100)) for c in "abc")
    rows = [(1, first), (2, first + " more"), (2, other), (3, third), (3, third + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text[0]) for r in kept) == [(1, "a"), (2, "b"), (3, "c")]


def test_pivots_keep_their_regions_in_any_order():
    sets = [np.arange(i, i + 20, dtype=np.uint64).tobytes() for i in (0, 100, 200)]
    members = pa.table({"region": [1, 1, 1], "set_id": [1, 2, 3], "shingles": sets})
    pivots = pa.table({"centre": pa.array([5, 0, 3], pa.int32()), "shingles": sets})
    for order in ([0, 1, 2], [2, 0, 1]):
        assert similar._nearest(members, pivots.take(order), 0.4)["cells"].to_pylist() == [[5], [0], [3]]


def test_quality_measures_and_verdicts(spark, docs, empty):
    judged = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert judged[11].n_repeat_words == 150 and judged[11].base_failed
    assert judged[0].n_words == 0 and judged[0].base_failed
    assert judged[13].n_words == 200 and not judged[13].base_failed and judged[13].rejected_by is None
    symbols = spark.createDataFrame([(1, " ".join(f"w{i}***" for i in range(40)), None)], SCHEMA)
    assert quality.judge_documents(symbols).head().rejected_by == "symbols"
    assert quality.keep_good_documents(symbols).count() == 0
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and 13 in {r.doc_id for r in kept.collect()}
    assert quality.judge_documents(empty).count() == quality.keep_good_documents(empty).count() == 0


def test_toxicity_finds_misspellings_of_words_it_learned(spark, empty):
    # Made up: "grumblefoot" stands for an insult.
    rng = random.Random(5)
    say = lambda n: [rng.choice(["lorem", "stone", "river", "window", "paper", "green", "seven"]) for _ in range(n)]
    rows = []
    for i in range(300):
        words = say(60)
        if i % 2:
            words[rng.randrange(60)] = "grumblefoot"
        rows.append((i, " ".join(words), None))
    rows += [(1000, " ".join([*say(30), "grumblefooot"]), None), (1001, " ".join(say(31)), None), (1002, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.toxicity for r in toxicity.score_documents(docs, labels).collect()}
    assert score[1000] > 0.5 > score[1001] and score[1002] == 0
    assert toxicity.score_documents(empty, labels.limit(0)).count() == 0


def test_toxicity_does_not_grow_with_the_length_of_a_clean_text():
    scorer = toxicity.Scorer(np.zeros(toxicity.BUCKETS, np.float32), -4.0)  # each passage is toxic with 2 percent
    short, long, none = scorer.scores(pa.array(["stone " * 16, "stone " * 100_000, None]))
    assert short == pytest.approx(long) and 0 < long < 0.5 and none == 0


def _term_hash(term):
    words = split_words(pa.array([term]))
    return int(word_hashes(words)[0])


def _mixed(x):
    return int(mix(np.array([x % 2**64], np.uint64))[0])


def _print(text, terms):
    """A fingerprint the long way round: part by part, and term by term."""
    own = {_term_hash(w.translate({c: c + 32 for c in range(65, 91)})) for w in _split(text)}
    own = own & terms or own
    out = []
    for part in range(fingerprints.RATES * fingerprints.PARTS):
        hashes = [_mixed(term + (part + 1) * 0x9E3779B97F4A7C15) for term in own]
        inside = [h for h in hashes if h < 2 ** (63 - part // fingerprints.PARTS)]
        out.append(_mixed(sum(map(_mixed, inside))) % 255 + 1 if inside else 0)
    return bytes(out).hex()


def test_fingerprint_stability_equals_a_plain_version(spark, scratch):
    rng = random.Random(12)
    say = lambda n: " ".join(f"w{int(rng.random() ** 3 * 200)}" for _ in range(n))
    texts = {i * 3: t for i, t in enumerate([None, "", "Unique", "é😀x", *(say(rng.randint(1, 60)) for _ in range(40))])}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    terms = set(fingerprints.lexicon(docs).tolist())
    found = {r.doc_id: r for r in fingerprints.fingerprint_stability(spark, scratch).collect()}
    order = sorted(texts, reverse=True)

    def alike(a, b):
        pairs = [(a[i : i + 2], b[i : i + 2]) for i in range(0, len(a), 2)]
        filled = [p for p in pairs if p != ("00", "00")]
        return 1.0 if a == b else sum(x == y for x, y in filled) / max(1, len(filled))

    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, after = texts[doc_id] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        prints = [_print(t, terms) for t in (text, edited, after)]
        r = found[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == tuple(prints[:2])
        assert r.near_edited == pytest.approx(alike(*prints[:2])) and r.near_next == pytest.approx(alike(prints[0], prints[2]))
    assert len(found) == len(texts) and found[6].fingerprint != found[9].fingerprint


def test_fingerprints_and_next_documents(docs, empty):
    terms = fingerprints.lexicon(docs, most=0.9)
    prints = fingerprints.add_fingerprints(docs, terms, {"text": "print"}).collect()
    by = {}
    for r in prints:
        by.setdefault(r.doc_id, r.print)
    assert by[8] == by[9] != by[13] and set(by[0]) == {"0"}
    for doc_id, text, _ in _rows():
        assert by[doc_id] == _print(text, set(terms.tolist())) or doc_id == 3
    rows = sorted((r for r in _rows() if r[0] != 3), key=lambda r: -(2**63) if r[0] is None else r[0], reverse=True)
    following = _pairs(fingerprints.with_next(docs.where("doc_id IS NULL OR doc_id != 3")), "doc_id", "next_text")
    want = [(r[0], rows[(k + 1) % len(rows)][1] or "") for k, r in enumerate(rows)]
    assert following == sorted(want, key=str)
    assert fingerprints.with_next(empty).count() == 0 and len(fingerprints.lexicon(empty)) == 0

