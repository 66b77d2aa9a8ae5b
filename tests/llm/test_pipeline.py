"""Stages of the corpus pipeline on rows made up here: odd texts, repeated rows, and extra
columns with the names of those that the stages add."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ["lang", "n_chars", "set_id", "toxicity", "kept_text", "n_words", "n_removed", "others", "tag", "_kept"]


def _say(start, n):
    return " ".join(start + "abcdefghijklmnopqrstuvwxyz"[i % 26] + "ory" * (1 + i // 26) for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    good = _say("m", 50)
    rows = [(1, good), (2, good + " more"), (3, _say("t", 40) + " " + _say("sh", 20)), (4, _say("al", 40) + " " + _say("sh", 20))]
    rows += [(5, None), (6, ""), (7, "too short"), (3, rows[2][1]), (8, _say("ex", 40))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({n: F.lit("own") if n != "n_chars" else F.length("text").cast("long") for n in NAMES})


def test_stages_keep_columns_and_do_their_work(spark, docs, scratch):
    labels = docs.selectExpr("doc_id", "0 AS quality", "int(doc_id = 8) AS toxic")
    labels.write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    now, left = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), scratch).count() == 0
        now = stage(spark, now, scratch)
        rows = now.collect()
        assert now.columns == docs.columns
        assert all(r[n] == "own" for r in rows for n in NAMES if n != "n_chars")
        assert all(r.n_chars == len(r.text) for r in rows)
        left[name] = sorted(r.doc_id for r in rows)
    assert left["quality rules"] == [1, 2, 3, 3, 4, 8]
    assert left["near duplicates"] == [i for i in (1, 3, 4, 8) if i in left["toxicity"]]
    assert {r.doc_id for r in rows if "sh" in r.text.split()[-1]} == {3}
    assert corpus_pipeline.run(spark, scratch).count() > 0
