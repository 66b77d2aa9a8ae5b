"""Callers' columns may have the names of helper columns or of results."""

import pytest
from pyspark.sql import functions as F

from tallyboard.llm import quality, repeats, similar, toxicity

NAMES = ["tag", "paths", "_doc", "_tag", "__paths", "_kept", "_n_words", "n_repeat_words", "set_id", "toxicity", "bucket", "row"]


@pytest.fixture(scope="module")
def docs(spark):
    # Made up: different texts that share one long passage.
    letters = "abcdefghijklmnopqrstuvwxyz"
    say = lambda start, n: " ".join(start + letters[i] + "ory" for i in range(n))
    texts = [f"{say(start, 26)} {say('sh', 20)}" for start in ("m", "t", "al", "ex")]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({n: F.lit("own") for n in NAMES})


def _own(df, replaced=()):
    kept = [n for n in NAMES if n not in replaced]
    rows = df.collect()
    assert rows and all(r[n] == "own" for r in rows for n in kept)
    return rows


def test_helper_columns_leave_those_of_the_caller_alone(docs):
    assert {r.doc_id: r.n_removed for r in _own(repeats.remove_repeats(docs))} == {0: 0, 1: 20, 2: 20, 3: 20}
    assert quality.keep_good_documents(docs).columns == docs.columns and len(_own(quality.keep_good_documents(docs))) == 4


def test_results_replace_columns_of_their_name(docs):
    assert len({r.set_id for r in _own(similar.with_set_ids(docs), ["set_id"])}) == 4
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    assert all(0 <= r.toxicity <= 1 for r in _own(toxicity.score_documents(docs, labels), ["toxicity"]))
