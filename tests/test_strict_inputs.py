"""Inputs that must be refused or kept exactly.  The odd texts are made up for the tests."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tallyboard.functions.keys import parse_key
from tallyboard.sources.csv_export import read_headerless_csv, write_headerless_csv
from tallyboard.sources.manifests import declared_aliases, parse_manifests
from tallyboard.streaming.sources import stream_table

GOOD = '{"title": "T", "requiredResources": [{"url": "u", "alias": "a"}]}'


def _manifests(spark, texts):
    return spark.createDataFrame(
        [(f"boards/f{i}/manifest.json", t, dt.datetime(2025, 1, 1)) for i, t in enumerate(texts)],
        "path string, content string, modified_at timestamp_ntz",
    )


def _errors(spark, texts):
    error = {r.folder: r.error for r in parse_manifests(_manifests(spark, texts)).collect()}
    return [error[f"f{i}"] for i in range(len(texts))]


def test_text_after_a_manifest_is_malformed(spark):
    texts = [GOOD, f" {GOOD}\n", GOOD + " trailing }", GOOD + GOOD, GOOD + "," + GOOD, GOOD + ',"x":1', "[1]", ""]
    assert _errors(spark, texts) == [None, None] + ["malformed"] * 6


def test_a_manifest_cannot_close_the_check_early(spark):
    digest = hashlib.sha256(GOOD.encode()).hexdigest()
    texts = [GOOD + ",true] trailing", GOOD + f',"{digest}"]', GOOD + ',"x"', GOOD + "]", '"' + GOOD.replace('"', '\\"') + '"', "null"]
    assert _errors(spark, texts) == ["malformed"] * 6


def test_the_last_value_of_a_repeated_key_counts(spark):
    entry = '{"url": 1, "url": "u", "alias": "a", "alias": "b"}'
    texts = [
        f'{{"title": 5, "title": "T", "extra": {{"x": 1, "x": 2}}, "requiredResources": [], "requiredResources": [{entry}]}}',
        f'{{"title": "T", "title": null, "requiredResources": [{entry}]}}',
        '{"title": "T", "requiredResources": [{"url": "u", "url": null, "alias": "a"}]}',
        f'{{"title": "T", "requiredResources": [{entry}, 7]}}',
        f'{{"title": "T", "requiredResources": [{entry}], "requiredResources": {{}}}}',
    ]
    assert _errors(spark, texts) == [None, "no_title", "bad_resource", "bad_resource", "no_resources"]
    found = parse_manifests(_manifests(spark, texts)).where("is_valid").head()
    assert found.title == "T" and [tuple(r) for r in found.resources] == [("u", "b")]
    aliases = declared_aliases(_manifests(spark, texts)).collect()
    assert sorted((r.folder, r.alias, r.url) for r in aliases) == [(f"f{i}", "b", "u") for i in (0, 1, 3)]


def test_line_breaks_survive_the_csv_export(spark, scratch):
    rows = [(1, "a\r\nb"), (2, "c\rd"), (3, "e\nf")]
    df = spark.createDataFrame(rows, "id long, text string").coalesce(1)
    write_headerless_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, read_headerless_csv(spark, f"{scratch}/csv", df.schema).collect())) == rows


@pytest.mark.parametrize("text", ["12\x7f", "\x7f12", "12 ", "\x0012"])
def test_keys_with_control_characters_fail(spark, text):
    with pytest.raises(Exception, match="not a base-10 integer"):
        spark.range(1).select(parse_key(F.lit(text))).collect()


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch):
    products = spark.read.parquet(f"{data_dir}/sf0.001/products.parquet")
    products.repartition(3).write.parquet(f"{scratch}/t/products.parquet")
    products.write.parquet(f"{scratch}/t/products_old.parquet")
    for n, location in enumerate((f"{scratch}/t", f"{data_dir}/sf0.001")):
        query = stream_table(spark, location, "products").writeStream.format("memory").queryName(f"folder_{n}")
        query.trigger(availableNow=True).start().awaitTermination()
        assert spark.table(f"folder_{n}").count() == products.count()
