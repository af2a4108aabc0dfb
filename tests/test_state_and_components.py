"""State tables that a stop can't harm, long chains in graphs, and texts read to their end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questlog.functions.text import decode_entities
from questlog.functions.timefmt import duration_minutes
from questlog.operators import ingest, responses
from questlog.operators.components import connected_components
from questlog.sources.landed import is_json, with_json
from questlog.streaming.store import BucketedTable, latest_per_key

SCHEMA = T.StructType().add("k", "long").add("v", "string").add("fetched_at", "long")


def test_a_stop_inside_a_merge_loses_nothing(spark, tmp_path, monkeypatch):
    table = BucketedTable(spark, f"{tmp_path}/state", SCHEMA, ["k"], 4)
    rows = lambda frame: {r.k: r.v for r in frame.collect()}
    table.merge(spark.createDataFrame([(i, "old", 1) for i in range(20)], SCHEMA), latest_per_key(["k"]))
    changes = spark.createDataFrame([(3, "new", 2), (50, "new", 2)], SCHEMA)
    publish = BucketedTable._publish

    def stop(*_):
        raise KeyboardInterrupt("stopped after the rows were written, before they count")

    monkeypatch.setattr(BucketedTable, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        table.merge(changes, latest_per_key(["k"]))
    assert rows(table.read()) == {i: "old" for i in range(20)}
    monkeypatch.setattr(BucketedTable, "_publish", publish)
    for _ in range(2):  # a replayed batch changes nothing
        table.merge(changes, latest_per_key(["k"]))
        assert rows(table.read()) == {i: "old" for i in range(20)} | {3: "new", 50: "new"}


def test_an_unreadable_state_table_is_not_empty(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/state", SCHEMA, ["k"], 4)
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([(1, "a", 1)], SCHEMA), latest_per_key(["k"]))
    (tmp_path / "state" / "data").rename(tmp_path / "state" / "gone")
    with pytest.raises(Exception):
        table.read().count()


def test_components_of_a_long_chain(spark):
    chain = spark.range(1000).select((F.col("id") * 5 % 1001).alias("a"), ((F.col("id") + 1) * 5 % 1001).alias("b"))
    apart = spark.createDataFrame([(2000, 2001), (2001, 2002), (2005, 2005), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain.unionByName(apart)).collect()}
    assert found == {i: 0 for i in range(1001)} | {2000: 2000, 2001: 2000, 2002: 2000}


@pytest.mark.parametrize("html, text", [
    ("caf&eacute; &trade;&reg; &mdash;", "café ™® —"), ("&#38;amp; &amp;lt;", "&amp; &lt;"), ("&#9999999;&#0;", "��"),
    ("&#x41;&#66; & &nothing;", "AB & &nothing;")])
def test_references_are_decoded_once(spark, html, text):
    assert spark.createDataFrame([(html,)], "t string").select(decode_entities(F.col("t"))).first()[0] == text


def test_text_after_a_value_is_not_accepted(spark):
    texts = {'{"a":1}': True, '{"a":1} <html>': False, '{"a":1}]': False, '{"a":1}}': False, "1,2": False, " [] ": True, "": False}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json("t").alias("ok")).collect()
    assert {r.t: r.ok for r in found} == texts
    durations = spark.createDataFrame([("PT1H",), ("PT1H\n",)], "t string").select(duration_minutes(F.col("t")).alias("m"))
    assert [r.m for r in durations.collect()] == [60.0, None]


def test_json_read_once_equals_the_check_and_the_reading(spark):
    """Made-up bodies, some broken on purpose: text after the value, closing brackets too early, other types."""
    body = '{"a":{"n":1}}'
    texts = [body, f" {body}\n", f"{body} x", f"{body}}}", f"{body}]", f"{body},2", f"{body}],[{{}}", f"{body}]] x", f"[{body}]",
             f'{body}],[{{"_questlog_end_of_text":true}}]] x', body[:-1], '{"a":{"n":"x"}}', '{"a":3}', '"x"', "1", "[]", "{}", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = with_json(rows, "t", "a struct<n: int>").select("i", "is_json", "json.a")
    expected = rows.select("i", is_json("t"), F.when(is_json("t"), F.from_json("t", "a struct<n: int>")["a"]))
    assert sorted(found.collect()) == sorted(expected.collect())


def test_parsed_achievements_stand_in_for_landed_ones(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_achievements.parquet")
    parsed = ingest.parsed_achievements(raw)
    assert "body" not in parsed.columns
    for use in (lambda rows: responses.envelope(rows, "raw_achievements"), lambda rows: ingest.counted(rows, "raw_achievements")):
        assert use(parsed).exceptAll(use(raw)).isEmpty() and use(raw).exceptAll(use(parsed)).isEmpty()


def test_achievements_are_read_in_small_splits(spark, tmp_path):
    """Nine small files count as 4 MB each: 36 MB make one split of the usual size, and three small ones."""
    body = '{"playerstats":{"success":true,"achievements":[{"achieved":1},{"achieved":0}]}}'
    rows = spark.range(9).selectExpr("id AS account_id", "id AS steam_appid", "200 AS status",
                                     "timestamp'2026-01-01' AS fetched_at", f"'{body}' AS body")
    rows.repartitionByRange(9, "account_id").write.parquet(f"{tmp_path}/landed")
    usual, splits = spark.conf.get("spark.sql.files.maxPartitionBytes"), "spark.sql.files.minPartitionNum"
    spark.conf.set(splits, "1")
    try:
        landed = spark.read.parquet(f"{tmp_path}/landed")
        assert ingest.stored_achievements(landed).rdd.getNumPartitions() == 3
        assert landed.rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset(splits)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual
