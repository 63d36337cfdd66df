"""Keyed writes of plain DataFrame batches, following the one-document target of the spec table."""

import pytest

from partmend.operators import keyed

TARGET = [("1", 1, 2)]


def _target(spark):
    return spark.createDataFrame(TARGET, "id string, a int, b int")


def _docs(df):
    return {r["id"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize(
    "rows,schema,replace,merge",
    [
        ([("1", 9, 0)], "id string, a int, seq int", {"a": 9, "b": None}, {"a": 9, "b": 2}),
        ([("1", None, 0)], "id string, a int, seq int", {"a": None, "b": None}, {"a": None, "b": 2}),
        ([("1", 8, 0), ("1", 9, 1)], "id string, a int, seq int", {"a": 9, "b": None}, {"a": 9, "b": 2}),
        ([("1", 5, 0)], "id string, c int, seq int", {"a": None, "b": None, "c": 5}, {"a": 1, "b": 2, "c": 5}),
    ],
)
def test_replace_and_merge_on_existing_key(spark, rows, schema, replace, merge):
    batch = spark.createDataFrame(rows, schema)
    r = _docs(keyed.upsert_replace(_target(spark), batch, "id", ["seq"]))["1"]
    m = _docs(keyed.upsert_merge(_target(spark), batch, "id", ["seq"]))["1"]
    assert {k: r.get(k) for k in replace} == replace
    assert {k: m.get(k) for k in merge} == merge


def test_new_key_first_on_merge_last_on_replace_and_null_key_failed(spark):
    batch = spark.createDataFrame([("2", 8, 0), ("2", 9, 1), (None, 7, 2)], "id string, a int, seq int")
    assert _docs(keyed.upsert_merge(_target(spark), batch, "id", ["seq"]))["2"]["a"] == 8
    assert _docs(keyed.upsert_replace(_target(spark), batch, "id", ["seq"]))["2"]["a"] == 9
    out = {r["outcome"]: r["n"] for r in keyed.summarize_outcomes(_target(spark), batch, "id").collect()}
    assert out == {"inserted": 2, "failed": 1}
    assert set(_docs(keyed.update_existing(_target(spark), batch, "id", ["seq"]))) == {"1"}


def test_empty_batch_leaves_target(spark):
    batch = spark.createDataFrame([], "id string, a int, seq int")
    assert _docs(keyed.upsert_merge(_target(spark), batch, "id", ["seq"])) == {"1": {"id": "1", "a": 1, "b": 2}}


def test_derive_id_and_documents(spark):
    df = spark.createDataFrame([("x", 1)], "k string, v int")
    out = keyed.derive_id(df, ["k", "v"]).collect()[0]
    assert len(out["id"]) == 64
    doc = keyed.to_documents(keyed.derive_id(df, "k")).collect()[0]
    assert doc["_id"] == "x" and doc["_source"] == '{"k":"x","v":1,"id":"x"}'
    line = keyed.bulk_lines(keyed.derive_id(df, "k"), op="update", doc_type="_doc").collect()[0]["value"]
    assert line.split("\n")[0] == '{"update":{"_index":"invoices","_type":"_doc","_id":"x"}}'


def test_bulk_export_of_plain_rows(spark, scratch):
    import json

    from partmend.sinks.bulk import export_rows_as_bulk

    df = spark.createDataFrame([("k1", 1, None), ("k2", 2, "x")], "id string, v int, s string")
    export_rows_as_bulk(df, f"{scratch}/u", op="update")
    lines = [r["value"] for r in spark.read.text(f"{scratch}/u").collect()]
    pairs = {json.loads(a)["update"]["_id"]: json.loads(b)["doc"] for a, b in zip(lines[::2], lines[1::2])}
    assert pairs == {"k1": {"id": "k1", "v": 1, "s": None}, "k2": {"id": "k2", "v": 2, "s": "x"}}


def test_retry_failed_as_update_touches_only_failed_existing_keys(spark):
    target = spark.createDataFrame([("1", 1, 2), ("2", 3, 4)], "id string, a int, b int")
    batch = spark.createDataFrame([("1", 9, 0), ("2", 8, 1), ("3", 7, 2)], "id string, a int, seq int")
    failed = spark.createDataFrame([("1",), ("3",)], "id string")
    out = _docs(keyed.retry_failed_as_update(target, batch, failed, "id", ["seq"]))
    assert out == {"1": {"id": "1", "a": 9, "b": 2}, "2": {"id": "2", "a": 3, "b": 4}}


def test_ordering_column_is_written(spark):
    target = spark.createDataFrame([("1", 1, 5)], "id string, a int, updated int")
    batch = spark.createDataFrame([("1", 2, 7), ("1", 3, 9)], "id string, a int, updated int")
    for write in (keyed.upsert_replace, keyed.upsert_merge):
        assert _docs(write(target, batch, "id", ["updated"]))["1"] == {"id": "1", "a": 3, "updated": 9}
