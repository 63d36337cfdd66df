from pyspark.sql import functions as F
from pyspark.sql import types as T

from partmend.operators.cleaning import (
    dedup_by_key,
    dedup_exact,
    inspect_top_rows,
    label_clean_and_quarantine,
)
from tests.helpers import bag, reading, readings_df


def test_dedup_exact_edges(spark):
    rows = [
        reading(),
        reading(),
        reading(),
        reading(session=None, framed_ip=None),
        reading(input_counter=7),
        reading(partition="20250128"),
    ]
    out = dedup_exact(readings_df(spark, rows)).collect()
    assert len(out) == 3
    assert len(dedup_exact(dedup_exact(readings_df(spark, rows))).collect()) == 3


def test_dedup_exact_text_is_exact(spark):
    rows = [reading(user_name="A@x"), reading(user_name="a@x"), reading(user_name="a@x ")]
    assert dedup_exact(readings_df(spark, rows)).count() == 3


def test_dedup_exact_floats_and_maps(spark):
    schema = T.StructType(
        [T.StructField("x", T.DoubleType()), T.StructField("m", T.MapType(T.StringType(), T.IntegerType()))]
    )
    df = spark.createDataFrame(
        [(float("nan"), {"a": 1, "b": 2}), (float("nan"), {"b": 2, "a": 1}), (0.0, None), (-0.0, None)], schema
    )
    assert dedup_exact(df).count() == 2


def test_dedup_by_key_picks_smallest_session_nulls_first(spark):
    rows = [
        reading(acct_session_id="B", device_id="D1"),
        reading(acct_session_id="A", device_id="D1"),
        reading(acct_session_id="C", device_id=None),
        reading(acct_session_id="A", device_id=None),
        reading(acct_session_id="Z", device_id="D1", timestamp=1),
    ]
    out = dedup_by_key(readings_df(spark, rows)).collect()
    got = sorted((r["device_id"] or "", r["timestamp"], r["acct_session_id"]) for r in out)
    assert got == [("", 1737936000, "A"), ("D1", 1, "Z"), ("D1", 1737936000, "A")]


def test_inspect_top_rows_orders_nulls_first(spark):
    rows = [reading(acct_session_id=s) for s in ["b", "a", None, "c"]] + [reading(acct_session_id="x", timestamp=5)]
    out = inspect_top_rows(readings_df(spark, rows), F.col("timestamp") == 1737936000, n=3).collect()
    assert [r["acct_session_id"] for r in out] == [None, "a", "b"]


def test_label_clean_and_quarantine_one_pass(spark):
    rows = [reading()] * 3 + [reading(input_counter=901)] * 2 + [reading(acct_session_id="S2")]
    df = readings_df(spark, rows)
    out = label_clean_and_quarantine(df).collect()
    assert len(out) == len(rows)
    reasons = bag((r["acct_session_id"], r["reason"]) for r in out)
    assert reasons == bag([("S1", "ok"), ("S1", "duplicate"), ("S1", "duplicate"), ("S1", "over_limit"),
                           ("S1", "over_limit"), ("S2", "ok")])
    ok = bag(tuple(r)[:-1] for r in out if r["reason"] == "ok")
    assert ok == bag(dedup_exact(df.where(F.col("input_counter") < 900)).collect())


def test_expand_copies_across_chunks(spark):
    from partmend.operators.cleaning import expand_copies

    grouped = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3)], "k string, __copies bigint")
    out = expand_copies(grouped, ["k"], chunk=3).collect()
    got = sorted((r["k"], r["__copy"]) for r in out)
    assert got == [("a", i) for i in range(1, 8)] + [("b", 1)] + [("c", i) for i in range(1, 4)]


def test_dedup_exact_variant_columns(spark):
    df = spark.createDataFrame([("a", '{"x":1}'), ("a", '{"x": 1}'), ("a", '{"x":2}')], "k string, j string")
    with_variant = df.select("k", F.parse_json("j").alias("v"))
    assert dedup_exact(with_variant).count() == 2
