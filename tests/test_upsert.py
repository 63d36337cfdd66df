import datetime

import pytest
from pyspark.sql import functions as F

from partmend.jobs.index import bulk_merge_job
from partmend.operators import upsert
from partmend.schemas import INVOICE_SCHEMA
from partmend.sources.invoice_batches import parse_batches


def _index(spark):
    # One stored document, made up for the test: id 1 with status and amount.
    row = ("1", "C1", "202501", "open", 100, "BRL", datetime.datetime(2025, 1, 1), None,
           (5, 6, 7), ["x"], datetime.datetime(2025, 1, 2), None)
    return spark.createDataFrame([row], INVOICE_SCHEMA)


def _batch(spark, bodies):
    rows = [(0, i, datetime.datetime(2025, 1, 3), b) for i, b in enumerate(bodies)]
    return parse_batches(spark.createDataFrame(rows, "batch_id bigint, seq bigint, received_at timestamp, body string"))


def _docs(df):
    return {r["id"]: r for r in df.collect()}


CASES = [
    (['{"id":"1","status":"paid"}'], ("paid", None), ("paid", 100)),
    (['{"id":"1","status":null}'], (None, None), (None, 100)),
    (['{"id":"1","status":"a"}', '{"id":"1","status":"b"}'], ("b", None), ("b", 100)),
    (['{"id":"1","amount_cents":9}'], (None, 9), ("open", 9)),
]


@pytest.mark.parametrize("bodies,replaced,merged", CASES)
def test_replace_versus_merge(spark, bodies, replaced, merged):
    idx, batch = _index(spark), _batch(spark, bodies)
    r = _docs(upsert.upsert_replace(idx, batch))["1"]
    m = _docs(upsert.upsert_merge(idx, batch))["1"]
    assert (r["status"], r["amount_cents"]) == replaced and r["customer_id"] is None
    assert (m["status"], m["amount_cents"]) == merged and m["customer_id"] == "C1"


def test_new_id_first_row_wins_on_merge_last_on_replace(spark):
    idx, batch = _index(spark), _batch(spark, ['{"id":"2","status":"a"}', '{"id":"2","status":"b"}'])
    assert _docs(upsert.upsert_merge(idx, batch))["2"]["status"] == "a"
    assert _docs(upsert.upsert_replace(idx, batch))["2"]["status"] == "b"
    assert _docs(upsert.upsert_merge_every_row(idx, batch))["2"]["status"] == "b"
    assert "2" not in _docs(upsert.update_existing(idx, batch))


def test_usage_merges_field_by_field(spark):
    idx = _index(spark)
    m = _docs(upsert.upsert_merge(idx, _batch(spark, ['{"id":"1","usage":{"sessions":1}}'])))["1"]
    assert tuple(m["usage"]) == (5, 6, 1)
    m = _docs(upsert.upsert_merge(idx, _batch(spark, ['{"id":"1","usage":null}'])))["1"]
    assert m["usage"] is None
    m = _docs(upsert.upsert_merge(idx, _batch(spark, ['{"id":"1","usage":null}', '{"id":"1","usage":{"sessions":2}}'])))["1"]
    assert tuple(m["usage"]) == (None, None, 2)
    m = _docs(upsert.merge_null_as_absent(idx, _batch(spark, ['{"id":"1","usage":{"sessions":2}}', '{"id":"1","usage":null,"status":null}'])))["1"]
    assert tuple(m["usage"]) == (5, 6, 2) and m["status"] == "open"


def test_outcomes_count_every_repeat(spark):
    idx = _index(spark)
    batch = _batch(spark, ['{"id":"1"}', '{"id":"1"}', '{"id":"2"}', '{"id":"2"}', '{"x":1}', 'oops'])
    out = {r["outcome"]: r["n"] for r in upsert.summarize_outcomes(idx, batch).collect()}
    assert out == {"updated": 2, "inserted": 2, "failed": 2}


def test_outcome_by_batch_later_batches_update(spark):
    rows = [(0, 0, '{"id":"9"}'), (0, 1, '{"id":"9"}'), (1, 2, '{"id":"9"}'), (1, 3, '{"id":"1"}'), (1, 4, "[]")]
    df = spark.createDataFrame(
        [(b, s, datetime.datetime(2025, 1, 1), body) for b, s, body in rows],
        "batch_id bigint, seq bigint, received_at timestamp, body string",
    )
    out = {r["batch_id"]: tuple(r)[1:] for r in upsert.outcome_by_batch(_index(spark), parse_batches(df)).collect()}
    assert out == {0: (2, 0, 0), 1: (0, 2, 1)}


def test_merge_into_missing_index_raises_before_writing(spark, scratch):
    batch = spark.createDataFrame([(0, 0, datetime.datetime(2025, 1, 1), '{"id":"1"}')],
                                  "batch_id bigint, seq bigint, received_at timestamp, body string")
    with pytest.raises(LookupError):
        bulk_merge_job(spark, "no_such_index_table", batch, f"{scratch}/state")
    import os
    assert not os.path.exists(f"{scratch}/state")


def test_audit_changes_lists_only_differences(spark):
    idx = _index(spark)
    new = upsert.upsert_merge(idx, _batch(spark, ['{"id":"1","status":"open","amount_cents":5}', '{"id":"3","notes":"n"}']))
    out = {(r["id"], r["column_name"]): (r["change"], r["old_value"], r["new_value"])
           for r in upsert.audit_document_changes(idx, new).collect()}
    assert out == {("1", "amount_cents"): ("updated", "100", "5"), ("3", "notes"): ("inserted", "null", '"n"')}
    assert upsert.update_existing(idx, _batch(spark, [])).where(F.col("notes").isNotNull()).count() == 0


def test_bucketed_index_state_avoids_shuffling_the_index(spark, scratch):
    import contextlib
    import io

    from partmend.jobs.index import bulk_merge_job
    from partmend.workspace import unique_name

    table = unique_name("index_state")
    batch = spark.createDataFrame(
        [(0, 0, datetime.datetime(2025, 1, 1), '{"id":"1","status":"paid"}')],
        "batch_id bigint, seq bigint, received_at timestamp, body string",
    )
    report = bulk_merge_job(spark, _index(spark), batch, f"{scratch}/state", state_table=table, buckets=4)
    assert report.updated == 1 and spark.table(table).count() == 1
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = upsert.update_existing(spark.table(table), _batch(spark, ['{"id":"1","amount_cents":3}']))
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            merged.explain()
        plan = buf.getvalue()
        assert "Bucketed: true" in plan
        # Only the batch side is shuffled on id; the index is read in its buckets.
        assert plan.count("Exchange hashpartitioning(id#") == 1
        assert _docs(merged)["1"]["amount_cents"] == 3 and _docs(merged)["1"]["status"] == "paid"
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
