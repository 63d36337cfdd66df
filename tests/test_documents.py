import datetime
import hashlib
import json

from pyspark.sql import functions as F

from partmend.jobs.index import merge_actions_export_job
from partmend.operators.documents import derive_document_id, last_usable_rows, to_documents
from partmend.operators.upsert import empty_index
from partmend.sinks.bulk import export_bulk_actions
from partmend.sources.invoice_batches import parse_batches
from tests.helpers import reading, readings_df


def test_document_id_rule_and_no_collisions(spark):
    rows = [
        reading(device_id="a,b", acct_session_id="c", input_counter=None),
        reading(device_id="a", acct_session_id="b,c", input_counter=None),
        reading(device_id=None, acct_session_id="ação", input_counter=12),
    ]
    out = derive_document_id(readings_df(spark, rows)).select("device_id", "acct_session_id", "input_counter", "doc_id").collect()
    for r in out:
        triple = [r["device_id"], r["acct_session_id"], None if r["input_counter"] is None else str(r["input_counter"])]
        text = json.dumps(triple, ensure_ascii=False, separators=(",", ":"))
        assert r["doc_id"] == hashlib.sha256(text.encode("utf-8")).hexdigest()
    assert len({r["doc_id"] for r in out}) == 3


def _batches(spark, bodies):
    # Write batches made up for the test.
    rows = [(0, i, datetime.datetime(2025, 1, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "batch_id bigint, seq bigint, received_at timestamp, body string")


def test_documents_take_last_row_with_explicit_nulls(spark):
    bodies = ['{"id":"A","status":"x","usage":{"sessions":2}}', '{"id":"A","status":"y"}', '{"id":"B","due_date":"2025-02-01","usage":{"sessions":3}}']
    docs = {r["_id"]: json.loads(r["_source"]) for r in to_documents(parse_batches(_batches(spark, bodies))).collect()}
    assert docs["A"] == {"id": "A", "status": "y", "amount_cents": None, "currency": None, "due_date": None,
                         "usage": None, "tags": None, "notes": None}
    assert docs["B"]["due_date"] == "2025-02-01"
    assert docs["B"]["usage"] == {"input_gigawords": None, "output_gigawords": None, "sessions": 3}


def test_bulk_export_keeps_pairs_together(spark, scratch):
    bodies = [f'{{"id":"D{i}","notes":"n{i}"}}' for i in range(40)]
    docs = last_usable_rows(parse_batches(_batches(spark, bodies))).repartition(7)
    export_bulk_actions(docs, f"{scratch}/bulk")
    import glob

    lines_total = 0
    for path in glob.glob(f"{scratch}/bulk/part-*"):
        lines = open(path, encoding="utf-8").read().splitlines()
        assert len(lines) % 2 == 0
        for action, source in zip(lines[::2], lines[1::2]):
            assert json.loads(action)["index"]["_id"] == json.loads(source)["id"]
        lines_total += len(lines)
    assert lines_total == 80
    assert spark.read.text(f"{scratch}/bulk").where(F.col("value").startswith('{"index"')).count() == 40


def test_merge_actions_hold_only_supplied_fields(spark, scratch):
    # Write batches made up for the test.
    bodies = ['{"id":"A","status":null}', '{"id":"N","usage":{"sessions":2},"tags":["x",null]}', '{"id":"N","status":"late"}',
              '{"id":"A","due_date":"2025-02-03","usage":null,"amount_cents":5}', '{"status":"no id"}']
    batches = spark.createDataFrame(
        [(0, k, datetime.datetime(2025, 1, 1), body) for k, body in enumerate(bodies)],
        "batch_id bigint, seq bigint, received_at timestamp, body string",
    )
    stored = empty_index(spark).unionByName(spark.createDataFrame([("A",)], "id string"), allowMissingColumns=True)
    actions = merge_actions_export_job(spark, stored, batches, f"{scratch}/merge")
    found = {r.seq: (r.op, r.id, json.loads(r.body)) for r in actions.collect()}
    assert found == {
        0: ("update", "A", {"doc": {"id": "A", "status": None}, "doc_as_upsert": False}),
        1: ("index", "N", {"id": "N", "usage": {"sessions": 2}, "tags": ["x", None]}),
        3: ("update", "A", {"doc": {"id": "A", "due_date": "2025-02-03", "usage": None, "amount_cents": 5}, "doc_as_upsert": False}),
    }
    lines = [r.value for r in spark.read.text(f"{scratch}/merge").collect()]
    pairs = [(json.loads(a), json.loads(b)) for a, b in zip(lines[::2], lines[1::2])]
    assert [b for a, b in pairs if a == {"update": {"_index": "invoices", "_id": "A"}}] == [found[0][2], found[3][2]]
