"""Property test: set-based merges equal applying batch rows one at a time in Python."""

import datetime
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from partmend.operators import upsert
from partmend.schemas import INVOICE_SCHEMA
from partmend.sources.invoice_batches import parse_batches

IDS = ["A", "B", "C", "D"]
SUBS = ["input_gigawords", "output_gigawords", "sessions"]
field_values = {
    "status": st.one_of(st.none(), st.sampled_from(["open", "paid", "void"])),
    "amount_cents": st.one_of(st.none(), st.integers(0, 10_000)),
    "currency": st.one_of(st.none(), st.sampled_from(["BRL", "USD"])),
    "tags": st.one_of(st.none(), st.lists(st.sampled_from(["a", "b"]), max_size=2)),
    "notes": st.one_of(st.none(), st.text(max_size=4)),
    "usage": st.one_of(st.none(), st.dictionaries(st.sampled_from(SUBS), st.one_of(st.none(), st.integers(0, 99)), max_size=3)),
}
bodies = st.tuples(st.sampled_from(IDS), st.dictionaries(st.sampled_from(list(field_values)), st.none(), max_size=4)).flatmap(
    lambda t: st.fixed_dictionaries({k: field_values[k] for k in t[1]}).map(lambda d: {"id": t[0], **d})
)

# Stored documents made up for the test: ids A and B exist.
STORED = {
    "A": {"status": "open", "amount_cents": 1, "currency": "BRL", "usage": {"input_gigawords": 1, "output_gigawords": 2, "sessions": 3},
          "tags": ["x"], "notes": None},
    "B": {"status": None, "amount_cents": None, "currency": None, "usage": None, "tags": None, "notes": None},
}


def apply(doc, body):
    for key, value in body.items():
        if key == "id":
            continue
        if key == "usage":
            if isinstance(value, dict):
                base = dict(doc.get("usage") or {s: None for s in SUBS})
                base.update(value)
                doc["usage"] = base
            else:
                doc["usage"] = None
        else:
            doc[key] = value


def empty_doc():
    return {k: None for k in field_values}


def index_frame(spark):
    rows = []
    for doc_id, doc in STORED.items():
        usage = doc["usage"]
        rows.append((doc_id, "C", None, doc["status"], doc["amount_cents"], doc["currency"], None, None,
                     None if usage is None else tuple(usage[s] for s in SUBS), doc["tags"], None, None))
    return spark.createDataFrame(rows, INVOICE_SCHEMA)


def normalize(rows):
    out = {}
    for r in rows:
        usage = r["usage"]
        out[r["id"]] = (r["status"], r["amount_cents"], r["currency"], None if usage is None else tuple(usage),
                        r["tags"], r["notes"], r["customer_id"])
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies, min_size=1, max_size=12))
def test_merges_equal_row_by_row_application(spark, items):
    rows = [(i // 4, i, datetime.datetime(2025, 1, 1), json.dumps(b)) for i, b in enumerate(items)]
    parsed = parse_batches(spark.createDataFrame(rows, "batch_id bigint, seq bigint, received_at timestamp, body string"))
    index = index_frame(spark)

    every = {k: dict(v) for k, v in STORED.items()}
    bulk = {k: dict(v) for k, v in STORED.items()}
    for body in items:
        every.setdefault(body["id"], empty_doc())
        apply(every[body["id"]], body)
        if body["id"] in STORED:
            apply(bulk[body["id"]], body)
        elif body["id"] not in bulk:
            bulk[body["id"]] = empty_doc()
            apply(bulk[body["id"]], body)

    def expect(docs):
        return {k: (d["status"], d["amount_cents"], d["currency"],
                    None if d["usage"] is None else tuple(d["usage"].get(s) for s in SUBS),
                    d["tags"], d["notes"], "C" if k in STORED else None) for k, d in docs.items()}

    assert normalize(upsert.upsert_merge_every_row(index, parsed).collect()) == expect(every)
    assert normalize(upsert.upsert_merge(index, parsed).collect()) == expect(bulk)
