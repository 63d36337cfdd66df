"""Replays, retries and merges into a partitioned index, against applying writes one at a time.  All documents are made up."""

import copy
import datetime
import json
import random

import pytest

from partmend.jobs.index import replace_with_retry_job, replay_accepted_writes_job
from partmend.jobs.index_parts import create_index, merge_batches_in_turn_job, merge_into_parts, open_index, read_index
from partmend.operators.upsert import upsert_merge
from partmend.sources.invoice_batches import parse_batches
from tests.test_merge_properties import STORED, SUBS, apply, empty_doc, index_frame, normalize

DAY = datetime.datetime(2025, 1, 1)
VALUES = {
    "status": [None, "open", "paid"],
    "amount_cents": [None, 5, 7],
    "tags": [None, [], ["a"]],
    "notes": [None, "n"],
    "usage": [None, {}, {"sessions": 4}, {"input_gigawords": None, "output_gigawords": 9}],
}


def some_rows(rng, n, batches=3):
    """Batch rows (batch_id, seq, received_at, body) with a hot id, and some that cannot be used."""
    rows = []
    for seq in range(n):
        body = {"id": rng.choice("AAAABCDE")} | {name: rng.choice(VALUES[name]) for name in VALUES if rng.random() < 0.4}
        text = rng.choice(["[]", '{"id": null}', '{"id'][:1]) if rng.random() < 0.05 else json.dumps(body)
        rows.append((seq * batches // n, seq, DAY, text))
    return rows


def batch_frame(spark, rows):
    return spark.createDataFrame(rows + rows[:2], "batch_id bigint, seq bigint, received_at timestamp, body string")


def body_of(row):
    try:
        body = json.loads(row[3])
    except ValueError:
        return None
    return body if isinstance(body, dict) and body.get("id") is not None else None


def shown(docs):
    """Documents in the form of `normalize`; `owner` is a column that no batch can set."""
    return {
        k: (d["status"], d["amount_cents"], d["currency"], None if d["usage"] is None else tuple(d["usage"].get(s) for s in SUBS), d["tags"], d["notes"], d["owner"])
        for k, d in docs.items()
    }


def stored_docs():
    return {k: copy.deepcopy(d) | {"owner": "C"} for k, d in STORED.items()}


def write(docs, body, whole):
    if whole or body["id"] not in docs:
        docs[body["id"]] = empty_doc() | {"owner": None}
    apply(docs[body["id"]], body)


RESPONSES = "response_id bigint, seq bigint, op_type string, ok boolean, responded_at timestamp"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_one_write_at_a_time(spark, scratch, seed):
    rng = random.Random(seed)
    rows = some_rows(rng, 40)
    answers = []
    for k in range(160):
        op = rng.choice(["index", "update", "update", "delete"])
        at = DAY + datetime.timedelta(seconds=rng.randrange(30))
        answers.append((k % 2, (1000 - k, rng.randrange(45), op, rng.random() < 0.7, at)))
    first, second = ([a for source, a in answers if source == k] for k in (0, 1))
    docs, applied = stored_docs(), 0
    for _, (_, seq, op, ok, _) in sorted(answers, key=lambda x: (x[1][4], x[0], x[1][0])):
        body = body_of(rows[seq]) if seq < len(rows) else None
        if ok and body and op != "delete":
            write(docs, body, op == "index")
            applied += 1
    report = replay_accepted_writes_job(
        spark, index_frame(spark), batch_frame(spark, rows), spark.createDataFrame(first, RESPONSES), spark.createDataFrame(second, RESPONSES), f"{scratch}/state"
    )
    assert normalize(spark.read.parquet(report.state_path).collect()) == shown(docs)
    assert (report.applied, report.ignored) == (applied, sum(a[3] for _, a in answers) - applied)


@pytest.mark.parametrize("retry", [True, False])
def test_replace_then_retry(spark, scratch, retry):
    rng = random.Random(9)
    rows = some_rows(rng, 60)
    answers = [(k, rng.randrange(60), "index", rng.random() < 0.4, DAY) for k in range(50)]
    answered = {seq: any(a[3] for a in answers if a[1] == seq) for _, seq, *_ in answers}
    docs, written, retried = stored_docs(), 0, 0
    for row in rows:
        if body_of(row) and answered.get(row[1], True):
            write(docs, body_of(row), True)
            written += 1
    known = set(docs)
    for row in rows if retry else ():
        if body_of(row) and not answered.get(row[1], True) and body_of(row)["id"] in known:
            write(docs, body_of(row), False)
            retried += 1
    report = replace_with_retry_job(spark, index_frame(spark), batch_frame(spark, rows), spark.createDataFrame(answers, RESPONSES), f"{scratch}/state", retry=retry)
    assert normalize(spark.read.parquet(report.state_path).collect()) == shown(docs)
    assert (report.written, report.retried, report.failed) == (written, retried, 60 - written - retried)


def test_batches_merge_in_turn(spark, scratch):
    rows = some_rows(random.Random(5), 45)
    docs = stored_docs()
    for batch in range(3):
        known = set(docs)
        for body in [body_of(row) for row in rows if row[0] == batch]:
            if body and (body["id"] in known or body["id"] not in docs):
                write(docs, body, False)
    path = f"{scratch}/index"
    create_index(spark, index_frame(spark), path, 8)
    done = merge_batches_in_turn_job(spark, path, batch_frame(spark, rows))
    assert [merge.batch_id for merge in done] == [0, 1, 2]
    assert normalize(read_index(spark, open_index(spark, path)).collect()) == shown(docs)
    assert normalize(read_index(spark, open_index(spark, path, 0)).collect()) == shown(stored_docs())


def test_many_batches_take_no_more_jobs_and_each_makes_a_version(spark, scratch):
    def merge(batches):
        path = f"{scratch}/index-{batches}"
        create_index(spark, index_frame(spark), path, 4)
        spark.sparkContext.setJobGroup(path, "merge")
        done = merge_batches_in_turn_job(spark, path, batch_frame(spark, rows := some_rows(random.Random(7), 60, batches)))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(path))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return path, rows, done, jobs

    few = merge(2)[-1]
    path, rows, done, jobs = merge(20)
    assert jobs <= few + 5
    docs = stored_docs()
    for made in done:
        known = set(docs)
        for body in [body_of(row) for row in rows if row[0] == made.batch_id]:
            if body and (body["id"] in known or body["id"] not in docs):
                write(docs, body, False)
        if made.batch_id % 6 == 1:
            assert normalize(read_index(spark, open_index(spark, path, made.version)).collect()) == shown(docs)


def test_a_merge_writes_only_the_parts_it_touches(spark, scratch):
    path = f"{scratch}/index"
    documents = spark.range(200).selectExpr("concat('D', id) AS id", "'C' AS customer_id")
    before = create_index(spark, documents, path, 16)
    one = parse_batches(batch_frame(spark, [(0, 0, DAY, '{"id": "D7", "status": "paid"}')]))
    after = merge_into_parts(spark, before, one)
    changed = {part for part in after.folders if after.folders[part] != before.folders.get(part)}
    assert len(before.folders) == 16 and len(changed) == 1
    assert read_index(spark, after).where("status = 'paid'").count() == 1 and read_index(spark, after).count() == 200
    whole = upsert_merge(documents, one)
    assert whole.exceptAll(read_index(spark, after)).isEmpty()
    nothing = parse_batches(batch_frame(spark, [(0, 0, DAY, "[]")]))
    assert merge_into_parts(spark, after, nothing) == after


def test_a_failed_merge_leaves_the_index_as_it_was(spark, scratch):
    from pyspark.sql import functions as F

    path = f"{scratch}/index"
    with pytest.raises(LookupError):
        merge_batches_in_turn_job(spark, path, batch_frame(spark, some_rows(random.Random(1), 3)))
    create_index(spark, index_frame(spark), path, 4)
    parsed = parse_batches(batch_frame(spark, [(0, 0, DAY, '{"id": "A", "status": "paid"}')]))
    with pytest.raises(Exception, match="disk gone"):
        merge_into_parts(spark, open_index(spark, path), parsed.withColumn("status", F.raise_error(F.lit("disk gone")).cast("string")))
    state = open_index(spark, path)
    assert state.version == 0 and normalize(read_index(spark, state).collect()) == shown(stored_docs())


def test_an_empty_index_takes_documents(spark, scratch):
    state = create_index(spark, index_frame(spark).limit(0), f"{scratch}/index", 4)
    assert read_index(spark, state).count() == 0
    parsed = parse_batches(batch_frame(spark, [(0, 0, DAY, '{"id": "A", "status": "paid"}')]))
    merge_into_parts(spark, state, parsed)
    assert [row.status for row in read_index(spark, open_index(spark, f"{scratch}/index")).collect()] == ["paid"]
