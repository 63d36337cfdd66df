"""Document versions, request packing and concurrent sessions, against plain Python.  All rows are made up."""

import copy
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from partmend.operators.running import in_parts, running_total
from partmend.operators.sessions import peak_sessions_by_server
from partmend.operators.versions import document_versions, index_as_of
from partmend.sinks.bulk_requests import pack_bulk_requests, write_bulk_requests
from partmend.sources.invoice_batches import parse_batches
from tests.helpers import reading, readings_df
from tests.test_index_writes import batch_frame, body_of, index_frame, shown, some_rows, stored_docs, write
from tests.test_merge_properties import normalize


@pytest.fixture(autouse=True)
def several_parts(spark):
    """Adaptive execution would put such small tables in one part."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_total_over_several_parts(spark):
    rows = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v")).repartition(5)
    parts = in_parts(rows, ["k"])
    assert parts.select("order_part").distinct().count() > 1
    totals = {row.k: row.total for row in running_total(parts, ["k"], F.col("v"), "total").collect()}
    assert totals == {k: sum(i % 7 for i in range(k + 1)) for k in range(1000)}


def test_index_as_of_any_write(spark):
    rng = random.Random(5)
    rows = some_rows(rng, 60)
    versions = document_versions(index_frame(spark), parse_batches(batch_frame(spark, rows))).persist()
    docs = stored_docs()
    expected = {-1: copy.deepcopy(docs)}
    for row in rows:
        body = body_of(row)
        if body is not None:
            write(docs, body, False)
        expected[row[1]] = copy.deepcopy(docs)
    for seq in [-1, 0, 59, *rng.sample(range(1, 59), 4)]:
        assert normalize(index_as_of(versions, seq).collect()) == shown(expected[seq])
    assert versions.count() == len(stored_docs()) + sum(body_of(r) is not None for r in rows)


def test_requests_are_full_and_bounded(spark, scratch):
    rng = random.Random(3)
    rows = [
        (0, seq, None, '{"id": "%s", "notes": "%s"}' % (rng.choice("ABC"), "é" * rng.choice([0, 5, 90, 300, 400, 70_000 if seq % 97 == 5 else 1])))
        for seq in range(600)
    ]
    batches = spark.createDataFrame(rows, "batch_id bigint, seq bigint, received_at timestamp, body string")
    limit = 1000
    packed = pack_bulk_requests(parse_batches(batches), limit).orderBy("seq").collect()
    sizes, count = defaultdict(int), defaultdict(int)
    for row in packed:
        sizes[row.request] += len(row.lines.encode())
        count[row.request] += 1
    assert [row.seq for row in packed] == list(range(600))
    assert [row.request for row in packed] == sorted(row.request for row in packed)
    assert sorted(sizes) == list(range(1, len(sizes) + 1))
    assert all(size <= limit or count[k] == 1 for k, size in sizes.items())
    assert all(sizes[k] + sizes[k + 1] > limit for k in range(1, len(sizes)))
    write_bulk_requests(spark.createDataFrame(packed), scratch + "/requests")
    files = {row.request: row.value for row in spark.read.text(scratch + "/requests", wholetext=True).collect()}
    expected = defaultdict(str)
    for row in packed:
        expected[row.request] += row.lines
    assert files == expected


def test_most_sessions_open_at_once(spark):
    rng = random.Random(8)
    rows = [
        reading(acct_session_id=f"S{rng.randrange(60)}", nas_ip=rng.choice(["a", "a", "a", "b", "c"]), timestamp=rng.randrange(-20, 80))
        for _ in range(200)
    ] + [reading(acct_session_id="far", nas_ip="d", timestamp=t) for t in (-(2**63), 2**63 - 1)]
    spans = defaultdict(list)
    for row in readings_df(spark, rows).collect():
        spans[row.nas_ip, row.acct_session_id].append(row.timestamp)
    servers = defaultdict(list)
    for (server, _), times in spans.items():
        servers[server].append((min(times), max(times)))
    expected = set()
    for server, sessions in servers.items():
        open_at = {a: sum(x <= a <= y for x, y in sessions) for a, _ in sessions}
        peak = max(open_at.values())
        expected.add((server, len(sessions), peak, min(t for t, n in open_at.items() if n == peak)))
    assert {tuple(row) for row in peak_sessions_by_server(readings_df(spark, rows)).collect()} == expected
