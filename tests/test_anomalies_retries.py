import datetime

from pyspark.sql import functions as F

from partmend.jobs.retries import retry_rounds
from partmend.operators.anomalies import flag_counter_anomalies
from partmend.schemas import INVOICE_SCHEMA
from partmend.sources.invoice_batches import parse_batches
from partmend.sources.tables import read_table
from tests.conftest import tables
from tests.helpers import final_plan, reading, readings_df, small_partitions_split


def test_device_levels_and_sentinels(spark):
    rows = (
        [reading(device_id="low", input_counter=i % 5) for i in range(30)]
        + [reading(device_id="low", input_counter=v) for v in (899, 900, 65535, -1)]
        + [reading(device_id="high", input_counter=500 + i) for i in range(30)]
        + [reading(device_id="high", input_counter=1200), reading(device_id="high", input_counter=4294967295)]
        + [reading(device_id=None, input_counter=950)]
    )
    out = flag_counter_anomalies(readings_df(spark, rows)).collect()
    flagged = sorted((r["device_id"] or "", r["input_counter"], tuple(r["reasons"])) for r in out if r["anomaly"])
    assert flagged == [
        ("", 950, ("input_counter:above_device_level",)),
        ("high", 4294967295, ("input_counter:sentinel",)),
        ("low", 899, ("input_counter:above_device_level",)),
        ("low", 900, ("input_counter:above_device_level",)),
        ("low", 65535, ("input_counter:sentinel",)),
    ]


def test_corrupt_values_below_the_fixed_limit_are_found(spark):
    """Devices with many and with few readings; corrupt values of 300 to 899 are made up for the test."""
    good = [reading(device_id=f"d{d}", acct_session_id="good", input_counter=(d + i) % 6) for d in range(20) for i in range(3 + d)]
    bad = [reading(device_id=f"d{d}", acct_session_id="bad", input_counter=300 + 31 * d) for d in range(20)]
    lonely = [reading(device_id="new", acct_session_id="bad", input_counter=800)]
    out = flag_counter_anomalies(readings_df(spark, good + bad + lonely))
    assert {(r[0], r[1]) for r in out.select("acct_session_id", "anomaly").collect()} == {("good", False), ("bad", True)}


def test_join_with_device_levels_splits_a_hot_device(spark):
    rows = [reading(device_id="hot" if i % 10 else f"d{i}", acct_session_id=f"s{i}") for i in range(8000)]
    with small_partitions_split(spark):
        plan = final_plan(flag_counter_anomalies(readings_df(spark, rows).repartition(8)))
    assert "skew=true" in plan


def test_readings_are_not_sorted_to_find_the_levels_of_many_devices(spark, monkeypatch):
    rows = readings_df(spark, [reading(device_id="hot" if i % 10 else f"d{i}", acct_session_id=f"s{i}") for i in range(8000)]).repartition(8)
    monkeypatch.setattr("partmend.workspace.BROADCAST_ROWS", 0)
    with small_partitions_split(spark):
        plan = final_plan(flag_counter_anomalies(rows))
    assert "ShuffledHashJoin(skew=true)" in plan and "Sort " not in plan


def test_retry_rounds_update_then_index(spark):
    # A stored invoice and write batches made up for the test.
    index = spark.createDataFrame(
        [("A", "C", "202501", "open", 1, "BRL", datetime.datetime(2025, 1, 1), None, None, None, datetime.datetime(2025, 1, 1), None)],
        INVOICE_SCHEMA,
    )
    bodies = ['{"id":"A","status":"paid"}', '{"id":"N","status":"open"}', '{"status":"x"}', '{"id":"A","status":"void"}']
    batches = spark.createDataFrame(
        [(0, i, datetime.datetime(2025, 1, 1), b) for i, b in enumerate(bodies)],
        "batch_id bigint, seq bigint, received_at timestamp, body string",
    )
    responses = spark.createDataFrame(
        [(1, 0, 0, "A", "index", 429, False, "es_rejected_execution_exception", datetime.datetime(2025, 1, 1)),
         (2, 0, 1, "N", "index", 429, False, "es_rejected_execution_exception", datetime.datetime(2025, 1, 1)),
         (3, 0, 2, None, "index", 400, False, "mapper_parsing_exception", datetime.datetime(2025, 1, 1)),
         (4, 0, 3, "A", "index", 200, True, None, datetime.datetime(2025, 1, 1))],
        "response_id bigint, batch_id bigint, seq bigint, doc_id string, op_type string, status int, ok boolean, "
        "error_type string, responded_at timestamp",
    )
    outcomes, state = retry_rounds(index, parse_batches(batches), responses)
    got = sorted((r["seq"], r["rounds"], r["last_op"], r["state"]) for r in outcomes.collect())
    assert got == [(0, 1, "update", "ok"), (1, 2, "index", "ok"), (2, 1, "update", "failed")]
    docs = {r["id"]: r["status"] for r in state.collect()}
    assert docs == {"A": "paid", "N": "open"}


def test_detector_against_staged_corrections(spark):
    """Held-out check: staged days dropped or nulled the readings their fixers judged corrupt."""
    live = read_table(spark, tables("sf0.01"), "readings")
    staged = read_table(spark, tables("sf0.01"), "readings_staged")
    days = [r[0] for r in staged.select("partition").distinct().collect()]
    key = ["partition", "acct_session_id", "acct_status_type", "timestamp"]
    kept = staged.groupBy(*key).agg(
        F.max(F.col("input_counter").isNull()).alias("in_null"),
        F.max(F.col("output_counter").isNull()).alias("out_null"),
        F.lit(True).alias("kept"),
    )
    joined = flag_counter_anomalies(live).where(F.col("partition").isin(days)).join(kept, key, "left")
    corrupt = (
        F.col("kept").isNull()
        | (F.col("in_null") & F.col("input_counter").isNotNull())
        | (F.col("out_null") & F.col("output_counter").isNotNull())
    )
    counts = {(r[0], r[1]): r[2] for r in joined.groupBy(corrupt.alias("c"), "anomaly").count().collect()}
    tp, fp, fn = counts.get((True, True), 0), counts.get((False, True), 0), counts.get((True, False), 0)
    assert tp / (tp + fp) >= 0.85 and tp / (tp + fn) >= 0.8
