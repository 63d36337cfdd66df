import datetime
import os

from pyspark.sql import functions as F

from partmend.operators import upsert
from partmend.schemas import INVOICE_SCHEMA
from partmend.sources.invoice_batches import parse_batches
from partmend.streaming import batches as batch_jobs
from partmend.streaming import readings as reading_jobs
from partmend.streaming.sinks import latest_by_key
from partmend.streaming.sources import BATCH_SCHEMA, batches_stream, readings_stream, whole_table
from tests.helpers import bag, reading, readings_df


def _drop_files(spark, df, folder, n_files):
    for i, part in enumerate(df.randomSplit([1.0] * n_files, seed=7)):
        part.coalesce(1).write.mode("append").parquet(folder)


def test_repair_stream_restart_neither_loses_nor_repeats(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    first = readings_df(spark, [reading(acct_session_id=f"a{i}", input_counter=i * 100) for i in range(12)])
    first.write.parquet(src)
    reading_jobs.start_repair_stream(readings_stream(spark, src), out, ckpt).awaitTermination()
    second = readings_df(spark, [reading(acct_session_id=f"b{i}", input_counter=0) for i in range(3)])
    second.write.mode("append").parquet(src)
    reading_jobs.start_repair_stream(readings_stream(spark, src), out, ckpt).awaitTermination()
    reading_jobs.start_repair_stream(readings_stream(spark, src), out, ckpt).awaitTermination()
    got = bag(r["acct_session_id"] for r in spark.read.parquet(out).collect())
    assert got == bag([f"a{i}" for i in range(9)] + ["b0", "b1", "b2"])


def test_dedup_and_audit_streams_across_micro_batches(spark, scratch):
    src = f"{scratch}/in"
    rows = [reading(acct_session_id=f"s{i % 5}", input_counter=(950 if i % 7 == 0 else 1)) for i in range(40)]
    df = readings_df(spark, rows)
    _drop_files(spark, df, src, 4)
    stream = readings_stream(spark, src, max_files_per_trigger=1)
    reading_jobs.start_dedup_stream(stream, f"{scratch}/dedup", f"{scratch}/c1").awaitTermination()
    assert bag(spark.read.parquet(f"{scratch}/dedup").collect()) == bag(df.distinct().collect())
    stream = readings_stream(spark, src, max_files_per_trigger=1)
    reading_jobs.start_audit_stream(stream, f"{scratch}/audit", f"{scratch}/c2").awaitTermination()
    audit = latest_by_key(spark, f"{scratch}/audit", ["partition"]).collect()
    assert [(r["partition"], r["rows_before"], r["rows_after"]) for r in audit] == [("20250127", 40, 34)]


def test_hourly_counts_include_late_rows(spark, scratch):
    src = f"{scratch}/in"
    t = 1737936000
    rows = [reading(device_id="d", timestamp=t + 10)] * 2 + [reading(device_id="d", timestamp=t - 3 * 86400 + 5, partition="20250127")]
    df = readings_df(spark, rows)
    _drop_files(spark, df.orderBy(F.col("timestamp").desc()), src, 1)
    stream = readings_stream(spark, src)
    reading_jobs.start_hourly_device_stream(stream, f"{scratch}/h", f"{scratch}/c").awaitTermination()
    got = {(r["device_id"], r["hour_start"]): r["rows"] for r in latest_by_key(spark, f"{scratch}/h", ["device_id", "hour_start"]).collect()}
    assert got == {("d", t): 2, ("d", t - 3 * 86400): 1}


def test_upsert_stream_matches_row_by_row_merge(spark, scratch):
    # Index rows and write batches made up for the test.
    index = spark.createDataFrame(
        [("1", "C1", "202501", "open", 1, "BRL", datetime.datetime(2025, 1, 1), None, None, None, datetime.datetime(2025, 1, 1), None)],
        INVOICE_SCHEMA,
    )
    bodies = ['{"id":"1","status":"paid"}', '{"id":"2","status":"a"}', '{"id":"2","amount_cents":5}',
              '{"id":"1","status":null}', 'bad', '{"id":"2","usage":{"sessions":1}}', '{"id":"1","tags":["t"]}']
    rows = [(0, i, datetime.datetime(2025, 1, 1), b) for i, b in enumerate(bodies)]
    batches = spark.createDataFrame(rows + rows[:2], BATCH_SCHEMA)
    src = f"{scratch}/in"
    _drop_files(spark, batches, src, 3)
    state = f"{scratch}/state"
    batch_jobs.start_upsert_merge_stream(spark, batches_stream(spark, src, max_files_per_trigger=1), state, f"{scratch}/c").awaitTermination()
    got = bag(batch_jobs.merged_index(spark, index, state).collect())
    expected = bag(upsert.upsert_merge_every_row(index, parse_batches(batches)).collect())
    assert got == expected
    docs = {r["id"]: r for r in batch_jobs.merged_index(spark, index, state).collect()}
    assert docs["1"]["status"] is None and docs["1"]["tags"] == ["t"] and docs["2"]["amount_cents"] == 5


def test_export_and_quarantine_streams_write_each_seq_once(spark, scratch):
    bodies = ['{"id":"1"}', "[]", '{"x":1}', '{"id":"2"}']
    rows = [(0, i, datetime.datetime(2025, 1, 1), b) for i, b in enumerate(bodies)]
    src = f"{scratch}/in"
    _drop_files(spark, spark.createDataFrame(rows + rows, BATCH_SCHEMA), src, 2)
    batch_jobs.start_export_stream(batches_stream(spark, src, max_files_per_trigger=1), f"{scratch}/bulk", f"{scratch}/c1").awaitTermination()
    lines = [r["value"] for r in spark.read.text(f"{scratch}/bulk").collect()]
    assert len(lines) == 4
    batch_jobs.start_quarantine_stream(batches_stream(spark, src, max_files_per_trigger=1), f"{scratch}/q", f"{scratch}/c2").awaitTermination()
    assert sorted((r["seq"], r["reason"]) for r in spark.read.parquet(f"{scratch}/q").collect()) == [(1, "not_object"), (2, "no_id")]


def test_tables_as_file_folder_and_late_micro_batches(spark, scratch):
    t = 1737936000
    rows = [reading(device_id=f"d{i % 3}", timestamp=t - day * 86400 + i * 900, partition="20250127") for day in (0, 9, 30) for i in range(9)]
    df = readings_df(spark, rows)
    df.coalesce(1).write.parquet(f"{scratch}/one")
    single = next(p for p in os.listdir(f"{scratch}/one") if p.startswith("part-"))
    os.rename(f"{scratch}/one/{single}", f"{scratch}/readings.parquet")
    for day in (0, 9, 30):  # newest first, so that every later file is late
        df.where((F.col("timestamp") > t - day * 86400 - 1) & (F.col("timestamp") < t - day * 86400 + 86400)).coalesce(1).write.mode(
            "append"
        ).parquet(f"{scratch}/folder/readings.parquet")
    expected = bag(df.groupBy("device_id", (F.floor(F.col("timestamp") / 3600) * 3600).alias("hour_start")).count().collect())
    for name, folder in (("file", scratch), ("folder", f"{scratch}/folder")):
        stream = readings_stream(spark, whole_table(f"{folder}/readings.parquet"), max_files_per_trigger=1)
        reading_jobs.start_hourly_device_stream(stream, f"{scratch}/h-{name}", f"{scratch}/c-{name}").awaitTermination()
        got = latest_by_key(spark, f"{scratch}/h-{name}", ["device_id", "hour_start"]).select("device_id", "hour_start", "rows")
        assert bag(got.collect()) == expected
