"""Plans running the streaming jobs over the given tables read as streams.

Each plan starts its query with an available-now trigger (process what has
arrived, then stop), waits for it, and returns the sink's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partmend.schemas import DEFAULT_LIMIT
from partmend.sources.tables import read_partition_folders, read_table, table_path
from partmend.streaming import batches as batch_jobs
from partmend.streaming import readings as reading_jobs
from partmend.streaming.sinks import latest_by_key
from partmend.streaming.sources import batches_stream, readings_stream, whole_table
from partmend.workspace import new_dir


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings_stream(spark, whole_table(table_path(tables_dir, "readings")))


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches_stream(spark, whole_table(table_path(tables_dir, "invoice_batches")))


def _run(query) -> None:
    query.awaitTermination()


def stream_repair_readings(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Staging folder filled by streaming the counter-limit filter over readings."""
    out = new_dir(spark, "stream-staging")
    _run(reading_jobs.start_repair_stream(_readings(spark, tables_dir), out, new_dir(spark, "ckpt"), limit))
    return read_partition_folders(spark, out)


def stream_dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings emitted once by a streaming deduplication."""
    out = new_dir(spark, "stream-dedup")
    _run(reading_jobs.start_dedup_stream(_readings(spark, tables_dir), out, new_dir(spark, "ckpt")))
    return spark.read.parquet(out)


def stream_audit_counts(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Running per-day counts before and after the limit, as finally emitted."""
    out = new_dir(spark, "stream-audit")
    _run(reading_jobs.start_audit_stream(_readings(spark, tables_dir), out, new_dir(spark, "ckpt"), limit))
    return latest_by_key(spark, out, ["partition"]).select("partition", "rows_before", "rows_after")


def stream_hourly_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per device and event-time hour, late packets included."""
    out = new_dir(spark, "stream-hourly")
    _run(reading_jobs.start_hourly_device_stream(_readings(spark, tables_dir), out, new_dir(spark, "ckpt")))
    return latest_by_key(spark, out, ["device_id", "hour_start"]).select("device_id", "hour_start", "rows")


def stream_export_bulk_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDJSON bulk lines written for each arriving usable batch row."""
    out = new_dir(spark, "stream-bulk")
    _run(batch_jobs.start_export_stream(_batches(spark, tables_dir), out, new_dir(spark, "ckpt")))
    return spark.read.text(out).withColumnRenamed("value", "line")


def stream_quarantine_bad_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rows that cannot be written, routed to quarantine as they arrive."""
    out = new_dir(spark, "stream-quarantine")
    _run(batch_jobs.start_quarantine_stream(_batches(spark, tables_dir), out, new_dir(spark, "ckpt")))
    return spark.read.parquet(out)


def stream_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices after folding every arriving batch row into the index in seq order."""
    state = new_dir(spark, "stream-upsert-state")
    _run(batch_jobs.start_upsert_merge_stream(spark, _batches(spark, tables_dir), state, new_dir(spark, "ckpt")))
    return batch_jobs.merged_index(spark, read_table(spark, tables_dir, "invoices"), state)


def stream_partition_quality(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Running per-day quality counters over streamed readings, as finally emitted."""
    out = new_dir(spark, "stream-quality")
    _run(reading_jobs.start_partition_quality_stream(_readings(spark, tables_dir), out, new_dir(spark, "ckpt"), limit))
    cols = ["partition", "rows", "null_input", "null_output", "over_limit", "negative", "late"]
    return latest_by_key(spark, out, ["partition"]).select(*cols)
