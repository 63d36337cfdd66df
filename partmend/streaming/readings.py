"""Streaming jobs over arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partmend.functions.counters import passes_limit
from partmend.functions.days import days_late
from partmend.schemas import DEFAULT_LIMIT, PARTITION_COLUMN
from partmend.streaming.sinks import epoch_writer

SECONDS_PER_HOUR = 3600


def start_repair_stream(
    readings: DataFrame, staging_path: str, checkpoint: str, limit: int = DEFAULT_LIMIT, available_now: bool = True
) -> StreamingQuery:
    """Append passing readings to a staging folder partitioned by day."""
    writer = (
        readings.where(passes_limit(limit))
        .writeStream.format("parquet")
        .partitionBy(PARTITION_COLUMN)
        .option("path", staging_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_dedup_stream(
    readings: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Emit each distinct reading once, whatever the arrival order of its copies.

    The state keeps every distinct row seen, since a copy can arrive at any
    distance; keep it in the RocksDB state store.
    """
    out = readings.dropDuplicates()
    writer = (
        out.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_audit_stream(
    readings: DataFrame, out_path: str, checkpoint: str, limit: int = DEFAULT_LIMIT, available_now: bool = True
) -> StreamingQuery:
    """Running per-partition counts before and after the limit (update mode, epoch folders)."""
    counts = readings.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(passes_limit(limit)).alias("rows_after")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_hourly_device_stream(
    readings: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Readings per device and event-time hour, however late they arrive.

    The state is one count per device and hour and never expires, so a late
    packet always finds its hour.
    """
    hour = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(SECONDS_PER_HOUR))
    counts = readings.groupBy("device_id", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("rows"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_partition_quality_stream(
    readings: DataFrame, out_path: str, checkpoint: str, limit: int = DEFAULT_LIMIT, available_now: bool = True
) -> StreamingQuery:
    """Running per-day quality counters as readings arrive (update mode, epoch folders).

    Rows, null counters, over-limit and negative counters, and late rows per
    partition; every counter is a mergeable count, so state is one row per
    day whatever the volume.
    """
    late = F.coalesce(days_late(F.col("timestamp"), F.col(PARTITION_COLUMN)) > 0, F.lit(False))
    counts = readings.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("input_counter").isNull()).alias("null_input"),
        F.count_if(F.col("output_counter").isNull()).alias("null_output"),
        F.count_if(~passes_limit(limit)).alias("over_limit"),
        F.count_if((F.col("input_counter") < 0) | (F.col("output_counter") < 0)).alias("negative"),
        F.count_if(late).alias("late"),
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
