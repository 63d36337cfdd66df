"""Streaming jobs over arriving invoice write batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partmend.operators.documents import bulk_action_pairs
from partmend.operators.upsert import apply_every_row, field_updates
from partmend.schemas import BODY_FIELDS, DEFAULT_INDEX
from partmend.sources.invoice_batches import parse_batches, quarantine_reason
from partmend.streaming.sinks import EPOCH, epoch_writer, latest_by_key
from partmend.streaming.sources import BATCH_SCHEMA


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_export_stream(
    batches: DataFrame, out_path: str, checkpoint: str, index: str = DEFAULT_INDEX, available_now: bool = True
) -> StreamingQuery:
    """Write an index action and source line pair per usable row, each seq once.

    Copies of a seq are dropped by streaming dedup state (keyed by seq
    only); each pair is one text row, so its two lines stay together.
    """
    parsed = parse_batches(batches, dedup=True).where(F.col("usable"))
    pairs = bulk_action_pairs(parsed.select("id", *BODY_FIELDS), index, "index")
    writer = (
        pairs.writeStream.format("text")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now)


def start_quarantine_stream(
    batches: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Route rows that cannot be written (not an object, or no id) to a quarantine folder."""
    parsed = parse_batches(batches, dedup=True)
    bad = parsed.where(~F.col("usable")).select(
        "batch_id", "seq", "received_at", "body", quarantine_reason().alias("reason")
    )
    writer = (
        bad.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now)


def _folded(batches: DataFrame) -> DataFrame:
    return field_updates(parse_batches(batches, dedup=False)).drop("first", "last")


def start_upsert_merge_stream(
    spark: SparkSession, batches: DataFrame, updates_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Fold arriving batch rows into one row of field updates per id; `merged_index` applies them.

    Every field keeps its last-set (seq, value), a maximum per id, so copies of
    a row and the borders of micro-batches do not matter.  A micro-batch writes
    only the ids it changed; the state store holds the rest.
    """
    # An empty first epoch makes the folder readable before any row arrives.
    _folded(spark.createDataFrame([], BATCH_SCHEMA)).write.mode("ignore").parquet(f"{updates_path.rstrip('/')}/{EPOCH}=-1")
    writer = (
        _folded(batches)
        .writeStream.foreachBatch(epoch_writer(updates_path))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
    )
    return _start(writer, available_now)


def merged_index(spark: SparkSession, index: DataFrame, updates_path: str) -> DataFrame:
    """The index with every folded row applied in seq order."""
    return apply_every_row(index, latest_by_key(spark, updates_path, ["id"]))
