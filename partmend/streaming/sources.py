"""Streaming readers with declared schemas (no inference on a stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from partmend.schemas import READINGS_SCHEMA

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in `folder`, which may be a glob pattern."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def whole_table(path: str) -> str:
    """A pattern that matches exactly `path`, so that a stream can read a table stored as one file or as a folder."""
    return f"{path[:-1]}[{path[-1]}]"


def readings_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Readings arriving as Parquet files, read with the declared readings schema."""
    return parquet_stream(spark, folder, READINGS_SCHEMA, **kw)


def batches_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Write batches arriving as Parquet files, read with the declared batch schema."""
    return parquet_stream(spark, folder, BATCH_SCHEMA, **kw)
