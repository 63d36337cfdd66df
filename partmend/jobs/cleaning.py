"""Clean and quarantine readings in one pass over the live table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partmend.operators.cleaning import label_clean_and_quarantine
from partmend.schemas import DEFAULT_LIMIT
from partmend.sources.tables import as_dataframe


@dataclass(frozen=True)
class CleanOutputs:
    clean_path: str
    quarantine_path: str


def clean_and_quarantine_job(
    spark: SparkSession, live: DataFrame | str, out_path: str, limit: int = DEFAULT_LIMIT
) -> CleanOutputs:
    """Label every reading and write it once into ``<out>/reason=<label>`` folders.

    ``reason=ok`` is the clean table (one copy of each passing row); the
    ``reason=over_limit`` and ``reason=duplicate`` folders together are the
    quarantine, each row keeping its label.  One scan, one write.
    """
    labelled = label_clean_and_quarantine(as_dataframe(spark, live), limit)
    labelled.write.partitionBy("reason").parquet(out_path)
    return CleanOutputs(f"{out_path.rstrip('/')}/reason=ok", out_path)


def read_clean(spark: SparkSession, outputs: CleanOutputs) -> DataFrame:
    """The clean table: one copy of each passing reading."""
    return spark.read.parquet(outputs.clean_path)


def read_quarantine(spark: SparkSession, outputs: CleanOutputs) -> DataFrame:
    """The quarantine: over-limit and duplicate readings with their label."""
    rows = spark.read.option("basePath", outputs.quarantine_path).parquet(outputs.quarantine_path)
    return rows.where(F.col("reason") != F.lit("ok"))
