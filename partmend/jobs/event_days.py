"""Rebuilding the readings table by the day on which readings happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partmend.functions.days import SECONDS_PER_DAY, event_day
from partmend.operators.cleaning import dedup_exact
from partmend.schemas import PARTITION_COLUMN
from partmend.sources.tables import as_dataframe

# 0001-01-01 and the day after 9999-12-31, in epoch seconds.
_FIRST, _END = -719_162 * SECONDS_PER_DAY, 2_932_897 * SECONDS_PER_DAY


def rebuild_event_days_job(spark: SparkSession, live: DataFrame | str, path: str, aside_path: str) -> None:
    """Write the readings to `path`, partitioned by event day, each packet once.

    Packets that are equal but for the day they arrived on are one reading.
    Readings whose event day is no date of the years 0001 to 9999 go to
    `aside_path` as they are.  The live table is only read.
    """
    rows = as_dataframe(spark, live)
    dated = F.col("timestamp").between(_FIRST, _END - 1)
    day = F.replace(event_day(F.col("timestamp")).cast("string"), F.lit("-"), F.lit(""))
    (
        dedup_exact(rows.where(dated).drop(PARTITION_COLUMN))
        .withColumn(PARTITION_COLUMN, day)
        .hint("rebalance", PARTITION_COLUMN)
        .write.partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    rows.where(~F.coalesce(dated, F.lit(False))).write.parquet(aside_path)
