"""Deduplication of listed live days into Parquet clone folders."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from partmend.functions.day_counts import DayCounts
from partmend.operators.cleaning import dedup_by_key, dedup_exact
from partmend.operators.partitions import distinct_days, scan_partition_list
from partmend.schemas import PARTITION_COLUMN
from partmend.sinks.clones import write_partition_clone
from partmend.sources.tables import as_dataframe

# What identifies an accounting packet within a day.
PACKET_KEYS = (PARTITION_COLUMN, "device_id", "session", "timestamp")
DAY_RANGES = (PARTITION_COLUMN, "acct_session_id", "timestamp")


def distinct_by_day(readings: DataFrame) -> DataFrame:
    """The distinct rows, each day in few tasks.

    Rows are shuffled once, in ranges by day and session: that brings equal rows
    together and prepares the write by day.
    """
    return dedup_exact(readings.repartitionByRange(*DAY_RANGES))


def dedup_partitions_job(
    spark: SparkSession,
    live: DataFrame | str,
    days: Iterable[str],
    base_path: str,
) -> dict[str, int]:
    """Remove exact repeats from the listed days and write each as a clone folder.

    One pruned scan reads all listed days; the partition column is part of
    the distinct key, so deduplicating them together equals deduplicating
    each alone.  Only the listed days' clones are replaced, and a listed day
    with no rows gets an empty clone.  Returns rows written per day.
    """
    days = distinct_days(days)
    rows = distinct_by_day(scan_partition_list(as_dataframe(spark, live), days))
    return write_partition_clone(rows, base_path, days, gathered=True)


def dedup_by_key_job(
    spark: SparkSession,
    live: DataFrame | str,
    base_path: str,
    days: Iterable[str] | None = None,
    keys: Sequence[str] = PACKET_KEYS,
) -> dict[str, tuple[int, int]]:
    """Keep one whole row per key in each day, and write each day as a clone folder.

    Without `days`, every day of the live table is written.  Nulls in keys are
    equal to each other.  Returns each day's rows before and after; both are
    counted on the way to the one write.
    """
    live_df = as_dataframe(spark, live)
    if days is None:
        days = [row[0] for row in live_df.select(PARTITION_COLUMN).distinct().collect()]
    before = DayCounts()
    after = write_partition_clone(dedup_by_key(before.watch(scan_partition_list(live_df, days)), keys), base_path, days)
    found = before.read()["all_rows"] if after else {}
    return {day: (found.get(day, 0), n) for day, n in after.items()}
