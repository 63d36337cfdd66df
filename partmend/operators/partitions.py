"""Partition scans with pruning on the day column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.schemas import PARTITION_COLUMN


def distinct_days(days: Iterable[str] | str) -> list[str]:
    """Listed days with repeats dropped, first occurrence order kept."""
    if isinstance(days, str):
        days = [days]
    seen: dict[str, None] = {}
    for day in days:
        seen.setdefault(str(day), None)
    return list(seen)


def scan_partition(df: DataFrame, day: str, partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """Rows of one partition; on a partitioned table this prunes to its files."""
    return df.where(F.col(partition_column) == F.lit(str(day)))


def scan_partition_list(
    df: DataFrame, days: Iterable[str] | str, partition_column: str = PARTITION_COLUMN
) -> DataFrame:
    """Rows of the listed partitions in one scan (an IN filter, pruned per file)."""
    return df.where(F.col(partition_column).isin(distinct_days(days)))
