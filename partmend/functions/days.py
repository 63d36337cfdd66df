"""Calendar helpers for day partitions and epoch-second event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def event_day(ts_seconds: Column) -> Column:
    """UTC calendar day of an epoch-seconds value in any session time zone; null beyond the calendar's range."""
    return F.date_from_unix_date(F.floor(ts_seconds / F.lit(SECONDS_PER_DAY)).try_cast("int"))


def partition_day(partition: Column) -> Column:
    """The partition value read as yyyyMMdd, or null when it is not a real date."""
    return F.when(partition.rlike("^[0-9]{8}$"), F.try_to_date(partition, "yyyyMMdd"))


def days_late(ts_seconds: Column, partition: Column) -> Column:
    """Days from the event day to the partition day (null for a bad partition value)."""
    return F.datediff(partition_day(partition), event_day(ts_seconds))
