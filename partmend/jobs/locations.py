"""Swapping days by pointing partitions at other folders, without copying rows.

The catalog names a folder for every partition of a table.  A swap registers
the live day's folder as the day's backup and then points the live day at the
folder of corrected rows; a restore points it back.  Each step is one catalog
change, so a stop between two steps leaves either the old or the new day
readable, and running the job again carries on.

Tables must be external (created with a location), because dropping a partition
of a managed table deletes its folder.  A day and its source share a folder
after a swap or restore: write new rows for such a day to a new folder, or copy
it first, rather than overwriting the partition in place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from partmend.jobs.swap import ABORTED, CREATED, KEPT_ORIGINAL, MISSING, NO_BACKUP, PROMOTED, RESTORED, DayStatus
from partmend.operators.partitions import distinct_days
from partmend.schemas import PARTITION_COLUMN
from partmend.sinks.partitions import quoted, registered_days


def partition_folder(spark: SparkSession, table: str, day: str) -> str:
    """The folder that the catalog names for a registered day of `table`."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)} PARTITION (`{PARTITION_COLUMN}` = :day)", args={"day": day})
    return next(row.data_type for row in details.collect() if row.col_name == "Location")


def point_partition(spark: SparkSession, table: str, day: str, folder: str) -> None:
    """Let `day` of `table` be the rows in `folder`, whether or not the day was registered."""
    spec = f"{quoted(table)} {{}} PARTITION (`{PARTITION_COLUMN}` = :day) {{}} :folder"
    change = spec.format("", "SET LOCATION") if day in registered_days(spark, table) else spec.format("ADD", "LOCATION")
    spark.sql(f"ALTER TABLE {change}", args={"day": day, "folder": folder})
    spark.catalog.refreshTable(table)


def swap_locations_job(spark: SparkSession, live: str, staged: str, backup: str, days: Iterable[str]) -> list[DayStatus]:
    """Make the folders of staged days live, and keep the live ones as backups.

    Statuses are those of a copying swap: promoted, kept_original (nothing
    staged; backed up), created (no live day before), missing.  If a day is
    already swapped, meaning that it has a backup in another folder than the
    live one, all statuses are aborted and nothing changes.  A backup in the
    live day's own folder is one that a stopped swap or a restore left; such a
    day is swapped as usual.
    """
    days = distinct_days(days)
    held, ready, saved = (registered_days(spark, table) for table in (live, staged, backup))
    folders = {day: partition_folder(spark, live, day) for day in days if day in held}
    if any(day in saved and partition_folder(spark, backup, day) != folders.get(day) for day in days):
        return [DayStatus(day, ABORTED) for day in days]
    statuses = []
    for day in days:
        if day in folders and day not in saved:
            point_partition(spark, backup, day, folders[day])
        if day in ready:
            point_partition(spark, live, day, partition_folder(spark, staged, day))
        found = (PROMOTED, KEPT_ORIGINAL) if day in folders else (CREATED, MISSING)
        statuses.append(DayStatus(day, found[day not in ready]))
    return statuses


def restore_locations_job(spark: SparkSession, live: str, backup: str, days: Iterable[str]) -> list[DayStatus]:
    """Point live days back at the folders of their backups, which stay registered."""
    saved = registered_days(spark, backup)
    statuses = []
    for day in distinct_days(days):
        if day in saved:
            point_partition(spark, live, day, partition_folder(spark, backup, day))
        statuses.append(DayStatus(day, RESTORED if day in saved else NO_BACKUP))
    return statuses
