"""Swapping corrected partitions into the live table, with backup and restore.

A swap is refused as a whole when any requested day already has backup rows
(a backup means the day was swapped before).  Otherwise each day's live rows
are copied to the backup and verified by count before the live partition is
replaced; if the replacement fails, the live partition is restored from the
backup and the job raises.  Staging is never modified.  Only per-day row
counts and statuses reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partmend.functions.counters import parse_limit
from partmend.jobs.dedup import dedup_partitions_job
from partmend.jobs.repair import RepairReport, repair_counters_job
from partmend.operators.comparison import equal_days
from partmend.operators.partitions import distinct_days, scan_partition
from partmend.schemas import DEFAULT_LIMIT, PARTITION_COLUMN
from partmend.sinks.partitions import (
    clear_partitions,
    copy_partitions,
    days_with_rows,
    drop_partition,
    overwrite_partition,
    overwrite_partitions,
    registered_days,
)
from partmend.sources.tables import as_dataframe, read_partition_folders

PROMOTED = "promoted"
KEPT_ORIGINAL = "kept_original"
CREATED = "created"
MISSING = "missing"
ABORTED = "aborted"
RESTORED = "restored"
NO_BACKUP = "no_backup"
RELEASED = "released"
KEPT = "kept"


@dataclass(frozen=True)
class DayStatus:
    partition: str
    status: str


def find_backup_conflicts(backup: DataFrame, days: Iterable[str]) -> DataFrame:
    """Requested days that already hold backup rows (any hit must abort a swap)."""
    days = distinct_days(days)
    return backup.where(F.col(PARTITION_COLUMN).isin(days)).select(PARTITION_COLUMN).distinct()


def backup_partitions(spark: SparkSession, live: str, backup: str, days: Iterable[str]) -> dict[str, int]:
    """Copy the live rows of the listed days into `backup`, verifying counts.

    Days without live rows get no backup partition; live is never written.
    """
    return copy_partitions(spark, spark.table(live), backup, days)


def promote_partition(spark: SparkSession, staged: DataFrame | str, live: str, day: str) -> None:
    """Make the staged rows of `day` the live partition; staging is only read."""
    overwrite_partition(spark, scan_partition(as_dataframe(spark, staged), day), live, day)


def restore_partition(spark: SparkSession, backup: DataFrame | str, live: str, day: str) -> bool:
    """Put the backup rows of `day` back as the live partition; False when there are none."""
    backup_df = as_dataframe(spark, backup)
    if not days_with_rows(backup_df, [day]):
        return False
    overwrite_partition(spark, scan_partition(backup_df, day), live, day)
    return True


def _undo_swap(spark: SparkSession, live: str, backup: str, changed: list[str], live_counts: dict[str, int]) -> None:
    """Put changed days back to their rows before the swap, then empty the backups of this run."""
    overwrite_partitions(spark, spark.table(backup), live, [d for d in changed if d in live_counts])
    clear_partitions(spark, live, [d for d in changed if d not in live_counts], spark.table(live))
    if days_with_rows(spark.table(live), list(live_counts)) == live_counts:
        clear_partitions(spark, backup, list(live_counts), spark.table(backup))


def swap_partitions_job(
    spark: SparkSession,
    live: str,
    staged: DataFrame | str,
    backup: str,
    days: Iterable[str],
    allow_empty: bool = False,
) -> list[DayStatus]:
    """Back up the listed live days and replace them with their staged rows.

    Per day: promoted (live and staged rows), kept_original (live only;
    backed up, unchanged), created (staged only; no backup), missing.  If
    any day already has backup rows every status is aborted and nothing
    changes.  All days are backed up in one write and verified by count
    before any live partition changes; all promotions then happen in one
    write.  If a change fails, every affected day is put back (days with live
    rows from the backup, created days emptied), this run's backups are
    emptied once the live counts are right again, so that the swap can be run
    again, and the job raises.  A
    staged day with zero rows counts as absent, so the live day keeps its
    rows, unless `allow_empty` is set and staging is a catalog table where
    that day is registered: then the live day is backed up and emptied.
    `staged` may also be the path of clone folders, one per day, as the
    deduplication jobs write them; a text with a slash is taken as a path.
    """
    days = distinct_days(days)
    if days_with_rows(spark.table(backup), days):
        return [DayStatus(d, ABORTED) for d in days]
    from_folders = isinstance(staged, str) and "/" in staged
    staged_df = read_partition_folders(spark, staged, spark.table(live).schema) if from_folders else as_dataframe(spark, staged)
    live_counts = days_with_rows(spark.table(live), days)
    staged_counts = days_with_rows(staged_df, days)
    copied = copy_partitions(spark, spark.table(live), backup, list(live_counts))
    if copied != live_counts:
        raise RuntimeError(f"backup of {sorted(live_counts)} does not match the live row counts")
    empty_staged = []
    if allow_empty and isinstance(staged, str) and not from_folders:
        registered = registered_days(spark, staged)
        empty_staged = [d for d in days if d in registered and d not in staged_counts and d in live_counts]
    promote = [d for d in days if d in staged_counts]
    try:
        overwrite_partitions(spark, staged_df, live, promote)
        clear_partitions(spark, live, empty_staged, spark.table(live))
    except Exception:
        _undo_swap(spark, live, backup, [*promote, *empty_staged], live_counts)
        raise
    statuses = []
    for day in days:
        if day in live_counts:
            promoted = day in staged_counts or day in empty_staged
            statuses.append(DayStatus(day, PROMOTED if promoted else KEPT_ORIGINAL))
        else:
            statuses.append(DayStatus(day, CREATED if day in staged_counts else MISSING))
    return statuses


def recover_interrupted_swap(spark: SparkSession, live: str, backup: str, days: Iterable[str]) -> list[tuple[str, str, int]]:
    """Restore each listed day's live partition from its backup rows.

    Returns (partition, restored | no_backup, live rows after).  All days
    with backup rows are restored in one write; the backup is only read, so
    running it twice gives the same result.
    """
    days = distinct_days(days)
    backup_counts = days_with_rows(spark.table(backup), days)
    if backup_counts:
        overwrite_partitions(spark, spark.table(backup), live, list(backup_counts))
    live_counts = days_with_rows(spark.table(live), days)
    return [
        (day, RESTORED if day in backup_counts else NO_BACKUP, int(live_counts.get(day, 0)))
        for day in days
    ]


def release_backups_job(spark: SparkSession, live: str, staged: DataFrame | str, backup: str) -> list[tuple[str, str, int]]:
    """Remove the backups of days whose swap or restore is complete, so that these days can be swapped again.

    A day is released when its live rows equal its staged rows (the swap is
    complete) or its backup rows (the original is back).  Otherwise, and always
    without live rows, its backup is kept.  Returns (partition, released | kept,
    backup rows) for every day with backup rows.  Live and staged rows are only read.
    """
    saved = spark.table(backup).groupBy(PARTITION_COLUMN).agg(F.count("*").alias("n")).collect()
    counts = {row[0]: int(row[1]) for row in saved}
    swapped = equal_days(spark.table(live), as_dataframe(spark, staged), counts)
    restored = equal_days(spark.table(live), spark.table(backup), set(counts) - swapped)
    for day in sorted(swapped | restored):
        # Emptied first: dropping a partition of an external table leaves its files.
        clear_partitions(spark, backup, [day], spark.table(backup))
        drop_partition(spark, backup, day)
    return [(day, RELEASED if day in swapped | restored else KEPT, n) for day, n in sorted(counts.items())]


def statuses_frame(spark: SparkSession, statuses: list[DayStatus]) -> DataFrame:
    """Per-day swap statuses as a small DataFrame (one row per requested day)."""
    return spark.createDataFrame(
        [(s.partition, s.status) for s in statuses], f"{PARTITION_COLUMN} string, status string"
    )


def repair_then_swap_job(
    spark: SparkSession,
    live: str,
    staged: str,
    backup: str,
    day: str,
    limit: int | str = DEFAULT_LIMIT,
    staged_location: str | None = None,
) -> tuple[RepairReport | None, list[DayStatus]]:
    """Repair one live day into staging, then swap it into live with a backup.

    Refuses (status aborted, nothing written) when the day already has
    backup rows.  When no row passes the limit, the staged day is empty and
    the live day keeps its original rows (kept_original).
    """
    limit = parse_limit(limit)
    if days_with_rows(spark.table(backup), [day]):
        return None, [DayStatus(str(day), ABORTED)]
    report = repair_counters_job(spark, live, staged, day, limit, staged_location)
    return report, swap_partitions_job(spark, live, staged, backup, [day])


def dedup_then_swap_job(
    spark: SparkSession, live: str, backup: str, base_path: str, days: Iterable[str] | None = None
) -> list[DayStatus]:
    """Write the distinct rows of live days as clone folders, then swap the clones into the live table.

    Without `days`, every live day without backup rows is taken.  Refuses
    (status aborted, nothing written) when a listed day already has backup
    rows.  The clones stay under `base_path`.
    """
    if days is None:
        saved = spark.table(backup).select(PARTITION_COLUMN).distinct()
        open_days = spark.table(live).select(PARTITION_COLUMN).distinct().join(saved, PARTITION_COLUMN, "left_anti")
        days = sorted(row[0] for row in open_days.collect())
    days = distinct_days(days)
    if not days:
        return []
    if days_with_rows(spark.table(backup), days):
        return [DayStatus(day, ABORTED) for day in days]
    dedup_partitions_job(spark, live, days, base_path)
    return swap_partitions_job(spark, live, base_path, backup, days)
