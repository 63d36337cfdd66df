"""Parquet clone folders, one per day partition, addressed by path."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.functions.day_counts import DayCounts
from partmend.operators.partitions import distinct_days
from partmend.schemas import PARTITION_COLUMN


def write_partition_clone(
    df: DataFrame,
    base_path: str,
    days: Iterable[str],
    partition_column: str = PARTITION_COLUMN,
    gathered: bool = False,
) -> dict[str, int]:
    """Write each listed day of `df` under ``<base>/<partition>=<day>`` as Parquet.

    Only the listed days' clones are replaced (dynamic partition overwrite);
    a listed day without rows gets an empty clone, so stale rows never
    survive.  The partition value lives only in the folder name.  `df` must
    not be read from `base_path`.  Rows are shuffled to gather each day in few
    files, unless they are `gathered` already.  Returns row counts of the written days.
    """
    days = distinct_days(days)
    if not days:
        return {}
    observed = DayCounts(partition_column)
    rows = observed.watch(df.where(F.col(partition_column).isin(days)))
    (
        (rows if gathered else rows.hint("rebalance", partition_column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(base_path)
    )
    written = observed.read()["all_rows"]
    counts = {d: written.get(d, 0) for d in days}
    empty_body = df.drop(partition_column).limit(0)
    for day, n in counts.items():
        if n == 0:
            empty_body.write.mode("overwrite").parquet(f"{base_path.rstrip('/')}/{partition_column}={day}")
    return counts
