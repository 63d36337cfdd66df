"""Counter repair: filter live partitions by the counter limit into staging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partmend.functions.counters import parse_limit, passes_limit
from partmend.functions.day_counts import DayCounts
from partmend.operators.partitions import scan_partition
from partmend.schemas import DEFAULT_LIMIT, PARTITION_COLUMN
from partmend.sinks.partitions import clear_partitions, create_partitioned_table, overwrite_partition, overwrite_partitions
from partmend.sources.tables import as_dataframe


@dataclass(frozen=True)
class RepairReport:
    partition: str
    rows_before: int
    rows_after: int


def ensure_staging(spark: SparkSession, staged: str, like: DataFrame, location: str | None) -> None:
    """Create the staging table with the live table's columns if it does not exist."""
    if spark.catalog.tableExists(staged):
        return
    if location is None:
        raise ValueError(f"staging table {staged} does not exist and no location was given")
    create_partitioned_table(spark, staged, like.schema, location)


def repair_counters_job(
    spark: SparkSession,
    live: DataFrame | str,
    staged: str,
    day: str,
    limit: int | str = DEFAULT_LIMIT,
    staged_location: str | None = None,
) -> RepairReport:
    """Filter one live day by the counter limit into staging partition `day`.

    The limit is validated before anything is read.  The day is read once:
    both counts are observed on the way to the write, the passing rows
    replace staging partition `day` (also when none pass), and the live table
    is never written.  Rerunning gives the same staging partition.
    """
    limit = parse_limit(limit)
    live_df = as_dataframe(spark, live)
    ensure_staging(spark, staged, live_df, staged_location)
    obs = Observation("partmend_repair")
    keep = passes_limit(limit)
    rows = (
        scan_partition(live_df, day)
        .observe(obs, F.count(F.lit(1)).alias("before"), F.count_if(keep).alias("after"))
        .where(keep)
    )
    overwrite_partition(spark, rows, staged, day)
    metrics = obs.get
    return RepairReport(str(day), int(metrics.get("before", 0)), int(metrics.get("after", 0)))


def repair_all_partitions_job(
    spark: SparkSession,
    live: DataFrame | str,
    staged: str,
    limit: int | str = DEFAULT_LIMIT,
    staged_location: str | None = None,
) -> DataFrame:
    """Apply the counter limit to every live day, filling staging; return the audit.

    The live table is read once: passing rows of all days are written with one
    dynamic partition overwrite, and each day's rows before and after the
    limit are counted on the way.  Days where nothing passes are then cleared,
    so every staging partition holds exactly its passing rows and a rerun
    after a stop converges to the same state.
    """
    limit = parse_limit(limit)
    live_df = as_dataframe(spark, live)
    ensure_staging(spark, staged, live_df, staged_location)
    keep = passes_limit(limit)
    counts = DayCounts(passing=keep)
    overwrite_partitions(spark, counts.watch(live_df).where(keep), staged)
    found = counts.read()
    before, after = found["all_rows"], found["passing"]
    days = sorted(before)
    clear_partitions(spark, staged, [d for d in days if d not in after], live_df)
    return spark.createDataFrame(
        [(d, before[d], after.get(d, 0)) for d in days],
        f"{PARTITION_COLUMN} string, rows_before bigint, rows_after bigint",
    )
