"""Repair of only those days whose files changed since the last run."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partmend.jobs.repair import ensure_staging, repair_all_partitions_job
from partmend.schemas import DEFAULT_LIMIT, PARTITION_COLUMN
from partmend.sinks.partitions import clear_partitions
from partmend.sources.tables import read_partition_folders
from partmend.workspace import new_dir, written

_FILES = f"path string, modificationTime timestamp, length long, {PARTITION_COLUMN} string"


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """Name, time, size and day of the Parquet files in the day folders of `path`; no file is opened."""
    files = spark.read.format("binaryFile").schema(f"{_FILES}, content binary").option("pathGlobFilter", "*.parquet").load(path)
    return files.select("path", "modificationTime", "length", PARTITION_COLUMN)


def repair_changed_days_job(
    spark: SparkSession,
    live_path: str,
    seen_path: str,
    staged: str,
    limit: int | str = DEFAULT_LIMIT,
    staged_location: str | None = None,
) -> DataFrame:
    """Repair the days of `live_path` with new, changed or removed files; return their audit.

    The table in `seen_path` records the files of the last finished run.  It is
    extended only after the repair, so a run that fails midway is done again.
    Days without changes are neither read nor written.  One run at a time is
    assumed.
    """
    files = written(data_files(spark, live_path), new_dir(spark, "live-files"))
    try:
        runs = spark.read.schema(f"{_FILES}, run long").parquet(seen_path)
        last = runs.agg(F.max("run")).first()[0]
    except AnalysisException:
        last = None
    seen = files.limit(0) if last is None else runs.where(F.col("run") == last).drop("run")
    changed = files.exceptAll(seen).unionAll(seen.exceptAll(files))
    days = [row[0] for row in changed.select(PARTITION_COLUMN).distinct().collect()]
    live = read_partition_folders(spark, live_path)
    ensure_staging(spark, staged, live, staged_location)
    audit = repair_all_partitions_job(spark, live.where(F.col(PARTITION_COLUMN).isin(days)), staged, limit)
    clear_partitions(spark, staged, set(days) - {row[0] for row in audit.collect()}, live)
    if days:
        files.withColumn("run", F.lit((last or 0) + 1).cast("long")).write.mode("append").parquet(seen_path)
    return audit
