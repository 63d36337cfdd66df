"""Partition-level writes and catalog maintenance on partitioned tables.

Spark overwrites are easy to get wrong on partitioned tables: a plain
``mode("overwrite").insertInto`` clears every partition, and a dynamic
overwrite with no rows leaves stale rows behind.  These helpers always name
the partition they replace (``INSERT OVERWRITE ... PARTITION (p = :v) BY
NAME``), so an empty input clears exactly that partition and nothing else.
Values are bound as parameters, never spliced into SQL text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partmend.operators.partitions import distinct_days
from partmend.schemas import PARTITION_COLUMN
from partmend.workspace import unique_name


def quoted(name: str) -> str:
    """A table name as a quoted identifier for SQL text."""
    return ".".join(f"`{part}`" for part in name.split("."))


def create_partitioned_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    location: str,
    partition_column: str = PARTITION_COLUMN,
) -> None:
    """Create an empty Parquet table partitioned by day at `location` (if absent)."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(table)} ({cols}) USING parquet "
        f"PARTITIONED BY (`{partition_column}`) LOCATION :location",
        args={"location": location},
    )


def overwrite_partition(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    day: str,
    partition_column: str = PARTITION_COLUMN,
) -> None:
    """Replace one partition of `table` with `rows`, matching columns by name.

    `rows` may carry the partition column (it is dropped; the named value
    wins).  An empty `rows` leaves the partition empty but registered.  Other
    partitions are untouched.  Never pass rows read from the same partition
    of the same table: write them to staging first.
    """
    view = unique_name("partmend_rows")
    body = rows.drop(partition_column) if partition_column in rows.columns else rows
    body.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE {quoted(table)} PARTITION (`{partition_column}` = :day) BY NAME "
            f"SELECT * FROM {view}",
            args={"day": str(day)},
        )
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def overwrite_partitions(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    days: Iterable[str] | None = None,
    partition_column: str = PARTITION_COLUMN,
) -> None:
    """Replace the partitions present in `rows` with one scan (dynamic overwrite).

    `rows` is restricted to the listed days, if any are given.  Listed days without rows are
    left as they were; callers that need them empty clear them with
    `clear_partitions`.  The overwrite mode is switched to dynamic for this
    statement only and restored afterwards.
    """
    if days is not None:
        days = distinct_days(days)
        if not days:
            return
        rows = rows.where(F.col(partition_column).isin(days))
    view = unique_name("partmend_rows")
    rows.createOrReplaceTempView(view)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        cols = ", ".join(f"`{c}`" for c in spark.table(table).columns)
        spark.sql(
            f"INSERT OVERWRITE {quoted(table)} PARTITION (`{partition_column}`) "
            f"SELECT {cols} FROM {view}"
        )
    finally:
        spark.conf.set(key, previous)
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def clear_partitions(spark: SparkSession, table: str, days: Iterable[str], schema_of: DataFrame) -> None:
    """Make each listed partition empty (registered, no rows).

    The empty input is built from `schema_of`'s schema alone, so `schema_of`
    may be the table itself without reading it.
    """
    empty = spark.createDataFrame([], schema_of.schema)
    for day in distinct_days(days):
        overwrite_partition(spark, empty, table, day)


def drop_partition(spark: SparkSession, table: str, day: str, partition_column: str = PARTITION_COLUMN) -> None:
    """Remove one partition; an absent partition is not an error."""
    spark.sql(
        f"ALTER TABLE {quoted(table)} DROP IF EXISTS PARTITION (`{partition_column}` = :day)",
        args={"day": str(day)},
    )
    spark.catalog.refreshTable(table)


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders written outside the catalog and refresh caches."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def registered_days(spark: SparkSession, table: str, partition_column: str = PARTITION_COLUMN) -> set[str]:
    """Partition values registered in the catalog for `table`, empty ones included."""
    prefix = f"{partition_column}="
    return {
        row[0][len(prefix):]
        for row in spark.sql(f"SHOW PARTITIONS {quoted(table)}").collect()
        if row[0].startswith(prefix)
    }


def days_with_rows(df: DataFrame, days: Iterable[str], partition_column: str = PARTITION_COLUMN) -> dict[str, int]:
    """Row counts of the listed days that hold rows (only counts reach the driver)."""
    days = distinct_days(days)
    if not days:
        return {}
    counts = (
        df.where(F.col(partition_column).isin(days))
        .groupBy(partition_column)
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return {row[0]: int(row[1]) for row in counts}


def copy_partitions(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    days: Iterable[str],
    partition_column: str = PARTITION_COLUMN,
) -> dict[str, int]:
    """Copy the listed days of `source` into `target` in one write and verify per-day counts.

    Days without rows in `source` get no partition.  Raises when a copied
    partition's row count differs from the source's; the days just written
    are emptied first, so no partial copy stays behind.  Returns the copied
    row count per day.
    """
    expected = days_with_rows(source, days, partition_column)
    if not expected:
        return {}
    try:
        overwrite_partitions(spark, source, target, list(expected), partition_column)
        written = days_with_rows(spark.table(target), list(expected), partition_column)
        for day, n in expected.items():
            if written.get(day, 0) != n:
                raise RuntimeError(f"copy of partition {day} into {target} holds {written.get(day, 0)} rows, expected {n}")
    except Exception:
        clear_partitions(spark, target, list(expected), source)
        raise
    return expected
