"""Data-quality profiles of readings: repeats, conflicts, lateness and skew.

Most reports start from one aggregate over whole rows (``groupBy(all
columns).count()``), which collapses repeated packets map-side, and then
aggregate those distinct rows with their multiplicities.  A row repeated a
million times therefore costs one record per task after the first stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partmend.functions.counters import passes_limit
from partmend.functions.days import days_late
from partmend.functions.rows import grouping_columns
from partmend.schemas import COUNTER_COLUMNS, DEFAULT_LIMIT, PARTITION_COLUMN

COPIES = "copies"


def row_multiplicities(df: DataFrame) -> DataFrame:
    """Each distinct row once, with `copies`, its number of occurrences."""
    exprs, added = grouping_columns(df)
    if added:
        raise TypeError("row_multiplicities needs groupable columns; cast maps and variants first")
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies."""
    return row_multiplicities(df).where(F.col(COPIES) > 1)


def partition_quality_report(
    df: DataFrame, limit: int = DEFAULT_LIMIT, partition_column: str = PARTITION_COLUMN
) -> DataFrame:
    """Per partition: rows, distinct rows, null and over-limit counters, negatives, late rows."""
    counted = row_multiplicities(df)
    n = F.col(COPIES)

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    late = days_late(F.col("timestamp"), F.col(partition_column)) > 0
    return counted.groupBy(partition_column).agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(F.col("input_counter").isNull()).alias("null_input"),
        weighted(F.col("output_counter").isNull()).alias("null_output"),
        weighted(~passes_limit(limit)).alias("over_limit"),
        weighted((F.col("input_counter") < 0) | (F.col("output_counter") < 0)).alias("negative"),
        weighted(F.coalesce(late, F.lit(False))).alias("late"),
    )


def conflicting_readings(df: DataFrame) -> DataFrame:
    """Packet groups (day, session, type, time) holding more than one distinct row."""
    keys = [PARTITION_COLUMN, "acct_session_id", "acct_status_type", "timestamp"]
    return (
        row_multiplicities(df)
        .groupBy(*keys)
        .agg(F.sum(COPIES).cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )


def late_readings(df: DataFrame, partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """Rows whose event day (UTC) precedes their partition day, with `days_late`."""
    lag = days_late(F.col("timestamp"), F.col(partition_column))
    return df.withColumn("days_late", lag.cast("int")).where(F.col("days_late") > 0)


def device_skew_report(df: DataFrame) -> DataFrame:
    """Rows per device (null as its own group) and share of all rows.

    The total is a scalar subquery over the per-device counts, so Spark
    reuses their shuffle instead of scanning the table again, and no window
    over all devices puts them in one task.
    """
    per_device = df.groupBy("device_id").agg(F.count(F.lit(1)).alias("rows"))
    total = per_device.select(F.sum("rows")).scalar()
    return per_device.select("device_id", "rows", (F.col("rows") / total).cast("double").alias("share"))


def top_devices_by_dropped_rows(df: DataFrame, limit: int = DEFAULT_LIMIT, k: int = 10) -> DataFrame:
    """The `k` devices with most rows failing the limit (dropped > 0), ranked 1..k."""
    ranked = (
        df.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count_if(~passes_limit(limit)).alias("dropped"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("dropped") > 0)
        .orderBy(F.col("dropped").desc(), F.col("device_id").asc())
        .limit(k)
    )
    # The window runs over at most k rows that are already in one partition.
    w = Window.orderBy(F.col("dropped").desc(), F.col("device_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "device_id", "dropped", "rows"
    )


def session_summary(df: DataFrame) -> DataFrame:
    """Per accounting session over all days, counting exact repeats once."""
    distinct = df.dropDuplicates()
    status = F.col("acct_status_type")
    return distinct.groupBy("acct_session_id").agg(
        F.count(F.lit(1)).alias("packets"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.bool_or(status == "Start").alias("has_start"),
        F.bool_or(status == "Stop").alias("has_stop"),
        F.max(F.when(status == "Stop", F.col("session_time"))).alias("duration"),
    )


def normalized_user(user_name_col: str = "user_name"):
    """Login with surrounding white space removed and lower-cased."""
    trimmed = F.regexp_replace(F.col(user_name_col), r"(?U)^\s+|\s+$", "")
    return F.lower(trimmed)


def realm_of(user):
    """Text after the last @ of a login, or null without one."""
    return F.when(user.contains("@"), F.substring_index(user, "@", -1))


def daily_sessions_by_realm(df: DataFrame) -> DataFrame:
    """Distinct sessions and normalized users per day and login realm."""
    user = normalized_user()
    return (
        df.select(PARTITION_COLUMN, "acct_session_id", user.alias("user"))
        .withColumn("realm", realm_of(F.col("user")))
        .groupBy(PARTITION_COLUMN, "realm")
        .agg(
            F.count_distinct("acct_session_id").alias("sessions"),
            F.count_distinct("user").alias("users"),
        )
    )


# Histogram buckets of an overflow counter, in order: name and test.
def _buckets(c):
    return [
        ("null", c.isNull()),
        ("negative", c < 0),
        ("0_9", (c >= 0) & (c <= 9)),
        ("10_99", (c >= 10) & (c <= 99)),
        ("100_899", (c >= 100) & (c <= 899)),
        ("900_plus", c >= 900),
    ]


def counter_value_histogram(df: DataFrame, counters: Iterable[str] = COUNTER_COLUMNS) -> DataFrame:
    """Rows per counter and value range, from one global aggregate.

    Every task reduces its rows to one row of bucket counts, so the shuffle
    carries one record per task whatever the table size.
    """
    aggs, labels = [], []
    for name in counters:
        for bucket, cond in _buckets(F.col(name)):
            alias = f"{name}__{bucket}"
            aggs.append(F.count_if(cond).alias(alias))
            labels.append((name, bucket, alias))
    totals = df.agg(*aggs)
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("counter"), F.lit(b).alias("bucket"), F.col(a).alias("rows"))
                    for n, b, a in labels
                ]
            )
        ).alias("h")
    ).select("h.*")
    return stacked.where(F.col("rows") > 0)


def staged_limit_violations(df: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per staged partition: rows and rows still failing the limit."""
    return df.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~passes_limit(limit)).alias("failing"),
    )


def partition_row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows per partition of one table, labelled with the table's name."""
    return df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), PARTITION_COLUMN, "rows"
    )


def partition_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Partitions and row counts of several tables; counts read only the day column."""
    frames = [partition_row_counts(df.select(PARTITION_COLUMN), name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def diff_live_staged(live: DataFrame, staged: DataFrame) -> DataFrame:
    """Per staged partition: rows on each side and rows present only on one side.

    Whole rows are compared with multiplicity.  Both sides are tagged and
    unioned, then one aggregate over whole rows counts each row's copies per
    side (map-side combined), so no join on fifteen nullable columns is
    needed and repeated rows never multiply.  The names of the staged days are
    looked up first, so the live table is read for these days only.
    """
    cols = staged.columns
    staged_days = [row[0] for row in staged.select(PARTITION_COLUMN).distinct().collect() if row[0] is not None]
    live_days = live.select(*cols).where(F.col(PARTITION_COLUMN).isin(staged_days))
    tagged = live_days.select(*cols, F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        staged.select(*cols, F.lit(0).alias("a"), F.lit(1).alias("b"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    return per_row.groupBy(PARTITION_COLUMN).agg(
        F.sum("a").cast("bigint").alias("rows_live"),
        F.sum("b").cast("bigint").alias("rows_staged"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).cast("bigint").alias("only_live"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).cast("bigint").alias("only_staged"),
    )


def subscriber_traffic(df: DataFrame) -> DataFrame:
    """Sessions and traffic of each subscriber (normalized login), as a basis for billing.

    Byte counters grow during a session, so its traffic is the largest value
    among its rows; overflow counters count as multiples of 2**32, null and
    negative ones as 0.  Null octets give no value.
    """
    def total(way: str):
        overflow = F.greatest(F.coalesce(F.col(f"{way}_counter"), F.lit(0)), F.lit(0)).cast("decimal(20,0)")
        return F.max(overflow * F.lit(2**32).cast("decimal(10,0)") + F.col(f"{way}_octets"))

    sessions = df.groupBy(normalized_user().alias("user"), "acct_session_id").agg(
        total("input").alias("input"), total("output").alias("output")
    )
    return sessions.groupBy("user").agg(
        F.count("acct_session_id").alias("sessions"),
        *[F.sum(way).cast("decimal(38,0)").alias(f"{way}_bytes") for way in ("input", "output")],
    )
