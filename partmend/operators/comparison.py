"""Which days hold the same rows in two tables, each as often, in any order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.functions.rows import grouping_columns
from partmend.operators.partitions import distinct_days
from partmend.schemas import PARTITION_COLUMN


def day_fingerprints(rows: DataFrame) -> DataFrame:
    """Per day: its number of rows and a sum of their hashes, which does not depend on their order.

    Days with different fingerprints differ.  Equal ones nearly always mean
    equal rows, but prove nothing.
    """
    columns, _ = grouping_columns(rows)
    # A null leaves the hash as it is, wherever it stands, so the places of nulls are hashed too.
    nulls = F.concat(*[F.when(F.col(f"`{name}`").isNull(), "1").otherwise("0") for name in rows.columns])
    return rows.groupBy(PARTITION_COLUMN).agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64(*columns, nulls).cast("decimal(20,0)")).alias("hashes")
    )


def equal_days(left: DataFrame, right: DataFrame, days: Iterable[str]) -> set[str]:
    """The listed days with rows in `left` for which `right` holds exactly the same rows.

    Fingerprints rule out most unequal days in one cheap pass.  The others are
    compared row by row: copies count up on one side and down on the other,
    combined before the shuffle, so a row repeated many times costs no more.
    """
    wanted = F.col(PARTITION_COLUMN).isin(distinct_days(days))
    left, right = left.where(wanted), right.select(*left.columns).where(wanted)
    alike = [row[0] for row in day_fingerprints(left).join(day_fingerprints(right), [PARTITION_COLUMN, "rows", "hashes"]).collect()]
    if not alike:
        return set()
    signed = left.withColumn("__copies", F.lit(1)).unionAll(right.withColumn("__copies", F.lit(-1)))
    columns, _ = grouping_columns(left)
    unequal = (
        signed.where(F.col(PARTITION_COLUMN).isin(alike))
        .groupBy(*columns)
        .agg(F.sum("__copies").alias("__left_over"))
        .where("__left_over <> 0")
        .select(PARTITION_COLUMN)
        .distinct()
    )
    return set(alike) - {row[0] for row in unequal.collect()}
