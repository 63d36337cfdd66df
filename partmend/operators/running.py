"""Running totals over a whole table, or over keys of any size, without gathering them in one task.

Rows are first written in parts that follow the order.  Each part is summed up
on its own, and the few sums of all parts tell every part what came before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partmend.workspace import new_dir, written

PART = "order_part"


def in_parts(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """`df` written in ranges of `order`, with the number of its range in each row."""
    ranges = df.repartitionByRange(*order).withColumn(PART, F.spark_partition_id())
    return written(ranges, new_dir(df.sparkSession, "ordered"))


def running_total(parts: DataFrame, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over all rows up to and including this one.

    `parts` comes from `in_parts` with the same `order`, which must tell rows apart.
    """
    sums = parts.groupBy(PART).agg(F.sum(value).alias("own"))
    # One row per part.
    before = sums.select(PART, (F.sum("own").over(Window.orderBy(PART)) - F.col("own")).alias("before"))
    within = F.sum(value).over(Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return parts.withColumn(name, within).join(before, PART).withColumn(name, F.col(name) + F.col("before")).drop("before")
