"""Learning each device's normal counter level and flagging corrupt-looking readings.

Overflow counters grow slowly within a session, so a device's values cluster
at a low level.  Corruption shows up as garbage sentinels (all bits set in
16, 31 or 32 bits) or values far above the device's own usual range.
Negative values (a device reporting -1 for "unknown") are not treated as
corrupt, matching the counter limit, which has no lower bound.

The level is a median per device and counter, from a mergeable quantile sketch
(no device's rows are gathered in one place); a median ignores up to half of a
device's values being corrupt.  Every device also borrows from the level that
devices usually have, as if it had sent ``BORROWED`` more readings of it.  That
hardly moves a device with many readings and steadies one with few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmend.schemas import COUNTER_COLUMNS
from partmend.workspace import bounded, new_dir, written

# Values that counters take when a field is unset or overflowed garbage:
# 2**16 - 1, 2**31 - 1 and 2**32 - 1.
SENTINELS = (65535, 2147483647, 4294967295)
BORROWED = 5
# A value is abnormal from FACTOR times the device's level plus MARGIN on.
FACTOR, MARGIN = 8, 64


def _plausible(c: Column) -> Column:
    return c.isNotNull() & (c >= 0) & ~c.isin(*SENTINELS)


def threshold(median: Column, rows: Column, usual: int) -> Column:
    """First value considered abnormal for a device with `rows` readings around `median`.

    Device level and usual level are averaged as logarithms, so that a few huge
    values cannot pass for a small device's normal level.
    """
    own = F.coalesce(F.log1p(median.cast("double")) * rows, F.lit(0.0))
    level = F.expm1((own + F.log1p(F.lit(float(usual))) * BORROWED) / (F.coalesce(rows, F.lit(0)) + BORROWED))
    return (level * FACTOR + MARGIN).cast("bigint")


def counter_profile(readings: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Thresholds of every device, and those for readings without a device, by counter.

    The frame has each device's median and number of plausible values and its
    abnormal-value threshold, per counter.
    """
    aggs = []
    for name in COUNTER_COLUMNS:
        plausible = F.when(_plausible(F.col(name)), F.col(name))
        aggs.append(F.percentile_approx(plausible, 0.5, 1000).alias(f"{name}_median"))
        aggs.append(F.count(plausible).alias(f"{name}_n"))
    medians = readings.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(*aggs)
    medians = written(medians, new_dir(readings.sparkSession, "device-medians"))
    common = medians.agg(*[F.percentile_approx(f"{name}_median", 0.5, 1000).alias(name) for name in COUNTER_COLUMNS])
    usual = {name: level or 0 for name, level in common.first().asDict().items()}
    profile = medians.select(
        "*",
        *[threshold(F.col(f"{n}_median"), F.col(f"{n}_n"), usual[n]).alias(f"{n}_threshold") for n in COUNTER_COLUMNS],
    )
    return profile, {name: level * FACTOR + MARGIN for name, level in usual.items()}


def flag_counter_anomalies(readings: DataFrame) -> DataFrame:
    """Every reading with its device thresholds, `reasons` and `anomaly`.

    Reasons per counter: ``<counter>:sentinel`` and
    ``<counter>:above_device_level``.  Readings without a device are held
    against the usual level.  The levels are learned when this is called.
    Those of many devices are joined by hashing them, as to sort the readings
    would take far more memory.
    """
    profile, usual = counter_profile(readings)
    thresholds = profile.select("device_id", *[f"{name}_threshold" for name in usual])
    joined = readings.join(bounded(thresholds, profile.count(), "shuffle_hash"), "device_id", "left").select(
        *readings.columns,
        *[F.coalesce(f"{n}_threshold", F.lit(top).cast("bigint")).alias(f"{n}_threshold") for n, top in usual.items()],
    )
    reasons = []
    for name in COUNTER_COLUMNS:
        c, top = F.col(name), F.col(f"{name}_threshold")
        reasons += [
            F.when(c.isin(*SENTINELS), F.lit(f"{name}:sentinel")),
            F.when(_plausible(c) & (c >= top), F.lit(f"{name}:above_device_level")),
        ]
    flagged = joined.withColumn("reasons", F.array_compact(F.array(*reasons)))
    return flagged.withColumn("anomaly", F.size("reasons") > 0)
