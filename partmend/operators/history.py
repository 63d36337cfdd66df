"""The history of corrections of each day, from the log of swap runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partmend.schemas import PARTITION_COLUMN


def swap_history(log: DataFrame) -> DataFrame:
    """Swaps and restores of each day in order, with the change in rows since the day's previous step.

    Log rows with equal entry_id are copies and count once.  `drift` is null at
    a day's first step and where a row count is unknown.
    """
    steps = Window.partitionBy(PARTITION_COLUMN).orderBy("logged_at", "entry_id")
    return (
        log.where(F.col("action").isin("swap", "restore"))
        .dropDuplicates(["entry_id"])
        .select(
            PARTITION_COLUMN,
            F.row_number().over(steps).cast("bigint").alias("step"),
            "action",
            "run_id",
            "logged_at",
            "rows_before",
            "rows_after",
            F.count_if(F.col("action") == "swap").over(steps).alias("swaps"),
            (F.col("rows_before") - F.lag("rows_after").over(steps)).alias("drift"),
        )
    )
