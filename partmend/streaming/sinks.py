"""Epoch-folder sinks for aggregates and states, and reading their latest values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EPOCH = "epoch"


def epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``<path>/epoch=<id>``.

    A replayed epoch overwrites its own folder, so the sink is idempotent.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{EPOCH}={int(epoch_id)}")

    return write


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """For update-mode outputs: each key's row from the last epoch that emitted it."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(EPOCH).desc())
    return rows.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r", EPOCH)
