"""Exact row counts per day, observed while rows are on their way to a write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from partmend.schemas import PARTITION_COLUMN

# A frequent-items sketch counts exactly while it holds all distinct items, and costs the same per
# row for one day as for thousands.
MAX_DAYS = 20_000


class DayCounts:
    """Counts per partition value of the rows that pass through `watch`, read once the write is done."""

    def __init__(self, partition_column: str = PARTITION_COLUMN, **conditions: Column):
        self._observation = Observation()
        day = F.col(partition_column)
        kept = {"all_rows": F.lit(True), **conditions}
        self._metrics = [F.count(F.lit(1)).alias("total")]
        for name, condition in kept.items():
            counts = F.call_function("approx_top_k", F.when(condition, day), F.lit(MAX_DAYS), F.lit(5 * MAX_DAYS))
            self._metrics.append(counts.alias(name))

    def watch(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._observation, *self._metrics)

    def read(self) -> dict[str, dict[str, int]]:
        """Day counts by condition name, "all_rows" for all; raises when a count is missing."""
        metrics = self._observation.get
        if "total" not in metrics:
            raise RuntimeError("the write reported no row counts")
        counts = {
            name: {item["item"]: int(item["count"]) for item in found or ()}
            for name, found in metrics.items()
            if name != "total"
        }
        if sum(counts["all_rows"].values()) != metrics["total"]:
            raise RuntimeError(f"rows without a day, or more than {MAX_DAYS} days")
        return counts
