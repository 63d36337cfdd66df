"""Reports over the per-item responses the index returned for batch rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def response_error_summary(responses: DataFrame) -> DataFrame:
    """Responses and distinct document ids per (op_type, status, error_type)."""
    return responses.groupBy("op_type", "status", "error_type").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("doc_id").alias("doc_ids"),
    )


def reconcile_responses(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Write state of each batch row: ok, failed (answered, never ok) or pending.

    Responses are reduced to one row per seq before the join, so rows with
    many responses do not multiply.
    """
    rows = batches.select("batch_id", "seq").dropDuplicates(["seq"])
    per_seq = responses.groupBy("seq").agg(F.bool_or(F.col("ok")).alias("any_ok"))
    joined = rows.join(per_seq, "seq", "left")
    state = (
        F.when(F.col("any_ok"), F.lit("ok"))
        .when(F.col("any_ok").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    return joined.select("batch_id", "seq", state.alias("state"))
