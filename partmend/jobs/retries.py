"""Retrying failed index writes in rounds until no retryable failure remains.

Round 1 retries each failed batch row as a partial update of its document.
An update of an id the index lacks fails with a missing-document error,
which is retryable as a whole-document write in the next round.  Rows that
cannot be written (unusable bodies) fail for good.  Each round is computed
against the index state left by the previous one, and that state is
checkpointed so lineage stays short.  Only the count of rows still retryable
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.operators.upsert import conform_index, insert_missing, retry_set, update_existing
from partmend.workspace import checkpointed, shared_root

MAX_ROUNDS = 3


def retry_rounds(index: DataFrame, parsed: DataFrame, responses: DataFrame, max_rounds: int = MAX_ROUNDS):
    """Return (per-row outcomes, final index state).

    Outcomes: batch_id, seq, id, rounds (rounds it took part in), last_op
    (update or index), state (ok, failed, or retryable when rounds ran out).
    """
    spark = index.sparkSession
    shared_root(spark)
    state = checkpointed(conform_index(index))
    pending = retry_set(parsed, responses).select(
        "batch_id", "seq", "id", "usable", *[c for c in parsed.columns if c not in ("batch_id", "seq", "id", "usable")]
    )
    settled = []
    op = "update"
    attempt = pending.withColumn("rounds", F.lit(0))
    for round_no in range(1, max_rounds + 1):
        ids = state.select(F.col("id").alias("known"))
        tried = attempt.withColumn("rounds", F.lit(round_no)).join(ids, F.col("id") == F.col("known"), "left")
        if op == "update":
            ok = F.col("usable") & F.col("known").isNotNull()
            retry_next = F.col("usable") & F.col("known").isNull()
        else:
            ok = F.col("usable")
            retry_next = F.lit(False)
        labelled = checkpointed(
            tried.withColumn("state", F.when(ok, "ok").when(retry_next, "retryable").otherwise("failed"))
            .withColumn("last_op", F.lit(op))
            .drop("known")
        )
        applied = labelled.where(F.col("state") == "ok")
        state = checkpointed(update_existing(state, applied) if op == "update" else insert_missing(state, applied))
        settled.append(labelled.where(F.col("state") != "retryable"))
        attempt = labelled.where(F.col("state") == "retryable").drop("state", "last_op")
        remaining = attempt.count()
        if remaining == 0:
            break
        op = "index"
    final = attempt.withColumn("state", F.lit("retryable")).withColumn("last_op", F.lit(op))
    outcomes = final
    for part in settled:
        outcomes = outcomes.unionByName(part)
    return outcomes.select("batch_id", "seq", "id", "rounds", "last_op", "state"), state
