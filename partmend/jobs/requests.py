"""Running submitted job requests in order, after validating all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partmend.jobs.dedup import dedup_partitions_job
from partmend.jobs.repair import repair_counters_job
from partmend.jobs.swap import swap_partitions_job
from partmend.operators.requests import validate_job_requests

OUTCOME_SCHEMA = "request_id bigint, job string, outcome string, detail string"


def run_job_requests(
    spark: SparkSession,
    requests: DataFrame,
    live: str,
    staged: str,
    backup: str,
    clone_base: str,
    staged_location: str | None = None,
) -> DataFrame:
    """Validate every request first, then run the valid ones in submission order.

    Requests are a small control table; only their arguments reach the
    driver, and each job runs distributed.  Outcomes: rejected (invalid,
    never started), done (with per-day details) or failed (the error).
    """
    checked = validate_job_requests(requests).join(
        requests.select("request_id", "requested_at"), "request_id"
    )
    plan = checked.orderBy("requested_at", "request_id").collect()
    outcomes = []
    for req in plan:
        rid, job = int(req["request_id"]), req["job"]
        if not req["valid"]:
            outcomes.append((rid, job, "rejected", "invalid job, day or limit"))
            continue
        days = list(req["days"])
        try:
            if job == "repair":
                reports = [
                    repair_counters_job(spark, live, staged, d, int(req["limit"]), staged_location) for d in days
                ]
                detail = "; ".join(f"{r.partition}: {r.rows_before} -> {r.rows_after}" for r in reports)
            elif job == "dedup":
                counts = dedup_partitions_job(spark, live, days, clone_base)
                detail = "; ".join(f"{d}: {n} rows" for d, n in counts.items())
            else:
                statuses = swap_partitions_job(spark, live, staged, backup, days)
                detail = "; ".join(f"{s.partition}: {s.status}" for s in statuses)
            outcomes.append((rid, job, "done", detail))
        except Exception as err:  # report and go on with the next request
            outcomes.append((rid, job, "failed", f"{type(err).__name__}: {err}"))
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA).orderBy(F.col("request_id"))
