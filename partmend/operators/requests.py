"""Validation of submitted job requests typed by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmend.schemas import DEFAULT_DAY, DEFAULT_LIMIT

# Job names a request may carry, exactly as written.
JOBS = ("repair", "dedup", "swap")

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _is_real_day(token: Column) -> Column:
    return token.rlike("^[0-9]{8}$") & F.try_to_date(token, "yyyyMMdd").isNotNull()


def requested_days(partitions: Column, default_day: str = DEFAULT_DAY) -> Column:
    """Tokens split on white space, ``partition=`` prefix removed, repeats dropped.

    A null or blank value means the single default day.
    """
    trimmed = F.regexp_replace(F.coalesce(partitions, F.lit("")), _EDGE_SPACE, "")
    tokens = F.transform(F.split(trimmed, r"(?U)\s+"), lambda t: F.regexp_replace(t, "^partition=", ""))
    return F.when(trimmed == "", F.array(F.lit(default_day))).otherwise(F.array_distinct(tokens))


def requested_limit(job: Column, limit_text: Column, default_limit: int = DEFAULT_LIMIT) -> Column:
    """The counter limit of a repair request: optional minus and ASCII digits, null means default."""
    text = F.regexp_replace(limit_text, _EDGE_SPACE, "")
    parsed = F.when(text.rlike("^-?[0-9]+$"), text.try_cast("bigint"))
    return F.when(job == "repair", F.when(limit_text.isNull(), F.lit(default_limit).cast("bigint")).otherwise(parsed))


def validate_job_requests(requests: DataFrame) -> DataFrame:
    """Each request with its valid days, parsed limit and a validity flag."""
    days = requested_days(F.col("partitions"))
    limit = requested_limit(F.col("job"), F.col("limit_text"))
    all_days_valid = F.forall(days, _is_real_day)
    valid = (
        F.col("job").isin(*JOBS)
        & all_days_valid
        & ((F.col("job") != "repair") | limit.isNotNull())
    )
    return requests.select(
        "request_id",
        "job",
        F.filter(days, _is_real_day).alias("days"),
        limit.alias("limit"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )
