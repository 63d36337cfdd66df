"""Index jobs: whole-document replacement, partial merge and retries.

The index lives in a table; each job computes the new state with joins,
writes it to a new location and returns it, so the old state stays intact
for outcome reports and rollback.  Outcome counts are the only values that
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partmend.operators.documents import last_usable_rows, merge_actions
from partmend.operators.upsert import (
    accepted_writes,
    conform_index,
    empty_index,
    outcome_labels,
    refused_rows,
    replay_writes,
    retry_set,
    update_existing,
    upsert_merge,
    upsert_replace,
)
from partmend.schemas import DEFAULT_INDEX
from partmend.sinks.bulk import export_bulk_actions, export_merge_actions
from partmend.sources.invoice_batches import parse_batches
from partmend.workspace import new_dir, written


@dataclass(frozen=True)
class IndexRunReport:
    inserted: int
    updated: int
    failed: int
    state_path: str

    @property
    def indexed(self) -> int:
        return self.inserted + self.updated


def _outcome_counts(index: DataFrame, parsed: DataFrame) -> dict[str, int]:
    rows = outcome_labels(index, parsed).groupBy("outcome").agg(F.sum("n").alias("n")).collect()
    return {r["outcome"]: int(r["n"]) for r in rows}


def _resolve_index(spark: SparkSession, index: DataFrame | str, required: bool) -> DataFrame:
    if isinstance(index, DataFrame):
        return conform_index(index)
    if spark.catalog.tableExists(index):
        return conform_index(spark.table(index))
    if required:
        raise LookupError(f"index table {index} does not exist")
    return empty_index(spark)


def write_index_state(
    state: DataFrame, path: str, table: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Write a new index state to a fresh `path` and return it read back.

    With `buckets` (and a `table` name) the state is saved as a catalog table
    bucketed and sorted by id, so the next merge against it shuffles only the
    batch side of the join instead of the whole index.  Use at least as many
    buckets as ``spark.sql.shuffle.partitions``; with fewer, the planner
    prefers to reshuffle the index.
    """
    spark = state.sparkSession
    if buckets:
        if not table:
            raise ValueError("a bucketed index state needs a table name")
        (
            state.write.mode("errorifexists")
            .bucketBy(int(buckets), "id")
            .sortBy("id")
            .option("path", path)
            .saveAsTable(table)
        )
        return spark.table(table)
    state.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _write_state(state: DataFrame, path: str, table: str | None = None, buckets: int | None = None) -> None:
    write_index_state(state, path, table, buckets)


def _parsed_once(batches: DataFrame) -> DataFrame:
    """The parsed batches as a stored table, since state, export and counts all read them."""
    return written(parse_batches(batches).drop("body", "keys"), new_dir(batches.sparkSession, "parsed-batches"))


def bulk_replace_job(
    spark: SparkSession,
    index: DataFrame | str,
    batches: DataFrame,
    state_path: str,
    export_path: str | None = None,
    index_name: str = DEFAULT_INDEX,
    state_table: str | None = None,
    buckets: int | None = None,
) -> IndexRunReport:
    """Replace whole documents by id; unusable rows are failed; a missing index is empty.

    Writes the new index state to `state_path` and, if given, bulk ``index``
    actions of the winning rows to `export_path`.
    """
    target = _resolve_index(spark, index, required=False)
    parsed = _parsed_once(batches)
    _write_state(upsert_replace(target, parsed), state_path, state_table, buckets)
    if export_path is not None:
        export_bulk_actions(last_usable_rows(parsed), export_path, index_name, "index")
    counts = _outcome_counts(target, parsed)
    return IndexRunReport(counts.get("inserted", 0), counts.get("updated", 0), counts.get("failed", 0), state_path)


def bulk_merge_job(
    spark: SparkSession,
    index: DataFrame | str,
    batches: DataFrame,
    state_path: str,
    state_table: str | None = None,
    buckets: int | None = None,
) -> IndexRunReport:
    """Partial updates of existing ids, inserting the first row of new ids.

    Fails before any write when the index does not exist.
    """
    target = _resolve_index(spark, index, required=True)
    parsed = _parsed_once(batches)
    _write_state(upsert_merge(target, parsed), state_path, state_table, buckets)
    counts = _outcome_counts(target, parsed)
    return IndexRunReport(counts.get("inserted", 0), counts.get("updated", 0), counts.get("failed", 0), state_path)


def merge_actions_export_job(
    spark: SparkSession, index: DataFrame | str, batches: DataFrame, export_path: str, index_name: str = DEFAULT_INDEX
) -> DataFrame:
    """Export the merge of `batches` as bulk actions with only the supplied fields, and return the actions.

    Fails before any write when the index does not exist.
    """
    actions = merge_actions(_resolve_index(spark, index, required=True), parse_batches(batches))
    export_merge_actions(actions, export_path, index_name)
    return actions


@dataclass(frozen=True)
class RetryReport:
    retried: int
    still_failed: int
    state_path: str


def retry_failed_as_update_job(
    spark: SparkSession,
    index: DataFrame | str,
    batches: DataFrame,
    responses: DataFrame,
    state_path: str,
    state_table: str | None = None,
    buckets: int | None = None,
) -> RetryReport:
    """Reapply rows whose whole-document write failed as partial updates of existing ids.

    The retry set comes from the responses (an ``index`` response not ok and
    no ok response for the row).  Ids the index lacks are never inserted;
    they, and unusable rows, are reported as still failed.
    """
    target = _resolve_index(spark, index, required=True)
    retry = written(retry_set(parse_batches(batches), responses).drop("body", "keys"), new_dir(spark, "retried-batches"))
    _write_state(update_existing(target, retry), state_path, state_table, buckets)
    counts = _outcome_counts(target, retry)
    return RetryReport(
        retried=sum(counts.values()),
        still_failed=counts.get("failed", 0) + counts.get("inserted", 0),
        state_path=state_path,
    )


@dataclass(frozen=True)
class ReplaceRetryReport:
    written: int
    retried: int
    failed: int
    state_path: str


def replace_with_retry_job(
    spark: SparkSession, index: DataFrame | str, batches: DataFrame, responses: DataFrame, state_path: str, retry: bool = False
) -> ReplaceRetryReport:
    """Replace whole documents by id; with `retry`, apply refused writes once more as partial updates.

    A write is refused when `responses` has answers to its row and none is ok.
    A retry never inserts.  Rows are counted as written at first, written by
    the retry, or failed, which includes unusable rows.  A missing index is empty.
    """
    target = _resolve_index(spark, index, required=False)
    parsed = _parsed_once(batches)
    refused = written(refused_rows(parsed, responses), new_dir(spark, "refused-batches"))
    accepted = parsed.where("usable").join(refused.select("seq"), "seq", "left_anti")
    state = upsert_replace(target, accepted)
    retried = 0
    if retry:
        state = written(state, new_dir(spark, "replaced-index"))
        retried = refused.join(state.select("id"), "id", "left_semi").count()
        state = update_existing(state, refused)
    _write_state(state, state_path)
    first = accepted.count()
    return ReplaceRetryReport(first, retried, parsed.count() - first - retried, state_path)


@dataclass(frozen=True)
class ReplayReport:
    applied: int
    ignored: int
    state_path: str


def replay_accepted_writes_job(
    spark: SparkSession, index: DataFrame | str, batches: DataFrame, responses: DataFrame, retry_responses: DataFrame, state_path: str
) -> ReplayReport:
    """Rebuild what the index really holds from the writes it accepted, retries included.

    Starts from `index`, an earlier state, and writes the new one to
    `state_path`.  Accepted writes of unknown or unusable rows, and of types
    other than index and update, are ignored and counted.
    """
    target = _resolve_index(spark, index, required=True)
    writes = accepted_writes(parse_batches(batches).drop("body", "keys"), responses, retry_responses)
    writes = written(writes, new_dir(spark, "accepted-writes"))
    _write_state(replay_writes(target, writes), state_path)
    applied = writes.count()
    answered = responses.where("ok").count() + retry_responses.where("ok").count()
    return ReplayReport(applied, answered - applied, state_path)
