"""Plans for the jobs that read the given tables and write fresh outputs.

Staging tables, clone folders, exports and new index states are created
under the session's shared checkpoint folder; each plan returns what its
job wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partmend.jobs import cleaning as cleaning_job
from partmend.jobs import dedup, event_days, index, index_parts, repair
from partmend.operators import documents, versions
from partmend.schemas import DEFAULT_DAY, DEFAULT_LIMIT, PARTITION_COLUMN, READINGS_SCHEMA
from partmend.sinks.bulk import export_bulk_actions as export_actions
from partmend.sinks.bulk_requests import REQUEST_BYTES, pack_bulk_requests, write_bulk_requests
from partmend.sources.invoice_batches import parse_batches
from partmend.sources.tables import read_partition_folders, read_table
from partmend.workspace import new_dir, unique_name, written

REASON_SCHEMA = T.StructType(READINGS_SCHEMA.fields + [T.StructField("reason", T.StringType())])

# Expected-result SQL (DuckDB dialect) for the jobs' default runs.
_PASSES_SQL = "coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900"
REPAIR_COUNTERS_JOB_SQL = f"SELECT * FROM readings WHERE \"partition\" = '20250128' AND {_PASSES_SQL}"
REPAIR_ALL_PARTITIONS_JOB_SQL = (
    "SELECT \"partition\", count(*) AS rows_before, "
    f"count(*) FILTER (WHERE {_PASSES_SQL}) AS rows_after FROM readings GROUP BY 1"
)
DEDUP_PARTITIONS_JOB_SQL = "SELECT DISTINCT * FROM readings WHERE \"partition\" IN ('20250108', '20250109')"


def repair_counters_job(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, limit: int | str = DEFAULT_LIMIT
) -> DataFrame:
    """Staging partition `day` after repairing it from the live readings."""
    staged = unique_name("readings_staging")
    repair.repair_counters_job(
        spark, read_table(spark, tables_dir, "readings"), staged, day, limit, new_dir(spark, "staging")
    )
    return spark.table(staged).where(F.col(PARTITION_COLUMN) == F.lit(day))


def repair_all_partitions_job(spark: SparkSession, tables_dir: str, limit: int | str = DEFAULT_LIMIT) -> DataFrame:
    """Audit of repairing every live day into a new staging table."""
    staged = unique_name("readings_staging")
    return repair.repair_all_partitions_job(
        spark, read_table(spark, tables_dir, "readings"), staged, limit, new_dir(spark, "staging")
    )


def dedup_partitions_job(
    spark: SparkSession, tables_dir: str, days: Sequence[str] = ("20250108", "20250109")
) -> DataFrame:
    """Clone folders of the listed days without exact repeats, read back."""
    base = new_dir(spark, "clones")
    dedup.dedup_partitions_job(spark, read_table(spark, tables_dir, "readings"), days, base)
    return read_partition_folders(spark, base)


def dedup_by_key_job(spark: SparkSession, tables_dir: str, days: Sequence[str] | None = None) -> DataFrame:
    """Clone folders of all days with one row per device, session and time, read back."""
    base = new_dir(spark, "clones")
    dedup.dedup_by_key_job(spark, read_table(spark, tables_dir, "readings"), base, days)
    return read_partition_folders(spark, base)


def clean_and_quarantine(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Every reading labelled ok, over_limit or duplicate, written once split by label."""
    out = new_dir(spark, "clean-quarantine")
    cleaning_job.clean_and_quarantine_job(spark, read_table(spark, tables_dir, "readings"), out, limit)
    return spark.read.schema(REASON_SCHEMA).option("basePath", out).parquet(out)


def export_bulk_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk index actions of the winning batch rows, written as NDJSON and read back by line."""
    out = new_dir(spark, "bulk")
    docs = documents.last_usable_rows(parse_batches(read_table(spark, tables_dir, "invoice_batches"), dedup=False))
    export_actions(docs, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def bulk_replace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index state after replacing documents with every batch's winning rows."""
    report = index.bulk_replace_job(
        spark,
        read_table(spark, tables_dir, "invoices"),
        read_table(spark, tables_dir, "invoice_batches"),
        new_dir(spark, "index-state"),
        new_dir(spark, "bulk"),
    )
    return spark.read.parquet(report.state_path)


def bulk_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index state after merging every batch row as a partial update or insert."""
    report = index.bulk_merge_job(
        spark,
        read_table(spark, tables_dir, "invoices"),
        read_table(spark, tables_dir, "invoice_batches"),
        new_dir(spark, "index-state"),
    )
    return spark.read.parquet(report.state_path)


def merge_actions_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk actions, with only the supplied fields, that merge every batch row into the index."""
    return index.merge_actions_export_job(
        spark,
        read_table(spark, tables_dir, "invoices"),
        read_table(spark, tables_dir, "invoice_batches"),
        new_dir(spark, "merge-actions"),
    )


def retry_failed_as_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index state after retrying failed whole-document writes as partial updates."""
    report = index.retry_failed_as_update_job(
        spark,
        read_table(spark, tables_dir, "invoices"),
        read_table(spark, tables_dir, "invoice_batches"),
        read_table(spark, tables_dir, "index_responses"),
        new_dir(spark, "index-state"),
    )
    return spark.read.parquet(report.state_path)


def replace_with_retry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index state after writing all batch rows as whole documents and retrying the refused ones as updates."""
    report = index.replace_with_retry_job(
        spark,
        read_table(spark, tables_dir, "invoices"),
        read_table(spark, tables_dir, "invoice_batches"),
        read_table(spark, tables_dir, "index_responses"),
        new_dir(spark, "index-state"),
        retry=True,
    )
    return spark.read.parquet(report.state_path)


def replay_accepted_writes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index state that follows from every write the index accepted, retries included."""
    report = index.replay_accepted_writes_job(
        spark,
        read_table(spark, tables_dir, "invoices"),
        read_table(spark, tables_dir, "invoice_batches"),
        read_table(spark, tables_dir, "index_responses"),
        read_table(spark, tables_dir, "retry_responses"),
        new_dir(spark, "index-state"),
    )
    return spark.read.parquet(report.state_path)


def merge_batches_in_turn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index, kept in hash parts, after merging the batches one after another."""
    path = new_dir(spark, "index-parts")
    index_parts.create_index(spark, read_table(spark, tables_dir, "invoices"), path)
    index_parts.merge_batches_in_turn_job(spark, path, read_table(spark, tables_dir, "invoice_batches"))
    return index_parts.read_index(spark, index_parts.open_index(spark, path))


def rebuild_event_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings by the day on which they happened, each packet once, read back."""
    out = new_dir(spark, "event-days")
    event_days.rebuild_event_days_job(spark, read_table(spark, tables_dir, "readings"), out, new_dir(spark, "undated-readings"))
    return read_partition_folders(spark, out)


def document_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each invoice document, written to a table and read back."""
    parsed = parse_batches(read_table(spark, tables_dir, "invoice_batches"))
    return written(versions.document_versions(read_table(spark, tables_dir, "invoices"), parsed), new_dir(spark, "document-versions"))


def pack_bulk_requests_job(spark: SparkSession, tables_dir: str, limit: int = REQUEST_BYTES) -> DataFrame:
    """The index actions of all batch rows with the request that carries each; requests are written as NDJSON files."""
    packed = pack_bulk_requests(parse_batches(read_table(spark, tables_dir, "invoice_batches")), limit)
    packed = written(packed, new_dir(spark, "packed-actions"))
    write_bulk_requests(packed, new_dir(spark, "bulk-requests"))
    return packed
