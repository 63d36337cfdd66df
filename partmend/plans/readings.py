"""Plans over the live, staged and backup readings tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partmend.jobs import swap
from partmend.operators import anomalies, approximate, cleaning, documents, history, linkage, partitions, profiling, sessions
from partmend.schemas import DEFAULT_DAY, DEFAULT_LIMIT
from partmend.sources.tables import read_table

LIVE, STAGED, BACKUP = "readings", "readings_staged", "readings_backup"
SPOT_CHECK_TS = 1738034262

# Expected-result SQL (DuckDB dialect) stating each report's result over the same tables.
PASSES_SQL = "coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900"

SCAN_PARTITION_SQL = "SELECT * FROM readings WHERE \"partition\" = '20250128'"
SCAN_PARTITION_LIST_SQL = "SELECT * FROM readings WHERE \"partition\" IN ('20250108', '20250109')"
FILTER_COUNTER_CEILING_SQL = f"SELECT * FROM readings WHERE {PASSES_SQL}"
LOOKUP_ROWS_SQL = "SELECT * FROM readings WHERE \"timestamp\" = 1738034262"
DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM readings"
AUDIT_ROW_COUNTS_SQL = (
    "SELECT \"partition\", count(*) AS rows_before, "
    f"count(*) FILTER (WHERE {PASSES_SQL}) AS rows_after FROM readings GROUP BY 1"
)
ALL_COLUMNS_SQL = (
    'acct_session_id, device_id, "session", user_name, acct_status_type, "timestamp", session_time, '
    'input_octets, output_octets, input_counter, output_counter, nas_ip, framed_ip, terminate_cause, "partition"'
)
CLEAN_AND_QUARANTINE_SQL = f"""
SELECT {ALL_COLUMNS_SQL},
       CASE WHEN NOT ({PASSES_SQL}) THEN 'over_limit' WHEN rn = 1 THEN 'ok' ELSE 'duplicate' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY {ALL_COLUMNS_SQL}) AS rn FROM readings)
"""
DUPLICATE_GROUPS_SQL = "SELECT *, count(*) AS copies FROM readings GROUP BY ALL HAVING count(*) > 1"
CONFLICTING_READINGS_SQL = """
SELECT "partition", acct_session_id, acct_status_type, "timestamp", sum(c) AS rows, count(*) AS variants
FROM (SELECT *, count(*) AS c FROM readings GROUP BY ALL)
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""
LATE_READINGS_SQL = """
SELECT *, CAST(date_diff('day', CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE),
                         try_strptime("partition", '%Y%m%d')::DATE) AS INTEGER) AS days_late
FROM readings
WHERE date_diff('day', CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE),
                try_strptime("partition", '%Y%m%d')::DATE) > 0
"""
PARTITION_QUALITY_REPORT_SQL = f"""
SELECT "partition", count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM readings r2 WHERE r2."partition" = r."partition")) AS distinct_rows,
       count(*) FILTER (WHERE input_counter IS NULL) AS null_input,
       count(*) FILTER (WHERE output_counter IS NULL) AS null_output,
       count(*) FILTER (WHERE NOT ({PASSES_SQL})) AS over_limit,
       count(*) FILTER (WHERE input_counter < 0 OR output_counter < 0) AS negative,
       count(*) FILTER (WHERE date_diff('day', CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE),
                                        try_strptime("partition", '%Y%m%d')::DATE) > 0) AS late
FROM readings r GROUP BY 1
"""
STREAM_PARTITION_QUALITY_SQL = f"""
SELECT "partition", count(*) AS rows,
       count(*) FILTER (WHERE input_counter IS NULL) AS null_input,
       count(*) FILTER (WHERE output_counter IS NULL) AS null_output,
       count(*) FILTER (WHERE NOT ({PASSES_SQL})) AS over_limit,
       count(*) FILTER (WHERE input_counter < 0 OR output_counter < 0) AS negative,
       count(*) FILTER (WHERE date_diff('day', CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE),
                                        try_strptime("partition", '%Y%m%d')::DATE) > 0) AS late
FROM readings GROUP BY 1
"""
DEVICE_SKEW_REPORT_SQL = """
SELECT device_id, count(*) AS rows, count(*) / (SELECT count(*) FROM readings) AS share
FROM readings GROUP BY 1
"""
TOP_DEVICES_BY_DROPPED_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dropped DESC, device_id) AS INTEGER) AS rank, device_id, dropped, rows
FROM (SELECT device_id, count(*) FILTER (WHERE NOT ({PASSES_SQL})) AS dropped, count(*) AS rows
      FROM readings WHERE device_id IS NOT NULL GROUP BY 1)
WHERE dropped > 0 ORDER BY dropped DESC, device_id LIMIT 10
"""
SESSION_SUMMARY_SQL = """
SELECT acct_session_id, count(*) AS packets, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       bool_or(acct_status_type = 'Start') AS has_start, bool_or(acct_status_type = 'Stop') AS has_stop,
       max(session_time) FILTER (WHERE acct_status_type = 'Stop') AS duration
FROM (SELECT DISTINCT * FROM readings) GROUP BY 1
"""
DAILY_SESSIONS_BY_REALM_SQL = r"""
SELECT "partition", realm, count(DISTINCT acct_session_id) AS sessions, count(DISTINCT u) AS users
FROM (SELECT "partition", acct_session_id,
             lower(regexp_replace(user_name, '^\s+|\s+$', '', 'g')) AS u,
             CASE WHEN strpos(lower(regexp_replace(user_name, '^\s+|\s+$', '', 'g')), '@') > 0
                  THEN regexp_extract(lower(regexp_replace(user_name, '^\s+|\s+$', '', 'g')), '@([^@]*)$', 1) END AS realm
      FROM readings)
GROUP BY 1, 2
"""
COUNTER_VALUE_HISTOGRAM_SQL = """
SELECT counter, bucket, count(*) AS rows FROM (
  SELECT 'input_counter' AS counter, input_counter AS v FROM readings
  UNION ALL SELECT 'output_counter', output_counter FROM readings)
CROSS JOIN LATERAL (SELECT CASE WHEN v IS NULL THEN 'null' WHEN v < 0 THEN 'negative' WHEN v <= 9 THEN '0_9'
                                WHEN v <= 99 THEN '10_99' WHEN v <= 899 THEN '100_899' ELSE '900_plus' END AS bucket)
GROUP BY 1, 2
"""
STAGED_LIMIT_VIOLATIONS_SQL = f"""
SELECT "partition", count(*) AS rows, count(*) FILTER (WHERE NOT ({PASSES_SQL})) AS failing
FROM readings_staged GROUP BY 1
"""
PARTITION_INVENTORY_SQL = """
SELECT 'readings' AS table_name, "partition", count(*) AS rows FROM readings GROUP BY 2
UNION ALL SELECT 'readings_staged', "partition", count(*) FROM readings_staged GROUP BY 2
UNION ALL SELECT 'readings_backup', "partition", count(*) FROM readings_backup GROUP BY 2
"""
DIFF_LIVE_STAGED_SQL = """
WITH l AS (SELECT *, count(*) AS a FROM readings WHERE "partition" IN (SELECT "partition" FROM readings_staged) GROUP BY ALL),
     s AS (SELECT *, count(*) AS b FROM readings_staged GROUP BY ALL),
     j AS (SELECT coalesce(l."partition", s."partition") AS "partition", coalesce(a, 0) AS a, coalesce(b, 0) AS b
           FROM l FULL OUTER JOIN s ON l.acct_session_id IS NOT DISTINCT FROM s.acct_session_id
             AND l.device_id IS NOT DISTINCT FROM s.device_id AND l."session" IS NOT DISTINCT FROM s."session"
             AND l.user_name IS NOT DISTINCT FROM s.user_name AND l.acct_status_type IS NOT DISTINCT FROM s.acct_status_type
             AND l."timestamp" IS NOT DISTINCT FROM s."timestamp" AND l.session_time IS NOT DISTINCT FROM s.session_time
             AND l.input_octets IS NOT DISTINCT FROM s.input_octets AND l.output_octets IS NOT DISTINCT FROM s.output_octets
             AND l.input_counter IS NOT DISTINCT FROM s.input_counter AND l.output_counter IS NOT DISTINCT FROM s.output_counter
             AND l.nas_ip IS NOT DISTINCT FROM s.nas_ip AND l.framed_ip IS NOT DISTINCT FROM s.framed_ip
             AND l.terminate_cause IS NOT DISTINCT FROM s.terminate_cause AND l."partition" IS NOT DISTINCT FROM s."partition")
SELECT "partition", sum(a) AS rows_live, sum(b) AS rows_staged,
       sum(greatest(a - b, 0)) AS only_live, sum(greatest(b - a, 0)) AS only_staged
FROM j GROUP BY 1
"""
DERIVE_DOCUMENT_ID_SQL = """
SELECT acct_session_id,
       sha256(CAST(to_json([device_id, acct_session_id, CAST(input_counter AS VARCHAR)]) AS VARCHAR)) AS doc_id
FROM readings
"""
HOURLY_DEVICE_COUNTS_SQL = """
SELECT device_id, "timestamp" // 3600 * 3600 AS hour_start, count(*) AS rows FROM readings GROUP BY 1, 2
"""
FIND_BACKUP_CONFLICTS_SQL = (
    "SELECT DISTINCT \"partition\" FROM readings_backup WHERE \"partition\" IN ('20250111', '20250115')"
)

SWAP_HISTORY_SQL = """
SELECT "partition", row_number() OVER w AS step, action, run_id, logged_at, rows_before, rows_after,
       count(*) FILTER (WHERE action = 'swap') OVER w AS swaps, rows_before - lag(rows_after) OVER w AS drift
FROM (SELECT DISTINCT * FROM swap_log WHERE action IN ('swap', 'restore'))
WINDOW w AS (PARTITION BY "partition" ORDER BY logged_at, entry_id)
"""


def swap_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's swaps and restores in order."""
    return history.swap_history(read_table(spark, tables_dir, "swap_log"))


def _live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LIVE)


def scan_partition(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """All columns of one day of the live table."""
    return partitions.scan_partition(_live(spark, tables_dir), day)


def scan_partition_list(
    spark: SparkSession, tables_dir: str, days: Sequence[str] = ("20250108", "20250109")
) -> DataFrame:
    """All columns of the listed days, in one scan."""
    return partitions.scan_partition_list(_live(spark, tables_dir), days)


def filter_counter_ceiling(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Readings whose counters are both below the limit."""
    return cleaning.filter_counter_ceiling(_live(spark, tables_dir), limit)


def lookup_rows(spark: SparkSession, tables_dir: str, ts: int = SPOT_CHECK_TS) -> DataFrame:
    """Readings of one event second, from every partition."""
    return cleaning.rows_at_timestamp(_live(spark, tables_dir), ts)


def inspect_top_rows(spark: SparkSession, tables_dir: str, ts: int = SPOT_CHECK_TS, n: int = 50) -> DataFrame:
    """The first n readings of one event second by session id."""
    return cleaning.inspect_top_rows(_live(spark, tables_dir), F.col("timestamp") == F.lit(ts), n=n)


def dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct reading."""
    return cleaning.dedup_exact(_live(spark, tables_dir))


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per day, device and second: the smallest session id."""
    return cleaning.dedup_by_key(_live(spark, tables_dir))


def audit_row_counts(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Rows per partition before and after the counter limit."""
    return cleaning.audit_row_counts(_live(spark, tables_dir), limit)


def partition_quality_report(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per day: rows, distinct rows, null and over-limit counters, negatives and late arrivals."""
    return profiling.partition_quality_report(_live(spark, tables_dir), limit)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading that occurs more than once, with its number of copies."""
    return profiling.duplicate_groups(_live(spark, tables_dir))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packet groups (day, session, type, second) whose copies disagree in some column."""
    return profiling.conflicting_readings(_live(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings filed in a later day partition than their UTC event day, with days late."""
    return profiling.late_readings(_live(spark, tables_dir))


def device_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per device and each device's share of all readings."""
    return profiling.device_skew_report(_live(spark, tables_dir))


def top_devices_by_dropped_rows(
    spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT, k: int = 10
) -> DataFrame:
    """The devices losing most readings to the counter limit, ranked."""
    return profiling.top_devices_by_dropped_rows(_live(spark, tables_dir), limit, k)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accounting session over all days: packets, time span, start/stop seen, duration."""
    return profiling.session_summary(_live(spark, tables_dir))


def daily_sessions_by_realm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions and normalized logins per day and login realm."""
    return profiling.daily_sessions_by_realm(_live(spark, tables_dir))


def counter_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per overflow counter and value range, to choose and check the limit."""
    return profiling.counter_value_histogram(_live(spark, tables_dir))


def staged_limit_violations(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Staged rows per day that still fail the counter limit, checked before a swap."""
    return profiling.staged_limit_violations(read_table(spark, tables_dir, STAGED), limit)


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions and row counts of the live, staged and backup tables."""
    return profiling.partition_inventory(
        {name: read_table(spark, tables_dir, name) for name in (LIVE, STAGED, BACKUP)}
    )


def diff_live_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged day: rows on each side and rows present on one side only."""
    return profiling.diff_live_staged(_live(spark, tables_dir), read_table(spark, tables_dir, STAGED))


def approx_distinct_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per day (HLL sketch)."""
    return approximate.approx_distinct_sessions(_live(spark, tables_dir))


def approx_counter_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated input-counter quantiles per day (quantile sketch)."""
    return approximate.approx_counter_quantiles(_live(spark, tables_dir))


def approx_top_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices sending the most readings, from a frequent-items sketch."""
    return approximate.approx_top_devices(_live(spark, tables_dir))


def approx_duplicate_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of exact repeated rows per day (HLL over row hashes)."""
    return approximate.approx_duplicate_rate(_live(spark, tables_dir))


def shared_device_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of logins linked through shared devices (connected components)."""
    return linkage.shared_device_users(_live(spark, tables_dir))


def derive_document_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session id and derived document id of every reading."""
    return documents.derive_document_id(_live(spark, tables_dir)).select("acct_session_id", "doc_id")


def find_backup_conflicts(
    spark: SparkSession, tables_dir: str, days: Sequence[str] = ("20250111", "20250115")
) -> DataFrame:
    """Requested days that already have backup rows."""
    return swap.find_backup_conflicts(read_table(spark, tables_dir, BACKUP), days)


def counter_anomaly_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose counters look corrupt against their device's learned level."""
    flagged = anomalies.flag_counter_anomalies(_live(spark, tables_dir))
    return flagged.where(F.col("anomaly")).drop("anomaly")


def subscriber_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and traffic per subscriber from readings whose counters are below the limit."""
    return profiling.subscriber_traffic(cleaning.filter_counter_ceiling(read_table(spark, tables_dir, "readings"), DEFAULT_LIMIT))


SUBSCRIBER_TRAFFIC_SQL = r"""
SELECT "user", count(*) AS sessions, CAST(sum(i) AS DECIMAL(38, 0)) AS input_bytes, CAST(sum(o) AS DECIMAL(38, 0)) AS output_bytes
FROM (SELECT lower(regexp_replace(user_name, '^\s+|\s+$', '', 'g')) AS "user", acct_session_id,
             max(greatest(coalesce(input_counter, 0), 0) * 4294967296 + input_octets) AS i,
             max(greatest(coalesce(output_counter, 0), 0) * 4294967296 + output_octets) AS o
      FROM readings WHERE coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900
      GROUP BY 1, 2)
GROUP BY 1
"""


def peak_sessions_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most sessions that each access server had open at once, and when."""
    return sessions.peak_sessions_by_server(read_table(spark, tables_dir, "readings"))
