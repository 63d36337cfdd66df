"""Partition repair and keyed upsert jobs on Spark.

The library repairs day-partitioned accounting readings (counter-limit
filtering, exact and keyed deduplication, partition swaps with backup and
restore) and applies keyed write batches to a document index (whole-document
replacement, partial merge, retries and bulk NDJSON export).  Everything is
expressed with the DataFrame and Spark SQL APIs so that Catalyst can prune
partitions, push filters into Parquet and combine aggregates map-side.
"""

from partmend.schemas import READINGS_COLUMNS, READINGS_SCHEMA, INVOICE_SCHEMA

__all__ = ["READINGS_COLUMNS", "READINGS_SCHEMA", "INVOICE_SCHEMA"]
