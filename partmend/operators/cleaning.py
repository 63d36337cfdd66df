"""Counter-limit filtering, spot checks and deduplication of readings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partmend.functions.counters import passes_limit
from partmend.functions.rows import grouping_columns, needs_stand_ins
from partmend.schemas import COUNTER_COLUMNS, DEFAULT_LIMIT, PARTITION_COLUMN


def filter_counter_ceiling(
    df: DataFrame, limit: int = DEFAULT_LIMIT, counters: Iterable[str] = COUNTER_COLUMNS
) -> DataFrame:
    """Keep rows whose counters (null read as 0) are all strictly below `limit`.

    Null counters stay null in the output; negative counters pass; nothing
    is deduplicated.  The predicate is pushed into the Parquet scan.
    """
    return df.where(passes_limit(limit, counters))


def lookup_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows matching a predicate, e.g. one event timestamp before and after cleaning."""
    return df.where(predicate)


def rows_at_timestamp(df: DataFrame, ts: int) -> DataFrame:
    """Readings of one event second (epoch seconds), from every partition."""
    return lookup_rows(df, F.col("timestamp") == F.lit(int(ts)))


def inspect_top_rows(
    df: DataFrame,
    predicate: Column | str,
    order_by: Sequence[str] = ("acct_session_id",),
    n: int = 50,
) -> DataFrame:
    """The first `n` matching rows by ascending `order_by`, nulls first.

    Planned as a per-partition top-n followed by a merge of those candidates
    (TakeOrderedAndProject), so no full sort happens.
    """
    return df.where(predicate).orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def dedup_exact(df: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column (null equals null).

    Aggregates map-side before the shuffle, so a row repeated many times
    costs one copy per task, not one per repeat.  Map and variant columns,
    which Spark cannot group on, are compared through sorted entries / JSON.
    """
    if not needs_stand_ins(df):
        return df.dropDuplicates()
    exprs, added = grouping_columns(df)
    fields = df.schema.fields
    keyed = df.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[e for e, f in zip(exprs, fields) if _is_stand_in(f)],
    )
    keep = [f.name for f in fields if not _is_stand_in(f)]
    return keyed.dropDuplicates(keep + added).drop(*added)


def _is_stand_in(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.MapType, T.VariantType))


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str] = (PARTITION_COLUMN, "device_id", "timestamp"),
    order_by: Sequence[str] = ("acct_session_id",),
) -> DataFrame:
    """One row per key: the first by ascending `order_by`, nulls first.

    Null key values form one group.  Spark plans ``row_number() == 1`` with a
    partial WindowGroupLimit before the shuffle, so a hot key ships at most one
    candidate per task.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(
        *[F.col(c).asc_nulls_first() for c in order_by]
    )
    rn = "__survivor_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def audit_row_counts(
    df: DataFrame,
    limit: int = DEFAULT_LIMIT,
    partition_column: str = PARTITION_COLUMN,
    counters: Iterable[str] = COUNTER_COLUMNS,
) -> DataFrame:
    """Per partition: rows before and after the counter limit."""
    keep = passes_limit(limit, counters)
    return df.groupBy(partition_column).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(keep).alias("rows_after"),
    )


# Copies of one row expanded by a single array; larger groups are cut into
# chunks of this size that are spread over tasks before expanding.
COPY_CHUNK = 65536


def expand_copies(grouped: DataFrame, cols: Sequence[str], copies: str = "__copies", chunk: int = COPY_CHUNK) -> DataFrame:
    """Each distinct row repeated `copies` times, with its copy number ``__copy`` (1-based).

    Groups up to `chunk` copies expand in place.  Bigger groups (a row
    re-sent millions of times) first expand into chunk numbers, which are
    hash-partitioned across tasks, and each chunk then expands to at most
    `chunk` rows, so no task holds a large array or writes a whole hot group.
    """
    keep = [F.col(f"`{c}`") for c in cols]
    n = F.col(copies)
    small = grouped.where(n <= chunk).select(*keep, F.explode(F.sequence(F.lit(1).cast("bigint"), n)).alias("__copy"))
    chunks = grouped.where(n > chunk).select(
        *keep, n, F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint"))).alias("__chunk")
    )
    spread = chunks.repartition(F.xxhash64(F.struct(*keep), F.col("__chunk")))
    big = spread.select(
        *keep,
        F.explode(
            F.sequence(F.col("__chunk") * chunk + 1, F.least((F.col("__chunk") + 1) * chunk, n))
        ).alias("__copy"),
    )
    return small.unionByName(big)


def label_clean_and_quarantine(
    df: DataFrame, limit: int = DEFAULT_LIMIT, counters: Iterable[str] = COUNTER_COLUMNS
) -> DataFrame:
    """Every input row plus `reason`: ok, over_limit or duplicate.

    Rows failing the limit are over_limit (every copy).  Among passing rows
    equal in every column exactly one is ok and the rest are duplicate.  The
    copies are counted with one aggregate over whole rows (combined
    map-side) and expanded back by `expand_copies`, so a row repeated a
    million times never sits in one window partition or one array.
    """
    keep = passes_limit(limit, counters)
    cols = df.columns
    if needs_stand_ins(df):
        raise TypeError("label_clean_and_quarantine needs groupable columns; cast maps and variants first")
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    expanded = expand_copies(grouped, cols)
    reason = (
        F.when(~keep, F.lit("over_limit"))
        .when(F.col("__copy") == 1, F.lit("ok"))
        .otherwise(F.lit("duplicate"))
    )
    return expanded.select(*[F.col(f"`{c}`") for c in cols], reason.alias("reason"))
