"""Keyed writes of any DataFrame batch into a keyed table (one row per key).

These are the schema-free counterparts of the invoice upserts: a batch
column that exists overwrites the target's column, null included; target
columns the batch lacks are kept; columns only the batch has are added.
Rows repeating a key are ordered by `order_by` with ties broken on the
payload, so reruns pick the same row.  Every batch is reduced to one row
per key with a map-side ``max``/``min`` over ``struct(order, payload)``
before it meets the target, so a hot key never multiplies join rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmend.functions.ids import composite_id
from partmend.schemas import DEFAULT_INDEX

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def derive_id(df: DataFrame, spec: str | Sequence[str] | Column, id_column: str = "id") -> DataFrame:
    """Add a string id from one column, several columns (SHA-256 of their JSON array), or an expression."""
    if isinstance(spec, Column):
        return df.withColumn(id_column, spec.cast("string"))
    if isinstance(spec, str):
        return df.withColumn(id_column, F.col(spec).cast("string"))
    return df.withColumn(id_column, composite_id(list(spec)))


def pick_per_key(target: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str], last: bool) -> DataFrame:
    """One row per non-null key: the last (or first) by `order_by`, then by the other columns.

    Ordering columns are written like any other if the target has them; those
    that only number the batch are left out.
    """
    payload = [*order_by, *[c for c in batch.columns if c != key and c not in order_by]]
    packed = F.struct(*[F.col(c) for c in payload])
    agg = F.max(packed) if last else F.min(packed)
    picked = batch.where(F.col(key).isNotNull()).groupBy(key).agg(agg.alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in payload if c not in order_by or c in target.columns])


def upsert_replace(target: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Batch keys become their last row whole (target-only columns null); others are kept."""
    last = pick_per_key(target, batch, key, order_by, last=True)
    kept = target.join(last.select(key), key, "left_anti")
    return kept.unionByName(last, allowMissingColumns=True)


def update_existing(target: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Existing keys take the batch's columns from their last row; no key is inserted."""
    last = pick_per_key(target, batch, key, order_by, last=True)
    payload = [c for c in last.columns if c != key]
    joined = target.alias("t").join(last.withColumn("__hit", F.lit(True)).alias("b"), key, "left")
    matched = F.col("b.__hit").isNotNull()
    cols = [F.col(key)]
    for c in target.columns:
        if c == key:
            continue
        cols.append((F.when(matched, F.col(f"b.`{c}`")).otherwise(F.col(f"t.`{c}`")) if c in payload else F.col(f"t.`{c}`")).alias(c))
    cols += [F.col(f"b.`{c}`").alias(c) for c in payload if c not in target.columns]
    return joined.select(*cols)


def insert_missing(target: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keys the target lacks get their first batch row; existing rows are untouched."""
    first = pick_per_key(target, batch, key, order_by, last=False)
    new = first.join(target.select(key), key, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def upsert_merge(target: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Update existing keys from their last row, then insert the first row of new keys."""
    updated = update_existing(target, batch, key, order_by)
    first = pick_per_key(target, batch, key, order_by, last=False)
    new = first.join(target.select(key), key, "left_anti")
    return updated.unionByName(new, allowMissingColumns=True)


def retry_failed_as_update(
    target: DataFrame, batch: DataFrame, failed_keys: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Reapply the batch rows of failed keys as partial updates; absent keys stay failed."""
    retry = batch.join(failed_keys.select(key).distinct(), key, "left_semi")
    return update_existing(target, retry, key, order_by)


def summarize_outcomes(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows per label: failed (null key), updated (key exists) or inserted."""
    per_key = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    known = target.select(F.col(key).alias("__known")).distinct()
    joined = per_key.join(known, per_key[key] == known["__known"], "left")
    outcome = (
        F.when(F.col(key).isNull(), "failed").when(F.col("__known").isNotNull(), "updated").otherwise("inserted")
    )
    return joined.groupBy(outcome.alias("outcome")).agg(F.sum("n").cast("bigint").alias("n"))


def to_documents(df: DataFrame, index: str = DEFAULT_INDEX, id_col: str = "id") -> DataFrame:
    """Each row as (_index, _id, _source); the source has every column, nulls explicit."""
    source = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), _JSON_OPTIONS)
    return df.select(F.lit(index).alias("_index"), F.col(id_col).cast("string").alias("_id"), source.alias("_source"))


def bulk_lines(df: DataFrame, index: str = DEFAULT_INDEX, op: str = "index", id_col: str = "id",
               doc_type: str | None = None) -> DataFrame:
    """One row per document: its bulk action line and its source (or ``{"doc": ...}``) line."""
    if op not in ("index", "update"):
        raise ValueError(f"unsupported bulk action {op!r}")
    source = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), _JSON_OPTIONS)
    if op == "update":
        source = F.concat(F.lit('{"doc":'), source, F.lit("}"))
    keyed = df.withColumn("__id", F.col(id_col).cast("string"))
    return keyed.select(F.concat_ws("\n", _action(index, op, doc_type), source).alias("value"))


def _action(index: str, op: str, doc_type: str | None) -> Column:
    meta = [F.lit(index).alias("_index")]
    if doc_type is not None:
        meta.append(F.lit(doc_type).alias("_type"))
    meta.append(F.col("__id").alias("_id"))
    return F.to_json(F.struct(F.struct(*meta).alias(op)))
