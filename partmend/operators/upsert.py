"""Keyed writes of parsed batches into a document index held as a table.

The index is a DataFrame with one row per ``id``.  A batch is first reduced
to one row per id with every field's last-set value (``max`` over
``struct(seq, value)``, filtered on the field's presence), which Spark
combines map-side; then a single join with the index applies it.  A hot id
therefore never multiplies rows in a join, and the index side is read once.

Write rules:

* replace: a batch id becomes the document of its last usable row; fields the
  row lacks are lost.
* update: an existing id takes each field from the last row that has it,
  null included; ``usage`` merges field by field unless sent as null; tags
  are replaced whole.  Ids the index lacks are ignored.
* insert: an id the index lacks gets its first usable row; later rows of it
  are ignored.
* merge: update, then insert.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmend.operators.documents import json_value
from partmend.schemas import BODY_FIELDS, INVOICE_SCHEMA, USAGE_FIELDS, USAGE_TYPE

_SCALAR_FIELDS = [f for f in BODY_FIELDS if f != "usage"]
# Document columns an update may change, in report order.
CHANGE_COLUMNS = ["status", "amount_cents", "currency", "due_date", "usage", "tags", "notes"]


def conform_index(df: DataFrame) -> DataFrame:
    """The index columns in schema order; columns it lacks (e.g. notes) read as null."""
    cols = []
    for field in INVOICE_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty_index(spark) -> DataFrame:
    """An index with no documents, for replacing into a missing target."""
    return spark.createDataFrame([], INVOICE_SCHEMA)


def _set(present: Column, value: Column) -> Column:
    """A (seq, value) candidate when the field is present, else null."""
    return F.when(present, F.struct(F.col("seq").alias("seq"), value.alias("v")))


def field_setters(null_means_absent: bool = False) -> dict[str, Column]:
    """What each parsed row sets: a (seq, value) per field that it has, else null.

    The maximum of a column over some rows is the last one that set the field.
    """
    setters = {}
    for f in _SCALAR_FIELDS:
        present = F.col(f).isNotNull() if null_means_absent else F.col(f"has_{f}")
        setters[f"set_{f}"] = _set(present, F.col(f))
    if null_means_absent:
        setters["usage_null_seq"] = F.lit(None).cast("bigint")
        setters["usage_obj_seq"] = F.when(F.col("usage").isNotNull(), F.col("seq"))
    else:
        setters["usage_null_seq"] = F.when(F.col("has_usage") & ~F.col("usage_is_object"), F.col("seq"))
        setters["usage_obj_seq"] = F.when(F.col("usage_is_object"), F.col("seq"))
    for sub in USAGE_FIELDS:
        value = F.col("usage").getField(sub)
        present = value.isNotNull() if null_means_absent else F.col(f"has_usage_{sub}")
        setters[f"set_usage_{sub}"] = _set(present, value)
    return setters


def field_updates(parsed: DataFrame, null_means_absent: bool = False, also: Sequence[Column] = ()) -> DataFrame:
    """One row per id of the usable rows with each field's last-set (seq, value).

    Columns: ``id``, ``set_<field>`` (null when no row sets the field),
    ``usage_null_seq``, ``usage_obj_seq``, ``set_usage_<sub>``, and the
    first and last usable rows as structs ``first`` and ``last``.

    With `null_means_absent`, a field sent as null counts as not sent, so each
    field takes its last non-null value.  `also` are further aggregates.
    """
    packed = F.struct(F.col("seq"), *[F.col(f) for f in BODY_FIELDS])
    return parsed.where(F.col("usable")).groupBy("id").agg(
        *[F.max(setter).alias(name) for name, setter in field_setters(null_means_absent).items()],
        F.min(packed).alias("first"),
        F.max(packed).alias("last"),
        *also,
    )


def _typed_null(name: str) -> Column:
    return F.lit(None).cast(INVOICE_SCHEMA[name].dataType)


def _merged_usage(base_usage: Column, null_means_absent: bool) -> Column:
    null_seq = F.col("u.usage_null_seq")
    obj_seq = F.col("u.usage_obj_seq")
    subs = []
    for sub in USAGE_FIELDS:
        s = F.col(f"u.set_usage_{sub}")
        after_null = s.isNotNull() & (null_seq.isNull() | (s.getField("seq") > null_seq))
        subs.append(
            F.when(after_null, s.getField("v"))
            .when(null_seq.isNotNull(), F.lit(None).cast(USAGE_TYPE[sub].dataType))
            .otherwise(base_usage.getField(sub))
            .alias(sub)
        )
    if null_means_absent:
        touched = F.lit(False)
        for sub in USAGE_FIELDS:
            touched = touched | F.col(f"u.set_usage_{sub}").isNotNull()
        return F.when(touched, F.struct(*subs)).otherwise(base_usage)
    nulled_last = null_seq.isNotNull() & (obj_seq.isNull() | (obj_seq < null_seq))
    touched = null_seq.isNotNull() | obj_seq.isNotNull()
    return (
        F.when(~touched, base_usage)
        .when(nulled_last, F.lit(None).cast(USAGE_TYPE))
        .otherwise(F.struct(*subs))
    )


def _updated_columns(base: dict[str, Column], null_means_absent: bool = False) -> list[Column]:
    """Index columns after applying the joined ``u`` updates to `base` values."""
    out = []
    for field in INVOICE_SCHEMA.fields:
        name = field.name
        if name == "usage":
            col = _merged_usage(base[name], null_means_absent)
        elif name in _SCALAR_FIELDS:
            s = F.col(f"u.set_{name}")
            col = F.when(s.isNotNull(), s.getField("v")).otherwise(base[name])
        else:
            col = base[name]
        out.append(col.cast(field.dataType).alias(name))
    return out


def _row_document(row: str) -> list[Column]:
    """Index columns of a document built from one batch row struct `row`."""
    out = []
    for field in INVOICE_SCHEMA.fields:
        name = field.name
        if name == "id":
            col = F.col("u.id")
        elif name in BODY_FIELDS:
            col = F.col(f"u.{row}").getField(name)
        else:
            col = _typed_null(name)
        out.append(col.cast(field.dataType).alias(name))
    return out


def _index_values(alias: str = "t") -> dict[str, Column]:
    return {f.name: F.col(f"{alias}.{f.name}") for f in INVOICE_SCHEMA.fields}


def _joined(index: DataFrame, updates: DataFrame, how: str) -> DataFrame:
    return conform_index(index).alias("t").join(updates.alias("u"), F.col("t.id") == F.col("u.id"), how)


def update_existing(index: DataFrame, parsed: DataFrame) -> DataFrame:
    """Existing ids take every field set by the batch; no id is inserted."""
    joined = _joined(index, field_updates(parsed), "left")
    return joined.select(*_updated_columns(_index_values()))


def insert_missing(index: DataFrame, parsed: DataFrame) -> DataFrame:
    """Ids the index lacks get their first usable row; existing documents are untouched."""
    joined = _joined(index, field_updates(parsed), "full_outer")
    matched = F.col("t.id").isNotNull()
    cols = [
        F.when(matched, t).otherwise(d).alias(f.name)
        for f, t, d in zip(INVOICE_SCHEMA.fields, _index_values().values(), _row_document("first"))
    ]
    return joined.select(*cols)


def upsert_replace(index: DataFrame, parsed: DataFrame) -> DataFrame:
    """Batch ids become the document of their last usable row; other ids keep theirs."""
    joined = _joined(index, field_updates(parsed), "full_outer")
    replaced = F.col("u.id").isNotNull()
    cols = [
        F.when(replaced, d).otherwise(t).alias(f.name)
        for f, t, d in zip(INVOICE_SCHEMA.fields, _index_values().values(), _row_document("last"))
    ]
    return joined.select(*cols)


def upsert_merge(index: DataFrame, parsed: DataFrame) -> DataFrame:
    """Update existing ids field by field, insert the first row of new ids."""
    joined = _joined(index, field_updates(parsed), "full_outer")
    matched = F.col("t.id").isNotNull()
    updated = _updated_columns(_index_values())
    inserted = _row_document("first")
    cols = [F.when(matched, a).otherwise(b).alias(f.name) for f, a, b in zip(INVOICE_SCHEMA.fields, updated, inserted)]
    return joined.select(*cols)


def upsert_merge_every_row(index: DataFrame, parsed: DataFrame, null_means_absent: bool = False) -> DataFrame:
    """Apply every usable row in seq order: a new id's first row inserts, later rows update.

    This is the result of applying rows one at a time, so it does not depend
    on how the rows were grouped into batches.  With `null_means_absent`,
    each field takes its last non-null value instead.
    """
    return apply_every_row(index, field_updates(parsed, null_means_absent), null_means_absent)


def apply_every_row(index: DataFrame, updates: DataFrame | None, null_means_absent: bool = False) -> DataFrame:
    """Apply precomputed per-id `updates` to the index; new ids start from an empty document."""
    if updates is None:
        return conform_index(index)
    joined = _joined(index, updates, "full_outer")
    matched = F.col("t.id").isNotNull()
    base = {name: F.when(matched, c) for name, c in _index_values().items()}
    base["id"] = F.coalesce(F.col("t.id"), F.col("u.id"))
    return joined.select(*_updated_columns(base, null_means_absent))


def apply_updates(index: DataFrame, updates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The document that each row of `updates` makes of the stored one, or of an empty one; columns `keep` stay."""
    base = _index_values() | {"id": F.col("u.id")}
    return _joined(index, updates, "right").select(*_updated_columns(base), *[F.col(f"u.{name}") for name in keep])


def accepted_writes(parsed: DataFrame, *responses: DataFrame) -> DataFrame:
    """The usable batch rows that an index accepted, once per accepted write: parsed columns and op_type.

    `seq` becomes the write's place in time: by responded_at, then the order of
    `responses`, then response_id.
    """
    answers = [
        r.where("ok AND op_type IN ('index', 'update')").select("seq", "op_type", F.struct("responded_at", F.lit(k).alias("source"), "response_id").alias("at"))
        for k, r in enumerate(responses)
    ]
    return parsed.where("usable").join(reduce(DataFrame.unionAll, answers), "seq").drop("seq").withColumnRenamed("at", "seq")


def replay_writes(index: DataFrame, writes: DataFrame) -> DataFrame:
    """The index after `writes` (see `accepted_writes`), applied in the order of seq.

    A write of type index replaces the document, one of type update sets the
    fields it has; both create a document the index lacks.  To replace is to set
    every field, absent ones to null, so the last setter of each field decides
    here too.  That is a maximum per id, which Spark combines in any grouping,
    and no id's writes are ever sorted or gathered.
    """
    whole = F.col("op_type") == "index"
    is_object = F.coalesce("usage_is_object", F.lit(False))
    has = {f"has_{name}": whole | F.col(f"has_{name}") for name in BODY_FIELDS}
    has |= {f"has_usage_{sub}": is_object & (whole | F.col(f"has_usage_{sub}")) for sub in USAGE_FIELDS}
    updates = field_updates(writes.withColumns(has | {"usage_is_object": is_object}), also=[F.bool_or(whole).alias("replaced")])
    joined = _joined(index, updates, "full_outer")
    stays = F.col("t.id").isNotNull() & ~F.coalesce("u.replaced", F.lit(False))
    base = {name: F.when(stays, value) for name, value in _index_values().items()}
    base["id"] = F.coalesce("t.id", "u.id")
    return joined.select(*_updated_columns(base))


def merge_null_as_absent(index: DataFrame, parsed: DataFrame) -> DataFrame:
    """Merge where a field sent as null counts as absent: last non-null value wins."""
    return upsert_merge_every_row(index, parsed, null_means_absent=True)


def outcome_labels(index: DataFrame, parsed: DataFrame) -> DataFrame:
    """Rows per id and label: failed (unusable), updated (id exists), inserted."""
    per_id = parsed.groupBy("id", "usable").agg(F.count(F.lit(1)).alias("n"))
    ids = index.select(F.col("id").alias("known_id"))
    joined = per_id.join(ids, per_id["id"] == ids["known_id"], "left")
    outcome = (
        F.when(~F.col("usable"), F.lit("failed"))
        .when(F.col("known_id").isNotNull(), F.lit("updated"))
        .otherwise(F.lit("inserted"))
    )
    return joined.select("id", outcome.alias("outcome"), "n")


def summarize_outcomes(index: DataFrame, parsed: DataFrame) -> DataFrame:
    """Rows per outcome label; every repeat of an id counts."""
    return (
        outcome_labels(index, parsed)
        .groupBy("outcome")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def outcome_by_batch(index: DataFrame, parsed: DataFrame) -> DataFrame:
    """Inserted, updated and failed rows per batch when batches apply in batch_id order.

    A row updates when its id is in the index or in a usable row of an
    earlier batch; every row of the batch that first brings a new id inserts.
    """
    per_id_batch = parsed.groupBy("batch_id", "id", "usable").agg(F.count(F.lit(1)).alias("n"))
    usable = per_id_batch.where(F.col("usable"))
    first_batch = usable.groupBy("id").agg(F.min("batch_id").alias("first_batch"))
    ids = index.select(F.col("id").alias("known_id"))
    labelled = (
        usable.join(first_batch, "id")
        .join(ids, F.col("id") == F.col("known_id"), "left")
        .select(
            "batch_id",
            F.when(F.col("known_id").isNull() & (F.col("batch_id") == F.col("first_batch")), F.col("n"))
            .otherwise(F.lit(0))
            .alias("ins"),
            F.when(F.col("known_id").isNotNull() | (F.col("batch_id") > F.col("first_batch")), F.col("n"))
            .otherwise(F.lit(0))
            .alias("upd"),
            F.lit(0).cast("bigint").alias("bad"),
        )
    )
    failed = per_id_batch.where(~F.col("usable")).select(
        "batch_id", F.lit(0).cast("bigint").alias("ins"), F.lit(0).cast("bigint").alias("upd"), F.col("n").alias("bad")
    )
    return (
        labelled.unionByName(failed)
        .groupBy("batch_id")
        .agg(
            F.sum("ins").cast("bigint").alias("inserted"),
            F.sum("upd").cast("bigint").alias("updated"),
            F.sum("bad").cast("bigint").alias("failed"),
        )
    )


def audit_document_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per id and changed column: inserted/updated with old and new values as JSON text."""
    old = conform_index(before).alias("o")
    new = conform_index(after).alias("n")
    joined = old.join(new, F.col("o.id") == F.col("n.id"), "full_outer")
    existed = F.col("o.id").isNotNull()
    entries = []
    for name in CHANGE_COLUMNS:
        o = F.when(existed, F.col(f"o.{name}")) if name != "notes" else _typed_null(name)
        n = F.col(f"n.{name}")
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                (~o.eqNullSafe(n)).alias("changed"),
                json_value(o).alias("old_value"),
                json_value(n).alias("new_value"),
            )
        )
    return (
        joined.select(
            F.coalesce(F.col("n.id"), F.col("o.id")).alias("id"),
            F.when(existed, F.lit("updated")).otherwise(F.lit("inserted")).alias("change"),
            F.explode(F.array(*entries)).alias("e"),
        )
        .where(F.col("e.changed"))
        .select("id", F.col("e.column_name").alias("column_name"), "change", "e.old_value", "e.new_value")
    )


def refused_rows(parsed: DataFrame, responses: DataFrame) -> DataFrame:
    """Usable batch rows that have responses, none of them ok."""
    refused = responses.groupBy("seq").agg(F.bool_or("ok").alias("any_ok")).where("NOT any_ok").select("seq")
    return parsed.where("usable").join(refused, "seq", "left_semi")


def retry_set(parsed: DataFrame, responses: DataFrame) -> DataFrame:
    """Batch rows whose whole-document write failed and never succeeded."""
    per_seq = responses.groupBy("seq").agg(
        F.bool_or((F.col("op_type") == "index") & ~F.col("ok")).alias("index_failed"),
        F.bool_or(F.col("ok")).alias("any_ok"),
    )
    failed = per_seq.where(F.col("index_failed") & ~F.col("any_ok")).select("seq")
    return parsed.join(failed, "seq", "left_semi")


__all__ = [
    "conform_index",
    "empty_index",
    "field_updates",
    "update_existing",
    "insert_missing",
    "upsert_replace",
    "upsert_merge",
    "upsert_merge_every_row",
    "apply_every_row",
    "accepted_writes",
    "replay_writes",
    "merge_null_as_absent",
    "outcome_labels",
    "summarize_outcomes",
    "outcome_by_batch",
    "audit_document_changes",
    "refused_rows",
    "retry_set",
]
