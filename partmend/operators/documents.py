"""Document ids, JSON sources and bulk index actions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmend.functions.ids import composite_id
from partmend.schemas import BODY_FIELDS, DEFAULT_INDEX, SOURCE_FIELDS, USAGE_FIELDS

_JSON_OPTIONS = {"ignoreNullFields": "false"}

READING_ID_COLUMNS = ("device_id", "acct_session_id", "input_counter")


def derive_document_id(
    df: DataFrame,
    columns: Sequence[str] = READING_ID_COLUMNS,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a document id: SHA-256 hex of the JSON array text of `columns`."""
    return df.withColumn(id_column, composite_id(columns))


def json_value(col: Column) -> Column:
    """JSON text of any value: strings quoted, null as ``null``, dates yyyy-MM-dd."""
    wrapped = F.to_json(F.array(col), _JSON_OPTIONS)
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - F.lit(2))


def source_json(prefix: str = "") -> Column:
    """The document's JSON source: every source key, absent values as explicit nulls."""
    fields = []
    for name in SOURCE_FIELDS:
        c = F.col(f"{prefix}{name}")
        if name == "due_date":
            c = F.date_format(c, "yyyy-MM-dd")
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def last_usable_rows(parsed: DataFrame) -> DataFrame:
    """Per id, the fields of its last usable row by seq (one row per id).

    A max over ``struct(seq, fields)`` is combined map-side, so the most
    frequent id costs one candidate per task.
    """
    packed = F.struct(F.col("seq"), *[F.col(f) for f in BODY_FIELDS])
    return (
        parsed.where(F.col("usable"))
        .groupBy("id")
        .agg(F.max(packed).alias("r"))
        .select("id", *[F.col(f"r.{f}").alias(f) for f in BODY_FIELDS])
    )


def to_documents(parsed: DataFrame, index: str = DEFAULT_INDEX) -> DataFrame:
    """One index document per id from its last usable row: _index, _id, _source."""
    last = last_usable_rows(parsed)
    return last.select(
        F.lit(index).alias("_index"), F.col("id").alias("_id"), source_json().alias("_source")
    )


def action_json(index: str, op: str = "index", doc_type: str | None = None) -> Column:
    """The action line of a bulk request for the row's ``id``."""
    meta = [F.lit(index).alias("_index")]
    if doc_type is not None:
        meta.append(F.lit(doc_type).alias("_type"))
    meta.append(F.col("id").alias("_id"))
    return F.to_json(F.struct(F.struct(*meta).alias(op)))


def bulk_action_pairs(
    docs: DataFrame, index: str = DEFAULT_INDEX, op: str = "index", doc_type: str | None = None
) -> DataFrame:
    """One row per document: its action line and source line joined by a newline.

    Keeping both lines in one row means any file split keeps each pair
    together and in order.  The source is the whole document, so `op` is
    ``index`` or ``create``; `merge_actions` makes partial updates.
    """
    if op not in ("index", "create"):
        raise ValueError(f"unsupported bulk action {op!r} for whole documents")
    return docs.select(F.concat_ws("\n", action_json(index, op, doc_type), source_json()).alias("value"))


def _json_object(members: list[tuple[str, Column, Column]]) -> Column:
    """JSON object of those (key, present, JSON text) members that are present."""
    pairs = [F.when(present, F.concat(F.lit(f'"{key}":'), value)) for key, present, value in members]
    return F.concat(F.lit("{"), F.array_join(F.array(*pairs), ","), F.lit("}"))


def supplied_fields() -> Column:
    """JSON object of exactly the fields that a parsed row's body had, those given as null included."""
    usage = _json_object([(s, F.col(f"has_usage_{s}"), json_value(F.col("usage").getField(s))) for s in USAGE_FIELDS])
    members = [("id", F.lit(True), json_value(F.col("id")))]
    for name in BODY_FIELDS:
        value = F.when(F.col("usage_is_object"), usage).otherwise("null") if name == "usage" else json_value(F.col(name))
        members.append((name, F.col(f"has_{name}"), value))
    return _json_object(members)


def merge_actions(index: DataFrame, parsed: DataFrame) -> DataFrame:
    """The bulk actions that merge parsed rows into `index`: seq, op, id, body.

    Every usable row of a known id is an ``update`` with only the fields it
    supplied; of any other id, the first usable row is an ``index`` action.
    """
    rows = parsed.where("usable").select("seq", "id", supplied_fields().alias("fields"))
    known = index.select("id")
    updates = rows.join(known, "id", "left_semi").select(
        "seq", F.lit("update").alias("op"), "id",
        F.concat(F.lit('{"doc":'), F.col("fields"), F.lit(',"doc_as_upsert":false}')).alias("body"),
    )
    first = rows.groupBy("id").agg(F.min(F.struct("seq", "fields")).alias("first")).join(known, "id", "left_anti")
    return updates.unionAll(first.select("first.seq", F.lit("index").alias("op"), "id", F.col("first.fields").alias("body")))
