"""Parsing raw JSON write batches into typed document fields.

Each batch row carries one JSON body with an ``id`` and any subset of the
document fields.  A field sent as ``null`` must stay distinguishable from a
field that was left out (the first clears a value, the second keeps it), so
bodies are parsed once into a VARIANT and every field gets a presence flag
next to its typed value.  Values of the wrong JSON type read as null.  The
parse is a per-row projection: no shuffle, no schema inference, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmend.schemas import USAGE_FIELDS

_V = "__body_variant"

# JSON number kinds that count as integers.
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Kinds a numeric id may have; its decimal text becomes the id.
_NUMBER_KINDS = _INTEGER_KINDS + ["FLOAT", "DOUBLE"]

# Columns produced by `parse_batches`, besides the presence flags.
PARSED_COLUMNS = [
    "batch_id",
    "seq",
    "received_at",
    "id",
    "usable",
    "keys",
    "status",
    "amount_cents",
    "currency",
    "due_date",
    "usage",
    "tags",
    "notes",
]


def _node(path: str) -> Column:
    return F.variant_get(F.col(_V), path, "variant")


def _kind(path: str) -> Column:
    """JSON type of the value at `path`; null when the key is absent."""
    return F.schema_of_variant(_node(path))


def _present(path: str) -> Column:
    return _node(path).isNotNull()


def _typed_string(path: str) -> Column:
    return F.when(_kind(path) == "STRING", F.variant_get(F.col(_V), path, "string"))


def _typed_integer(path: str, sql_type: str) -> Column:
    return F.when(_kind(path).isin(_INTEGER_KINDS), F.try_variant_get(F.col(_V), path, sql_type))


def _string_array(path: str) -> Column:
    kind = _kind(path)
    return F.when(
        kind.isin("ARRAY<STRING>", "ARRAY<VOID>"),
        F.try_variant_get(F.col(_V), path, "array<string>"),
    )


def _id_text(path: str) -> Column:
    kind = _kind(path)
    text = F.try_variant_get(F.col(_V), path, "string")
    return F.when(kind == "STRING", text).when(
        kind.isin(_NUMBER_KINDS) | kind.startswith("DECIMAL"), text
    )


def parse_batches(batches: DataFrame, dedup: bool = True) -> DataFrame:
    """Parse `body` into typed fields with presence flags.

    Rows with equal ``seq`` are copies of one delivery, so ``dedup`` keeps one
    of each; callers that only take per-id extremes by ``seq`` may skip it,
    since copies agree in every column.

    Output columns: ``PARSED_COLUMNS`` plus ``body``, ``is_object``,
    ``has_<field>`` for every body field, ``usage_is_object`` and
    ``has_usage_<subfield>``.
    """
    df = batches.dropDuplicates(["seq"]) if dedup else batches
    df = df.withColumn(_V, F.try_parse_json(F.col("body")))
    raw_keys = F.json_object_keys(F.col("body"))
    is_object = F.col(_V).isNotNull() & raw_keys.isNotNull()

    usage_is_object = _kind("$.usage").startswith("OBJECT")
    usage = F.when(
        usage_is_object,
        F.struct(
            _typed_integer("$.usage.input_gigawords", "bigint").alias("input_gigawords"),
            _typed_integer("$.usage.output_gigawords", "bigint").alias("output_gigawords"),
            _typed_integer("$.usage.sessions", "int").alias("sessions"),
        ),
    )
    due_text = _typed_string("$.due_date")
    due_date = F.when(
        due_text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(due_text, "yyyy-MM-dd")
    )
    id_col = F.when(is_object, _id_text("$.id"))

    cols = [
        F.col("batch_id"),
        F.col("seq"),
        F.col("received_at"),
        id_col.alias("id"),
        (is_object & id_col.isNotNull()).alias("usable"),
        F.when(is_object, F.array_sort(raw_keys)).alias("keys"),
        _typed_string("$.status").alias("status"),
        _typed_integer("$.amount_cents", "bigint").alias("amount_cents"),
        _typed_string("$.currency").alias("currency"),
        due_date.alias("due_date"),
        usage.alias("usage"),
        _string_array("$.tags").alias("tags"),
        _typed_string("$.notes").alias("notes"),
        F.col("body"),
        is_object.alias("is_object"),
    ]
    for field in ["status", "amount_cents", "currency", "due_date", "usage", "tags", "notes"]:
        cols.append(_present(f"$.{field}").alias(f"has_{field}"))
    cols.append(usage_is_object.alias("usage_is_object"))
    for sub in USAGE_FIELDS:
        cols.append((usage_is_object & _present(f"$.usage.{sub}")).alias(f"has_usage_{sub}"))
    # The variant column is dropped by the final select.
    return df.select(*cols)


def parsed_view(parsed: DataFrame) -> DataFrame:
    """The public columns of a parsed batch, without presence flags."""
    return parsed.select(*PARSED_COLUMNS)


def quarantine_reason() -> Column:
    """Why a row cannot be written: not_object, no_id, or null when usable."""
    return F.when(~F.col("is_object"), F.lit("not_object")).when(~F.col("usable"), F.lit("no_id"))
