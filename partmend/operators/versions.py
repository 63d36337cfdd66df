"""Every version of each document, so that the index can be read as it was after any write."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partmend.operators.running import PART, in_parts
from partmend.operators.upsert import apply_updates, conform_index, field_setters
from partmend.schemas import INVOICE_COLUMNS


def document_versions(index: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per version of each document, with the range of writes during which it held.

    A stored document is the first version of its id, with from_seq null.  Each
    usable row makes a version, from its own seq up to to_seq, the seq of the
    next one.  An id written very often is spread over several tasks: each
    learns from a few sums which fields earlier tasks had set.
    """
    setters = field_setters()
    rows = in_parts(parsed.where("usable").select("id", "seq", *[c.alias(name) for name, c in setters.items()]), ["id", "seq"])
    # At most one row per id and part.
    sums = rows.groupBy("id", PART).agg(F.min("seq").alias("first_seq"), *[F.max(name).alias(name) for name in setters])
    parts = Window.partitionBy("id").orderBy(PART)
    earlier, later = parts.rowsBetween(Window.unboundedPreceding, -1), parts.rowsBetween(1, 1)
    around = sums.select(
        "id", PART, F.min("first_seq").over(later).alias("next_seq"), *[F.max(name).over(earlier).alias(f"old_{name}") for name in setters]
    )
    inside = Window.partitionBy(PART, "id").orderBy("seq")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    updates = (
        rows.select("id", PART, "seq", F.lead("seq").over(inside).alias("to_seq"), *[F.max(name).over(so_far).alias(name) for name in setters])
        .join(around, ["id", PART])
        .select(
            "id",
            F.col("seq").alias("from_seq"),
            F.coalesce("to_seq", "next_seq").alias("to_seq"),
            *[F.coalesce(name, f"old_{name}").alias(name) for name in setters],
        )
    )
    first_writes = sums.groupBy("id").agg(F.min("first_seq").alias("to_seq"))
    stored = conform_index(index).join(first_writes, "id", "left").withColumn("from_seq", F.lit(None).cast("bigint"))
    columns = ["id", "from_seq", "to_seq", *INVOICE_COLUMNS[1:]]
    return stored.select(columns).unionAll(apply_updates(index, updates, ["from_seq", "to_seq"]).select(columns))


def index_as_of(versions: DataFrame, seq: int) -> DataFrame:
    """The index after the writes up to `seq`."""
    held = (F.col("from_seq").isNull() | (F.col("from_seq") <= seq)) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))
    return versions.where(held).select(INVOICE_COLUMNS)
