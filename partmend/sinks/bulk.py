"""Bulk NDJSON export for a search index, written by the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.operators import keyed
from partmend.operators.documents import action_json, bulk_action_pairs
from partmend.schemas import DEFAULT_INDEX


def export_bulk_actions(
    docs: DataFrame,
    path: str,
    index: str = DEFAULT_INDEX,
    op: str = "index",
    doc_type: str | None = None,
) -> None:
    """Write one action line and one source line per document as NDJSON text files.

    Each pair is a single row, so every action line is directly followed by
    its source line in the same file, however the data is split.  Files can
    be sent as-is to a bulk endpoint.
    """
    bulk_action_pairs(docs, index, op, doc_type).write.mode("errorifexists").text(path)


def export_rows_as_bulk(
    df: DataFrame,
    path: str,
    index: str = DEFAULT_INDEX,
    op: str = "index",
    id_col: str = "id",
    doc_type: str | None = None,
) -> None:
    """Bulk NDJSON for any keyed DataFrame: every column goes into the source.

    ``index`` actions carry the row as the document; ``update`` actions wrap
    it as ``{"doc": ...}`` for a partial update.  Pairs stay in one row, so
    each action line is followed by its source line in the same file.
    """
    keyed.bulk_lines(df, index, op, id_col, doc_type).write.mode("errorifexists").text(path)


def export_merge_actions(actions: DataFrame, path: str, index: str = DEFAULT_INDEX) -> None:
    """Write merge actions (seq, op, id, body) as NDJSON, all of an id in one file and in seq order."""
    action = F.when(F.col("op") == "update", action_json(index, "update")).otherwise(action_json(index, "index"))
    (
        actions.repartition("id")
        .sortWithinPartitions("id", "seq")
        .select(F.concat_ws("\n", action, "body").alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
