"""Document ids derived from row values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_text_array(columns: Sequence[str]) -> Column:
    """JSON array text of the columns, each a JSON string or null, no white space.

    Unlike ``concat_ws`` this keeps nulls and separators apart, so
    ``["a,b", null]`` and ``["a", "b,"]`` never collide.
    """
    return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))


def composite_id(columns: Sequence[str]) -> Column:
    """SHA-256 hex of the JSON array text of `columns` (UTF-8)."""
    return F.sha2(json_text_array(columns), 256)
