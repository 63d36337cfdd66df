"""The counter limit: parsing it and testing readings against it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from partmend.schemas import COUNTER_COLUMNS


def parse_limit(value: object) -> int:
    """Return the limit as an int, or raise ValueError before any job starts.

    Accepts ints and decimal-digit text with an optional sign and surrounding
    white space.  Floats, ``"900.0"``, booleans and non-ASCII digits are
    rejected: a limit compared as text or rounded silently would drop the
    wrong rows.
    """
    if isinstance(value, bool):
        raise ValueError(f"counter limit must be an integer, got {value!r}")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        text = value.strip()
        digits = text[1:] if text[:1] in "+-" else text
        if digits and all("0" <= ch <= "9" for ch in digits):
            return int(text)
    raise ValueError(f"counter limit must be an integer, got {value!r}")


def passes_limit(limit: int, counters: Iterable[str] = COUNTER_COLUMNS) -> Column:
    """True when every counter, null read as 0, is strictly below `limit`.

    Written as ``c IS NULL OR c < limit`` (or ``c IS NOT NULL AND c < limit``
    for a non-positive limit), which equals ``coalesce(c, 0) < limit`` but
    never yields null and can be pushed into the Parquet scan.
    """
    limit = parse_limit(limit)
    cond = F.lit(True)
    for name in counters:
        c = F.col(name)
        part = (c.isNull() | (c < F.lit(limit))) if limit > 0 else (c.isNotNull() & (c < F.lit(limit)))
        cond = cond & part
    return cond
