"""Whole-row equality for types Spark cannot group on directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _comparable(col: Column, dtype: T.DataType) -> Column | None:
    """An orderable stand-in for a value, or None when the value already is."""
    if isinstance(dtype, T.MapType):
        # Maps with the same entries in a different order are equal.
        return F.array_sort(F.map_entries(col))
    if isinstance(dtype, T.VariantType):
        return F.to_json(col)
    return None


def grouping_columns(df: DataFrame) -> tuple[list[Column], list[str]]:
    """Columns to group whole rows by, and the names of any stand-ins added.

    Returns expressions for every column, replacing maps and variants by
    comparable stand-ins named ``__cmp_<name>``.
    """
    exprs: list[Column] = []
    added: list[str] = []
    for field in df.schema.fields:
        stand_in = _comparable(F.col(f"`{field.name}`"), field.dataType)
        if stand_in is None:
            exprs.append(F.col(f"`{field.name}`"))
        else:
            name = f"__cmp_{field.name}"
            exprs.append(stand_in.alias(name))
            added.append(name)
    return exprs, added


def needs_stand_ins(df: DataFrame) -> bool:
    """Whether the frame has map or variant columns, which need stand-ins to be compared."""
    return any(isinstance(f.dataType, (T.MapType, T.VariantType)) for f in df.schema.fields)


def row_struct(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """All columns (minus `exclude`) packed into one comparable struct."""
    exprs, _ = grouping_columns(df.drop(*exclude) if exclude else df)
    return F.struct(*exprs)
