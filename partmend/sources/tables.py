"""Reading tables by name from a folder or the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from partmend.schemas import PARTITION_COLUMN, READINGS_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` stored as `<tables_dir>/<name>.parquet`."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def as_dataframe(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Accept a DataFrame or a catalog table name."""
    if isinstance(source, DataFrame):
        return source
    return spark.table(source)


def read_partition_folders(
    spark: SparkSession,
    path: str,
    schema: T.StructType = READINGS_SCHEMA,
    partition_column: str = PARTITION_COLUMN,
) -> DataFrame:
    """Read Parquet day folders `<path>/<partition>=<value>` with a declared schema.

    Declaring the schema keeps the partition value as text (path inference
    would turn ``20250108`` into an int and drop leading zeros) and avoids a
    schema-inference pass over the files.  Column names resolve
    case-insensitively, so files written with upper-case names still match.
    """
    if partition_column not in schema.fieldNames():
        raise ValueError(f"schema lacks partition column {partition_column!r}")
    return spark.read.schema(schema).option("basePath", path).parquet(path)
