"""An index kept in hash parts, so that a merge rewrites only the parts it touches.

The index folder holds data folders, one per merge, and the table ``versions``
that names, for each version, the folders of the parts it changed.  A merge
takes any number of batches, each of which makes a version of its own.  It
writes every touched part once, to a new folder: each document with the range of
versions in which it held, so the work grows with the documents and batch rows
and not with their product.  The versions are appended last, in one small write.
Until then, and after a merge that fails anywhere, readers see the index as it
was; earlier versions stay readable.  One writer at a time is assumed.

Choose `parts` so that one part suits one task, for example a few hundred MB.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partmend.operators.upsert import apply_updates, conform_index, empty_index, field_setters
from partmend.schemas import INVOICE_COLUMNS, INVOICE_SCHEMA
from partmend.sources.invoice_batches import parse_batches
from partmend.workspace import new_dir, written

PARTS = 16
_PART = "index_part"
# The versions in which a stored document held: from the one on, and before the other.
_SINCE, _UNTIL = "since_version", "until_version"
_VERSION_SCHEMA = f"version long, parts int, {_PART} int, folder string"


@dataclass(frozen=True)
class IndexVersion:
    """One state of the index: the folder, below `path`, of every part that has documents."""

    path: str
    version: int
    parts: int
    folders: dict[int, str]


@dataclass(frozen=True)
class BatchMerge:
    batch_id: int
    version: int
    parts_written: int


def _part_of(parts: int):
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def _save(spark: SparkSession, state: IndexVersion) -> IndexVersion:
    rows = [(state.version, state.parts, part, folder) for part, folder in state.folders.items()] or [(state.version, state.parts, None, None)]
    spark.createDataFrame(rows, _VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state.path}/versions")
    return state


def _write_parts(documents: DataFrame, path: str, parts: int) -> str:
    folder = f"data-{uuid.uuid4().hex}"
    documents.withColumn(_PART, _part_of(parts)).repartition(_PART).write.partitionBy(_PART).parquet(f"{path}/{folder}")
    return folder


def create_index(spark: SparkSession, documents: DataFrame, path: str, parts: int = PARTS) -> IndexVersion:
    """Store `documents` as version 0 of a new index at `path`."""
    documents = conform_index(documents)
    folder = _write_parts(documents, path, parts)
    stored = spark.read.parquet(f"{path}/{folder}") if not documents.isEmpty() else None
    held = [row[0] for row in stored.select(_PART).distinct().collect()] if stored is not None else []
    return _save(spark, IndexVersion(path, 0, parts, {part: f"{folder}/{_PART}={part}" for part in held}))


def open_index(spark: SparkSession, path: str, version: int | None = None) -> IndexVersion:
    """The latest version of the index at `path`, or an earlier one; raises LookupError if there is none."""
    try:
        versions = spark.read.schema(_VERSION_SCHEMA).parquet(f"{path}/versions")
    except AnalysisException as error:
        raise LookupError(f"there is no index at {path}") from error
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    if versions.where(F.col("version") == F.lit(version)).isEmpty():
        raise LookupError(f"the index at {path} has no version {version}")
    latest = F.max_by(F.struct("parts", "folder"), "version").alias("latest")
    rows = versions.where(F.col("version") <= F.lit(version)).groupBy(_PART).agg(latest).select(_PART, "latest.*").collect()
    return IndexVersion(path, version, rows[0].parts, {row[_PART]: row.folder for row in rows if row.folder})


def read_index(spark: SparkSession, state: IndexVersion, parts: Iterable[int] | None = None) -> DataFrame:
    """The documents of a version, or of some of its parts."""
    wanted = state.folders if parts is None else set(parts) & set(state.folders)
    folders = [f"{state.path}/{state.folders[part]}" for part in wanted]
    if not folders:
        return empty_index(spark)
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in INVOICE_SCHEMA)
    rows = spark.read.schema(f"{schema}, {_SINCE} long, {_UNTIL} long").parquet(*folders)
    held = f"({_SINCE} IS NULL OR {_SINCE} <= {state.version}) AND ({_UNTIL} IS NULL OR {_UNTIL} > {state.version})"
    return rows.where(held).select(INVOICE_COLUMNS)


def _document_versions(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored documents and what every version of `rows` makes of them, each with the versions in which it held."""
    first = rows.groupBy("id").agg(F.min(F.struct("version", "seq")).alias("first"))
    new = first.join(stored.select("id"), "id", "left_anti")
    # The version that brings a new document takes its first row only.
    counted = rows.join(new, "id", "left").where("first IS NULL OR version > first.version OR seq = first.seq")
    setters = field_setters()
    last = counted.withColumn("seq", F.struct("version", "seq")).groupBy("id", "version").agg(*[F.max(c).alias(name) for name, c in setters.items()])
    in_turn = Window.partitionBy("id").orderBy("version")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, 0)
    updates = last.select(
        "id",
        F.col("version").alias(_SINCE),
        F.lead("version").over(in_turn).alias(_UNTIL),
        *[F.max(name).over(so_far).alias(name) for name in setters],
    )
    before = stored.join(first.select("id", F.col("first.version").alias(_UNTIL)), "id", "left").withColumn(_SINCE, F.lit(None).cast("long"))
    columns = [*INVOICE_COLUMNS, _SINCE, _UNTIL]
    return before.select(columns).unionAll(apply_updates(stored, updates, [_SINCE, _UNTIL]).select(columns))


def _merge(spark: SparkSession, state: IndexVersion, parsed: DataFrame) -> list[BatchMerge]:
    """Merge the usable rows of all batches in ascending batch_id, one version each; writes the parts that hold their ids and no other."""
    usable = parsed.where("usable")
    touched = written(usable.select("batch_id", _part_of(state.parts).alias(_PART)).distinct(), new_dir(spark, "touched-parts"))
    # One row per batch.
    batches = touched.groupBy("batch_id").agg(F.count("*").cast("int").alias("parts_written"))
    batches = batches.withColumn("version", F.row_number().over(Window.orderBy("batch_id")) + F.lit(state.version))
    batches = written(batches.withColumn("version", F.col("version").cast("long")), new_dir(spark, "merged-batches"))
    parts = [row[0] for row in touched.select(_PART).distinct().collect()]
    if parts:
        rows = usable.join(batches.select("batch_id", "version"), "batch_id")
        folder = _write_parts(_document_versions(read_index(spark, state, parts), rows), state.path, state.parts)
        changed = touched.join(batches, "batch_id").select(
            "version", F.lit(state.parts).alias("parts"), _PART, F.concat(F.lit(f"{folder}/{_PART}="), _PART).alias("folder")
        )
        changed.coalesce(1).write.mode("append").parquet(f"{state.path}/versions")
    return [BatchMerge(row.batch_id, row.version, row.parts_written) for row in batches.orderBy("batch_id").collect()]


def merge_into_parts(spark: SparkSession, state: IndexVersion, parsed: DataFrame) -> IndexVersion:
    """Merge the usable rows of one parsed batch; writes the parts that hold their ids and no other."""
    done = _merge(spark, state, parsed.withColumn("batch_id", F.lit(0)))
    return open_index(spark, state.path, done[0].version) if done else state


def merge_batches_in_turn_job(spark: SparkSession, index_path: str, batches: DataFrame) -> list[BatchMerge]:
    """Merge batches in ascending batch_id, each into the index that the earlier ones left.

    Every batch makes the version that a merge of its own would have made; one
    without usable rows makes none.  The number of Spark jobs does not depend on
    the number of batches.  Fails before any write when there is no index at `index_path`.
    """
    state = open_index(spark, index_path)
    parsed = written(parse_batches(batches).drop("body", "keys"), new_dir(spark, "parsed-batches"))
    merged = {merge.batch_id: merge for merge in _merge(spark, state, parsed)}
    done, version = [], state.version
    for batch_id in sorted(row[0] for row in parsed.select("batch_id").distinct().collect()):
        done.append(merged.get(batch_id, BatchMerge(batch_id, version, 0)))
        version = done[-1].version
    return done
