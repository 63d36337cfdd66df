"""Shared scratch locations for job outputs, staging copies and checkpoints.

Outputs that must outlive a single action (clones, new index states, stream
checkpoints, lineage cuts) go under the folder named by the session's
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
can reach.  Only a local-mode session without that setting gets a private
temporary folder, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


# Up to this many rows, Spark may send a stored table whole through the driver for a join.
BROADCAST_ROWS = 100_000

_ROOTS: dict[str, str] = {}
_MADE: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and checkpoints.

    It is ``spark.checkpoint.dir`` when the session names one, else the
    checkpoint folder already set on the SparkContext.  Only a local-mode
    session with neither gets a private temporary folder (set as its
    checkpoint folder); on a cluster the missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root.rstrip("/") + "/rdd")
        return root.rstrip("/")
    app = sc.applicationId
    if app not in _ROOTS:
        current = sc.getCheckpointDir()
        if current:
            _ROOTS[app] = current.rstrip("/")
        elif (sc.master or "").startswith("local"):
            local = tempfile.mkdtemp(prefix="partmend-")
            sc.setCheckpointDir(local)
            _ROOTS[app] = local
        else:
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at shared storage visible to all executors"
            )
    return _ROOTS[app]


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root."""
    path = f"{shared_root(spark)}/partmend/{label}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a fresh `path` and read it back.

    Unlike a checkpoint, the result forgets how its rows were partitioned, so a
    join with it shuffles both sides and adaptive execution can split hot keys.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded(df: DataFrame, rows: int, strategy: str = "merge") -> DataFrame:
    """`df`, derived from stored rows, for a join that broadcasts it only if it has few `rows`.

    Spark judges a stored table by its compressed files, which may take many
    times their size in the driver's memory.
    """
    return df.hint(strategy) if rows > BROADCAST_ROWS else df


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that `new_dir` named in this run and that nothing reads any more."""
    if path not in _MADE:
        raise ValueError(f"{path} was not made by this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _MADE.remove(path)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table or view name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut `df`'s lineage with a reliable checkpoint, computing it only once.

    Checkpointing an unpersisted frame runs its plan twice (once to count,
    once to write the files), so the frame is persisted for the duration.
    The checkpoint files live in the shared checkpoint folder and survive
    executor loss.
    """
    shared_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
