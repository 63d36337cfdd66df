"""Small steps that several operators share: stored intermediate tables and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.workspace import bounded, new_dir

TEXT_ROWS = 500
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def with_texts(docs: DataFrame) -> DataFrame:
    """`docs`, to be handed to Python workers in small batches.

    Whole texts are far larger than usual column values, and both Spark and
    the worker hold a batch several times.  A size that the session sets stays.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_KEY, None) in (None, "10000"):
        conf.set(_BATCH_KEY, TEXT_ROWS)
    return docs


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread of a file, never a
    recomputation, and several consumers share one computation.
    """
    path = new_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(df: DataFrame, path: str) -> DataFrame:
    """Add the rows of `df` to the table in the folder `path`, and return all of its rows so far."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """Connected groups of an undirected graph given as rows (a, b) of long ids.

    Returns (node, label) for every node of an edge; the label is the smallest
    node of its group.  In each round every node joins its smallest neighbour,
    and that one's, and the edges between joined nodes disappear.  At least every
    other round halves the graph, so all rounds together cost little more than
    the first.  Hubs are no problem: neighbours are combined before the shuffle.
    Labels of large graphs are joined by shuffling, so the driver never holds them.
    """
    links = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    rounds = []
    while nodes := 2 * links.count():
        near = stored(
            links.unionAll(links.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")),
            "labels",
        )
        further = near.select(F.col("node").alias("label"), F.col("label").alias("far"))
        joined = stored(near.join(bounded(further, nodes), "label").select("node", F.col("far").alias("label")), "labels")
        rounds.append((joined, nodes))
        ends = [bounded(joined.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")), nodes) for end in "ab"]
        left = links.join(ends[0], "a").join(ends[1], "b").where("a_label <> b_label")
        links = stored(left.select(F.least("a_label", "b_label").alias("a"), F.greatest("a_label", "b_label").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels, nodes = rounds.pop()
    while rounds:
        later = bounded(labels.select(F.col("node").alias("label"), F.col("label").alias("last")), nodes)
        earlier, nodes = rounds.pop()
        labels = stored(earlier.join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label")), "labels")
    return labels
