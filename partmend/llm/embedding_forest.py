"""Near-duplicate embeddings by cosine similarity: a forest of random-projection trees.

Equal vectors of a label are first collapsed into one.  Each tree then divides
the space again and again, at the border on one of its random directions that
saves most comparisons.  Vectors within a margin of a border go to both sides.
The margin is never cut: where it covers so much of a node that a split saves
little, as inside a large group of near vectors, the node stays whole, and blocks
of its vectors are compared pair by pair in separate tasks.  The borders are
fitted on a bounded sample; every vector is placed.  Vectors are compared only
within a leaf and label, with cosines in double precision, so no link below the
threshold is reported.  Two vectors just above it are parted in all trees with a
probability far below one percent.

A pair that meets in several leaves counts only in the first one.  Tasks
return one row per linked vector, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partmend.llm.tables import connected, stored
from partmend.llm.vector_search import FINITE

COSINE = 0.98
TREES = 4
LEAF = 512
SAMPLE = 20_000
# Share of the length of a random direction's typical projection; a fifth is the distance of two vectors at the threshold.
MARGIN = 0.16
DIRECTIONS = 16
# A node is split if at most this share of its comparisons remains.
REST = 0.85
ROWS = 1024
BLOCK = 8192


class Tree:
    """Random directions and fitted borders; node k has the children `child[k]` and the next one (0: a leaf)."""

    def __init__(self, sample: np.ndarray, n: int, rng: np.random.Generator):
        directions = rng.normal(size=(DIRECTIONS, sample.shape[1]))
        self.directions = directions / np.linalg.norm(directions, axis=1, keepdims=True)
        places = sample @ self.directions.T
        margin = MARGIN / np.sqrt(sample.shape[1])
        child, borders = [0], [(0, 0.0, 0.0)]
        work = [(0, np.arange(len(sample)))]
        while work:
            node, rows = work.pop()
            if len(rows) < 16 or len(rows) * n <= LEAF * len(sample):
                continue
            options = []
            for k in range(DIRECTIONS):
                inside = np.sort(places[rows, k])
                border = inside[(np.linspace(0.1, 0.9, 17) * len(rows)).astype(int)]
                left = np.searchsorted(inside, border + margin, "right") / len(rows)
                right = 1 - np.searchsorted(inside, border - margin, "left") / len(rows)
                rest = left**2 + right**2
                options.append((rest.min(), k, border[rest.argmin()]))
            rest, k, border = min(options)
            if rest > REST:
                continue
            child[node], borders[node] = len(child), (k, border - margin, border + margin)
            place = places[rows, k]
            work += [(len(child), rows[place <= border + margin]), (len(child) + 1, rows[place >= border - margin])]
            child += [0, 0]
            borders += [(0, 0.0, 0.0)] * 2
        self.child = np.array(child)
        self.direction, self.low, self.high = (np.array(column) for column in zip(*borders))

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that a row belongs to."""
        places = unit @ self.directions.T
        row, node = np.arange(len(unit)), np.zeros(len(unit), np.int64)
        rows, leaves = [], []
        while len(row):
            inner = self.child[node] > 0
            rows.append(row[~inner])
            leaves.append(node[~inner])
            row, node = row[inner], node[inner]
            place = places[row, self.direction[node]]
            left, right = place <= self.high[node], place >= self.low[node]
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([self.child[node[left]], self.child[node[right]] + 1])
        return np.concatenate([*rows, row]), np.concatenate([*leaves, node])


class Forest:
    """Several trees over unit vectors, fitted on a sample of `n` vectors."""

    def __init__(self, sample: np.ndarray, n: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.trees = [Tree(sample, n, rng) for _ in range(TREES)]

    def leaves(self, unit: np.ndarray) -> list[np.ndarray]:
        """The leaves of all trees that each row belongs to."""
        placed = [tree.leaves(unit) for tree in self.trees]
        row = np.concatenate([rows for rows, _ in placed])
        leaf = np.concatenate([(k << 32) + leaves for k, (_, leaves) in enumerate(placed)])
        return np.split(leaf[np.argsort(row, kind="stable")], np.cumsum(np.bincount(row, minlength=len(unit)))[:-1])


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length one, short ones filled up with zeros."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    full = np.zeros((len(size), width))
    full[np.arange(width) < size[:, None]] = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    full /= np.abs(full).max(1, keepdims=True)
    return full / np.linalg.norm(full, axis=1, keepdims=True)


def _met_before(a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Which rows of `a` share a smaller leaf than `leaf` with which rows of `b` (rows are padded with -1)."""
    common = np.intersect1d(a, b)
    common = common[(common >= 0) & (common < leaf)]
    member = [np.zeros((len(rows), len(common) + 1), np.float32) for rows in (a, b)]
    for rows, flags in zip((a, b), member):
        place = np.searchsorted(common, rows)
        known = np.append(common, -2)[place] == rows
        flags[np.nonzero(known)[0], place[known]] = 1
    return member[0] @ member[1].T > 0


def compare_leaf(
    ids: np.ndarray, copies: np.ndarray, unit: np.ndarray, leaves: np.ndarray, leaf: int, cosine: float, second: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector with links in this leaf: its id, the links first met here, and a group id.

    With `second`, a mark per vector, only vectors without it are compared with those that have it.
    """
    links = np.zeros(len(ids))
    group = np.arange(len(ids))
    linked = np.zeros(len(ids), bool)
    ones = group if second is None else np.flatnonzero(~second)
    others = group if second is None else np.flatnonzero(second)
    for at in range(0, len(ones), ROWS):
        for to in range(at if second is None else 0, len(others), ROWS):
            i, j = ones[at : at + ROWS], others[to : to + ROWS]
            near = unit[i] @ unit[j].T >= cosine
            if second is None and at == to:
                near = np.triu(near, 1)
            some, more = near.any(1), near.any(0)
            if not some.any():
                continue
            i, j, near = i[some], j[more], near[some][:, more]
            new = (near & ~_met_before(leaves[i], leaves[j], leaf)).astype(np.float64)
            links[i] += new @ copies[j]
            links[j] += copies[i] @ new
            linked[i] = linked[j] = True
            # Link every vector to one that stands for its group; later pairs join whole groups.
            a, b = np.nonzero(near & (group[i][:, None] != group[j]))
            a, b = i[a], j[b]
            while len(a):
                low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
                apart = low < high
                if not apart.any():
                    break
                np.minimum.at(group, high[apart], low[apart])
                while (group[group] != group).any():
                    group = group[group]
    rows = np.flatnonzero(linked)
    return ids[rows], links[rows].astype(np.int64), ids[group[rows]]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of `vectors`: vec_id, n_links, component_id and kept.

    Only vec_id, embedding and label are read.  Null and zero vectors, vectors
    with null or non-finite components and rows without a label link with
    nothing.  Vectors of different lengths do not link.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = F.expr(f"label IS NOT NULL AND {FINITE} AND exists(embedding, x -> x <> 0)")
    different = stored(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    size = different.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    width = size.width or 1
    share = min(1.0, SAMPLE / max(1, size.n))
    sample = different.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("embedding").toArrow()
    column = sample["embedding"].combine_chunks()
    forest = Forest(_unit(column, width) if len(column) else np.zeros((0, width)), size.n)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = pa.array(shared.value.leaves(_unit(batch.column("embedding"), width)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, own], names=[*batch.schema.names, "leaves"])

    def compare(group: pa.Table) -> pa.Table:
        met = group["leaves"].combine_chunks()
        size = met.value_lengths().to_numpy(zero_copy_only=False)
        leaves = np.full((len(size), size.max()), -1, np.int64)
        leaves[np.arange(size.max()) < size[:, None]] = met.flatten().to_numpy()
        unit = _unit(group["embedding"].combine_chunks(), width)
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        second = group["block"].to_numpy() == high if low < high else None
        found = compare_leaf(ids, copies, unit, leaves, group["leaf"][0].as_py(), cosine, second)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("id", "links", "to"), found)})

    schema = T.StructType([*different.schema, T.StructField("leaves", T.ArrayType(T.LongType()))])
    placed = stored(different.mapInArrow(place, schema).withColumn("length", F.size("embedding")), "placed-vectors")
    where = ["label", "length", "leaf"]
    large = (
        placed.select("label", "length", F.explode("leaves").alias("leaf"))
        .groupBy(where)
        .agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        .where("blocks > 1")
    )
    pairs = F.expr("transform(sequence(0L, blocks - 1), x -> struct(least(x, block) AS low, greatest(x, block) AS high))")
    blocks = (
        placed.withColumn("leaf", F.explode("leaves"))
        .join(F.broadcast(large), where, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("pair", F.explode(pairs))
        .select(*where, "pair.low", "pair.high", "block", "id", "copies", "embedding", "leaves")
    )
    found = stored(blocks.groupBy(*where, "low", "high").applyInArrow(compare, "id long, links long, to long"), "vector-links")
    labels = connected(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    answers = stored(
        different.join(links, "id", "left")
        .join(labels.withColumnRenamed("label", "component"), F.col("id") == F.col("node"), "left")
        .select("label", "embedding", F.coalesce("component", "id").alias("component"), "copies", "links"),
        "vector-groups",
    )
    return (
        rows.join(answers, ["label", "embedding"], "left")
        .select(
            "vec_id",
            F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
