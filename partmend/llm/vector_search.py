"""Exact top-k search by inner product over integer vectors: columnar branch and bound.

A task holds its candidates column by column and adds up the products one
block of dimensions at a time, the weightiest block first.  After each block,
the norms of the dimensions still missing bound what a candidate can reach.
Candidates that cannot enter a query's k best are dropped, and once few pairs
are left, only those are carried on.  The bound never drops a tie.

Vectors become integers, floor(256 * x).  Queries are taken in blocks of
bounded size, and each block is compared with all candidates where they lie.
Null vectors and vectors with null or non-finite components take no part;
vectors of different lengths are not compared.  Scores are exact up to 2**53.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partmend.llm.tables import stored

TOP = 5
SCALE = 256
QUERY_BLOCK = 4096
QUERY_PART = 256
DIMENSIONS = 16
FEW = 0.1

FINITE = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"


def _by_length(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and integer vectors, by vector length."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found = {}
    for length in np.unique(size):
        some = pa.array(np.flatnonzero(size == length))
        flat = vectors.take(some).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        found[int(length)] = ids.take(some).to_numpy(), np.floor(SCALE * flat).reshape(len(some), int(length))
    return found


def _best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `top` best rows of each query: highest score, then smallest id."""
    order = np.lexsort((vec_id, -score, query))
    query, score, vec_id = query[order], score[order], vec_id[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < top], score[place < top], vec_id[place < top]


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, floor: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, score, vec_id) of all pairs that may be among a query's `top`.

    `floor` holds the score that each query's k-th best has reached so far.
    """
    first = vectors[: 16 * top]
    start = np.where(query_ids[:, None] == ids[: len(first)], -np.inf, queries @ first.T)
    if start.shape[1] > top:
        floor = np.maximum(floor, np.sort(start, 1)[:, -top])
    columns = np.ascontiguousarray(vectors.T)
    order = np.argsort(-(columns**2).sum(1), kind="stable")
    blocks = [order[k : k + DIMENSIONS] for k in range(0, len(order), DIMENSIONS)]
    left_q, left_c = (queries**2).sum(1), (vectors**2).sum(1)
    total = np.zeros((len(queries), len(vectors)))
    pairs = None
    for block in blocks:
        left_q = np.maximum(left_q - (queries[:, block] ** 2).sum(1), 0)
        left_c = np.maximum(left_c - (columns[block] ** 2).sum(0), 0)
        if pairs is None:
            total += queries[:, block] @ columns[block]
            reach = total + np.sqrt(left_q)[:, None] * np.sqrt(left_c) * (1 + 1e-9) + 1e-6
            alive = reach >= floor[:, None]
            if alive.mean() < FEW or block is blocks[-1]:
                q, c = np.nonzero(alive)
                pairs = q, c, total[q, c]
        else:
            q, c, score = pairs
            score = score + np.einsum("ij,ij->i", queries[q][:, block], vectors[c][:, block])
            alive = score + np.sqrt(left_q[q] * left_c[c]) * (1 + 1e-9) + 1e-6 >= floor[q]
            pairs = q[alive], c[alive], score[alive]
    if pairs is None:
        q, c = np.nonzero(total == 0)
        pairs = q, c, total[q, c]
    q, c, score = pairs
    other = ids[c] != query_ids[q]
    return _best(q[other], score[other], ids[c][other], top)


def _search(candidates: DataFrame, queries: pa.Table, top: int) -> DataFrame:
    """The `top` best candidates of every query within each task."""
    asked = _by_length(queries["vec_id"].combine_chunks(), queries["embedding"].combine_chunks())
    shared = candidates.sparkSession.sparkContext.broadcast(asked)

    def search(batches):
        best = {}
        for batch in batches:
            for length, (ids, vectors) in _by_length(batch.column(0), batch.column(1)).items():
                query_ids, wanted = shared.value.get(length, (np.zeros(0), None))
                for at in range(0, len(query_ids), QUERY_PART):
                    part = slice(at, at + QUERY_PART)
                    q, score, vec_id = best.get((length, at), (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)))
                    floor = np.full(len(query_ids[part]), -np.inf)
                    full = np.flatnonzero(np.bincount(q, minlength=len(floor)) == top)
                    floor[full] = score[np.searchsorted(q, full, "right") - 1]
                    new = search_block(wanted[part], query_ids[part], vectors, ids, floor, top)
                    merged = [np.concatenate(pair) for pair in zip((q, score, vec_id), new)]
                    best[length, at] = _best(*merged, top)
        for (length, at), (q, score, vec_id) in best.items():
            columns = [shared.value[length][0][at + q], vec_id, score.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return candidates.mapInArrow(search, "query_id long, vec_id long, score long")


def nearest(vectors: DataFrame, is_query: str, top: int = TOP) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the best candidates of every query.

    `is_query` is an SQL condition on vec_id.  Every other row is a candidate,
    but never the query itself.
    """
    usable = vectors.where("vec_id IS NOT NULL").where(FINITE).select(F.col("vec_id").cast("long"), "embedding")
    queries = usable.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = [_search(usable, queries.where(number == k).toArrow(), top) for k in range(blocks)]
    if blocks > 1:
        found = [stored(part, "nearest") for part in found]
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.unionAll, found)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )
