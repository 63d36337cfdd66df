"""Near-duplicate texts by Jaccard similarity of word shingles: a grouped prefix join.

Two texts link when their sets of distinct five-word shingles overlap by at
least 75 percent of their union.  The join is exact:

1. One pass counts all shingles into a fixed number of buckets.  The counts
   only fix a common order, rare shingles first, so that passages which many
   texts share do not bring those texts together.
2. In that order, two linking texts must share a shingle among their first
   ``n - ceil(0.75 n) + 1``.  Texts with the same prefix and size collapse into
   one group, and only groups enter the join.  Groups whose sizes fit become a
   pair if their prefixes share as many shingles as linking texts must.  Where
   many groups have the same shingle, they are chained in order of size, first
   within each task and then between tasks, and never paired one by one.
3. Each chained set of groups is expanded to its different texts, and their
   whole shingle sets are compared.  Sets too large for one task are compared
   block by block.

A text without words (or null) has no shingles and links with nothing; a text
of fewer than five words has its whole word sequence as its one shingle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partmend.llm.tables import connected, stored, with_texts
from partmend.llm.textarrays import mix, shingles, slices, words
from partmend.workspace import bounded

WORDS = 5
PERCENT = 75
BUCKET_BITS = 24
PARTS = 64
ID_BITS = 24
BLOCK_SHINGLES = 2_000_000
CHAIN_ROWS = 2_000_000
PAIRED = 16
NO_GROUP = -(1 << 63)


def _bucket(values: np.ndarray, bits: int = BUCKET_BITS) -> np.ndarray:
    return (values & np.uint64((1 << bits) - 1)).astype(np.int64)


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingles) of every text of a batch."""
    for texts in slices(column):
        text, value = shingles(words(texts), texts.rows, width)
        cuts = np.searchsorted(text, np.arange(texts.rows + 1))
        for k in range(texts.rows):
            yield texts.first + k, value[cuts[k] : cuts[k + 1]]


def shingle_ranks(docs: DataFrame, width: int = WORDS) -> np.ndarray:
    """Order of magnitude of how many texts hold the shingles of each bucket, over all texts."""

    def count(batches):
        total = np.zeros(1 << BUCKET_BITS, np.uint32)
        for batch in batches:
            for texts in slices(batch.column(0)):
                buckets = _bucket(shingles(words(texts), texts.rows, width)[1])
                found, times = np.unique(buckets, return_counts=True)
                total[found] += times.astype(np.uint32)
        packed = [zlib.compress(part.tobytes(), 1) for part in np.split(total, PARTS)]
        yield pa.RecordBatch.from_pydict({"part": list(range(PARTS)), "counts": packed})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BUCKET_BITS) // PARTS, np.uint64)
        for batch in batches:
            for packed in batch.column("counts"):
                total += np.frombuffer(zlib.decompress(packed.as_py()), np.uint32)
        ranks = np.log2(np.maximum(total, 1)).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"part": [key[0].as_py()], "ranks": [zlib.compress(ranks.tobytes())]})

    counted = with_texts(docs).select("text").mapInArrow(count, "part long, counts binary")
    ranks = counted.groupBy("part").applyInArrow(add, "part long, ranks binary").collect()
    parts = {row.part: np.frombuffer(zlib.decompress(bytes(row.ranks)), np.uint8) for row in ranks}
    empty = np.zeros((1 << BUCKET_BITS) // PARTS, np.uint8)
    return np.concatenate([parts.get(k, empty) for k in range(PARTS)])


def text_profiles(docs: DataFrame, ranks: np.ndarray, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per text: doc_id, n_shingles, digests of its whole set and of (prefix, size), and its prefix.

    A task gives the prefix of a group only the first time it meets the group,
    so copies do not multiply the join's input.
    """
    shared = docs.sparkSession.sparkContext.broadcast(zlib.compress(ranks.tobytes(), 1))

    def profile(batches):
        rank = np.frombuffer(zlib.decompress(shared.value), np.uint8)
        seen: set[int] = set()
        for batch in batches:
            size, whole, group, prefix = [], [], [], []
            for _, found in _sets(batch.column(1), width):
                n = len(found)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                first = found[np.argsort(rank[_bucket(found)], kind="stable")[:keep]]
                own = int((mix(first + np.uint64(n)).sum(dtype=np.uint64) + np.uint64(n)).astype(np.int64))
                size.append(n)
                whole.append(int(mix(found ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).astype(np.int64)))
                group.append(own)
                prefix.append(None if own in seen or not n else first.astype(np.int64))
                seen.add(own)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(size, pa.int64()),
                    pa.array(whole, pa.int64()),
                    pa.array(group, pa.int64()),
                    pa.array(prefix, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "content", "group", "prefix"],
            )

    return with_texts(docs).select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, content long, group long, prefix array<long>"
    )


def _runs(shingle: np.ndarray, low: np.ndarray, high: np.ndarray, percent: int) -> np.ndarray:
    """Number of the run of each row; rows of a shingle are in one run while their sizes, in order, are within the ratio."""
    new = np.ones(len(low), bool)
    new[1:] = shingle[1:] != shingle[:-1]
    reached = np.maximum.accumulate((np.cumsum(new) << 40) + high) & ((1 << 40) - 1)
    opens = new.copy()
    opens[1:] |= 100 * reached[:-1] < percent * low[1:]
    return np.cumsum(opens) - 1


def chains(profiles: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups that have a shingle in their prefix: shingle, low and high (their size), a (the group), b.

    Where more than ``PAIRED`` groups of a task share a shingle and follow each
    other in size, the task links them itself, as rows (a, b) without sizes.  It
    hands on one row for all of them, with their sizes and a as b.  So the rows
    of a shingle are bounded by the number of tasks, not of texts.
    """

    def chain(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        shingle, group, n = map(np.concatenate, zip(*held))
        order = np.lexsort((n, shingle))
        shingle, group, n = shingle[order], group[order], n[order]
        run = _runs(shingle, n, n, percent)
        first, count = np.unique(run, return_index=True, return_counts=True)[1:]
        large = (count > PAIRED)[run]
        heads = np.zeros(len(n), bool)
        heads[first] = True
        keep = ~large | heads
        last = n[(first + count - 1)[run]]
        several = pa.array(group[keep], mask=~large[keep])
        yield from _batches("shingle low high a b", [shingle[keep], n[keep], np.where(large, last, n)[keep], group[keep], several])
        head = group[first[run]]
        inner = np.unique(np.stack([head, group])[:, large & (head != group)], axis=1)
        none = pa.nulls(inner.shape[1], pa.int64())
        yield from _batches("shingle low high a b", [inner[1], none, none, inner[0], inner[1]])

    def read(batches):
        held, count = [], 0
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            prefix = batch.column(0)
            sizes = np.diff(prefix.offsets.to_numpy())
            held.append((prefix.flatten().to_numpy(), *(np.repeat(batch.column(k).to_numpy(), sizes) for k in (1, 2))))
            count += len(held[-1][0])
            if count > CHAIN_ROWS:
                yield from chain(held)
                held, count = [], 0
        if count:
            yield from chain(held)

    return profiles.select("prefix", "group", "n_shingles").mapInArrow(read, "shingle long, low long, high long, a long, b long")


def _batches(names: str, columns: list, rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size from columns of numbers."""
    columns = [pa.array(column) for column in columns]
    for first in range(0, len(columns[0]), rows):
        yield pa.RecordBatch.from_arrays([column.slice(first, rows) for column in columns], names=names.split())


def least_shared(n: np.ndarray, m: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """How many shingles two prefixes share at least if the sets of sizes `n` and `m` link."""
    overlap = -(-percent * (n + m) // (100 + percent))
    behind = np.maximum(-(-percent * n // 100), -(-percent * m // 100)) - 1
    return np.maximum(overlap - behind, 1)


def group_links(profiles: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Edges (a, b) that connect all groups with linking texts.

    The prefixes are shuffled once.  Where few groups share a shingle, each two
    of them are a pair, and pairs stay only if their prefixes share as many
    shingles as linking sets of their sizes must.  Where many share one, all
    are linked to the smallest instead, which needs no pairs.
    """

    def pair(shingle, low, high, a, b) -> Iterator[pa.RecordBatch]:
        linked = low < 0
        yield from _batches("a b shared needed", [a[linked], b[linked], np.ones(linked.sum(), np.int64), np.zeros(linked.sum(), np.int64)])
        again = np.zeros(len(a), bool)
        again[1:] = (shingle[1:] == shingle[:-1]) & (a[1:] == a[:-1]) & (b[1:] == b[:-1])
        shingle, low, high, a, b = (column[~linked & ~again] for column in (shingle, low, high, a, b))
        if not len(a):
            return
        run = _runs(shingle, low, high, percent)
        chained = (np.bincount(run) > PAIRED) | (np.bincount(run, b != NO_GROUP) > 0)
        found = []
        many = chained[run]
        if many.any():
            head = a[np.unique(run, return_index=True)[1]][run]
            found.append(np.vstack([np.sort(np.stack([head, a])[:, many & (head != a)], axis=0), np.zeros((many & (head != a)).sum(), np.int64)]))
        for apart in range(1, PAIRED):
            both = (run[apart:] == run[:-apart]) & ~many[apart:]
            if not both.any():
                break
            both &= 100 * low[:-apart] >= percent * low[apart:]
            ends = np.sort(np.stack([a[:-apart][both], a[apart:][both]]), axis=0)
            found.append(np.vstack([ends, least_shared(low[:-apart][both], low[apart:][both], percent)]))
        if found:
            pairs, shared = np.unique(np.hstack(found), axis=1, return_counts=True)
            yield from _batches("a b shared needed", [pairs[0], pairs[1], shared, pairs[2]])

    def meet(batches):
        held, count = [], 0
        for batch in batches:
            held.append([pc.fill_null(column, NO_GROUP).to_numpy() for column in batch.columns])
            count += len(batch)
            if count > CHAIN_ROWS:
                rows = [np.concatenate(column) for column in zip(*held)]
                # The last shingle may go on in the next batch.
                whole = np.searchsorted(rows[0], rows[0][-1])
                yield from pair(*(column[:whole] for column in rows))
                held, count = [[column[whole:] for column in rows]], count - whole
        if count:
            yield from pair(*map(np.concatenate, zip(*held)))

    met = chains(profiles, percent).repartition("shingle").sortWithinPartitions("shingle", "low", "high", "a", "b")
    pairs = met.mapInArrow(meet, "a long, b long, shared long, needed long").where("a <> b")
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("needed").alias("needed")).where("shared >= needed").select("a", "b")


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size over hashed ids; it may let others pass, never loses one."""
    place = F.xxhash64("doc_id").bitwiseAND((1 << ID_BITS) - 1)
    bits = (
        ids.select(F.shiftright(place, 5).alias("word"), F.expr("1L << int(xxhash64(doc_id) & 31)").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (ID_BITS - 5), np.uint32)
    bitmap[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return bitmap


def shingle_sets(docs: DataFrame, ids: DataFrame, width: int = WORDS) -> DataFrame:
    """(doc_id, shingles) of the texts named in `ids` and a few others, without moving any text."""
    shared = docs.sparkSession.sparkContext.broadcast(_id_filter(ids))

    def collect(batches):
        bitmap = shared.value
        for batch in batches:
            place = batch.column(2).to_numpy()
            named = (bitmap[place >> 5] >> (place & 31).astype(np.uint32)) & 1
            batch = batch.filter(pa.array(named.astype(bool)))
            if batch.num_rows:
                found = [value.astype(np.int64) for _, value in _sets(batch.column(1), width)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
                )

    place = F.xxhash64(F.col("doc_id").cast("long")).bitwiseAND((1 << ID_BITS) - 1)
    return with_texts(docs).select("doc_id", "text", place.alias("place")).mapInArrow(collect, "doc_id long, shingles array<long>")


def linked_within(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links (a, b) that connect exactly what all links among `sets` connect.

    Walks the links breadth first: a text is compared with those not yet
    reached, so a tight group of near copies costs about one comparison each.
    """
    size = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(size)])
    mark = np.zeros(token.max() + 1, bool)
    rest = np.arange(len(sets))
    flat, starts = token, bounds[:-1]
    links, reached = [], []
    while len(rest):
        if reached:
            x = reached.pop()
        else:
            x, rest = rest[0], rest[1:]
            flat, starts = flat[size[x] :], starts[1:] - size[x]
            if not len(rest):
                break
        own = token[bounds[x] : bounds[x + 1]]
        mark[own] = True
        both = np.add.reduceat(mark[flat], starts, dtype=np.int64)
        mark[own] = False
        near = 100 * both >= percent * (size[x] + size[rest] - both)
        if near.any():
            links += [(int(ids[x]), int(ids[y])) for y in rest[near]]
            reached += list(rest[near])
            flat = flat[np.repeat(~near, size[rest])]
            rest = rest[~near]
            starts = np.concatenate([[0], np.cumsum(size[rest])[:-1]]).astype(np.int64) if len(rest) else starts[:0]
    return links


def near_duplicate_groups(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that a text reaches over links, itself
    included.  Only doc_id and text are read, so other columns may have any
    name.  Repeated rows stay and get the same answer.
    """
    profiles = stored(text_profiles(docs, shingle_ranks(docs, width), width, percent), "profiles")
    sets = stored(
        profiles.where("n_shingles > 0").groupBy("content", "group", "n_shingles").agg(F.min("doc_id").alias("doc_id")),
        "sets",
    )
    n_sets = sets.count()
    chained = bounded(connected(group_links(profiles, percent)), n_sets)
    placed = sets.join(chained, sets["group"] == chained.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "group").alias("family")
    )
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    families = placed.groupBy("family").agg(F.count("*").alias("texts"), blocks.alias("blocks")).where("texts > 1")
    open_sets = stored(placed.join(bounded(families, n_sets), "family"), "open-sets")

    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = F.expr("transform(sequence(0L, blocks - 1), x -> struct(least(x, block) AS low, greatest(x, block) AS high))")
    shared = (
        bounded(open_sets, open_sets.count())
        .withColumn("block", block)
        .select("family", "doc_id", "n_shingles", F.explode(pairs).alias("pair"))
        .join(shingle_sets(docs, open_sets, width), "doc_id")
        .where(F.size("shingles") == F.col("n_shingles"))
        .select("family", "pair.low", "pair.high", "doc_id", "shingles")
    )

    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        ids, first = np.unique(ids, return_index=True)
        column = group["shingles"].combine_chunks()
        found = linked_within(ids, [column[int(k)].values.to_numpy() for k in first], percent) if len(ids) > 1 else []
        return pa.table({name: pa.array([link[k] for link in found], pa.int64()) for k, name in enumerate("ab")})

    linked = bounded(connected(shared.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")), n_sets)
    labels = stored(
        sets.join(linked, sets.doc_id == linked.node, "left").select(
            "content", "group", F.coalesce("label", "doc_id").alias("component")
        ),
        "labels",
    )
    return (
        profiles.join(bounded(labels, n_sets), ["content", "group"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without those that have a near duplicate with a smaller doc_id.

    Of rows that repeat both doc_id and text, one stays; different texts with the
    same doc_id stay or go together.  A text without a doc_id stays only if no
    text with one is near, and once.  Texts without words have no duplicates and
    stay.
    """
    # Ids made from texts are larger than usual ones, so documents with an id come first.
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62))
    groups = stored(near_duplicate_groups(docs.select(key.alias("doc_id"), "text")), "groups")
    dropped = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    repeated = groups.where("component_id = doc_id AND n_shingles > 0").groupBy(F.col("doc_id").alias("repeated_id")).count()
    dropped, repeated = stored(dropped, "dropped"), stored(repeated.where("count > 1").select("repeated_id"), "repeated")
    kept = docs.join(dropped, key == dropped.dropped_id, "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, key == repeated.repeated_id, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, key == repeated.repeated_id, "left_anti").unionAll(once)
