"""Sampled SentencePiece segmentations of texts, without replacement, and their decoding.

A text has many segmentations into pieces of a vocabulary.  Each is as likely
as the product of its pieces' probabilities, which fall with a piece's rank in
the vocabulary.  Adding Gumbel noise to the log-probability of every
segmentation and taking the k largest draws k different ones, each in
proportion to its probability among those left.

The search never lists segmentations.  Sums over all ways to finish a word
give exact probabilities for each next piece, so a walk from left to right
finds the best perturbed segmentation.  At every step it leaves behind the set
of segmentations that turn off there, with the largest perturbed value in that
set.  The next sample comes from the best such set.  The value of the best set
left after k samples gives each sample's chance to be included.

All noise is a hash of the row's doc_id and the place in the text, so results
do not depend on how rows are spread over tasks.  Pieces never cross from a
word into the space after it, so a text is a row of small lattices, one per
word.  Characters without a piece of their own become byte pieces, and decoding
gives back exactly the text.  An empty or null text has one segmentation,
without pieces; a text with fewer than k segmentations gives all it has.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.llm.tables import with_texts
from partmend.llm.textarrays import Texts, mix, range_hashes, slices

SAMPLES = 2
SLICE = 1 << 19
NOISE = 23.0
WINDOW = 96
_SPACE = 32
_SCHEMA = "doc_id long, sample int, pieces array<int>, log_prob double, log_inclusion double"


@dataclass(frozen=True)
class Vocabulary:
    """Bytes of each piece by id, with word marks as spaces, and the ids of the 256 byte pieces."""

    pieces: tuple[bytes, ...]
    byte_ids: tuple[int, ...]
    log_prob: tuple[float, ...]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Vocabulary of a SentencePiece model with byte pieces, by default the one in TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.get_piece_size()
    pieces, byte_ids = [b""] * size, [-1] * 256
    for k in range(size):
        if model.is_byte(k):
            value = int(model.id_to_piece(k)[1:-1], 16)
            byte_ids[value], pieces[k] = k, bytes([value])
        elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
            pieces[k] = model.id_to_piece(k).replace("▁", " ").encode()
    if min(byte_ids) < 0:
        raise ValueError("the model has no byte pieces, so some texts could not be encoded")
    if any(b" " in piece.lstrip(b" ") for piece in pieces):
        raise ValueError("the model has pieces that reach over a space into the next word")
    ranks = np.argsort(np.argsort([-model.get_score(k) for k in range(size)], kind="stable"))
    weight = 1 / (ranks + 10.0)
    weight[list(byte_ids)] = 1 / (size + 10.0)
    return Vocabulary(tuple(pieces), tuple(byte_ids), tuple(np.log(weight / weight.sum())))


@lru_cache(maxsize=2)
def _trie(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transitions [node, column of a byte], the column of each byte, and the piece that ends at a node."""
    whole = [(k, p) for k, p in enumerate(vocabulary.pieces) if p and k not in set(vocabulary.byte_ids)]
    used = sorted({b for _, p in whole for b in p})
    column = np.zeros(256, np.int64)
    column[used] = np.arange(1, len(used) + 1)
    nodes: dict[bytes, int] = {b"": 0}
    for _, piece in whole:
        for end in range(1, len(piece) + 1):
            nodes.setdefault(piece[:end], len(nodes))
    step = np.zeros((len(nodes), len(used) + 1), np.min_scalar_type(len(nodes)))
    for prefix, node in nodes.items():
        if prefix:
            step[nodes[prefix[:-1]], column[prefix[-1]]] = node
    ends = np.full(len(nodes), -1, np.int32)
    for k, piece in whole:
        ends[nodes[piece]] = k
    return step, column, ends


@dataclass
class Lattice:
    """Edges of many words' lattices, those of one place together, with chances that add up to one."""

    first: np.ndarray
    count: np.ndarray
    start: np.ndarray
    to: np.ndarray
    piece: np.ndarray
    log_chance: np.ndarray
    upto: np.ndarray


def _lattice(data: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """Lattices over `data`, in which each word is followed by one filler byte; `ends` are the fillers' places."""
    step, column, piece_at = _trie(vocabulary)
    log_prob, byte_ids = np.array(vocabulary.log_prob), np.array(vocabulary.byte_ids)
    place = np.arange(len(data))
    end = ends[np.searchsorted(ends, place)]
    inside = place < end
    head = inside & ((data & 0xC0) != 0x80)
    width = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
    whole = np.zeros(len(data), bool)
    at, node, length = np.flatnonzero(head), np.zeros(head.sum(), np.int64), 0
    columns = column[data]
    edges = []
    while len(at):
        node = step[node, columns[at + length]]
        length += 1
        alive = node > 0
        at, node = at[alive], node[alive]
        piece = piece_at[node]
        found = piece >= 0
        edges.append((at[found], np.full(found.sum(), length), piece[found]))
        whole[at[found & (width[at] == length)]] = True
        more = at + length < end[at]
        at, node = at[more], node[more]
    covered = np.maximum.accumulate(np.where(head, place, 0))
    single = np.flatnonzero(inside & ~whole[covered])
    edges.append((single, np.ones(len(single), np.int64), byte_ids[data[single]]))
    start, length, piece = (np.concatenate([e[k] for e in edges]) for k in range(3))
    rest = end[start] - start
    order = np.argsort(rest * len(data) + start, kind="stable")
    start, length, piece, rest = start[order], length[order], piece[order], rest[order]
    to, value = start + length, log_prob[piece]
    opens = np.flatnonzero(np.concatenate([[True], start[1:] != start[:-1]]))
    count = np.diff(np.append(opens, len(start)))
    total = np.zeros(len(data))
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(rest[opens]) > 0, [True]]))
    for low, high in zip(cuts[:-1], cuts[1:]):
        a, b = opens[low], opens[high] if high < len(opens) else len(start)
        ways = value[a:b] + total[to[a:b]]
        most = np.maximum.reduceat(ways, opens[low:high] - a)
        sums = np.add.reduceat(np.exp(ways - np.repeat(most, count[low:high])), opens[low:high] - a)
        total[start[opens[low:high]]] = most + np.log(sums)
    log_chance = value + total[to] - total[start]
    upto = np.exp(log_chance)
    for turn in range(1, int(count.max(initial=0))):
        later = opens[count > turn] + turn
        upto[later] += upto[later - 1]
    first, counts = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
    first[start[opens]], counts[start[opens]] = opens, count
    return Lattice(first, counts, start, to, piece, log_chance, upto)


def _uniform(seed: np.ndarray, *parts, bits: int = 53) -> np.ndarray:
    """Numbers between 0 and 1 that depend on nothing but the arguments."""
    for part in parts:
        seed = mix(seed + np.asarray(part).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    return ((seed >> np.uint64(64 - bits)).astype(np.float64) + 0.5) / (1 << bits)


def _walk(lattice: Lattice, places: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw a way from each place to its end; returns the edges taken, in order, and their number per way."""
    who, at, steps, turn = np.arange(len(places)), places, [], 0
    who, at = who[at < ends], at[at < ends]
    number = np.zeros(len(places), np.int64)
    while len(who):
        edge, last = lattice.first[at], lattice.first[at] + lattice.count[at] - 1
        open_ = np.flatnonzero(edge < last)
        u = _uniform(seeds[who[open_]], turn)
        while len(open_):
            further = (u > lattice.upto[edge[open_]]) & (edge[open_] < last[open_])
            open_, u = open_[further], u[further]
            edge[open_] += 1
        steps.append((who, edge))
        number[who] += 1
        at, turn = lattice.to[edge], turn + 1
        more = at < ends[who]
        who, at = who[more], at[more]
    offset = np.concatenate([[0], np.cumsum(number)[:-1]])
    path = np.empty(number.sum(), np.int64)
    for turn, (who, edge) in enumerate(steps):
        path[offset[who] + turn] = edge
    return path, number


@dataclass
class Sample:
    """One segmentation: its edges, the word of each, and the perturbed log-probability."""

    edges: np.ndarray
    words: np.ndarray
    value: float


def _left_behind(
    lattice: Lattice, samples: list[Sample], since: np.ndarray, seeds: np.ndarray, turns: np.ndarray, most: int
) -> list[list[tuple]]:
    """Per sample, the `most` best sets of segmentations that turn off it at step `since` or later.

    A set's value exceeds its log-mass by less than NOISE, and the mass falls
    with every step, so a sample is done once no later set can be among its best.
    """
    before = np.array([lattice.log_chance[s.edges[:k]].sum() if k else 0.0 for s, k in zip(samples, since)])
    value_of = np.array([s.value for s in samples])
    found: list[list[tuple]] = [[] for _ in samples]
    rows, since = np.arange(len(samples)), since.copy()
    while len(rows):
        parts = [samples[r].edges[since[r] : since[r] + WINDOW] for r in rows]
        size = np.array([len(part) for part in parts])
        column = np.arange(WINDOW)
        given = column < size[:, None]
        edges = np.zeros(given.shape, np.int64)
        edges[given] = np.concatenate(parts)
        chance = np.where(given, np.minimum(lattice.log_chance[edges], 0), 0)
        sums = before[rows, None] + np.cumsum(chance, 1)
        step = since[rows, None] + column
        several = chance < -1e-12
        with np.errstate(divide="ignore"):
            mass = sums - chance + np.log(-np.expm1(chance))
        noise = -np.log(_uniform(np.repeat(seeds[rows, None], WINDOW, 1), turns[rows, None] + 1, step + (1 << 40), bits=32))
        value = np.where(several, mass - np.log(noise + np.exp(mass - value_of[rows, None])), -np.inf)
        best = np.argsort(-value, 1, kind="stable")[:, :most]
        before[rows] = sums[:, -1]
        more = []
        for k, r in enumerate(rows.tolist()):
            new = [(-float(value[k, c]), int(turns[r]), int(step[k, c]), ()) for c in best[k] if value[k, c] > -np.inf]
            found[r] = heapq.nsmallest(most, found[r] + new)
            since[r] += WINDOW
            done = len(found[r]) == most and before[r] + NOISE < -found[r][-1][0]
            more.append(since[r] < len(samples[r].edges) and not done)
        rows = rows[np.array(more)]
    return found


def _word_lattices(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, vocabulary: Vocabulary
) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """A lattice that holds each different word once, and where every word begins and ends in it."""
    _, first, which = np.unique(range_hashes(data, start, end), return_index=True, return_inverse=True)
    size = (end - start)[first]
    upto = np.cumsum(size + 1)
    source = np.arange(upto[-1]) + np.repeat(start[first] - (upto - size - 1), size + 1)
    fillers = upto - 1
    source[fillers] = 0
    joined = data[source]
    joined[fillers] = 0
    return _lattice(joined, fillers, vocabulary), (fillers - size)[which], fillers[which]


def sample_texts(texts: Texts, ids: np.ndarray, vocabulary: Vocabulary, samples: int) -> list[tuple]:
    """(row, sample number, piece ids, log-probability, log of the inclusion chance) for each text."""
    full = np.diff(texts.bounds) > 0
    data = np.insert(texts.data, texts.bounds[:-1][full], _SPACE)
    bounds = texts.bounds + np.concatenate([[0], np.cumsum(full)])
    first = data == _SPACE
    first[1:] &= data[:-1] != _SPACE
    first[bounds[:-1][full]] = True
    start = np.flatnonzero(first)
    end = np.append(start[1:], len(data))
    text = np.searchsorted(bounds, start, "right") - 1
    number = np.diff(np.searchsorted(start, bounds))
    word_seed = mix(ids.astype(np.uint64))[text] + (np.arange(len(start)) - (np.cumsum(number) - number)[text]).astype(np.uint64)
    if not len(start):
        return [(row, 1, np.zeros(0, np.int32), 0.0, 0.0) for row in range(texts.rows)]
    lattice, begin, finish = _word_lattices(data, start, end, vocabulary)
    path, steps = _walk(lattice, begin, finish, word_seed)
    words, cuts = np.repeat(np.arange(len(start)), steps), np.cumsum(number)
    edge_cuts = np.concatenate([[0], np.cumsum(steps)])[np.concatenate([[0], cuts])]
    seeds = mix(ids.astype(np.uint64) ^ np.uint64(0xA5A5A5A5))
    values = -np.log(-np.log(_uniform(seeds, 0)))
    parts = [slice(a, b) for a, b in zip(edge_cuts[:-1], edge_cuts[1:])]
    drawn = [[Sample(path[part], words[part], float(value))] for part, value in zip(parts, values)]
    zeros = np.zeros(texts.rows, np.int64)
    open_sets = _left_behind(lattice, [d[0] for d in drawn], zeros, seeds, zeros, samples)
    for turn in range(1, samples):
        turning = []
        for row in range(texts.rows):
            if not open_sets[row]:
                continue
            value, source, step, taken = heapq.heappop(open_sets[row])
            old = drawn[row][source]
            here = int(old.edges[step])
            place = int(lattice.start[here])
            edges = np.arange(lattice.first[place], lattice.first[place] + lattice.count[place])
            chance = np.exp(lattice.log_chance[edges])
            used = (*taken, here)
            chance[np.isin(edges, used)] = 0
            pick = float(_uniform(seeds[row : row + 1], turn, 1 << 50)[0]) * chance.sum()
            new = int(edges[min(np.searchsorted(np.cumsum(chance), pick), np.flatnonzero(chance)[-1])])
            left = chance.sum() - np.exp(lattice.log_chance[new])
            prefix = float(lattice.log_chance[old.edges[:step]].sum())
            if left > 1e-12 and np.count_nonzero(chance) > 1:
                mass = prefix + np.log(left)
                noise = -np.log(_uniform(seeds[row : row + 1], turn, 1 << 51)[0])
                heapq.heappush(open_sets[row], (-float(mass - np.log(noise + np.exp(mass + value))), source, step, (*taken, new)))
            turning.append((row, old, step, new, -value))
        if not turning:
            break
        at, to, seed, owner = [], [], [], []
        for row, old, step, new, _ in turning:
            word, last = int(old.words[step]), int(cuts[row])
            at.append(np.concatenate([[lattice.to[new]], begin[word + 1 : last]]))
            to.append(finish[word:last])
            seed.append(mix(word_seed[word:last] + np.uint64(turn)))
            owner.append(np.arange(word, last))
        path, steps = _walk(lattice, np.concatenate(at), np.concatenate(to), np.concatenate(seed))
        words = np.repeat(np.concatenate(owner), steps)
        upto = np.concatenate([[0], np.cumsum(steps)])[np.concatenate([[0], np.cumsum([len(a) for a in at])])]
        for k, (row, old, step, new, value) in enumerate(turning):
            part = slice(upto[k], upto[k + 1])
            edges = np.concatenate([old.edges[:step], [new], path[part]])
            owners = np.concatenate([old.words[: step + 1], words[part]])
            drawn[row].append(Sample(edges, owners, value))
        rows = np.array([row for row, *_ in turning])
        since = np.array([step + 1 for _, _, step, _, _ in turning])
        numbers = np.array([len(drawn[row]) - 1 for row in rows])
        for row, new_sets in zip(rows, _left_behind(lattice, [drawn[r][-1] for r in rows], since, seeds[rows], numbers, samples)):
            open_sets[row] = sorted(open_sets[row] + new_sets)
    result = []
    for row in range(texts.rows):
        limit = -open_sets[row][0][0] if open_sets[row] else -np.inf
        for k, sample in enumerate(drawn[row]):
            log_prob = float(lattice.log_chance[sample.edges].sum())
            above = log_prob - limit
            included = above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 700.0)))))
            result.append((row, k + 1, lattice.piece[sample.edges], log_prob, included))
    return result


def segmented(docs: DataFrame, vocabulary: Vocabulary, samples: int = SAMPLES) -> DataFrame:
    """`samples` different segmentations of every row of `docs`.

    Columns: doc_id, sample (from 1), pieces, log_prob and log_inclusion, the
    logarithm of the chance that the segmentation is among the samples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def sample(batches):
        for batch in batches:
            keys = batch.column(0)
            ids = keys.fill_null(0).to_numpy()
            for texts in slices(batch.column(1), SLICE):
                found = sample_texts(texts, ids[texts.first : texts.first + texts.rows], shared.value, samples)
                rows, number, pieces, log_prob, included = zip(*found)
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(np.array(rows) + texts.first)),
                        pa.array(number, pa.int32()),
                        pa.ListArray.from_arrays(offsets, np.concatenate(pieces).astype(np.int32)),
                        pa.array(log_prob, pa.float64()),
                        pa.array(included, pa.float64()),
                    ],
                    names=["doc_id", "sample", "pieces", "log_prob", "log_inclusion"],
                )

    return with_texts(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(sample, _SCHEMA)


def decoded(segmentations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`segmentations` with a column `text`: the exact text that `pieces` stand for (null: empty)."""
    shared = segmentations.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    @F.arrow_udf("string")
    def join(column: pa.Array) -> pa.Array:
        pieces = shared.value
        return pa.array([b"".join(pieces[k] for k in ids or ())[1:].decode() for ids in column.to_pylist()], pa.string())

    return segmentations.withColumn("text", join("pieces"))
