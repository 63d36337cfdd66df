"""Packing tokenized texts into sequences of fixed length by a best-fit plan over lengths.

Every text becomes its token ids and one end id.  Only texts longer than a
sequence are cut, into pieces of full length and a rest.  Then:

1. Pieces are counted by length.  There are at most as many counts as a
   sequence has tokens, however large the table is.
2. Best fit, longest pieces first, runs over these counts instead of pieces:
   a piece goes where the least space is left that it fits into.  All pieces
   of one length that fill alike sequences take one step together, so the plan
   is a short list of runs of slots.
3. Pieces are ranked within their length, and take the slot of their rank.
   A rank is the place of the piece among those of its length in its task, plus
   the number of such pieces in earlier tasks, so no length is ever sorted or
   gathered, even if a third of all pieces share it.

A null or empty text is one piece, the end id alone.  Repeated rows are packed
once each.  Only doc_id and text are read.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partmend.llm.tables import stored, with_texts

SEQUENCE = 2048
END_ID = 0
KNOWN_WORDS = 800_000
NEW_WORDS = 20_000
GROUP_BYTES = 4 << 20
# A letter, punctuation and the end of a word.  Signs that may end a special token, such as ">" and "]", are left out,
# and so are the few letters that end in a combining mark once they are normalised.
WORD_END = (
    r"([^\PL\x{130}\x{958}-\x{95f}\x{9dc}-\x{9df}\x{a33}-\x{a36}\x{a59}-\x{a5e}\x{b5c}\x{b5d}\x{f43}-\x{f69}\x{fb1d}-\x{fb4e}])"
    r"([!\"#$%&'()*+,./:;=?@-]+)($|[\t-\r ])"
)

_known: dict[str, tuple[pa.Array, pa.ListArray]] = {}


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default of word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _is_plain(word: str) -> bool:
    """Whether a word is made of letters only, also once it is normalised."""
    return unicodedata.normalize("NFC", word).lower().isalpha()


def _id_lists(encoded: list) -> pa.ListArray:
    """The ids of each encoded text."""
    bounds = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
    ids = np.fromiter(chain.from_iterable(found.ids for found in encoded), np.uint32, bounds[-1])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))


def encoder(tokenizer: str):
    """A function that turns a column of texts into the ids of each, as little-endian 32-bit numbers.

    For tokenizers that split texts at white space and between letters and
    punctuation, and mark the last token of a word.  Punctuation at the end of a
    word counts as a word of its own.  Each different word is encoded once, plain
    ones many at a time, and the ids of known words are kept for later texts.
    Texts are put together from these ids as whole columns, so many texts at a
    time take far less than one by one.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_str(tokenizer)
    suffix = json.loads(tokenizer)["model"]["end_of_word_suffix"]
    vocabulary = model.get_vocab()
    last = np.zeros(max(vocabulary.values()) + 1, bool)
    last[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def learned(words: list[str]) -> tuple[pa.Array, pa.ListArray]:
        plain = [word for word in words if _is_plain(word)]
        parts = [" ".join(plain[k : k + 2000]) for k in range(0, len(plain), 2000)]
        ids = _id_lists(model.encode_batch_fast(parts, add_special_tokens=False)).values
        ends = np.flatnonzero(last[ids.to_numpy()]) + 1
        if len(ends) != len(plain):  # the tokenizer knows fewer letters than Python
            plain, ends, ids = [], ends[:0], ids[:0]
        joined = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), ids)
        taken = set(plain)
        others = [word for word in words if word not in taken]
        single = _id_lists(model.encode_batch_fast(others, add_special_tokens=False))
        return pa.array(plain + others, pa.string()), pa.concat_arrays([joined, single])

    def encode(texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.fill_null(texts, ""), WORD_END, r"\1 \2\3"))
        coded = split.values.dictionary_encode()
        words, ids = _known.get(tokenizer) or learned([])
        at = pc.index_in(coded.dictionary, words)
        if len(words) + at.null_count > KNOWN_WORDS:
            words, ids = learned([])
            at = pc.index_in(coded.dictionary, words)
        if at.null_count:
            new = coded.dictionary.filter(pc.is_null(at))
            parts = [learned(new.slice(k, NEW_WORDS).to_pylist()) for k in range(0, len(new), NEW_WORDS)]
            new, new_ids = map(pa.concat_arrays, zip(*parts))
            at = pc.coalesce(at, pc.add(pc.index_in(coded.dictionary, new), pa.scalar(len(words), pa.int32())))
            words, ids = pa.concat_arrays([words, new]), pa.concat_arrays([ids, new_ids])
            _known[tokenizer] = words, ids
        found = ids.take(at.take(coded.indices))
        raw = found.flatten().to_numpy().astype("<u4", copy=False)
        bounds = found.offsets.to_numpy()[split.offsets.to_numpy()]
        return [raw[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    return encode


def _grouped(batches):
    """Join small batches to groups of up to GROUP_BYTES."""
    group, held = [], 0
    for batch in batches:
        if group and held + batch.nbytes > GROUP_BYTES:
            yield pa.concat_batches(group)
            group, held = [], 0
        group.append(batch)
        held += batch.nbytes
    if group:
        yield pa.concat_batches(group)


def text_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """The pieces of every text: doc_id, piece, start, length, ids, and their `place` among those of this length in task `part`."""

    def cut(batches):
        encode = encoder(tokenizer)
        seen = np.zeros(size + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in _grouped(batches):
            ids = [found + END_ID.to_bytes(4, "little") for found in encode(batch.column(1))]
            total = np.array([len(found) // 4 for found in ids], np.int64)
            pieces = -(-total // size)
            row = np.repeat(np.arange(len(ids)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(total[row] - piece * size, size)
            order = np.argsort(length, kind="stable")
            kinds, first, count = np.unique(length[order], return_index=True, return_counts=True)
            place = np.empty(len(row), np.int64)
            place[order] = np.arange(len(row)) - np.repeat(first - seen[kinds], count)
            seen[kinds] += count
            bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * size),
                    pa.array(length),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                    pa.array(np.full(len(row), part, np.int32)),
                    pa.array(place),
                ],
                names=["doc_id", "piece", "start", "length", "ids", "part", "place"],
            )

    schema = "doc_id long, piece int, start long, length long, ids array<int>, part int, place long"
    return with_texts(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def slot_plan(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for `counts` pieces of each length, as runs (length, first, slots, each, sequence, offset).

    Of its length, the pieces ranked `first` and on take the `slots` of a run:
    `each` of them side by side from `offset` in `sequence`, then as many in the
    next one.  A sequence is visited again only with less than half its earlier
    space, so the number of runs depends on `size` alone.
    """
    space: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    runs, used = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        room = length
        while left:
            while room < size and not space[room]:
                room += 1
            each = room // length
            if space[room]:
                first, alike = space[room].pop()
            else:
                first, alike = used, -(-left // each)
                used += alike
            full = min(alike, left // each)
            last = min(each - 1, left - full * each) if full < alike else 0
            for taken, start, sequences in ((each, first, full), (last, first + full, 1)):
                if taken and sequences:
                    runs.append((length, rank, taken * sequences, taken, start, size - room))
                    space[room - taken * length].append((start, sequences))
                    rank += taken * sequences
                    left -= taken * sequences
            rest = alike - full - (last > 0)
            if rest:
                space[room].append((first + full + (last > 0), rest))
    return runs


def packed(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Every piece with its ids and its slot: doc_id, piece, start, ids, sequence_id, offset."""
    pieces = stored(text_pieces(docs, tokenizer, size), "pieces")
    tasks = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    counts = {row.length: row.n for row in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(
        slot_plan(counts, size), "length long, first long, slots long, each long, sequence long, offset long"
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = tasks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    taken = (
        ranked.join(runs, "length")
        .where("first < before + n AND before < first + slots")
        .groupBy("length", "part")
        .agg(F.array_sort(F.collect_list(F.struct((F.col("first") - F.col("before")).alias("first"), "each", "sequence", "offset"))).alias("runs"))
    )
    slots = stored(taken, "slots")
    return (
        pieces.join(slots, ["length", "part"])
        .withColumn("run", F.expr("element_at(filter(runs, r -> r.first <= place), -1)"))
        .select(
            "doc_id",
            "piece",
            "start",
            "ids",
            F.expr("run.sequence + (place - run.first) div run.each").alias("sequence_id"),
            F.expr("run.offset + (place - run.first) % run.each * length").alias("offset"),
        )
    )


def packing_report(slots: DataFrame) -> DataFrame:
    """Where each piece lies, with its length and a checksum of its ids instead of the ids."""

    def check(batches):
        for batch in batches:
            ids = batch.column("ids")
            bounds = ids.offsets.to_numpy()
            raw = ids.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(bounds, bounds[1:])]
            columns = [*batch.columns[:3], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64()), *batch.columns[4:]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return slots.select("doc_id", "piece", "start", "ids", "sequence_id", "offset").mapInArrow(
        check, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
