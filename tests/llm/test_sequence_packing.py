"""Packing of token pieces: exact ids, full coverage, gapless sequences and few of them."""

import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from partmend.llm.sequence_packing import encoder, packed, packing_report, read_tokenizer, slot_plan
from partmend.sources.tables import read_table
from tests.conftest import tables


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


def ids_of(encode, texts):
    return [list(memoryview(found).cast("I")) for found in encode(pa.array(texts, pa.string()))]


def test_words_encode_like_whole_texts(spark, tokenizer):
    texts = [row.text for row in read_table(spark, tables(), "documents").select("text").collect()]
    texts += ["don't stop, it'll  do…", "é ́x", "a b\x85c\x0bd", "<|endoftext|> x<|startoftext|>", "", None, "ΣΑΣ İI 12,5", "한국어 日本語\n🙂👍🏽"]
    whole = Tokenizer.from_str(tokenizer).encode_batch([text or "" for text in texts], add_special_tokens=False)
    assert ids_of(encoder(tokenizer), texts) == [found.ids for found in whole]


def test_punctuation_after_any_letter(tokenizer):
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha()]
    texts = [" ".join(f"a{letter}." for letter in letters[k : k + 100]) for k in range(0, len(letters), 100)]
    texts += ["x.. y'' don't. o's! it's' 's.", "<|endoftext|>. a<|endoftext|>! q", "e\u0301. e.\u0301 b", "**a** (b) [c]. {d}! e_f_. `g`."]
    whole = Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert ids_of(encoder(tokenizer), texts) == [found.ids for found in whole]


def test_words_before_punctuation_are_encoded_together(tokenizer, monkeypatch):
    encoded = []

    class Counting:
        def __init__(self, model):
            self.get_vocab = model.get_vocab
            self.model = model

        @classmethod
        def from_str(cls, text):
            return cls(Tokenizer.from_str(text))

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return self.model.encode_batch_fast(texts, **options)

    monkeypatch.setattr("tokenizers.Tokenizer", Counting)
    letters = "bcdfghjklm"
    words = [f"zq{a}{b}{c}" for a in letters for b in letters for c in letters]
    ids_of(encoder(tokenizer), [" ".join(f"{word}***" for word in words), " ".join(f"{word}?!" for word in words)])
    assert len(encoded) < 20


def test_forgotten_words_are_learned_again(tokenizer, monkeypatch):
    monkeypatch.setattr("partmend.llm.sequence_packing.KNOWN_WORDS", 5)
    monkeypatch.setattr("partmend.llm.sequence_packing.NEW_WORDS", 2)
    model, encode = Tokenizer.from_str(tokenizer), encoder(tokenizer)
    for text in ("sea storm, sea", "a 12 lighthouse keeper.", "sea", "storm one two three four five six seven 12!"):
        assert ids_of(encode, [text, text]) == [model.encode(text, add_special_tokens=False).ids] * 2


def test_words_with_letters_that_the_tokenizer_takes_for_signs(tokenizer):
    other = tokenizer.replace("[\\\\p{L}]+", "[a-z]+")
    found = Tokenizer.from_str(other).encode("storm über sea", add_special_tokens=False).ids
    assert found != Tokenizer.from_str(tokenizer).encode("storm über sea", add_special_tokens=False).ids
    assert ids_of(encoder(other), ["storm über sea"]) == [found]


def test_plan_size_does_not_follow_the_table():
    rng = random.Random(1)
    counts = {length: rng.randrange(1, 10**9) for length in range(1, 2049)}
    runs = slot_plan(counts)
    assert len(runs) < 100_000
    assert sum(run[2] for run in runs) == sum(counts.values())


def test_pieces_join_to_the_texts_ids(spark, tokenizer):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["sea", "storm", "ünder", "12"]) for _ in range(rng.choice([3, 9, 40, 90]))) for _ in range(60)]
    texts += [texts[0]] * 80 + [None, "", " \n", "lighthouse " * 5000]
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)] + [(None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(7)
    found = packed(docs, tokenizer, 64).collect()
    model = Tokenizer.from_str(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        pieces[row.doc_id].append((row.piece, row.start, row.ids))
        sequences[row.sequence_id].append((row.offset, len(row.ids)))
    for doc_id, text, *_ in rows:
        want = model.encode(text or "", add_special_tokens=False).ids + [0]
        assert sorted(pieces[doc_id]) == [(k, k * 64, want[k * 64 : k * 64 + 64]) for k in range(-(-len(want) // 64))]
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    total = sum(len(row.ids) for row in found)
    assert len(sequences) <= -(-total // 64) * 1.1 + 1
    assert packed(docs.limit(0), tokenizer).collect() == []


def test_report_checks_ids(spark):
    import struct
    import zlib

    slots = spark.createDataFrame([(1, 0, 0, [5, 49000, 0], 7, 3), (2, 0, 0, [0], 7, 0)], "doc_id long, piece int, start long, ids array<int>, sequence_id long, offset long")
    assert {tuple(row) for row in packing_report(slots).collect()} == {
        (1, 0, 0, 3, zlib.crc32(struct.pack("<3I", 5, 49000, 0)), 7, 3), (2, 0, 0, 1, zlib.crc32(bytes(4)), 7, 0),
    }
