"""Sampled segmentations: exact decoding, distinct samples and their frequencies."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from partmend.llm.segmentation import Vocabulary, decoded, read_vocabulary, sample_texts, segmented
from partmend.llm.textarrays import slices

TEXTS = [None, "", " ", "a", "Hello  world\n\n", "tab\there ▁ ünï 日本語 😀", " lead", "x" * 3000, "the cat " * 4000, "\0 nul"]


def test_round_trip_and_distinct(spark):
    vocabulary = read_vocabulary()
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, pieces int")
    rows = decoded(segmented(docs.repartition(3), vocabulary, 4), vocabulary).collect()
    for row in rows:
        assert row.text == (TEXTS[row.doc_id] or "") and row.log_inclusion <= 0
    found = Counter((r.doc_id, tuple(r.pieces)) for r in rows)
    assert max(found.values()) == 1
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    again = segmented(docs.coalesce(1), vocabulary, 4).collect()
    assert {(r.doc_id, r.sample, tuple(r.pieces)) for r in rows} == {(r.doc_id, r.sample, tuple(r.pieces)) for r in again}


def test_frequencies_match_sampling_without_replacement():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b" ab"]
    weight = np.array([3, 2, 1, 4, 2, 1.5])
    log_prob = np.log(np.append(weight, np.full(256, 1e-9)))
    vocabulary = Vocabulary((*pieces, *(bytes([b]) for b in range(256))), tuple(range(6, 262)), tuple(log_prob))
    ways = {(0, 1, 2): 6, (0, 4): 6, (3, 2): 4, (5,): 1.5}
    total = sum(ways.values())
    n = 20000
    texts = next(iter(slices(pa.array(["ab"] * n), 1 << 30)))
    found = sample_texts(texts, np.arange(n), vocabulary, 2)
    pairs = Counter()
    by_row = {}
    for row, number, path, log_p, _ in found:
        by_row.setdefault(row, {})[number] = tuple(path.tolist())
        assert math.isclose(log_p, math.log(ways[tuple(path.tolist())] / total), abs_tol=1e-9)
    pairs.update((v[1], v[2]) for v in by_row.values())
    for a, p in ways.items():
        for b, q in ways.items():
            if a != b:
                expected = p / total * q / (total - p)
                assert abs(pairs[a, b] / n - expected) < 0.015, (a, b)


def test_few_segmentations_are_all_given():
    pieces = [b" ", b"a", b" a"]
    vocabulary = Vocabulary((*pieces, *(bytes([b]) for b in range(256))), tuple(range(3, 259)), (-1.0,) * 259)
    texts = next(iter(slices(pa.array(["a"]))))
    found = sample_texts(texts, np.array([7]), vocabulary, 9)
    assert {tuple(f[2].tolist()) for f in found} == {(0, 1), (2,)} and all(f[4] == 0 for f in found)
