"""The shingle join against a comparison of all pairs."""

import random

import numpy as np

from partmend.llm import shingle_join
from partmend.llm.shingle_join import chains, group_links, least_shared, near_duplicate_groups
from partmend.llm.tables import connected
from tests.helpers import final_plan


def shingle_set(text):
    for char in "\t\n\x0b\x0c\r":
        text = (text or "").replace(char, " ")
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split(" ")
    found = [w for w in low if w]
    if not found:
        return set()
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or {tuple(found)}


def brute_force(rows):
    ids, sets = [r[0] for r in rows], [shingle_set(r[1]) for r in rows]
    label = list(ids)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return {(i, len(s), c) for i, s, c in zip(ids, sets, label)}


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{k}é" for k in range(400)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(30))
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "one two"), (904, "ONE\ntwo"), (905, "two one"), (906, "a b c d e")]
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 60, 150]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 40) + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            text = " ".join(copy) + (" " + passage if family % 3 == 0 else "")
            rows.append((1000 - len(rows) * 7, text if rng.random() < 0.8 else text.upper().replace("É", "é")))
    rows.append((5, " ".join(rng.choice(vocabulary) for _ in range(30000))))
    return rows


def test_matches_all_pairs(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, component_id string, n_shingles int")
    got = near_duplicate_groups(docs.repartition(5)).collect()
    assert {tuple(r) for r in got} == brute_force(rows) and len(got) == len(rows)


def test_blocks_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 300)
    rows = made_up_texts()[:-1]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_row_of_each_group_stays(spark):
    from partmend.llm.shingle_join import without_near_duplicates

    first, second, third = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(1, first), (1, first), (2, first + " end"), (None, first), (None, second), (None, second), (None, second + " end"), (4, third), (None, None), (5, "")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 5
    assert {r.doc_id for r in kept} == {1, 4, 5, None}
    assert sum((r.text or "").startswith(second) for r in kept) == 1


def test_a_hot_shingle_leaves_each_task_as_one_row(spark):
    rows = [([7, group * 10 + 8], group, 100 + group % 30) for group in range(3000)] + [([7], 5000, 300), ([7], 5001, 300), (None, 6000, 100)]
    profiles = spark.createDataFrame(rows, "prefix array<long>, group long, n_shingles long").repartition(6).cache()
    assert 7 <= chains(profiles).where("shingle = 7 AND low IS NOT NULL").count() <= 12
    labels = {r.node: r.label for r in connected(group_links(profiles)).collect()}
    assert labels == {group: 0 for group in range(3000)}


def test_pairs_need_enough_common_shingles(spark):
    """Texts that share a passage only are no pair; near copies are, whatever else shares their shingles."""
    rng = random.Random(3)
    passage = list(range(10))
    rows = [([*passage, *(rng.randrange(100, 10**9) for _ in range(91))], group, 400) for group in range(5)]
    near = [rng.randrange(100, 10**9) for _ in range(101)]
    rows += [(near, 10, 400), ([*near[:60], *(rng.randrange(100, 10**9) for _ in range(41))], 11, 400)]
    profiles = spark.createDataFrame(rows, "prefix array<long>, group long, n_shingles long").repartition(3)
    assert {(r.a, r.b) for r in group_links(profiles).collect()} == {(10, 11)}


def test_least_shared_is_a_lower_bound():
    """Over random pairs of linking sets with their prefixes in a common order."""
    rng = random.Random(8)
    for _ in range(3000):
        both = rng.randrange(1, 60)
        a = set(rng.sample(range(200), both))
        b = {x for x in a if rng.random() < 0.95} | set(rng.sample(range(200), rng.randrange(0, both // 4 + 1)))
        if b and 100 * len(a & b) >= 75 * len(a | b):
            first, second = (set(sorted(s)[: len(s) - -(-75 * len(s) // 100) + 1]) for s in (a, b))
            assert len(first & second) >= least_shared(np.array([len(a)]), np.array([len(b)]))[0]


def test_many_texts_are_not_joined_through_the_driver(spark, monkeypatch):
    # Texts made up for the test: ten different ones, three times each.
    rows = [(k, " ".join(f"w{k % 10}x{i}" for i in range(12))) for k in range(30)]
    monkeypatch.setattr("partmend.workspace.BROADCAST_ROWS", 0)
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert "Broadcast" not in final_plan(groups)
    assert {row.doc_id: row.component_id for row in groups.collect()} == {k: k % 10 for k in range(30)}
