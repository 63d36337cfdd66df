"""The Merkle manifest against a tree that is built plainly, one level after the other."""

import hashlib
import random

import pytest

from partmend.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves, fanout):
    """Root and proofs, a proof being a list of (before, after)."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[k : k + fanout] for k in range(0, len(nodes), fanout)]
        for proof, place in zip(proofs, at):
            run, k = runs[place // fanout], place % fanout
            proof.append(("".join(run[:k]), "".join(run[k + 1 :])))
        at = [place // fanout for place in at]
        nodes = [digest(*run) for run in runs]
    return nodes[0], proofs


def fold(node, proof):
    for before, after in proof:
        node = digest(before, node, after)
    return node


def expected(rows, fanout):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row, row[4]), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {name: sorted(sources[name], key=lambda x: x[:3]) for name in names}
    trees = {name: tree([x[2] for x in ordered[name]], fanout) for name in names}
    root, last = tree([trees[name][0] for name in names], fanout)
    found = []
    for name, top in zip(names, last):
        subroot, proofs = trees[name]
        for (_, _, leaf, row), proof in zip(ordered[name], proofs):
            way = proof + top
            folded = fold(leaf_of(row, row[5]), way)
            found.append((row[0], leaf, subroot, root, digest(*[b + a for b, a in way]), folded, folded == root))
    return sorted(found, key=repr)


@pytest.mark.parametrize("fanout, sizes", [(2, (1, 8, 9, 75, 0)), (2, (23, 1, 64, 2, 5)), (3, (1, 200, 30, 28, 3)), (16, (1, 15, 40, 2, 0))])
def test_matches_plain_tree(spark, monkeypatch, fanout, sizes):
    monkeypatch.setattr(merkle, "FANOUT", fanout)
    monkeypatch.setattr(merkle, "BLOCK", fanout**3)
    rng = random.Random(sum(sizes))
    rows = []
    for source, size in zip((None, "b", "é", "B", ""), sizes):
        for _ in range(size):
            text = rng.choice([None, "", "Ünder A", "b:c", "x" * rng.randrange(3000)])
            now = text if rng.random() < 0.7 else rng.choice([None, "other"])
            rows.append((len(rows) * 7 % 1009, source, rng.choice(["en", None]), rng.choice([None, 5]), text, now, "clash"))
    rows.append((None, "b", None, None, None, None, "clash"))
    rng.shuffle(rows)
    columns = "doc_id long, source string, lang string, n_chars long, text string, text_now string, subroot string"
    found = merkle.audit(spark.createDataFrame(rows, columns).repartition(5)).collect()
    assert sorted((tuple(row) for row in found), key=repr) == expected(rows, fanout)


def test_repeated_rows_and_empty_table(spark):
    columns = "doc_id long, source string, lang string, n_chars long, text string, text_now string"
    rows = [(1, "a", "en", 1, "x", "x")] * 40
    docs = spark.createDataFrame(rows, columns)
    found = merkle.audit(docs).collect()
    assert len(found) == 40 and all(row.verified for row in found)
    assert merkle.audit(docs.limit(0)).collect() == []
