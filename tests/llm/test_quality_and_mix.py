import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from partmend.llm import quality, source_mix
from partmend.llm.textarrays import slices
from partmend.sources.tables import read_table
from tests.conftest import tables


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(5)
    model = quality.FactorisationMachine(
        0.3, rng.normal(size=quality.FEATURES), rng.normal(0, 0.3, (quality.FEATURES, quality.FACTORS))
    )
    texts = next(slices(pa.array(["One two two THREE 4!", "", "x"])))
    x = quality.features(texts, np.array([20.0, -1.0, 1.0]))
    expected = []
    for k, start in enumerate(x.starts):
        part = slice(start, x.starts[k + 1] if k + 1 < len(x.starts) else None)
        index, value = x.index[part], x.value[part]
        total = model.bias + (model.weights[index] * value).sum()
        for i in range(len(index)):
            for j in range(i):
                total += model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j]
        expected.append(1 / (1 + np.exp(-total)))
    assert model.score(x) == pytest.approx(expected, rel=1e-5)


def test_held_out_labels_are_predicted(spark):
    docs, labels = (read_table(spark, tables("sf0.01"), name) for name in ("documents", "labels"))
    found = quality.scored(docs, labels).where("held_out").join(labels.where("quality IS NOT NULL"), "doc_id")
    right, n = found.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right / n >= 0.95


def _plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by sharing again and again until no source is above three times its size."""
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_, targets = float(sum(sizes.values())), set(sizes), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        if not full:
            return targets | {s: weight[s] * level for s in open_}
        targets |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return targets


def test_mix_meets_the_targets(spark):
    shares = {"hot": 1500, "b": 400, "a": 300, "Z": 40, "": 100, None: 60}
    names = [s for s, n in shares.items() for _ in range(n)]
    rows = [(k, "word " * (k * 7919 % 60), source) for k, source in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.mix_report(docs).collect()
    assert sorted(found) == sorted(source_mix.mix_report(docs.repartition(7)).collect())
    assert sorted(r.doc_id for r in found) == list(range(len(rows)))

    sizes = dict.fromkeys(shares, 0)
    taken = dict.fromkeys(shares, 0)
    for r in found:
        assert r.size == r.doc_id * 7919 % 60 and 0 <= r.taken <= 3 * r.size
        sizes[names[r.doc_id]] += r.size
        taken[names[r.doc_id]] += r.taken
    targets = _plain_targets(sizes)
    for r in found:
        assert r.source_size == sizes[names[r.doc_id]]
        assert r.target == pytest.approx(targets[names[r.doc_id]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 60

    words = source_mix.mixed(docs).groupBy("source").agg(F.sum(source_mix.word_count(F.col("text")))).collect()
    assert {source: n for source, n in words} == taken
