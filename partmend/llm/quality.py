"""Quality classifier for texts: a factorisation machine over hashed words and text statistics.

The features of a text are its distinct words, hashed to a fixed number of
buckets, some statistics of its structure (upper case, digits, symbols,
repeated words and lines, lengths) and its recorded length, each cut into
ranges.  A factorisation machine weighs every feature and, through a short
vector per feature, every pair of features.  The sum over all pairs is half of
(squared sum - sum of squares) of the vectors, so scoring takes time linear in
the number of features.

The model is fitted on at most ``MAX_ROWS`` labelled texts, chosen by a hash of
doc_id.  All texts are scored whole; null and empty texts get a score too.
Without labels of both kinds, every text scores 0.5.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmend.llm.tables import with_texts
from partmend.llm.textarrays import Texts, slices, words

MAX_ROWS = 20_000
FACTORS = 8
EPOCHS = 12
LEAST_STEPS = 400
BATCH = 256
WORD_BUCKETS = 1 << 12
RANGES = 16
STATISTICS = 9
FEATURES = WORD_BUCKETS + STATISTICS * RANGES
ACCEPT = 0.3

_UPPER, _DIGIT, _SYMBOL = (np.zeros(256, bool) for _ in range(3))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_SYMBOL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_LINE_END = np.zeros(256, bool)
_LINE_END[[10, 13]] = True


def _distinct(text: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """Number of different values of each text."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return np.bincount(text[new], minlength=rows)


def _statistics(texts: Texts, found, length: np.ndarray) -> np.ndarray:
    """Ranges 0 to RANGES - 1 of the statistics of each text, as rows x STATISTICS."""
    size = np.maximum(np.diff(texts.bounds), 1)

    def share(of: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(of[texts.data])])[texts.bounds]) / size

    count = np.bincount(found.text, minlength=texts.rows)
    lines = words(texts, separators=_LINE_END)
    line_count = np.bincount(lines.text, minlength=texts.rows)
    shares = [
        np.sqrt(share(_UPPER)),
        np.sqrt(share(_DIGIT)),
        np.sqrt(share(_SYMBOL)),
        _distinct(found.text, found.hash, texts.rows) / np.maximum(count, 1),
        _distinct(lines.text, lines.hash, texts.rows) / np.maximum(line_count, 1),
        np.minimum(size / np.maximum(count, 1) / 32, 1),
        np.log2(1 + count) / 24,
        np.log2(1 + size / np.maximum(line_count, 1)) / 24,
        np.where(length < 0, 1, np.log2(1 + np.maximum(length, 0)) / 32),
    ]
    return np.minimum(np.stack(shares, 1) * RANGES, RANGES - 1).astype(np.int64)


@dataclass
class Features:
    """Features of some texts in a row: index, value, and where each text's features start."""

    index: np.ndarray
    value: np.ndarray
    starts: np.ndarray


def features(texts: Texts, length: np.ndarray) -> Features:
    found = words(texts)
    keys = np.unique(found.text * WORD_BUCKETS + (found.hash & np.uint64(WORD_BUCKETS - 1)).astype(np.int64))
    text, bucket = np.divmod(keys, WORD_BUCKETS)
    ranges = _statistics(texts, found, length) + WORD_BUCKETS + np.arange(STATISTICS) * RANGES
    count = np.bincount(text, minlength=texts.rows)
    owner = np.concatenate([np.repeat(np.arange(texts.rows), STATISTICS), text])
    order = np.argsort(owner, kind="stable")
    value = np.concatenate([np.full(ranges.size, 0.5), 1 / np.sqrt(count[text])])[order].astype(np.float32)
    starts = np.concatenate([[0], np.cumsum(count + STATISTICS)[:-1]])
    return Features(np.concatenate([ranges.ravel(), bucket])[order].astype(np.int32), value, starts)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _parts(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors[x.index] * x.value[:, None]
        total = np.add.reduceat(scaled, x.starts)
        pairs = (total**2 - np.add.reduceat(scaled**2, x.starts)).sum(1) / 2
        linear = np.add.reduceat(self.weights[x.index] * x.value, x.starts)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs, -30, 30))), scaled, total

    def score(self, x: Features) -> np.ndarray:
        """Probability of a good text."""
        return self._parts(x)[0]

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
        """Minimise the logistic loss by AdaGrad steps over small batches."""
        rng = np.random.default_rng(1)
        model = cls(0.0, np.zeros(FEATURES, np.float32), rng.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32))
        if len(set(labels.tolist())) < 2:
            return cls(0.0, model.weights, model.factors * 0)
        share = labels.mean()
        model.bias = float(np.log(share / (1 - share)))
        seen = [np.full_like(model.weights, 1e-4), np.full_like(model.factors, 1e-4)]
        for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // len(rows))):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), BATCH):
                batch = order[at : at + BATCH]
                size = np.array([len(rows[k][0]) for k in batch])
                x = Features(
                    np.concatenate([rows[k][0] for k in batch]),
                    np.concatenate([rows[k][1] for k in batch]),
                    np.concatenate([[0], np.cumsum(size)[:-1]]),
                )
                p, scaled, total = model._parts(x)
                error = np.repeat((p - labels[batch]).astype(np.float32), size) * x.value
                used, place = np.unique(x.index, return_inverse=True)
                flat = np.bincount(place, error, len(used)).astype(np.float32)
                inner = error[:, None] * (np.repeat(total, size, 0) - scaled)
                deep = np.stack([np.bincount(place, inner[:, f], len(used)) for f in range(FACTORS)], 1).astype(np.float32)
                for value, gradient, past in ((model.weights, flat, seen[0]), (model.factors, deep, seen[1])):
                    gradient = gradient / len(batch) + 1e-5 * value[used]
                    past[used] += gradient**2
                    value[used] -= 0.1 * gradient / np.sqrt(past[used])
        return model


def _lengths(column: pa.Array) -> np.ndarray:
    return np.nan_to_num(column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False), nan=-1.0)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by the CRC of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _measured(docs: DataFrame) -> Column:
    return docs["n_chars"].cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> FactorisationMachine:
    """Fit the classifier on labelled documents that are not held out, at most about `max_rows`."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    usable = usable.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(F.max("quality").alias("label"))
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = with_texts(docs).select(F.col("doc_id").cast("long").alias("labelled"), "text", _measured(docs).alias("length"))

    def measure(batches):
        for batch in batches:
            lengths = _lengths(batch.column("length"))
            packed = []
            for texts in slices(batch.column("text")):
                x = features(texts, lengths[texts.first : texts.first + texts.rows])
                cuts = x.starts[1:]
                packed += [pickle.dumps(row) for row in zip(np.split(x.index, cuts), np.split(x.value, cuts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("labelled"), pa.array(packed, pa.binary()), batch.column("label").cast(pa.int64())],
                names=["doc_id", "features", "label"],
            )

    def fit(batches):
        found = sorted(row for b in batches for row in zip(*(b.column(k).to_pylist() for k in range(3))))
        model = FactorisationMachine.fit([pickle.loads(f) for _, f, _ in found], np.array([y for *_, y in found], np.float32))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    measured = rows.join(F.broadcast(chosen), "labelled").select("labelled", "text", "length", "label")
    measured = measured.mapInArrow(measure, "doc_id long, features binary, label long")
    fitted = measured.repartition(1).mapInArrow(fit, "model binary").collect()
    if not fitted:
        return FactorisationMachine.fit([], np.zeros(0))
    return pickle.loads(bytes(fitted[0].model))


def quality_score(model: FactorisationMachine, docs: DataFrame) -> Column:
    """Score of each row of `docs`, from 0 to 1; higher means a good text is likelier."""

    @F.arrow_udf("double")
    def score(text: pa.Array, length: pa.Array) -> pa.Array:
        lengths = _lengths(length)
        parts = [model.score(features(t, lengths[t.first : t.first + t.rows])) for t in slices(text)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(with_texts(docs)["text"], _measured(docs))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of ACCEPT on) for every row of `docs`."""
    model = fit_quality(docs, labels)
    return docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), quality_score(model, docs).alias("score")).select(
        "*", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """The rows of `docs` that the classifier accepts, with unchanged columns."""
    return docs.where(quality_score(model, docs) >= ACCEPT)
