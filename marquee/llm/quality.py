"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

Each text is a sparse vector: every distinct word with its share of the text, and one feature for
the range in which each statistic lies.  The score adds a weight for each feature and the product of
low-rank vectors for each pair of features, which the sum-of-squares identity
``2 * sum_{i<j} <v_i, v_j> x_i x_j = sum_f (sum_i v_if x_i)^2 - sum_f sum_i (v_if x_i)^2``
gives in time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import WHITE_SPACE, byte_classes, slices, split_words, text_bytes

WORD_BUCKETS = 1 << 15
RANK = 4
TRAINING_ROWS = 8000
THRESHOLD = 0.3
_BINS = 32
_STATISTICS = 8
_FEATURES = WORD_BUCKETS + _STATISTICS * _BINS
_SLICE_BYTES = 1 << 20


@dataclass
class Vectors:
    """Sparse vectors end to end; text ``i`` owns entries ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    features: np.ndarray
    values: np.ndarray


def _byte_kinds() -> np.ndarray:
    """Per byte: 1 upper case, 2 digit, 3 punctuation of prose, 4 other symbols, 5 line end, else 0."""
    kinds = np.zeros(256, np.int8)
    kinds[0x21:0x7F] = 4
    kinds[0x61:0x7B] = 0
    kinds[0x41:0x5B] = 1
    kinds[0x30:0x3A] = 2
    kinds[[ord(mark) for mark in ".,;:'\"-?()"]] = 3
    kinds[0x0A] = 5
    return kinds


def _vectors(batch: pa.RecordBatch) -> Vectors:
    """Features of each text of a slice with columns ``text`` and ``n_chars`` (its recorded length)."""
    words = split_words(batch.column("text"), byte_classes(WHITE_SPACE))
    count = np.diff(words.first)
    owner = np.repeat(np.arange(batch.num_rows, dtype=np.int64), count)
    bucket = (words.hashes >> np.uint64(64 - 15)).astype(np.int64)
    entries, times = np.unique(owner * WORD_BUCKETS + bucket, return_counts=True)
    row, feature = entries // WORD_BUCKETS, entries % WORD_BUCKETS
    data, offsets = text_bytes(batch.column("text"))
    size = np.maximum(np.diff(offsets), 1)
    kinds = _byte_kinds()[data]

    def share(kind: int) -> np.ndarray:
        totals = np.concatenate([[0], np.cumsum(kinds == kind)])
        return np.sqrt(np.diff(totals[offsets]) / size) * (_BINS - 1)

    recorded = batch.column("n_chars").cast(pa.float64()).to_numpy(zero_copy_only=False)
    known = np.nan_to_num(recorded, nan=-1.0)
    distinct = np.bincount(row, minlength=batch.num_rows) / np.maximum(count, 1)
    statistics = [share(kind) for kind in range(1, 6)]
    statistics += [np.log2(size / np.maximum(count, 1)) * 3, distinct * (_BINS - 1),
                   np.where(known < 0, 0, 1 + np.log2(np.maximum(known, 1)))]
    binned = np.stack([np.clip(one, 0, _BINS - 1).astype(np.int64) for one in statistics], axis=1)
    binned += WORD_BUCKETS + np.arange(_STATISTICS) * _BINS
    rows = np.concatenate([row, np.repeat(np.arange(batch.num_rows), _STATISTICS)])
    order = np.argsort(rows, kind="stable")
    return Vectors(
        np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=batch.num_rows))]),
        np.concatenate([feature, binned.ravel()])[order],
        np.concatenate([np.sqrt(times / count[row]), np.full(binned.size, 0.5)])[order].astype(np.float32))


@dataclass
class FactorisationMachine:
    """``weights`` and low-rank ``factors`` for each feature, and a ``bias``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @staticmethod
    def blank() -> FactorisationMachine:
        factors = np.random.default_rng(7).normal(0, 0.05, (_FEATURES, RANK)).astype(np.float32)
        return FactorisationMachine(0.0, np.zeros(_FEATURES, np.float32), factors)

    def raw(self, vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of label 1, and each text's sum of weighted factors."""
        if len(vectors.first) == 1:
            return np.zeros(0), np.zeros((0, RANK))
        start = vectors.first[:-1]
        scaled = self.factors[vectors.features] * vectors.values[:, None]
        sums = np.add.reduceat(scaled, start, axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), start)
        linear = np.add.reduceat(self.weights[vectors.features] * vectors.values, start)
        return self.bias + linear + ((sums * sums).sum(axis=1) - squares) / 2, sums

    def score(self, vectors: Vectors) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.raw(vectors)[0], -30, 30)))

    def learn(self, vectors: Vectors, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.05) -> None:
        """Fit by AdaGrad on the logistic loss, in small batches of texts."""
        shuffle = np.random.default_rng(11)
        sizes = np.diff(vectors.first)
        past = [np.full(_FEATURES, 1e-6), np.full((_FEATURES, RANK), 1e-6), 1e-6]
        for _ in range(epochs):
            order = shuffle.permutation(len(labels))
            for rows in np.split(order, range(batch, len(order), batch)):
                taken = np.concatenate([np.arange(vectors.first[row], vectors.first[row + 1]) for row in rows])
                part = Vectors(np.concatenate([[0], np.cumsum(sizes[rows])]), vectors.features[taken], vectors.values[taken])
                odds, sums = self.raw(part)
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows]) / len(rows)
                push = np.repeat(error, sizes[rows]) * part.values
                features, place = np.unique(part.features, return_inverse=True)
                step = np.bincount(place, push, len(features))
                rest = np.repeat(sums, sizes[rows], axis=0) - self.factors[part.features] * part.values[:, None]
                turn = np.stack([np.bincount(place, push * rest[:, f], len(features)) for f in range(RANK)], axis=1)
                turn += 1e-5 * self.factors[features]
                past[0][features] += step ** 2
                past[1][features] += turn ** 2
                past[2] += error.sum() ** 2
                self.weights[features] -= rate * step / np.sqrt(past[0][features])
                self.factors[features] -= rate * turn / np.sqrt(past[1][features])
                self.bias -= rate * error.sum() / np.sqrt(past[2])


def _training_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", _SLICE_BYTES):
        found = _vectors(batch)
        first = pa.array(found.first, pa.int32())
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "quality": batch.column("quality"),
            "features": pa.ListArray.from_arrays(first, pa.array(found.features, pa.int32())),
            "values": pa.ListArray.from_arrays(first, pa.array(found.values))})


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth of all documents that is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learn from at most ``training_rows`` labelled documents outside the held-out fifth.

    The sample is the rows with the smallest hash of ``doc_id``, so it is the same in every run.  Only
    its sparse vectors reach the driver.  Without labels the model scores every text 0.5.
    """
    sample = (labels.where(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    rows = (docs.select("doc_id", "text", "n_chars").join(F.broadcast(sample), "doc_id")
            .mapInArrow(_training_vectors, "doc_id long, quality int, features array<int>, values array<float>").toArrow())
    model = FactorisationMachine.blank()
    if rows.num_rows:
        rows = rows.sort_by("doc_id").combine_chunks()
        features = rows["features"].combine_chunks()
        sizes = features.value_lengths().to_numpy()
        vectors = Vectors(np.concatenate([[0], np.cumsum(sizes)]), features.flatten().to_numpy().astype(np.int64),
                          rows["values"].combine_chunks().flatten().to_numpy())
        model.learn(vectors, rows["quality"].to_numpy().astype(np.float64))
    return model


def _scores(model: FactorisationMachine) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(_vectors(batch)), pa.float64())})

    return run


def quality_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score each whole text from 0 to 1; higher means that label 1 is likelier.

    ``docs`` needs ``doc_id``, ``text`` and ``n_chars``, ``labels`` needs ``doc_id`` and ``quality``
    (0, 1 or null: unlabelled); other columns are ignored.  Returns ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from a score of 0.3).  Null and empty texts are scored as texts
    without words, an unknown length is a feature of its own, repeated rows score alike, and a
    document labelled twice counts once, with the lower label.
    """
    scored = docs.select("doc_id", "text", "n_chars").mapInArrow(_scores(train(docs, labels, training_rows)), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that the classifier accepts, with all their columns, without a shuffle."""
    model = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            yield batch.filter(pa.array(model.score(_vectors(batch)) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)
