"""A text-quality classifier: logistic regression on hashed word n-grams.

The features of a text are its words and pairs of adjacent words, each hashed to
one of ``2 ** bits`` weights, as shares of all its n-grams. A word equal to the
one before it is read as a repeat, whatever the word, so that repeated text looks
alike in every language. The weights are learned with follow-the-regularised-leader
updates (FTRL-Proximal), which keep weights at exactly 0 that the labels do not need.

The learning sample has a fixed upper size and is read by one task; scoring is
a sparse dot product per text, done where the documents are.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from storelens.llm.batches import keep_where, measure
from storelens.llm.words import mix, text_blocks, words_of
from storelens.session import ship_package

Model = TypeVar("Model")

_REPEAT = np.uint64(0x5BD1E995)


def _drawn(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str, text: str, text_bytes: int) -> DataFrame:
    """The rows of ``labelled_sample``, in one partition."""
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key").limit(rows)
    )
    sample = docs.select(F.col(key).alias("_id"), F.col(text).cast("string").alias("_text"))
    # The chosen keys are few by construction: at most ``rows`` pairs of numbers.
    sample = sample.join(F.broadcast(chosen), F.col("_id") == F.col("_key"))
    sample = sample.groupBy("_id", "_label").agg(F.max("_text").alias("_text"))
    # At most ``rows`` rows, so one task can add up their sizes.
    drawn = Window.orderBy(F.xxhash64("_id"), "_id").rowsBetween(Window.unboundedPreceding, 0)
    sample = sample.withColumn("_bytes", F.sum(F.coalesce(F.octet_length("_text"), F.lit(0))).over(drawn))
    return sample.where(F.col("_bytes") <= text_bytes).select("_id", "_text", "_label").coalesce(1)


def _by_key(table: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    table = table.sort_by("_id")
    return table["_id"].to_numpy(), table["_text"].combine_chunks(), table["_label"].to_numpy()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id",
                    text: str = "text", text_bytes: int = 128 << 20) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Keys, texts and 0/1 labels of at most ``rows`` labelled documents, evenly drawn by key.

    The keys are chosen first, so only the chosen documents' texts are moved. Of rows with
    the same key one counts. Documents beyond ``text_bytes`` bytes of text are left out.
    """
    return _by_key(_drawn(docs, labels, label, rows, key, text, text_bytes).toArrow())


def learned(fit: Callable[[np.ndarray, pa.Array, np.ndarray], Model], docs: DataFrame, labels: DataFrame, label: str,
            rows: int, key: str = "doc_id", text: str = "text", text_bytes: int = 128 << 20) -> Model:
    """What ``fit`` makes of the keys, texts and labels of ``labelled_sample``.

    It runs in a task, so the driver gets the model alone and never the texts.
    """
    ship_package(docs.sparkSession)
    sample = _drawn(docs, labels, label, rows, key, text, text_bytes)
    columns = to_arrow_schema(sample.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        model = fit(*_by_key(pa.Table.from_batches(held) if held else columns.empty_table()))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = sample.mapInArrow(run, "model binary").collect()
    # Spark may leave out the task if there is nothing to learn from.
    return pickle.loads(found[0]["model"]) if found else fit(*_by_key(columns.empty_table()))


def ngram_buckets(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words and word pairs of every text, and where each text's begin."""
    words = words_of(texts, marks_apart=True)
    hashes = words.hashes()
    earlier = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])[: len(hashes)]
    first = words.offsets[:-1][words.counts > 0]
    earlier[first] = 0
    again = hashes == earlier
    with np.errstate(over="ignore"):
        pairs = mix(earlier * np.uint64(0x9E3779B97F4A7C15) + hashes)
    single = np.where(again, _REPEAT, hashes)
    pairs = np.where(again, _REPEAT + np.uint64(1), pairs)
    shift = np.uint64(64 - bits)
    buckets = np.empty(2 * len(hashes), np.int64)
    buckets[0::2], buckets[1::2] = mix(single) >> shift, mix(pairs) >> shift
    return buckets, 2 * words.offsets


@dataclass
class QualityModel:
    """Weights of the hashed n-grams; ``fit`` learns them, ``score`` applies them."""

    bits: int = 18
    alpha: float = 0.5  # learning rate
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    scale: float = 8.0  # feature values are n-gram shares times this
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    bias: float = 0.0

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 3) -> QualityModel:
        """Learn from texts with labels 0 and 1, one document at a time in a mixed order."""
        n = (1 << self.bits) + 1  # the last weight is the bias
        z, squares, weights = np.zeros(n), np.zeros(n), np.zeros(n)
        rows = []
        for first, end in text_blocks(texts, 1 << 18):
            buckets, offsets = ngram_buckets(texts.slice(first, end - first), self.bits)
            for i in range(end - first):
                own, counts = np.unique(buckets[offsets[i] : offsets[i + 1]], return_counts=True)
                values = self.scale * counts / max(1, counts.sum())
                rows.append((np.append(own, n - 1).astype(np.int32), np.append(values, 1.0).astype(np.float32)))
        for epoch in range(epochs):
            for i in np.random.default_rng(epoch).permutation(len(rows)):
                own, values = rows[i]
                at = z[own]
                step = (self.beta + np.sqrt(squares[own])) / self.alpha + self.l2
                now = np.where(np.abs(at) > self.l1, (np.sign(at) * self.l1 - at) / step, 0.0)
                chance = 1 / (1 + np.exp(-np.clip(now @ values, -30, 30)))
                slope = (chance - labels[i]) * values
                more = squares[own] + slope * slope
                z[own] = at + slope - (np.sqrt(more) - np.sqrt(squares[own])) / self.alpha * now
                squares[own] = more
        step = (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        weights = np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / step, 0.0)
        self.weights, self.bias = weights[:-1].astype(np.float32), float(weights[-1])
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance of label 1 of each text; texts without words get the bias alone."""
        buckets, offsets = ngram_buckets(texts, self.bits)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        total = (sums[offsets[1:]] - sums[offsets[:-1]]) * self.scale / np.maximum(np.diff(offsets), 1)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, use: Column | None = None, label: str = "quality",
                  sample_rows: int = 8_000, key: str = "doc_id", text: str = "text") -> QualityModel:
    """A model learned from at most ``sample_rows`` labelled documents among those where ``use`` holds.

    Without any labelled document the model scores every text 0.5.
    """
    allowed = labels if use is None else labels.where(use)
    return learned(lambda _, texts, marks: QualityModel().fit(texts, marks), docs, allowed, label, sample_rows, key, text)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``key``, ``score`` (the chance of good quality) and ``predicted`` (1 from ``threshold``) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 ** bits weights

    def score(texts: pa.Array, _rows: pa.RecordBatch) -> list[np.ndarray]:
        scores = shared.value.score(texts)
        return [scores, (scores >= threshold).astype(np.int32)]

    return measure(docs, [key], "score double, predicted int", score, text)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The documents, with all their columns, that score at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_where(docs, lambda texts: shared.value.score(texts) >= threshold, text)
