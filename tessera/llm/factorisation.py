"""Quality scores from a factorisation machine.

Inputs are hashed words, document statistics and the stored length.  Each input
has a weight and a short vector; every pair of inputs interacts by the product of
their vectors.  The sum over all pairs equals half of (square of the sum minus sum
of the squares), so scoring takes time in proportion to the number of inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labels import id_remainder, labelled_sample
from tessera.llm.statistics import FEATURES, document_counts, features
from tessera.llm.words import slices, split_words
from tessera.tables import load

TRAINING_ROWS = 8_000   # labelled documents the machine is fitted on, at most
BUCKETS = 1 << 16       # hashed words
RANK = 8                # length of each input's vector
FOLDS = 3               # documents whose id has remainder 1 are never learned from
INPUTS = BUCKETS + len(FEATURES) + 1


@dataclass
class Inputs:
    """Sparse inputs of several documents: ``first`` holds each one's bounds in ``index`` and ``value``."""

    first: np.ndarray
    index: np.ndarray
    value: np.ndarray


def document_inputs(texts: pa.Array, stored_chars: pa.Array) -> Inputs:
    """Shares of hashed words (scaled to length 1), statistics and the stored length, a null counting as 0."""
    words = split_words(texts)
    bucket = (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    pairs, count = np.unique(words.doc * BUCKETS + bucket, return_counts=True)
    doc, value = pairs // BUCKETS, np.log1p(count)
    value /= np.sqrt(np.bincount(doc, value * value, len(texts)))[doc]
    length = np.log1p(np.maximum(stored_chars.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), 0))
    dense = np.column_stack([features(document_counts(texts, words)), length])
    doc = np.append(doc, np.repeat(np.arange(len(texts)), dense.shape[1]))
    order = np.argsort(doc, kind="stable")
    index = np.append(pairs % BUCKETS, np.tile(np.arange(BUCKETS, INPUTS), len(texts)))
    return Inputs(np.searchsorted(doc[order], np.arange(len(texts) + 1)), index[order], np.append(value, dense.ravel())[order])


@dataclass
class Machine:
    """Fitted weights; ``centre`` and ``scale`` standardise the dense inputs."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def standard(self, x: Inputs) -> np.ndarray:
        return np.clip((x.value - self.centre[x.index]) / self.scale[x.index], -5, 5)

    def margins(self, x: Inputs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        value = self.standard(x)
        part = self.vector[x.index] * value[:, None]
        total = np.add.reduceat(part, x.first[:-1])
        pairs = 0.5 * (total**2 - np.add.reduceat(part**2, x.first[:-1])).sum(axis=1)
        return self.bias + np.add.reduceat(self.weight[x.index] * value, x.first[:-1]) + pairs, value, total

    def score(self, x: Inputs) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x)[0], -30, 30)))


def fit_machine(x: Inputs, y: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.05, seed: int = 7) -> Machine:
    """Fit log-loss by adaptive gradient steps over small batches; without rows, every score is 0.5."""
    rng = np.random.default_rng(seed)
    centre, scale = np.zeros(INPUTS), np.ones(INPUTS)
    for i in range(BUCKETS, INPUTS if len(y) else BUCKETS):
        own = x.value[x.index == i]
        centre[i], scale[i] = own.mean(), own.std() + 1e-3
    m = Machine(0.0, np.zeros(INPUTS), rng.normal(0, 0.02, (INPUTS, RANK)), centre, scale)
    seen_w, seen_v, size = np.full(INPUTS, 1e-6), np.full((INPUTS, RANK), 1e-6), np.diff(x.first)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for chosen in np.split(order, range(batch, len(y), batch)) if len(y) else []:
            rows = np.concatenate([np.arange(x.first[i], x.first[i + 1]) for i in chosen])
            own = Inputs(np.append(0, np.cumsum(size[chosen])), x.index[rows], x.value[rows])
            margin, value, total = m.margins(own)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[chosen]) / len(chosen)
            doc = np.repeat(np.arange(len(chosen)), size[chosen])
            slope = (error[doc] * value)[:, None]
            used, at = np.unique(own.index, return_inverse=True)
            gw = np.bincount(at, slope[:, 0], len(used)) + 1e-6 * m.weight[used]
            each = slope * (total[doc] - m.vector[own.index] * value[:, None])
            gv = np.column_stack([np.bincount(at, each[:, k], len(used)) for k in range(RANK)]) + 1e-5 * m.vector[used]
            seen_w[used] += gw * gw
            seen_v[used] += gv * gv
            m.weight[used] -= rate * gw / np.sqrt(seen_w[used])
            m.vector[used] -= 0.2 * rate * gv / np.sqrt(seen_v[used])
            m.bias -= rate * error.sum()
    return m


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS) -> Machine:
    """Fit the machine on up to ``rows`` labelled documents that ``usable`` allows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            label = piece.column("label")
            x = document_inputs(piece.column("text"), piece.column("n_chars"))
            cut = lambda v, kind: pa.array([v[a:b].astype(kind).tobytes() for a, b in zip(x.first[:-1], x.first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([label, cut(x.index, np.int32), cut(x.value, np.float32)], ["label", "index", "value"])

    sample = labelled_sample(docs, labels, "quality", rows, usable, ("text", "n_chars")).mapInArrow(read, "label int, index binary, value binary").toPandas()
    sample = sample.sort_values(["label", "index", "value"], ignore_index=True)
    index = [np.frombuffer(v, np.int32) for v in sample["index"]]
    value = [np.frombuffer(v, np.float32) for v in sample["value"]]
    x = Inputs(np.append(0, np.cumsum([len(v) for v in index])).astype(int), np.concatenate([np.empty(0, int), *index]).astype(int), np.concatenate([np.empty(0), *value]))
    return fit_machine(x, sample["label"].to_numpy(float))


def score_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """(doc_id, score) of each row of ``docs`` (doc_id, text, n_chars); null and empty texts get a score too."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            points = machine.score(document_inputs(piece.column("text"), piece.column("n_chars")))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(points)], ["doc_id", "score"])

    docs = docs.select("doc_id", "text", "n_chars")
    return docs.mapInArrow(score, f"doc_id {docs.dtypes[0][1]}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned without a fixed third of the ids."""
    docs = load(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(FOLDS) == 1, F.lit(False))
    machine = fit_quality(docs, load(spark, folder, "labels"), ~held_out)
    return score_quality(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
