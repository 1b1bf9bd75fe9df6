"""Toxicity scores from weak supervision.

Terms (lower-case words, and word beginnings, which catch inflected forms) that
are far more frequent in toxic than in other labelled documents are dealt into
many lexicon and pattern voters; ready-made patterns for unusual writing vote
too.  A generative label model estimates how often each voter fires in toxic and
in clean texts, and how strongly voters fire together beyond that, so that
voters repeating each other count once.  Its posterior labels train a linear
classifier over the terms, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labels import id_remainder, labelled_sample
from tessera.llm.statistics import document_counts, features
from tessera.llm.words import Words, hash_spans, mix, slices, split_words, text_buffer
from tessera.tables import load

TRAINING_ROWS = 8_000     # labelled documents that terms and voters are learned from, at most
BEGINNINGS = (4, 5, 6)    # bytes at the start of longer words that count as terms of their own
LEAST_DOCS = 5            # labelled documents a term must occur in
VOTERS = 40               # lexicon and pattern voters made of learned terms
GIVEN_TRUST = 0.95        # share of given labels taken to be right
FOLDS = 5                 # documents whose id has remainder 0 are never learned from


def document_terms(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(document, term hash) of every word and word beginning, repeats included."""
    data, _ = text_buffer(texts)
    docs, terms = [words.doc], [words.hashes]
    for size in BEGINNINGS:
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        docs.append(words.doc[longer])
        terms.append(mix(hash_spans(data, starts, starts + size, lower=True) + np.uint64(size)))
    return np.concatenate(docs), np.concatenate(terms)


def _writing_votes(texts: pa.Array, words: Words) -> np.ndarray:
    """Votes of fixed patterns: many symbols, capitals, marks or repeated words."""
    x = features(document_counts(texts, words))
    return np.column_stack([x[:, 2] > 0.02, x[:, 6] > 0.3, x[:, 8] > 0.02, x[:, 4] > 0.3])


def label_model(votes: np.ndarray, given: np.ndarray, trust: float = GIVEN_TRUST, rounds: int = 50) -> np.ndarray:
    """Posterior probability of label 1 for each row of 0/1 ``votes``, by expectation maximisation.

    Every voter has its own firing rates under both labels.  Voters are weighted by
    the inverse of their summed correlation with all voters within a label.  The
    ``given`` label of a row is one more voter, right in a share ``trust`` of rows.
    """
    share = (given.sum() + 1) / (len(given) + 2)
    q, prior = np.where(given == 1, trust, 1 - trust), np.log(share / (1 - share))
    prior = prior + np.where(given == 1, 1, -1) * np.log(trust / (1 - trust))
    for _ in range(rounds):
        on = (votes.T @ q + 0.1) / (q.sum() + 1)
        off = (votes.T @ (1 - q) + 0.01) / ((1 - q).sum() + 1)
        rest = votes - np.outer(q, on) - np.outer(1 - q, off)
        deviation = np.sqrt((rest * rest).mean(axis=0)) + 1e-6
        together = np.abs(rest.T @ rest / len(votes)) / np.outer(deviation, deviation)
        weight = 1 / np.maximum(1, np.where(together > 0.1, together, 0).sum(axis=0))
        on, off = np.clip(on, 1e-4, 1 - 1e-4), np.clip(off, 1e-4, 1 - 1e-4)
        margin = votes @ (weight * np.log(on / off))    # a voter that does not fire abstains
        new = 1 / (1 + np.exp(-np.clip(margin + prior, -30, 30)))
        if np.abs(new - q).max() < 1e-6:
            break
        q = new
    return q


@dataclass
class ToxicityModel:
    """A linear classifier over the presence of terms."""

    terms: np.ndarray      # sorted term hashes
    weights: np.ndarray
    bias: float

    def score(self, docs: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        margin = np.full(n, self.bias)
        if len(self.terms):
            some = np.zeros(1 << 16, bool)     # most words fail this cheap test
            some[(self.terms >> np.uint64(48)).astype(int)] = True
            hit = some[(terms >> np.uint64(48)).astype(np.int64)]
            docs, terms = docs[hit], terms[hit]
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            found = self.terms[at] == terms
            pairs = np.unique(docs[found] * len(self.terms) + at[found])
            margin += np.bincount(pairs // len(self.terms), self.weights[pairs % len(self.terms)], n)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _fit_linear(rows: np.ndarray, columns: np.ndarray, y: np.ndarray, n_terms: int, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features; ``y`` holds posteriors, each row's likelier label counts by its certainty.

    Starts from half of each term's log odds, so that texts with a single telling
    term score well too, and goes on with scaled gradient steps.
    """
    on, off = np.bincount(columns, y[rows], n_terms), np.bincount(columns, 1 - y[rows], n_terms)
    odds = np.log((on + 0.5) / (y.sum() + 1)) - np.log((off + 0.5) / (len(y) - y.sum() + 1))
    sure, y = np.abs(2 * y - 1), (y >= 0.5).astype(float)
    w = np.append(odds / 2, np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    first, second = np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[columns], len(y)) + w[-1], -30, 30)))
        error = sure * (p - y)
        g = np.append(np.bincount(columns, error[rows], n_terms), error.sum()) / len(y) + 1e-5 * w
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        w -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from up to ``rows`` labelled documents that ``usable`` allows; without toxic ones, every score is near 0."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            texts = piece.column("text")
            words = split_words(texts, lower=True)
            doc, terms = document_terms(texts, words)
            terms = terms[np.argsort(doc, kind="stable")]
            bounds = np.append(0, np.cumsum(np.bincount(doc, minlength=len(texts))))
            own = [np.unique(terms[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("label"), pa.array(own, pa.binary()), pa.array([v.tobytes() for v in _writing_votes(texts, words)], pa.binary())], ["label", "terms", "votes"])

    sample = labelled_sample(docs, labels, "toxic", rows, usable).mapInArrow(read, "label int, terms binary, votes binary").toPandas()
    sample = sample.sort_values(["label", "terms"], ignore_index=True)
    y = sample["label"].to_numpy(float)
    if not y.sum():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -5.0)
    own = [np.frombuffer(x, np.uint64) for x in sample.pop("terms")]
    row = np.repeat(np.arange(len(own)), [len(x) for x in own])
    terms, column = np.unique(np.concatenate(own), return_inverse=True)
    toxic, clean = np.bincount(column, y[row], len(terms)), np.bincount(column, 1 - y[row], len(terms))
    odds = np.log((toxic + 0.5) / (y.sum() + 1)) - np.log((clean + 0.5) / (len(y) - y.sum() + 1))
    learned = np.flatnonzero((toxic + clean >= LEAST_DOCS) & (np.abs(odds) > 2))
    place = np.full(len(terms), -1)
    place[learned] = np.arange(len(learned))
    inside = place[column] >= 0
    row, column = row[inside], place[column[inside]]

    accusing = odds[learned] > 0
    voter = np.empty(len(learned), int)    # terms of like strength vote together
    voter[np.argsort(-odds[learned], kind="stable")] = np.arange(len(learned)) * VOTERS // max(len(learned), 1)
    votes = np.zeros((len(y), VOTERS + 4))
    votes[row[accusing[column]], voter[column[accusing[column]]]] = 1
    votes[:, VOTERS:] = np.array([np.frombuffer(v, bool) for v in sample["votes"]])
    posterior = label_model(votes, y)
    weights, bias = _fit_linear(row, column, posterior, len(learned))
    return ToxicityModel(terms[learned], weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of each row; the score lies between 0 and 1, also for null or empty texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            texts = piece.column("text")
            points = model.score(*document_terms(texts, split_words(texts, lower=True)), len(texts))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(points)], ["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(score, f"doc_id {docs.dtypes[0][1]}, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned without a fixed fifth of the ids."""
    docs = load(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(FOLDS) == 0, F.lit(False))
    model = fit_toxicity(docs, load(spark, folder, "labels"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
