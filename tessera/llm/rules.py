"""Quality rules: fixed limits on word counts and repetition, then boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labels import labelled_sample
from tessera.llm.statistics import COUNTS, FEATURES, document_counts, features
from tessera.llm.trees import Trees, fit_trees
from tessera.llm.words import slices, split_words
from tessera.tables import load

TRAINING_ROWS = 10_000   # labelled documents the trees are fitted on, at most
PIECE_BYTES = 1 << 18    # text whose statistics are taken at once; they need about 25 times its memory
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_SCORE = 0.5
KINDS = {**dict.fromkeys(COUNTS, pa.int64()), "score": pa.float64(), "base_failed": pa.bool_(), "kept": pa.bool_()}


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on up to ``rows`` labelled documents; without any, every score is 0.5."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, limit=PIECE_BYTES):
            x = features(document_counts(piece.column("text"), split_words(piece.column("text"))))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), piece.column("label")], ["x", "label"])

    sample = labelled_sample(docs, labels, "quality", rows).mapInArrow(measure, "x array<double>, label int").toPandas()
    x = np.array(sample["x"].tolist(), float).reshape(-1, len(FEATURES))
    y = sample["label"].to_numpy(float)
    order = np.lexsort([*x.T, y])   # the same trees whatever order the rows arrive in
    return fit_trees(x[order], y[order], list(FEATURES.values()))


def judge(texts: pa.Array, trees: Trees, least_score: float) -> pa.Array:
    """The struct of ``verdict`` for each text, worked out for ``PIECE_BYTES`` of text at a time."""
    parts = [pa.array([], pa.struct(list(KINDS.items())))]
    for piece in slices([pa.RecordBatch.from_arrays([texts], ["text"])], limit=PIECE_BYTES):
        found = document_counts(piece.column("text"), split_words(piece.column("text")))
        n = found["n_words"]
        failed = (n < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * n)
        points = trees.probability(features(found))
        found |= {"score": points, "base_failed": failed, "kept": ~failed & (points >= least_score)}
        parts.append(pa.StructArray.from_arrays([pa.array(found[c], kind) for c, kind in KINDS.items()], list(KINDS)))
    return pa.concat_arrays(parts)


def verdict(text: Column, trees: Trees, least_score: float = LEAST_SCORE) -> Column:
    """A struct of each text's statistics, its ``score``, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or over 30% of the words in repeated 8-word
    windows.  ``kept``: false if that failed, else whether the trees' score reaches
    ``least_score``.  A null text has no words and fails.  Only the texts are sent to
    Python, a slice at a time; the other columns of a table stay where they are.
    """
    sql = {pa.int64(): "bigint", pa.float64(): "double", pa.bool_(): "boolean"}
    return F.arrow_udf(lambda texts: judge(texts, trees, least_score), "struct<" + ", ".join(f"{c}: {sql[kind]}" for c, kind in KINDS.items()) + ">")(text)


def keep_good(docs: DataFrame, trees: Trees, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns only."""
    return docs.where(verdict(F.col("text"), trees, least_score)["kept"])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the rules keep it."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    trees = fit_rules(docs, load(spark, folder, "labels"))
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
    return docs.select("doc_id", verdict(F.col("text"), trees).alias("rules")).select("doc_id", *(F.col(f"rules.{c}") for c in shown))
