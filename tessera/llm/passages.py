"""Remove passages that an earlier document already has.

A window is ``k`` consecutive words of one document.  A word goes if any window
over it also starts in a document with a smaller id; windows are judged on the
input, so the result does not depend on an order of removal.

First the recurring passages are confirmed.  Every window is represented by a
64-bit hash.  Each task settles the windows that recur among its own documents and
sends on one row per distinct window, so a passage that a third of all documents
share costs one entry per task.  The partition that a hash belongs to finds the
smallest id that has it, and the ids that repeat it get the hash back.

Then the passages are located.  Each shard of documents compiles the passages
confirmed for them into an Aho-Corasick automaton over words and streams its
documents through it once.  A passage comes with the smallest id it was confirmed
for: all its windows start in documents with smaller ids than that, so every
occurrence in this or a later document goes.  Shards follow the documents, so the
work grows with the text and no document visits the automata of others.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import packed
from tessera.llm.words import Words, mix, slices, split_words
from tessera.tables import load

WINDOW = 13
PIECE = 64           # longer passages are compiled in pieces of this many words, which bounds the matches at a word
NO_ID = 2**63 - 1   # a document without an id counts as the last one
KINDS = {"id": "int64", "key": "uint64"}


def _place(ids: np.ndarray, parts: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _later(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Among entries with a repeated key: those of a larger id than the smallest, and those to drop as equal entries."""
    rows = packed.repeated(keys)
    rows = rows[np.lexsort((ids[rows], keys[rows]))]
    new_key = np.append(True, keys[rows[1:]] != keys[rows[:-1]])[:len(rows)]
    smallest = ids[rows][np.flatnonzero(new_key)][np.cumsum(new_key) - 1] if len(rows) else ids[:0]
    again = ~new_key & np.append(False, ids[rows[1:]] == ids[rows[:-1]])[:len(rows)]
    return rows[(ids[rows] > smallest) & ~again], rows[again]


def repeated_windows(docs: DataFrame, k: int = WINDOW) -> DataFrame:
    """(id, keys): for each document, the hashes of its windows that start in a document with a smaller id."""
    parts = packed.partitions(docs.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            words = split_words(piece.column("text"))
            at, keys = words.windows(k)
            ids = piece.column("id").to_numpy()[words.doc[at]]
            later, equal = _later(keys, ids)
            known, keep = np.zeros(len(keys), np.uint8), np.ones(len(keys), bool)
            known[later], keep[equal] = 1, False
            part = np.where(known, _place(ids, parts), (keys % np.uint64(parts)).astype(np.int32))
            yield packed.pack(part[keep], id=ids[keep], key=keys[keep], known=known[keep])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = packed.unpack(batches, **KINDS, known="uint8")
        known = got["known"] == 1
        ids, keys = got["id"][~known], got["key"][~known]
        later, _ = _later(keys, ids)
        ids, keys = np.append(got["id"][known], ids[later]), np.append(got["key"][known], keys[later])
        yield packed.pack(_place(ids, parts), id=ids, key=keys)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = packed.unpack(batches, **KINDS)
        order = np.argsort(got["id"], kind="stable")
        keys = got["key"][order]
        ids, first = np.unique(got["id"][order], return_index=True)
        bounds = np.append(first, len(order))
        for i in range(0, len(ids), 1000):
            j = min(i + 1000, len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[i:j]), pa.array([keys[a:b].tobytes() for a, b in zip(bounds[i:j], bounds[i + 1:j + 1])], pa.binary())], ["id", "keys"])

    sent = docs.mapInArrow(send, packed.schema(**KINDS, known="uint8"))
    settled = packed.exchange(sent, settle, packed.schema(**KINDS))
    return packed.exchange(settled, gather, "id long, keys binary")


def compile_passages(codes: list[int], ids: list[int], starts: np.ndarray, doc: np.ndarray, k: int) -> ahocorasick.Automaton | None:
    """Automaton of the passages that consist of confirmed windows, given by the first word of each.

    Its values are (smallest id that the passage was confirmed for, number of words).
    """
    new = np.append(True, (np.diff(starts) > 1) | (np.diff(doc[starts]) > 0))[:len(starts)]
    ends = starts[np.append(new[1:], True)[:len(starts)]] + k
    oldest: dict[tuple, int] = {}
    for a, b in zip(starts[new].tolist(), ends.tolist()):
        step, owner = max(PIECE, k), ids[doc[a]]
        cuts = [*range(a, b - k + 1, step)] if b - a > step else [a]
        for i, j in zip(cuts, [*cuts[1:], b]):
            piece = tuple(codes[i:j])
            oldest[piece] = min(owner, oldest.get(piece, owner))
    if not oldest:
        return None
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for piece, owner in oldest.items():
        automaton.add_word(piece, (owner, len(piece)))
    automaton.make_automaton()
    return automaton


def covered_words(words: Words, ids: list[int], starts: np.ndarray, k: int) -> np.ndarray:
    """Which words of a shard of documents lie in an occurrence of a confirmed passage."""
    codes = np.unique(words.hashes, return_inverse=True)[1].tolist()
    automaton = compile_passages(codes, ids, starts, words.doc, k)
    opened, closed = [], []
    bounds = words.first.tolist() if automaton else []
    for own, a, b in zip(ids, bounds, bounds[1:]):
        for last, (owner, length) in automaton.iter(tuple(codes[a:b])) if b - a >= k else ():
            if own >= owner:
                opened.append(a + last + 1 - length)
                closed.append(a + last + 1)
    n = len(codes) + 1
    return np.cumsum(np.bincount(opened, minlength=n) - np.bincount(closed, minlength=n))[:-1] > 0


def remove_repeated_passages(docs: DataFrame, k: int = WINDOW) -> DataFrame:
    """Cut every word covered by a ``k``-word window that a document with a smaller id also has.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept
    words joined by one space.  A null text has no words.  Rows that share an id
    count as one document and never cut each other; rows without an id come last.
    """
    docs = docs.select(F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("id"), F.col("text").cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            words = split_words(piece.column("text"))
            at, keys = words.windows(k)
            window = np.searchsorted(at, words.first)
            starts = [at[:0]]
            for found, a, b in zip(piece.column("keys"), window, window[1:]):
                if found.is_valid:
                    starts.append(at[a:b][np.isin(keys[a:b], np.frombuffer(found.as_buffer(), np.uint64))])
            keep = ~covered_words(words, piece.column("id").to_pylist(), np.concatenate(starts), k)
            kept = [b" ".join(itertools.compress((text or "").encode().split(), keep[a:b].tolist()))
                    for text, a, b in zip(piece.column("text").to_pylist(), words.first[:-1], words.first[1:])]
            n = words.counts()
            total = np.append(0, np.cumsum(keep))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(n), pa.array(n - (total[words.first[1:]] - total[words.first[:-1]])), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])

    joined = docs.join(repeated_windows(docs, k), "id", "left").select("id", "text", "keys")
    done = joined.mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string")
    return done.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept_text")


def passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what stays."""
    cut = remove_repeated_passages(load(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
