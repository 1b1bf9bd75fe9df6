"""Mine hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

Scores are exact integer inner products, computed with fast float32 matrix
products.  Each product runs modulo a few small primes, chosen so that no sum
leaves the range in which float32 holds integers exactly, and the signed score is
rebuilt from its remainders (Chinese remainder theorem).

All rows are packed into blocks of vectors; so are the anchors.  Each block of rows
meets each block of anchors once, in a task that keeps a few best rows per anchor.
No task depends on how many rows a label has.  The first pass finds the positives,
the second the negatives inside the score window that each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.packed import partitions
from tessera.session import new_path
from tessera.tables import load

SCALE = 256              # components are scaled by this and rounded down
POSITIVES = 5            # per anchor
NEGATIVES = 3            # per anchor and positive
WINDOW = (50, 95)        # percent of the positive's score that a negative's score must lie in
ROWS_IN_BLOCK = 4096
ANCHORS_IN_BLOCK = 512
DEPTH = 1024             # columns multiplied at once, at most
EXACT = 1 << 24          # float32 holds all integers up to here

BLOCK = "n int, width int, largest double, ids binary, labels binary, vectors binary, kind string, extra binary"


def moduli(width: int, bound: float) -> list[int]:
    """Primes for exact products of ``width`` columns whose scores lie within ``bound`` of 0.

    Remainders are taken nearest to 0, so a sum stays below width * (p / 2)**2.  The
    primes' product is over 4 * bound, which leaves the sign of a score beyond doubt.
    """
    p, found, product = 2 * int((EXACT / max(1, min(width, DEPTH))) ** 0.5), [], 1
    p = min(p, 4093)
    while product <= 4 * bound + 4:
        if p < 3:
            raise ValueError("the vectors are too long for exact scores")
        if all(p % d for d in range(2, int(p ** 0.5) + 1)):
            found.append(p)
            product *= p
        p -= 1
    return found


def remainders(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix modulo each prime, as float32 values nearest to 0."""
    parts = [matrix % p for p in primes]
    return [np.where(part > p // 2, part - p, part).astype(np.float32) for part, p in zip(parts, primes)]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Integer inner products of all rows of two matrices, given by their ``remainders``."""
    total, weight, digits = None, 1, []
    for a, b, p in zip(left, right, primes):
        rest = sum(((a[:, i:i + DEPTH] @ b[:, i:i + DEPTH].T).astype(np.int64) for i in range(0, max(1, a.shape[1]), DEPTH)))
        known, scale = np.zeros_like(rest), 1     # what the digits found so far give modulo p
        for digit, q in digits:
            known = (known + digit * scale) % p
            scale = scale * q % p
        digit = (rest - known) * pow(scale, -1, p) % p
        digits.append((digit, p))
        # int64 wraps around, and the score itself fits
        step = digit * np.uint64(weight % 2**64).astype(np.int64)
        total = step if total is None else total + step
        weight *= p
    negative = digits[-1][0] > primes[-1] // 2
    return total - negative * np.uint64(weight % 2**64).astype(np.int64)


def _pack(rows_in_block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, label, vector, extra) to blocks, leaving out rows whose vector has a null or non-finite part."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows_in_block):
                piece = batch.slice(at, rows_in_block)
                vectors = piece.column("vector").cast(pa.large_list(pa.float64()))
                sizes = np.diff(vectors.offsets.to_numpy())
                flat = vectors.flatten().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(sizes)), sizes)
                usable = np.bincount(row, ~np.isfinite(flat), len(sizes)) == 0
                matrix = np.zeros((len(sizes), max(1, int(sizes.max(initial=0)))))
                matrix[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
                matrix = np.floor(SCALE * matrix[usable])
                if not len(matrix):
                    continue
                largest = float((matrix ** 2).sum(axis=1).max())
                kind = next((k for k, top in (("<i2", 2.0**30), ("<i4", 2.0**56)) if largest < top), None)
                if kind is None:
                    raise ValueError("the components are too large for 64-bit scores")
                ids = piece.column("id").to_numpy(zero_copy_only=False)[usable]
                order = np.argsort(ids, kind="stable")
                extra = np.array(piece.column("extra").to_pylist(), object)[usable][order]
                yield pa.RecordBatch.from_pylist([{
                    "n": len(ids), "width": matrix.shape[1], "largest": largest, "ids": ids[order].astype("<i8").tobytes(),
                    "labels": piece.column("label").to_numpy(zero_copy_only=False)[usable][order].astype("<i8").tobytes(),
                    "vectors": matrix[order].astype(kind).tobytes(), "kind": kind, "extra": b"".join(x or b"" for x in extra)}],
                    schema=pa.schema([("n", pa.int32()), ("width", pa.int32()), ("largest", pa.float64()), ("ids", pa.binary()),
                                      ("labels", pa.binary()), ("vectors", pa.binary()), ("kind", pa.string()), ("extra", pa.binary())]))

    return pack


def _blocks(rows: DataFrame, kind: str, size: int) -> DataFrame:
    """The rows packed into blocks of ``size`` and written once to the shared folder."""
    path = new_path(rows.sparkSession, kind)
    rows.mapInArrow(_pack(size), BLOCK).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _meet(rows: DataFrame, anchors: DataFrame, primes: list[int], choose: Callable, result: str) -> DataFrame:
    """Run ``choose(scores, row block, anchor block)`` for every pair of blocks.

    Blocks of rows are dealt into groups; each group gets a copy of the anchors.  All
    copies together are far larger than the anchors, by whose size Spark would judge
    whether to collect and broadcast them, so the two sides are merged instead.
    """
    groups = partitions(rows.sparkSession)
    names = ["n", "width", "ids", "labels", "vectors", "kind", "extra"]
    dealt = rows.select(F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int").alias("part"), *names[:-1])
    copied = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), *(F.col(c).alias(f"a_{c}") for c in names))

    def matrix(row: dict, prefix: str = "") -> np.ndarray:
        return np.frombuffer(row[f"{prefix}vectors"], row[f"{prefix}kind"]).reshape(row[f"{prefix}n"], row[f"{prefix}width"]).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                a, b = matrix(row, "a_"), matrix(row)
                width = min(a.shape[1], b.shape[1])     # a shorter vector counts as padded with zeros
                scores = exact_scores(remainders(a[:, :width], primes), remainders(b[:, :width], primes), primes)
                yield choose(scores, *(np.frombuffer(row[c], "<i8") for c in ("a_ids", "a_labels", "ids", "labels")), row["a_extra"])

    dealt, copied = (side.repartition(groups, "part") for side in (dealt, copied))
    return dealt.join(copied.hint("merge"), "part").drop("part").mapInArrow(run, result)


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; equal scores go by column."""
    k = min(k, scores.shape[1])
    low = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, low)
    least = -np.partition(-np.maximum(masked, low + 1), k - 1, axis=1)[:, k - 1:k]    # the k-th highest of each row
    row, column = np.nonzero(allowed & (masked >= least))
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``rows`` (id, label, vector).

    ``is_anchor`` marks the rows to mine for.  Rows without an id, label or vector, and
    vectors with a null or non-finite component, take no part.  Of rows with equal
    scores the smaller id comes first.  Vectors of unequal length are padded with
    zeros.  Repeated rows count each on their own, but a row never meets its own id.
    """
    low, high = window
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector", is_anchor.alias("is_anchor"))
    rows = rows.where("id is not null and label is not null and vector is not null").withColumn("extra", F.lit(None).cast("binary"))
    blocks = _blocks(rows.drop("is_anchor"), "vectors", ROWS_IN_BLOCK)
    anchor_rows = rows.where("is_anchor").drop("is_anchor").dropDuplicates(["id", "label", "vector"])
    anchors = _blocks(anchor_rows, "anchors", ANCHORS_IN_BLOCK)
    size = blocks.agg(F.max("largest").alias("largest"), F.max("width").alias("width")).first()
    primes = moduli(size["width"] or 1, (size["largest"] or 0.0) * 1.001)     # no score exceeds the largest squared norm

    def same_label(scores, a_ids, a_labels, ids, labels, _) -> pa.RecordBatch:
        row, column = _best(scores, (a_labels[:, None] == labels) & (a_ids[:, None] != ids), positives)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (a_ids[row], a_labels[row], ids[column], scores[row, column])],
                                          ["anchor_id", "label", "positive_id", "score"])

    found = _meet(blocks, anchors, primes, same_label, "anchor_id long, label long, positive_id long, score long")
    best = Window.partitionBy("anchor_id", "label").orderBy(F.desc("score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    path = new_path(rows.sparkSession, "positives")
    found.write.parquet(path)
    found = rows.sparkSession.read.parquet(path)

    # anchors carry their positives' scores to the second pass: id and score of each, filled up with -1
    pairs = found.groupBy(F.col("anchor_id").alias("id"), "label").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "score"))).alias("pairs"))
    filled = lambda i, c: F.coalesce(F.get(F.col("pairs"), F.lit(i))[c], F.lit(-1))
    extra = F.concat(*(F.unhex(F.lpad(F.hex(filled(i, c)), 16, "0")) for i in range(positives) for c in ("positive_id", "score")))
    known = anchor_rows.drop("extra").join(pairs, ["id", "label"]).select("id", "label", "vector", extra.alias("extra"))
    anchors = _blocks(known, "anchors_with_positives", ANCHORS_IN_BLOCK)

    def in_window(scores, a_ids, a_labels, ids, labels, extra) -> pa.RecordBatch:
        given = np.frombuffer(extra, ">i8").astype(np.int64).reshape(len(a_ids), positives, 2)
        parts = []
        other = a_labels[:, None] != labels
        for i in range(positives):
            score = given[:, i, 1][:, None]
            row, column = _best(scores, other & (low * score <= 100 * scores) & (100 * scores <= high * score), negatives)
            parts.append((a_ids[row], given[row, i, 0], ids[column], given[row, i, 1], scores[row, column]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)],
                                          ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    near = _meet(blocks, anchors, primes, in_window,
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Negatives for every 50th embedding.

    Every seventh embedding first moves to the next of the ten labels, so that close
    rows of another label exist.
    """
    vec_id, label = F.col("vec_id"), F.col("label")
    moved = F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    rows = load(spark, folder, "embeddings").select(vec_id.alias("id"), moved.alias("label"), F.col("embedding").alias("vector"))
    return mine_negatives(rows, F.col("id") % 50 == 0)
