"""Groups of near copies: an exact Jaccard join on word shingles.

Two documents are linked when the intersection of their sets of five-word shingles
is at least three quarters of the union.  The join never compares all pairs:

- Documents with equal sets are one entity from the start.
- Shingles that only one entity has are dropped; entities that keep too few to
  reach the threshold with anyone leave the join.
- Shingles are ordered rarest first.  Entities that are linked must share a shingle
  within their first ones, or ``l`` of them if both prefixes are ``l - 1`` longer.
  Each entity picks the ``l`` with the lowest estimated number of candidates, and a
  pair must share as many prefix shingles as the smaller ``l`` of the two asks for.
- Groups of thousands of near copies are first joined by one link per entity.  After
  that only pairs from different groups are candidates, and all of those are checked.
- Each entity carries a sketch: for 256 classes of shingles, whether it has an odd number.
  Where two sketches differ, the sets do too, so this counts differences from below.  A
  pair with more of them than a link may have is dropped while the pairs are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import packed
from tessera.llm.components import linked_groups, written
from tessera.llm.words import mix, slices, split_words
from tessera.tables import load

SHINGLE = 5
SLICE = 1 << 20     # bytes of text that a worker handles at once
PERCENT = 75
NEVER = 1 << 30
LONGEST = 8     # prefix shingles that a pair may be asked to share
SKETCH = [f"s{i}" for i in range(4)]      # 64 bits each
KINDS = {"entity": "int64", "n": "int32", "key": "uint64"}
FINER = 2       # partitions for each of the session's, as the shingles of a text take several times its memory
NEW = np.uint64(63)     # bit of a key that says whether it is the first of a document


def _sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document and hash of each distinct shingle; size and 64-bit signature of each document's set."""
    words = split_words(texts, lower=True)
    at, keys = words.windows(k)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < k))
    whole = np.array([mix(np.array([len(h)], np.uint64) + np.bitwise_xor.reduce(mix(h + np.arange(len(h), dtype=np.uint64))))[0]
                      for h in (words.hashes[words.first[i]:words.first[i + 1]] for i in short)], np.uint64)
    doc, keys = np.append(words.doc[at], short), np.append(keys, whole)
    order = np.lexsort((keys, doc))
    doc, keys = doc[order], keys[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (keys[1:] != keys[:-1]))[:len(doc)]
    doc, keys = doc[new], keys[new]
    n = np.bincount(doc, minlength=len(texts))
    total = np.append(np.uint64(0), np.cumsum(mix(keys + np.uint64(1))))
    ends = np.append(0, np.cumsum(n))
    return doc, keys, n, mix(total[ends[1:]] - total[ends[:-1]] + n.astype(np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame, k: int = SHINGLE) -> DataFrame:
    """(doc_id, row, n_shingles, entity) of each document; ``entity`` is null without words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, limit=SLICE):
            _, _, n, entity = _sets(piece.column("text"), k)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("row"), pa.array(n), pa.array(entity, mask=n == 0)], ["doc_id", "row", "n_shingles", "entity"])

    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(measure, f"doc_id {docs.dtypes[0][1]}, row long, n_shingles long, entity long")


def packed_sets(texts: pa.Array, k: int, parts: int) -> pa.RecordBatch:
    """The shingles of each distinct set, packed by partition; ``entity`` and ``n`` are sent once for all keys of a document."""
    doc, keys, n, entity = _sets(texts, k)
    first = np.zeros(len(n), bool)     # copies within the slice count once
    first[np.unique(entity, return_index=True)[1]] = True
    doc, keys = doc[first[doc]], keys[first[doc]] >> np.uint64(1)
    part = (keys % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    doc, keys, part = doc[order], keys[order], part[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (part[1:] != part[:-1]))[:len(doc)]
    sets = packed.pack(part[new], entity=entity[doc[new]], n=n[doc[new]].astype(np.int32))
    return sets.append_column("key", packed.pack(part, key=keys | new.astype(np.uint64) << NEW).column("key"))


def shared_keys(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``entity``, ``n`` and ``key`` of the packed shingles that were sent more than once."""
    got = packed.unpack(batches, **KINDS)
    owner = np.cumsum(got["key"] >> NEW, dtype=np.int64) - 1
    keys = got["key"] & np.uint64((1 << 63) - 1)
    rows = packed.repeated(keys)
    owner = owner[rows]
    return got["entity"][owner], got["n"][owner], keys[rows]


def _prefixes(df: np.ndarray, n: int, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For shared shingles in order: the least ``l`` whose prefix holds each, the same as the smaller of a pair, and the chosen ``l``.

    A link has ``percent`` of the larger set in common, and more of the smaller one.
    """
    alone, at = n - len(df), np.arange(len(df))
    common = -(-percent * n // 100)                # no link has fewer, so a pair is never asked to share more
    spare = n - common - alone                     # shared shingles before the last one of the shortest prefix
    smaller = n - -(-2 * percent * n // (100 + percent)) - alone
    asked = np.arange(1, min(LONGEST, common) + 1)
    met = np.cumsum(df)[spare + asked - 1]         # entries that the prefix meets in the lists of its shingles
    choice = 1 + int(np.argmin(met * (0.1 + 1 / asked)))
    return np.maximum(1, at - spare + 1), np.maximum(1, at - smaller + 1) if smaller >= 0 else np.full(len(df), NEVER), choice


def candidates(docs: DataFrame, k: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(entity, n, keys, prefix, levels, smaller, asked, s0 to s3) of the entities that may have a link.

    ``keys`` are the shingles shared with other entities, ``prefix`` the rarest of
    them, ``levels`` and ``smaller`` their place in prefixes, ``asked`` the matches a pair must
    have, ``s0`` to ``s3`` the sketch of ``keys``.
    """
    parts = FINER * packed.partitions(docs.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, limit=SLICE):
            yield packed_sets(piece.column("text"), k, parts)

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entity, n, key = shared_keys(batches)
        order = np.lexsort((entity, key))
        entity, n, key = entity[order], n[order], key[order]
        new = np.append(True, (key[1:] != key[:-1]) | (entity[1:] != entity[:-1]))[:len(key)]
        entity, n, key = entity[new], n[new], key[new]
        _, group, df = np.unique(key, return_inverse=True, return_counts=True)
        df = df[group]
        many = df > 1
        part = (mix(entity.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        yield packed.pack(part[many], entity=entity[many], n=n[many], key=key[many], df=df[many].astype(np.int32))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = packed.unpack(batches, **KINDS, df="int32")
        order = np.lexsort((got["key"], got["df"], got["entity"]))
        entity, n, key, df = (got[c][order] for c in (*KINDS, "df"))
        ids, first = np.unique(entity, return_index=True)
        rows = []
        for a, b in zip(first, np.append(first[1:], len(entity))):
            if 100 * (b - a) >= percent * n[a]:
                level, smaller, asked = _prefixes(df[a:b], int(n[a]), percent)
                held = level <= asked
                own = key[a:b].view(np.int64)
                odd = np.bincount((mix(key[a:b]) >> np.uint64(56)).astype(np.int64), minlength=256) & 1
                sketch = np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()
                rows.append((int(entity[a]), int(n[a]), own, own[held], level[held], smaller[held], asked, *sketch))
            if len(rows) == 500:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    texts = docs.select(F.col("text").cast("string").alias("text"))
    shared = packed.exchange(texts.mapInArrow(send, packed.schema(**KINDS)), share, packed.schema(**KINDS, df="int32"), parts)
    return packed.exchange(shared, gather, "entity long, n int, keys array<long>, prefix array<long>, levels array<int>, smaller array<int>, asked int, " + ", ".join(f"{c} long" for c in SKETCH), parts)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), *[pa.int64()] * len(SKETCH))
    names = ("entity", "n", "keys", "prefix", "levels", "smaller", "asked", *SKETCH)
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], list(names))


def _verified(pairs: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    side = lambda c: held.select(F.col("entity").alias(c), F.col("n").alias(f"n_{c}"), F.col("keys").alias(f"keys_{c}"))
    both = F.size(F.array_intersect("keys_a", "keys_b"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _may_link(x: str, y: str, percent: int) -> tuple[Column, Column, Column]:
    """Whether two entries of one shingle may belong to a link, and the smaller and the larger entity.

    Their columns end in ``x`` and ``y``.
    """
    column = lambda name, side: F.col(f"{name}_{side}")
    x_smaller = F.struct(column("n", x), column("entity", x)) < F.struct(column("n", y), column("entity", y))
    smaller = lambda name: F.when(x_smaller, column(name, x)).otherwise(column(name, y))
    larger = lambda name: F.when(x_smaller, column(name, y)).otherwise(column(name, x))
    both = lambda name: column(name, x) + column(name, y)
    asked = F.least(column("asked", x), column("asked", y))
    # shingles that one entity alone has differ as well
    differences = both("n") - both("m") + sum((F.bit_count(column(c, x).bitwiseXOR(column(c, y))) for c in SKETCH), F.lit(0))
    allowed = ((100 * smaller("n") >= percent * larger("n")) & ((100 + percent) * differences <= (100 - percent) * both("n"))
               & ((100 + percent) * F.least(column("m", x), column("m", y)) >= percent * both("n"))
               & smaller("first") & (F.greatest(smaller("short"), larger("level")) <= asked))
    return allowed, smaller("entity"), larger("entity")


def _meetings(mixed: DataFrame, percent: int) -> DataFrame:
    """(a, b, asked) for each shingle that two entities of different groups share in their prefixes.

    Groups meet first.  Two groups of one entity each are compared right there.  Of
    others the one with fewer entries is laid out before the larger one is looked up,
    so two large groups are never multiplied by a third.
    """
    columns = [c for c in mixed.columns if c not in ("key", "component")]
    groups = mixed.groupBy("key", "component").agg(F.count("*").alias("members"), *(F.min(c).alias(c) for c in columns))
    side = lambda rows, end: rows.select("key", *(F.col(c).alias(f"{c}_{end}") for c in rows.columns if c != "key"))
    allowed, a, b = _may_link("x", "y", percent)
    small_first = F.struct("members_x", "component_x") < F.struct("members_y", "component_y")
    near = side(groups, "x").join(side(groups, "y"), "key").where(small_first & ((F.col("members_y") > 1) | allowed))
    near = near.select("key", "component_x", "component_y").join(side(mixed, "x"), ["key", "component_x"]).join(side(mixed, "y"), ["key", "component_y"])
    return near.where(allowed).select(a.alias("a"), b.alias("b"), F.least("asked_x", "asked_y").alias("asked"))


def entity_groups(docs: DataFrame, k: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(node, component) of all entities that have a link."""
    held = written(candidates(docs, k, percent), "near_copies")
    prefix = F.explode(F.arrays_zip(F.col("prefix").alias("key"), F.col("levels").alias("level"), F.col("smaller").alias("short"))).alias("e")
    entries = held.select("entity", "n", F.size("keys").alias("m"), "asked", *SKETCH, prefix).select("entity", "n", "m", "asked", *SKETCH, "e.*")
    entries = entries.withColumns({"apart": F.col("n") - F.col("m"), "first": F.col("short") <= F.col("asked")})

    def enough(met: DataFrame) -> DataFrame:
        return met.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("asked").alias("asked")).where("shared >= asked").select("a", "b")

    return linked_groups(entries, F.lit(True), enough, lambda pairs: _verified(pairs, held, percent), lambda mixed: _meetings(mixed, percent))


def near_copy_groups(docs: DataFrame, k: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, row, n_shingles, component_id) of each document.

    ``component_id`` is the smallest id that can be reached over links.  Documents
    without words have no links; texts of fewer than ``k`` words are one shingle.
    ``row`` is a hash of id and text.
    """
    sets = written(shingle_sets(docs, k), "sets")
    entities = sets.where("entity is not null").groupBy("entity").agg(F.min("doc_id").alias("least"))
    placed = entities.join(entity_groups(docs, k, percent).withColumnRenamed("node", "entity"), "entity", "left")
    placed = placed.withColumn("component", F.coalesce("component", "entity"))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = placed.join(smallest, "component").select("entity", "component_id")
    return sets.join(placed, "entity", "left").select("doc_id", "row", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, k: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Documents without words all stay.  Of rows that are the same in id and text one stays.
    """
    kept = near_copy_groups(docs, k, percent).where("n_shingles = 0 or doc_id <=> component_id")
    kept = written(kept.select(F.col("row").alias("kept_row")).distinct(), "kept")
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names).withColumn("kept_row", F.xxhash64(*(names[docs.columns.index(c)] for c in ("doc_id", "text"))))
    return rows.join(kept, "kept_row", "left_semi").dropDuplicates(["kept_row"]).select(*names).toDF(*docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document's shingle set and the group of near copies that it belongs to."""
    return near_copy_groups(load(spark, folder, "documents")).drop("row")
