"""Ranked lexical search: the best documents of a whole collection for each of many queries.

Documents are indexed in segments of a few thousand.  For each term a segment holds
the packed postings, 32 bits each (place of the document, impact of the term on it),
and the highest impact of every 64 postings.  A query is answered in each segment by
Block-Max MaxScore: terms are taken by falling upper bound, and once the rest cannot
lift a new document into the best ones, only documents seen so far stay candidates.
The block maxima of the remaining terms then reject most of these before any posting
of a block is unpacked.  The best documents of all segments are merged per query.

All scores are exact integers.  A segment's work and memory have a fixed bound, and
very many queries are answered in blocks of a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import Words, mix, slices, split_words, text_buffer
from tessera.session import new_path
from tessera.tables import load

BEST = 10
DOCS_IN_SEGMENT = 1 << 12     # a place takes 12 bits of a posting
IMPACT_BITS = 20              # an impact stays below a million
BLOCK = 64                    # postings that share a maximum
QUERIES_IN_BLOCK = 1_000
NO_ID = np.iinfo(np.int64).max

_TERM = np.arange(256) >= 0x80          # every character beyond ASCII is part of a term
_TERM[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


def split_terms(texts: pa.Array) -> Words:
    """Terms of each text: runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    data, bounds = text_buffer(texts)
    spaced = np.where(_TERM[data], data, ord(" ")).astype(np.uint8)
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(spaced)), lower=True)


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values`` that begins at ``starts``."""
    offsets = np.append(starts, len(values)).astype(np.int32) * values.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def collection_size(docs: DataFrame) -> tuple[int, int]:
    """Number of documents with a term, and of all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            data, bounds = text_buffer(piece.column("text"))
            inside = _TERM[data]
            begins = inside & ~np.append(False, inside[:-1])
            first = bounds[:-1][bounds[:-1] < bounds[1:]]
            begins[first] = inside[first]
            total = np.append(0, np.cumsum(begins))
            terms = total[bounds[1:]] - total[bounds[:-1]]
            yield pa.RecordBatch.from_pydict({"docs": [int((terms > 0).sum())], "terms": [int(terms.sum())]})

    row = docs.select("text").mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def write_index(docs: DataFrame, folder: str) -> tuple[int, int]:
    """Index ``docs`` (doc_id, text) in ``folder``; returns their ``collection_size``.

    Rows: (segment, term, n_docs, highest, maxima, postings); in the row without a term
    ``postings`` holds the segment's ids.
    """
    n_docs, n_terms = collection_size(docs)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            for at in range(0, len(batch), DOCS_IN_SEGMENT):
                yield _segment(batch.slice(at, DOCS_IN_SEGMENT), segment, n_docs, n_terms)
                segment += 1

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        index, "segment long, term long, n_docs int, highest int, maxima binary, postings binary").write.parquet(folder)
    return n_docs, n_terms


def _segment(piece: pa.RecordBatch, segment: int, n_docs: int, n_terms: int) -> pa.RecordBatch:
    ids = piece.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")      # places follow ids, so ties do too
    words = split_terms(piece.column("text").take(pa.array(order)))
    by_term = np.argsort(words.hashes, kind="stable")
    terms, docs = words.hashes[by_term], words.doc[by_term]
    new_term = np.append(True, terms[1:] != terms[:-1])[:len(terms)]
    posting = np.flatnonzero(new_term | np.append(True, docs[1:] != docs[:-1])[:len(terms)])
    tf, docs = np.diff(np.append(posting, len(terms))), docs[posting]
    length = 100 - 90 + (90 * words.counts() * n_docs) // max(n_terms, 1)
    impact = (1_000_000_000 * tf) // (1000 * tf + 8 * length[docs])
    starts = np.flatnonzero(new_term[posting])
    counts = np.diff(np.append(starts, len(posting)))
    blocks = -(-counts // BLOCK)
    first = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first, blocks)
    maxima = np.maximum.reduceat(impact, np.repeat(starts, blocks) + BLOCK * within) if len(starts) else impact
    highest = np.maximum.reduceat(maxima, first) if len(starts) else impact
    n = len(starts)
    packed = (docs << IMPACT_BITS | impact).astype("<u4")
    columns = {
        "segment": pa.array(np.full(n + 1, segment)),
        "term": pa.array(np.append(terms[posting[starts]].view(np.int64), 0), mask=np.arange(n + 1) == n),
        "n_docs": pa.array(np.append(counts, len(ids)).astype(np.int32)),
        "highest": pa.array(np.append(highest, 0).astype(np.int32)),
        "maxima": pa.concat_arrays([_binary(maxima.astype("<u4"), first), pa.array([b""], pa.binary())]),
        "postings": pa.concat_arrays([_binary(packed, starts), pa.array([ids[order].astype("<i8").tobytes()], pa.binary())]),
    }
    return pa.RecordBatch.from_pydict(columns)


def best_documents(lists: list[tuple[int, int, np.ndarray, np.ndarray]], n_docs: int, best: int = BEST) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``best`` documents of a segment, highest first, only scores above 0.

    ``lists``: weight, highest impact, block maxima and packed postings of each query term.
    """
    lists = sorted(lists, key=lambda x: -x[0] * x[1])
    bounds = [weight * highest for weight, highest, _, _ in lists]
    rest = np.append(np.cumsum(bounds[::-1])[::-1], 0).astype(np.int64)     # what terms from here on can add
    scores, least, done = np.zeros(n_docs, np.int64), 0, 0
    kth = lambda x: int(np.partition(x, len(x) - best)[len(x) - best]) if len(x) >= best else 0

    while done < len(lists) and rest[done] >= least:          # essential terms: every posting counts
        weight, _, _, postings = lists[done]
        scores[postings >> IMPACT_BITS] += weight * (postings & (1 << IMPACT_BITS) - 1).astype(np.int64)
        done += 1
        if rest[0] - rest[done] >= rest[done]:                # else the bound cannot exceed the rest yet
            least = kth(scores)
    alive = np.flatnonzero((scores > 0) & (scores + rest[done] >= least))
    for i in range(done, len(lists)):                         # other terms: only for candidates, only blocks that matter
        weight, _, maxima, postings = lists[i]
        block = np.searchsorted(postings[::BLOCK] >> IMPACT_BITS, alive, "right") - 1
        bound = np.where(block >= 0, weight * maxima[block].astype(np.int64), 0)
        keep = scores[alive] + bound + rest[i + 1] >= least
        alive, block = alive[keep], block[keep]
        at = (np.unique(block[block >= 0])[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        opened = postings[at[at < len(postings)]]
        gain = np.zeros(n_docs, np.int64)
        gain[opened >> IMPACT_BITS] = weight * (opened & (1 << IMPACT_BITS) - 1).astype(np.int64)
        scores[alive] += gain[alive]
        least = max(least, kth(scores[alive]))
    order = alive[np.lexsort((alive, -scores[alive]))][:best]
    return order, scores[order]


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(query_id, rank, doc_id, score) of the ``best`` documents for each row of ``queries`` (query_id, text).

    A term occurs in a query once, however often it is written.  Its weight falls with the
    number of documents that have it; its impact grows with its count in a document and
    falls with the document's length.  Equal scores go by ascending id, documents
    without an id last.  A query without terms, or whose terms no document has, gives no
    row.  Repeated query rows are answered once; rows with one id but unlike texts are
    queries of their own.
    """
    spark = docs.sparkSession
    path = new_path(spark, "search_index")
    n_docs, _ = write_index(docs, path)
    index = spark.read.parquet(path)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            words = split_terms(piece.column("text"))
            own = np.unique(mix(words.hashes + words.doc.astype(np.uint64)), return_index=True)[1]
            yield pa.RecordBatch.from_arrays([piece.column("query").take(pa.array(words.doc[own])), pa.array(words.hashes[own].view(np.int64))], ["query", "term"])

    queries = queries.select("query_id", "text").dropDuplicates().withColumn("query", F.xxhash64("query_id", F.col("query_id").isNull(), "text"))
    blocks = -(-queries.count() // QUERIES_IN_BLOCK) or 1
    asked_path = new_path(spark, "search_terms")
    queries.select("query", "text").mapInArrow(terms, "query long, term long").write.parquet(asked_path)
    asked = spark.read.parquet(asked_path).withColumn("block", F.pmod("query", F.lit(blocks)))
    held = index.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    wanted = asked.groupBy("term", "block").agg(F.collect_list("query").alias("queries")).join(held.select("term", weight.alias("weight")), "term")
    columns = ["segment", "block", "n_docs", "weight", "queries", "highest", "maxima", "postings"]
    ids = index.where("term is null").select("*", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
                                             F.lit(None).cast("long").alias("weight"), F.lit(None).cast("array<long>").alias("queries"))
    lists = index.join(wanted, "term").select(columns).union(ids.select(columns))

    def answer(table: pa.Table) -> pa.Table:
        per_query: dict[int, list] = {}
        ids = np.empty(0, np.int64)
        for row in table.select(["weight", "queries", "highest", "maxima", "postings"]).to_pylist():
            if row["queries"] is None:
                ids = np.frombuffer(row["postings"], "<i8")
                continue
            found = (row["weight"], row["highest"], np.frombuffer(row["maxima"], "<u4"), np.frombuffer(row["postings"], "<u4"))
            for query in row["queries"]:
                per_query.setdefault(query, []).append(found)
        best_of = {query: best_documents(found, len(ids), best) for query, found in per_query.items()}
        places = np.concatenate([np.empty(0, np.int64), *(p for p, _ in best_of.values())]).astype(np.int64)
        return pa.table({
            "query": pa.array(np.repeat(np.array(list(best_of), np.int64), [len(p) for p, _ in best_of.values()])),
            "doc_id": pa.array(ids[places], mask=ids[places] == NO_ID),
            "score": pa.array(np.concatenate([np.empty(0, np.int64), *(s for _, s in best_of.values())]).astype(np.int64))})

    found = lists.groupBy("segment", "block").applyInArrow(answer, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(queries.select("query", "query_id"), "query").select("query_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    items = load(spark, folder, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return search(load(spark, folder, "documents"), items).withColumnRenamed("query_id", "item_id")
